"""Category indexes, one-hot blocks and feature vectors."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from huddle.settings import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def category_index(df: DataFrame, columns: tuple[str, ...] = CATEGORICAL_FEATURES) -> DataFrame:
    """Per column: each distinct value's count and index, plus the null slot.

    Indexes run from 0 by descending count, ties by value in code-point order,
    the same order ``StringIndexer(stringOrderType='frequencyDesc')`` uses. The
    null row counts nulls and takes the next index, shared by null and unseen
    values. Counting is a grouped aggregate; only the per-column distinct
    values are ranked.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    ).alias("p")
    counts = df.select(pairs).select("p.*").groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    seen = counts.where(F.col("value").isNotNull())
    order = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    indexed = seen.withColumn("index", (F.row_number().over(order) - 1).cast("int"))
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    nulls = counts.where(F.col("value").isNull()).select("column_name", F.col("rows").alias("null_rows"))
    distinct = seen.groupBy("column_name").agg(F.count("*").cast("int").alias("n"))
    null_rows = (
        names.join(nulls, on="column_name", how="left")
        .join(distinct, on="column_name", how="left")
        .select(
            "column_name",
            F.lit(None).cast("string").alias("value"),
            F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.col("n"), F.lit(0)).alias("index"),
        )
    )
    return reduce(DataFrame.unionByName, [indexed.select("column_name", "value", "rows", "index"), null_rows])


def encoding_stages(categorical: tuple[str, ...] = CATEGORICAL_FEATURES, numeric: tuple[str, ...] = NUMERIC_FEATURES, output: str = "features"):
    """Indexer, one-hot encoder and assembler, in pipeline order; one job counts all categories.

    ``handleInvalid='keep'`` sends null and unseen values to an extra last
    index, and ``dropLast`` drops exactly that slot, so such values encode as an
    all-zero block of width equal to the fitted number of values. Numerics are
    not scaled; a null numeric stops assembly (callers drop such rows first).
    """
    indexed, encoded = [f"{c}_index" for c in categorical], [f"{c}_vec" for c in categorical]
    indexer = StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep", stringOrderType="frequencyDesc")
    encoder = OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True)
    assembler = VectorAssembler(inputCols=[*numeric, *encoded], outputCol=output, handleInvalid="error")
    return [indexer, encoder, assembler]


def complete_numerics(df: DataFrame, numeric: tuple[str, ...] = NUMERIC_FEATURES) -> DataFrame:
    """Rows whose numeric features are all non-null."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in numeric])
    return df.where(cond)


def mark_missing(df: DataFrame, columns: tuple[str, ...]) -> tuple[DataFrame, tuple[str, ...]]:
    """Make nullable numbers fit for a model: null becomes 0, and a second column says that it was null.

    Returns the rows and the names of all columns that now stand for ``columns``.
    """
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns}
    marks = {f"{c}_missing": F.col(c).isNull().cast("double") for c in columns}
    return df.withColumns(filled | marks), (*filled, *marks)


def fit_encoding(df: DataFrame, categorical: tuple[str, ...] = CATEGORICAL_FEATURES, numeric: tuple[str, ...] = NUMERIC_FEATURES) -> PipelineModel:
    """Fit the indexers and encoders on ``df``."""
    return Pipeline(stages=encoding_stages(categorical, numeric)).fit(df)


def feature_array(df: DataFrame, vector: str = "features") -> DataFrame:
    """Replace an ML vector column by ``ARRAY<DOUBLE>``."""
    return df.withColumn(vector, vector_to_array(F.col(vector)))


def slot_names(encoding: PipelineModel, numeric: tuple[str, ...] = NUMERIC_FEATURES) -> list[str]:
    """Name of every slot of the assembled vector: numerics, then ``column=value``."""
    names = list(numeric)
    for stage in encoding.stages:
        if isinstance(stage, StringIndexerModel):
            for column, values in zip(stage.getInputCols(), stage.labelsArray, strict=True):
                names.extend(f"{column}={value}" for value in values)
    return names
