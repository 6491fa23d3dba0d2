"""Reading corpora and filtering them by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from huddle.operators.joins import bounded_broadcast


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus of a data folder: one row per document with ``doc_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labelled(spark: SparkSession, data_dir: str, label: str, fold: int, folds: int) -> DataFrame:
    """Texts with a non-null ``label`` outside the held-out fold, as ``doc_id, text, label``.

    The fold of a document is the crc32 of its id, as text, modulo ``folds``.
    """
    known = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col(label).cast("int").alias("label"))
    known = known.where(F.col("label").isNotNull() & ~held_out(F.col("doc_id"), fold, folds)).dropDuplicates(["doc_id"])
    return documents(spark, data_dir).select("doc_id", "text").join(bounded_broadcast(known), "doc_id")


def held_out(doc_id, fold: int, folds: int):
    """Whether a document belongs to the fold that no model may learn from; a null id does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(True))


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose ``key`` is in ``dropped``; rows with a null key stay."""
    return docs.join(bounded_broadcast(dropped.select(key).distinct(), materialize=True), key, "left_anti").select(docs.columns)


def separate_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of its own for every text, where some ``doc_id`` stands for several texts.

    Such ids become a pair of the id and a hash of the text, which sorts like the id; ``plain_ids``
    turns them back. Otherwise ``docs`` is returned as it is, after one pass over the texts' hashes.
    """
    text = F.xxhash64(F.coalesce(F.col("text"), F.lit("")))
    texts = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high"))
    if texts.where("low != high").isEmpty():
        return docs
    known = F.col("doc_id").isNotNull()
    # Both parts may be null as far as Spark knows, as they may in what tasks return.
    return docs.withColumn("doc_id", F.when(known, F.struct(F.col("doc_id").alias("id"), F.when(known, text).alias("text"))))


def plain_ids(found: DataFrame, *columns: str) -> DataFrame:
    """``found`` with the ids that ``separate_texts`` changed as they were."""
    changed = [name for name in columns if isinstance(found.schema[name].dataType, StructType)]
    return found.withColumns({name: F.col(name)["id"] for name in changed})
