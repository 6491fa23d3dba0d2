"""Reproducible train/test sides, class balance and balanced class weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions import count_where

HASH_BUCKETS = 10_000


def hash_bucket(keys: tuple[str, ...], seed: int, buckets: int = HASH_BUCKETS) -> Column:
    """Bucket in ``[0, buckets)`` from the md5 of ``seed|key1|key2|...``.

    The bucket depends only on the key values and the seed, so a row keeps its
    side under any partitioning, row order or rerun.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def hash_split(df: DataFrame, keys: tuple[str, ...], seed: int = 42, train_share: float = 0.8) -> DataFrame:
    """Add ``split`` = 'train' for about ``train_share`` of rows, else 'test'."""
    cut = int(round(train_share * HASH_BUCKETS))
    side = F.when(hash_bucket(keys, seed) < cut, F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn("split", side)


def hash_folds(df: DataFrame, keys: tuple[str, ...], k: int, seed: int = 42) -> DataFrame:
    """Add ``fold`` in ``[0, k)``, dealt by key hash (salted apart from the split)."""
    return df.withColumn("fold", (hash_bucket(keys, seed + 1, HASH_BUCKETS * k) % F.lit(k)).cast("int"))


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows and percent of all rows per label value present."""
    counts = df.groupBy(label).agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label, "rows", (F.lit(100.0) * F.col("rows") / total).alias("percent"))


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weight ``N / (2 * rows)`` for labels 0.0 and 1.0.

    Raises ``ValueError`` when either class is missing, since a balanced weight
    is undefined then. The check reads one two-row aggregate.
    """
    counts = df.agg(
        count_where(F.col(label) == 0.0).alias("neg"),
        count_where(F.col(label) == 1.0).alias("pos"),
    ).first()
    neg, pos = int(counts["neg"]), int(counts["pos"])
    if neg == 0 or pos == 0:
        raise ValueError(f"class weights need both labels; found {pos} positive and {neg} negative rows")
    n = neg + pos
    spark = df.sparkSession
    return spark.createDataFrame(
        [(0.0, neg, n / (2.0 * neg)), (1.0, pos, n / (2.0 * pos))],
        f"{label} double, rows bigint, weight double",
    )


def has_both_labels(df: DataFrame, label: str = "label") -> bool:
    """Whether ``df`` holds positive and negative rows, which class weights need."""
    return df.select(F.count_distinct(label)).first()[0] == 2


def with_class_weight(df: DataFrame, label: str = "label", weight: str = "weight") -> DataFrame:
    """Attach the balanced class weight of each row's label as ``weight``.

    The weight table has two rows, so it is broadcast.
    """
    weights = class_weights(df, label).select(label, F.col("weight").alias(weight))
    return df.join(F.broadcast(weights), on=label, how="left")
