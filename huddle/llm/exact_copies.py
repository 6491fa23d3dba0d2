"""Documents with identical text, found by a 128-bit hash and confirmed byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.tables import documents, plain_ids, separate_texts, without
from huddle.operators.joins import bounded_broadcast


def exact_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Say for every document which copy of its text stays.

    Texts are equal when they are identical after each run of ASCII white space
    became one space; null counts as empty. Of equal texts the row with the
    smallest ``doc_id`` stays. Returns ``doc_id, keep_id, group_size, kept,
    text_sha256`` with one row per input row.

    Only hashes are shuffled to find repeated content. Texts whose hash repeats
    are then grouped by the text itself, which compares their bytes, so two
    texts that merely share a hash stay apart. Grouping collapses copies before
    the shuffle, so a text that a third of all rows hold is no hot key.

    Each row is judged by its own text, also where an id has several. A row without an id stays
    only if none of its copies has one. Other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    keys = docs.select("doc_id", content_hash(text).alias("hash"), F.sha2(text, 256).alias("text_sha256")).checkpoint()
    repeated = keys.groupBy("hash").count().where("count > 1").select("hash")
    copies = (
        docs.select("doc_id", text.alias("content"))
        .withColumn("hash", content_hash(F.col("content")))
        .join(bounded_broadcast(repeated, materialize=True), "hash")
        .groupBy("hash", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return keys.join(copies, ["hash", "text_sha256"], "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each text, the one with the smallest id."""
    docs = separate_texts(docs)
    return plain_ids(without(docs, exact_copies(docs).where("not kept")), "doc_id")


def corpus_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents of a data folder."""
    return exact_copies(documents(spark, data_dir))
