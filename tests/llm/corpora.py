"""Small corpora for tests; every text is made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "time year way day thing world life hand part child eye place work week case point company number group problem fact".split()


def sentence(rng: random.Random, words: int, vocabulary: list[str] = WORDS) -> str:
    return " ".join(rng.choice(vocabulary) for _ in range(words))


def texts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents with further columns whose names the operators use inside."""
    schema = "doc_id long, text string, size int, count int, kept boolean, score double, label int"
    return spark.createDataFrame([(*row, 1, 2, True, 0.5, 1) for row in rows], schema)


# Nulls in both columns, blank texts, repeated rows and a long text.
ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (5, "One  two"), (None, "one"), (6, "word " * 60_000), (7, "é 名前 ...")]
