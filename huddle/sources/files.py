"""Batch readers.

Parquet tables are read with the declared schema so that a drifted file fails
at scan time instead of producing wrongly typed columns. CSV files are read with
the declared types, ``NA`` as null, and their header checked against the
declared column names, so columns are always matched by name.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from huddle import schemas


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table (file or directory) with a declared schema.

    Raises ``ValueError`` naming the path when a declared column is missing,
    which Spark would read as null. The columns are taken from one file's
    footer; all files of a folder are expected to be written alike.
    """
    stored = {column.lower() for column in spark.read.parquet(path).columns}
    missing = [field.name for field in schema.fields if field.name.lower() not in stored]
    if missing:
        raise ValueError(f"{path} lacks the declared columns {missing}")
    return spark.read.schema(schema).parquet(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header line of one CSV file (reads only that line)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


# Timestamp text of the CSV files: date, time and up to six fraction digits.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_value: str = "NA",
    check_header: bool = True,
    timestamp_format: str = CSV_TIMESTAMP_FORMAT,
    multi_line: bool = False,
) -> DataFrame:
    """Read one CSV file whose header names exactly the declared columns.

    The file may list the columns in any order; they are bound by name. A header
    that lacks, renames or adds a column raises ``ValueError`` naming the file.
    The result has the declared column order. Text is kept as stored (no
    trimming). ``multi_line`` allows quoted values spanning lines, at the cost
    of reading each file in one task, so it is off by default.
    """
    declared = {f.name: f for f in schema.fields}
    if check_header:
        header = csv_header(spark, path)
        missing = [c for c in declared if c not in header]
        extra = [c for c in header if c not in declared]
        if missing or extra or len(header) != len(set(header)):
            raise ValueError(
                f"CSV header of {path} does not match the declared columns: "
                f"missing {missing}, unexpected {extra}"
            )
        file_schema = T.StructType([declared[c] for c in header])
    else:
        file_schema = schema
    df = (
        spark.read.schema(file_schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("nullValue", null_value)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(*[f.name for f in schema.fields])


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of tables matched by column name; repeated rows are kept."""
    if not frames:
        raise ValueError("union_by_name needs at least one DataFrame")
    return reduce(lambda left, right: left.unionByName(right), frames)


def read_tracking_files(
    spark: SparkSession,
    paths: list[str],
    schema: T.StructType = schemas.TRACKING,
    null_value: str = "NA",
) -> DataFrame:
    """Stack weekly tracking CSV files into one frame table, by column name."""
    return union_by_name([read_csv_table(spark, p, schema, null_value) for p in paths])


@dataclass(frozen=True)
class Tables:
    """The five input tables of one data set, each read lazily."""

    tracking: DataFrame
    plays: DataFrame
    players: DataFrame
    player_play: DataFrame
    games: DataFrame


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (``name.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read tracking, plays, players, player_play and games from ``data_dir``."""
    return Tables(
        **{
            name: read_table(spark, table_path(data_dir, name), schema)
            for name, schema in schemas.TABLE_SCHEMAS.items()
        }
    )
