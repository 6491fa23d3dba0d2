"""Where jobs keep the tables they write for themselves."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must cut lineage or keep state write below it. It is read from
    the session and never invented here: a machine-local scratch folder would
    not survive the loss of an executor on a cluster.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by all executors) before running this job")
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/huddle/{name}/{uuid.uuid4().hex}"


# Upper bound on initial shuffle partitions: map tasks times reduce partitions
# is the number of shuffle blocks, which must stay manageable.
MAX_SHUFFLE_PARTITIONS = 65_536


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024**2, cores: int = 2000) -> dict[str, str]:
    """Session settings sized for reading ``input_bytes`` of tracking.

    Scans split files into ``partition_bytes`` pieces. The jobs shuffle only
    pruned columns, mostly after a map-side partial aggregate, so shuffles
    start with a quarter as many partitions as scan pieces (at least two per
    core, at most ``MAX_SHUFFLE_PARTITIONS``); adaptive execution coalesces
    small ones and splits skewed ones at run time. Checkpoint files that no
    longer back any DataFrame are removed by Spark's cleaner. Apply with
    ``SparkSession.builder.config(map=scale_settings(...))`` (the cleaner
    setting only takes effect when the session starts).
    """
    pieces = max(1, -(-input_bytes // partition_bytes))
    initial = min(MAX_SHUFFLE_PARTITIONS, max(2 * cores, pieces // 4))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
