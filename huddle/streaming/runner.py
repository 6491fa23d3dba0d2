"""Reading tracking as a stream and driving micro-batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from huddle import schemas


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def stream_path(path: str) -> str:
    """A file-stream location for ``path``.

    A directory is watched as is. A single file is turned into a glob that
    matches only that file, because the file source lists a directory or glob.
    """
    if not os.path.isfile(path):
        return path
    return path[:-1] + f"[{path[-1]}]"


# Files that one micro-batch takes. A backlog is read in as many batches as it needs.
MAX_FILES_PER_TRIGGER = 200


def tracking_stream(spark: SparkSession, path: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Tracking rows as a stream, read with the declared schema in arrival order."""
    reader = spark.readStream.schema(schemas.TRACKING).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, not on the heap."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def run_batches(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process(batch, batch_id)`` on every micro-batch.

    The checkpoint records which input was handed to which batch id, so after
    a stop the query resumes where it left off and a batch that was cut short
    is replayed with the same id and the same rows; ``process`` writes by batch
    id with overwrite, which makes the replay harmless. With ``available_now``
    the query stops once everything present at start is processed. A stream
    that aggregates runs in ``update`` mode, which hands over changed rows only.
    """
    writer = stream.writeStream.foreachBatch(process).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "30 seconds")
    # Aggregates without a watermark keep every key.
    with rocksdb_state(stream.sparkSession):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
