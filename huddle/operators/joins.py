"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, materialize: bool = False) -> DataFrame:
    """Mark ``df`` for a broadcast join when it has at most ``max_rows`` rows.

    The row count is measured (one cheap job on a dimension table), so the
    broadcast never depends on an estimate. Larger inputs are returned unmarked
    and the planner falls back to a shuffle join. With ``materialize`` a
    derived input is first checkpointed to the shared checkpoint folder, so it
    is computed once for both the count and the join, and survives the loss of
    an executor without recomputation.
    """
    if materialize:
        df = df.checkpoint()
    return F.broadcast(df) if df.count() <= max_rows else df
