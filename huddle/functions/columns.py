"""Column expressions.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def play_date(time: str | Column = "time") -> Column:
    """Calendar date of a zone-less timestamp, without any time zone shift."""
    return F.to_date(F.col(time) if isinstance(time, str) else time)


def indicator(condition: Column) -> Column:
    """1.0 where ``condition`` is true; 0.0 where it is false or null."""
    return F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0))


def any_true(condition: Column) -> Column:
    """Aggregate: 1.0 if the condition holds on some row of the group, else 0.0.

    Null conditions count as not true, so the result is never null.
    """
    return F.max(indicator(condition))


def count_where(condition: Column) -> Column:
    """Aggregate: number of rows where ``condition`` is true (null is not true)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, or 0.0 when the denominator is 0."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(
        numerator.cast("double") / denominator.cast("double")
    )


def f1_score(precision: Column, recall: Column) -> Column:
    """Harmonic mean of precision and recall, 0.0 when both are 0."""
    return ratio_or_zero(2 * precision * recall, precision + recall)
