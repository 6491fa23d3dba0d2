"""Column expressions shared by the operators (all JVM-side built-ins)."""

from huddle.functions.columns import (
    any_true,
    count_where,
    f1_score,
    indicator,
    play_date,
    ratio_or_zero,
)

__all__ = ["any_true", "count_where", "f1_score", "indicator", "play_date", "ratio_or_zero"]
