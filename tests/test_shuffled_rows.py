"""What the jobs on whole tracking rows shuffle, and that rows with equal hashes are told apart."""

import pytest

from huddle.operators import quality, repair
from huddle.sources import load_tables
from tests.compare import assert_same_rows, data_dir


def exchanges(df) -> list[str]:
    """The shuffles of a query's plan, each with the columns that it moves."""
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]


@pytest.mark.parametrize("most", [2_000_000, 0])
def test_distinct_rows_with_nulls_and_equal_hashes(spark, most):
    # (1, null) and (null, 1) have the same hash, and so have 0.0 and -0.0, which are equal.
    rows = [(1, None, 0.0), (None, 1, 0.0), (1, None, -0.0), (2, 3, 1.0), (2, 3, 1.0), (4, None, None)]
    df = spark.createDataFrame(rows, "a int, b int, x double")
    assert sorted(map(str, quality.dedupe_tracking(df, most).select("a", "b").collect())) == sorted(map(str, df.distinct().select("a", "b").collect()))
    zero = quality.dedupe_tracking(spark.createDataFrame([(-0.0,), (1.0,)], "x double"), most).where("x = 0").first()[0]
    assert str(zero) == "0.0"
    known = df.where("a = 1 or a = 4")
    assert sorted(map(tuple, quality.new_rows(df.where("x is not null"), known, most).collect()), key=str) == [(2, 3, 1.0), (None, 1, 0.0)]


def test_rows_without_a_copy_are_not_shuffled(spark):
    tracking = load_tables(spark, data_dir("odd")).tracking
    found = quality.dedupe_tracking(tracking)
    # Read before the query runs, since its plan lists every step twice afterwards.
    assert "Union" in found._jdf.queryExecution().optimizedPlan().toString().split("\n")[0]
    assert len(exchanges(found)) == 1
    assert_same_rows(found, tracking.distinct())


def test_repair_shuffles_tracking_rows_once_before_the_join(spark):
    settled = repair.settled_frames(load_tables(spark, data_dir("odd")).tracking)
    assert len(exchanges(settled)) == 1
