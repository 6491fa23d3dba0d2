"""Measured broadcasts fall back to a shuffle join above their bound; scale settings."""

from huddle.operators.joins import bounded_broadcast
from huddle.session import MAX_SHUFFLE_PARTITIONS, scale_settings


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_bound(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(5).withColumnRenamed("id", "k")
        under = big.join(bounded_broadcast(small, max_rows=10), "k")
        over = big.join(bounded_broadcast(small, max_rows=3), "k")
        assert "BroadcastHashJoin" in plan_of(under)
        assert "BroadcastHashJoin" not in plan_of(over)
        assert under.count() == over.count() == 5
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_scale_settings_grow_with_input_and_stay_bounded():
    small = scale_settings(10 * 1024**3, cores=16)
    large = scale_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 32
    assert int(large["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert small["spark.sql.files.maxPartitionBytes"] == str(256 * 1024**2)
