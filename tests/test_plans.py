"""Shape of the physical plans of the main jobs."""
from huddle.sources import load_tables
from tests.compare import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quarantine_keeps_tracking_unshuffled(spark):
    from huddle.operators import quality

    t = load_tables(spark, data_dir("sf0.001"))
    plan = plan_text(quality.quarantine_reasons(t.tracking, t.plays, t.players))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_formation_summary_reads_tracking_once(spark):
    from huddle.operators import formation

    t = load_tables(spark, data_dir("sf0.001"))
    arranged = formation.arrangement(t.tracking, t.plays, t.players, t.player_play)
    df = formation.formation_summary(arranged, t.plays)
    df.write.format("noop").mode("overwrite").save()
    plan = plan_text(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tracking.parquet" in line]
    assert len(scans) == 1
