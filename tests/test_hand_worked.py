"""Quality and report operators on the golden tables, with results worked out by hand."""

import datetime as dt

from huddle import schemas
from huddle.operators import frames, quality, reports, snap
from tests.builders import frame, golden_tables, table_df, tracking_df
from tests.test_plans import plan_text


def found(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_key_conflicts_tell_copies_from_changes(spark):
    repeated = [
        frame(1, 1, 10, 1, "2024-01-01 12:00:00.1", "AAA", None, 10.0, 5.0, 1.0, 0.5, 0.25, 350.0),
        frame(1, 1, None, 1, "2024-01-01 12:00:00.1", "football", None, 12.0, 20.5, 0.0, 0.0, 0.0, None),
    ]
    tracking = golden_tables(spark)["tracking"].unionByName(tracking_df(spark, repeated))
    assert found(quality.tracking_key_conflicts(tracking)) == [(1, 1, 10, 1, 2, 1), (1, 1, None, 1, 2, 2)]


def test_orphans_on_either_side(spark):
    t = golden_tables(spark)
    untracked = table_df(spark, schemas.PLAYS, [{"game_id": 1, "play_id": 6}] * 2)
    assert found(quality.orphan_tracking_rows(t["tracking"], t["plays"].unionByName(untracked), t["players"])) == [
        ("play_missing", 1, 5, None, 2),
        ("play_untracked", 1, 6, None, 2),
        ("player_missing", 1, 1, 99, 1),
    ]


def test_ball_position_takes_the_smallest_of_equal_frames(spark):
    tracking, day = golden_tables(spark)["tracking"], dt.date(2024, 1, 1)

    def ball(x, y):
        return tracking_df(spark, [frame(1, 1, None, 1, "2024-01-01 12:00:00.1", "football", None, x, y, 0.0, 0.0, 0.0, None)])

    assert found(frames.ball_presnap_position(tracking)) == [(1, 1, day, 12.0, 20.0)]
    assert found(frames.ball_presnap_position(tracking.unionByName(ball(12.0, 19.0)))) == [(1, 1, day, 12.0, 19.0)]
    assert found(frames.ball_presnap_position(tracking.unionByName(ball(None, 30.0)))) == [(1, 1, day, None, 30.0)]


def test_frames_per_position(spark):
    t = golden_tables(spark)
    counts = reports.position_frame_counts(t["tracking"], t["plays"], t["players"])
    # Player 10 has nine frames on known plays, of which frames 1 and 2 of play 1 and frame 2 of play 3 precede a snap.
    assert found(counts) == [("RB", 2, 2), ("TE", 2, 2), ("WR", 10, 4)]


def test_large_snap_tables_filter_known_plays_before_frames_move(spark, monkeypatch):
    t = golden_tables(spark)
    monkeypatch.setattr(snap, "bounded_broadcast", lambda df, *_, materialize=False: df.checkpoint())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(frames.presnap_player_frames(t["tracking"], t["plays"], t["players"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The join with the snaps is the only one that moves frames; players are broadcast after a check.
    assert plan.count("SortMergeJoin") == 1 and "LeftSemi" not in plan
