"""A hand-computed case covering snap ties, midnight splits, nulls and unknown rows."""

import datetime as dt

from huddle.operators import formation
from tests.builders import golden_tables

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

EXPECTED_LABELLED = {
    (1, 1, 10, D1): (11.0, 6.0, 2.0, 3.0, 1.0, 1.5, 0.75, 180.0, 340.0, 1.0, 0.0, "SHOTGUN", "2x2", "WR", 1.0),
    (1, 1, 11, D1): (6.0, 20.0, 1.0, 2.0, 0.5, 1.0, 0.25, 90.0, 0.0, 0.0, 0.0, "SHOTGUN", "2x2", "RB", 1.0),
    (1, 1, 12, D1): (11.0, 25.0, 1.0, 1.0, 1.0, 1.0, 0.25, 180.0, 0.0, 0.0, 1.0, "SHOTGUN", "2x2", "TE", 0.0),
    (1, 1, 13, D1): (10.0, 15.0, 1.0, 1.0, 1.0, 1.0, 0.25, 180.0, 0.0, 0.0, 0.0, "SHOTGUN", "2x2", "TE", 0.0),
    (1, 1, 16, D1): (11.0, 20.0, 0.0, 0.0, 0.0, 0.0, 0.0, 90.0, 0.0, 0.0, 0.0, "SHOTGUN", "2x2", "WR", 0.0),
    (1, 3, 10, D2): (31.0, 41.0, 2.0, 2.0, 1.0, 1.0, 0.5, 120.0, 0.0, 0.0, 0.0, None, None, "WR", 0.0),
}


def test_formation_summary_golden(spark):
    t = golden_tables(spark)
    arranged = formation.arrangement(t["tracking"], t["plays"], t["players"], t["player_play"])
    got = {tuple(r[:3]): tuple(r[3:]) for r in formation.formation_summary(arranged, t["plays"]).collect()}
    assert got == {
        (1, 1, D1): (1, 0, -6.0, 1, 19.0, 1.5, -1.0, "SHOTGUN", "2x2"),
        (1, 3, D2): (0, 0, None, 0, None, 0.5, None, None, None),
    }
    two_te = formation.two_tight_end_plays(arranged).collect()
    assert [tuple(r) for r in two_te] == [(1, 1, D1, 2)]


def test_normalise_direction_mirrors_left_plays_only(spark):
    from huddle.operators.frames import normalise_direction

    t = golden_tables(spark)["tracking"]
    rows = t.where("play_id = 3 AND frame_id = 1").selectExpr("*")
    left = rows.withColumn("play_direction", rows["play_direction"])
    right = rows.selectExpr(*[c if c != "play_direction" else "'right' AS play_direction" for c in rows.columns])
    mirrored = normalise_direction(left).first()
    assert (mirrored.x, mirrored.y, mirrored.dir) == (90.0, 160.0 / 3.0 - 40.0, 280.0)
    kept = normalise_direction(right).first()
    assert (kept.x, kept.y, kept.dir) == (30.0, 40.0, 100.0)
