"""Repaired tracking frames with expected values worked out by hand; all rows are made up for the tests."""

from huddle.operators.repair import repair_tracking_frames
from tests.builders import frame, tracking_df

NOON = "2024-01-01 12:00:00"


def repaired(spark, rows):
    return {(r.player_id, r.frame_id): r for r in repair_tracking_frames(tracking_df(spark, rows)).collect()}


def test_gaps_and_conflicts(spark):
    rows = [
        frame(1, 1, 10, 1, f"{NOON}.1", "AAA", None, 10.0, 5.0, None, 1.0, 0.5, 90.0),
        # Two rows of one frame: the pair (11, 4) is larger than (10, 9); the half-known pair is ignored.
        frame(1, 1, 10, 2, f"{NOON}.3", "BBB", None, 11.0, 4.0, 2.0, 1.0, 0.5, 80.0),
        frame(1, 1, 10, 2, f"{NOON}.2", "AAA", "line_set", 10.0, 9.0, 3.0, None, 0.1, 85.0),
        frame(1, 1, 10, 2, None, "AAA", None, 99.0, None, None, None, None, None),
        # Frames 3 to 5 lack a row or a position.
        frame(1, 1, 10, 4, f"{NOON}.4", "BBB", None, None, 7.0, None, 5.0, None, None),
        frame(1, 1, 10, 6, f"{NOON}.6", "AAA", None, 15.0, 8.0, None, 9.0, 0.9, 10.0),
        frame(1, 1, None, 3, f"{NOON}.35", "football", "ball_snap", 1.0, 2.0, 0.0, 0.0, 0.0, None),
    ]
    for given in (rows, list(reversed(rows)) * 3):
        found = repaired(spark, given)
        assert set(found) == {(None, 3), *((10, k) for k in range(1, 7))}
        places = [(found[10, k].x, found[10, k].y) for k in range(1, 7)]
        assert places == [(10.0, 5.0), (11.0, 4.0), (12.0, 5.0), (13.0, 6.0), (14.0, 7.0), (15.0, 8.0)]
        # Speed is known on frame 2 alone, so no other frame has a neighbour on both sides.
        assert [found[10, k].s for k in range(1, 7)] == [None, 3.0, None, None, None, None]
        assert [found[10, k].a for k in range(1, 7)] == [1.0, 1.0, 3.0, 5.0, 7.0, 9.0]
        assert [found[10, k].dir for k in range(1, 7)] == [90.0, 85.0, None, None, None, 10.0]
        assert [found[10, k].repaired for k in range(1, 7)] == [False, False, True, True, True, False]
        assert {r.club for r in found.values()} == {"AAA", "football"}
        # A missing frame takes its time and event from the ball's row, and frame 5 has none.
        assert found[10, 3].event == "ball_snap" and found[10, 3].time == found[None, 3].time
        assert found[10, 5].time is None
        assert found[10, 2].event == "line_set" and found[10, 2].time.microsecond == 200_000


def test_other_rows_are_no_object(spark):
    stray = frame(1, 1, None, 5, f"{NOON}.1", "AAA", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
    assert repaired(spark, [stray]) == {}
    assert repaired(spark, []) == {}
