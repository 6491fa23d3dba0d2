"""Nearest defenders and starts of motion, worked out by hand and by trying everything."""

import datetime as dt
import random

import numpy as np
import pytest

from huddle import schemas
from huddle.operators import coverage, motion
from tests.builders import frame, table_df, tracking_df

DAY = dt.date(2024, 1, 1)


def at(player, frame_id, club, x, y, event=None, speed=0.0):
    return frame(1, 1, player, frame_id, f"2024-01-01 12:00:{frame_id:02d}", club, event, x, y, speed, 0.0, 0.0, 0.0)


def lookups(spark, positions: dict[int, str]):
    plays = table_df(spark, schemas.PLAYS, [{"game_id": 1, "play_id": 1, "possession_team": "AAA", "defensive_team": "BBB"}] * 2)
    return plays, table_df(spark, schemas.PLAYERS, [{"player_id": k, "position": v} for k, v in positions.items()])


def test_nearest_defender_by_hand(spark):
    rows = [
        at(1, 5, "AAA", 0.0, 0.0, "ball_snap"), at(2, 5, "AAA", 10.0, 0.0), at(3, 5, "AAA", 50.0, 50.0),
        at(7, 5, "BBB", 3.0, 4.0), at(6, 5, "BBB", -3.0, 4.0),  # equally far from player 1
        at(8, 5, "BBB", 20.0, 0.0), at(8, 5, "BBB", 12.0, 0.0), at(8, 5, "BBB", 20.0, 0.0),  # stands at the largest of its places
        at(9, 5, "BBB", 10.0, None), at(9, 4, "BBB", 10.0, 0.0), at(9, 6, "BBB", 10.0, 0.0),  # never placed at the snap
        at(2, 5, "BBB", 10.0, 0.0),  # listed for both teams: nobody covers himself
    ]
    plays, players = lookups(spark, {1: "QB", 2: "WR", 3: "T", 6: "CB"})
    found = sorted(tuple(row)[3:] for row in coverage.nearest_defenders(tracking_df(spark, rows), plays, players).collect())
    assert found == [(1, "QB", 6, 5.0), (2, "WR", 7, pytest.approx(65**0.5))]


def test_without_defenders(spark):
    plays, players = lookups(spark, {1: "QB"})
    rows = tracking_df(spark, [at(1, 5, "AAA", 0.0, 0.0, "ball_snap")])
    assert [tuple(row) for row in coverage.nearest_defenders(rows, plays, players).collect()] == [(1, 1, DAY, 1, "QB", None, None)]


def slow_stretch(speeds):
    """All stretches in turn, with their totals of squares from the definition."""
    found = []
    for i in range(len(speeds)):
        for j in range(i, len(speeds)):
            inner, outer = speeds[i : j + 1], speeds[:i] + speeds[j + 1 :]
            if outer and np.mean(inner) > np.mean(outer):
                found.append((sum((v - np.mean(part)) ** 2 for part in (inner, outer) for v in part), i, j))
    least = min(found, default=(0,))[0]
    return min(((i, j) for total, i, j in found if total <= least + 1e-9), default=None)


@pytest.mark.parametrize("weighed", [1_000_000, 5])
def test_fastest_stretch_equals_trying_all(monkeypatch, weighed):
    monkeypatch.setattr(motion, "_WEIGHED", weighed)
    rng = random.Random(1)
    for _ in range(150):
        speeds = [float(rng.choice([0, 0, 1, 2, 5])) for _ in range(rng.randint(0, 12))]
        stretch = motion.fastest_stretch(np.array(speeds))
        assert (stretch and stretch[:2]) == slow_stretch(speeds), speeds


def test_planted_motion_is_found(spark):
    """One player stands, runs from frame 20 to 29 and stands again; one walks all the time; one stands still."""
    rng, rows = random.Random(5), []
    for k in range(1, 41):
        event = {3: "line_set", 40: "ball_snap"}.get(k)
        running = 5.0 if 20 <= k < 30 else 0.2
        rows += [at(1, k, "AAA", 0.0, 0.0, event, running + rng.uniform(-0.2, 0.2)), at(2, k, "AAA", 0.0, 0.0, event, 2 + rng.uniform(-0.2, 0.2))]
        rows += [at(3, k, "AAA", 0.0, 0.0, event, 9.0 if k <= 3 else 0.0), at(1, k, "AAA", 0.0, 0.0, event, None)]
    plays, players = lookups(spark, {1: "WR", 2: "RB", 3: "TE"})
    (row,) = motion.motion_start_frames(tracking_df(spark, rows), plays, players).collect()
    assert tuple(row) == (1, 1, 1, DAY, 20, 29, pytest.approx(5.0, abs=0.1), 20)
