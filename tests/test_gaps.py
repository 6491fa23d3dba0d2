"""Reports of missing frames: each once, also after a stop, and corrected by late rows."""

import os
import random

import numpy as np

from huddle.streaming import gaps
from tests.builders import frame, tracking_df

BALL = None


def rows(play: int, player: int | None, frames, x: float | None = 1.0) -> list[dict]:
    club = "football" if player is BALL else "AAA"
    return [frame(1, play, player, k, f"2024-01-01 12:00:{k:02d}", club, None, x, 1.0, 1.0, 1.0, 1.0, 1.0) for k in frames]


def deliver(spark, folder, name: str, found: list[dict]) -> None:
    """Put one file with these rows where the stream looks for it."""
    staged = f"{folder}/{name}"
    tracking_df(spark, found).coalesce(1).write.parquet(staged)
    (file,) = [entry for entry in os.listdir(staged) if entry.endswith(".parquet")]
    os.makedirs(f"{folder}/incoming", exist_ok=True)
    os.link(f"{staged}/{file}", f"{folder}/incoming/{name}.parquet")


def run(spark, folder) -> gaps.GapReports:
    query, reports = gaps.start_gap_reports(spark, f"{folder}/incoming", f"{folder}/job", 1, every="500 milliseconds")
    gaps.stop_when_quiet(query, 1)
    return reports


def found(reports: gaps.GapReports) -> set[tuple]:
    return {tuple(row)[1:] for row in reports.current().collect()}


def test_late_rows_correct_reported_gaps_after_a_restart(spark, tmp_path):
    first = [
        *rows(1, 10, [1, 2, 3, 8, 9, 10]), *rows(1, BALL, range(1, 11)),  # one gap of four frames
        *rows(2, 10, [1, 2, 4]), *rows(2, BALL, [1, 2, 3, 4]),  # one that late rows fill
        *rows(3, 10, range(1, 6)), *rows(3, 20, [2, 3]), *rows(3, 30, [1], x=None),  # late, early and never good
        *rows(3, 20, [3, 3]),
    ]
    deliver(spark, tmp_path, "a", first)
    reports = run(spark, tmp_path)
    third = {(3, 20, 1, 1, 1), (3, 20, 4, 5, 2), (3, 30, 1, 5, 5)}
    assert found(reports) == {(1, 10, 4, 7, 4), (2, 10, 3, 3, 1)} | third

    deliver(spark, tmp_path, "b", [*rows(1, 10, [5]), *rows(2, 10, [3]), *rows(4, BALL, [7, 9])])
    reports = run(spark, tmp_path)
    assert found(reports) == {(1, 10, 4, 4, 1), (1, 10, 6, 7, 2), (4, BALL, 8, 8, 1)} | third
    # Play 3 was left alone, so its gaps weren't reported again.
    numbers = {(row["play_id"], row["report"]) for row in reports.reports().collect()}
    assert numbers == {(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 1)}


def test_runs_and_gaps_cover_the_range_once():
    rng = random.Random(3)
    for _ in range(300):
        low, high = 5, 5 + rng.randint(0, 12)
        good = [k for k in range(low, high + 1) if rng.random() < 0.6]
        missing = gaps.gaps_between(*gaps.good_runs(np.array(good + good[:2], int)), low, high)
        assert [k for start, end in missing for k in range(start, end + 1)] == [k for k in range(low, high + 1) if k not in good]
        assert all(end + 1 < start for (_, end), (start, _) in zip(missing, missing[1:], strict=False))
