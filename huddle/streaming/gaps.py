"""Missing frames, reported while tracking arrives.

Each play keeps a small state: which frames are good for each player and the ball. When no
row of the play has come for a while, a timer reports its gaps. Rows that come later start
the timer anew, and the next report replaces the one before.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from huddle.settings import PLAY_KEY
from huddle.sources.incremental import read_if_exists
from huddle.streaming.runner import MAX_FILES_PER_TRIGGER, rocksdb_state, tracking_stream

# Seconds without a row after which a play's gaps are reported.
QUIET_SECONDS = 30
GAP_COLUMNS = ["game_id", "play_id", "player_id", "first_missing", "last_missing", "frames"]

REPORT = "game_id long, play_id int, player_id long, first_missing int, last_missing int, frames int, report int"
# Runs of good frames of all objects, one after another. The ball has a null id; an object without a good frame has one empty run.
STATE = "low int, high int, report int, reported boolean, player array<long>, first array<int>, last array<int>"


def good_runs(frames: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers; an empty run (0 to -1) without any."""
    frames = np.unique(frames)
    if not len(frames):
        return np.array([0]), np.array([-1])
    cut = np.flatnonzero(np.diff(frames) > 1)
    return frames[np.append(0, cut + 1)], frames[np.append(cut, len(frames) - 1)]


def gaps_between(first: np.ndarray, last: np.ndarray, low: int, high: int) -> list[tuple[int, int]]:
    """The stretches of ``low`` to ``high`` outside the runs."""
    filled = last >= first
    starts, ends = np.append(low, last[filled] + 1), np.append(first[filled] - 1, high)
    return [(int(start), int(end)) for start, end in zip(starts, ends, strict=True) if end >= start]


class GapFinder(StatefulProcessor):
    """Collects a play's good frames, and reports its gaps once the play has been quiet."""

    def __init__(self, quiet_seconds: float):
        self.quiet = int(1000 * quiet_seconds)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.play = handle.getValueState("play", STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        low, high, report, reported, *runs = self.play.get() if self.play.exists() else (None, None, 0, False, [], [], [])
        frames: dict[int | None, list] = {}
        for player, first, last in zip(*runs, strict=True):
            frames.setdefault(player, []).append(np.arange(first, last + 1))
        for part in rows:
            low = min(part["frame_id"].min(), part["frame_id"].max() if low is None else low)
            high = max(part["frame_id"].max(), low if high is None else high)
            for ball in (False, True):
                # Rows that are neither a player's nor the ball's only widen the play's range.
                own = part[part["is_ball"] if ball else part["player_id"].notna()]
                for player, found in own.groupby(own["player_id"].fillna(0).astype("int64")):
                    frames.setdefault(None if ball else int(player), []).append(found.loc[found["good"], "frame_id"].to_numpy(np.int64))
        players, firsts, lasts = [], [], []
        for player, parts in frames.items():
            first, last = good_runs(np.concatenate(parts))
            players += [player] * len(first)
            firsts += first.tolist()
            lasts += last.tolist()
        self.play.update((int(low), int(high), report, reported, players, firsts, lasts))
        for timer in self.handle.listTimers():
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.quiet)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        low, high, report, reported, *runs = self.play.get()
        players, firsts, lasts = (np.array(part, object if k == 0 else np.int64) for k, part in enumerate(runs))
        found = []
        for player in dict.fromkeys(players.tolist()):
            own = np.array([other == player for other in players], bool)
            found += [(*key, player, start, end, end - start + 1, report + 1) for start, end in gaps_between(firsts[own], lasts[own], low, high)]
        if reported and not found:
            # Late rows filled every gap: an empty report takes the earlier ones back.
            found = [(*key, None, None, None, None, report + 1)]
        if found:
            self.play.update((low, high, report + 1, True, *runs))
            table = pd.DataFrame(found, columns=[*GAP_COLUMNS, "report"])
            yield table.astype({name: "Int64" for name in table.columns})

    def close(self) -> None:
        pass


class GapReports:
    """The reports that a stream of gaps has written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def reports(self) -> DataFrame:
        """Every report of every play, numbered from 1; an empty one has null gaps."""
        found = read_if_exists(self.spark, self.path)
        return self.spark.createDataFrame([], REPORT) if found is None else found

    def current(self) -> DataFrame:
        """The gaps of each play's latest report."""
        found = self.reports()
        latest = found.groupBy(*PLAY_KEY).agg(F.max("report").alias("report"))
        return found.join(latest, [*PLAY_KEY, "report"]).where("first_missing is not null").select(*GAP_COLUMNS)


def find_gaps(tracking: DataFrame, quiet_seconds: float = QUIET_SECONDS) -> DataFrame:
    """Gaps of streamed ``tracking``, reported per play after ``quiet_seconds`` without a row of it."""
    rows = tracking.select(
        *PLAY_KEY,
        "frame_id",
        "player_id",
        (F.col("player_id").isNull() & (F.col("display_name") == "football")).alias("is_ball"),
        F.expr("time is not null and club is not null and x is not null and y is not null").alias("good"),
    )
    return rows.groupBy(*PLAY_KEY).transformWithStateInPandas(GapFinder(quiet_seconds), REPORT, "append", "processingTime")


def start_gap_reports(
    spark: SparkSession, source: str, root: str, quiet_seconds: float = QUIET_SECONDS, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, every: str = "10 seconds"
) -> tuple[StreamingQuery, GapReports]:
    """Start reporting gaps; state and reports lie below ``root``, from which a stopped stream resumes."""
    found = find_gaps(tracking_stream(spark, source, max_files_per_trigger), quiet_seconds)
    writer = found.writeStream.format("parquet").outputMode("append").option("path", f"{root}/reports").option("checkpointLocation", f"{root}/checkpoint")
    with rocksdb_state(spark):
        query = writer.trigger(processingTime=every).start()
    return query, GapReports(spark, f"{root}/reports")


def stop_when_quiet(query: StreamingQuery, quiet_seconds: float) -> None:
    """Stop a stream once all files that are there were read and every timer has run out."""
    # A resumed stream first finishes what it had begun, so quiet counts from now at the earliest.
    last_rows = time.time()
    while query.isActive:
        for batch in query.recentProgress:
            started = datetime.fromisoformat(batch["timestamp"]).timestamp()
            if batch["numInputRows"]:
                # The timers start within the batch.
                last_rows = started + batch["durationMs"].get("triggerExecution", 0) / 1000
            elif started > last_rows + quiet_seconds:
                query.stop()
                return
        time.sleep(0.2)
    if query.exception():
        raise query.exception()
