"""Streaming jobs: connect the tracking stream to a processor and a table.

Each job starts a stream over ``source`` (a folder where tracking files
arrive, or one file) with its state and tables below ``root``. With
``available_now`` (the default) it processes what is there and stops; with
``available_now=False`` it keeps running on a processing-time trigger and the
returned handle's ``query`` stops it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from huddle.modeling import forest
from huddle.modeling.encoding import complete_numerics
from huddle.operators import features as feat
from huddle.operators import formation, snap
from huddle.operators.features import FEATURE_COLUMNS
from huddle.operators.formation import SUMMARY_COLUMNS
from huddle.operators.frames import player_frames, player_positions
from huddle.settings import LINE_POSITIONS, PLAY_DATE_KEY, SKILL_POSITIONS, FeatureSpec
from huddle.sources import Tables
from huddle.sources.incremental import LatestValues
from huddle.streaming import updaters
from huddle.streaming.runner import MAX_FILES_PER_TRIGGER, run_batches, tracking_stream


class RunningStream:
    """A started stream: its ``query`` and the processor whose table it keeps.

    Attribute access falls through to the processor, so ``current()`` (and,
    for quarantine, ``quarantined()``/``clean()``) read the kept tables.
    """

    def __init__(self, query: StreamingQuery, processor):
        self.query = query
        self.processor = processor

    def __getattr__(self, name):
        return getattr(self.processor, name)


def _run(spark: SparkSession, source: str, root: str, processor, max_files_per_trigger: int, available_now: bool) -> RunningStream:
    stream = tracking_stream(spark, source, max_files_per_trigger)
    query = run_batches(stream, processor, f"{root}/checkpoint", available_now=available_now)
    return RunningStream(query, processor)


def _aggregate(spark: SparkSession, root: str, totals: DataFrame, keys: list[str], available_now: bool) -> RunningStream:
    """Keep a streaming aggregate's table current. Without a watermark no late row is dropped."""
    table = LatestValues(spark, f"{root}/table", keys)
    return RunningStream(run_batches(totals, table, f"{root}/checkpoint", available_now=available_now, output_mode="update"), table)


def snap_frames(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, available_now: bool = True):
    """Snap frame per play-date; a late, earlier snap lowers it."""
    snaps = snap.snap_frames(tracking_stream(spark, source, max_files_per_trigger))
    return _aggregate(spark, root, snaps, list(PLAY_DATE_KEY), available_now)


def player_max_speed(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, available_now: bool = True):
    """Running frame count, top speed and last time per player and game."""
    rows = player_frames(tracking_stream(spark, source, max_files_per_trigger))
    speeds = rows.groupBy("game_id", "player_id").agg(
        F.count("*").alias("frames"), F.max("s").alias("max_speed"), F.max("time").alias("last_time")
    )
    return _aggregate(spark, root, speeds, ["game_id", "player_id"], available_now)


def frame_counts_per_minute(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, available_now: bool = True):
    """Rows per club and one-minute window of frame time (a null club is a group)."""
    rows = tracking_stream(spark, source, max_files_per_trigger).where(F.col("time").isNotNull())
    counts = rows.groupBy("club", F.window("time", "1 minute").alias("minute")).agg(F.count("*").alias("frames"))
    counts = counts.select("club", F.col("minute.start").alias("window_start"), F.col("minute.end").alias("window_end"), "frames")
    return _aggregate(spark, root, counts, ["club", "window_start", "window_end"], available_now)


def dedupe_frames(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, available_now: bool = True):
    """Frame table holding each distinct row once, in order of first arrival."""
    return _run(spark, source, root, updaters.DedupeAppender(spark, f"{root}/table"), max_files_per_trigger, available_now)


def quarantine_rows(spark: SparkSession, source: str, root: str, tables: Tables, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, available_now: bool = True):
    """Quarantined rows with reasons, and clean rows, as they arrive."""
    router = updaters.QuarantineRouter(spark, f"{root}/table", tables.plays, tables.players)
    return _run(spark, source, root, router, max_files_per_trigger, available_now)


# Tracking columns that the feature jobs read.
FRAME_COLUMNS = ("game_id", "play_id", "player_id", "club", "frame_id", "time", "x", "y", "s", "a", "dis", "dir", "event")


def needed_frames(frames: DataFrame, players: DataFrame, positions: tuple[str, ...], spec: FeatureSpec = snap.DEFAULT_SPEC) -> DataFrame:
    """Timed rows that features can depend on: players of these positions, the ball, and snap events."""
    wanted = player_positions(players, positions).withColumnRenamed("position", "_position")
    rows = frames.select(*FRAME_COLUMNS).where(F.col("time").isNotNull()).join(wanted, "player_id", "left")
    needed = F.col("_position").isNotNull() | (F.col("club") == spec.ball_club) | F.col("event").isin(*spec.snap_events)
    return rows.where(needed).select(*FRAME_COLUMNS)


def player_features(spark: SparkSession, source: str, root: str, tables: Tables, labelled: bool = False, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, available_now: bool = True):
    """Pre-snap feature rows (optionally labelled) rebuilt per touched game."""

    def build(frames: DataFrame, games: DataFrame) -> DataFrame:
        plays, participation = (t.join(games, "game_id", "left_semi") for t in (tables.plays, tables.player_play))
        states = feat.presnap_states(frames, plays, tables.players)
        return feat.player_features(states, plays, participation, with_label=labelled)

    columns = list(FEATURE_COLUMNS) + (["label"] if labelled else [])
    keep = partial(needed_frames, players=tables.players, positions=SKILL_POSITIONS)
    refresher = updaters.GameRefresher(spark, f"{root}/table", keep, build, columns)
    return _run(spark, source, root, refresher, max_files_per_trigger, available_now)


def ball_getter_picks(
    spark: SparkSession, source: str, root: str, tables: Tables, model_path: str, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, available_now: bool = True
):
    """Per play-date the player most likely to get the ball, by the forest saved at ``model_path``.

    Late rows change their play's pick. The model is loaded once, when the stream starts.
    """
    model = forest.load_model(model_path)

    def build(frames: DataFrame, games: DataFrame) -> DataFrame:
        plays, participation = (t.join(games, "game_id", "left_semi") for t in (tables.plays, tables.player_play))
        rows = feat.player_features(feat.presnap_states(frames, plays, tables.players), plays, participation)
        return forest.top_candidates(forest.score(model, complete_numerics(rows)))

    keep = partial(needed_frames, players=tables.players, positions=SKILL_POSITIONS)
    refresher = updaters.GameRefresher(spark, f"{root}/table", keep, build, list(forest.PICK_COLUMNS))
    return _run(spark, source, root, refresher, max_files_per_trigger, available_now)


def formation_summary(spark: SparkSession, source: str, root: str, tables: Tables, max_files_per_trigger: int = MAX_FILES_PER_TRIGGER, available_now: bool = True):
    """Per play-date formation summaries rebuilt per touched game."""

    def build(frames: DataFrame, games: DataFrame) -> DataFrame:
        plays, participation = (t.join(games, "game_id", "left_semi") for t in (tables.plays, tables.player_play))
        arranged = formation.arrangement(frames, plays, tables.players, participation)
        return formation.formation_summary(arranged, plays)

    keep = partial(needed_frames, players=tables.players, positions=SKILL_POSITIONS + LINE_POSITIONS)
    refresher = updaters.GameRefresher(spark, f"{root}/table", keep, build, list(SUMMARY_COLUMNS))
    return _run(spark, source, root, refresher, max_files_per_trigger, available_now)
