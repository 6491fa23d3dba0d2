"""Streaming jobs over a data set's tracking table.

Each job reads ``tracking.parquet`` of ``data_dir`` as a stream, processes
everything available, and returns the table the stream maintains. Its state
and output live in a fresh folder below the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from huddle.plans import model
from huddle.plans.features import SNAP_FRAMES_SQL, BUILD_LABELLED_FEATURES_SQL, BUILD_PLAYER_FEATURES_SQL
from huddle.plans.formation import BUILD_FORMATION_SUMMARY_SQL
from huddle.plans.quality import DEDUPE_TRACKING_SQL, QUARANTINE_TRACKING_ROWS_SQL
from huddle.session import new_work_dir
from huddle.sources import load_tables
from huddle.streaming import gaps, jobs


def _source(data_dir: str) -> str:
    return os.path.join(data_dir, "tracking.parquet")


def stream_snap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap frame of each play-date, detected continuously from the stream."""
    return jobs.snap_frames(spark, _source(data_dir), new_work_dir(spark, "stream_snap_frames")).current()


def stream_player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-snap feature rows kept current from the stream."""
    tables = load_tables(spark, data_dir)
    root = new_work_dir(spark, "stream_player_features")
    return jobs.player_features(spark, _source(data_dir), root, tables).current()


def stream_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows kept current from the stream."""
    tables = load_tables(spark, data_dir)
    root = new_work_dir(spark, "stream_labelled_features")
    return jobs.player_features(spark, _source(data_dir), root, tables, labelled=True).current()


def live_ball_getter_picks(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The player most likely to get the ball on each play, kept current from the stream.

    The model is read from ``model_path``; without one, the forest tuned on ``data_dir`` is saved first.
    """
    root = new_work_dir(spark, "live_ball_getter_picks")
    if model_path is None:
        model_path = f"{root}/model"
        model.save_tuned_forest(spark, data_dir, model_path)
    return jobs.ball_getter_picks(spark, _source(data_dir), root, load_tables(spark, data_dir), model_path).current()


def stream_formation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formation summaries kept current from the stream."""
    tables = load_tables(spark, data_dir)
    root = new_work_dir(spark, "stream_formation_summary")
    return jobs.formation_summary(spark, _source(data_dir), root, tables).current()


def stream_dedupe_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frame table with exact repeats dropped as they arrive."""
    return jobs.dedupe_frames(spark, _source(data_dir), new_work_dir(spark, "stream_dedupe_frames")).current()


def stream_frame_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per club in one-minute windows of frame time."""
    return jobs.frame_counts_per_minute(spark, _source(data_dir), new_work_dir(spark, "stream_frame_counts")).current()


def stream_player_max_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running top speed and frame count per player and game."""
    return jobs.player_max_speed(spark, _source(data_dir), new_work_dir(spark, "stream_player_max_speed")).current()


def stream_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable rows routed to quarantine as they arrive (clean rows kept apart)."""
    tables = load_tables(spark, data_dir)
    root = new_work_dir(spark, "stream_quarantine_rows")
    return jobs.quarantine_rows(spark, _source(data_dir), root, tables).quarantined()


def stream_frame_gaps(spark: SparkSession, data_dir: str, quiet_seconds: float = 2) -> DataFrame:
    """Stretches of frames that are missing or unusable for a player or the ball."""
    root = new_work_dir(spark, "stream_frame_gaps")
    query, reports = gaps.start_gap_reports(spark, _source(data_dir), root, quiet_seconds, every="1 second")
    gaps.stop_when_quiet(query, quiet_seconds)
    return reports.current()


# Reference SQL (DuckDB dialect): a stream's final table equals the batch result.

FRAME_COUNTS_PER_MINUTE_SQL = """
SELECT club, date_trunc('minute', time) AS window_start,
       date_trunc('minute', time) + INTERVAL 1 MINUTE AS window_end, count(*) AS frames
FROM tracking WHERE time IS NOT NULL GROUP BY 1, 2, 3
"""

PLAYER_MAX_SPEED_SQL = """
SELECT game_id, player_id, count(*) AS frames, max(s) AS max_speed, max(time) AS last_time
FROM tracking
WHERE club IS NOT NULL AND club <> 'football' AND player_id IS NOT NULL
GROUP BY 1, 2
"""

FRAME_GAPS_SQL = """
WITH plays_seen AS (SELECT game_id, play_id, min(frame_id) AS low, max(frame_id) AS high FROM tracking GROUP BY ALL),
objects AS (
  SELECT DISTINCT game_id, play_id, player_id FROM tracking WHERE player_id IS NOT NULL OR display_name = 'football'
),
good AS (
  SELECT DISTINCT game_id, play_id, player_id, frame_id FROM tracking
  WHERE (player_id IS NOT NULL OR display_name = 'football')
    AND time IS NOT NULL AND club IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
),
wanted AS (SELECT game_id, play_id, player_id, unnest(range(low, high + 1))::INTEGER AS frame_id FROM objects JOIN plays_seen USING (game_id, play_id)),
missing AS (
  SELECT w.* FROM wanted w LEFT JOIN good g
    ON g.game_id = w.game_id AND g.play_id = w.play_id AND g.player_id IS NOT DISTINCT FROM w.player_id AND g.frame_id = w.frame_id
  WHERE g.frame_id IS NULL
),
runs AS (
  SELECT *, frame_id - row_number() OVER (PARTITION BY game_id, play_id, player_id ORDER BY frame_id) AS run FROM missing
)
SELECT game_id, play_id, player_id, min(frame_id) AS first_missing, max(frame_id) AS last_missing, count(*)::INTEGER AS frames
FROM runs GROUP BY game_id, play_id, player_id, run
"""

REFERENCE_SQL = {
    "stream_frame_gaps": FRAME_GAPS_SQL,
    "stream_snap_frames": SNAP_FRAMES_SQL,
    "stream_player_features": BUILD_PLAYER_FEATURES_SQL,
    "stream_labelled_features": BUILD_LABELLED_FEATURES_SQL,
    "stream_formation_summary": BUILD_FORMATION_SUMMARY_SQL,
    "stream_dedupe_frames": DEDUPE_TRACKING_SQL,
    "stream_frame_counts_per_minute": FRAME_COUNTS_PER_MINUTE_SQL,
    "stream_player_max_speed": PLAYER_MAX_SPEED_SQL,
    "stream_quarantine_rows": QUARANTINE_TRACKING_ROWS_SQL,
}
