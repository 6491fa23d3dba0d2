"""Feature jobs: play dates, snap frames, pre-snap rows, per-player features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.operators import features as feat
from huddle.operators import frames, snap
from huddle.sources import load_tables
from huddle.sources.sinks import write_table


def play_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calendar dates on which each play has tracking rows."""
    return snap.play_dates(load_tables(spark, data_dir).tracking)


def plays_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plays row with each of its play's tracking dates (null if untracked)."""
    t = load_tables(spark, data_dir)
    return snap.attach_play_dates(t.plays, t.tracking)


def snap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snap frame of every play-date that has a snap event."""
    return snap.snap_frames(load_tables(spark, data_dir).tracking)


def tag_before_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed tracking row, tagged 'before_snap' when strictly before the snap."""
    return snap.tag_before_snap(load_tables(spark, data_dir).tracking)


def presnap_player_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-snap rows of offensive skill players on known plays, with position."""
    t = load_tables(spark, data_dir)
    return frames.presnap_player_frames(t.tracking, t.plays, t.players)


def ball_presnap_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ball position at the earliest pre-snap frame of each play-date."""
    return frames.ball_presnap_position(load_tables(spark, data_dir).tracking)


def skill_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last state and movement summary of each skill player per play-date."""
    t = load_tables(spark, data_dir)
    return feat.presnap_states(t.tracking, t.plays, t.players)


def last_presnap_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each skill player's last pre-snap position per play-date."""
    return feat.last_presnap_state(skill_states(spark, data_dir))


def presnap_movement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed, acceleration, distance and heading summaries before the snap."""
    return feat.movement_stats(skill_states(spark, data_dir))


def motion_shift_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Motion and shift indicators per player and play."""
    return feat.motion_shift_flags(load_tables(spark, data_dir).player_play)


def got_ball_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each player was targeted or ran the ball on a play."""
    return feat.got_ball_labels(load_tables(spark, data_dir).player_play)


def build_player_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pre-snap feature row per offensive skill player per play-date."""
    t = load_tables(spark, data_dir)
    return feat.build_player_features(t.tracking, t.plays, t.players, t.player_play)


def build_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-snap feature rows with the got-the-ball label."""
    t = load_tables(spark, data_dir)
    return feat.build_labelled_features(t.tracking, t.plays, t.players, t.player_play)


def write_player_features(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the player feature table (one row per player and play-date)."""
    write_table(build_player_features(spark, data_dir), out_path)


def write_labelled_features(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the labelled feature table (one row per player and play-date)."""
    write_table(build_labelled_features(spark, data_dir), out_path)


def direction_normalised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows computed after mirroring plays that move left."""
    t = load_tables(spark, data_dir)
    tracking = frames.normalise_direction(t.tracking)
    return feat.build_labelled_features(tracking, t.plays, t.players, t.player_play)


# Reference SQL (DuckDB dialect) stating what the feature jobs return. They are
# written join-by-join over the raw tables, independently of the operators
# above, and the tests compare each job with its statement.

SNAPS_CTE = """
snaps AS (
  SELECT game_id, play_id, CAST(time AS DATE) AS play_date, min(frame_id) AS snap_frame
  FROM tracking
  WHERE time IS NOT NULL AND event IN ('ball_snap', 'autoevent_ballsnap')
  GROUP BY 1, 2, 3
)"""

PLAY_DATES_SQL = """
SELECT DISTINCT game_id, play_id, CAST(time AS DATE) AS play_date
FROM tracking WHERE time IS NOT NULL
"""

PLAYS_WITH_DATES_SQL = """
SELECT p.*, d.play_date
FROM plays p
LEFT JOIN (SELECT DISTINCT game_id, play_id, CAST(time AS DATE) AS play_date
           FROM tracking WHERE time IS NOT NULL) d
  ON d.game_id = p.game_id AND d.play_id = p.play_id
"""

SNAP_FRAMES_SQL = f"WITH {SNAPS_CTE}\nSELECT * FROM snaps"

TAG_BEFORE_SNAP_SQL = f"""
WITH {SNAPS_CTE}
SELECT t.*, CAST(t.time AS DATE) AS play_date,
       CASE WHEN t.frame_id < s.snap_frame THEN 'before_snap' END AS frame_type
FROM tracking t
LEFT JOIN snaps s
  ON s.game_id = t.game_id AND s.play_id = t.play_id AND s.play_date = CAST(t.time AS DATE)
WHERE t.time IS NOT NULL
"""

# Pre-snap player rows of skill and line positions on known plays.
PRESNAP_CTES = f"""
{SNAPS_CTE},
pre AS (
  SELECT t.*, CAST(t.time AS DATE) AS play_date, pl.position
  FROM tracking t
  JOIN snaps s
    ON s.game_id = t.game_id AND s.play_id = t.play_id
   AND s.play_date = CAST(t.time AS DATE) AND t.frame_id < s.snap_frame
  JOIN players pl ON pl.player_id = t.player_id
  WHERE t.time IS NOT NULL AND t.club IS NOT NULL AND t.club <> 'football'
    AND t.player_id IS NOT NULL
    AND pl.position IN ('QB', 'RB', 'FB', 'TE', 'WR', 'C', 'G', 'T')
    AND EXISTS (SELECT 1 FROM plays p WHERE p.game_id = t.game_id AND p.play_id = t.play_id)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY game_id, play_id, player_id, play_date
    ORDER BY frame_id DESC, x DESC NULLS LAST, y DESC NULLS LAST) AS rn
  FROM pre
),
last_state AS (
  SELECT game_id, play_id, player_id, play_date, frame_id AS final_frame,
         x AS final_x, y AS final_y, position
  FROM ranked WHERE rn = 1
),
movement AS (
  SELECT game_id, play_id, player_id, play_date,
         avg(s) AS mean_speed, max(s) AS max_speed,
         avg(a) AS mean_acceleration, max(a) AS max_acceleration,
         sum(dis) AS total_distance, avg(dir) AS mean_direction,
         max(dir) - min(dir) AS change_in_direction
  FROM pre GROUP BY 1, 2, 3, 4
),
flags AS (
  SELECT game_id, play_id, player_id,
         max(CASE WHEN in_motion_at_ball_snap THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS in_motion_num,
         max(CASE WHEN shift_since_lineset THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS shift_num,
         max(CASE WHEN was_targetted_receiver = 1 OR had_rush_attempt = 1 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS label
  FROM player_play GROUP BY 1, 2, 3
),
ctx AS (
  SELECT DISTINCT game_id, play_id, offense_formation, receiver_alignment FROM plays
),
features AS (
  SELECT l.game_id, l.play_id, l.player_id, l.play_date, l.final_x, l.final_y,
         m.mean_speed, m.max_speed, m.mean_acceleration, m.max_acceleration,
         m.total_distance, m.mean_direction, m.change_in_direction,
         coalesce(f.in_motion_num, 0.0::DOUBLE) AS in_motion_num,
         coalesce(f.shift_num, 0.0::DOUBLE) AS shift_num,
         c.offense_formation, c.receiver_alignment, l.position,
         coalesce(f.label, 0.0::DOUBLE) AS label
  FROM last_state l
  JOIN movement m
    ON m.game_id = l.game_id AND m.play_id = l.play_id
   AND m.player_id = l.player_id AND m.play_date = l.play_date
  LEFT JOIN flags f
    ON f.game_id = l.game_id AND f.play_id = l.play_id AND f.player_id = l.player_id
  LEFT JOIN ctx c ON c.game_id = l.game_id AND c.play_id = l.play_id
  WHERE l.position IN ('QB', 'RB', 'FB', 'TE', 'WR')
)"""

PRESNAP_PLAYER_FRAMES_SQL = f"""
WITH {PRESNAP_CTES}
SELECT * EXCLUDE (position), position FROM pre
WHERE position IN ('QB', 'RB', 'FB', 'TE', 'WR')
"""

BALL_CTE = """
ball_ranked AS (
  SELECT t.game_id, t.play_id, CAST(t.time AS DATE) AS play_date, t.x, t.y,
         row_number() OVER (
           PARTITION BY t.game_id, t.play_id, CAST(t.time AS DATE)
           ORDER BY t.frame_id, t.x NULLS FIRST, t.y NULLS FIRST) AS rn
  FROM tracking t
  JOIN snaps s
    ON s.game_id = t.game_id AND s.play_id = t.play_id
   AND s.play_date = CAST(t.time AS DATE) AND t.frame_id < s.snap_frame
  WHERE t.time IS NOT NULL AND t.club = 'football'
),
ball AS (
  SELECT game_id, play_id, play_date, x AS ball_x, y AS ball_y FROM ball_ranked WHERE rn = 1
)"""

BALL_PRESNAP_POSITION_SQL = f"""
WITH {SNAPS_CTE},
{BALL_CTE}
SELECT * FROM ball
"""

LAST_PRESNAP_STATE_SQL = f"""
WITH {PRESNAP_CTES}
SELECT * FROM last_state WHERE position IN ('QB', 'RB', 'FB', 'TE', 'WR')
"""

PRESNAP_MOVEMENT_STATS_SQL = f"""
WITH {PRESNAP_CTES}
SELECT m.* FROM movement m
JOIN last_state l
  ON m.game_id = l.game_id AND m.play_id = l.play_id
 AND m.player_id = l.player_id AND m.play_date = l.play_date
WHERE l.position IN ('QB', 'RB', 'FB', 'TE', 'WR')
"""

MOTION_SHIFT_FLAGS_SQL = f"""
WITH {PRESNAP_CTES}
SELECT game_id, play_id, player_id, in_motion_num, shift_num FROM flags
"""

GOT_BALL_LABELS_SQL = f"""
WITH {PRESNAP_CTES}
SELECT game_id, play_id, player_id, label FROM flags
"""

BUILD_PLAYER_FEATURES_SQL = f"""
WITH {PRESNAP_CTES}
SELECT * EXCLUDE (label) FROM features
"""

BUILD_LABELLED_FEATURES_SQL = f"""
WITH {PRESNAP_CTES}
SELECT * FROM features
"""

DIRECTION_NORMALISED_FEATURES_SQL = f"""
WITH tracking AS (
  SELECT * REPLACE (
    CASE WHEN play_direction = 'left' THEN 120.0 - x ELSE x END AS x,
    CASE WHEN play_direction = 'left' THEN 160.0 / 3.0 - y ELSE y END AS y,
    CASE WHEN play_direction = 'left' THEN fmod(o + 180.0, 360.0) ELSE o END AS o,
    CASE WHEN play_direction = 'left' THEN fmod(dir + 180.0, 360.0) ELSE dir END AS dir)
  FROM main.tracking
),
{PRESNAP_CTES}
SELECT * FROM features
"""

REFERENCE_SQL = {
    "direction_normalised_features": DIRECTION_NORMALISED_FEATURES_SQL,
    "play_dates": PLAY_DATES_SQL,
    "plays_with_dates": PLAYS_WITH_DATES_SQL,
    "snap_frames": SNAP_FRAMES_SQL,
    "tag_before_snap": TAG_BEFORE_SNAP_SQL,
    "presnap_player_frames": PRESNAP_PLAYER_FRAMES_SQL,
    "ball_presnap_position": BALL_PRESNAP_POSITION_SQL,
    "last_presnap_state": LAST_PRESNAP_STATE_SQL,
    "presnap_movement_stats": PRESNAP_MOVEMENT_STATS_SQL,
    "motion_shift_flags": MOTION_SHIFT_FLAGS_SQL,
    "got_ball_labels": GOT_BALL_LABELS_SQL,
    "build_player_features": BUILD_PLAYER_FEATURES_SQL,
    "build_labelled_features": BUILD_LABELLED_FEATURES_SQL,
}
