"""Report jobs over plays, participation and the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.operators import features as feat
from huddle.operators import formation, frames, reports, tendencies
from huddle.plans.features import PRESNAP_CTES, SNAPS_CTE
from huddle.plans.formation import ARRANGEMENT_CTES
from huddle.sources import load_tables


def _labelled(t) -> DataFrame:
    return feat.build_labelled_features(t.tracking, t.plays, t.players, t.player_play)


def position_frame_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking rows per offensive skill position, all frames and pre-snap only."""
    t = load_tables(spark, data_dir)
    return reports.position_frame_counts(t.tracking, t.plays, t.players)


def formation_alignment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each formation and receiver alignment occur together."""
    return reports.formation_alignment_counts(load_tables(spark, data_dir).plays)


def team_motion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each team's plays, by formation, with pre-snap motion or a shift."""
    t = load_tables(spark, data_dir)
    return reports.team_motion_rates(t.plays, t.player_play)


def two_te_plays_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each offense fields exactly two tight ends before the snap."""
    t = load_tables(spark, data_dir)
    arranged = formation.arrangement(t.tracking, t.plays, t.players, t.player_play)
    return reports.two_te_plays_by_team(arranged, t.plays)


def ball_carrier_rate_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate at which each position gets the ball, by formation."""
    return reports.ball_carrier_rate_by_position(_labelled(load_tables(spark, data_dir)))


def player_presnap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season profile per skill player."""
    t = load_tables(spark, data_dir)
    return reports.player_presnap_profile(_labelled(t), t.players)


def weekly_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples and positives per season week."""
    t = load_tables(spark, data_dir)
    return reports.weekly_feature_counts(_labelled(t), t.games)


def presnap_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of pre-snap speed per position."""
    t = load_tables(spark, data_dir)
    return reports.presnap_speed_quantiles(frames.presnap_player_frames(t.tracking, t.plays, t.players))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many labelled examples have participation data behind their label."""
    t = load_tables(spark, data_dir)
    return reports.label_coverage(_labelled(t), t.player_play)


def team_formation_tendencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scouting report: which positions each offense gives the ball to, by formation."""
    t = load_tables(spark, data_dir)
    return tendencies.team_formation_tendencies(_labelled(t), t.plays)


def player_usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples with how often the player had got the ball in earlier games."""
    t = load_tables(spark, data_dir)
    return tendencies.player_usage_history(_labelled(t), t.player_play, t.games)


def snap_event_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two snap markers of each play-date agree."""
    return reports.snap_event_agreement(load_tables(spark, data_dir).tracking)


def route_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets and receptions per position and route run."""
    t = load_tables(spark, data_dir)
    return reports.route_outcome_rates(t.player_play, t.players)


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of each continuous feature per week and position."""
    t = load_tables(spark, data_dir)
    return reports.weekly_feature_drift(_labelled(t), t.games)


def motion_after_line_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill players' movement between the line set and the snap, beside their motion flags."""
    t = load_tables(spark, data_dir)
    return reports.motion_after_line_set(t.tracking, t.plays, t.players, t.player_play)


def snap_to_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames from the snap to the first handoff or pass, per play-date."""
    t = load_tables(spark, data_dir)
    return reports.snap_to_release(t.tracking, t.plays)


# Reference SQL (DuckDB dialect), written from the raw tables.

POSITION_FRAME_COUNTS_SQL = f"""
WITH {SNAPS_CTE}
SELECT pl.position, count(*) AS all_frames,
       count(*) FILTER (WHERE t.frame_id < s.snap_frame) AS presnap_frames
FROM tracking t
JOIN players pl ON pl.player_id = t.player_id
LEFT JOIN snaps s
  ON s.game_id = t.game_id AND s.play_id = t.play_id AND s.play_date = CAST(t.time AS DATE)
WHERE t.time IS NOT NULL AND t.club IS NOT NULL AND t.club <> 'football'
  AND t.player_id IS NOT NULL AND pl.position IN ('QB', 'RB', 'FB', 'TE', 'WR')
  AND EXISTS (SELECT 1 FROM plays p WHERE p.game_id = t.game_id AND p.play_id = t.play_id)
GROUP BY 1
"""

FORMATION_ALIGNMENT_COUNTS_SQL = """
SELECT offense_formation, receiver_alignment, count(DISTINCT (game_id, play_id)) AS plays
FROM plays GROUP BY 1, 2
"""

TEAM_MOTION_RATES_SQL = """
WITH p AS (SELECT DISTINCT game_id, play_id, possession_team, offense_formation FROM plays),
flags AS (
  SELECT p.game_id, p.play_id, p.possession_team, p.offense_formation,
         bool_or(coalesce(pp.in_motion_at_ball_snap, false)) AS motion,
         bool_or(coalesce(pp.shift_since_lineset, false)) AS shift
  FROM p
  LEFT JOIN player_play pp
    ON pp.game_id = p.game_id AND pp.play_id = p.play_id AND pp.team_abbr = p.possession_team
  GROUP BY 1, 2, 3, 4
)
SELECT possession_team, offense_formation, count(*) AS plays,
       count(*) FILTER (WHERE motion) AS motion_plays,
       count(*) FILTER (WHERE shift) AS shift_plays,
       (count(*) FILTER (WHERE motion))::DOUBLE / count(*) AS motion_rate
FROM flags GROUP BY 1, 2
"""

TWO_TE_PLAYS_BY_TEAM_SQL = f"""
WITH {ARRANGEMENT_CTES},
teams AS (SELECT DISTINCT game_id, play_id, possession_team FROM plays)
SELECT t.possession_team, count(*) AS plays,
       count(*) FILTER (WHERE a.num_tes = 2) AS two_te_plays,
       (count(*) FILTER (WHERE a.num_tes = 2))::DOUBLE / count(*) AS share
FROM arranged a JOIN teams t ON t.game_id = a.game_id AND t.play_id = a.play_id
GROUP BY 1
"""

BALL_CARRIER_RATE_BY_POSITION_SQL = f"""
WITH {PRESNAP_CTES}
SELECT position, offense_formation, count(*) AS rows,
       count(*) FILTER (WHERE label = 1) AS positives,
       (count(*) FILTER (WHERE label = 1))::DOUBLE / count(*) AS rate
FROM features GROUP BY 1, 2
"""

PLAYER_PRESNAP_PROFILE_SQL = f"""
WITH {PRESNAP_CTES}
SELECT f.player_id, pl.display_name, count(*) AS plays, avg(f.max_speed) AS avg_max_speed,
       avg(f.in_motion_num) AS motion_rate, avg(f.label) AS got_ball_rate
FROM features f LEFT JOIN players pl ON pl.player_id = f.player_id
GROUP BY 1, 2
"""

WEEKLY_FEATURE_COUNTS_SQL = f"""
WITH {PRESNAP_CTES}
SELECT g.week, count(DISTINCT (f.game_id, f.play_id, f.play_date)) AS plays, count(*) AS rows,
       count(*) FILTER (WHERE f.label = 1) AS positives
FROM features f LEFT JOIN games g ON g.game_id = f.game_id
GROUP BY 1
"""

LABEL_COVERAGE_SQL = f"""
WITH {PRESNAP_CTES},
cov AS (
  SELECT game_id, play_id, player_id,
         bool_or(was_targetted_receiver IS NULL OR had_rush_attempt IS NULL) AS null_outcome
  FROM player_play GROUP BY 1, 2, 3
)
SELECT count(*) AS feature_rows,
       count(c.player_id) AS with_participation,
       count(*) FILTER (WHERE f.label = 1) AS positives,
       count(*) FILTER (WHERE c.null_outcome) AS null_outcome
FROM features f
LEFT JOIN cov c ON c.game_id = f.game_id AND c.play_id = f.play_id AND c.player_id = f.player_id
"""

SNAP_EVENT_AGREEMENT_SQL = """
SELECT game_id, play_id, CAST(time AS DATE) AS play_date,
       min(frame_id) FILTER (WHERE event = 'ball_snap') AS ball_frame,
       min(frame_id) FILTER (WHERE event = 'autoevent_ballsnap') AS auto_frame,
       min(frame_id) FILTER (WHERE event = 'autoevent_ballsnap')
         - min(frame_id) FILTER (WHERE event = 'ball_snap') AS gap
FROM tracking
WHERE time IS NOT NULL AND event IN ('ball_snap', 'autoevent_ballsnap')
GROUP BY 1, 2, 3
"""

ROUTE_OUTCOME_RATES_SQL = """
WITH pp AS (
  SELECT DISTINCT ON (game_id, play_id, player_id) game_id, play_id, player_id, route_ran,
         was_targetted_receiver, had_pass_reception
  FROM player_play
),
pos AS (SELECT DISTINCT ON (player_id) player_id, position FROM players)
SELECT pos.position, pp.route_ran, count(*) AS player_plays,
       count(*) FILTER (WHERE was_targetted_receiver = 1) AS targets,
       count(*) FILTER (WHERE had_pass_reception = 1) AS receptions,
       (count(*) FILTER (WHERE was_targetted_receiver = 1))::DOUBLE / count(*) AS target_rate,
       CASE WHEN count(*) FILTER (WHERE was_targetted_receiver = 1) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE had_pass_reception = 1))::DOUBLE
                 / count(*) FILTER (WHERE was_targetted_receiver = 1) END::DOUBLE AS catch_rate
FROM pp LEFT JOIN pos ON pos.player_id = pp.player_id
GROUP BY 1, 2
"""

MOTION_AFTER_LINE_SET_SQL = f"""
WITH {SNAPS_CTE},
line_set AS (
  SELECT game_id, play_id, CAST(time AS DATE) AS play_date, min(frame_id) AS line_set_frame
  FROM tracking WHERE time IS NOT NULL AND event = 'line_set' GROUP BY 1, 2, 3
),
flags AS (
  SELECT game_id, play_id, player_id,
         max(CASE WHEN in_motion_at_ball_snap THEN 1.0 ELSE 0.0 END)::DOUBLE AS in_motion_num,
         max(CASE WHEN shift_since_lineset THEN 1.0 ELSE 0.0 END)::DOUBLE AS shift_num
  FROM player_play GROUP BY 1, 2, 3
),
moved AS (
  SELECT t.game_id, t.play_id, t.player_id, CAST(t.time AS DATE) AS play_date, pl.position,
         count(*) AS frames, sum(t.dis) AS motion_distance, max(t.s) AS top_speed
  FROM tracking t
  JOIN players pl ON pl.player_id = t.player_id
  JOIN line_set l ON l.game_id = t.game_id AND l.play_id = t.play_id AND l.play_date = CAST(t.time AS DATE)
  JOIN snaps s ON s.game_id = t.game_id AND s.play_id = t.play_id AND s.play_date = CAST(t.time AS DATE)
  WHERE t.time IS NOT NULL AND t.club IS NOT NULL AND t.club <> 'football' AND t.player_id IS NOT NULL
    AND pl.position IN ('QB', 'RB', 'FB', 'TE', 'WR')
    AND l.line_set_frame < s.snap_frame
    AND t.frame_id >= l.line_set_frame AND t.frame_id < s.snap_frame
    AND EXISTS (SELECT 1 FROM plays p WHERE p.game_id = t.game_id AND p.play_id = t.play_id)
  GROUP BY 1, 2, 3, 4, 5
)
SELECT m.game_id, m.play_id, m.player_id, m.play_date, m.position, m.frames, m.motion_distance,
       m.top_speed, coalesce(f.in_motion_num, 0.0::DOUBLE) AS in_motion_num,
       coalesce(f.shift_num, 0.0::DOUBLE) AS shift_num
FROM moved m
LEFT JOIN flags f ON f.game_id = m.game_id AND f.play_id = m.play_id AND f.player_id = m.player_id
"""

SNAP_TO_RELEASE_SQL = f"""
WITH {SNAPS_CTE},
releases AS (
  SELECT t.game_id, t.play_id, CAST(t.time AS DATE) AS play_date, t.frame_id, t.event,
         row_number() OVER (PARTITION BY t.game_id, t.play_id, CAST(t.time AS DATE)
                            ORDER BY t.frame_id, t.event) AS rn
  FROM tracking t
  JOIN snaps s ON s.game_id = t.game_id AND s.play_id = t.play_id AND s.play_date = CAST(t.time AS DATE)
  WHERE t.time IS NOT NULL AND t.event IN ('handoff', 'pass_thrown') AND t.frame_id >= s.snap_frame
),
ctx AS (SELECT DISTINCT game_id, play_id, offense_formation FROM plays)
SELECT s.game_id, s.play_id, s.play_date, c.offense_formation, s.snap_frame,
       r.frame_id AS release_frame, r.event AS release_event, r.frame_id - s.snap_frame AS frames_to_release
FROM snaps s
LEFT JOIN releases r
  ON r.game_id = s.game_id AND r.play_id = s.play_id AND r.play_date = s.play_date AND r.rn = 1
LEFT JOIN ctx c ON c.game_id = s.game_id AND c.play_id = s.play_id
"""

WEEKLY_FEATURE_DRIFT_SQL = f"""
WITH {PRESNAP_CTES},
weeks AS (SELECT DISTINCT ON (game_id) game_id, week FROM games)
SELECT w.week, f.position, count(*) AS rows,
       avg(f.final_x) AS mean_final_x, stddev_samp(f.final_x) AS sd_final_x,
       avg(f.final_y) AS mean_final_y, stddev_samp(f.final_y) AS sd_final_y,
       avg(f.mean_speed) AS mean_mean_speed, stddev_samp(f.mean_speed) AS sd_mean_speed,
       avg(f.max_speed) AS mean_max_speed, stddev_samp(f.max_speed) AS sd_max_speed,
       avg(f.mean_acceleration) AS mean_mean_acceleration, stddev_samp(f.mean_acceleration) AS sd_mean_acceleration,
       avg(f.max_acceleration) AS mean_max_acceleration, stddev_samp(f.max_acceleration) AS sd_max_acceleration,
       avg(f.total_distance) AS mean_total_distance, stddev_samp(f.total_distance) AS sd_total_distance,
       avg(f.mean_direction) AS mean_mean_direction, stddev_samp(f.mean_direction) AS sd_mean_direction,
       avg(f.change_in_direction) AS mean_change_in_direction, stddev_samp(f.change_in_direction) AS sd_change_in_direction
FROM features f LEFT JOIN weeks w ON w.game_id = f.game_id
GROUP BY 1, 2
"""

TEAM_FORMATION_TENDENCIES_SQL = f"""
WITH {PRESNAP_CTES},
teams AS (SELECT DISTINCT game_id, play_id, possession_team FROM plays),
rows AS (SELECT f.*, t.possession_team FROM features f LEFT JOIN teams t USING (game_id, play_id)),
groups AS (
  SELECT possession_team, offense_formation, receiver_alignment, count(DISTINCT (game_id, play_id, play_date)) AS plays
  FROM rows GROUP BY 1, 2, 3
),
positions AS (
  SELECT possession_team, offense_formation, receiver_alignment, position,
         count(DISTINCT CASE WHEN label = 1 THEN (game_id, play_id, play_date) END) AS got_ball_plays
  FROM rows GROUP BY 1, 2, 3, 4
)
SELECT p.possession_team, p.offense_formation, p.receiver_alignment, p.position, g.plays, p.got_ball_plays,
       p.got_ball_plays / g.plays AS share
FROM positions p JOIN groups g
  ON p.possession_team IS NOT DISTINCT FROM g.possession_team
 AND p.offense_formation IS NOT DISTINCT FROM g.offense_formation
 AND p.receiver_alignment IS NOT DISTINCT FROM g.receiver_alignment
"""

PLAYER_USAGE_HISTORY_SQL = f"""
WITH {PRESNAP_CTES},
used AS (SELECT u.player_id, u.label, g.game_date FROM flags u JOIN games g USING (game_id)),
dated AS (SELECT f.*, g.game_date FROM features f LEFT JOIN games g USING (game_id)),
keys AS (SELECT DISTINCT player_id, game_date FROM dated WHERE game_date IS NOT NULL),
history AS (
  SELECT k.player_id, k.game_date, count(u.player_id) AS prior_plays, coalesce(sum(u.label), 0)::BIGINT AS prior_got_ball
  FROM keys k LEFT JOIN used u ON u.player_id = k.player_id AND u.game_date < k.game_date GROUP BY 1, 2
)
SELECT d.game_id, d.play_id, d.player_id, d.play_date, h.prior_plays, h.prior_got_ball,
       CASE WHEN h.prior_plays > 0 THEN h.prior_got_ball / h.prior_plays END AS prior_rate, d.label
FROM dated d LEFT JOIN history h ON h.player_id = d.player_id AND h.game_date = d.game_date
"""

REFERENCE_SQL = {
    "team_formation_tendencies": TEAM_FORMATION_TENDENCIES_SQL,
    "player_usage_history": PLAYER_USAGE_HISTORY_SQL,
    "weekly_feature_drift": WEEKLY_FEATURE_DRIFT_SQL,
    "motion_after_line_set": MOTION_AFTER_LINE_SET_SQL,
    "snap_to_release": SNAP_TO_RELEASE_SQL,
    "snap_event_agreement": SNAP_EVENT_AGREEMENT_SQL,
    "route_outcome_rates": ROUTE_OUTCOME_RATES_SQL,
    "position_frame_counts": POSITION_FRAME_COUNTS_SQL,
    "formation_alignment_counts": FORMATION_ALIGNMENT_COUNTS_SQL,
    "team_motion_rates": TEAM_MOTION_RATES_SQL,
    "two_te_plays_by_team": TWO_TE_PLAYS_BY_TEAM_SQL,
    "ball_carrier_rate_by_position": BALL_CARRIER_RATE_BY_POSITION_SQL,
    "player_presnap_profile": PLAYER_PRESNAP_PROFILE_SQL,
    "weekly_feature_counts": WEEKLY_FEATURE_COUNTS_SQL,
    "label_coverage": LABEL_COVERAGE_SQL,
}
