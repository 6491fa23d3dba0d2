"""Formation jobs: where the offense stands relative to the ball before the snap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from huddle.operators import formation
from huddle.plans.features import BALL_CTE, PRESNAP_CTES
from huddle.sources import load_tables


def _arrangement(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return formation.arrangement(t.tracking, t.plays, t.players, t.player_play)


def relative_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each skill player's last pre-snap position relative to the ball."""
    t = load_tables(spark, data_dir)
    return formation.relative_positions(t.tracking, t.plays, t.players)


def receiver_side_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide receivers left and right of the ball, and players in motion."""
    return formation.receiver_side_counts(_arrangement(spark, data_dir))


def role_depth_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean depth of backs, tight ends and linemen, and the tight-end offset."""
    return formation.role_depth_means(_arrangement(spark, data_dir))


def offense_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Horizontal spread and total pre-snap distance of the offense."""
    return formation.offense_extent(_arrangement(spark, data_dir))


def build_formation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One arrangement summary per play-date, with formation and alignment."""
    t = load_tables(spark, data_dir)
    arranged = formation.arrangement(t.tracking, t.plays, t.players, t.player_play)
    return formation.formation_summary(arranged, t.plays)


def two_tight_end_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-dates that field exactly two tight ends among the feature rows."""
    return formation.two_tight_end_plays(_arrangement(spark, data_dir))


# Reference SQL (DuckDB dialect), written from the raw tables.

ARRANGEMENT_CTES = f"""
{PRESNAP_CTES},
{BALL_CTE},
rel AS (
  SELECT l.*, l.final_x - b.ball_x AS x_rel, l.final_y - b.ball_y AS y_rel
  FROM last_state l
  LEFT JOIN ball b
    ON b.game_id = l.game_id AND b.play_id = l.play_id AND b.play_date = l.play_date
),
skill AS (
  SELECT f.game_id, f.play_id, f.play_date,
         count(*) FILTER (WHERE f.position = 'WR' AND r.y_rel < 0) AS num_wr_left,
         count(*) FILTER (WHERE f.position = 'WR' AND r.y_rel > 0) AS num_wr_right,
         avg(r.x_rel) FILTER (WHERE f.position = 'RB') AS rb_avg_depth,
         count(*) FILTER (WHERE f.in_motion_num = 1) AS num_players_in_motion,
         max(r.y_rel) - min(r.y_rel) AS offense_horizontal_spread,
         sum(f.total_distance) AS team_total_distance,
         avg(r.x_rel) FILTER (WHERE f.position = 'TE') AS avg_te_x,
         count(*) FILTER (WHERE f.position = 'TE') AS num_tes
  FROM features f
  JOIN rel r
    ON r.game_id = f.game_id AND r.play_id = f.play_id
   AND r.player_id = f.player_id AND r.play_date = f.play_date
  GROUP BY 1, 2, 3
),
line AS (
  SELECT game_id, play_id, play_date, avg(x_rel) AS avg_ol_x
  FROM rel WHERE position IN ('C', 'G', 'T') GROUP BY 1, 2, 3
),
arranged AS (
  SELECT s.*, o.avg_ol_x, s.avg_te_x - o.avg_ol_x AS te_position_relative_to_ol
  FROM skill s
  LEFT JOIN line o
    ON o.game_id = s.game_id AND o.play_id = s.play_id AND o.play_date = s.play_date
)"""

RELATIVE_POSITIONS_SQL = f"""
WITH {ARRANGEMENT_CTES}
SELECT game_id, play_id, player_id, play_date, position, x_rel AS x_relative, y_rel AS y_relative
FROM rel WHERE position IN ('QB', 'RB', 'FB', 'TE', 'WR')
"""

RECEIVER_SIDE_COUNTS_SQL = f"""
WITH {ARRANGEMENT_CTES}
SELECT game_id, play_id, play_date, num_wr_left, num_wr_right, num_players_in_motion FROM arranged
"""

ROLE_DEPTH_MEANS_SQL = f"""
WITH {ARRANGEMENT_CTES}
SELECT game_id, play_id, play_date, rb_avg_depth, avg_te_x, avg_ol_x, te_position_relative_to_ol
FROM arranged
"""

OFFENSE_EXTENT_SQL = f"""
WITH {ARRANGEMENT_CTES}
SELECT game_id, play_id, play_date, offense_horizontal_spread, team_total_distance FROM arranged
"""

BUILD_FORMATION_SUMMARY_SQL = f"""
WITH {ARRANGEMENT_CTES}
SELECT a.game_id, a.play_id, a.play_date, a.num_wr_left, a.num_wr_right, a.rb_avg_depth,
       a.num_players_in_motion, a.offense_horizontal_spread, a.team_total_distance,
       a.te_position_relative_to_ol, c.offense_formation, c.receiver_alignment
FROM arranged a
LEFT JOIN ctx c ON c.game_id = a.game_id AND c.play_id = a.play_id
"""

TWO_TIGHT_END_PLAYS_SQL = f"""
WITH {ARRANGEMENT_CTES}
SELECT game_id, play_id, play_date, num_tes FROM arranged WHERE num_tes = 2
"""

REFERENCE_SQL = {
    "relative_positions": RELATIVE_POSITIONS_SQL,
    "receiver_side_counts": RECEIVER_SIDE_COUNTS_SQL,
    "role_depth_means": ROLE_DEPTH_MEANS_SQL,
    "offense_extent": OFFENSE_EXTENT_SQL,
    "build_formation_summary": BUILD_FORMATION_SUMMARY_SQL,
    "two_tight_end_plays": TWO_TIGHT_END_PLAYS_SQL,
}
