"""Per-play-date summaries of the offense's arrangement relative to the ball."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions import count_where
from huddle.operators.features import participation_summary, play_context, presnap_states_with_ball
from huddle.operators.snap import DEFAULT_SPEC
from huddle.settings import FEATURE_KEY, PARTICIPATION_KEY, PLAY_DATE_KEY, PLAY_KEY, FeatureSpec

SUMMARY_COLUMNS = (
    "game_id",
    "play_id",
    "play_date",
    "num_wr_left",
    "num_wr_right",
    "rb_avg_depth",
    "num_players_in_motion",
    "offense_horizontal_spread",
    "team_total_distance",
    "te_position_relative_to_ol",
    "offense_formation",
    "receiver_alignment",
)


def relative_to_ball(states: DataFrame, ball: DataFrame | None = None) -> DataFrame:
    """Add ``x_relative``/``y_relative`` = last position minus the ball's.

    ``states`` carries ``ball_x``/``ball_y`` already, or ``ball`` (one row per
    play-date) is left-joined. Null when the play-date has no pre-snap ball row
    or the position is null. Coordinates stay field-relative; play direction is
    not applied.
    """
    joined = states if ball is None else states.join(ball, on=list(PLAY_DATE_KEY), how="left")
    return joined.withColumn("x_relative", F.col("final_x") - F.col("ball_x")).withColumn(
        "y_relative", F.col("final_y") - F.col("ball_y")
    )


def relative_positions(tracking: DataFrame, plays: DataFrame, players: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Each skill player's last pre-snap position relative to the ball."""
    rel = relative_to_ball(presnap_states_with_ball(tracking, plays, players, spec.skill_positions, spec))
    return rel.select(*FEATURE_KEY, "position", "x_relative", "y_relative")


def arrangement(
    tracking: DataFrame,
    plays: DataFrame,
    players: DataFrame,
    player_play: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """All per-play-date arrangement measures in one aggregate.

    Last states are computed once for skill and line positions together. The
    skill rows are the feature rows; line rows only feed the line depth. The
    aggregate runs on one row per player and play-date, and only play-dates
    with feature rows are kept.
    """
    positions = tuple(spec.skill_positions) + tuple(p for p in spec.line_positions if p not in spec.skill_positions)
    rel = relative_to_ball(presnap_states_with_ball(tracking, plays, players, positions, spec))
    motion = participation_summary(player_play).select(*PARTICIPATION_KEY, "in_motion_num")
    rel = rel.join(motion, on=list(PARTICIPATION_KEY), how="left")

    skill = F.col("position").isin(*spec.skill_positions)
    line = F.col("position").isin(*spec.line_positions)
    position = F.col("position")
    x_rel, y_rel = F.col("x_relative"), F.col("y_relative")
    summary = rel.groupBy(*PLAY_DATE_KEY).agg(
        F.count_if(skill).alias("feature_rows"),
        count_where(skill & (position == "WR") & (y_rel < 0)).alias("num_wr_left"),
        count_where(skill & (position == "WR") & (y_rel > 0)).alias("num_wr_right"),
        F.avg(F.when(skill & (position == "RB"), x_rel)).alias("rb_avg_depth"),
        count_where(skill & (F.col("in_motion_num") == 1.0)).alias("num_players_in_motion"),
        (F.max(F.when(skill, y_rel)) - F.min(F.when(skill, y_rel))).alias("offense_horizontal_spread"),
        F.sum(F.when(skill, F.col("total_distance"))).alias("team_total_distance"),
        F.avg(F.when(skill & (position == "TE"), x_rel)).alias("avg_te_x"),
        F.avg(F.when(line, x_rel)).alias("avg_ol_x"),
        count_where(skill & (position == "TE")).alias("num_tes"),
    )
    summary = summary.where(F.col("feature_rows") > 0).drop("feature_rows")
    return summary.withColumn("te_position_relative_to_ol", F.col("avg_te_x") - F.col("avg_ol_x"))


def formation_summary(arranged: DataFrame, plays: DataFrame) -> DataFrame:
    """Arrangement measures plus the play's formation and alignment."""
    joined = arranged.join(play_context(plays), on=list(PLAY_KEY), how="left")
    return joined.select(*SUMMARY_COLUMNS)


def receiver_side_counts(arranged: DataFrame) -> DataFrame:
    return arranged.select(*PLAY_DATE_KEY, "num_wr_left", "num_wr_right", "num_players_in_motion")


def role_depth_means(arranged: DataFrame) -> DataFrame:
    return arranged.select(*PLAY_DATE_KEY, "rb_avg_depth", "avg_te_x", "avg_ol_x", "te_position_relative_to_ol")


def offense_extent(arranged: DataFrame) -> DataFrame:
    return arranged.select(*PLAY_DATE_KEY, "offense_horizontal_spread", "team_total_distance")


def two_tight_end_plays(arranged: DataFrame) -> DataFrame:
    """Play-dates whose feature rows hold exactly two tight ends."""
    return arranged.where(F.col("num_tes") == 2).select(*PLAY_DATE_KEY, "num_tes")
