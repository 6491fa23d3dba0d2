"""Constants and tunable settings shared by the feature and model jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Event values that mark the snap on a tracking row; matched exactly, so case
# and surrounding spaces matter.
SNAP_EVENTS = ("ball_snap", "autoevent_ballsnap")

# The club value carried by the ball's tracking rows.
BALL_CLUB = "football"

# Offensive skill positions that get a feature row.
SKILL_POSITIONS = ("QB", "RB", "FB", "TE", "WR")

# Offensive line positions, used as the reference depth for tight ends.
LINE_POSITIONS = ("C", "G", "T")

# Tag written on tracking rows that lie strictly before the snap frame.
BEFORE_SNAP = "before_snap"

# Numeric model inputs, in vector order.
NUMERIC_FEATURES = (
    "final_x",
    "final_y",
    "mean_speed",
    "max_speed",
    "mean_acceleration",
    "max_acceleration",
    "total_distance",
    "mean_direction",
    "change_in_direction",
    "shift_num",
    "in_motion_num",
)

# Categorical model inputs, one-hot encoded after the numerics, in this order.
CATEGORICAL_FEATURES = ("offense_formation", "receiver_alignment", "position")

# Numbers about the whole offense before the snap, and about the player's earlier games.
FORMATION_MEASURES = (
    "num_wr_left",
    "num_wr_right",
    "rb_avg_depth",
    "num_players_in_motion",
    "offense_horizontal_spread",
    "team_total_distance",
    "te_position_relative_to_ol",
)
HISTORY_MEASURES = ("prior_plays", "prior_got_ball", "prior_rate")

# Keys of the per-play-date and per-player-play-date tables.
PLAY_KEY = ("game_id", "play_id")
PLAY_DATE_KEY = ("game_id", "play_id", "play_date")
PARTICIPATION_KEY = ("game_id", "play_id", "player_id")
FEATURE_KEY = ("game_id", "play_id", "player_id", "play_date")


@dataclass(frozen=True)
class FeatureSpec:
    """Which events mark the snap and which positions get feature rows."""

    snap_events: tuple[str, ...] = SNAP_EVENTS
    ball_club: str = BALL_CLUB
    skill_positions: tuple[str, ...] = SKILL_POSITIONS
    line_positions: tuple[str, ...] = LINE_POSITIONS


@dataclass(frozen=True)
class ForestSettings:
    """Random forest and validation settings of the ball-carrier model."""

    num_trees: int = 200
    max_depth: int = 10
    max_bins: int = 128
    feature_subset_strategy: str = "sqrt"
    min_instances_per_node: int = 50
    seed: int = 42
    train_share: float = 0.8
    validation_train_ratio: float = 0.8
    threshold: float = 0.5
    numeric_features: tuple[str, ...] = NUMERIC_FEATURES
    categorical_features: tuple[str, ...] = CATEGORICAL_FEATURES
    label: str = "label"
