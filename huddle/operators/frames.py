"""Row-level selections of tracking: player rows, ball rows, pre-snap rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.joins import bounded_broadcast
from huddle.operators.snap import DEFAULT_SPEC, presnap_frames
from huddle.settings import PLAY_DATE_KEY, FeatureSpec


# Field size in yards: x runs along the field including end zones, y across it.
FIELD_LENGTH = 120.0
FIELD_WIDTH = 160.0 / 3.0


def normalise_direction(tracking: DataFrame) -> DataFrame:
    """Mirror plays whose offense moves left, so every offense moves toward +x.

    On rows with ``play_direction = 'left'``: ``x -> 120 - x``, ``y -> 53.33 - y``
    and headings turn by 180 degrees (``(o + 180) % 360``, same for ``dir``).
    Other rows are unchanged; a null direction leaves the row as it is.
    """
    left = F.col("play_direction") == F.lit("left")

    def flip(column, expr):
        return F.when(left, expr).otherwise(F.col(column)).alias(column)

    mirrored = {
        "x": flip("x", F.lit(FIELD_LENGTH) - F.col("x")),
        "y": flip("y", F.lit(FIELD_WIDTH) - F.col("y")),
        "o": flip("o", (F.col("o") + 180.0) % 360.0),
        "dir": flip("dir", (F.col("dir") + 180.0) % 360.0),
    }
    return tracking.select(*[mirrored.get(c, F.col(c)) for c in tracking.columns])


def is_player_row(spec: FeatureSpec = DEFAULT_SPEC):
    """Condition of a player row: a club other than the ball's, and a player id."""
    return (
        F.col("club").isNotNull()
        & (F.col("club") != F.lit(spec.ball_club))
        & F.col("player_id").isNotNull()
    )


def player_frames(tracking: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Tracking rows of players (drops ball rows, null clubs and null ids)."""
    return tracking.where(is_player_row(spec))


def ball_frames(tracking: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Tracking rows of the ball."""
    return tracking.where(F.col("club") == F.lit(spec.ball_club))


def player_positions(players: DataFrame, positions: tuple[str, ...]) -> DataFrame:
    """``(player_id, position)`` of players whose position is one of ``positions``.

    The player table is a dimension; it is broadcast after its size is checked.
    """
    kept = players.where(F.col("position").isin(*positions)).select("player_id", "position")
    return bounded_broadcast(kept)


def with_position(frames: DataFrame, players: DataFrame, positions: tuple[str, ...]) -> DataFrame:
    """Attach ``position``; rows of unknown players or other positions drop out."""
    return frames.join(player_positions(players, positions), on="player_id", how="inner")


def presnap_position_frames(
    tracking: DataFrame,
    players: DataFrame,
    positions: tuple[str, ...],
    spec: FeatureSpec = DEFAULT_SPEC,
    include_ball: bool = False,
    plays: DataFrame | None = None,
) -> DataFrame:
    """Pre-snap player rows of the given positions, with ``play_date`` and ``position``.

    Player filters and the (broadcast) position lookup run before the snap join,
    so only rows of wanted players reach the join. With ``include_ball`` the
    ball's rows come along with ``position`` = the ball's club value and a null
    ``player_id``, so one pass serves players and ball. With ``plays`` only its
    plays are kept, by filtering the snaps and not the frames.
    """
    if not include_ball:
        rows = with_position(player_frames(tracking, spec), players, positions)
        return presnap_frames(tracking, spec, rows=rows, plays=plays)
    is_ball = F.col("club") == F.lit(spec.ball_club)
    rows = tracking.where(is_player_row(spec) | is_ball)
    rows = rows.join(player_positions(players, positions), on="player_id", how="left")
    rows = rows.where(is_ball | F.col("position").isNotNull())
    rows = rows.withColumn("player_id", F.when(~is_ball, F.col("player_id"))).withColumn(
        "position", F.when(is_ball, F.lit(spec.ball_club)).otherwise(F.col("position"))
    )
    return presnap_frames(tracking, spec, rows=rows, plays=plays)


def presnap_player_frames(
    tracking: DataFrame,
    plays: DataFrame,
    players: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Pre-snap rows of offensive skill players on known plays, repeats kept."""
    frames = presnap_position_frames(tracking, players, spec.skill_positions, spec, plays=plays)
    return frames.select(*tracking.columns, "play_date", "position")


def ball_presnap_position(tracking: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Ball ``x``, ``y`` at its earliest pre-snap frame, per play-date.

    Ties on that frame resolve to the smallest ``(x, y)``, nulls first, via
    ``min(struct(frame_id, x, y))``, which aggregates map-side.
    """
    rows = presnap_frames(tracking, spec, rows=ball_frames(tracking, spec))
    first = F.min(F.struct("frame_id", "x", "y")).alias("first")
    return rows.groupBy(*PLAY_DATE_KEY).agg(first).select(
        *PLAY_DATE_KEY,
        F.col("first.x").alias("ball_x"),
        F.col("first.y").alias("ball_y"),
    )
