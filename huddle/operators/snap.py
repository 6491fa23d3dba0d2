"""Play dates and snap detection.

A play-date is ``(game_id, play_id, play_date)`` where ``play_date`` is the
calendar date of a frame's time. A play whose frames cross midnight therefore
splits into two play-dates; only the date holding the snap gets pre-snap rows.
Rows without a time have no play-date and are ignored by every per-play-date job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.functions import play_date
from huddle.operators.joins import bounded_broadcast
from huddle.settings import BEFORE_SNAP, PLAY_DATE_KEY, PLAY_KEY, FeatureSpec

DEFAULT_SPEC = FeatureSpec()

# Largest snap table (one row per play-date) shipped whole to every task; above
# it the frames are joined to it by a shuffle join. A row takes about 100 bytes
# once hashed for the join, so the bound is about 200 MB per executor.
SNAP_BROADCAST_ROWS = 2_000_000


def with_play_date(tracking: DataFrame) -> DataFrame:
    """Append ``play_date`` = date of ``time`` (null when time is null)."""
    return tracking.withColumn("play_date", play_date("time"))


def timed_frames(tracking: DataFrame) -> DataFrame:
    """Tracking rows that have a time, with their ``play_date``."""
    return with_play_date(tracking.where(F.col("time").isNotNull()))


def play_dates(tracking: DataFrame) -> DataFrame:
    """Distinct ``(game_id, play_id, play_date)`` of rows with a time."""
    return timed_frames(tracking).select(*PLAY_DATE_KEY).distinct()


def attach_play_dates(plays: DataFrame, tracking: DataFrame) -> DataFrame:
    """Left-join each plays row to its play's tracking dates.

    One output row per plays row and date; a play without tracking keeps one row
    with a null ``play_date``. Repeated plays rows stay repeated.
    """
    dated = plays.join(play_dates(tracking), on=list(PLAY_KEY), how="left")
    return dated.select(*plays.columns, "play_date")


def event_frames(tracking: DataFrame, events: tuple[str, ...], column: str) -> DataFrame:
    """Smallest frame carrying one of ``events`` (exact match), per play-date.

    Only the event filter and four key columns are read, so the scan pushes the
    ``IN`` filter into parquet and the aggregate combines map-side before the
    shuffle: its output is one row per play-date however skewed the plays are.
    """
    return (
        timed_frames(tracking.where(F.col("event").isin(*events)))
        .groupBy(*PLAY_DATE_KEY)
        .agg(F.min("frame_id").alias(column))
    )


def snap_frames(tracking: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Smallest frame carrying a snap event, per play-date."""
    return event_frames(tracking, spec.snap_events, "snap_frame")


def play_keys(plays: DataFrame) -> DataFrame:
    """Distinct ``(game_id, play_id)`` of the plays table."""
    return plays.select(*PLAY_KEY).distinct()


def known_plays(df: DataFrame, plays: DataFrame) -> DataFrame:
    """Keep rows whose ``(game_id, play_id)`` appears in plays (a semi join)."""
    return df.join(play_keys(plays), on=list(PLAY_KEY), how="left_semi")


def snap_lookup(
    tracking: DataFrame,
    spec: FeatureSpec = DEFAULT_SPEC,
    max_broadcast_rows: int = SNAP_BROADCAST_ROWS,
    plays: DataFrame | None = None,
) -> DataFrame:
    """``snap_frames`` materialised once and broadcast when it is small enough.

    With ``plays`` only the snaps of known plays are kept, so an inner join
    with the lookup also drops the frames of unknown plays.

    The snap table is checkpointed (computed once, lineage cut) and its rows
    counted. Below the bound the frames never move: they join the broadcast
    table in place and are aggregated map-side. Above it, the join shuffles
    frames by play-date, and adaptive execution splits a hot play-date.
    """
    snaps = snap_frames(tracking, spec)
    return bounded_broadcast(snaps if plays is None else known_plays(snaps, plays), max_broadcast_rows, materialize=True)


def tag_before_snap(tracking: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Every timed row with ``play_date`` and ``frame_type``.

    ``frame_type`` is ``'before_snap'`` when the frame is strictly below its
    play-date's snap frame, else null (also when the play-date has no snap).
    """
    columns = [c for c in tracking.columns if c != "frame_type"]
    tagged = timed_frames(tracking.select(*columns)).join(snap_lookup(tracking, spec), on=list(PLAY_DATE_KEY), how="left")
    frame_type = F.when(F.col("frame_id") < F.col("snap_frame"), F.lit(BEFORE_SNAP))
    return tagged.select(*columns, "play_date", frame_type.alias("frame_type"))


def presnap_frames(
    tracking: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, rows: DataFrame | None = None, plays: DataFrame | None = None
) -> DataFrame:
    """Rows strictly before their play-date's snap frame, with ``play_date``.

    ``rows`` (default: all of ``tracking``) may be a filtered subset of the
    tracking rows; the snap frame is still found from every row of ``tracking``.
    Play-dates without a snap contribute nothing (inner join), nor, with
    ``plays``, do plays that are not in it.
    """
    subset = tracking if rows is None else rows
    joined = timed_frames(subset).join(snap_lookup(tracking, spec, plays=plays), on=list(PLAY_DATE_KEY), how="inner")
    return joined.where(F.col("frame_id") < F.col("snap_frame")).drop("snap_frame")
