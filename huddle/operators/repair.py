"""Repair of tracking: one row per player or ball and frame, with gaps filled from neighbouring frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.operators.quality import TRACKING_KEY
from huddle.settings import PARTICIPATION_KEY, PLAY_KEY

# The name on the ball's rows, which have no player id.
BALL_NAME = "football"

REPAIRED_COLUMNS = (*TRACKING_KEY, "time", "club", "event", "x", "y", "s", "a", "dis", "dir", "repaired")


def settled_frames(tracking: DataFrame) -> DataFrame:
    """One row per object and tracked frame, with the conflicts between its rows settled.

    ``club`` is the one on most of the object's frames (of equal ones the smallest), ``place`` the
    largest ``(x, y)`` without nulls, and each other measure its largest value. Rows are shuffled once,
    by object; all later steps on one object's frames find them together.
    """
    place = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.struct("x", "y"))
    rows = tracking.where(F.col("player_id").isNotNull() | (F.col("display_name") == BALL_NAME)).withColumn("place", place)
    rows = rows.select(*TRACKING_KEY, "club", "place", "s", "a", "dis", "dir").repartition(*PARTICIPATION_KEY)
    largest = [F.max(c).alias(c) for c in ("place", "s", "a", "dis", "dir")]
    per_club = rows.groupBy(*TRACKING_KEY, "club").agg(*largest)
    usual = F.mode("club", True).over(Window.partitionBy(*PARTICIPATION_KEY))
    return per_club.withColumn("club", usual).groupBy(*TRACKING_KEY, "club").agg(*largest)


def _on_line(known: str, frame: Column, part: str = "") -> Column:
    """The value at ``frame``: the known one, else on the line between its neighbours, else null."""
    before, after = F.col(f"{known}_before"), F.col(f"{known}_after")
    start, end = F.col(f"{known}_before.value{part}"), F.col(f"{known}_after.value{part}")
    share = (frame - before["frame_id"]) / (after["frame_id"] - before["frame_id"])
    return F.when(before["frame_id"] == frame, start).otherwise(start + (end - start) * share)


def repair_tracking_frames(tracking: DataFrame) -> DataFrame:
    """Every frame of every player and ball, from its first to its last, exactly once.

    Missing positions, speeds, accelerations and distances lie on the straight line between the
    nearest frames that have them; headings are not filled. ``repaired`` marks rows with a filled
    value. Time and event come from any row of the play's frame. Windows hold one object of a play.
    """
    measures = ("place", "s", "a", "dis")
    forward = Window.partitionBy(*PARTICIPATION_KEY).orderBy("frame_id")
    # The next known value is the last one seen from the end, which takes one pass instead of one per row.
    backward = Window.partitionBy(*PARTICIPATION_KEY).orderBy(F.col("frame_id").desc())
    neighbours = {"next_frame": F.lead("frame_id").over(forward)}
    for name in measures:
        known = F.when(F.col(name).isNotNull(), F.struct("frame_id", F.col(name).alias("value")))
        neighbours[f"{name}_before"] = F.last(known, ignorenulls=True).over(forward.rowsBetween(Window.unboundedPreceding, 0))
        neighbours[f"{name}_after"] = F.last(known, ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, -1))
    tracked = settled_frames(tracking).withColumns(neighbours)
    until = F.coalesce(F.col("next_frame") - 1, F.col("frame_id"))
    frames = tracked.withColumn("frame", F.explode(F.sequence("frame_id", until)))

    frame = F.col("frame")
    filled = [(F.col(f"{m}_before")["frame_id"] != frame) & F.col(f"{m}_after").isNotNull() for m in measures]
    frames = frames.select(
        *PARTICIPATION_KEY,
        frame.alias("frame_id"),
        "club",
        _on_line("place", frame, ".x").alias("x"),
        _on_line("place", frame, ".y").alias("y"),
        *[_on_line(m, frame).alias(m) for m in ("s", "a", "dis")],
        F.when(F.col("frame_id") == frame, F.col("dir")).alias("dir"),
        F.greatest(*[F.coalesce(f, F.lit(False)) for f in filled]).alias("repaired"),
    )
    moments = tracking.groupBy(*PLAY_KEY, "frame_id").agg(F.min("time").alias("time"), F.min("event").alias("event"))
    return frames.join(moments, [*PLAY_KEY, "frame_id"], "left").select(*REPAIRED_COLUMNS)
