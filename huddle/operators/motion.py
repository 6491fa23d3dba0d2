"""When a player starts and stops moving, found in tracking alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.operators.frames import presnap_player_frames
from huddle.operators.joins import bounded_broadcast
from huddle.operators.snap import DEFAULT_SPEC, event_frames, snap_frames
from huddle.settings import FEATURE_KEY, PLAY_DATE_KEY, FeatureSpec

LINE_SET = "line_set"
# How much faster than before and after it a motion is, in yards a second.
LEAST_RISE = 1.0
# Totals of squares closer than this are equal.
_TIE = 1e-9
# Stretches of a series that are weighed at a time.
_WEIGHED = 1_000_000


def fastest_stretch(speeds: np.ndarray) -> tuple[int, int, float, float] | None:
    """First and last place of the stretch that best splits ``speeds`` into fast and slow, and both means.

    Best is the smallest total of squared deviations, inside from the inner mean and outside from
    the outer one; of equal totals the earliest start, then the earliest end. None without a
    stretch that is shorter than the series and faster than the rest.
    """
    count = len(speeds)
    middle = speeds.mean() if count else 0.0
    # Deviations from the overall mean keep the sums small, and sum to zero.
    sums = np.concatenate([[0.0], np.cumsum(speeds - middle)])
    squares = float(((speeds - middle) ** 2).sum())
    least, found = np.inf, []
    for first in range(0, count, max(1, _WEIGHED // max(count, 1))):
        start = np.arange(first, min(count, first + max(1, _WEIGHED // count)))[:, None]
        end = np.arange(count)[None, :]
        length = end - start + 1
        inside = sums[end + 1] - sums[start]
        outside = sums[-1] - inside
        fits = (length > 0) & (length < count)
        length = np.where(fits, length, 1)
        rest = np.maximum(count - length, 1)
        total = squares - inside**2 / length - outside**2 / rest
        total[~fits | (inside / length <= outside / rest)] = np.inf
        low = total.min()
        if low < least:
            least = low
        rows, columns = np.nonzero(total <= low + _TIE)
        if np.isfinite(low):
            found += zip(total[rows, columns], start[rows, 0], columns, strict=True)
    for total, start, end in found:
        if total <= least + _TIE:
            inner = speeds[start : end + 1]
            outer = np.concatenate([speeds[:start], speeds[end + 1 :]])
            return int(start), int(end), float(inner.mean()), float(outer.mean())
    return None


def _motions(least_rise: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, series in enumerate(batch.column("series")):
                frames = np.array([point["frame_id"] for point in series.as_py()], np.int32)
                stretch = fastest_stretch(np.array([point["s"] for point in series.as_py()], np.float64))
                if stretch and stretch[2] - stretch[3] >= least_rise:
                    rows.append(i)
                    found.append((frames[stretch[0]], frames[stretch[1]], stretch[2]))
            kept = batch.select([*FEATURE_KEY, "snap_frame"]).take(pa.array(rows, pa.int64()))
            start, end, speed = zip(*found, strict=True) if found else ((), (), ())
            columns = [pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(speed, pa.float64())]
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], [*kept.schema.names, "start_frame", "end_frame", "motion_speed"])

    return find


def motion_start_frames(
    tracking: DataFrame, plays: DataFrame, players: DataFrame, least_rise: float = LEAST_RISE, spec: FeatureSpec = DEFAULT_SPEC
) -> DataFrame:
    """When skill players start and stop moving between the line set and the snap.

    A player's speeds on the frames after the first ``line_set`` are split where they change most.
    Players whose fastest stretch is not at least ``least_rise`` yards a second faster than the
    rest stand still, or move steadily, and give no row. Frames without a speed are skipped, and
    of several rows of a frame the largest speed counts.
    """
    line_set = bounded_broadcast(event_frames(tracking, (LINE_SET,), "line_set_frame"), materialize=True)
    frames = presnap_player_frames(tracking, plays, players, spec).where("s is not null")
    per_frame = frames.join(line_set, list(PLAY_DATE_KEY)).where("frame_id > line_set_frame").groupBy(*FEATURE_KEY, "frame_id").agg(F.max("s").alias("s"))
    # One player's frames of one play: a few hundred numbers at most.
    series = per_frame.groupBy(*FEATURE_KEY).agg(F.array_sort(F.collect_list(F.struct("frame_id", "s"))).alias("series"))
    series = series.join(snap_frames(tracking, spec), list(PLAY_DATE_KEY)).select(*FEATURE_KEY, "snap_frame", "series")
    schema = "game_id long, play_id int, player_id long, play_date date, snap_frame int, start_frame int, end_frame int, motion_speed double"
    found = series.mapInArrow(_motions(least_rise), schema)
    return found.select(*FEATURE_KEY, "start_frame", "end_frame", "motion_speed", (F.col("snap_frame") - F.col("start_frame")).alias("frames_to_snap"))
