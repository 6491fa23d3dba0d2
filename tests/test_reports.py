"""Approximate reports checked against their stated error bounds."""

import math

from huddle.plans import reports
from huddle.operators import frames
from huddle.sources import load_tables
from tests.compare import data_dir


def test_speed_quantiles_within_rank_tolerance(spark):
    folder = data_dir("odd")
    t = load_tables(spark, folder)
    out = {r.position: r for r in reports.presnap_speed_quantiles(spark, folder).collect()}
    rows = frames.presnap_player_frames(t.tracking, t.plays, t.players).where("s IS NOT NULL")
    values: dict[str, list[float]] = {}
    for r in rows.select("position", "s").collect():
        values.setdefault(r.position, []).append(r.s)
    assert set(out) == set(values)
    for position, speeds in values.items():
        speeds.sort()
        n = len(speeds)
        assert out[position]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = out[position][col]
            ranks = [i + 1 for i, s in enumerate(speeds) if s == value]
            assert ranks, f"{col} of {position} is not a speed of the group"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
