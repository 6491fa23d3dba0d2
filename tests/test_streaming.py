"""Streams over several files with late rows end equal to the batch jobs,
also when stopped part-way and resumed, and when a batch is replayed."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from huddle.operators import formation, quality, snap
from huddle.sources import load_tables
from huddle.streaming import jobs
from tests.compare import assert_same_rows, data_dir


def split_files(source: str, target: str, parts: int = 4) -> list[str]:
    """Deal tracking rows into files by a row hash, so every play arrives late in parts."""
    table = pq.read_table(source)
    key = (
        table.column("game_id").to_numpy() * 31
        + table.column("play_id").to_numpy() * 7
        + table.column("frame_id").to_numpy()
    )
    os.makedirs(target, exist_ok=True)
    paths = []
    for k in range(parts):
        path = os.path.join(target, f"part-{k:02d}.parquet")
        pq.write_table(table.filter(np.asarray(key % parts == k)), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def staged(tmp_path_factory):
    folder = data_dir("sf0.001")
    root = tmp_path_factory.mktemp("stream_source")
    files = split_files(os.path.join(folder, "tracking.parquet"), str(root / "all"))
    return folder, files


def run_in_two_goes(spark, tmp_path, files, start):
    """Process the first two files, stop, then resume after the rest arrive."""
    source = tmp_path / "incoming"
    source.mkdir(parents=True)
    for path in files[:2]:
        os.link(path, source / os.path.basename(path))
    first = start(str(source), str(tmp_path / "job"))
    for path in files[2:]:
        os.link(path, source / os.path.basename(path))
    second = start(str(source), str(tmp_path / "job"))
    return first, second


def same(a, b):
    assert_same_rows(a, b)


def test_snap_frames_stream(spark, tmp_path, staged):
    folder, files = staged
    t = load_tables(spark, folder)
    _, done = run_in_two_goes(spark, tmp_path, files, lambda src, root: jobs.snap_frames(spark, src, root, max_files_per_trigger=1))
    same(done.current(), snap.snap_frames(t.tracking))


def test_formation_summary_stream(spark, tmp_path, staged):
    folder, files = staged
    t = load_tables(spark, folder)
    _, done = run_in_two_goes(spark, tmp_path, files, lambda src, root: jobs.formation_summary(spark, src, root, t, max_files_per_trigger=2))
    expected = formation.formation_summary(formation.arrangement(t.tracking, t.plays, t.players, t.player_play), t.plays)
    same(done.current(), expected)


def test_dedupe_quarantine_counts_and_speed_streams(spark, tmp_path, staged):
    folder, files = staged
    t = load_tables(spark, folder)
    _, dedupe = run_in_two_goes(spark, tmp_path / "d", files, lambda s, r: jobs.dedupe_frames(spark, s, r, max_files_per_trigger=1))
    same(dedupe.current(), quality.dedupe_tracking(t.tracking))
    _, router = run_in_two_goes(spark, tmp_path / "q", files, lambda s, r: jobs.quarantine_rows(spark, s, r, t, max_files_per_trigger=1))
    bad, clean = quality.split_quarantine(t.tracking, t.plays, t.players)
    same(router.quarantined(), bad)
    same(router.clean(), clean)
    _, speed = run_in_two_goes(spark, tmp_path / "s", files, lambda s, r: jobs.player_max_speed(spark, s, r, max_files_per_trigger=1))
    players_only = t.tracking.where("club IS NOT NULL AND club <> 'football' AND player_id IS NOT NULL")
    same(speed.current(), players_only.groupBy("game_id", "player_id").agg(
        F.count("*").alias("frames"), F.max("s").alias("max_speed"), F.max("time").alias("last_time")
    ))
    _, counts = run_in_two_goes(spark, tmp_path / "c", files, lambda s, r: jobs.frame_counts_per_minute(spark, s, r, max_files_per_trigger=1))
    expected = (
        t.tracking.where("time IS NOT NULL")
        .groupBy("club", F.window("time", "1 minute").alias("w"))
        .agg(F.count("*").alias("frames"))
        .select("club", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "frames")
    )
    same(counts.current(), expected)


def test_replaying_a_batch_is_harmless(spark, tmp_path, staged):
    _, files = staged
    appender = jobs.updaters.DedupeAppender(spark, str(tmp_path / "table"), buckets=3)
    batches = [spark.read.parquet(p) for p in files]
    for i in (0, 1, 2, 3, 1, 3):
        appender(batches[i], i)
    same(appender.current(), spark.read.parquet(*files).distinct())


def test_continuous_trigger_processes_arrivals(spark, tmp_path, staged):
    folder, files = staged
    t = load_tables(spark, folder)
    source = tmp_path / "incoming"
    source.mkdir()
    for path in files:
        os.link(path, source / os.path.basename(path))
    running = jobs.player_max_speed(spark, str(source), str(tmp_path / "job"), max_files_per_trigger=2, available_now=False)
    try:
        running.query.processAllAvailable()
    finally:
        running.query.stop()
    expected = t.tracking.where("club <> 'football' AND player_id IS NOT NULL").groupBy("game_id", "player_id").count()
    got = {(r.game_id, r.player_id): r.frames for r in running.current().collect()}
    assert got == {(r.game_id, r.player_id): r["count"] for r in expected.collect()}
