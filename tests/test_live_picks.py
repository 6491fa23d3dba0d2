"""Live picks by a saved model: late rows, a stop and resume, and what a batch reads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from huddle.modeling import forest
from huddle.modeling.encoding import complete_numerics
from huddle.plans import model
from huddle.sources.incremental import LatestValues
from huddle.streaming import updaters
from tests.builders import frame, tracking_df
from tests.compare import assert_same_rows, data_dir
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def saved_model(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "forest")
    model.save_tuned_forest(spark, data_dir("odd"), path)
    return path


def test_equal_candidates_give_the_smallest_id(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, 1, 30, day, "WR", 0.5), (1, 1, 20, day, "TE", 0.5), (1, 1, 10, day, "QB", 0.4), (1, 2, 40, day, None, 0.0)]
    scored = spark.createDataFrame(rows, "game_id long, play_id int, player_id long, play_date date, position string, probability double")
    found = {tuple(row) for row in forest.top_candidates(scored).collect()}
    assert found == {(1, 1, day, 3, 20, "TE", 0.5), (1, 2, day, 1, 40, None, 0.0)}


def test_a_batch_reads_only_folders_that_hold_its_games(spark, tmp_path):
    """One game per batch, all in one bucket: each game's rows lie in the folders of its own batches."""
    stored = updaters.StoredRows(spark, str(tmp_path), buckets=1)
    for batch, game in enumerate([1, 2, 3, 4, 2]):
        rows = tracking_df(spark, [frame(game, 1, 10, batch, None, "AAA", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)])
        stored.write(rows, rows.select("game_id").distinct(), batch)
    found = stored.read(spark.createDataFrame([(2,)], "game_id long"))
    assert {(row.game_id, row.frame_id) for row in found.collect()} == {(2, 1), (2, 4)}
    assert {path.split("/")[-2] for path in found.inputFiles() if "/data/" in path} == {"batch=1", "batch=4"}
    assert stored.read(spark.createDataFrame([(9,)], "game_id long")) is None


def test_a_batch_is_stored_in_one_pass(spark, tmp_path):
    """Only games with needed rows are rebuilt, and the arriving rows are not copied."""
    rows = tracking_df(spark, [frame(game, 1, 10, 1, None, "AAA", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for game in (1, 2)])
    copied = []

    def keep(batch):
        copied.append(batch.is_cached)
        return batch.where("game_id = 1")

    def build(frames, games):
        return frames.join(games, "game_id").select("game_id", "frame_id")

    refresher = updaters.GameRefresher(spark, str(tmp_path), keep, build, ["game_id", "frame_id"])
    for batch in (0, 1, 1):
        refresher(rows.withColumn("frame_id", F.lit(batch)), batch)
    refresher(rows.where("game_id = 2"), 2)
    assert sorted(tuple(row) for row in refresher.current().collect()) == [(1, 0), (1, 1)]
    assert copied == [False] * 4


def test_latest_values_after_compaction(spark, tmp_path):
    table = LatestValues(spark, str(tmp_path), ["k"])
    for batch in range(5):
        table(spark.createDataFrame([(batch % 2, batch), (10 + batch, batch)], "k int, v int"), batch)
    before = table.current().collect()
    table.compact(3)
    after = table.current()
    assert sorted(after.collect()) == sorted(before)
    assert "(batch#" in plan_text(after) and " > 3)]" in plan_text(after).split("PartitionFilters:", 1)[1].splitlines()[0]
    table.compact(4)
    assert_same_rows(table.current(), spark.createDataFrame(before))
    table(spark.createDataFrame([(0, 99)], "k int, v int"), 5)
    assert table.current().where(F.col("k") == 0).first().v == 99
