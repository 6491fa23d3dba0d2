"""Calibrated probabilities and the comparison of feature sets, on small made-up examples."""

import random

import pytest
from pyspark.sql import functions as F

from huddle.modeling import calibration, encoding, workflow
from huddle.settings import ForestSettings

SMALL = ForestSettings(num_trees=8, max_depth=4, min_instances_per_node=5, numeric_features=("near", "noise"), categorical_features=("position",))
SCHEMA = "game_id long, play_id int, player_id long, play_date date, near double, hint double, noise double, position string, label double"


def examples(spark, plays: int, chance=lambda near: near**4):
    """Players with a known chance to get the ball; ``hint`` knows the answer but is often null."""
    rng, rows = random.Random(4), []
    for play in range(plays):
        for player in range(5):
            near = rng.random()
            label = float(rng.random() < chance(near))
            hint = None if rng.random() < 0.5 else label
            rows.append((play // 20, play, player, None, near, hint, rng.random(), rng.choice(["WR", "TE", None]), label))
    return spark.createDataFrame(rows, SCHEMA)


def test_calibration_brings_probabilities_to_the_labels(spark, tmp_path):
    sides = workflow.with_sides(examples(spark, 400), SMALL).checkpoint()
    fitted = calibration.fit_calibrated(sides.where("split = 'train'"), SMALL, folds=3)
    calibration.save_calibrated(fitted, str(tmp_path / "model"))
    rows = calibration.score_calibrated(calibration.load_calibrated(str(tmp_path / "model")), sides.where("split = 'test'")).collect()
    error = {name: sum((row[name] - row["label"]) ** 2 for row in rows) for name in ("probability", "calibrated")}
    assert error["calibrated"] < 0.9 * error["probability"]
    assert sum(row["calibrated"] - row["label"] for row in rows) / len(rows) == pytest.approx(0, abs=0.1)
    ordered = [row["calibrated"] for row in sorted(rows, key=lambda row: row["probability"])]
    assert ordered == sorted(ordered) and 0 <= ordered[0] and ordered[-1] <= 1


def test_each_row_is_scored_by_a_forest_that_never_saw_its_play(spark):
    """A label that only the play number tells can't be learnt from other plays."""
    rows = examples(spark, 60).withColumn("near", F.col("play_id").cast("double")).withColumn("label", (F.hash("play_id") % 2 == 0).cast("double"))
    scored = calibration.unseen_scores(rows, SMALL, folds=4)
    assert scored.count() == 300
    assert scored.where("(probability > 0.5) = (label = 1)").count() < 240
    one_label = calibration.unseen_scores(rows.withColumn("label", F.lit(0.0)), SMALL, folds=4)
    assert one_label.isEmpty()


def test_useful_features_win_and_nulls_drop_no_row(spark):
    rows, hints = encoding.mark_missing(examples(spark, 300), ("hint",))
    assert hints == ("hint", "hint_missing")
    sides = workflow.with_sides(rows, SMALL, ("game_id", "play_id"))
    own = SMALL.numeric_features
    found = {row["feature_set"]: row for row in workflow.compare_feature_sets(sides, {"own": own, "more": own + hints}, SMALL).collect()}
    assert found["more"]["roc_auc"] > found["own"]["roc_auc"] + 0.05
    assert found["own"][1:4] == found["more"][1:4] and sum(found["own"][1:3]) == 1500
    assert sides.groupBy("game_id", "play_id").agg(F.count_distinct("split").alias("sides")).where("sides > 1").isEmpty()


def test_one_label_gives_no_area(spark):
    sides = workflow.with_sides(examples(spark, 20, lambda near: 0.0), SMALL, ("game_id", "play_id"))
    (row,) = workflow.compare_feature_sets(sides, {"own": SMALL.numeric_features}, SMALL).collect()
    assert row["roc_auc"] is None and row["train_rows"] + row["test_rows"] == 100 and row["positives"] == 0
