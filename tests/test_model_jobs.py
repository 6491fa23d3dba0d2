"""The model jobs on a real data set, checked against the laws they must obey."""

import pytest
from pyspark.sql import functions as F

from huddle.modeling import encoding
from huddle.plans import model
from tests.compare import data_dir
from tests.test_metrics import brute_auc


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_metrics_follow_from_scored_rows(spark, folder):
    scored = model.score_splits(spark, folder).collect()
    usable = encoding.complete_numerics(model.labelled_examples(spark, folder)).count()
    assert len(scored) == usable
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == float(r.probability > 0.5) for r in scored)
    summary = {r.split: r for r in model.train_and_evaluate_forest(spark, folder).collect()}
    assert sum(r.rows for r in summary.values()) == usable
    for side, r in summary.items():
        rows = [x for x in scored if x.split == side]
        tp = sum(1 for x in rows if x.label == 1.0 and x.prediction == 1.0)
        fn = sum(1 for x in rows if x.label == 1.0 and x.prediction == 0.0)
        assert (r.rows, r.positives, r.tp, r.fn) == (len(rows), tp + fn, tp, fn)
        assert r.roc_auc == pytest.approx(brute_auc([(x.probability, x.label) for x in rows]))


def test_forest_reports(spark, folder):
    summary = model.fit_weighted_forest(spark, folder).first()
    assert summary.num_trees == 200 and summary.max_tree_depth <= 10
    importance = model.feature_importance(spark, folder).collect()
    assert len(importance) == summary.num_features
    assert sum(r.importance for r in importance) == pytest.approx(1.0)
    tuned = model.tune_forest(spark, folder).collect()
    assert len(tuned) == 1 and tuned[0].chosen and 0.0 <= tuned[0].validation_auc <= 1.0


def test_cross_validation_folds_cover_training_rows(spark, folder):
    folds = model.cross_validate_forest(spark, folder).collect()
    training = model.training_rows(spark, folder).count()
    assert [r.fold for r in sorted(folds)] == [0, 1, 2]
    assert sum(r.test_rows for r in folds) == training
    assert all(r.train_rows + r.test_rows == training for r in folds)


def test_new_plays_are_scored(spark, folder):
    scored = model.score_new_plays(spark, folder)
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert scored.where(F.col("prediction") != (F.col("probability") > 0.5).cast("double")).count() == 0


def test_the_forest_beats_chance_on_enough_examples(spark):
    folder = data_dir("sf0.1")
    for job in (model.train_and_evaluate_forest, model.model_metrics_per_split):
        assert all(row.roc_auc > 0.5 for row in job(spark, folder).collect())
    means = model.score_splits(spark, folder).groupBy("split", "label").agg(F.avg("probability").alias("mean")).collect()
    means = {(row.split, row.label): row["mean"] for row in means}
    assert all(means[side, 1.0] > means[side, 0.0] for side in ("train", "test"))


def test_new_files_in_a_folder_are_noticed(spark, tmp_path):
    for name in ("tracking", "plays", "players", "player_play", "games"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = model.labelled_examples(spark, str(tmp_path)).count()
    spark.read.parquet(f"{data_dir('odd')}/tracking.parquet").write.mode("append").parquet(f"{tmp_path}/tracking.parquet")
    spark.read.parquet(f"{data_dir('odd')}/plays.parquet").write.mode("append").parquet(f"{tmp_path}/plays.parquet")
    assert model.labelled_examples(spark, str(tmp_path)).count() > before


def test_files_are_listed_and_not_read(spark, tmp_path):
    """A file without rows counts too."""
    for name in ("tracking", "plays", "players", "player_play"):
        spark.range(0).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert model.files_state(spark, str(tmp_path))[0] == 4
