"""Splitting, weighting, encoding and the forest on small made-up tables."""

import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from huddle.modeling import encoding, forest, split, workflow
from huddle.operators import metrics
from huddle.settings import ForestSettings


def test_category_index_example(spark):
    df = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "position string")
    got = {(r["value"], r["rows"], r["index"]) for r in encoding.category_index(df, ("position",)).collect()}
    assert got == {("b", 2, 0), ("a", 1, 1), ("c", 1, 2), (None, 1, 3)}


def test_one_hot_blocks_drop_the_null_slot(spark):
    train = spark.createDataFrame([("b",), ("b",), ("c",), ("a",), (None,)], "position string")
    stages = encoding.encoding_stages(("position",), numeric=(), output="features")
    from pyspark.ml import Pipeline

    model = Pipeline(stages=stages).fit(train)
    test = spark.createDataFrame([("b",), ("a",), ("c",), (None,), ("z",)], "position string")
    got = {r.position: r.v for r in model.transform(test).select("position", vector_to_array("features").alias("v")).collect()}
    assert got == {"b": [1.0, 0.0, 0.0], "a": [0.0, 1.0, 0.0], "c": [0.0, 0.0, 1.0], None: [0.0, 0.0, 0.0], "z": [0.0, 0.0, 0.0]}


def test_class_weights_example_and_missing_class(spark):
    df = spark.createDataFrame([(1.0,)] * 2 + [(0.0,)] * 8, "label double")
    w = {r.label: (r.rows, r.weight) for r in split.class_weights(df).collect()}
    assert w == {1.0: (2, 2.5), 0.0: (8, 0.625)}
    assert sum(rows * weight for rows, weight in w.values()) == pytest.approx(10)
    with pytest.raises(ValueError, match="both labels"):
        split.class_weights(spark.createDataFrame([(0.0,)] * 3, "label double"))


def test_hash_bucket_example(spark):
    df = spark.createDataFrame([(1, 1)], "a bigint, b int")
    assert df.select(split.hash_bucket(("a", "b"), 42).alias("b")).first()["b"] == 7870


def test_split_share_and_stability(spark):
    df = spark.range(20000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("j"))
    sides = split.hash_split(df, ("k", "j"), seed=42, train_share=0.8)
    share = sides.where("split = 'train'").count() / 20000
    assert 0.785 <= share <= 0.815
    again = split.hash_split(df.repartition(13, "j").orderBy(F.rand(1)), ("k", "j"), 42, 0.8)
    assert sorted(sides.collect()) == sorted(again.collect())


def test_folds_cover_rows_once(spark):
    df = spark.range(3000).select(F.col("id").alias("k"))
    folds = split.hash_folds(df, ("k",), k=3, seed=42)
    sizes = {r.fold: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert set(sizes) == {0, 1, 2} and sum(sizes.values()) == 3000
    assert all(abs(n - 1000) < 120 for n in sizes.values())


def planted_examples(spark, n=1200):
    """Made-up feature rows whose label depends on speed and position."""
    rng = random.Random(11)
    rows = []
    for i in range(n):
        position = rng.choice(["RB", "WR", "TE", "QB"])
        speed = rng.random() * 8
        p = 0.05 + (0.5 if position == "RB" else 0.0) + 0.04 * speed
        label = 1.0 if rng.random() < p else 0.0
        nums = [rng.random() * 100, rng.random() * 53, speed / 2, speed, rng.random(), rng.random() * 5,
                rng.random() * 3, rng.random() * 360, rng.random() * 360, float(rng.random() < 0.1), float(rng.random() < 0.2)]
        rows.append((i, *nums, rng.choice(["SHOTGUN", "EMPTY", None]), rng.choice(["2x2", "3x1"]), position, label))
    cols = ["k", *ForestSettings().numeric_features, "offense_formation", "receiver_alignment", "position", "label"]
    return spark.createDataFrame(rows, cols)


def test_weighted_forest_learns_planted_signal(spark):
    settings = ForestSettings(num_trees=20, max_depth=5, min_instances_per_node=5)
    data = split.hash_split(planted_examples(spark), ("k",), seed=42)
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    model = forest.fit_weighted(train, settings)
    scored = forest.score(model, test)
    stats = scored.agg(F.min("probability").alias("lo"), F.max("probability").alias("hi")).first()
    assert 0.0 <= stats.lo <= stats.hi <= 1.0
    assert scored.where((F.col("probability") > 0.5) != (F.col("prediction") == 1.0)).count() == 0
    assert metrics.roc_auc(scored, score="probability").first()["roc_auc"] > 0.6
    summary = forest.forest_summary(model).first()
    assert summary.num_features == 11 + 2 + 2 + 4
    importance = forest.feature_importance(model, settings).collect()
    assert len(importance) == summary.num_features
    assert sum(r.importance for r in importance) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in importance)


def test_tuning_reports_the_single_candidate(spark):
    settings = ForestSettings(num_trees=5, max_depth=3, min_instances_per_node=5)
    train = planted_examples(spark, 400)
    tuned = forest.tune(train, settings)
    report = forest.tuning_report(tuned).collect()
    assert len(report) == 1 and report[0].chosen and 0.0 <= report[0].validation_auc <= 1.0
    params = forest.chosen_params(tuned).first()
    assert (params.num_trees, params.max_depth, params.min_instances_per_node) == (5, 3, 5)


def test_a_saved_model_scores_the_same_and_a_grid_reports_every_point(spark, tmp_path):
    settings = ForestSettings(num_trees=5, max_depth=3, min_instances_per_node=5)
    data = planted_examples(spark)
    tuned = forest.tune(data, settings, values={"max_depth": [1, 3]})
    report = forest.tuning_report(tuned).collect()
    assert sorted(row.max_depth for row in report) == [1, 3] and sum(row.chosen for row in report) == 1
    path = str(tmp_path / "model")
    forest.save_model(tuned, path)
    scores = [forest.score(model, data).orderBy("k").select("probability").collect() for model in (tuned, forest.load_model(path))]
    assert scores[0] == scores[1]
    with pytest.raises(ValueError, match="can't be tuned"):
        forest.tune(data, settings, values={"depth": [1]})


def test_settings_search_and_weekly_backtest(spark, tmp_path):
    settings = ForestSettings(num_trees=10, max_depth=4, min_instances_per_node=5)
    examples = planted_examples(spark).select(
        "*",
        (F.col("k") % 30).alias("game_id"),
        F.floor(F.col("k") / 120).cast("int").alias("play_id"),
        F.col("k").alias("player_id"),
        F.lit("2026-09-10").cast("date").alias("play_date"),
    )
    searched = workflow.search_settings(workflow.with_sides(examples, settings), str(tmp_path / "best"), {"max_depth": [1, 4]}, settings).collect()
    chosen = [row for row in searched if row.chosen]
    assert len(searched) == 2 and len(chosen) == 1
    assert chosen[0].mean_auc == max(row.mean_auc for row in searched) and chosen[0].test_roc_auc > 0.55
    assert forest.forest_stage(forest.load_model(str(tmp_path / "best"))).getMaxDepth() == chosen[0].max_depth

    # Game 29 has no date; week 1 is only trained on.
    games = spark.createDataFrame([(g, 2026, 1 + g // 10) for g in range(29)], "game_id bigint, season int, week int")
    found = {row.week: row for row in workflow.backtest_weeks(examples, games, str(tmp_path / "weeks"), settings).collect()}
    assert set(found) == {2, 3}
    assert (found[2].train_rows, found[2].test_rows, found[3].train_rows, found[3].test_rows) == (400, 400, 800, 360)
    for week, row in found.items():
        scored = spark.read.parquet(str(tmp_path / "weeks" / "scores" / f"2026-{week}")).collect()
        best = {}
        for r in scored:
            key = (r.game_id, r.play_id)
            best[key] = max(best.get(key, (-1.0, 0, 0.0)), (r.probability, -r.player_id, r.label))
        assert (row.plays, row.top_pick_hits) == (len(best), sum(b[2] == 1 for b in best.values()))
        assert row.positives == sum(r.label == 1 for r in scored) and row.roc_auc > 0.55


def test_a_single_candidate_is_validated_while_the_forest_is_fitted(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(k, rng.random(), float(rng.random() < 0.4), "ab"[k % 2]) for k in range(400)]
    train = spark.createDataFrame(rows, "k int, x double, label double, kind string").checkpoint()
    small = ForestSettings(num_trees=5, max_depth=3, min_instances_per_node=5, numeric_features=("x",), categorical_features=("kind",))
    together, run = [], forest.side_by_side
    monkeypatch.setattr(forest, "side_by_side", lambda jobs: together.append(len(jobs)) or run(jobs))
    single = forest.tune(train, small)
    several = forest.tune(train, small, values={"max_depth": [3, 3]})
    assert together == [2]
    assert single.validationMetrics * 2 == pytest.approx(several.validationMetrics)
    assert forest.forest_stage(single).toDebugString.split("\n", 1)[1] == forest.forest_stage(several).toDebugString.split("\n", 1)[1]
    assert forest.tuning_report(single).count() == 1
