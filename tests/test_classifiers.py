"""Comparison of classifiers, and run or pass by a model of other games; made-up rows where no folder is read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from huddle.modeling import classifiers, play_calls, workflow
from huddle.plans import model
from huddle.settings import FORMATION_MEASURES, PLAY_KEY, ForestSettings
from tests.compare import data_dir
from tests.test_metrics import brute_auc

SMALL = ForestSettings(num_trees=5, max_depth=3, min_instances_per_node=5)
DAY = dt.date(2024, 1, 1)


def test_position_rate_by_hand(spark):
    sides = workflow.with_sides(model.labelled_examples(spark, data_dir("odd")), SMALL, PLAY_KEY)
    found = {r.model: r for r in classifiers.compare_classifiers(sides, SMALL).collect()}
    rows = sides.collect()
    train, test = ([r for r in rows if r.split == side] for side in ("train", "test"))
    by_position = {}
    for r in train:
        by_position.setdefault(r.position, []).append(r.label)
    scores = [(sum(by_position.get(r.position, [0])) / len(by_position.get(r.position, [0])), r) for r in test]
    plays = {}
    for score, r in scores:
        plays.setdefault((r.game_id, r.play_id, r.play_date), []).append((-score, r.player_id, r.label))
    rule = found["position_rate"]
    assert set(found) == {"forest", "boosted_trees", "logistic_regression", "position_rate"}
    assert {(r.train_rows, r.test_rows, r.positives) for r in found.values()} == {(len(train), len(test), sum(r.label for r in test))}
    assert rule.roc_auc == pytest.approx(brute_auc([(score, r.label) for score, r in scores]))
    assert rule.hit_rate == pytest.approx(sum(min(rows)[2] for rows in plays.values()) / len(plays))
    assert all(0 <= r[c] <= 1 for r in found.values() for c in ("roc_auc", "pr_auc", "hit_rate"))
    no_positives = classifiers.compare_classifiers(sides.where("split = 'train' OR label = 0"), SMALL).collect()
    assert [(r.positives, r.roc_auc, r.pr_auc, r.hit_rate) for r in no_positives] == [(0, None, None, None)] * 4


def formations(spark, passes: dict[int, list[bool]]):
    """Rows per game; passes come from an empty backfield, and some predictors are null."""
    rows = [
        (game, k, DAY, *[float(k % 3)] * (len(FORMATION_MEASURES) - 1), None, "EMPTY" if is_pass else None, f"new in {game}", 1 + k % 4, None, is_pass)
        for game, plays in passes.items()
        for k, is_pass in enumerate(plays)
    ]
    measures = ", ".join(f"{c} double" for c in FORMATION_MEASURES)
    schema = f"game_id long, play_id int, play_date date, {measures}, offense_formation string, receiver_alignment string, down int, yards_to_go int"
    return spark.createDataFrame(rows, f"{schema}, is_pass boolean")


def probabilities(spark, passes):
    return {(r.game_id, r.play_id): r.pass_probability for r in play_calls.predict_run_or_pass(formations(spark, passes)).collect()}


def test_a_game_is_judged_by_other_games(spark):
    mixed = [k % 2 == 0 for k in range(20)]
    first = probabilities(spark, {1: mixed, 2: mixed, 3: mixed})
    assert len(first) == 60 and all(0 <= p <= 1 for p in first.values())
    assert all(first[game, 0] > first[game, 1] for game in (1, 2, 3))
    plain = formations(spark, {1: mixed, 2: mixed, 3: mixed})
    flipped = plain.withColumn("is_pass", F.when(F.col("game_id") == 1, F.lit(False)).otherwise(F.col("is_pass")))
    second = {(r.game_id, r.play_id): r.pass_probability for r in play_calls.predict_run_or_pass(flipped).collect()}
    assert all(first[1, k] == pytest.approx(second[1, k]) for k in range(20))


def test_games_without_both_outcomes_elsewhere(spark):
    mixed, runs = [True, False] * 5, [False] * 10
    found = probabilities(spark, {1: mixed, **{game: runs for game in range(2, 9)}})
    assert {game for (game, _), p in found.items() if p is None} == {1}
    assert set(probabilities(spark, {1: mixed}).values()) == {None}
    assert set(probabilities(spark, {1: runs, 2: runs}).values()) == {None}
    assert probabilities(spark, {1: mixed}).keys() == {(1, k) for k in range(10)}
