"""Metric jobs on hand-made scores, checked against brute-force definitions."""

import random

import pytest
from pyspark.sql import functions as F

from huddle.operators import metrics

PAIRS = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.5, 1.0), (0.3, 0.0), (0.3, 1.0), (0.2, 0.0), (0.1, 0.0)]


def scored(spark, pairs, group=None):
    rows = [(s, l, group(i) if group else "all") for i, (s, l) in enumerate(pairs)]
    return spark.createDataFrame(rows, "score double, label double, g string")


def brute_auc(pairs):
    pos = [s for s, l in pairs if l == 1.0]
    neg = [s for s, l in pairs if l == 0.0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def brute_pr_auc(pairs):
    p_total = sum(1 for _, l in pairs if l == 1.0)
    if p_total == 0:
        return None
    points = []
    for t in sorted({s for s, _ in pairs}, reverse=True):
        tp = sum(1 for s, l in pairs if s >= t and l == 1.0)
        fp = sum(1 for s, l in pairs if s >= t and l == 0.0)
        points.append((tp / p_total, tp / (tp + fp)))
    curve = [(0.0, points[0][1])] + points
    return sum((r1 - r0) * (p0 + p1) / 2 for (r0, p0), (r1, p1) in zip(curve, curve[1:]))


def test_example_auc_and_confusion(spark):
    df = scored(spark, PAIRS).withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    assert metrics.roc_auc(df).first()["roc_auc"] == pytest.approx(13 / 16)
    counts = metrics.with_rates(metrics.confusion_counts(df)).first()
    assert (counts.tp, counts.fp, counts.tn, counts.fn) == (2, 1, 3, 2)
    assert (counts.precision, counts.recall, counts.f1) == pytest.approx((2 / 3, 1 / 2, 4 / 7))


@pytest.mark.parametrize("threshold,expected", [(0.3, (4, 2, 2, 0, 2 / 3, 1.0, 0.8)), (0.95, (0, 0, 4, 4, 0.0, 0.0, 0.0))])
def test_threshold_rules(spark, threshold, expected):
    df = metrics.apply_threshold(scored(spark, PAIRS), "score", threshold)
    r = metrics.with_rates(metrics.confusion_counts(df)).first()
    assert (r.tp, r.fp, r.tn, r.fn) == expected[:4]
    assert (r.precision, r.recall, r.f1) == pytest.approx(expected[4:])


def test_ranking_metrics_match_brute_force_with_ties_and_groups(spark):
    rng = random.Random(7)
    pairs = []
    for _ in range(600):
        score = rng.choice([0.5, 0.5, 0.5, round(rng.random(), 2)])  # a hot tied score
        label = 1.0 if rng.random() < (0.2 + 0.5 * score) else 0.0
        pairs.append((score, label))

    def groups(i):
        return "a" if i % 3 else "b"

    df = scored(spark, pairs, groups)
    auc = {r.g: r.roc_auc for r in metrics.roc_auc(df, by=("g",)).collect()}
    pr = {r.g: r.pr_auc for r in metrics.pr_auc(df, by=("g",)).collect()}
    for g in ("a", "b"):
        sub = [p for i, p in enumerate(pairs) if groups(i) == g]
        assert auc[g] == pytest.approx(brute_auc(sub))
        assert pr[g] == pytest.approx(brute_pr_auc(sub))
    small = metrics.auc_from_counts(metrics.score_counts(df, by=("g",), buckets=4), ("g",))
    assert {r.g: r.roc_auc for r in small.collect()} == pytest.approx(auc)


def test_auc_is_null_for_one_class(spark):
    df = scored(spark, [(0.3, 0.0), (0.4, 0.0)])
    assert metrics.roc_auc(df).first()["roc_auc"] is None
    assert metrics.pr_auc(df).first()["pr_auc"] is None


def test_binned_auc_is_close_to_exact(spark):
    rng = random.Random(3)
    pairs = [(rng.random(), 1.0 if rng.random() < 0.3 else 0.0) for _ in range(5000)]
    df = scored(spark, pairs)
    exact = metrics.roc_auc(df).first()["roc_auc"]
    binned = metrics.binned_roc_auc(df, bins=1000).first()["roc_auc"]
    assert abs(binned - exact) <= 0.02 * exact


def test_threshold_sweep_matches_direct_counts(spark):
    rng = random.Random(5)
    pairs = [(round(rng.random(), 2), 1.0 if rng.random() < 0.4 else 0.0) for _ in range(400)]
    thresholds = [round(0.05 * i, 2) for i in range(1, 20)]
    got = {r.threshold: r for r in metrics.threshold_sweep(scored(spark, pairs), thresholds).collect()}
    assert len(got) == 19
    for t in thresholds:
        tp = sum(1 for s, l in pairs if s >= t and l == 1.0)
        fp = sum(1 for s, l in pairs if s >= t and l == 0.0)
        r = got[t]
        assert (r.tp, r.fp, r.tp + r.fn, r.fp + r.tn) == (tp, fp, sum(l for _, l in pairs), sum(1 - l for _, l in pairs))


def test_summarize_per_group(spark):
    df = scored(spark, PAIRS, lambda i: "x").withColumn("prediction", (F.col("score") > 0.5).cast("double"))
    r = metrics.summarize(df, by=("g",)).first()
    assert (r.rows, r.positives, r.tp, r.fn) == (8, 4, 2, 2)
    assert r.roc_auc == pytest.approx(13 / 16)


def test_each_score_is_computed_once(spark):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def scored(number):
        calls.add(1)
        return None if number == 9 else number / 10

    rows = spark.range(10).select(scored("id").alias("score"), (F.col("id") % 2).cast("double").alias("label"))
    pairs = [(n / 10, float(n % 2)) for n in range(9)]
    assert metrics.roc_auc(rows).first()[0] == pytest.approx(brute_auc(pairs))
    assert calls.value == 10
