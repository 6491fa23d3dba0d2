"""Jobs on empty inputs return empty (or null) results instead of failing."""

from huddle.operators import metrics


def test_metrics_on_no_rows(spark):
    df = spark.createDataFrame([], "score double, label double, prediction double")
    assert metrics.roc_auc(df).first()["roc_auc"] is None
    assert metrics.pr_auc(df).first()["pr_auc"] is None
    counts = metrics.with_rates(metrics.confusion_counts(df)).first()
    assert (counts.tp, counts.fp, counts.tn, counts.fn, counts.precision, counts.recall, counts.f1) == (0, 0, 0, 0, 0.0, 0.0, 0.0)
    sweep = metrics.threshold_sweep(df, [0.25, 0.5])
    assert [(r.threshold, r.tp, r.fp, r.tn, r.fn) for r in sweep.orderBy("threshold").collect()] == [(0.25, 0, 0, 0, 0), (0.5, 0, 0, 0, 0)]
