"""Property checks of the ranking metrics against brute-force definitions."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from huddle.operators import metrics
from tests.test_metrics import brute_auc, brute_pr_auc

pairs_strategy = st.lists(
    st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 1.0]), st.sampled_from([0.0, 1.0])),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=pairs_strategy)
def test_auc_and_pr_auc_equal_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "score double, label double")
    ranked = metrics.score_counts(df, buckets=3)
    auc = metrics.auc_from_counts(ranked).first()["roc_auc"]
    pr = metrics.pr_auc_from_counts(ranked).first()["pr_auc"]
    expected_auc, expected_pr = brute_auc(pairs), brute_pr_auc(pairs)
    assert (auc is None) == (expected_auc is None)
    if expected_auc is not None:
        assert auc == pytest.approx(expected_auc)
    assert (pr is None) == (expected_pr is None)
    if expected_pr is not None:
        assert pr == pytest.approx(expected_pr)
