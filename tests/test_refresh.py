"""Weekly refresh: a stop and rerun, weeks that arrive later, and what lies in the folder."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from huddle.modeling import refresh
from huddle.settings import ForestSettings
from huddle.sources import load_tables
from tests.compare import assert_same_rows, data_dir

SMALL = ForestSettings(num_trees=5, max_depth=3, min_instances_per_node=2)


@pytest.fixture(scope="module")
def first_weeks(spark):
    """Tables of the first four weeks."""
    t = load_tables(spark, data_dir("odd"))
    return dataclasses.replace(t, games=t.games.where("week <= 4"))


@pytest.fixture(scope="module")
def whole_run(spark, first_weeks, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("season"))
    return folder, refresh.refresh_weeks(first_weeks, folder, SMALL).collect()


def test_promotions(spark, whole_run):
    folder, report = whole_run
    assert [r.week for r in report] == [1, 2, 3, 4]
    assert (report[0].candidate_auc, report[0].serving_auc, report[0].promoted) == (None, None, False)
    served = False
    for r in report[1:]:
        better = r.candidate_auc is not None and r.serving_auc is not None and r.candidate_auc > r.serving_auc
        assert r.promoted == (better if served else True)
        assert served or r.serving_auc is None
        served = True
    assert refresh.serving_model(spark, folder) is not None


def test_a_stopped_run_is_started_again_and_later_weeks_change_nothing(spark, first_weeks, whole_run, tmp_path, monkeypatch):
    early = dataclasses.replace(first_weeks, games=first_weeks.games.where("week <= 3"))
    with monkeypatch.context() as patch:
        patch.setattr(refresh.forest, "save_model", lambda model, path: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_weeks(early, str(tmp_path), SMALL)
    assert [r.week for r in refresh.finished_weeks(spark, str(tmp_path)).collect()] == [1]
    assert refresh.refresh_weeks(early, str(tmp_path), SMALL).collect() == whole_run[1][:3]
    assert refresh.refresh_weeks(first_weeks, str(tmp_path), SMALL).collect() == whole_run[1]
    assert_same_rows(refresh.season_features(spark, str(tmp_path)), refresh.season_features(spark, whole_run[0]))


def test_no_tracking(spark, first_weeks, tmp_path):
    empty = dataclasses.replace(first_weeks, tracking=first_weeks.tracking.where(F.lit(False)))
    assert refresh.refresh_weeks(empty, str(tmp_path), SMALL).collect() == []
    assert refresh.season_features(spark, str(tmp_path)) is None and refresh.serving_model(spark, str(tmp_path)) is None
