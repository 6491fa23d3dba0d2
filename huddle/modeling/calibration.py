"""Turning the forest's scores into probabilities that match how often players get the ball.

Class weights push the forest's scores up. An isotonic regression learns, from scores of
rows that the scoring model had not seen, which share of rows with such a score is
positive. It never changes the order of two scores.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.modeling import forest, split
from huddle.settings import PLAY_KEY, ForestSettings
from huddle.sources import union_by_name

FOLDS = 5
# Scores are rounded to so many digits before the regression, so it sees at most 10,001 rows.
DIGITS = 4


class CalibratedForest(NamedTuple):
    """A fitted forest and the regression of its scores."""

    model: PipelineModel
    calibration: IsotonicRegressionModel


def unseen_scores(train: DataFrame, settings: ForestSettings = ForestSettings(), folds: int = FOLDS) -> DataFrame:
    """``probability`` and label of training rows, each scored by a forest fitted without its play.

    A fold is left out when the rows outside it lack a label.
    """
    dealt = split.hash_folds(train, PLAY_KEY, folds, settings.seed).checkpoint()
    none = dealt.select(F.lit(0.0).alias("probability"), settings.label).where(F.lit(False))

    def score_fold(fold: int) -> DataFrame:
        others = dealt.where(F.col("fold") != fold)
        if not split.has_both_labels(others, settings.label):
            return none
        scored = forest.score(forest.fit_weighted(others, settings), dealt.where(F.col("fold") == fold))
        return scored.select("probability", settings.label)

    return union_by_name(forest.side_by_side([partial(score_fold, fold) for fold in range(folds)]))


def fit_calibration(scored: DataFrame, label: str = "label") -> IsotonicRegressionModel:
    """The never-falling function of ``probability`` that lies closest to the labels."""
    score = F.round("probability", DIGITS).alias("probability")
    shares = scored.groupBy(score).agg(F.avg(label).alias("share"), F.count("*").cast("double").alias("rows"))
    return IsotonicRegression(featuresCol="probability", labelCol="share", weightCol="rows", predictionCol="calibrated").fit(shares)


def fit_calibrated(train: DataFrame, settings: ForestSettings = ForestSettings(), model: PipelineModel | None = None, folds: int = FOLDS) -> CalibratedForest:
    """Fit the forest (unless given) on ``train`` and its calibration on left-out folds of it."""
    return CalibratedForest(model or forest.fit_weighted(train, settings), fit_calibration(unseen_scores(train, settings, folds), settings.label))


def save_calibrated(fitted: CalibratedForest, path: str) -> None:
    """Write the forest and its calibration below ``path``, which must not hold a model yet."""
    forest.save_model(fitted.model, f"{path}/forest")
    fitted.calibration.save(f"{path}/calibration")


def load_calibrated(path: str) -> CalibratedForest:
    """What ``save_calibrated`` wrote, ready for ``score_calibrated``."""
    return CalibratedForest(forest.load_model(f"{path}/forest"), IsotonicRegressionModel.load(f"{path}/calibration"))


def score_calibrated(fitted: CalibratedForest, df: DataFrame) -> DataFrame:
    """Add the forest's ``probability`` and the ``calibrated`` one."""
    return fitted.calibration.transform(forest.score(fitted.model, df).drop("prediction"))
