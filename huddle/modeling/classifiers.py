"""Whether the forest is the right learner: other classifiers and a plain rule on the same plays."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.modeling import encoding, forest, split
from huddle.operators import metrics
from huddle.operators.joins import bounded_broadcast
from huddle.settings import FEATURE_KEY, PLAY_DATE_KEY, ForestSettings

POSITION_RATE = "position_rate"


def learners(settings: ForestSettings = ForestSettings()) -> dict[str, Estimator]:
    """The classifiers to compare, each on the ``features`` vector and the class weights."""
    inputs = {"featuresCol": "features", "labelCol": settings.label, "weightCol": forest.WEIGHT}
    boosted = GBTClassifier(
        **inputs, maxIter=20, maxDepth=4, minInstancesPerNode=settings.min_instances_per_node, seed=settings.seed, cacheNodeIds=True
    )
    return {
        "forest": forest.forest(settings),
        "boosted_trees": boosted,
        "logistic_regression": LogisticRegression(**inputs, regParam=0.01),
    }


def position_rates(train: DataFrame, test: DataFrame, label: str = "label") -> DataFrame:
    """``test`` with ``probability``: how often players of the position got the ball in ``train``."""
    rates = bounded_broadcast(train.groupBy("position").agg(F.avg(label).alias("probability")))
    return test.join(rates, "position", "left").fillna(0.0, subset=["probability"])


def score_with_each(train: DataFrame, test: DataFrame, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Test rows once per model, with its ``probability``; all that is learnt comes from ``train``.

    Categories are encoded once, and every classifier reads the stored vectors.
    """
    encoder = encoding.fit_encoding(train, settings.categorical_features, settings.numeric_features)
    fitted = encoder.transform(split.with_class_weight(train, settings.label, forest.WEIGHT))
    fitted = fitted.select("features", settings.label, forest.WEIGHT).checkpoint()
    columns = [*FEATURE_KEY, settings.label, "probability"]
    unseen = encoder.transform(test).select(*FEATURE_KEY, settings.label, "features").checkpoint()
    scored = [position_rates(train, test, settings.label).select(F.lit(POSITION_RATE).alias("model"), *columns)]
    for name, learner in learners(settings).items():
        result = learner.fit(fitted).transform(unseen).withColumn("probability", metrics.probability_of_one())
        scored.append(result.select(F.lit(name).alias("model"), *columns))
    return reduce(DataFrame.unionByName, scored)


def top_pick_rate(scored: DataFrame, label: str = "label", by: tuple[str, ...] = ("model",)) -> DataFrame:
    """``hit_rate``: the share of play-dates whose most probable player (of equal ones the smallest id) got the ball."""
    pick = F.max_by(label, F.struct("probability", -F.col("player_id"))).alias("hit")
    return scored.groupBy(*by, *PLAY_DATE_KEY).agg(pick).groupBy(*by).agg(F.avg(F.col("hit")).alias("hit_rate"))


def compare_classifiers(sides: DataFrame, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """One row per model: rows of both sides, positives to find, and how well the test side was ranked.

    ``sides`` comes from ``with_sides`` with the play key. The three measures are null when either
    side lacks a label.
    """
    label, spark = settings.label, sides.sparkSession
    sides = sides.checkpoint()
    train, test = (sides.where(F.col("split") == side) for side in ("train", "test"))
    positive = F.count_if((F.col("split") == "test") & (F.col(label) == 1))
    counts = sides.agg(F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "test"), positive).first()
    models = spark.createDataFrame(
        [(name, *counts) for name in (*learners(settings), POSITION_RATE)], "model string, train_rows long, test_rows long, positives long"
    )
    if not all(split.has_both_labels(rows, label) for rows in (train, test)):
        return models.withColumns({name: F.lit(None).cast("double") for name in ("roc_auc", "pr_auc", "hit_rate")})
    scored = score_with_each(train, test, settings).checkpoint()
    by = ("model",)
    ranked = metrics.score_counts(scored, "probability", label, by)
    measures = (metrics.auc_from_counts(ranked, by), metrics.pr_auc_from_counts(ranked, by), top_pick_rate(scored, label, by))
    return reduce(lambda left, right: left.join(right, "model"), measures, models)
