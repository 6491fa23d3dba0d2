"""The end-to-end model workflow on a labelled feature table."""

from __future__ import annotations

import itertools
import logging
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.ml.tuning import TrainValidationSplitModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.modeling import encoding, forest, split
from huddle.operators import metrics
from huddle.operators.joins import bounded_broadcast
from huddle.settings import FEATURE_KEY, PLAY_DATE_KEY, ForestSettings

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """The tuned model, its metrics per side, and the training rows' class balance."""

    model: TrainValidationSplitModel
    metrics: DataFrame
    training_balance: DataFrame


def with_sides(labelled: DataFrame, settings: ForestSettings = ForestSettings(), keys: tuple[str, ...] = FEATURE_KEY) -> DataFrame:
    """Rows with complete numeric features and their train/test side."""
    usable = encoding.complete_numerics(labelled, settings.numeric_features)
    return split.hash_split(usable, keys, settings.seed, settings.train_share)


def train_and_evaluate(
    labelled: DataFrame,
    settings: ForestSettings = ForestSettings(),
    keys: tuple[str, ...] = FEATURE_KEY,
) -> TrainingResult:
    """Split, weight, tune and fit the forest; return it with metrics per side.

    ``keys`` decide the side of a row (pass the play key to keep whole plays
    on one side). The class counts and percentages of the training rows are
    returned (and logged). The metrics table has one row per side: rows,
    positives, confusion counts at P(1) > threshold, precision, recall, F1 and
    exact ROC AUC.
    """
    sides = with_sides(labelled, settings, keys)
    train = sides.where(F.col("split") == "train")
    balance = split.class_balance(train, settings.label).orderBy(settings.label)
    rows = balance.collect()
    for row in rows:
        log.info("training rows with label %.0f: %d (%.2f%%)", row[settings.label], row["rows"], row["percent"])
    model = forest.tune(train, settings)
    # The forest runs once; both the counts and the AUC read its stored scores.
    scored = forest.score(model, sides, settings.threshold).select("split", settings.label, "probability", "prediction").checkpoint()
    summary = metrics.summarize(scored, label=settings.label, score="probability", by=("split",))
    stored = labelled.sparkSession.createDataFrame(rows, balance.schema)
    return TrainingResult(model, summary, stored)


def _auc(scored: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return metrics.roc_auc(scored, score="probability", by=by)


def search_settings(
    sides: DataFrame,
    model_path: str,
    values: dict[str, list],
    settings: ForestSettings = ForestSettings(),
    folds: int = 3,
    keys: tuple[str, ...] = FEATURE_KEY,
) -> DataFrame:
    """Cross-validate every combination of ``values``, refit the best and test it.

    ``sides`` comes from ``with_sides``. All combinations see the same folds of
    the training rows. A fold whose fitted or left-out rows lack a label is
    skipped. The first combination with the highest mean AUC is refitted on all
    training rows, saved to ``model_path`` and scored on the test side. Returns
    one row per combination.
    """
    sides = split.hash_folds(sides, keys, folds, settings.seed).checkpoint()
    train, test = (sides.where(F.col("split") == side) for side in ("train", "test"))
    parts = [(train.where(F.col("fold") != k), train.where(F.col("fold") == k)) for k in range(folds)]
    parts = [part for part in parts if all(split.has_both_labels(rows, settings.label) for rows in part)]
    candidates = [replace(settings, **dict(zip(values, chosen, strict=True))) for chosen in itertools.product(*values.values())]

    def area(candidate: ForestSettings, fitted: DataFrame, left_out: DataFrame) -> float:
        return _auc(forest.score(forest.fit_weighted(fitted, candidate), left_out)).first()[0]

    areas = iter(forest.side_by_side([partial(area, candidate, *part) for candidate in candidates for part in parts]))
    found = [(candidate, sum(next(areas) for _ in parts) / len(parts) if parts else None) for candidate in candidates]
    best = max(range(len(found)), key=lambda k: (found[k][1] is not None, found[k][1] or 0.0, -k))
    tested = None
    if split.has_both_labels(train, settings.label):
        model = forest.fit_weighted(train, found[best][0])
        forest.save_model(model, model_path)
        tested = _auc(forest.score(forest.load_model(model_path), test)).first()[0]
    rows = [
        (*(getattr(candidate, name) for name in forest.TUNABLE), area, k == best, tested if k == best else None)
        for k, (candidate, area) in enumerate(found)
    ]
    schema = "num_trees int, max_depth int, max_bins int, feature_subset_strategy string, min_instances_per_node int"
    return sides.sparkSession.createDataFrame(rows, f"{schema}, mean_auc double, chosen boolean, test_roc_auc double")


def backtest_weeks(examples: DataFrame, games: DataFrame, folder: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Predict each week with a forest fitted on all earlier weeks.

    Writes each week's model and scored rows below ``folder``, and reads both
    back. Returns one row per week but the first: rows fitted and scored,
    positives, exact AUC, and on how many play-dates the most probable player
    (of equal ones the smallest id) got the ball. Measures that need both
    labels are null without them.
    """
    weeks = bounded_broadcast(games.select("game_id", "season", "week").dropDuplicates(["game_id"]))
    rows = encoding.complete_numerics(examples, settings.numeric_features).join(weeks, "game_id").checkpoint()
    place = F.struct("season", "week")
    order = [tuple(row) for row in rows.select("season", "week").distinct().orderBy("season", "week").collect()]
    label = settings.label

    def predict(season: int, week: int) -> str:
        now = F.struct(F.lit(season).alias("season"), F.lit(week).alias("week"))
        fitted, scored = rows.where(place < now), rows.where(place == now)
        if split.has_both_labels(fitted, label):
            path = f"{folder}/models/season={season}/week={week}"
            forest.save_model(forest.fit_weighted(fitted, settings), path)
            scored = forest.score(forest.load_model(path), scored)
        else:
            scored = scored.withColumn("probability", F.lit(None).cast("double"))
        scored = scored.select("season", "week", *FEATURE_KEY, label, "probability").withColumn("train_rows", F.lit(fitted.count()))
        scored.write.mode("overwrite").parquet(f"{folder}/scores/{season}-{week}")
        return f"{folder}/scores/{season}-{week}"

    both = forest.side_by_side([partial(predict, *when) for when in order[1:]])
    keys = ["season", "week"]
    if not both:
        schema = "season int, week int, train_rows long, test_rows long, positives long, roc_auc double, plays long, top_pick_hits long, hit_rate double"
        return examples.sparkSession.createDataFrame([], schema)
    scored = examples.sparkSession.read.parquet(*both)
    totals = scored.groupBy(*keys).agg(
        F.first("train_rows").alias("train_rows"), F.count("*").alias("test_rows"), F.count_if(F.col(label) == 1).alias("positives")
    )
    top = F.max_by(label, F.struct("probability", -F.col("player_id"))).alias("hit")
    picks = scored.groupBy(*keys, *PLAY_DATE_KEY).agg(top, F.max("probability").alias("probability")).groupBy(*keys)
    hits = F.when(F.count("probability") > 0, F.count_if(F.col("hit") == 1)).alias("top_pick_hits")
    picks = picks.agg(F.count("*").alias("plays"), hits).withColumn("hit_rate", F.col("top_pick_hits") / F.col("plays"))
    area = _auc(scored.where("probability is not null"), tuple(keys))
    joined = totals.join(area, keys, "left").join(picks, keys)
    return joined.select(*keys, "train_rows", "test_rows", "positives", "roc_auc", "plays", "top_pick_hits", "hit_rate")


def compare_feature_sets(sides: DataFrame, feature_sets: dict[str, tuple[str, ...]], settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Train one forest per set of numeric features on the same rows, and test each on the same plays.

    ``sides`` comes from ``with_sides`` with the play key and holds the features of every set, of
    which none is null (see ``encoding.mark_missing``). Returns one row per set: ``feature_set,
    train_rows, test_rows, positives, roc_auc``, the area null when either side lacks a label.
    """
    sides = sides.checkpoint()
    train, test = (sides.where(F.col("split") == side) for side in ("train", "test"))
    positive = F.count_if((F.col("split") == "test") & (F.col(settings.label) == 1))
    counts = sides.agg(F.count_if(F.col("split") == "train"), F.count_if(F.col("split") == "test"), positive).first()
    usable = split.has_both_labels(train, settings.label)
    rows = []
    for name, numeric in feature_sets.items():
        chosen = replace(settings, numeric_features=numeric)
        area = _auc(forest.score(forest.fit_weighted(train, chosen), test)).first() if usable else None
        rows.append((name, *counts, area[0] if area else None))
    return sides.sparkSession.createDataFrame(rows, "feature_set string, train_rows long, test_rows long, positives long, roc_auc double")
