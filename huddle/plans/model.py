"""Model jobs: split, encode, weight, fit, tune, cross-validate and score.

The labelled feature table is computed once per data set and checkpointed to
the session's checkpoint folder, so every model step reads a materialised
table instead of re-running the feature joins. The table and the fitted models
are kept for the life of the Spark application, as long as the data folder's
files stay the same, so scoring jobs reuse the tuned forest. To score in another
application, save it with ``save_tuned_forest`` and pass its path to
``score_new_plays``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.modeling import calibration, classifiers, encoding, forest, play_calls, refresh, split, workflow
from huddle.operators import features as feat
from huddle.operators import formation, metrics, tendencies
from huddle.plans.features import PRESNAP_CTES
from huddle.session import new_work_dir
from huddle.settings import FEATURE_KEY, FORMATION_MEASURES, HISTORY_MEASURES, PLAY_DATE_KEY, PLAY_KEY, ForestSettings
from huddle.sources import load_tables, union_by_name
from huddle.sources.files import table_path

SETTINGS = ForestSettings()

_CACHE: dict[tuple, object] = {}


def files_state(spark: SparkSession, data_dir: str) -> tuple:
    """Number, size and newest change of the files behind the feature tables; the files are listed, not read."""
    files = [
        spark.read.format("binaryFile").load(table_path(data_dir, name)).select("path", "length", "modificationTime")
        for name in ("tracking", "plays", "players", "player_play")
    ]
    found = union_by_name(files).agg(F.count("*"), F.sum("length"), F.max("modificationTime")).first()
    return tuple(found)


def _memo(spark: SparkSession, kind: str, data_dir: str, settings: ForestSettings, build):
    key = (spark.sparkContext.applicationId, kind, data_dir, files_state(spark, data_dir), settings)
    if key not in _CACHE:
        _CACHE[key] = build()
    return _CACHE[key]


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table, materialised once (checkpointed)."""

    def build():
        t = load_tables(spark, data_dir)
        return feat.build_labelled_features(t.tracking, t.plays, t.players, t.player_play).checkpoint()

    return _memo(spark, "labelled", data_dir, SETTINGS, build)


def examples_with_sides(spark: SparkSession, data_dir: str, settings: ForestSettings = SETTINGS) -> DataFrame:
    """Labelled rows with complete numerics and their train/test side."""
    return workflow.with_sides(labelled_examples(spark, data_dir), settings)


def training_rows(spark: SparkSession, data_dir: str, settings: ForestSettings = SETTINGS) -> DataFrame:
    """The training side of the labelled rows with complete numerics."""
    return examples_with_sides(spark, data_dir, settings).where(F.col("split") == "train")


def training_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and percentages of the rows the forest was trained on."""
    return _trained(spark, data_dir).training_balance


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of positive and negative labelled examples."""
    return split.class_balance(labelled_examples(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the labelled examples."""
    return split.class_weights(labelled_examples(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str, settings: ForestSettings = SETTINGS) -> DataFrame:
    """Training or test side of every labelled example, from a hash of its key."""
    sides = split.hash_split(labelled_examples(spark, data_dir), FEATURE_KEY, settings.seed, settings.train_share)
    return sides.select(*FEATURE_KEY, "split")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of each formation, alignment and position value."""
    return encoding.category_index(labelled_examples(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str, settings: ForestSettings = SETTINGS) -> DataFrame:
    """Numerics and one-hot blocks of every labelled example with complete numerics.

    Category indexes are fitted on all labelled examples.
    """
    labelled = labelled_examples(spark, data_dir)
    fitted = encoding.fit_encoding(labelled, settings.categorical_features, settings.numeric_features)
    usable = encoding.complete_numerics(labelled, settings.numeric_features)
    vectors = encoding.feature_array(fitted.transform(usable))
    return vectors.select(*FEATURE_KEY, "features", "label")


def fitted_forest(spark: SparkSession, data_dir: str, settings: ForestSettings = SETTINGS):
    """The weighted forest fitted on all training rows (no validation split)."""
    return _memo(spark, "forest", data_dir, settings, lambda: forest.fit_weighted(training_rows(spark, data_dir, settings), settings))


def _trained(spark: SparkSession, data_dir: str, settings: ForestSettings = SETTINGS):
    """(tuned model, metrics per side), computed once per data set."""
    return _memo(spark, "tuned", data_dir, settings, lambda: workflow.train_and_evaluate(labelled_examples(spark, data_dir), settings))


def tuned_forest(spark: SparkSession, data_dir: str, settings: ForestSettings = SETTINGS):
    """The forest chosen by validation AUC and refitted on all training rows."""
    return _trained(spark, data_dir, settings).model


def fit_weighted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the weighted forest fitted on the training rows."""
    return forest.forest_summary(fitted_forest(spark, data_dir))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of each candidate setting and which one was chosen."""
    return forest.tuning_report(tuned_forest(spark, data_dir))


def best_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hyperparameters of the forest chosen by tuning."""
    return forest.chosen_params(tuned_forest(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity-based importance of every feature slot of the fitted forest."""
    return forest.feature_importance(fitted_forest(spark, data_dir), SETTINGS)


def score_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test examples scored by the tuned forest."""
    scored = forest.score(tuned_forest(spark, data_dir), examples_with_sides(spark, data_dir), SETTINGS.threshold)
    return scored.select(*FEATURE_KEY, "split", "label", "probability", "prediction")


def model_metrics_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, confusion counts, rates and exact ROC AUC of the tuned forest per side."""
    return _trained(spark, data_dir).metrics


def train_and_evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the weighted forest with tuning; report held-out and training metrics."""
    return _trained(spark, data_dir).metrics


def save_tuned_forest(spark: SparkSession, data_dir: str, path: str) -> None:
    """Train and tune on ``data_dir`` and write the model to ``path``."""
    forest.save_model(tuned_forest(spark, data_dir), path)


def score_new_plays(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Predict who gets the ball from pre-snap feature rows (labels not needed).

    The model is the one saved at ``model_path``, else the forest tuned on ``data_dir``.
    """
    t = load_tables(spark, data_dir)
    rows = feat.build_player_features(t.tracking, t.plays, t.players, t.player_play)
    rows = encoding.complete_numerics(rows, SETTINGS.numeric_features)
    model = forest.load_model(model_path) if model_path else tuned_forest(spark, data_dir)
    return forest.score(model, rows, SETTINGS.threshold).select(*FEATURE_KEY, "probability", "prediction")


def cross_validate_forest(spark: SparkSession, data_dir: str, k: int = 3, settings: ForestSettings = SETTINGS) -> DataFrame:
    """Exact ROC AUC of the weighted forest on each of ``k`` folds of the training rows.

    For each fold the encoders, class weights and forest are fitted on the
    other folds only. The folds' scores are evaluated together in one job.
    """
    train = split.hash_folds(training_rows(spark, data_dir, settings), FEATURE_KEY, k, settings.seed)
    train = train.checkpoint()
    scored_folds = []
    for fold in range(k):
        model = forest.fit_weighted(train.where(F.col("fold") != fold), settings)
        scored_folds.append(forest.score(model, train.where(F.col("fold") == fold), settings.threshold))
    scored = scored_folds[0]
    for other in scored_folds[1:]:
        scored = scored.unionByName(other)
    auc = metrics.roc_auc(scored, score="probability", by=("fold",))
    sizes = train.groupBy("fold").agg(F.count("*").alias("test_rows"))
    total = train.count()
    folds = spark.range(k).select(F.col("id").cast("int").alias("fold"))
    out = folds.join(sizes, on="fold", how="left").join(auc, on="fold", how="left")
    out = out.fillna(0, subset=["test_rows"])
    return out.select(
        "fold",
        (F.lit(total) - F.col("test_rows")).cast("bigint").alias("train_rows"),
        F.col("test_rows").cast("bigint"),
        "roc_auc",
    )


# Settings that ``search_forest_settings`` tries in all combinations.
SEARCHED = {"max_depth": [5, 10], "min_instances_per_node": [10, 50]}


def search_forest_settings(spark: SparkSession, data_dir: str, values: dict[str, list] = SEARCHED, folds: int = 3) -> DataFrame:
    """Cross-validate a grid of forest settings; refit, save and test the best."""
    path = f"{new_work_dir(spark, 'search_forest_settings')}/model"
    return workflow.search_settings(examples_with_sides(spark, data_dir), path, values, SETTINGS, folds)


def backtest_weekly_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a forest fitted on past weeks predicts the next, week by week."""
    games = load_tables(spark, data_dir).games
    return workflow.backtest_weeks(labelled_examples(spark, data_dir), games, new_work_dir(spark, "backtest_weekly_models"), SETTINGS)


def compare_feature_sets(spark: SparkSession, data_dir: str, settings: ForestSettings = SETTINGS) -> DataFrame:
    """Whether the offense's formation and the player's earlier games help to predict who gets the ball.

    Three forests learn from the same plays: from the player's own features, from these and the
    formation's measures, and from all of these and the player's history.
    """
    t, labelled = load_tables(spark, data_dir), labelled_examples(spark, data_dir)
    relative = formation.relative_positions(t.tracking, t.plays, t.players).drop("position")
    arranged = formation.arrangement(t.tracking, t.plays, t.players, t.player_play).select(*PLAY_DATE_KEY, *FORMATION_MEASURES)
    history = tendencies.player_usage_history(labelled, t.player_play, t.games).drop("label")
    rows = labelled.join(relative, list(FEATURE_KEY), "left").join(arranged, list(PLAY_DATE_KEY), "left").join(history, list(FEATURE_KEY), "left")
    rows, placed = encoding.mark_missing(rows, ("x_relative", "y_relative", *FORMATION_MEASURES))
    rows, used = encoding.mark_missing(rows, HISTORY_MEASURES)
    own = settings.numeric_features
    sets = {"player": own, "formation": own + placed, "history": own + placed + used}
    return workflow.compare_feature_sets(workflow.with_sides(rows, settings, PLAY_KEY), sets, settings)


def calibrate_ball_getter_probabilities(spark: SparkSession, data_dir: str, model_path: str | None = None, settings: ForestSettings = SETTINGS) -> DataFrame:
    """Score all examples with probabilities that match how often players get the ball.

    The forest and its calibration are saved to ``model_path`` (a fresh folder by default) and read
    back for scoring. Both probabilities are null when the training rows lack a label.
    """
    sides = examples_with_sides(spark, data_dir, settings)
    train = sides.where(F.col("split") == "train")
    columns = [*FEATURE_KEY, "split", "probability", "calibrated", "label"]
    if not split.has_both_labels(train, settings.label):
        unknown = F.lit(None).cast("double")
        return sides.withColumns({"probability": unknown, "calibrated": unknown}).select(*columns)
    path = model_path or f"{new_work_dir(spark, 'calibrated_forest')}/model"
    calibration.save_calibrated(calibration.fit_calibrated(train, settings, fitted_forest(spark, data_dir, settings)), path)
    return calibration.score_calibrated(calibration.load_calibrated(path), sides).select(*columns)


def compare_classifiers(spark: SparkSession, data_dir: str, settings: ForestSettings = SETTINGS) -> DataFrame:
    """The forest beside boosted trees, logistic regression and each position's rate, on the same unseen plays."""
    return classifiers.compare_classifiers(workflow.with_sides(labelled_examples(spark, data_dir), settings, PLAY_KEY), settings)


def predict_run_or_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each play is a pass, judged by the offense's arrangement before the snap."""
    t = load_tables(spark, data_dir)
    summary = formation.formation_summary(formation.arrangement(t.tracking, t.plays, t.players, t.player_play), t.plays)
    return play_calls.predict_run_or_pass(play_calls.with_outcomes(summary, t.plays))


def weekly_refresh(spark: SparkSession, data_dir: str, folder: str | None = None, settings: ForestSettings = SETTINGS) -> DataFrame:
    """Take in all weeks that ``folder`` (a fresh one by default) has not seen yet; report every week.

    See ``modeling.refresh`` for what lies in the folder.
    """
    return refresh.refresh_weeks(load_tables(spark, data_dir), folder or new_work_dir(spark, "weekly_refresh"), settings)


# Reference SQL (DuckDB dialect) for the model inputs that SQL can state.

CLASS_BALANCE_SQL = f"""
WITH {PRESNAP_CTES}
SELECT label, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM features GROUP BY label
"""

CLASS_WEIGHTS_SQL = f"""
WITH {PRESNAP_CTES}
SELECT label, count(*) AS rows, (sum(count(*)) OVER ())::DOUBLE / (2 * count(*)) AS weight
FROM features GROUP BY label
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {PRESNAP_CTES}
SELECT game_id, play_id, player_id, play_date,
       CASE WHEN ('0x' || substr(md5(concat_ws('|', '42', game_id, play_id, player_id, play_date)), 1, 8))::BIGINT
                 % 10000 < 8000 THEN 'train' ELSE 'test' END AS split
FROM features
"""

CATEGORY_CTES = f"""
{PRESNAP_CTES},
vals AS (
  SELECT 'offense_formation' AS column_name, offense_formation AS value FROM features
  UNION ALL SELECT 'receiver_alignment', receiver_alignment FROM features
  UNION ALL SELECT 'position', position FROM features
),
counts AS (SELECT column_name, value, count(*) AS rows FROM vals GROUP BY 1, 2),
seen AS (
  SELECT column_name, value, rows,
         (row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1)::INTEGER AS index
  FROM counts WHERE value IS NOT NULL
),
widths AS (SELECT column_name, count(*) AS n FROM seen GROUP BY 1)"""

CATEGORY_INDEX_SQL = f"""
WITH {CATEGORY_CTES}
SELECT column_name, value, rows, index FROM seen
UNION ALL
SELECT c.column_name, NULL AS value,
       (SELECT count(*) FROM vals v WHERE v.column_name = c.column_name AND v.value IS NULL) AS rows,
       (SELECT count(*) FROM seen s WHERE s.column_name = c.column_name)::INTEGER AS index
FROM (SELECT DISTINCT column_name FROM vals) c
"""

FEATURE_VECTORS_SQL = f"""
WITH {CATEGORY_CTES},
complete AS (
  SELECT * FROM features
  WHERE final_x IS NOT NULL AND final_y IS NOT NULL AND mean_speed IS NOT NULL
    AND max_speed IS NOT NULL AND mean_acceleration IS NOT NULL AND max_acceleration IS NOT NULL
    AND total_distance IS NOT NULL AND mean_direction IS NOT NULL AND change_in_direction IS NOT NULL
    AND shift_num IS NOT NULL AND in_motion_num IS NOT NULL
)
SELECT c.game_id, c.play_id, c.player_id, c.play_date,
       [c.final_x, c.final_y, c.mean_speed, c.max_speed, c.mean_acceleration, c.max_acceleration,
        c.total_distance, c.mean_direction, c.change_in_direction, c.shift_num, c.in_motion_num]
       || list_transform(range(coalesce((SELECT n FROM widths WHERE column_name = 'offense_formation'), 0)),
                         lambda i: CASE WHEN i = f.index THEN 1.0 ELSE 0.0 END::DOUBLE)
       || list_transform(range(coalesce((SELECT n FROM widths WHERE column_name = 'receiver_alignment'), 0)),
                         lambda i: CASE WHEN i = a.index THEN 1.0 ELSE 0.0 END::DOUBLE)
       || list_transform(range(coalesce((SELECT n FROM widths WHERE column_name = 'position'), 0)),
                         lambda i: CASE WHEN i = p.index THEN 1.0 ELSE 0.0 END::DOUBLE) AS features,
       c.label
FROM complete c
LEFT JOIN seen f ON f.column_name = 'offense_formation' AND f.value = c.offense_formation
LEFT JOIN seen a ON a.column_name = 'receiver_alignment' AND a.value = c.receiver_alignment
LEFT JOIN seen p ON p.column_name = 'position' AND p.value = c.position
"""

BEST_MODEL_PARAMS_SQL = """
SELECT 200::INTEGER AS num_trees, 10::INTEGER AS max_depth, 50::INTEGER AS min_instances_per_node,
       128::INTEGER AS max_bins, 'sqrt' AS feature_subset_strategy
"""

REFERENCE_SQL = {
    "class_balance": CLASS_BALANCE_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "category_index": CATEGORY_INDEX_SQL,
    "feature_vectors": FEATURE_VECTORS_SQL,
    "best_model_params": BEST_MODEL_PARAMS_SQL,
}
