"""Class-weighted random forest: fitting, tuning, cross-validation, scoring."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit, TrainValidationSplitModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.modeling.encoding import encoding_stages, slot_names
from huddle.modeling.split import with_class_weight
from huddle.operators.metrics import probability_of_one
from huddle.settings import PLAY_DATE_KEY, ForestSettings

WEIGHT = "weight"
# Forests that are fitted side by side.
FITTED_TOGETHER = 3


def forest(settings: ForestSettings = ForestSettings()) -> RandomForestClassifier:
    """The weighted forest: gini impurity, bootstrap, full subsampling, seeded.

    Node ids are cached with the training rows (``cacheNodeIds``), which saves
    passing the trees to every task at each level; the fitted trees are the same.
    """
    return RandomForestClassifier(
        featuresCol="features",
        labelCol=settings.label,
        weightCol=WEIGHT,
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy=settings.feature_subset_strategy,
        minInstancesPerNode=settings.min_instances_per_node,
        impurity="gini",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=settings.seed,
        cacheNodeIds=True,
    )


def classifier_pipeline(settings: ForestSettings = ForestSettings()) -> tuple[Pipeline, RandomForestClassifier]:
    """Indexers, encoders, assembler and forest as one pipeline.

    Encoders are fitted inside the pipeline, so they only ever see the rows the
    pipeline is fitted on (training rows).
    """
    rf = forest(settings)
    stages = encoding_stages(settings.categorical_features, settings.numeric_features)
    return Pipeline(stages=[*stages, rf]), rf


# Settings that can be tuned, and the forest's parameter for each.
TUNABLE = {
    "num_trees": "numTrees",
    "max_depth": "maxDepth",
    "max_bins": "maxBins",
    "feature_subset_strategy": "featureSubsetStrategy",
    "min_instances_per_node": "minInstancesPerNode",
}


def param_grid(rf: RandomForestClassifier, settings: ForestSettings = ForestSettings(), values: dict[str, list] | None = None):
    """Every combination of ``values`` (a list per setting); settings not in it keep their value."""
    unknown = set(values or ()) - set(TUNABLE)
    if unknown:
        raise ValueError(f"settings that can't be tuned: {sorted(unknown)}")
    grid = ParamGridBuilder()
    for name, param in TUNABLE.items():
        grid.addGrid(rf.getParam(param), (values or {}).get(name, [getattr(settings, name)]))
    return grid.build()


def fit_weighted(train: DataFrame, settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """Fit encoders and the forest on ``train`` with balanced class weights."""
    pipeline, _ = classifier_pipeline(settings)
    return pipeline.fit(with_class_weight(train, settings.label, WEIGHT))


def side_by_side(jobs: list[Callable]) -> list:
    """The results of independent jobs, in order. A few run at a time, so that no core waits for the last tasks of one fit."""
    with ThreadPool(FITTED_TOGETHER) as pool:
        return pool.map(lambda job: job(), [inheritable_thread_target(job) for job in jobs], chunksize=1)


def tune(
    train: DataFrame,
    settings: ForestSettings = ForestSettings(),
    parallelism: int = 2,
    values: dict[str, list] | None = None,
) -> TrainValidationSplitModel:
    """Pick forest settings by validation ROC AUC, then refit on all of ``train``.

    The candidates are all combinations of ``values`` (see ``param_grid``).

    Class weights come from all training rows. Each candidate is fitted on
    ``validation_train_ratio`` of them (a seeded random share) and scored on
    the rest; the validation AUC uses Spark's binned evaluator.
    """
    pipeline, rf = classifier_pipeline(settings)
    evaluator = BinaryClassificationEvaluator(labelCol=settings.label, metricName="areaUnderROC")
    candidates = param_grid(rf, settings, values)
    weighted = with_class_weight(train, settings.label, WEIGHT)
    if len(candidates) == 1:
        return _validate_only(pipeline, candidates, evaluator, weighted, settings)
    tvs = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=candidates,
        evaluator=evaluator,
        trainRatio=settings.validation_train_ratio,
        parallelism=parallelism,
        seed=settings.seed,
    )
    return tvs.fit(weighted)


def _validate_only(pipeline: Pipeline, candidates: list[dict], evaluator: BinaryClassificationEvaluator, weighted: DataFrame, settings: ForestSettings) -> TrainValidationSplitModel:
    """What ``TrainValidationSplit`` returns for a single candidate. Its last fit need not wait for the validation."""
    drawn = weighted.withColumn("_drawn", F.rand(settings.seed))
    left_out = F.col("_drawn") >= settings.validation_train_ratio

    def validate() -> float:
        return evaluator.evaluate(pipeline.fit(drawn.where(~left_out), candidates[0]).transform(drawn.where(left_out)))

    area, model = side_by_side([validate, partial(pipeline.fit, weighted, candidates[0])])
    tuned = TrainValidationSplitModel(model, [area])
    for param, value in ((tuned.estimator, pipeline), (tuned.estimatorParamMaps, candidates), (tuned.evaluator, evaluator)):
        tuned.set(param, value)
    return tuned


def save_model(model: PipelineModel | TrainValidationSplitModel, path: str) -> None:
    """Write the fitted pipeline, encoders included, so that other sessions can score with it.

    ``path`` must not hold a model yet.
    """
    (model.bestModel if isinstance(model, TrainValidationSplitModel) else model).save(path)


def load_model(path: str) -> PipelineModel:
    """A pipeline written by ``save_model``, ready for ``score``."""
    return PipelineModel.load(path)


def forest_stage(model) -> RandomForestClassificationModel:
    """The fitted forest inside a pipeline or tuning model."""
    if isinstance(model, TrainValidationSplitModel):
        model = model.bestModel
    return model.stages[-1]


def encoding_of(model) -> PipelineModel:
    """The fitted encoding stages of a pipeline or tuning model."""
    if isinstance(model, TrainValidationSplitModel):
        model = model.bestModel
    return PipelineModel(stages=model.stages[:-1])


def score(model, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` = P(label 1) and ``prediction`` = probability > threshold."""
    scored = model.transform(df).withColumn("p1", probability_of_one("probability"))
    scored = scored.drop("probability", "prediction", "rawPrediction", "features")
    scored = scored.withColumnRenamed("p1", "probability")
    return scored.withColumn("prediction", (F.col("probability") > F.lit(threshold)).cast("double"))


PICK_COLUMNS = (*PLAY_DATE_KEY, "candidates", "player_id", "position", "probability")


def top_candidates(scored: DataFrame) -> DataFrame:
    """Per play-date the number of scored players and the most probable one; of equal ones the smallest id."""
    likeliest = F.max_by(F.struct("player_id", "position", "probability"), F.struct("probability", -F.col("player_id")))
    picks = scored.groupBy(*PLAY_DATE_KEY).agg(F.count("*").alias("candidates"), likeliest.alias("pick"))
    return picks.select(*PLAY_DATE_KEY, "candidates", "pick.player_id", "pick.position", "pick.probability")


def tuning_report(model: TrainValidationSplitModel) -> DataFrame:
    """One row per candidate: its settings, validation AUC and whether it was chosen."""
    metrics = list(model.validationMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = []
    for i, params in enumerate(model.getEstimatorParamMaps()):
        named = {p.name: v for p, v in params.items()}
        rows.append(
            (
                int(named["numTrees"]),
                int(named["maxDepth"]),
                int(named["maxBins"]),
                str(named["featureSubsetStrategy"]),
                int(named["minInstancesPerNode"]),
                float(metrics[i]),
                i == best,
            )
        )
    schema = (
        "num_trees int, max_depth int, max_bins int, feature_subset_strategy string, "
        "min_instances_per_node int, validation_auc double, chosen boolean"
    )
    return _session().createDataFrame(rows, schema)


def chosen_params(model) -> DataFrame:
    """The chosen forest's trees, depth, minimum leaf size, bins and subset strategy."""
    rf = forest_stage(model)
    row = (
        int(rf.getNumTrees),
        int(rf.getMaxDepth()),
        int(rf.getMinInstancesPerNode()),
        int(rf.getMaxBins()),
        str(rf.getFeatureSubsetStrategy()),
    )
    schema = "num_trees int, max_depth int, min_instances_per_node int, max_bins int, feature_subset_strategy string"
    return _session().createDataFrame([row], schema)


def forest_summary(model) -> DataFrame:
    """Trees, vector width, deepest tree and total nodes of the fitted forest."""
    rf = forest_stage(model)
    depth = max(tree.depth for tree in rf.trees)
    row = (int(rf.getNumTrees), int(rf.numFeatures), int(depth), int(rf.totalNumNodes))
    schema = "num_trees int, num_features int, max_tree_depth int, total_nodes bigint"
    return _session().createDataFrame([row], schema)


def feature_importance(model, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Mean impurity decrease share of every vector slot, named by feature."""
    rf = forest_stage(model)
    names = slot_names(encoding_of(model), settings.numeric_features)
    values = rf.featureImportances.toArray().tolist()
    if len(names) != len(values):
        raise ValueError(f"{len(names)} slot names for {len(values)} importances")
    return _session().createDataFrame(list(zip(names, map(float, values))), "feature string, importance double")


def _session() -> SparkSession:
    """The active session (fitted models keep no reference to it in Python)."""
    return SparkSession.getActiveSession()
