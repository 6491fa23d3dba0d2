"""The season as it arrives: clean a week's tracking, add its features, and keep the better model.

A refresh folder holds

* ``weeks``: one record per finished week, with its counts, areas and promoted model,
* ``quarantine``: rows that the feature jobs cannot use, with the reasons,
* ``labelled``: the labelled feature table,
* ``models``: the promoted models.

Every run writes below its own name, and a week counts once its record is there. A run that was
stopped is simply started again: finished weeks stay, and what the stopped run had written for
others is never read.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.modeling import encoding, forest, split
from huddle.operators import metrics, quality
from huddle.operators.features import FEATURE_COLUMNS, build_labelled_features
from huddle.operators.joins import bounded_broadcast
from huddle.settings import FEATURE_KEY, ForestSettings
from huddle.sources import Tables, union_by_name
from huddle.sources.incremental import read_if_exists, read_partitions, write_partitions

WEEK = ["season", "week"]
REPORT = (
    "season int, week int, tracking_rows long, quarantined_rows long, labelled_rows long, "
    "serving_auc double, candidate_auc double, promoted boolean"
)
RECORD = f"{REPORT}, run string, model_path string"
# Rows per task when a model is fitted.
FIT_ROWS = 20_000


def finished_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all finished weeks."""
    records = read_if_exists(spark, f"{folder}/weeks")
    return spark.createDataFrame([], RECORD) if records is None else records.drop("entry")


def season_features(spark: SparkSession, folder: str) -> DataFrame | None:
    """The labelled feature table of all finished weeks; None while it has no rows."""
    return _features(spark, folder, [tuple(row) for row in finished_weeks(spark, folder).select(*WEEK, "run").collect()])


def _features(spark: SparkSession, folder: str, weeks: list[tuple[int, int, str]]) -> DataFrame | None:
    """Labelled rows of some weeks, each with the run that took it in."""
    rows = read_partitions(spark, f"{folder}/labelled", ["run", *WEEK], [(run, season, week) for season, week, run in weeks])
    return None if rows is None else rows.select(*FEATURE_COLUMNS, "label")


def serving_model(spark: SparkSession, folder: str) -> PipelineModel | None:
    """The model promoted last, ready for ``forest.score``; None before the first promotion."""
    latest = finished_weeks(spark, folder).where("promoted").orderBy(*[F.desc(c) for c in WEEK]).first()
    return forest.load_model(latest.model_path) if latest else None


def take_in(t: Tables, folder: str, run: str, done: DataFrame) -> list[tuple[int, int, int, int]]:
    """Write the quarantined rows and the labelled features of all weeks not in ``done``.

    Returns their season, week, tracking rows and quarantined rows, in order. Tracking of games that
    ``games`` doesn't know is left out.
    """
    games = t.games.select("game_id", *WEEK).dropDuplicates(["game_id"])
    weeks = bounded_broadcast(games.join(done.select(*WEEK), WEEK, "left_anti"), materialize=True)
    arrived = quality.quarantine_reasons(t.tracking.join(weeks, "game_id"), t.plays, t.players)
    bad = F.size("reasons") > 0
    counts = arrived.groupBy(*WEEK).agg(F.count("*"), F.count_if(bad)).orderBy(*WEEK).collect()
    if counts:
        folders = ["run", *WEEK]
        write_partitions(arrived.where(bad).withColumn("run", F.lit(run)), f"{folder}/quarantine", folders)
        clean = arrived.where(~bad).drop("reasons", *WEEK)
        labelled = build_labelled_features(clean, t.plays, t.players, t.player_play).join(weeks, "game_id")
        write_partitions(labelled.withColumn("run", F.lit(run)), f"{folder}/labelled", folders)
    return [tuple(row) for row in counts]


def fit_candidate(examples: DataFrame, settings: ForestSettings = ForestSettings()) -> PipelineModel | None:
    """A forest fitted on the examples, or None when they lack a label.

    A forest samples rows by their place, so these are put in a fixed order: the same examples give
    the same model, however their files are cut.
    """
    if not split.has_both_labels(examples, settings.label):
        return None
    tasks = max(8, -(-examples.count() // FIT_ROWS))
    return forest.fit_weighted(examples.repartition(tasks, *FEATURE_KEY).sortWithinPartitions(*FEATURE_KEY), settings)


def _areas(models: list[PipelineModel | None], examples: DataFrame, settings: ForestSettings) -> list[float | None]:
    """Exact area under the ROC curve of each model on the examples, in one job; None without a model."""
    scored = [
        forest.score(model, examples).select(F.lit(k).alias("model"), settings.label, "probability")
        for k, model in enumerate(models)
        if model is not None
    ]
    if not scored:
        return [None] * len(models)
    found = metrics.roc_auc(union_by_name(scored), "probability", settings.label, ("model",)).collect()
    areas = {row.model: row.roc_auc for row in found}
    return [areas.get(k) for k in range(len(models))]


def refresh_weeks(t: Tables, folder: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Take in every week that has tracking and no record yet, and return the report of all weeks.

    For each week in order, a candidate is fitted on all earlier weeks. It and the model in service
    predict the week; the candidate serves from the next week on if it ranks better, or if no model
    serves yet. A finished week never changes, so a week must be complete when it is taken in.
    """
    spark = t.tracking.sparkSession
    finished = finished_weeks(spark, folder)
    records = {(row.season, row.week): row for row in finished.collect()}
    run = f"run-{uuid.uuid4().hex}"
    arrived = take_in(t, folder, run, finished)
    runs = {when: row.run for when, row in records.items()} | {(season, week): run for season, week, *_ in arrived}

    def fit_before(now: tuple[int, int]) -> PipelineModel | None:
        before = _features(spark, folder, [(*when, name) for when, name in runs.items() if when < now])
        return None if before is None else fit_candidate(encoding.complete_numerics(before, settings.numeric_features), settings)

    candidates = forest.side_by_side([partial(fit_before, (season, week)) for season, week, *_ in arrived])
    for (season, week, tracking_rows, quarantined_rows), candidate in zip(arrived, candidates, strict=True):
        now = _features(spark, folder, [(season, week, run)])
        past = {when: row for when, row in records.items() if when < (season, week)}
        promotions = [when for when, row in past.items() if row.promoted]
        serving = forest.load_model(past[max(promotions)].model_path) if promotions else None
        labelled, old, new = 0, None, None
        if now is not None:
            labelled, examples = now.count(), encoding.complete_numerics(now, settings.numeric_features)
            old, new = _areas([serving, candidate], examples, settings)
        better = old is not None and new is not None and new > old
        promoted, path = candidate is not None and (serving is None or better), None
        if promoted:
            path = f"{folder}/models/{run}/{season}-{week}"
            forest.save_model(candidate, path)
        row = (season, week, tracking_rows, quarantined_rows, labelled, old, new, promoted, run, path)
        record = spark.createDataFrame([row], RECORD)
        record.coalesce(1).write.mode("overwrite").parquet(f"{folder}/weeks/entry={season}-{week}")
        records[season, week] = record.first()
    columns = [c.split()[0] for c in REPORT.split(", ")]
    return finished_weeks(spark, folder).select(*columns).orderBy(*WEEK)
