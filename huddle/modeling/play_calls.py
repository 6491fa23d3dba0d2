"""Run or pass: what the offense's arrangement gives away before the snap."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from huddle.modeling import encoding, forest, split
from huddle.settings import FORMATION_MEASURES, PLAY_DATE_KEY, PLAY_KEY

CATEGORIES = ("offense_formation", "receiver_alignment")
NUMBERS = (*FORMATION_MEASURES, "down", "yards_to_go")

# Games are dealt by a number below this, taken from their id alone.
HASHES = 2**32


def with_outcomes(summary: DataFrame, plays: DataFrame) -> DataFrame:
    """Formation rows with ``down``, ``yards_to_go`` and ``is_pass``; sacks and scrambles are passes."""
    situation = plays.select(*PLAY_KEY, "down", "yards_to_go", F.col("pass_result").isNotNull().alias("is_pass"))
    return summary.join(situation.dropDuplicates(list(PLAY_KEY)), list(PLAY_KEY), "left")


def game_ranges(rows: DataFrame, folds: int) -> list[tuple[int, int]]:
    """Ranges of ``bucket`` whose games can be scored by a model of all games outside.

    There are ``folds`` equal ranges to start with. Where the games outside lack runs or passes, the
    range is halved until they don't, or until it holds a single game, which then has no model. The
    choice for a game never looks at its own plays.
    """
    if not split.has_both_labels(rows, "is_pass"):
        return []
    edges = [HASHES * k // folds for k in range(folds + 1)]
    waiting, found = list(zip(edges, edges[1:])), []
    while waiting:
        low, high = waiting.pop()
        inside = (F.col("bucket") >= low) & (F.col("bucket") < high)
        game = F.when(inside, F.col("game_id"))
        first, last, outcomes = rows.agg(F.min(game), F.max(game), F.count_distinct(F.when(~inside, F.col("is_pass")))).first()
        if first is None:
            continue
        if outcomes == 2:
            found.append((low, high))
        elif first != last and high - low > 1:
            middle = (low + high) // 2
            waiting += [(low, middle), (middle, high)]
    return found


def predict_run_or_pass(rows: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """``pass_probability`` of every row of ``with_outcomes``, by a forest fitted on plays of other games.

    A missing number counts as 0 with a mark that it was missing; a missing or unseen category as no
    category. The probability is null where the other games lack runs or lack passes.
    """
    rows, numbers = encoding.mark_missing(rows, NUMBERS)
    rows = rows.withColumn("bucket", split.hash_bucket(("game_id",), seed, HASHES)).withColumn("label", F.col("is_pass").cast("double"))
    rows = rows.checkpoint()
    learner = RandomForestClassifier(numTrees=100, maxDepth=6, minInstancesPerNode=5, seed=seed, cacheNodeIds=True)
    pipeline = Pipeline(stages=[*encoding.encoding_stages(CATEGORIES, numbers), learner])
    scored, left = [], rows
    for low, high in game_ranges(rows, folds):
        inside = (F.col("bucket") >= low) & (F.col("bucket") < high)
        part = forest.score(pipeline.fit(rows.where(~inside)), rows.where(inside))
        scored.append(part.select(*PLAY_DATE_KEY, "is_pass", F.col("probability").alias("pass_probability")))
        left = left.where(~inside)
    scored.append(left.select(*PLAY_DATE_KEY, "is_pass", F.lit(None).cast("double").alias("pass_probability")))
    return reduce(DataFrame.unionByName, scored)
