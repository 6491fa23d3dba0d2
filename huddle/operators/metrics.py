"""Binary classification metrics as DataFrame aggregates.

Everything is computed with grouped aggregates, so metrics for many groups
(splits, positions, folds) come out of one job. Ranking metrics work on the
distinct scores only: each distinct score carries its positive and negative
counts, and the counts of lower scores come from a two-level prefix sum. Scores
are first split into contiguous buckets of balanced size, bucket totals are
prefix-summed over the (small) bucket table, and rows are prefix-summed inside
their bucket. No step orders all scores in a single task, and a score value
shared by a third of all rows is still a single row after the first aggregate.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.functions import count_where, f1_score, ratio_or_zero

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """tp, fp, tn, fn per group (one row without ``by``)."""
    pos, hit = F.col(label) == 1.0, F.col(prediction) == 1.0
    aggs = [
        count_where(pos & hit).alias("tp"),
        count_where(~pos & hit).alias("fp"),
        count_where(~pos & ~hit).alias("tn"),
        count_where(pos & ~hit).alias("fn"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to confusion counts; 0 where undefined."""
    precision = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))
    return (
        counts.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("f1", f1_score(F.col("precision"), F.col("recall")))
    )


def apply_threshold(df: DataFrame, score: str = "score", threshold: float = 0.3, output: str = "prediction") -> DataFrame:
    """Predict 1.0 when ``score`` is at or above ``threshold``, else 0.0."""
    return df.withColumn(output, (F.col(score) >= F.lit(threshold)).cast("double"))


# Distinct scores per bucket that the in-bucket prefix sum aims for, and the
# bounds on the number of buckets.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS, MAX_BUCKETS = 16, 10_000


def score_counts(df: DataFrame, score: str = "score", label: str = "label", by: tuple[str, ...] = (), buckets: int | None = None) -> DataFrame:
    """Per group and distinct score: pos, neg, pos_below, neg_below, P and N.

    ``pos_below``/``neg_below`` count rows of the group with a strictly lower
    score; ``P``/``N`` are the group's totals. Rows with a null score or label
    are ignored. By default the number of buckets grows with the number of
    distinct scores, so a bucket holds about ``ROWS_PER_BUCKET`` of them.
    """
    is_pos = F.col(label) == 1.0
    # Null scores go once the counts are stored: a filter up here would compute each row's score a second time.
    counts = df.where(F.col(label).isNotNull()).groupBy(*by, F.col(score).alias("score")).agg(
        count_where(is_pos).alias("pos"),
        count_where(~is_pos).alias("neg"),
    )
    return rank_counts(counts, by, buckets)


def rank_counts(counts: DataFrame, by: tuple[str, ...] = (), buckets: int | None = None) -> DataFrame:
    """Prefix sums for a table of ``(by..., score, pos, neg)``, one row per distinct score.

    See ``score_counts``; this is its second half, for counts made elsewhere.
    """
    counts = counts.checkpoint().where(F.col("score").isNotNull())
    if buckets is None:
        distinct = counts.count()
        buckets = min(MAX_BUCKETS, max(MIN_BUCKETS, -(-distinct // ROWS_PER_BUCKET)))
    edges = _bucket_edges(counts, buckets)
    bucketed = Bucketizer(splits=edges, inputCol="score", outputCol="bucket", handleInvalid="keep").transform(counts)

    group = list(by)
    totals = bucketed.groupBy(*group, "bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    lower = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    totals = totals.select(
        *group,
        "bucket",
        F.coalesce(F.sum("bpos").over(lower), F.lit(0)).alias("pos_offset"),
        F.coalesce(F.sum("bneg").over(lower), F.lit(0)).alias("neg_offset"),
        F.sum("bpos").over(whole).alias("P"),
        F.sum("bneg").over(whole).alias("N"),
    )
    inside = Window.partitionBy(*group, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(totals, on=[*group, "bucket"], how="inner")
    return ranked.select(
        *group,
        "score",
        "pos",
        "neg",
        (F.col("pos_offset") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_below"),
        (F.col("neg_offset") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_below"),
        "P",
        "N",
    )


def _bucket_edges(counts: DataFrame, buckets: int) -> list[float]:
    """Strictly increasing split points, balanced over the distinct scores."""
    probs = [i / buckets for i in range(1, buckets)]
    row = counts.agg(F.percentile_approx("score", probs, 10 * buckets).alias("q")).first()
    inner = sorted({float(v) for v in (row["q"] or [])}) or [0.0]
    return [float("-inf"), *inner, float("inf")]


def auc_from_counts(ranked: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Exact ROC AUC per group: pairs ranked right over all pairs, ties half.

    Null when the group lacks positives or negatives.
    """
    wins = F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg")))
    pairs = F.first("P").cast("double") * F.first("N")
    aggs = [F.when(pairs > 0, wins / pairs).alias("roc_auc")]
    return ranked.groupBy(*by).agg(*aggs) if by else ranked.agg(*aggs)


def pr_auc_from_counts(ranked: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Trapezoid area under the precision-recall curve per group.

    Each distinct score ``t`` is one point (recall, precision) of the rule
    ``score >= t``. Its left neighbour is the point of the next higher score,
    whose counts are the rows strictly above ``t``; the highest score starts the
    curve at recall 0 with its own precision. Null when the group has no positive.
    """
    tp_at = F.col("P") - F.col("pos_below")
    fp_at = F.col("N") - F.col("neg_below")
    tp_above = tp_at - F.col("pos")
    fp_above = fp_at - F.col("neg")
    precision = tp_at / (tp_at + fp_at)
    precision_prev = F.when(tp_above + fp_above > 0, tp_above / (tp_above + fp_above)).otherwise(precision)
    recall_step = F.when(F.col("P") > 0, F.col("pos") / F.col("P"))
    area = F.sum(recall_step * (precision + precision_prev) / 2)
    aggs = [F.when(F.first("P") > 0, area).alias("pr_auc")]
    return ranked.groupBy(*by).agg(*aggs) if by else ranked.agg(*aggs)


def roc_auc(df: DataFrame, score: str = "score", label: str = "label", by: tuple[str, ...] = ()) -> DataFrame:
    """Exact ROC AUC of ``score`` against ``label`` per group."""
    return auc_from_counts(score_counts(df, score, label, by), by)


def pr_auc(df: DataFrame, score: str = "score", label: str = "label", by: tuple[str, ...] = ()) -> DataFrame:
    """Area under the precision-recall curve per group."""
    return pr_auc_from_counts(score_counts(df, score, label, by), by)


def binned_roc_auc(df: DataFrame, score: str = "score", label: str = "label", bins: int = 1000) -> DataFrame:
    """Approximate ROC AUC after grouping scores into at most ``bins`` bins.

    Bins hold about equally many rows, with edges at approximate quantiles of
    the scores; each bin then acts as one tied score. Rows are computed once,
    and only the bins are ordered.
    """
    scored = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(F.col(score).alias("score"), F.col(label).alias("label"))
    # Read twice: for the edges, and for the counts.
    scored = scored.checkpoint()
    binned = Bucketizer(splits=_bucket_edges(scored, bins), inputCol="score", outputCol="bin", handleInvalid="keep").transform(scored)
    is_pos = F.col("label") == 1.0
    per_bin = binned.groupBy("bin").agg(count_where(is_pos).alias("pos"), count_where(~is_pos).alias("neg"))
    below, whole = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    ranked = per_bin.select(
        "pos",
        "neg",
        F.coalesce(F.sum("pos").over(below), F.lit(0)).alias("pos_below"),
        F.coalesce(F.sum("neg").over(below), F.lit(0)).alias("neg_below"),
        F.sum("pos").over(whole).alias("P"),
        F.sum("neg").over(whole).alias("N"),
    )
    return auc_from_counts(ranked)


def threshold_sweep(df: DataFrame, thresholds: list[float], score: str = "score", label: str = "label") -> DataFrame:
    """Confusion counts, precision, recall and F1 for each threshold (score >= t).

    One aggregate computes, for every threshold, the positives and negatives at
    or above it (two conditional counts per threshold, combined map-side); the
    single result row is then unpivoted into one row per threshold. Rows are
    never replicated per threshold.
    """
    ordered = sorted(set(thresholds))
    is_pos, scored = F.col(label) == 1.0, F.col(score).isNotNull()
    aggs = [count_where(scored & is_pos).alias("P"), count_where(scored & ~is_pos).alias("N")]
    for i, t in enumerate(ordered):
        hit = F.col(score) >= F.lit(t)
        aggs += [count_where(hit & is_pos).alias(f"tp_{i}"), count_where(hit & ~is_pos).alias(f"fp_{i}")]
    totals = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp_{i}").alias("tp"), F.col(f"fp_{i}").alias("fp"))
                for i, t in enumerate(ordered)
            ]
        )
    ).alias("r")
    counts = totals.select("P", "N", rows).select(
        "r.threshold",
        F.col("r.tp").alias("tp"),
        F.col("r.fp").alias("fp"),
        (F.col("N") - F.col("r.fp")).alias("tn"),
        (F.col("P") - F.col("r.tp")).alias("fn"),
    )
    return with_rates(counts)


def summarize(df: DataFrame, label: str = "label", prediction: str = "prediction", score: str = "score", by: tuple[str, ...] = ()) -> DataFrame:
    """rows, positives, confusion counts, rates and exact ROC AUC per group."""
    keys = by or ("_all",)
    data = df if by else df.withColumn("_all", F.lit(0))
    pos = F.col(label) == 1.0
    sizes = data.groupBy(*keys).agg(F.count("*").alias("rows"), count_where(pos).alias("positives"))
    counts = confusion_counts(data, label, prediction, keys)
    auc = roc_auc(data, score, label, keys)
    out = with_rates(sizes.join(counts, on=list(keys)).join(auc, on=list(keys), how="left"))
    return out.select(*by, "rows", "positives", *CONFUSION_COLUMNS, "precision", "recall", "f1", "roc_auc")


def probability_of_one(probability: str = "probability") -> Column:
    """P(label 1) from an MLlib probability vector."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(probability))[1]
