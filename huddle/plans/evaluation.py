"""Evaluation jobs on a model-free speed baseline.

The baseline scores each labelled feature row by its top pre-snap speed,
``max_speed / (1 + max_speed)``, and predicts 1 when that score exceeds 0.5.
It needs no training, so the metric jobs can be run and checked exactly on
any data set, and it gives the forest a floor to beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.operators import features as feat
from huddle.operators import metrics
from huddle.plans.features import PRESNAP_CTES
from huddle.settings import FEATURE_KEY
from huddle.sources import load_tables

# Thresholds of the sweep: 0.05, 0.10, ..., 0.95.
SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]

# Recall-favouring decision threshold on P(label 1).
RECALL_THRESHOLD = 0.3


def speed_baseline(labelled: DataFrame) -> DataFrame:
    """Score rows with a known top speed: score and the default prediction."""
    score = F.col("max_speed") / (F.lit(1.0) + F.col("max_speed"))
    scored = labelled.where(F.col("max_speed").isNotNull()).select(
        *FEATURE_KEY, "position", "label", score.alias("score")
    )
    return scored.withColumn("prediction", (F.col("score") > 0.5).cast("double"))


def _baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return speed_baseline(feat.build_labelled_features(t.tracking, t.plays, t.players, t.player_play))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the baseline predictions against labels."""
    return metrics.confusion_counts(_baseline(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the baseline predictions."""
    return metrics.with_rates(metrics.confusion_counts(_baseline(spark, data_dir))).select("precision", "recall", "f1")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the baseline scores (ties count one half)."""
    return metrics.roc_auc(_baseline(spark, data_dir))


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the precision-recall curve of the baseline scores."""
    return metrics.pr_auc(_baseline(spark, data_dir))


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the baseline scores grouped into at most 1000 bins."""
    return metrics.binned_roc_auc(_baseline(spark, data_dir), bins=1000)


def threshold_predictions(spark: SparkSession, data_dir: str, threshold: float = RECALL_THRESHOLD) -> DataFrame:
    """Baseline predictions at a recall-favouring threshold (score >= threshold)."""
    scored = _baseline(spark, data_dir).drop("prediction")
    return metrics.apply_threshold(scored, "score", threshold).select(*FEATURE_KEY, "score", "prediction")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of the baseline at thresholds 0.05 to 0.95."""
    return metrics.threshold_sweep(_baseline(spark, data_dir), SWEEP_THRESHOLDS)


def metrics_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the baseline per position."""
    scored = _baseline(spark, data_dir)
    out = metrics.with_rates(metrics.confusion_counts(scored, by=("position",)))
    rows = sum((F.col(c) for c in metrics.CONFUSION_COLUMNS), F.lit(0)).cast("bigint")
    return out.select("position", rows.alias("rows"), *metrics.CONFUSION_COLUMNS, "precision", "recall", "f1")


# Reference SQL (DuckDB dialect), written from the raw tables.

BASELINE_CTES = f"""
{PRESNAP_CTES},
scored AS (
  SELECT game_id, play_id, player_id, play_date, position, label,
         max_speed / (1 + max_speed) AS score,
         CASE WHEN max_speed / (1 + max_speed) > 0.5 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS prediction
  FROM features WHERE max_speed IS NOT NULL
),
conf AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored
)"""

CONFUSION_COUNTS_SQL = f"WITH {BASELINE_CTES}\nSELECT * FROM conf"

CLASSIFICATION_METRICS_SQL = f"""
WITH {BASELINE_CTES},
r AS (
  SELECT CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END::DOUBLE AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END::DOUBLE AS recall
  FROM conf
)
SELECT precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END::DOUBLE AS f1
FROM r
"""

ROC_AUC_SQL = f"""
WITH {BASELINE_CTES},
score_ranks AS (
  SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS r
  FROM scored
),
tot AS (
  SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n,
         sum(r) FILTER (WHERE label = 1) AS rank_sum
  FROM score_ranks
)
SELECT CASE WHEN p = 0 OR n = 0 THEN NULL
            ELSE (rank_sum - p * (p + 1) / 2.0) / (p * n) END::DOUBLE AS roc_auc
FROM tot
"""

PR_AUC_SQL = f"""
WITH {BASELINE_CTES},
per_score AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY score
),
curve AS (
  SELECT score,
         sum(pos) OVER (ORDER BY score DESC) AS tp,
         sum(neg) OVER (ORDER BY score DESC) AS fp,
         sum(pos) OVER () AS p
  FROM per_score
),
points AS (
  SELECT tp / p AS recall, tp / (tp + fp) AS precision,
         coalesce(lag(tp / p) OVER (ORDER BY score DESC), 0.0) AS recall_prev,
         coalesce(lag(tp / (tp + fp)) OVER (ORDER BY score DESC), tp / (tp + fp)) AS precision_prev,
         p
  FROM curve
)
SELECT CASE WHEN max(p) > 0 THEN sum((recall - recall_prev) * (precision + precision_prev) / 2) END::DOUBLE AS pr_auc
FROM points
"""

THRESHOLD_PREDICTIONS_SQL = f"""
WITH {BASELINE_CTES}
SELECT game_id, play_id, player_id, play_date, score,
       CASE WHEN score >= 0.3 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
FROM scored
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {BASELINE_CTES},
grid AS (SELECT round(i * 0.05, 2)::DOUBLE AS threshold FROM range(1, 20) t(i)),
c AS (
  SELECT g.threshold,
         (SELECT count(*) FROM scored s WHERE s.label = 1 AND s.score >= g.threshold) AS tp,
         (SELECT count(*) FROM scored s WHERE s.label = 0 AND s.score >= g.threshold) AS fp,
         (SELECT count(*) FROM scored s WHERE s.label = 0 AND s.score < g.threshold) AS tn,
         (SELECT count(*) FROM scored s WHERE s.label = 1 AND s.score < g.threshold) AS fn
  FROM grid g
),
r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END::DOUBLE AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END::DOUBLE AS recall
  FROM c
)
SELECT threshold, tp, fp, tn, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END::DOUBLE AS f1
FROM r
"""

METRICS_BY_POSITION_SQL = f"""
WITH {BASELINE_CTES},
c AS (
  SELECT position, count(*) AS rows,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored GROUP BY 1
),
r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END::DOUBLE AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END::DOUBLE AS recall
  FROM c
)
SELECT position, rows, tp, fp, tn, fn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END::DOUBLE AS f1
FROM r
"""

REFERENCE_SQL = {
    "confusion_counts": CONFUSION_COUNTS_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "roc_auc": ROC_AUC_SQL,
    "pr_auc": PR_AUC_SQL,
    "threshold_predictions": THRESHOLD_PREDICTIONS_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "metrics_by_position": METRICS_BY_POSITION_SQL,
}
