"""Jobs over held-out classifier scores: accuracy, AUC, class metrics, report, leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartlytics.operators import evaluate as EV
from chartlytics.schema import HOLDOUT_SCHEMA
from chartlytics.session import new_run_dir, table_path
from chartlytics.sources.reports import read_metrics_report, write_metrics_report

KEYS = ["scheme", "model", "fold"]


def holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The ``holdout_scores`` table of a data folder, read with its declared schema."""
    return spark.read.schema(HOLDOUT_SCHEMA).parquet(table_path(folder, "holdout_scores"))


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct predictions per scheme, model and fold."""
    return EV.accuracy(holdout_scores(spark, folder), KEYS)


HOLDOUT_ACCURACY_SQL = """
SELECT scheme, model, fold, count(*) AS n, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM holdout_scores WHERE label IS NOT NULL AND prediction IS NOT NULL
GROUP BY scheme, model, fold
"""


def holdout_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of class-1 scores per scheme, model and fold; null where undefined."""
    return EV.roc_auc(holdout_scores(spark, folder), KEYS)


HOLDOUT_ROC_AUC_SQL = """
WITH r AS (SELECT * FROM holdout_scores WHERE label IS NOT NULL),
g AS (
  SELECT scheme, model, fold,
         count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
         count(*) FILTER (WHERE score IS NULL) AS nulls
  FROM r GROUP BY ALL
),
s AS (
  SELECT scheme, model, fold, score,
         count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q
  FROM r WHERE score IS NOT NULL GROUP BY ALL
),
below AS (
  SELECT *, coalesce(sum(q) OVER (PARTITION BY scheme, model, fold ORDER BY score
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS q_below
  FROM s
),
w AS (SELECT scheme, model, fold, sum(p * (q_below + 0.5 * q)) AS wins FROM below GROUP BY ALL)
SELECT g.scheme, g.model, g.fold, g.n_pos, g.n_neg,
       CASE WHEN g.n_pos > 0 AND g.n_neg > 0 AND g.nulls = 0 THEN w.wins / (g.n_pos * g.n_neg) END AS auc
FROM g LEFT JOIN w USING (scheme, model, fold)
"""


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per class with macro and weighted averages."""
    return EV.classification_report(holdout_scores(spark, folder), KEYS)


CLASSIFICATION_REPORT_SQL = """
WITH r AS (SELECT * FROM holdout_scores WHERE label IS NOT NULL AND prediction IS NOT NULL),
c AS (
  SELECT scheme, model, fold, cls,
         count(*) FILTER (WHERE label = cls AND prediction = cls) AS tp,
         count(*) FILTER (WHERE label <> cls AND prediction = cls) AS fp,
         count(*) FILTER (WHERE label = cls AND prediction <> cls) AS fn,
         count(*) AS total
  FROM r CROSS JOIN (VALUES (0), (1)) AS k(cls) GROUP BY ALL
),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c WHERE tp + fp + fn > 0
),
f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
            tp + fn AS support
  FROM m
)
SELECT scheme, model, fold, CAST(cls AS VARCHAR) AS class, precision, recall, f1, support FROM f
UNION ALL
SELECT scheme, model, fold, 'macro avg', avg(precision), avg(recall), avg(f1), max(total) FROM f GROUP BY ALL
UNION ALL
SELECT scheme, model, fold, 'weighted avg',
       sum(precision * support) / max(total), sum(recall * support) / max(total), sum(f1 * support) / max(total), max(total)
FROM f GROUP BY ALL
"""


def holdout_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the long-form per-fold evaluation report from holdout scores and return it."""
    report = EV.holdout_metrics_report(holdout_scores(spark, folder), KEYS)
    path = write_metrics_report(report, new_run_dir(spark, "holdout_report"))
    return read_metrics_report(spark, path)


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Models ranked within each scheme by fold-averaged AUC, with change against scheme all."""
    return EV.model_leaderboard(holdout_scores(spark, folder))


MODEL_LEADERBOARD_SQL = (
    "WITH auc AS ("
    + HOLDOUT_ROC_AUC_SQL.strip()
    + "),\nacc AS ("
    + HOLDOUT_ACCURACY_SQL.strip()
    + """),
b AS (
  SELECT scheme, model, avg(auc.auc) AS mean_auc, avg(acc.accuracy) AS mean_accuracy
  FROM auc FULL JOIN acc USING (scheme, model, fold) GROUP BY scheme, model
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY scheme ORDER BY mean_auc DESC NULLS LAST) AS INTEGER) AS rank_in_scheme FROM b)
SELECT r.scheme, r.model, r.mean_auc, r.mean_accuracy, r.rank_in_scheme,
       (r.rank_in_scheme = 1 AND r.mean_auc IS NOT NULL) AS is_best,
       CASE WHEN r.scheme = 'all' THEN CASE WHEN r.mean_auc IS NOT NULL THEN 0.0 END
            WHEN r.mean_auc IS NULL OR a.mean_auc IS NULL OR a.mean_auc = 0 THEN NULL
            ELSE (r.mean_auc - a.mean_auc) / a.mean_auc END AS change_vs_all
FROM r LEFT JOIN b a ON a.scheme = 'all' AND a.model = r.model
"""
)

HOLDOUT_METRICS_REPORT_SQL = (
    "WITH auc AS ("
    + HOLDOUT_ROC_AUC_SQL.strip()
    + "),\nacc AS ("
    + HOLDOUT_ACCURACY_SQL.strip()
    + "),\ncr AS ("
    + CLASSIFICATION_REPORT_SQL.strip()
    + """),
per AS (SELECT scheme, model, fold, min(entry_date) AS test_start, max(entry_date) AS test_end FROM holdout_scores GROUP BY ALL),
rows AS (
  SELECT scheme, model, fold, NULL AS label, 'accuracy' AS metric, accuracy AS value, NULL AS error FROM acc
  UNION ALL
  SELECT scheme, model, fold, NULL, 'auc', auc, CASE WHEN auc IS NULL THEN 'N/A' END FROM auc
  UNION ALL SELECT scheme, model, fold, class, 'precision', precision, NULL FROM cr
  UNION ALL SELECT scheme, model, fold, class, 'recall', recall, NULL FROM cr
  UNION ALL SELECT scheme, model, fold, class, 'f1', f1, NULL FROM cr
  UNION ALL SELECT scheme, model, fold, class, 'support', CAST(support AS DOUBLE), NULL FROM cr
)
SELECT rows.scheme, rows.model, rows.fold, CAST(NULL AS DATE) AS train_start, CAST(NULL AS DATE) AS train_end,
       per.test_start, per.test_end, CAST(rows.label AS VARCHAR) AS label, rows.metric, rows.value,
       CAST(rows.error AS VARCHAR) AS error
FROM rows LEFT JOIN per USING (scheme, model, fold)
"""
)
