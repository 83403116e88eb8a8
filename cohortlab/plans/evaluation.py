"""Evaluation jobs on a rule-based stand-in classifier of fast progression.

The stand-in predicts fast progression for patients with at least 15 contacts and
scores patients by their contact count. It lets the evaluation operators run over
the whole cohort without a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohort as ops
from cohortlab.operators import metrics
from cohortlab.plans.cohort import FEATURE_MATRIX_SQL
from cohortlab.sources.tables import read_cohort

VISIT_THRESHOLD = 15


def stand_in_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows with a 0/1 outcome as ``label``, the rule's ``prediction`` and a ``score``."""
    subjects, contacts, labs = read_cohort(spark, folder)
    fm = ops.feature_matrix(subjects, contacts, labs)
    return fm.where(F.col("progression_speed_latent").isin(0, 1)).select(
        "patient_id",
        F.col("progression_speed_latent").alias("label"),
        (F.col("lpr_antal_besoeg") >= VISIT_THRESHOLD).cast("long").alias("prediction"),
        F.col("lpr_antal_besoeg").cast("double").alias("score"),
    )


_STAND_IN = f"""
fm AS ({FEATURE_MATRIX_SQL}),
d AS (SELECT progression_speed_latent AS label, (lpr_antal_besoeg >= 15)::BIGINT AS prediction,
             lpr_antal_besoeg::DOUBLE AS score FROM fm WHERE progression_speed_latent IN (0, 1))
"""


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct stand-in predictions."""
    return metrics.accuracy(stand_in_predictions(spark, folder))


ACCURACY_SQL = f"WITH {_STAND_IN} SELECT count(*) AS n, avg((label = prediction)::DOUBLE) AS accuracy FROM d"


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the stand-in predictions."""
    return metrics.classification_report(stand_in_predictions(spark, folder))


CLASSIFICATION_REPORT_SQL = f"""
WITH {_STAND_IN},
cls AS (SELECT label::VARCHAR AS c FROM d UNION SELECT prediction::VARCHAR FROM d),
pc AS (SELECT c AS class,
         coalesce(count(*) FILTER (WHERE d.prediction::VARCHAR = c AND d.label::VARCHAR = c)
           / nullif(count(*) FILTER (WHERE d.prediction::VARCHAR = c), 0), 0.0) AS precision,
         coalesce(count(*) FILTER (WHERE d.prediction::VARCHAR = c AND d.label::VARCHAR = c)
           / nullif(count(*) FILTER (WHERE d.label::VARCHAR = c), 0), 0.0) AS recall,
         count(*) FILTER (WHERE d.label::VARCHAR = c) AS support
       FROM cls, d GROUP BY c),
pf AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM pc),
n AS (SELECT count(*) AS n, avg((label = prediction)::DOUBLE) AS acc FROM d)
SELECT class, precision, recall, f1, support FROM pf
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM n
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM n) FROM pf
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), (SELECT n FROM n) FROM pf
"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the contact count as a score of fast progression."""
    return metrics.roc_auc(stand_in_predictions(spark, folder))


ROC_AUC_SQL = f"""
WITH {_STAND_IN},
pairs AS (SELECT count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg FROM d),
u AS (SELECT sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS u
      FROM d p JOIN d q ON p.label = 1 AND q.label = 0)
SELECT n_pos, n_neg, CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc FROM pairs, u
"""
