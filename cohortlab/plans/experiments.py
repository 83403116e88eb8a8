"""Queries over the experiment-tracking tables: runs, their parameters and logged metrics.

Metric rows are reduced per (run, key) before they meet the runs table, so a run
that logged millions of steps costs one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.expressions import seconds_between
from cohortlab.sources.tables import read_table


def _clean(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def metric_history(metrics: DataFrame) -> DataFrame:
    """Per (run_id, key): rows logged, last value (greatest step, then latest time, then
    greatest value with NaN above numbers), and mean and max of the non-NaN values."""
    return metrics.groupBy("run_id", "key").agg(
        F.count(F.lit(1)).alias("n_logged"),
        F.max(F.struct("step", "logged_at", "value"))["value"].alias("last_value"),
        F.avg(_clean("value")).alias("mean_value"),
        F.max(_clean("value")).alias("max_value"),
    )


def run_metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """Final value, number of loggings and summary of each metric of each tracked run."""
    runs = read_table(spark, folder, "experiment_runs").select("run_id", "status")
    history = metric_history(read_table(spark, folder, "run_metrics"))
    return history.join(runs, "run_id").select(
        "run_id", "key", "status", "n_logged", "last_value", "mean_value", "max_value"
    )


RUN_METRIC_HISTORY_SQL = """
SELECT m.run_id, m.key, r.status, count(*) AS n_logged,
       arg_max(m.value, struct_pack(s := m.step, t := m.logged_at, v := m.value)) AS last_value,
       avg(m.value) FILTER (WHERE NOT isnan(m.value)) AS mean_value,
       max(m.value) FILTER (WHERE NOT isnan(m.value)) AS max_value
FROM run_metrics m JOIN experiment_runs r ON m.run_id = r.run_id
GROUP BY m.run_id, m.key, r.status
"""


def run_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per experiment and status, with duration figures of the ended ones."""
    runs = read_table(spark, folder, "experiment_runs")
    seconds = seconds_between("end_time", "start_time")
    return runs.groupBy("experiment_id", "status").agg(
        F.max("experiment").alias("experiment"),
        F.count(F.lit(1)).alias("n_runs"),
        F.count("end_time").alias("n_ended"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
    ).select("experiment_id", "experiment", "status", "n_runs", "n_ended", "mean_seconds", "max_seconds")


RUN_STATUS_SUMMARY_SQL = """
SELECT experiment_id, max(experiment) AS experiment, status, count(*) AS n_runs, count(end_time) AS n_ended,
       avg((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS mean_seconds,
       max((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS max_seconds
FROM experiment_runs GROUP BY experiment_id, status
"""


def finished_run_scores(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """FINISHED runs with the last logged accuracy (not NaN) and cv_best_score."""
    wanted = metrics.where(F.col("key").isin("accuracy", "cv_best_score"))
    last = wanted.groupBy("run_id").agg(
        F.max(F.when(F.col("key") == "accuracy", F.struct("step", "logged_at", "value")))["value"].alias("accuracy"),
        F.max(F.when(F.col("key") == "cv_best_score", F.struct("step", "logged_at", "value")))["value"].alias(
            "cv_best_score"
        ),
    )
    finished = runs.where(F.col("status") == "FINISHED")
    scored = finished.join(last, "run_id")
    return scored.where(F.col("accuracy").isNotNull() & ~F.isnan("accuracy"))


def run_params_map(params: DataFrame) -> DataFrame:
    """Per run: its parameters as a map from key to value text."""
    return params.select("run_id", "key", "value").distinct().groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("params")
    )


def experiment_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The best finished run of every experiment by test accuracy, with its parameters."""
    runs = read_table(spark, folder, "experiment_runs")
    scored = finished_run_scores(runs, read_table(spark, folder, "run_metrics"))
    # Best = highest accuracy, then earliest start, then smallest id: the minimum of this struct.
    best = scored.groupBy("experiment_id").agg(
        F.min(
            F.struct(
                (-F.col("accuracy")).alias("neg_acc"),
                "start_time",
                "run_id",
                "experiment",
                "run_name",
                "accuracy",
                "cv_best_score",
            )
        ).alias("b"),
        F.count(F.lit(1)).alias("n_runs"),
    ).select("experiment_id", "b.run_id", "b.experiment", "b.run_name", "b.accuracy", "b.cv_best_score", "n_runs")
    params = run_params_map(read_table(spark, folder, "run_params"))
    out = best.join(params, "run_id", "left").withColumn(
        "params", F.coalesce("params", F.create_map().cast("map<string,string>"))
    )
    return out.select("experiment_id", "experiment", "run_id", "run_name", "accuracy", "cv_best_score", "params", "n_runs")


_SCORED = """
last AS (SELECT run_id,
           arg_max(value, struct_pack(s := step, t := logged_at, v := value)) FILTER (WHERE key = 'accuracy') AS accuracy,
           arg_max(value, struct_pack(s := step, t := logged_at, v := value)) FILTER (WHERE key = 'cv_best_score')
             AS cv_best_score
         FROM run_metrics GROUP BY run_id),
scored AS (SELECT r.*, l.accuracy, l.cv_best_score FROM experiment_runs r JOIN last l ON r.run_id = l.run_id
           WHERE r.status = 'FINISHED' AND l.accuracy IS NOT NULL AND NOT isnan(l.accuracy))
"""

EXPERIMENT_LEADERBOARD_SQL = f"""
WITH {_SCORED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY accuracy DESC, start_time, run_id) AS rn,
                  count(*) OVER (PARTITION BY experiment_id) AS n_runs FROM scored),
p AS (SELECT run_id, map_from_entries(list(struct_pack(k := key, v := value))) AS params
      FROM (SELECT DISTINCT run_id, key, value FROM run_params) GROUP BY run_id)
SELECT ranked.experiment_id, ranked.experiment, ranked.run_id, ranked.run_name, ranked.accuracy, ranked.cv_best_score,
       coalesce(p.params, MAP {{}}) AS params, ranked.n_runs
FROM ranked LEFT JOIN p ON ranked.run_id = p.run_id WHERE rn = 1
"""


def param_accuracy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and best test accuracy of finished runs per recorded parameter value."""
    runs = read_table(spark, folder, "experiment_runs")
    scored = finished_run_scores(runs, read_table(spark, folder, "run_metrics")).select("run_id", "accuracy")
    params = read_table(spark, folder, "run_params").where(F.col("key") != "note").select("run_id", "key", "value").distinct()
    return params.join(scored, "run_id").groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("accuracy").alias("mean_accuracy"), F.max("accuracy").alias("max_accuracy")
    )


PARAM_ACCURACY_SUMMARY_SQL = f"""
WITH {_SCORED}
SELECT p.key, p.value, count(*) AS n_runs, avg(s.accuracy) AS mean_accuracy, max(s.accuracy) AS max_accuracy
FROM (SELECT DISTINCT run_id, key, value FROM run_params WHERE key <> 'note') p JOIN scored s ON p.run_id = s.run_id
GROUP BY p.key, p.value
"""
