"""Distribution summaries of the cohort: box statistics, trend lines and profiling counts.

These are the numbers behind cohort charts (box plots, scatter trends, histograms),
computed as summary tables so that only summary rows leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.expressions import clean_double, elapsed_hours, month_start, prognosis_label
from cohortlab.operators import cohort as ops
from cohortlab.operators.aggregates import trend_line as fit_trend
from cohortlab.operators.joins import join_null_safe, join_to_subjects
from cohortlab.operators.quantiles import box_stats as grouped_box_stats
from cohortlab.sources.tables import read_cohort, read_table

_SUBJ = "subj AS (SELECT DISTINCT * FROM cancer_registry)"
_DAYS = "floor((epoch_us(l.proevedato) - epoch_us(s.diagnosedato)) / 86400000000.0)::BIGINT"
_CLEAN = "CASE WHEN isnan(l.resultat) THEN NULL ELSE l.resultat END"


def box_sql(values: str, groups: list[str]) -> str:
    """DuckDB SQL for box statistics of ``values`` (a query with ``groups`` and ``x``)."""
    g = ", ".join(groups)
    on = " AND ".join(f"v.{c} IS NOT DISTINCT FROM p.{c}" for c in groups)
    on_q = " AND ".join(f"vals.{c} IS NOT DISTINCT FROM q.{c}" for c in groups)
    pos = "greatest(least(n * {p} - 0.5, n - 1), 0)"

    def quart(name: str) -> str:
        lo = f"max(x) FILTER (WHERE i = floor({name}))"
        hi = f"max(x) FILTER (WHERE i = ceil({name}))"
        return f"{lo} + ({name} - floor({name})) * ({hi} - {lo})"

    return f"""
WITH vals AS (SELECT {g}, x FROM ({values}) WHERE x IS NOT NULL AND NOT isnan(x)),
v AS (SELECT {g}, x, row_number() OVER (PARTITION BY {g} ORDER BY x) - 1 AS i FROM vals),
p AS (SELECT {g}, n, {pos.format(p=0.25)} AS p1, {pos.format(p=0.5)} AS p2, {pos.format(p=0.75)} AS p3
      FROM (SELECT {g}, count(*) AS n FROM vals GROUP BY ALL)),
q AS (SELECT {", ".join("p." + c for c in groups)}, p.n, {quart('p1')} AS q1, {quart('p2')} AS median,
             {quart('p3')} AS q3
      FROM v JOIN p ON {on} GROUP BY {", ".join("p." + c for c in groups)}, p.n, p.p1, p.p2, p.p3)
SELECT {", ".join("q." + c for c in groups)}, q.n, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(x) FILTER (WHERE x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE NOT (x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))) AS n_outliers
FROM vals JOIN q ON {on_q}
GROUP BY {", ".join("q." + c for c in groups)}, q.n, q.q1, q.median, q.q3
"""


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outliers of lab results per analyte code."""
    labs = read_table(spark, folder, "lab_results").select("analyse_kode", clean_double("resultat").alias("resultat"))
    return grouped_box_stats(labs, ["analyse_kode"], "resultat")


BOX_STATS_SQL = box_sql("SELECT analyse_kode, resultat AS x FROM lab_results", ["analyse_kode"])


def visits_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of contact counts per outcome; patients without contacts are skipped."""
    subjects, contacts, _ = read_cohort(spark, folder)
    subj = ops.distinct_subjects(subjects).select("patient_id", "progression_speed_latent")
    counted = subj.join(ops.visit_counts(contacts), "patient_id", "left").withColumn(
        "n_contacts", F.col("n_contacts").cast("double")
    )
    sizes = counted.groupBy("progression_speed_latent").agg(
        F.count(F.lit(1)).alias("n_patients"), F.count("n_contacts").alias("n_with_contacts")
    )
    box = grouped_box_stats(counted, ["progression_speed_latent"], "n_contacts").drop("n")
    out = join_null_safe(sizes, box, ["progression_speed_latent"], "left")
    return out.select(
        "progression_speed_latent",
        "n_patients",
        "n_with_contacts",
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        "n_outliers",
    )


VISITS_BY_OUTCOME_SQL = f"""
WITH {_SUBJ},
vc AS (SELECT patient_id, count(*) AS n FROM (SELECT DISTINCT * FROM patient_contacts) GROUP BY patient_id),
c AS (SELECT s.progression_speed_latent, vc.n::DOUBLE AS x FROM subj s LEFT JOIN vc ON s.patient_id = vc.patient_id),
sizes AS (SELECT progression_speed_latent, count(*) AS n_patients, count(x) AS n_with_contacts FROM c GROUP BY ALL),
b AS ({box_sql("SELECT progression_speed_latent, x FROM c", ["progression_speed_latent"])})
SELECT sizes.progression_speed_latent, n_patients, n_with_contacts, q1, median, q3, lower_whisker, upper_whisker,
       n_outliers
FROM sizes LEFT JOIN b ON sizes.progression_speed_latent IS NOT DISTINCT FROM b.progression_speed_latent
"""


def _labelled_results(spark: SparkSession, folder: str, name: str | None) -> DataFrame:
    subjects, _, labs = read_cohort(spark, folder)
    rows = labs if name is None else labs.where(F.col("analyse_navn") == F.lit(name))
    rows = rows.select("patient_id", "analyse_navn", clean_double("resultat").alias("resultat"))
    subj = ops.distinct_subjects(subjects).select("patient_id", "koen", "progression_speed_latent")
    joined = join_to_subjects(rows, subj)
    return joined.withColumn("prognose", prognosis_label())


ALC_NAME = "Lymfocytter [ALC]"


def marker_distribution(spark: SparkSession, folder: str, name: str = ALC_NAME) -> DataFrame:
    """Box statistics of one analyte's results by sex and prognosis label."""
    rows = _labelled_results(spark, folder, name)
    return grouped_box_stats(rows, ["koen", "prognose"], "resultat")


_LABELLED = f"""
SELECT l.analyse_navn, s.koen,
       CASE s.progression_speed_latent WHEN 0 THEN 'Stabil (0)' WHEN 1 THEN 'Hurtig (1)' END AS prognose,
       {_CLEAN} AS x
FROM lab_results l JOIN (SELECT DISTINCT * FROM cancer_registry) s ON l.patient_id = s.patient_id
"""

MARKER_DISTRIBUTION_SQL = box_sql(_LABELLED + " WHERE l.analyse_navn = 'Lymfocytter [ALC]'", ["koen", "prognose"])


def marker_distribution_all_analytes(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of results for every analyte name at once, by sex and prognosis label."""
    rows = _labelled_results(spark, folder, None)
    return grouped_box_stats(rows, ["analyse_navn", "koen", "prognose"], "resultat")


MARKER_DISTRIBUTION_ALL_ANALYTES_SQL = box_sql(_LABELLED, ["analyse_navn", "koen", "prognose"])


def _trend_points(spark: SparkSession, folder: str) -> DataFrame:
    subjects, _, labs = read_cohort(spark, folder)
    aligned = ops.align_to_index(labs, ops.distinct_subjects(subjects), ops.ALC_CODE)
    return aligned.where(F.col("days").isNotNull() & F.col("resultat").isNotNull())


_POINTS = f"""
pts AS (SELECT l.patient_id, {_DAYS} AS days, {_CLEAN} AS resultat, s.progression_speed_latent
        FROM lab_results l JOIN (SELECT DISTINCT * FROM cancer_registry) s ON l.patient_id = s.patient_id
        WHERE l.analyse_kode = 'NPU02636'),
p AS (SELECT * FROM pts WHERE days IS NOT NULL AND resultat IS NOT NULL)
"""

_TREND_COLS = """count(*) AS n_points,
       CASE WHEN min(days) < max(days) THEN regr_slope(resultat, days) END AS slope,
       CASE WHEN min(days) < max(days) THEN regr_intercept(resultat, days) END AS intercept,
       CASE WHEN min(days) < max(days) THEN regr_r2(resultat, days) END AS r2"""


def trend_line(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled least-squares trend of ALC results on days since diagnosis."""
    return fit_trend(_trend_points(spark, folder), [], "days", "resultat")


TREND_LINE_SQL = f"WITH {_POINTS} SELECT {_TREND_COLS} FROM p"


def marker_trend_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend of ALC on days since diagnosis, fitted per outcome group."""
    return fit_trend(_trend_points(spark, folder), ["progression_speed_latent"], "days", "resultat")


MARKER_TREND_BY_OUTCOME_SQL = f"WITH {_POINTS} SELECT progression_speed_latent, {_TREND_COLS} FROM p GROUP BY ALL"


def marker_trajectory(spark: SparkSession, folder: str) -> DataFrame:
    """ALC points with outcome and the value of the pooled trend line at each point.

    The line is one row of coefficients; it is fitted first and applied to the points
    as constants, so the points are never joined or shuffled.
    """
    points = _trend_points(spark, folder)
    line = fit_trend(points, [], "days", "resultat").first()
    if line["slope"] is None:
        fitted = F.lit(None).cast("double")
    else:
        fitted = F.lit(line["intercept"]) + F.lit(line["slope"]) * F.col("days")
    return points.select("patient_id", "days", "resultat", "progression_speed_latent", fitted.alias("fitted"))


MARKER_TRAJECTORY_SQL = f"""
WITH {_POINTS},
t AS (SELECT CASE WHEN min(days) < max(days) THEN regr_slope(resultat, days) END AS slope,
             CASE WHEN min(days) < max(days) THEN regr_intercept(resultat, days) END AS intercept FROM p)
SELECT p.patient_id, p.days, p.resultat, p.progression_speed_latent, t.intercept + t.slope * p.days AS fitted
FROM p, t
"""


def approx_marker_quantiles(spark: SparkSession, folder: str, relative_error: float = 1e-4) -> DataFrame:
    """Approximate quartiles of results per analyte code, within ``relative_error`` of rank."""
    labs = read_table(spark, folder, "lab_results").select("analyse_kode", clean_double("resultat").alias("v"))
    accuracy = int(round(1.0 / relative_error))
    out = labs.where(F.col("v").isNotNull()).groupBy("analyse_kode").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return out.select("analyse_kode", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["q1", "median", "q3"])])


def approx_patients_per_analyte(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct patients per analyte code (HyperLogLog++)."""
    labs = read_table(spark, folder, "lab_results")
    return labs.groupBy("analyse_kode").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("patient_id", rsd).alias("approx_patients")
    )


def lab_arrival_lateness(spark: SparkSession, folder: str, late_hours: int = 168) -> DataFrame:
    """Per analyte and arrival month: rows, late rows, rows arriving before sampling, worst delay."""
    labs = read_table(spark, folder, "lab_results").where(F.col("proevedato").isNotNull())
    delay = elapsed_hours("modtaget", "proevedato")
    rows = labs.select(
        "analyse_kode",
        month_start("modtaget").alias("arrival_month"),
        delay.alias("_delay"),
    )
    return rows.groupBy("analyse_kode", "arrival_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_delay") > late_hours).alias("n_late"),
        F.count_if(F.col("_delay") < 0).alias("n_negative"),
        F.max("_delay").alias("max_delay_hours"),
    )


LAB_ARRIVAL_LATENESS_SQL = """
WITH d AS (SELECT analyse_kode, date_trunc('month', modtaget)::TIMESTAMP AS arrival_month,
                  floor((epoch_us(modtaget) - epoch_us(proevedato)) / 3600000000.0)::BIGINT AS delay
           FROM lab_results WHERE proevedato IS NOT NULL)
SELECT analyse_kode, arrival_month, count(*) AS n_rows, count(*) FILTER (WHERE delay > 168) AS n_late,
       count(*) FILTER (WHERE delay < 0) AS n_negative, max(delay) AS max_delay_hours
FROM d GROUP BY ALL
"""
