"""Whether saved models still fit the patients they score: drift of features from year to year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohort as ops
from cohortlab.operators.metrics import cumulative_by_value
from cohortlab.plans.cohort import FEATURE_MATRIX_SQL
from cohortlab.plans.training import NUMERIC
from cohortlab.sources.tables import read_cohort


def yearly_distance(values: DataFrame) -> DataFrame:
    """How far each year's distribution of a feature lies from that of all earlier years together.

    ``values`` has ``feature``, ``year`` and ``value``. The distance is the greatest difference between the two
    distribution functions, so every distinct value is one row with a running count for each
    year; the rows are sorted in buckets of values, never a whole year at once.
    """
    years = [r[0] for r in values.select("year").distinct().orderBy("year").collect()]
    sizes = values.groupBy("feature", F.col("year").alias("diagnosis_year")).agg(
        F.count("*").alias("n_patients"), F.count_if(F.col("value").isNull()).alias("n_missing")
    )
    if not years:
        return sizes.withColumn("distance", F.lit(None).cast("double"))
    names = [f"y{k}" for k in range(len(years))]
    counts = values.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        *[F.count_if(F.col("year") == y).alias(n) for y, n in zip(years, names, strict=True)]
    )
    running = cumulative_by_value(counts, ["feature"], "value", names)
    totals = counts.groupBy("feature").agg(*[F.sum(n).alias(f"all_{n}") for n in names])
    joined = running.join(totals, "feature")
    plus = lambda prefix, k: reduce(lambda a, b: a + b, [F.col(f"{prefix}_{n}") for n in names[:k]], F.lit(0))
    apart = [
        F.max(F.abs(F.try_divide(F.col(f"cum_{n}"), F.col(f"all_{n}")) - F.try_divide(plus("cum", k), plus("all", k)))).alias(n)
        for k, n in enumerate(names)
    ]
    distances = joined.groupBy("feature").agg(*apart).select(
        "feature", F.explode(F.array(*[F.struct(F.lit(y).alias("diagnosis_year"), F.col(n).alias("distance")) for y, n in zip(years, names, strict=True)])).alias("d")
    ).select("feature", "d.*")
    return sizes.join(distances, ["feature", "diagnosis_year"], "left")


def cohort_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each numeric model feature of a year's new patients from those of all earlier years."""
    subjects, contacts, labs = read_cohort(spark, folder)
    year = F.year("diagnosedato").alias("year")
    years = ops.distinct_subjects(subjects).where(F.col("diagnosedato").isNotNull()).select("patient_id", year)
    features = ops.feature_matrix(subjects, contacts, labs).withColumn("alc_slope", F.round("alc_slope", 6)).join(years, "patient_id")
    wide = features.select("year", *[F.col(c).cast("double").alias(c) for c in NUMERIC])
    return yearly_distance(wide.unpivot(["year"], NUMERIC, "feature", "value"))


COHORT_DRIFT_SQL = f"""
WITH f AS ({FEATURE_MATRIX_SQL}),
w AS (SELECT year(s.d) AS y, {", ".join(f"{'round(alc_slope, 6)' if c == 'alc_slope' else c}::DOUBLE AS {c}" for c in NUMERIC)}
      FROM f JOIN (SELECT DISTINCT patient_id, diagnosedato AS d FROM cancer_registry WHERE d IS NOT NULL) s USING (patient_id)),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, y, {c} AS v FROM w" for c in NUMERIC)}),
x AS (SELECT DISTINCT feature, v AS x FROM v WHERE v IS NOT NULL),
g AS (SELECT feature, y, count(*) AS n_patients, count(*) - count(v) AS n_missing FROM v GROUP BY ALL),
c AS (SELECT g.feature, g.y, x.x, count(*) FILTER (WHERE v.y = g.y AND v.v <= x.x) / nullif(count(v.v) FILTER (WHERE v.y = g.y), 0) AS p,
             count(*) FILTER (WHERE v.y < g.y AND v.v <= x.x) / nullif(count(v.v) FILTER (WHERE v.y < g.y), 0) AS q
      FROM g JOIN x USING (feature) JOIN v ON v.feature = g.feature AND v.y <= g.y GROUP BY ALL)
SELECT g.feature, g.y::INTEGER AS diagnosis_year, n_patients, n_missing, max(abs(p - q)) AS distance
FROM g LEFT JOIN c ON c.feature = g.feature AND c.y = g.y GROUP BY ALL
"""
