"""Cohort jobs: time alignment, per-subject features and the raw-table checks around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.expressions import elapsed_days, prognosis_label
from cohortlab.operators import cohort as ops
from cohortlab.operators.aggregates import guarded_slope, slope_parts
from cohortlab.operators.joins import join_to_subjects
from cohortlab.operators.ranking import bucketed_rank
from cohortlab.plans.common import publish
from cohortlab.sources.tables import partitions_for, read_cohort, read_table

# Shared DuckDB building blocks of the DuckDB SQL below: distinct registry rows,
# and whole days between two timestamps, floored.
_SUBJ = "subj AS (SELECT DISTINCT * FROM cancer_registry)"
_DAYS = "floor((epoch_us({a}) - epoch_us({b})) / 86400000000.0)::BIGINT"
_CLEAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _days(a: str, b: str) -> str:
    return _DAYS.format(a=a, b=b)


def align_to_index(spark: SparkSession, folder: str, code: str = ops.ALC_CODE) -> DataFrame:
    """One analyte's results of registered patients with whole days since diagnosis."""
    subjects, _, labs = read_cohort(spark, folder)
    out = ops.align_to_index(labs, ops.distinct_subjects(subjects), code)
    return out.select("patient_id", "proevedato", "resultat", "diagnosedato", "progression_speed_latent", "days")


ALIGN_TO_INDEX_SQL = f"""
WITH {_SUBJ}
SELECT l.patient_id, l.proevedato, {_CLEAN.format(c='l.resultat')} AS resultat, s.diagnosedato,
       s.progression_speed_latent, {_days('l.proevedato', 's.diagnosedato')} AS days
FROM lab_results l JOIN subj s ON l.patient_id = s.patient_id
WHERE l.analyse_kode = 'NPU02636'
"""


def elapsed_days_to_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days from each registered patient's diagnosis to each of their contacts."""
    subjects, contacts, _ = read_cohort(spark, folder)
    out = ops.contact_days(contacts, ops.distinct_subjects(subjects))
    return out.select("patient_id", "dw_ek_kontakt", "dato_ind", "days")


ELAPSED_DAYS_SQL = f"""
WITH {_SUBJ}
SELECT c.patient_id, c.dw_ek_kontakt, c.dato_ind, {_days('c.dato_ind', 's.diagnosedato')} AS days
FROM patient_contacts c JOIN subj s ON c.patient_id = s.patient_id
"""

# Distinct ALC rows of registered patients with their days since diagnosis.
_ALIGNED_DISTINCT = f"""
{_SUBJ},
alc AS (SELECT DISTINCT * FROM lab_results WHERE analyse_kode = 'NPU02636'),
al AS (
  SELECT a.patient_id, {_CLEAN.format(c='a.resultat')} AS resultat,
         {_days('a.proevedato', 's.diagnosedato')} AS days
  FROM alc a JOIN subj s ON a.patient_id = s.patient_id)
"""

_SLOPE_SQL = """CASE WHEN count(*) >= 2 AND count(*) FILTER (WHERE resultat IS NULL OR days IS NULL) > 0 THEN NULL
       WHEN count(*) = 1 THEN 0.0
       WHEN min(days) = max(days) THEN 0.0
       ELSE regr_slope(resultat, days) END"""


def _aligned_distinct(spark: SparkSession, folder: str) -> DataFrame:
    subjects, _, labs = read_cohort(spark, folder)
    return ops.align_to_index(
        labs, ops.distinct_subjects(subjects), ops.ALC_CODE, distinct_rows=True, subject_cols=("diagnosedato",)
    )


def alc_group_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient: maximum, minimum and count of non-missing ALC results."""
    aligned = _aligned_distinct(spark, folder)
    return aligned.groupBy("patient_id").agg(
        F.max("resultat").alias("value_max"),
        F.min("resultat").alias("value_min"),
        F.count("resultat").alias("n_values"),
    )


ALC_GROUP_STATS_SQL = f"""
WITH {_ALIGNED_DISTINCT}
SELECT patient_id, max(resultat) AS value_max, min(resultat) AS value_min, count(resultat) AS n_values
FROM al GROUP BY patient_id
"""


def alc_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient: number of ALC rows and the guarded least-squares slope on days."""
    aligned = _aligned_distinct(spark, folder)
    out = aligned.groupBy("patient_id").agg(*slope_parts("days", "resultat"))
    return out.select("patient_id", F.col("_n_rows").alias("n_rows"), guarded_slope().alias("slope"))


ALC_SLOPE_SQL = f"""
WITH {_ALIGNED_DISTINCT}
SELECT patient_id, count(*) AS n_rows, {_SLOPE_SQL} AS slope
FROM al GROUP BY patient_id
"""


def visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct contacts per patient, of every contact type, registered or not."""
    _, contacts, _ = read_cohort(spark, folder)
    return ops.visit_counts(contacts)


VISIT_COUNTS_SQL = """
SELECT patient_id, count(*) AS n_contacts FROM (SELECT DISTINCT * FROM patient_contacts) GROUP BY patient_id
"""


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The per-patient feature table, published as the current version and read back.

    Later jobs find it with ``published(spark, folder, "feature_matrix").read("feature_matrix")``.
    """
    subjects, contacts, labs = read_cohort(spark, folder)
    return publish(spark, folder, "feature_matrix", ops.feature_matrix(subjects, contacts, labs))


def _feature_matrix_ctes(horizon: int | None) -> str:
    lab_cut = "" if horizon is None else f"WHERE days <= {horizon}"
    if horizon is None:
        visits = "SELECT patient_id, count(*) AS n FROM (SELECT DISTINCT * FROM patient_contacts) GROUP BY patient_id"
    else:
        visits = f"""SELECT c.patient_id, count(*) AS n FROM (SELECT DISTINCT * FROM patient_contacts) c
            JOIN subj s ON c.patient_id = s.patient_id
            WHERE {_days('c.dato_ind', 's.diagnosedato')} <= {horizon} GROUP BY c.patient_id"""
    return f"""{_ALIGNED_DISTINCT},
m AS (SELECT patient_id, max(resultat) AS alc_max, min(resultat) AS alc_min, count(resultat) AS alc_antal_proever,
             {_SLOPE_SQL} AS alc_slope
      FROM al {lab_cut} GROUP BY patient_id),
v AS ({visits})"""


_FEATURE_SELECT = """
SELECT s.patient_id, s.koen, s.alder_ved_diagnose, s.progression_speed_latent, m.alc_max, m.alc_min,
       coalesce(m.alc_antal_proever, 0) AS alc_antal_proever, m.alc_slope, coalesce(v.n, 0) AS lpr_antal_besoeg
FROM subj s LEFT JOIN m ON s.patient_id = m.patient_id LEFT JOIN v ON s.patient_id = v.patient_id
"""


def _feature_matrix_sql(horizon: int | None) -> str:
    return f"WITH {_feature_matrix_ctes(horizon)}\n{_FEATURE_SELECT}"


FEATURE_MATRIX_SQL = _feature_matrix_sql(None)
FEATURE_MATRIX_HORIZON_SQL = _feature_matrix_sql(365)


def feature_matrix_horizon(spark: SparkSession, folder: str, horizon_days: int = 365) -> DataFrame:
    """The feature table from history up to ``horizon_days`` after diagnosis only."""
    subjects, contacts, labs = read_cohort(spark, folder)
    return ops.feature_matrix(subjects, contacts, labs, horizon_days=horizon_days)


def analyte_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient and analyte code: max, min, counts and guarded slope on days."""
    subjects, _, labs = read_cohort(spark, folder)
    rows = ops.distinct_labs(labs.where(F.col("analyse_kode").isNotNull()))
    aligned = ops.align_to_index(
        rows,
        ops.distinct_subjects(subjects),
        code=None,
        subject_cols=("diagnosedato",),
        lab_cols=("patient_id", "analyse_kode", "proevedato", "resultat"),
    )
    out = aligned.groupBy("patient_id", "analyse_kode").agg(
        F.max("resultat").alias("value_max"),
        F.min("resultat").alias("value_min"),
        F.count("resultat").alias("n_values"),
        *slope_parts("days", "resultat"),
    )
    return out.select(
        "patient_id",
        "analyse_kode",
        "value_max",
        "value_min",
        "n_values",
        F.col("_n_rows").alias("n_rows"),
        guarded_slope().alias("slope"),
    )


ANALYTE_FEATURES_SQL = f"""
WITH {_SUBJ},
lr AS (SELECT DISTINCT * FROM lab_results WHERE analyse_kode IS NOT NULL),
al AS (
  SELECT a.patient_id, a.analyse_kode, {_CLEAN.format(c='a.resultat')} AS resultat,
         {_days('a.proevedato', 's.diagnosedato')} AS days
  FROM lr a JOIN subj s ON a.patient_id = s.patient_id)
SELECT patient_id, analyse_kode, max(resultat) AS value_max, min(resultat) AS value_min,
       count(resultat) AS n_values, count(*) AS n_rows, {_SLOPE_SQL} AS slope
FROM al GROUP BY patient_id, analyse_kode
"""


def cohort_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Number of patients, mean age at diagnosis and percentage with fast progression."""
    subjects = ops.distinct_subjects(read_table(spark, folder, "cancer_registry"))
    return subjects.agg(
        F.count_distinct("patient_id").alias("n_patients"),
        F.avg("alder_ved_diagnose").cast("double").alias("mean_age"),
        (F.avg("progression_speed_latent") * 100.0).cast("double").alias("pct_fast"),
    )


COHORT_KPIS_SQL = f"""
WITH {_SUBJ}
SELECT count(DISTINCT patient_id) AS n_patients, avg(alder_ved_diagnose) AS mean_age,
       100.0 * avg(progression_speed_latent) AS pct_fast FROM subj
"""

MISSING_FEATURES = [
    "koen",
    "alder_ved_diagnose",
    "alc_max",
    "alc_min",
    "alc_antal_proever",
    "alc_slope",
    "lpr_antal_besoeg",
]


def missing_cell_counts(features: DataFrame, columns: list[str] = MISSING_FEATURES) -> DataFrame:
    """Per feature column: its NULL or NaN cells, plus a ``__total__`` row with their sum."""
    types = dict(features.dtypes)

    def missing(c: str):
        if types[c] in ("double", "float"):
            return F.col(c).isNull() | F.isnan(c)
        return F.col(c).isNull()

    wide = features.agg(*[F.count_if(missing(c)).alias(c) for c in columns])
    wide = wide.withColumn("__total__", sum((F.col(c) for c in columns), F.lit(0)).cast("long"))
    return wide.unpivot([], [*columns, "__total__"], "column", "n_missing").select(
        "column", F.col("n_missing").cast("long")
    )


def missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Missing feature cells of the feature table, per column and in total."""
    subjects, contacts, labs = read_cohort(spark, folder)
    return missing_cell_counts(ops.feature_matrix(subjects, contacts, labs))


MISSING_CELLS_SQL = f"""
WITH {_feature_matrix_ctes(None)},
fm AS ({_FEATURE_SELECT}),
w AS (SELECT count(*) FILTER (WHERE koen IS NULL) AS koen,
             count(*) FILTER (WHERE alder_ved_diagnose IS NULL) AS alder_ved_diagnose,
             count(*) FILTER (WHERE alc_max IS NULL OR isnan(alc_max)) AS alc_max,
             count(*) FILTER (WHERE alc_min IS NULL OR isnan(alc_min)) AS alc_min,
             count(*) FILTER (WHERE alc_antal_proever IS NULL) AS alc_antal_proever,
             count(*) FILTER (WHERE alc_slope IS NULL OR isnan(alc_slope)) AS alc_slope,
             count(*) FILTER (WHERE lpr_antal_besoeg IS NULL) AS lpr_antal_besoeg FROM fm)
SELECT 'koen' AS "column", koen AS n_missing FROM w
UNION ALL SELECT 'alder_ved_diagnose', alder_ved_diagnose FROM w
UNION ALL SELECT 'alc_max', alc_max FROM w
UNION ALL SELECT 'alc_min', alc_min FROM w
UNION ALL SELECT 'alc_antal_proever', alc_antal_proever FROM w
UNION ALL SELECT 'alc_slope', alc_slope FROM w
UNION ALL SELECT 'lpr_antal_besoeg', lpr_antal_besoeg FROM w
UNION ALL SELECT '__total__', koen + alder_ved_diagnose + alc_max + alc_min + alc_antal_proever + alc_slope
                              + lpr_antal_besoeg FROM w
"""


def age_histogram(spark: SparkSession, folder: str, origin: float = 0.0, width: float = 5.0) -> DataFrame:
    """Patients per age bin of ``width`` years (from ``origin``) and sex as registered."""
    subjects = ops.distinct_subjects(read_table(spark, folder, "cancer_registry"))
    age = F.col("alder_ved_diagnose").cast("double")
    start = F.lit(float(origin)) + F.lit(float(width)) * F.floor((age - F.lit(float(origin))) / F.lit(float(width)))
    return subjects.groupBy("koen", start.cast("double").alias("bin_start")).agg(F.count(F.lit(1)).alias("n"))


AGE_HISTOGRAM_SQL = f"""
WITH {_SUBJ}
SELECT koen, (0.0 + 5.0 * floor((alder_ved_diagnose - 0.0) / 5.0))::DOUBLE AS bin_start, count(*) AS n
FROM subj GROUP BY ALL
"""


def recode_prognosis(spark: SparkSession, folder: str) -> DataFrame:
    """Each registered patient's outcome code with its readable prognosis label."""
    subjects = ops.distinct_subjects(read_table(spark, folder, "cancer_registry"))
    return subjects.select("patient_id", "progression_speed_latent", prognosis_label().alias("prognose"))


RECODE_PROGNOSIS_SQL = f"""
WITH {_SUBJ}
SELECT patient_id, progression_speed_latent,
       CASE progression_speed_latent WHEN 0 THEN 'Stabil (0)' WHEN 1 THEN 'Hurtig (1)' END AS prognose
FROM subj
"""


def drop_pre_index(spark: SparkSession, folder: str) -> DataFrame:
    """Lab results of registered patients sampled on or after their diagnosis date."""
    subjects, _, labs = read_cohort(spark, folder)
    subj = ops.distinct_subjects(subjects).select("patient_id", "diagnosedato")
    joined = join_to_subjects(labs.select(*ops.LAB_COLUMNS), subj)
    out = joined.withColumn("days", elapsed_days("proevedato", "diagnosedato")).where(F.col("days") >= 0)
    return out.select(*ops.LAB_COLUMNS, "days")


DROP_PRE_INDEX_SQL = f"""
WITH {_SUBJ}
SELECT l.*, {_days('l.proevedato', 's.diagnosedato')} AS days
FROM lab_results l JOIN subj s ON l.patient_id = s.patient_id
WHERE {_days('l.proevedato', 's.diagnosedato')} >= 0
"""


def sort_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """All contacts ordered by patient and time, numbered 1, 2, ... per patient."""
    contacts = read_table(spark, folder, "patient_contacts").select(*ops.CONTACT_COLUMNS)
    # Calendar days of the contact time are an order-preserving bucket, so a patient's
    # contacts are numbered one day at a time rather than all in one task.
    with_day = contacts.withColumn("_day", F.to_date("dato_ind"))
    ranked = bucketed_rank(with_day, ["patient_id"], ["dato_ind"], "_day", rank_col="seq")
    return ranked.select("patient_id", "dato_ind", "dw_ek_kontakt", "kontakttype", "p_diagnose", "seq").orderBy(
        "patient_id", "dato_ind", "seq"
    )


def preview_subjects(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` registry rows by patient id, for a quick look at the raw data."""
    if n not in (5, 50, 100):
        raise ValueError("n must be 5, 50 or 100")
    subjects = read_table(spark, folder, "cancer_registry").select(*ops.SUBJECT_COLUMNS)
    return subjects.orderBy("patient_id").limit(n)


PREVIEW_SUBJECTS_SQL = "SELECT * FROM cancer_registry ORDER BY patient_id LIMIT 100"


def distinct_analytes(spark: SparkSession, folder: str) -> DataFrame:
    """Analyte names with at least one result from a registered patient, sorted."""
    subjects, _, labs = read_cohort(spark, folder)
    ids = subjects.select("patient_id").distinct()
    joined = join_to_subjects(labs.select("patient_id", "analyse_navn"), ids)
    return joined.groupBy("analyse_navn").agg(F.count(F.lit(1)).alias("n_rows")).orderBy("analyse_navn")


DISTINCT_ANALYTES_SQL = """
SELECT l.analyse_navn, count(*) AS n_rows
FROM lab_results l JOIN (SELECT DISTINCT patient_id FROM cancer_registry) s ON l.patient_id = s.patient_id
GROUP BY l.analyse_navn ORDER BY l.analyse_navn
"""


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Contact and lab rows whose patient is not in the registry, counted per table and patient."""
    subjects, contacts, labs = read_cohort(spark, folder)
    ids = subjects.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()

    def orphans(df: DataFrame, name: str) -> DataFrame:
        # Dealt out once, for counting and joining, into parts that don't grow with the table.
        dealt = df.select("patient_id").repartition(partitions_for(spark, folder, name), "patient_id")
        # Count per patient first: the anti join then sees one row per patient.
        per_patient = dealt.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_rows"))
        return per_patient.join(ids, "patient_id", "left_anti").select(
            F.lit(name).alias("table_name"), "patient_id", "n_rows"
        )

    return orphans(contacts, "patient_contacts").unionByName(orphans(labs, "lab_results"))


ORPHAN_ROWS_SQL = """
SELECT 'patient_contacts' AS table_name, patient_id, count(*) AS n_rows FROM patient_contacts
WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM cancer_registry WHERE patient_id IS NOT NULL)
GROUP BY patient_id
UNION ALL
SELECT 'lab_results', patient_id, count(*) FROM lab_results
WHERE patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM cancer_registry WHERE patient_id IS NOT NULL)
GROUP BY patient_id
"""


def dedup_lab_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct lab row once, with how often it was delivered."""
    labs = read_table(spark, folder, "lab_results")
    # Copies agree in every column, so any of them can deal them out; grouping normalises the result
    # value first and would shuffle again if that were among them.
    dealt = labs.repartition(
        partitions_for(spark, folder, "lab_results"), *[c for c in ops.LAB_COLUMNS if c != "resultat"]
    )
    return dealt.groupBy(*ops.LAB_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


DEDUP_LAB_RESULTS_SQL = """
SELECT patient_id, proevedato, analyse_kode, analyse_navn, resultat, enhed, modtaget, count(*) AS copies
FROM lab_results GROUP BY ALL
"""


def harmonised_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with analyte codes compared after trimming blanks and upper-casing.

    Results delivered as ' NPU02636' or 'npu02636' then count as lymphocyte results; rows
    that become identical once their code is written the same way count once.
    """
    subjects, contacts, labs = read_cohort(spark, folder)
    canonical = labs.withColumn("analyse_kode", F.upper(F.trim(F.col("analyse_kode"))))
    return ops.feature_matrix(subjects, contacts, canonical)


HARMONISED_FEATURE_MATRIX_SQL = FEATURE_MATRIX_SQL.replace(
    "FROM lab_results WHERE analyse_kode = 'NPU02636'",
    "FROM (SELECT patient_id, proevedato, upper(trim(analyse_kode)) AS analyse_kode, analyse_navn, resultat, enhed, "
    "modtaget FROM lab_results) WHERE analyse_kode = 'NPU02636'",
)
