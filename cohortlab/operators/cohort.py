"""Cohort operators: align results to each subject's index date and reduce histories to features.

Inputs are the three registry tables (``sources.tables`` schemas): one row per subject
with its diagnosis (index) date, many contacts per subject and many lab results per
subject. Identical delivered rows are collapsed where the feature definitions say so;
NaN results are treated as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.expressions import clean_double, elapsed_days
from cohortlab.operators.aggregates import SLOPE_PARTS, guarded_slope, slope_parts
from cohortlab.operators.joins import dealt, hot_keys, join_distinct, join_to_subjects, shuffle_partitions

ALC_CODE = "NPU02636"
KEY = "patient_id"
LAB_COLUMNS = ["patient_id", "proevedato", "analyse_kode", "analyse_navn", "resultat", "enhed", "modtaget"]
CONTACT_COLUMNS = ["dw_ek_kontakt", "patient_id", "dato_ind", "kontakttype", "p_diagnose"]
SUBJECT_COLUMNS = [
    "patient_id",
    "koen",
    "alder_ved_diagnose",
    "diagnosedato",
    "icd10_primaer",
    "progression_speed_latent",
]
FEATURE_COLUMNS = [
    "patient_id",
    "koen",
    "alder_ved_diagnose",
    "progression_speed_latent",
    "alc_max",
    "alc_min",
    "alc_antal_proever",
    "alc_slope",
    "lpr_antal_besoeg",
]


def distinct_subjects(subjects: DataFrame, parts: int | None = None) -> DataFrame:
    """Registry rows with identical repeated deliveries collapsed to one.

    Copies are combined map-side before the shuffle (so even a subject delivered very
    many times costs one row per input partition), and the result is hash-partitioned by
    patient id, which every later join on the patient id reuses. With ``parts`` above the
    session's number of shuffle partitions these joins run in so many parts.
    """
    rows = subjects.select(*SUBJECT_COLUMNS).distinct()
    return rows.repartition(parts, KEY) if parts and parts > shuffle_partitions(rows) else rows.repartition(KEY)


def distinct_labs(labs: DataFrame, parts: int | None = None) -> DataFrame:
    """Lab rows with identical repeats collapsed; re-deliveries that differ are kept."""
    rows = labs.select(*LAB_COLUMNS)
    # ``distinct`` normalises the result value first and would shuffle again if that dealt the rows.
    return dealt(rows, parts, *[c for c in LAB_COLUMNS if c != "resultat"]).distinct()


def align_to_index(
    labs: DataFrame,
    subjects: DataFrame,
    code: str | None = ALC_CODE,
    distinct_rows: bool = False,
    subject_cols: Sequence[str] = ("diagnosedato", "progression_speed_latent"),
    lab_cols: Sequence[str] = ("patient_id", "proevedato", "resultat"),
    parts: int | None = None,
    shuffled_once: bool = False,
) -> DataFrame:
    """Lab results of registered subjects with ``days`` since each subject's index date.

    ``code`` keeps one analyte (exact match; ``None`` keeps all). ``subjects`` must hold
    distinct registry rows. ``distinct_rows`` collapses identical lab rows first, with
    ``shuffled_once`` in the ``parts`` partitions of the join.
    ``resultat`` comes out with NaN as NULL; negative days are kept.
    """
    rows = labs
    if code is not None:
        rows = rows.where(F.col("analyse_kode") == F.lit(code))
    wanted = dict.fromkeys(["diagnosedato", *subject_cols])
    subj = subjects.select(KEY, *[c for c in wanted if c != KEY])
    if distinct_rows and shuffled_once:
        joined = join_distinct(rows.select(*LAB_COLUMNS), subj, lab_cols, parts or 1)
    else:
        # Hot subjects are found on the delivered rows: counting them needs only the key
        # column, and repeats can only make a subject look larger.
        hot = hot_keys(rows.select(KEY), KEY)
        if distinct_rows:
            rows = distinct_labs(rows, parts)
        joined = join_to_subjects(rows.select(*lab_cols), subj, KEY, "inner", hot=hot)
    out = joined.withColumn("days", elapsed_days("proevedato", "diagnosedato"))
    if "resultat" in lab_cols:
        out = out.withColumn("resultat", clean_double("resultat"))
    return out


def contact_days(contacts: DataFrame, subjects: DataFrame, distinct_rows: bool = False, parts: int | None = None) -> DataFrame:
    """Contacts of registered subjects with whole ``days`` from the index date to ``dato_ind``.

    ``distinct_rows`` collapses identical contacts first, with ``parts`` in the partitions of the join.
    """
    rows, subj = contacts.select(*CONTACT_COLUMNS), subjects.select(KEY, "diagnosedato")
    if distinct_rows and parts:
        joined = join_distinct(rows, subj, CONTACT_COLUMNS, parts)
    else:
        hot = hot_keys(rows.select(KEY), KEY)
        joined = join_to_subjects(rows.distinct() if distinct_rows else rows, subj, KEY, "inner", hot=hot)
    return joined.withColumn("days", elapsed_days("dato_ind", "diagnosedato"))


def visit_counts(contacts: DataFrame) -> DataFrame:
    """Distinct contact rows per subject, of every contact type, registered or not."""
    return (
        contacts.select(*CONTACT_COLUMNS)
        .distinct()
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n_contacts"))
    )


def marker_features(aligned: DataFrame, prefix: str = "alc") -> DataFrame:
    """Per subject: max, min and count of non-missing results and the guarded slope on days."""
    out = aligned.groupBy(KEY).agg(
        F.max("resultat").alias(f"{prefix}_max"),
        F.min("resultat").alias(f"{prefix}_min"),
        F.count("resultat").alias(f"{prefix}_antal_proever"),
        *slope_parts("days", "resultat"),
    )
    return out.withColumn(f"{prefix}_slope", guarded_slope()).drop(*SLOPE_PARTS)


def feature_matrix(
    subjects: DataFrame,
    contacts: DataFrame,
    labs: DataFrame,
    code: str = ALC_CODE,
    horizon_days: int | None = None,
) -> DataFrame:
    """One feature row per distinct registry row.

    Columns: sex, age and outcome as registered; max, min, count and guarded slope of
    the ``code`` results on days since diagnosis (identical lab rows once); and the
    number of distinct contacts. Subjects without history get NULL marker features and
    zero counts. With ``horizon_days`` only rows up to that many days after diagnosis
    count (rows with unknown days do not).
    """
    subj = distinct_subjects(subjects)
    aligned = align_to_index(labs, subj, code, distinct_rows=True, subject_cols=("diagnosedato",))
    if horizon_days is not None:
        aligned = aligned.where(F.col("days") <= F.lit(horizon_days))
        visits = (
            contact_days(contacts, subj, distinct_rows=True)
            .where(F.col("days") <= F.lit(horizon_days))
            .groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("n_contacts"))
        )
    else:
        visits = visit_counts(contacts)
    marker = marker_features(aligned)
    out = (
        subj.join(marker, KEY, "left")
        .join(visits.withColumnRenamed("n_contacts", "lpr_antal_besoeg"), KEY, "left")
        .fillna(0, subset=["alc_antal_proever", "lpr_antal_besoeg"])
    )
    return out.select(*FEATURE_COLUMNS)
