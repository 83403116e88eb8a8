"""Validation jobs for the raw registry tables, and the ingest job that quarantines bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import validation as rules
from cohortlab.session import fresh_path
from cohortlab.sources.tables import read_delivered, read_table, write_table


def validate_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per subject rule, including whether the stored schema is exactly right."""
    stored = read_table(spark, folder, "cancer_registry", declared=False)
    schema_bad = rules.schema_violation(stored.schema)
    counts = rules.count_violations(read_delivered(spark, folder, "cancer_registry"), rules.subject_rules())
    schema_row = spark.range(1).select(
        F.lit("schema").alias("rule"), F.lit(schema_bad).cast("long").alias("violations"), F.lit(schema_bad == 0).alias("valid")
    )
    return schema_row.unionByName(counts)


VALIDATE_SUBJECTS_SQL = """
SELECT rule, violations, violations = 0 AS valid FROM (
SELECT 'schema' AS rule, CASE WHEN string_agg(column_name || ':' || column_type, ',') =
  'patient_id:VARCHAR,koen:VARCHAR,alder_ved_diagnose:BIGINT,diagnosedato:TIMESTAMP,icd10_primaer:VARCHAR,'
  || 'progression_speed_latent:BIGINT' THEN 0 ELSE 1 END::BIGINT AS violations, NULL FROM (DESCRIBE cancer_registry)
UNION ALL SELECT 'not_null:patient_id', count(*) FILTER (WHERE patient_id IS NULL), NULL FROM cancer_registry
UNION ALL SELECT 'not_null:koen', count(*) FILTER (WHERE koen IS NULL), NULL FROM cancer_registry
UNION ALL SELECT 'not_null:alder_ved_diagnose', count(*) FILTER (WHERE alder_ved_diagnose IS NULL), NULL FROM cancer_registry
UNION ALL SELECT 'not_null:diagnosedato', count(*) FILTER (WHERE diagnosedato IS NULL), NULL FROM cancer_registry
UNION ALL SELECT 'not_null:icd10_primaer', count(*) FILTER (WHERE icd10_primaer IS NULL), NULL FROM cancer_registry
UNION ALL SELECT 'not_null:progression_speed_latent', count(*) FILTER (WHERE progression_speed_latent IS NULL), NULL
          FROM cancer_registry
UNION ALL SELECT 'koen_in_set', count(*) FILTER (WHERE koen IS NULL OR koen NOT IN ('M', 'K')), NULL FROM cancer_registry
UNION ALL SELECT 'age_range', count(*) FILTER (WHERE alder_ved_diagnose IS NULL OR alder_ved_diagnose NOT BETWEEN 18 AND 120),
          NULL FROM cancer_registry
UNION ALL SELECT 'outcome_in_set', count(*) FILTER (WHERE progression_speed_latent IS NULL
          OR progression_speed_latent NOT IN (0, 1)), NULL FROM cancer_registry)
"""


def validate_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per contact rule."""
    return rules.count_violations(read_delivered(spark, folder, "patient_contacts"), rules.contact_rules())


VALIDATE_CONTACTS_SQL = """
SELECT rule, violations, violations = 0 AS valid FROM (
SELECT 'not_null:dw_ek_kontakt' AS rule, count(*) FILTER (WHERE dw_ek_kontakt IS NULL) AS violations FROM patient_contacts
UNION ALL SELECT 'not_null:patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM patient_contacts
UNION ALL SELECT 'not_null:dato_ind', count(*) FILTER (WHERE dato_ind IS NULL) FROM patient_contacts
UNION ALL SELECT 'not_null:kontakttype', count(*) FILTER (WHERE kontakttype IS NULL) FROM patient_contacts
UNION ALL SELECT 'not_null:p_diagnose', count(*) FILTER (WHERE p_diagnose IS NULL) FROM patient_contacts
UNION ALL SELECT 'dato_ind_timestamp', count(*) FILTER (WHERE TRY_CAST(dato_ind AS TIMESTAMP) IS NULL) FROM patient_contacts
UNION ALL SELECT 'type_in_set', count(*) FILTER (WHERE kontakttype IS NULL OR kontakttype NOT IN ('Ambulant', 'Indlagt'))
          FROM patient_contacts)
"""


def validate_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Violations per measurement rule."""
    return rules.count_violations(read_delivered(spark, folder, "lab_results"), rules.measurement_rules())


VALIDATE_MEASUREMENTS_SQL = """
SELECT rule, violations, violations = 0 AS valid FROM (
SELECT 'not_null:patient_id' AS rule, count(*) FILTER (WHERE patient_id IS NULL) AS violations FROM lab_results
UNION ALL SELECT 'not_null:proevedato', count(*) FILTER (WHERE proevedato IS NULL) FROM lab_results
UNION ALL SELECT 'not_null:analyse_kode', count(*) FILTER (WHERE analyse_kode IS NULL) FROM lab_results
UNION ALL SELECT 'not_null:analyse_navn', count(*) FILTER (WHERE analyse_navn IS NULL) FROM lab_results
UNION ALL SELECT 'not_null:resultat', count(*) FILTER (WHERE resultat IS NULL) FROM lab_results
UNION ALL SELECT 'not_null:enhed', count(*) FILTER (WHERE enhed IS NULL) FROM lab_results
UNION ALL SELECT 'result_non_negative', count(*) FILTER (WHERE resultat IS NULL OR isnan(resultat) OR resultat < 0)
          FROM lab_results)
"""

INGEST_TABLES = ("cancer_registry", "patient_contacts", "lab_results")


def ingest_validated(spark: SparkSession, folder: str, out: str, require: bool = False) -> DataFrame:
    """Read the declared columns of the raw tables and split them into clean and quarantined rows.

    Each table is written to ``out/<table>``, partitioned by ``status``: ``clean``
    rows as delivered, ``quarantine`` rows with ``broken_rules``, the names of the rules
    they break. Each partition is written by itself, so no task sorts its rows by status.
    Violations per table and rule are then counted from the quarantine partition alone. With ``require`` the job fails when any count is non-zero.
    """
    results = []
    for name in INGEST_TABLES:
        if name == "cancer_registry":
            schema_bad = rules.schema_violation(read_table(spark, folder, name, declared=False).schema)
        df = read_delivered(spark, folder, name)
        table_rules = rules.RULES[name]()
        marked = df.withColumn("broken_rules", rules.broken_rules(table_rules))
        write_table(marked.where(F.size("broken_rules") == 0), f"{out}/{name}/status=clean")
        write_table(marked.where(F.size("broken_rules") > 0), f"{out}/{name}/status=quarantine")
        quarantined = spark.read.parquet(f"{out}/{name}/status=quarantine")
        counts = quarantined.agg(
            *[F.count_if(F.array_contains("broken_rules", r.name)).alias(f"_{i}") for i, r in enumerate(table_rules)]
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    *[F.struct(F.lit(r.name).alias("rule"), F.col(f"_{i}").alias("violations")) for i, r in enumerate(table_rules)]
                )
            ).alias("r")
        ).select(F.lit(name).alias("table_name"), "r.rule", F.col("r.violations").cast("long").alias("violations"))
        if name == "cancer_registry":
            stacked = spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit("schema").alias("rule"), F.lit(schema_bad).cast("long").alias("violations")
            ).unionByName(stacked)
        results.append(stacked)
    out_df = results[0].unionByName(results[1]).unionByName(results[2])
    if require:
        rules.require_valid(out_df)
    return out_df


def cohort_ingest_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validated ingest of the three cohort tables into the shared folder."""
    return ingest_validated(spark, folder, fresh_path(spark, "tables", "ingest"))


def canonical_code(c: str = "analyse_kode"):
    """Analyte code without surrounding blanks, in upper case (' npu02636' -> 'NPU02636')."""
    return F.upper(F.trim(F.col(c)))


def canonical_contact_type(c: str = "kontakttype"):
    """'Ambulant' or 'Indlagt' whatever the case and blanks; other values trimmed."""
    t = F.trim(F.col(c))
    return F.when(F.upper(t) == "AMBULANT", F.lit("Ambulant")).when(F.upper(t) == "INDLAGT", F.lit("Indlagt")).otherwise(t)


def analyte_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each spelling of analyte code, name and unit with its canonical code, rows and patients."""
    labs = read_table(spark, folder, "lab_results")
    return labs.groupBy("analyse_kode", "analyse_navn", "enhed").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("patient_id").alias("n_patients")
    ).withColumn("canonical_code", canonical_code()).select(
        "analyse_kode", "analyse_navn", "enhed", "canonical_code", "n_rows", "n_patients"
    )


ANALYTE_VARIANTS_SQL = """
SELECT analyse_kode, analyse_navn, enhed, upper(trim(analyse_kode)) AS canonical_code, count(*) AS n_rows,
       count(DISTINCT patient_id) AS n_patients
FROM lab_results GROUP BY analyse_kode, analyse_navn, enhed
"""


def harmonised_features_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored spelling of code, name and unit counts for which analyte.

    The code alone decides, without white space of any kind around it and in upper case.
    ``exact`` marks the spellings that features on stored codes see too.
    """
    labs = read_table(spark, folder, "lab_results").groupBy("analyse_kode", "analyse_navn", "enhed").agg(F.count("*").alias("n_rows"))
    code = F.upper(F.regexp_replace("analyse_kode", r"(?U)^\s+|\s+$", ""))
    return labs.withColumn("analyte_code", F.nullif(code, F.lit(""))).select(
        "analyse_kode", "analyse_navn", "enhed", "analyte_code",
        F.col("analyte_code").isNotNull().alias("counts"),
        F.coalesce(F.col("analyse_kode") == F.col("analyte_code"), F.lit(False)).alias("exact"),
        "n_rows",
    )


HARMONISED_FEATURES_CONTRACT_SQL = r"""
SELECT analyse_kode, analyse_navn, enhed, code AS analyte_code, code IS NOT NULL AS counts,
       coalesce(code = analyse_kode, false) AS exact, count(*) AS n_rows
FROM (SELECT *, nullif(upper(regexp_replace(analyse_kode, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g')), '') AS code
      FROM lab_results) GROUP BY ALL
"""


def contact_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored contact type with its canonical type, rows and patients."""
    contacts = read_table(spark, folder, "patient_contacts")
    return contacts.groupBy("kontakttype").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("patient_id").alias("n_patients")
    ).select("kontakttype", canonical_contact_type().alias("canonical_type"), "n_rows", "n_patients")


CONTACT_TYPE_VARIANTS_SQL = """
SELECT kontakttype,
       CASE WHEN upper(trim(kontakttype)) = 'AMBULANT' THEN 'Ambulant'
            WHEN upper(trim(kontakttype)) = 'INDLAGT' THEN 'Indlagt' ELSE trim(kontakttype) END AS canonical_type,
       count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients
FROM patient_contacts GROUP BY kontakttype
"""
