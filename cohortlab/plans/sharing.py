"""Extracts for others: histories under pseudonyms, with days since diagnosis instead of dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.expressions import clean_double
from cohortlab.operators import cohort as ops
from cohortlab.plans.common import published
from cohortlab.sources.tables import partitions_for, read_cohort

CONTACT_TYPES = ["Ambulant", "Indlagt"]
#: Patient ids, contact ids and dates, wherever they stand in a text.
_TRACES = r"(SYNT|KONT)-?\d|\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4}"
#: Codes are short; anything longer is free text.
_CODE_LENGTH = 32


def pseudonym(salt: str, patient: str = "patient_id") -> Column:
    """The patient's pseudonym: the same for the same salt in every table and run."""
    return F.sha2(F.concat(F.lit(salt), F.col(patient)), 256)


def require_deidentified(events: DataFrame) -> None:
    """Raise when a code holds an id or a date or is free text; codes are checked once each."""
    code = F.col("code")
    bad = events.select("code").distinct().where(code.rlike(_TRACES) | (F.length(code) > _CODE_LENGTH)).count()
    if bad:
        raise ValueError(f"{bad} codes hold an id, a date or free text; the extract is not published")


def study_extract(spark: SparkSession, folder: str, salt: str = "study") -> DataFrame:
    """Contacts and lab results of registered patients without ids, dates or notes.

    Publishes the events together with sex, age and outcome of each person under the same
    pseudonyms, replacing the previous extract. Only who knows the salt can link them to patients.
    """
    subjects, contacts, labs = read_cohort(spark, folder)
    subj = ops.distinct_subjects(subjects).where(F.col("diagnosedato").isNotNull())
    person = pseudonym(salt).alias("person")
    parts = partitions_for(spark, folder, "lab_results")
    visits = ops.contact_days(contacts, subj, distinct_rows=True, parts=parts).select(
        person, F.lit("contact").alias("source"), "days",
        F.when(F.col("kontakttype").isin(CONTACT_TYPES), F.col("kontakttype")).alias("code"), F.lit(None).cast("double").alias("value"),
    )
    columns = ("patient_id", "proevedato", "analyse_kode", "resultat")
    results = ops.align_to_index(
        labs, subj, None, distinct_rows=True, subject_cols=("diagnosedato",), lab_cols=columns, parts=parts, shuffled_once=True
    ).select(
        person, F.lit("lab").alias("source"), "days", F.col("analyse_kode").alias("code"), clean_double("resultat").alias("value")
    )
    require_deidentified(labs.select(F.col("analyse_kode").alias("code")))
    persons = subj.select(person, "koen", "alder_ved_diagnose", "progression_speed_latent")
    extract = published(spark, folder, "study_extract")
    return extract.read("events", extract.publish({"events": visits.unionByName(results), "persons": persons}))


STUDY_EXTRACT_SQL = """
WITH subj AS (SELECT DISTINCT * FROM cancer_registry WHERE diagnosedato IS NOT NULL)
SELECT sha256('study' || c.patient_id) AS person, 'contact' AS source,
       floor((epoch_us(dato_ind) - epoch_us(diagnosedato)) / 86400000000.0)::BIGINT AS days,
       CASE WHEN kontakttype IN ('Ambulant', 'Indlagt') THEN kontakttype END AS code, NULL::DOUBLE AS value
FROM (SELECT DISTINCT * FROM patient_contacts) c JOIN subj s ON c.patient_id = s.patient_id
UNION ALL
SELECT sha256('study' || l.patient_id), 'lab', floor((epoch_us(proevedato) - epoch_us(diagnosedato)) / 86400000000.0)::BIGINT,
       analyse_kode, CASE WHEN isnan(resultat) THEN NULL ELSE resultat END
FROM (SELECT DISTINCT * FROM lab_results) l JOIN subj s ON l.patient_id = s.patient_id
"""
