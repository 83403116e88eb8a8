"""Deliveries with wrong types, bad labels, unseen levels and empty codes. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import curation, training, tuning, validation
from cohortlab.plans.common import publish, published
from cohortlab.session import work_path

SUBJECTS = "patient_id string, koen string, alder_ved_diagnose string, diagnosedato string, icd10_primaer string, progression_speed_latent long"
CONTACTS = "dw_ek_kontakt long, patient_id string, dato_ind string, kontakttype string, p_diagnose string"
LABS = "patient_id string, proevedato timestamp_ntz, analyse_kode string, analyse_navn string, resultat string, enhed string, modtaget timestamp_ntz"


def counts(df):
    return {r["rule"]: r["violations"] for r in df.collect() if r["violations"]}


@pytest.fixture(scope="module")
def text_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("delivered"))
    day = "2020-01-02 03:04:05"
    subjects = [("a", "M", "61", day, "DC911", 1), ("b", "K", "old", day, "DC911", 0), ("c", "K", "17", None, "DC911", 0)]
    contacts = [(1, "a", day, "Ambulant", "x"), (2, "a", "yesterday", "Indlagt", "x"), (3, "a", None, "Indlagt", "x")]
    labs = [("a", None, "N", "n", value, "u", None) for value in ("1.5", "-1", "high", "NaN")]
    for name, rows, schema in (("cancer_registry", subjects, SUBJECTS), ("patient_contacts", contacts, CONTACTS), ("lab_results", labs, LABS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_values_stored_as_text_are_counted_not_refused(spark, text_tables):
    subjects = counts(validation.validate_subjects(spark, text_tables))
    assert subjects == {"schema": 1, "not_null:diagnosedato": 1, "age_range": 2}
    contacts = counts(validation.validate_contacts(spark, text_tables))
    assert contacts == {"not_null:dato_ind": 1, "dato_ind_timestamp": 2}
    labs = counts(validation.validate_measurements(spark, text_tables))
    assert labs == {"not_null:proevedato": 4, "result_non_negative": 3}


def test_ingest_counts_text_values_alike_and_keeps_them(spark, text_tables, tmp_path):
    found = validation.ingest_validated(spark, text_tables, str(tmp_path))
    assert counts(found.where("table_name = 'patient_contacts'")) == {"not_null:dato_ind": 1, "dato_ind_timestamp": 2}
    stored = spark.read.parquet(f"{tmp_path}/patient_contacts").where("status = 'quarantine'")
    assert {r["dato_ind"] for r in stored.collect()} == {"yesterday", None}


@pytest.mark.parametrize("label", [None, 2])
def test_a_bad_label_fails_the_job_even_when_only_counted(spark, tmp_path, label):
    rows = spark.createDataFrame([(1, 0.5, 1), (2, 0.7, label)], "sample_id long, width double, target long")
    rows.write.parquet(f"{tmp_path}/tumour_samples.parquet")
    for job in (tuning.labelled_source, tuning.random_split):
        with pytest.raises(ValueError, match="1 rows differ"):
            job(spark, str(tmp_path)).count()


def test_an_unseen_level_fails_with_a_single_training_level(spark, monkeypatch):
    rows = spark.createDataFrame([("a", "train", "K"), ("b", "test", "M")], "patient_id string, split string, koen string")
    monkeypatch.setattr(training, "impute_mode", lambda spark, folder: rows)
    with pytest.raises(ValueError, match="not seen"):
        training.one_hot(spark, "")
    monkeypatch.setattr(training, "impute_mode", lambda spark, folder: rows.where("koen = 'K'"))
    assert training.one_hot(spark, "").count() == 0


def test_empty_and_missing_codes_stay_apart(spark, tmp_path):
    rows = [("a", code, value) for code, value in (("", 1.0), (None, 2.0), ("N/1", 3.0), ("N/1", 3.0))]
    labs = spark.createDataFrame(rows, "patient_id string, analyse_kode string, resultat double")
    for name in ("proevedato", "modtaget"):
        labs = labs.withColumn(name, F.lit(None).cast("timestamp_ntz"))
    labs.write.parquet(f"{tmp_path}/lab_results.parquet")
    found = {tuple(r) for r in curation.lab_results_partitioned_sink(spark, str(tmp_path)).collect()}
    assert found == {("", 1, 1.0), (None, 1, 2.0), ("N/1", 2, 6.0)}
    stored = spark.read.parquet(work_path(spark, "tables", "lab_results_by_code"))
    assert sorted(map(str, (r["analyse_kode"] for r in stored.collect()))) == ["", "N/1", "N/1", "None"]


def test_an_earlier_written_table_still_reads_after_another_run(spark, tmp_path):
    folder = str(tmp_path)
    first = publish(spark, folder, "numbers", spark.range(3))
    publish(spark, folder, "numbers", spark.range(5))
    assert first.count() == 3
    assert published(spark, folder, "numbers").read("numbers").count() == 5
