"""Validation counts and evaluation metrics against DuckDB SQL and hand-worked cases."""

import pytest
from helpers import assert_same_rows, duckdb_rows

from cohortlab.plans import evaluation, validation

CASES = [
    (validation.validate_subjects, validation.VALIDATE_SUBJECTS_SQL),
    (validation.validate_contacts, validation.VALIDATE_CONTACTS_SQL),
    (validation.validate_measurements, validation.VALIDATE_MEASUREMENTS_SQL),
    (evaluation.accuracy, evaluation.ACCURACY_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (validation.analyte_variants, validation.ANALYTE_VARIANTS_SQL),
    (validation.contact_type_variants, validation.CONTACT_TYPE_VARIANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql), rel=1e-9, abs_tol=1e-9)


def test_rules_on_edge_values(spark):
    from cohortlab.operators import validation as rules

    # Made-up registry rows with deliberately invalid ages, for the test.
    subj = spark.createDataFrame(
        [("a", "M", a, None, "DC911", 0) for a in (17, 18, 120, 121)], "patient_id string, koen string, "
        "alder_ved_diagnose long, diagnosedato timestamp_ntz, icd10_primaer string, progression_speed_latent long"
    )
    counts = {r["rule"]: r["violations"] for r in rules.count_violations(subj, rules.subject_rules()).collect()}
    assert counts["age_range"] == 2 and counts["not_null:diagnosedato"] == 4
    labs = spark.createDataFrame([(-0.01,), (0.0,), (float("nan"),), (None,), (99999.0,)], "resultat double")
    r = rules.count_violations(labs, [rules.measurement_rules()[-1]]).first()
    assert r["violations"] == 3


def test_ingest_quarantine_partitions_input(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    out = validation.ingest_validated(spark, odd, str(tmp_path / "ingest")).collect()
    single = {r["rule"]: r["violations"] for r in validation.validate_measurements(spark, odd).collect()}
    for r in out:
        if r["table_name"] == "lab_results":
            assert single[r["rule"]] == r["violations"]
    written = spark.read.parquet(str(tmp_path / "ingest" / "lab_results"))
    raw = spark.read.parquet(f"{odd}/lab_results.parquet")
    assert written.count() == raw.count()
    assert written.where(F.col("status") == "clean").where(F.size("broken_rules") > 0).count() == 0
    with pytest.raises(ValueError):
        validation.ingest_validated(spark, odd, str(tmp_path / "again"), require=True)


def test_ingest_does_not_sort_rows_by_status(spark, odd, tmp_path, monkeypatch):
    written, write = [], validation.write_table
    monkeypatch.setattr(validation, "write_table", lambda df, path, **more: written.append((path, more)) or write(df, path, **more))
    validation.ingest_validated(spark, odd, str(tmp_path))
    assert len(written) == 6 and not any(more for _, more in written)
    raw = spark.read.parquet(f"{odd}/patient_contacts.parquet").count()
    parts = [spark.read.parquet(f"{tmp_path}/patient_contacts/status={status}").count() for status in ("clean", "quarantine")]
    assert sum(parts) == raw
