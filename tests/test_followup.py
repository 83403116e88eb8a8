"""Linked samples, survival, drift, extracts and spellings against DuckDB SQL and worked examples."""

import pytest
from helpers import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from cohortlab.plans import monitoring, sharing, validation
from cohortlab.plans.common import published


def test_drift_matches_duckdb_sql(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.001")  # the plain version compares every value with every patient
    assert_same_rows(monitoring.cohort_drift(spark, folder), duckdb_rows(folder, monitoring.COHORT_DRIFT_SQL))


def test_distance_between_years(spark):
    rows = [("f", 2001, 1.0), ("f", 2002, 2.0), ("f", 2003, 2.0), ("f", 2003, 3.0), ("f", 2003, None), ("g", 2001, None), ("g", 2002, 5.0)]
    found = monitoring.yearly_distance(spark.createDataFrame(rows, "feature string, year int, value double"))
    assert {tuple(r) for r in found.collect()} == {
        ("f", 2001, 1, 0, None), ("f", 2002, 1, 0, 1.0), ("f", 2003, 3, 1, 0.5), ("g", 2001, 1, 1, None), ("g", 2002, 1, 0, None),
    }
    assert monitoring.yearly_distance(spark.createDataFrame([], "feature string, year int, value double")).count() == 0


def test_extract_keeps_persons_apart_from_their_ids(spark, sf001):
    events = sharing.study_extract(spark, sf001)
    persons = published(spark, sf001, "study_extract").read("persons")
    assert events.join(persons, "person", "left_anti").count() == 0
    assert persons.columns == ["person", "koen", "alder_ved_diagnose", "progression_speed_latent"]
    other = spark.createDataFrame([("p1",)], "patient_id string").select(sharing.pseudonym("a"), sharing.pseudonym("b")).first()
    assert other[0] != other[1]
    # made-up codes that must not leave
    for code in ("SYNT-00042", "seen 2020-01-02", "a long note about the patient, in free text"):
        with pytest.raises(ValueError):
            sharing.require_deidentified(spark.createDataFrame([(code,), ("NPU02636",), (None,)], "code string"))


def test_white_space_around_codes(spark, tmp_path):
    codes = ["\u00a0npu1\t", " ", "NPU1", None, "\u2003NPU1", "n p"]
    labs = spark.createDataFrame([(c,) for c in codes], "analyse_kode string")
    for name in ("patient_id", "analyse_navn", "enhed"):
        labs = labs.withColumn(name, F.lit("x"))
    labs.write.parquet(f"{tmp_path}/lab_results.parquet")
    found = {r["analyse_kode"]: (r["analyte_code"], r["counts"], r["exact"]) for r in validation.harmonised_features_contract(spark, str(tmp_path)).collect()}
    assert found == {codes[0]: ("NPU1", True, False), " ": (None, False, False), "NPU1": ("NPU1", True, True), None: (None, False, False),
                     codes[4]: ("NPU1", True, False), "n p": ("N P", True, False)}
