"""Hand-worked edge cases of the feature, preprocessing and expression operators, on small
rows built here, and a check that the plans stay free of Python UDFs."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.functions.expressions import elapsed_days
from cohortlab.operators import cohort as ops
from cohortlab.operators.preprocess import CohortPreprocessor
from cohortlab.plans import cohort
from cohortlab.sources.tables import CONTACTS_SCHEMA, LABS_SCHEMA, SUBJECTS_SCHEMA, list_files, partitions_for

D0 = dt.datetime(2020, 1, 1)


def _features(spark, points, with_subject_only=False):
    # Made-up subject, contact and results for the test.
    subjects = [("p", "M", 70, D0, "DC911", 1)]
    if with_subject_only:
        subjects.append(("q", "K", 60, D0, "DC911", 0))
    subj = spark.createDataFrame(subjects, "patient_id string, koen string, alder_ved_diagnose long, "
                                 "diagnosedato timestamp_ntz, icd10_primaer string, progression_speed_latent long")
    labs = spark.createDataFrame(
        [("p", D0 + dt.timedelta(days=d), "NPU02636", "ALC", v, "10^9/L", D0 + dt.timedelta(days=d, hours=5)) for d, v in points],
        "patient_id string, proevedato timestamp_ntz, analyse_kode string, analyse_navn string, resultat double, "
        "enhed string, modtaget timestamp_ntz",
    )
    contacts = spark.createDataFrame([("K1", "p", D0, "Ambulant", "DC911")],
                                     "dw_ek_kontakt string, patient_id string, dato_ind timestamp_ntz, kontakttype string, p_diagnose string")
    return {r["patient_id"]: r for r in ops.feature_matrix(subj, contacts, labs).collect()}


@pytest.mark.parametrize(
    "points,slope,count,vmax",
    [
        ([(0, 10.0), (10, 12.0), (20, 14.0)], 0.2, 3, 14.0),
        ([(5, 10.0)], 0.0, 1, 10.0),
        ([(100, 10.0), (100, 14.0)], 0.0, 2, 14.0),
        ([(0, 1.0), (1, None), (2, 3.0)], None, 2, 3.0),
        ([(0, 1.0), (1, float("nan")), (2, 3.0)], None, 2, 3.0),
        ([(-10, 8.0), (10, 12.0)], 0.2, 2, 12.0),
    ],
)
def test_slope_rules(spark, points, slope, count, vmax):
    row = _features(spark, points)["p"]
    assert row["alc_antal_proever"] == count and row["alc_max"] == vmax
    if slope is None:
        assert row["alc_slope"] is None
    else:
        assert row["alc_slope"] == pytest.approx(slope)
        if len({d for d, _ in points}) > 1:
            xs, ys = zip(*points)
            assert row["alc_slope"] == pytest.approx(np.polyfit(xs, ys, 1)[0])


def test_subject_without_history(spark):
    row = _features(spark, [(0, 1.0)], with_subject_only=True)["q"]
    assert (row["alc_max"], row["alc_min"], row["alc_slope"]) == (None, None, None)
    assert (row["alc_antal_proever"], row["lpr_antal_besoeg"]) == (0, 0)


def test_elapsed_days_floors(spark):
    index = dt.datetime(2020, 1, 1, 23, 0)
    df = spark.createDataFrame(
        [(index, dt.datetime(2020, 1, 2, 1, 0)), (index, dt.datetime(2020, 1, 1, 22, 0)), (index, None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(elapsed_days("b", "a")).collect()] == [0, -1, None]


def test_preprocessing_statistics(spark):
    rows = [("a", 1.0, 7.0, "M"), ("b", 2.0, 7.0, "K"), ("c", 3.0, 7.0, "M"), ("d", 10.0, 7.0, "K"), ("e", None, 7.0, None)]
    df = spark.createDataFrame(rows, "id string, x double, c double, s string")
    model = CohortPreprocessor(numericCols=["x", "c"], categoricalCols=["s"]).fit(df)
    st = model.stats
    assert st["medians"]["x"] == 2.5 and st["modes"]["s"] == "K"
    filled_mean = np.mean([1, 2, 3, 10, 2.5])
    assert st["scaling"]["x"][0] == pytest.approx(filled_mean)
    assert st["scaling"]["c"] == [7.0, 1.0]
    assert model.feature_names() == ["x", "c", "s_M"]
    out = {r["id"]: r["features"].toArray() for r in model.transform(df).collect()}
    assert out["e"][2] == 0.0 and out["a"][1] == 0.0


def test_scaling_example_and_one_hot_levels(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "c"), (10.0, "a")], "x double, s string")
    model = CohortPreprocessor(numericCols=["x"], categoricalCols=["s"]).fit(df)
    mean, sd = model.stats["scaling"]["x"]
    assert (mean, sd) == (4.0, pytest.approx(3.535534, abs=1e-6))
    assert model.feature_names() == ["x", "s_b", "s_c"]
    unseen = spark.createDataFrame([(1.0, "d")], "x double, s string")
    with pytest.raises(Exception):
        model.transform(unseen).collect()


def test_test_rows_do_not_change_training_statistics(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "x double").withColumn("split", F.lit("train"))
    test_a = spark.createDataFrame([(100.0,)], "x double").withColumn("split", F.lit("test"))
    test_b = spark.createDataFrame([(-5.0,)], "x double").withColumn("split", F.lit("test"))
    stats = []
    for test in (test_a, test_b):
        rows = train.unionByName(test)
        stats.append(CohortPreprocessor(numericCols=["x"]).fit(rows.where(F.col("split") == "train")).stats)
    assert stats[0] == stats[1]


def test_plans_have_no_python_udfs(spark, sf001):
    from cohortlab.plans import cohort, summaries, training

    for job in (cohort.feature_matrix, cohort.analyte_features, summaries.box_stats, training.preprocess):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_offsets_ignore_daylight_saving_of_the_session_zone(spark):
    from cohortlab.functions.expressions import elapsed_hours, month_start, seconds_between

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Copenhagen")
    try:
        rows = [(dt.datetime(2020, 3, 28, 12), dt.datetime(2020, 3, 30, 12)),
                (dt.datetime(2020, 10, 24, 12), dt.datetime(2020, 10, 26, 11, 59, 59, 500000))]
        df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
        got = df.select(
            elapsed_days("b", "a").alias("d"), elapsed_hours("b", "a").alias("h"),
            seconds_between("b", "a").alias("s"), month_start("b").alias("m"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [(r["d"], r["h"], r["s"]) for r in got] == [(2, 48, 172800.0), (1, 47, 172799.5)]
    assert [r["m"] for r in got] == [dt.datetime(2020, 3, 1), dt.datetime(2020, 10, 1)]


def test_distinct_lab_rows_are_dealt_into_parts_of_a_bounded_size(spark, tmp_path, monkeypatch):
    day = dt.datetime(2020, 1, 1)
    made_up = [("p", day, "NPU02636", "ALC", x, "x", day) for x in (0.0, -0.0, float("nan"), float("nan"), None, None, 1.0)]
    spark.createDataFrame(made_up, LABS_SCHEMA).write.parquet(f"{tmp_path}/lab_results.parquet")
    size = list_files(spark, f"{tmp_path}/lab_results.parquet").agg({"length": "sum"}).first()[0]
    assert partitions_for(spark, str(tmp_path), "lab_results", size) == 1
    assert partitions_for(spark, str(tmp_path), "lab_results", size // 10) >= 10
    monkeypatch.setattr(cohort, "partitions_for", lambda *_: 20)
    found = cohort.dedup_lab_results(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() == 20  # not the session's 8
    assert sorted(r["copies"] for r in found.collect()) == [1, 2, 2, 2]


def test_orphans_are_counted_in_parts_of_a_bounded_size(spark, tmp_path, monkeypatch):
    labs = [(p, D0, "A", "a", 1.0, "x", D0) for p in ("p", "q", "q", None, None, None)]
    contacts = [("1", "q", D0, "Ambulant", "C"), ("2", "p", D0, "Ambulant", "C"), ("3", None, D0, "Ambulant", "C")]
    subjects = [("p", "K", 60, D0, "C", 0), (None, "K", 60, D0, "C", 0)]
    for name, made_up, schema in (
        ("lab_results", labs, LABS_SCHEMA), ("patient_contacts", contacts, CONTACTS_SCHEMA), ("cancer_registry", subjects, SUBJECTS_SCHEMA),
    ):
        spark.createDataFrame(made_up, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(cohort, "partitions_for", lambda *_: 20)
    found = cohort.orphan_rows(spark, str(tmp_path))
    assert found.rdd.getNumPartitions() >= 20  # not the session's 8 for each table
    assert {tuple(r) for r in found.collect()} == {
        ("patient_contacts", "q", 1), ("patient_contacts", None, 1), ("lab_results", "q", 2), ("lab_results", None, 3),
    }
