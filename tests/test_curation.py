"""Upserts, incremental refresh and the partitioned sink against DuckDB SQL and round trips."""

import pytest
from helpers import assert_same_rows, duckdb_rows, stored_rows
from pyspark.sql import functions as F

from cohortlab.operators.upsert import BatchStore
from cohortlab.plans import cohort, curation


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_registry_upsert_matches_distinct_registry(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(curation.registry_upsert(spark, folder), duckdb_rows(folder, curation.REGISTRY_UPSERT_SQL))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lab_upsert_matches_duckdb_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(curation.lab_results_upsert(spark, folder), duckdb_rows(folder, curation.LAB_RESULTS_UPSERT_SQL))


def test_lab_upsert_does_not_depend_on_batching(spark, odd, tmp_path):
    labs = spark.read.parquet(f"{odd}/lab_results.parquet").where(F.col("proevedato").isNotNull())
    one = BatchStore(spark, str(tmp_path / "one"))
    one.append(0, labs)
    many = BatchStore(spark, str(tmp_path / "many"))
    for i, b in enumerate(curation.delivery_batches(labs, 5)):
        many.append(i, b)
    many.append(2, labs)  # applied before: ignored
    a, b = curation.curated_labs(one), curation.curated_labs(many)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_incremental_refresh_equals_full_features(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(
        curation.incremental_feature_refresh(spark, folder), duckdb_rows(folder, cohort.FEATURE_MATRIX_SQL), rel=1e-7, abs_tol=1e-7
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_partitioned_sink_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    got = curation.lab_results_partitioned_sink(spark, folder)
    assert_same_rows(got, duckdb_rows(folder, curation.LAB_RESULTS_PARTITIONED_SINK_SQL), rel=1e-9, abs_tol=1e-6)
    from cohortlab.session import work_path
    from cohortlab.sources.tables import LABS_SCHEMA

    raw = spark.read.schema(LABS_SCHEMA).parquet(f"{folder}/lab_results.parquet")
    back = spark.read.schema(LABS_SCHEMA).parquet(work_path(spark, "tables", "lab_results_by_code")).select(*raw.columns)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    assert back.schema == raw.schema


def test_refresh_resumes_after_a_restart(spark, odd, tmp_path):
    from cohortlab.operators import cohort as ops

    subjects = spark.read.parquet(f"{odd}/cancer_registry.parquet")
    labs = spark.read.parquet(f"{odd}/lab_results.parquet").select(*ops.LAB_COLUMNS)
    contacts = spark.read.parquet(f"{odd}/patient_contacts.parquet").select(*ops.CONTACT_COLUMNS)
    lab_parts = curation.delivery_batches(labs, 3, order="modtaget")
    contact_parts = curation.delivery_batches(contacts, 3)
    path = str(tmp_path / "features")
    first = curation.FeatureRefresher(spark, path, subjects)
    first.start(contact_parts[0], lab_parts[0])
    first.apply(1, contact_parts[1], lab_parts[1])
    again = curation.FeatureRefresher(spark, path, subjects)  # a new job on the same folder
    again.start(contact_parts[0], lab_parts[0])
    assert not again.apply(1, contact_parts[1], lab_parts[1])
    again.apply(2, contact_parts[2], lab_parts[2])
    assert again.version == 2
    got = again.current().select(*ops.FEATURE_COLUMNS)
    assert_same_rows(got, duckdb_rows(odd, cohort.FEATURE_MATRIX_SQL), rel=1e-7, abs_tol=1e-7)


def test_empty_lab_tables_and_missing_arrival_times(spark, odd, tmp_path):
    labs = spark.read.parquet(f"{odd}/lab_results.parquet").limit(400)
    unknown = labs.withColumn("modtaget", F.when(F.xxhash64("patient_id", "resultat") % 2 == 0, F.col("modtaget")))
    for name, rows in (("none", labs.limit(0)), ("unknown", unknown), ("never", labs.withColumn("modtaget", F.lit(None).cast("timestamp_ntz")))):
        folder = f"{tmp_path}/{name}"
        rows.write.parquet(f"{folder}/lab_results.parquet")
        for table in ("cancer_registry", "patient_contacts"):
            spark.read.parquet(f"{odd}/{table}.parquet").limit(100).write.parquet(f"{folder}/{table}.parquet")
        labs_sql = curation.LAB_RESULTS_UPSERT_SQL.replace("modtaget DESC", "modtaget DESC NULLS LAST")
        assert_same_rows(curation.lab_results_upsert(spark, folder), stored_rows(folder, labs_sql))
        refreshed = curation.incremental_feature_refresh(spark, folder)
        assert_same_rows(refreshed, stored_rows(folder, cohort.FEATURE_MATRIX_SQL), rel=1e-7, abs_tol=1e-7)


def test_an_upsert_that_stopped_goes_on_where_it_was(spark, sf001, tmp_path, monkeypatch):
    spark.read.parquet(f"{sf001}/lab_results.parquet").limit(900).write.parquet(f"{tmp_path}/lab_results.parquet")
    whole, written = BatchStore.append, []

    def counted(store, batch_id, rows):
        if len(written) == 3:
            raise RuntimeError("stopped")
        new = whole(store, batch_id, rows)
        written.append((store.path, batch_id, new))
        return new

    monkeypatch.setattr(BatchStore, "append", counted)
    with pytest.raises(RuntimeError):
        curation.lab_results_upsert(spark, str(tmp_path))
    first = set(written)
    monkeypatch.setattr(BatchStore, "append", lambda store, batch_id, rows: written.append((store.path, batch_id, whole(store, batch_id, rows))))
    got = curation.lab_results_upsert(spark, str(tmp_path))
    assert {(path, batch) for path, batch, new in written[3:] if not new} == {(path, batch) for path, batch, _ in first}
    assert_same_rows(got, stored_rows(str(tmp_path), curation.LAB_RESULTS_UPSERT_SQL))
