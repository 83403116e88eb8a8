"""Published versions and bucketed tables: whole or not at all, and only what an update touches is rewritten."""

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import curation
from cohortlab.sources.versions import BucketedTable, Versions


def test_readers_see_the_newest_whole_version(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    with pytest.raises(LookupError):
        versions.read("a")
    versions.publish({"a": spark.range(1), "b": spark.range(2)})

    failing = spark.range(3).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        versions.publish({"a": spark.range(5), "b": failing})
    again = Versions(spark, str(tmp_path))  # a new job
    assert (again.read("a").count(), again.read("b").count(), again.superseded()) == (1, 2, [])
    assert again.publish({"a": spark.range(7)}) == 2
    assert [again.read("a").count(), again.read("a", 1).count(), again.read("b").count()] == [7, 1, 2]
    assert len(again.superseded()) == 1


def test_an_update_replaces_only_its_buckets(spark, tmp_path):
    rows = lambda keys, v: spark.createDataFrame([(f"k{k}", v) for k in keys], "key string, v long")
    table = BucketedTable(spark, str(tmp_path), "key", 8)
    table.replace(rows(range(50), 1), list(range(8)), 0)
    before = set(table.read().inputFiles())
    bucket = rows([3], 0).select(table.bucket()).first()[0]
    kept = table.read([bucket]).where("key != 'k3'")
    table.replace(kept.unionAll(rows([3], 2)), [bucket], 1)
    assert {r["key"]: r["v"] for r in table.read().collect()} == {f"k{k}": 1 + (k == 3) for k in range(50)}
    assert len(before - set(table.read().inputFiles())) == 1
    table.replace(table.read([bucket]).limit(0), [bucket], 2)
    assert table.read([bucket]).count() == 0 and table.applied(2) and not table.applied(3)


def test_a_small_delivery_reads_few_buckets(spark, tmp_path):
    subjects = spark.createDataFrame([(f"p{k}",) for k in range(40)], "patient_id string")
    for column in curation.ops.SUBJECT_COLUMNS[1:]:
        kind = {"alder_ved_diagnose": "long", "progression_speed_latent": "long", "diagnosedato": "timestamp_ntz"}.get(column, "string")
        subjects = subjects.withColumn(column, F.lit(None).cast(kind))
    contacts = subjects.selectExpr("'k' dw_ek_kontakt", "patient_id", "timestamp_ntz'2020-01-01' dato_ind", "'x' kontakttype", "'x' p_diagnose")
    labs = spark.createDataFrame([], curation.LABS_SCHEMA)
    refresher = curation.FeatureRefresher(spark, str(tmp_path), subjects)
    refresher.start(contacts, labs)
    before = set(refresher.current().inputFiles())
    refresher.apply(1, contacts.where("patient_id = 'p7'").withColumn("kontakttype", F.lit("y")), labs)
    assert len(before - set(refresher.current().inputFiles())) == 1
    assert {r["patient_id"]: r["lpr_antal_besoeg"] for r in refresher.current().collect()} == {f"p{k}": 1 + (k == 7) for k in range(40)}
    bucket = subjects.where("patient_id = 'p7'").select(refresher.features.bucket()).first()[0]
    read = [r[0] for r in refresher.contacts.rows([bucket]).select(F.input_file_name()).distinct().collect()]
    assert read and all(f"_bucket={bucket}/" in path for path in read)
