"""Jobs on folders given as URLs, with tables stored as directories, and restarts between steps."""

import pytest

from cohortlab.operators import cohort as ops
from cohortlab.plans.common import input_signature
from cohortlab.plans.curation import FeatureRefresher
from cohortlab.sources.tables import read_cohort
from cohortlab.streaming import feeds


@pytest.fixture()
def copied(spark, sf001, tmp_path):
    for name in ("lab_results", "patient_contacts", "cancer_registry"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    return f"file://{tmp_path}"


def test_signature_follows_the_files(spark, copied):
    before = input_signature(copied, ["cancer_registry"])
    assert input_signature(copied, ["cancer_registry"]) == before
    spark.read.parquet(f"{copied}/cancer_registry.parquet").limit(5).write.mode("append").parquet(f"{copied}/cancer_registry.parquet")
    assert input_signature(copied, ["cancer_registry"]) != before


def test_stream_reads_a_directory_by_url(spark, copied):
    labs = spark.read.parquet(f"{copied}/lab_results.parquet")
    assert feeds.lab_stream_dedup(spark, copied).count() == labs.distinct().count()


def test_refresh_takes_up_a_stopped_delivery(spark, sf001, tmp_path, monkeypatch):
    subjects, contacts, labs = read_cohort(spark, sf001)
    contacts, labs = contacts.select(*ops.CONTACT_COLUMNS), labs.select(*ops.LAB_COLUMNS)
    early = lambda df: df.where("pmod(xxhash64(patient_id), 2) = 0")
    late = lambda df: df.where("pmod(xxhash64(patient_id), 2) = 1 or patient_id is null")
    refresher = FeatureRefresher(spark, str(tmp_path / "features"), subjects)
    refresher.start(early(contacts), early(labs))

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresher, "_publish", stopped)
        with pytest.raises(RuntimeError):
            refresher.apply(1, late(contacts), late(labs))
    assert refresher.apply(1, late(contacts), late(labs))
    assert not refresher.apply(1, late(contacts), late(labs))
    whole = ops.feature_matrix(subjects, contacts, labs).select(*ops.FEATURE_COLUMNS)
    got = refresher.current().select(*ops.FEATURE_COLUMNS)
    counts = [c for c in ops.FEATURE_COLUMNS if dict(whole.dtypes)[c] in ("bigint", "string", "int")]
    assert sorted(map(str, got.select(*counts).collect())) == sorted(map(str, whole.select(*counts).collect()))
