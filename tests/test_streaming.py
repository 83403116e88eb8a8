"""Streaming jobs: the feed is replayed as several files in arrival order, the stream is
stopped midway and restarted from its checkpoint, and the end state must equal the batch
answer. Repeated deliveries of already seen files must not be counted twice."""

import datetime as dt
import glob
import os
import shutil

from helpers import assert_same_rows, duckdb_rows

from cohortlab.plans import curation
from cohortlab.sources.tables import CONTACTS_SCHEMA, LABS_SCHEMA
from cohortlab.streaming import feeds


def _write_feed_files(df, parts, staging, feed, start=0):
    os.makedirs(feed, exist_ok=True)
    for i, part in enumerate(parts, start=start):
        out = os.path.join(staging, f"b{i}")
        part.coalesce(1).write.mode("overwrite").parquet(out)
        (src,) = glob.glob(os.path.join(out, "part-*.parquet"))
        shutil.copy(src, os.path.join(feed, f"{i:03d}.parquet"))


def test_lab_dedup_stream_restarts_without_loss_or_repeats(spark, odd, tmp_path):
    labs = spark.read.schema(LABS_SCHEMA).parquet(f"{odd}/lab_results.parquet")
    parts = curation.delivery_batches(labs, 4, order="modtaget")
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_feed_files(labs, parts[:2], str(tmp_path / "stage"), feed)
    feeds.dedup_labs_stream(spark, feed, out, ckpt)
    # Later files, plus a repeat of the first delivery arriving very late.
    _write_feed_files(labs, parts[2:] + [parts[0]], str(tmp_path / "stage"), feed, start=2)
    feeds.dedup_labs_stream(spark, feed, out, ckpt)
    got = spark.read.schema(LABS_SCHEMA).parquet(out)
    assert_same_rows(got, duckdb_rows(odd, feeds.LAB_STREAM_DEDUP_SQL))


def test_contact_counts_stream_equals_batch_counts(spark, odd, tmp_path):
    contacts = spark.read.schema(CONTACTS_SCHEMA).parquet(f"{odd}/patient_contacts.parquet")
    parts = curation.delivery_batches(contacts, 3)
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_feed_files(contacts, parts[:1], str(tmp_path / "stage"), feed)
    feeds.contact_counts_stream(spark, feed, out, ckpt)
    _write_feed_files(contacts, parts[1:] + [parts[0]], str(tmp_path / "stage"), feed, start=1)
    feeds.contact_counts_stream(spark, feed, out, ckpt)
    assert_same_rows(spark.read.parquet(out), duckdb_rows(odd, feeds.CONTACT_STREAM_VISIT_COUNTS_SQL))


def test_alc_feature_stream_equals_batch_features(spark, odd, tmp_path):
    labs = spark.read.schema(LABS_SCHEMA).parquet(f"{odd}/lab_results.parquet")
    subjects = spark.read.parquet(f"{odd}/cancer_registry.parquet")
    parts = curation.delivery_batches(labs, 3, order="modtaget")
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_feed_files(labs, parts[:2], str(tmp_path / "stage"), feed)
    feeds.alc_features_stream(spark, feed, subjects, out, ckpt)
    _write_feed_files(labs, parts[2:] + [parts[1]], str(tmp_path / "stage"), feed, start=2)
    feeds.alc_features_stream(spark, feed, subjects, out, ckpt)
    got = spark.read.parquet(out).select("patient_id", "alc_max", "alc_min", "alc_antal_proever")
    assert_same_rows(got, duckdb_rows(odd, feeds.LAB_STREAM_ALC_FEATURES_SQL))


def test_monthly_stream_counts_complete_months(spark, odd, tmp_path):
    labs = spark.read.schema(LABS_SCHEMA).parquet(f"{odd}/lab_results.parquet")
    parts = curation.delivery_batches(labs, 3, order="modtaget")
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_feed_files(labs, parts, str(tmp_path / "stage"), feed)
    feeds.monthly_alc_stream(spark, feed, out, ckpt)
    got = {r["sample_month"].replace(tzinfo=None): r for r in spark.read.parquet(out).collect()}
    exact = duckdb_rows(
        odd,
        "SELECT date_trunc('month', proevedato) AS m, count(*) AS n FROM lab_results "
        "WHERE analyse_kode = 'NPU02636' AND proevedato IS NOT NULL GROUP BY ALL",
    )
    exact = {r.m.to_pydatetime(): r.n for r in exact.itertuples()}
    assert got, "no month was completed"
    for month, row in got.items():
        # A month may lose rows that arrived after the watermark passed it, never gain any.
        assert 0 < row["n_results"] <= exact[month]
    assert sum(r["n_results"] for r in got.values()) >= 0.9 * sum(exact[m] for m in got)


def _small_files(spark, kind, row, feed, n=6):
    """A feed of ``n`` files with one made-up row each; the last repeats the first."""
    for k in range(n):
        spark.createDataFrame([row(k % (n - 1))], kind).coalesce(1).write.mode("append").parquet(feed)


def _batches(checkpoint):
    return len([f for f in os.listdir(os.path.join(checkpoint, "commits")) if f.isdigit()])


def test_contact_counts_take_many_small_files_in_one_batch(spark, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _small_files(spark, CONTACTS_SCHEMA, lambda k: (f"c{k}", "p", dt.datetime(2020, 1, 1), "Ambulant", "D1"), feed)
    feeds.contact_counts_stream(spark, feed, out, ckpt)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("p", 5)]
    assert _batches(ckpt) == 1


def _lab_row(k):
    return "p", dt.datetime(2020, 1 + k, 1), "NPU02636", "ALC", float(k), "x", dt.datetime(2020, 12, 2)


def test_lab_dedup_takes_many_small_files_in_one_batch_and_keeps_its_state_on_disk(spark, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _small_files(spark, LABS_SCHEMA, _lab_row, feed)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    feeds.dedup_labs_stream(spark, feed, out, ckpt)
    assert spark.read.parquet(out).count() == 5
    assert _batches(ckpt) == 1
    with open(os.path.join(ckpt, "offsets", "0")) as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before


def test_alc_features_take_many_small_files_in_one_batch(spark, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _small_files(spark, LABS_SCHEMA, _lab_row, feed)
    feeds.alc_features_stream(spark, feed, spark.createDataFrame([("p",)], "patient_id string"), out, ckpt)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [("p", 4.0, 0.0, 5)]
    assert _batches(ckpt) == 1


def test_monthly_stream_needs_few_tasks_for_each_batch(spark, tmp_path):
    feed, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _small_files(spark, LABS_SCHEMA, _lab_row, feed)
    feeds.monthly_alc_stream(spark, feed, out, ckpt)
    assert len([d for d in os.listdir(os.path.join(ckpt, "state", "0")) if d.isdigit()]) <= 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
