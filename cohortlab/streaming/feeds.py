"""Stream jobs over the lab and contact feeds."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators import cohort as ops
from cohortlab.plans.common import data_signature, lasting_path
from cohortlab.sources.tables import CONTACTS_SCHEMA, LABS_SCHEMA, list_files, read_table, table_path, write_table


#: Bytes of files that one micro-batch takes up; a single larger file is a batch of its own.
BATCH_BYTES = 512 * 1024 * 1024
#: State of one row per patient or feed row outgrows executor memory, so it is kept on their disks.
LARGE_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1500",  # for all partitions of an executor
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",  # saves a lookup for each row
}
#: State of one row per month: more partitions would only add tasks to every micro-batch.
SMALL_STATE = {"spark.sql.shuffle.partitions": "2"}


@contextmanager
def stream_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Start streams with ``settings``; the session has its own again afterwards.

    A stream takes them over when it starts, and one that continues keeps those of its checkpoint."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def read_feed(spark: SparkSession, source: str, schema: T.StructType, pattern: str | None = None,
              max_files: int | None = None) -> DataFrame:
    """The Parquet files of ``source`` (matching ``pattern``) as a stream, oldest first.

    A micro-batch takes ``max_files`` files, or else as many as hold ``BATCH_BYTES``, so that a feed
    of many small files needs few batches."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files is None else ("maxFilesPerTrigger", max_files)
    reader = spark.readStream.schema(schema).option(*limit)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def table_feed(folder: str, name: str) -> tuple[str, str | None]:
    """Where to stream table ``name`` of ``folder`` from: its own directory when the table
    is stored as one, else the folder with a file-name filter for the single file.

    Spark lists the files, so this holds for any storage it can read."""
    path = table_path(folder, name)
    found = list_files(SparkSession.active(), path).select("path").first()
    if found is not None and found["path"].endswith(f"/{name}.parquet"):
        return folder, f"{name}.parquet"
    return path, None


def feed_place(spark: SparkSession, folder: str, name: str, *others: str) -> tuple[str, str, str | None]:
    """Where the job on feed ``name`` keeps its state and result, and where to stream the feed from.

    The place is the same for every run, so a job continues from its checkpoint and reads only
    new files of a table stored as a directory. A table in a single file, and the tables
    ``others`` that the job looks up, start the job anew when they change.
    """
    source, pattern = table_feed(folder, name)
    fixed = [*others, *([name] if pattern else [])]
    return lasting_path(spark, folder, "streams", *([data_signature(folder, fixed)] if fixed else [])), source, pattern


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def dedup_key(c: str) -> Column:
    """A double normalised for equality: every NaN alike and -0.0 equal to 0.0."""
    x = F.col(c)
    return F.when(F.isnan(x), F.lit(float("nan"))).when(x == 0.0, F.lit(0.0)).otherwise(x)


def dedup_labs_stream(spark: SparkSession, source: str, out: str, checkpoint: str, pattern: str | None = None,
                      max_files: int | None = None) -> None:
    """Pass each lab row the first time it is seen; drop identical rows however late they come.

    The seen rows are the state of a streaming ``dropDuplicates`` without a watermark,
    kept in ``checkpoint``. Passed rows are appended to the Parquet table ``out`` with the
    exactly-once file sink.
    """
    feed = read_feed(spark, source, LABS_SCHEMA, pattern, max_files)
    keyed = feed.withColumn("_r", dedup_key("resultat"))
    keys = [c for c in ops.LAB_COLUMNS if c != "resultat"] + ["_r"]
    passed = keyed.dropDuplicates(keys).drop("_r")
    with stream_settings(spark, LARGE_STATE):
        query = (
            passed.writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    _run(query)


def lab_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The lab feed of ``folder`` deduplicated as a stream; returns the passed rows."""
    place, source, pattern = feed_place(spark, folder, "lab_results")
    base = f"{place}/lab_dedup"
    dedup_labs_stream(spark, source, f"{base}/table", f"{base}/checkpoint", pattern=pattern)
    return spark.read.schema(LABS_SCHEMA).parquet(f"{base}/table")


LAB_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM lab_results"


def contact_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str, pattern: str | None = None,
                          max_files: int | None = None) -> None:
    """Distinct contacts per patient, maintained from the contact feed.

    Seen contact rows and the per-patient counts live in the checkpoint's state store;
    after each micro-batch the counts table ``out`` is rewritten from the complete state.
    """
    feed = read_feed(spark, source, CONTACTS_SCHEMA, pattern, max_files)
    counts = feed.dropDuplicates(ops.CONTACT_COLUMNS).groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_contacts"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, out)

    with stream_settings(spark, LARGE_STATE):
        query = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    _run(query)


def contact_stream_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Contact counts per patient maintained from the contact feed of ``folder``."""
    place, source, pattern = feed_place(spark, folder, "patient_contacts")
    base = f"{place}/contact_counts"
    contact_counts_stream(spark, source, f"{base}/table", f"{base}/checkpoint", pattern=pattern)
    return spark.read.parquet(f"{base}/table")


CONTACT_STREAM_VISIT_COUNTS_SQL = """
SELECT patient_id, count(*) AS n_contacts FROM (SELECT DISTINCT * FROM patient_contacts) GROUP BY patient_id
"""


def alc_features_stream(spark: SparkSession, source: str, subjects: DataFrame, out: str, checkpoint: str,
                        pattern: str | None = None, max_files: int | None = None, code: str = ops.ALC_CODE) -> None:
    """Per-patient max, min and count of ALC results, maintained from the lab feed.

    Identical rows are dropped against all rows seen so far, then aggregated per patient
    (map-side partial aggregation keeps a hot patient cheap). No row is dropped for
    arriving late. After each micro-batch the aggregate is joined with the registered
    patients, one row per patient, and the feature table ``out`` is rewritten.
    """
    feed = read_feed(spark, source, LABS_SCHEMA, pattern, max_files).where(F.col("analyse_kode") == F.lit(code))
    keyed = feed.withColumn("_r", dedup_key("resultat"))
    keys = [c for c in ops.LAB_COLUMNS if c != "resultat"] + ["_r"]
    value = F.nanvl(F.col("resultat"), F.lit(None).cast("double"))
    agg = keyed.dropDuplicates(keys).groupBy("patient_id").agg(
        F.max(value).alias("alc_max"), F.min(value).alias("alc_min"), F.count(value).alias("alc_antal_proever")
    )
    registered = subjects.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.join(registered, "patient_id"), out)

    with stream_settings(spark, LARGE_STATE):
        query = (
            agg.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    _run(query)


def lab_stream_alc_features(spark: SparkSession, folder: str) -> DataFrame:
    """ALC features of registered patients maintained from the lab feed of ``folder``."""
    subjects = read_table(spark, folder, "cancer_registry")
    place, source, pattern = feed_place(spark, folder, "lab_results", "cancer_registry")
    base = f"{place}/alc_features"
    alc_features_stream(spark, source, subjects, f"{base}/table", f"{base}/checkpoint", pattern=pattern)
    return spark.read.parquet(f"{base}/table").select("patient_id", "alc_max", "alc_min", "alc_antal_proever")


LAB_STREAM_ALC_FEATURES_SQL = """
SELECT l.patient_id, max(CASE WHEN isnan(resultat) THEN NULL ELSE resultat END) AS alc_max,
       min(CASE WHEN isnan(resultat) THEN NULL ELSE resultat END) AS alc_min,
       count(CASE WHEN isnan(resultat) THEN NULL ELSE resultat END) AS alc_antal_proever
FROM (SELECT DISTINCT * FROM lab_results WHERE analyse_kode = 'NPU02636') l
WHERE l.patient_id IN (SELECT patient_id FROM cancer_registry)
GROUP BY l.patient_id
"""


def monthly_alc_stream(spark: SparkSession, source: str, out: str, checkpoint: str, pattern: str | None = None,
                       max_files: int = 1, late_limit: str = "62 days", code: str = ops.ALC_CODE) -> None:
    """ALC results per sampling month (count and mean), emitted once a month is complete.

    The watermark trails the latest sampling month seen by ``late_limit``; rows for a
    month already behind the watermark are dropped as too late, which bounds the state
    to the open months.
    """
    feed = read_feed(spark, source, LABS_SCHEMA, pattern, max_files).where(
        (F.col("analyse_kode") == F.lit(code)) & F.col("proevedato").isNotNull()
    )
    monthly = (
        feed.withColumn("sample_month", F.date_trunc("month", F.col("proevedato").cast("timestamp")))
        .withWatermark("sample_month", late_limit)
        .groupBy("sample_month")
        .agg(
            F.count(F.lit(1)).alias("n_results"),
            F.count(F.nanvl("resultat", F.lit(None).cast("double"))).alias("n_values"),
            F.avg(F.nanvl("resultat", F.lit(None).cast("double"))).alias("mean_result"),
        )
    )
    with stream_settings(spark, SMALL_STATE):
        query = (
            monthly.writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    _run(query)


def lab_monthly_alc_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Completed monthly ALC summaries from the lab feed of ``folder``."""
    place, source, pattern = feed_place(spark, folder, "lab_results")
    base = f"{place}/monthly_alc"
    monthly_alc_stream(spark, source, f"{base}/table", f"{base}/checkpoint", pattern=pattern)
    return spark.read.parquet(f"{base}/table").select(
        F.col("sample_month").cast("timestamp_ntz").alias("sample_month"), "n_results", "n_values", "mean_result"
    )
