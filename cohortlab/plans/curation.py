"""Curated tables kept up to date from repeated deliveries: keyed upserts of the registry
and lab results, an incrementally refreshed feature table, and a partitioned lab sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohort as ops
from cohortlab.operators.upsert import BatchStore, latest_per_key
from cohortlab.plans.common import data_signature, lasting_path
from cohortlab.session import work_path
from cohortlab.sources.tables import LABS_SCHEMA, read_cohort, read_table, write_table
from cohortlab.sources.versions import BucketedTable, Versions

SUBJECT_KEY = ["patient_id"]
LAB_KEY = ["patient_id", "proevedato", "analyse_kode"]
#: Buckets of patients in which the refreshed features and their history are stored unless told otherwise.
PATIENT_BUCKETS = 16


def delivery_batches(df: DataFrame, n_batches: int, order: str | None = None) -> list[DataFrame]:
    """Split a table into ``n_batches`` deliveries: by ranges of ``order`` (arrival time) when
    given, else by a hash of the row. Rows without an arrival time are in the first."""
    if order is None:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n_batches))
        return [df.where(bucket == i) for i in range(n_batches)]
    bounds = df.select(F.percentile_approx(order, [i / n_batches for i in range(1, n_batches)], 10000)).first()[0]
    if bounds is None:  # no row, or none with an arrival time
        return [df, *(df.limit(0) for _ in range(1, n_batches))]
    out, lo = [], None
    for hi in [*bounds, None]:
        cond = F.lit(True) if hi is None else F.col(order) <= F.lit(hi)
        cond = cond & (F.col(order) > F.lit(lo)) if lo is not None else cond | F.col(order).isNull()
        out.append(df.where(cond))
        lo = hi
    return out


def delivery_path(spark: SparkSession, folder: str, name: str, tables: list[str], n_batches: int) -> str:
    """Where the deliveries cut out of ``tables`` are applied: the same place until the tables change.

    A job that stopped halfway thus goes on where it was.
    """
    return lasting_path(spark, folder, "curated", name, f"{data_signature(folder, tables)}-{n_batches}")


def curated_subjects(store: BatchStore) -> DataFrame:
    """The subjects table: per patient the row of the latest delivery."""
    rows = store.rows()
    return latest_per_key(rows, SUBJECT_KEY, [F.col("_batch"), F.col("_seq")], ops.SUBJECT_COLUMNS)


def registry_upsert(spark: SparkSession, folder: str, n_batches: int = 3) -> DataFrame:
    """Merge the registry, delivered in batches, into a curated table keyed by patient id."""
    registry = read_table(spark, folder, "cancer_registry").select(*ops.SUBJECT_COLUMNS)
    store = BatchStore(spark, delivery_path(spark, folder, "subjects", ["cancer_registry"], n_batches))
    for i, batch in enumerate(delivery_batches(registry, n_batches)):
        store.append(i, batch)
    store.append(0, registry.limit(0))  # a repeated delivery id is skipped
    return compact(curated_subjects(store), store)


def compact(view: DataFrame, store: BatchStore) -> DataFrame:
    """Publish the merged view next to the batches and return it read back."""
    versions = Versions(store.spark, f"{store.path}/merged")
    return versions.read("merged", versions.publish({"merged": view}))


def lab_winner_order() -> list:
    """Latest arrival wins; then the greatest result (NULL lowest, NaN above numbers);
    then the remaining columns, so the choice never depends on batching."""
    return [
        F.col("modtaget"),
        F.col("resultat").isNotNull(),
        F.col("resultat"),
        F.col("analyse_navn"),
        F.col("enhed"),
    ]


def curated_labs(store: BatchStore) -> DataFrame:
    rows = store.rows().select(*ops.LAB_COLUMNS)
    return latest_per_key(rows, LAB_KEY, lab_winner_order(), ops.LAB_COLUMNS)


def lab_results_upsert(spark: SparkSession, folder: str, n_batches: int = 4) -> DataFrame:
    """Merge lab deliveries, in arrival order, into a table keyed by patient, sample time and
    analyte; rows with a missing key part go to a rejects table."""
    labs = read_table(spark, folder, "lab_results").select(*ops.LAB_COLUMNS)
    base = delivery_path(spark, folder, "labs", ["lab_results"], n_batches)
    store = BatchStore(spark, base)
    rejects = BatchStore(spark, f"{base}/rejects")
    has_key = F.col("patient_id").isNotNull() & F.col("proevedato").isNotNull() & F.col("analyse_kode").isNotNull()
    for i, batch in enumerate(delivery_batches(labs, n_batches, order="modtaget")):
        rejects.append(i, batch.where(~has_key))
        store.append(i, batch.where(has_key))
    return compact(curated_labs(store), store)


# --- incremental feature refresh -------------------------------------------------------------


class FeatureRefresher:
    """A stored feature table kept current as contact and lab deliveries arrive.

    Deliveries and features are stored in buckets of patients. A delivery reads and rewrites
    only the buckets of the patients it holds, and in them only these patients are recomputed
    from all rows so far. A delivery counts as applied in the step that publishes its features,
    so a repeated one changes nothing and a restarted job continues from the last version.
    """

    def __init__(self, spark: SparkSession, path: str, subjects: DataFrame, buckets: int = PATIENT_BUCKETS) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.subjects = subjects
        self.contacts = BatchStore(spark, f"{self.path}/contacts", "patient_id", buckets)
        self.labs = BatchStore(spark, f"{self.path}/labs", "patient_id", buckets)
        self.features = BucketedTable(spark, f"{self.path}/features", "patient_id", buckets)

    @property
    def version(self) -> int:
        """The latest written version of the feature table, -1 before the first."""
        return self.features.version

    def _publish(self, features: DataFrame, buckets: list[int], batch_id: int) -> None:
        self.features.replace(features, buckets, batch_id)

    def current(self) -> DataFrame:
        return self.features.read()

    def _recomputed(self, patients: DataFrame | None, buckets: list[int] | None) -> DataFrame:
        """Features from all stored rows, of ``patients`` in ``buckets`` or of everyone."""
        contacts = self.contacts.rows(buckets).select(*ops.CONTACT_COLUMNS)
        tables = [self.subjects, contacts, self.labs.rows(buckets).select(*ops.LAB_COLUMNS)]
        if patients is not None:
            tables = [df.join(patients, "patient_id", "left_semi") for df in tables]
        return ops.feature_matrix(*tables)

    def start(self, contacts: DataFrame, labs: DataFrame) -> None:
        """Build the first version from the first deliveries (skipped when it exists)."""
        if self.version >= 0:
            return
        self.contacts.append(0, contacts)
        self.labs.append(0, labs)
        self._publish(self._recomputed(None, None), list(range(self.features.buckets)), 0)

    def apply(self, batch_id: int, contacts: DataFrame, labs: DataFrame) -> bool:
        """Store one delivery and refresh the patients it touches; False if it was applied before.

        A run that stopped after storing the rows is taken up again.
        """
        if self.features.applied(batch_id):
            return False
        self.contacts.append(batch_id, contacts)
        self.labs.append(batch_id, labs)
        touched_path = f"{self.path}/touched/{batch_id}"
        ids = contacts.select("patient_id").unionByName(labs.select("patient_id")).where(F.col("patient_id").isNotNull())
        write_table(ids.distinct(), touched_path)
        touched = self.spark.read.schema("patient_id string").parquet(touched_path)
        buckets = sorted(r[0] for r in touched.select(self.features.bucket()).distinct().collect())
        kept = self.features.read(buckets).join(touched, "patient_id", "left_anti")
        self._publish(kept.unionByName(self._recomputed(touched, buckets)), buckets, batch_id)
        return True


def incremental_feature_refresh(spark: SparkSession, folder: str, n_batches: int = 3) -> DataFrame:
    """Build features from the first lab and contact deliveries, then refresh them batch by batch."""
    subjects, contacts, labs = read_cohort(spark, folder)
    lab_batches = delivery_batches(labs.select(*ops.LAB_COLUMNS), n_batches + 1, order="modtaget")
    contact_batches = delivery_batches(contacts.select(*ops.CONTACT_COLUMNS), n_batches + 1)
    tables = ["cancer_registry", "patient_contacts", "lab_results"]
    refresher = FeatureRefresher(spark, delivery_path(spark, folder, "features", tables, n_batches), subjects)
    refresher.start(contact_batches[0], lab_batches[0])
    for i in range(1, n_batches + 1):
        refresher.apply(i, contact_batches[i], lab_batches[i])
    refresher.apply(1, contact_batches[1], lab_batches[1])  # a repeated batch changes nothing
    return refresher.current().select(*ops.FEATURE_COLUMNS)


def lab_results_partitioned_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write lab results partitioned by analyte code and summarise the folder read back.

    The folders are named by ``code_key``, the code after an underscore, and the files keep the
    code itself: an empty folder name would read back as null. Rows are dealt by ranges of
    code and patient, so a common code spreads over many tasks and each task writes few files.
    """
    labs = read_table(spark, folder, "lab_results")
    path = work_path(spark, "tables", "lab_results_by_code")
    keyed = labs.withColumn("code_key", F.concat(F.lit("_"), "analyse_kode"))
    dealt = keyed.repartitionByRange("code_key", F.xxhash64("patient_id", "proevedato"))
    write_table(dealt, path, partition_by=["code_key"])
    back = spark.read.schema(LABS_SCHEMA).parquet(path)
    v = F.nanvl(F.col("resultat"), F.lit(None).cast("double"))
    return back.groupBy("analyse_kode").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(v).alias("sum_resultat"))


LAB_RESULTS_PARTITIONED_SINK_SQL = """
SELECT analyse_kode, count(*) AS n_rows, sum(CASE WHEN isnan(resultat) THEN NULL ELSE resultat END) AS sum_resultat
FROM lab_results GROUP BY analyse_kode
"""

REGISTRY_UPSERT_SQL = "SELECT DISTINCT * FROM cancer_registry"

LAB_RESULTS_UPSERT_SQL = """
SELECT patient_id, proevedato, analyse_kode, analyse_navn, resultat, enhed, modtaget FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id, proevedato, analyse_kode
                               ORDER BY modtaget DESC, resultat IS NOT NULL DESC, resultat DESC,
                                        analyse_navn DESC NULLS LAST, enhed DESC NULLS LAST) AS rn
  FROM lab_results WHERE patient_id IS NOT NULL AND proevedato IS NOT NULL AND analyse_kode IS NOT NULL)
WHERE rn = 1
"""
