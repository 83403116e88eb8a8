"""Tables published as whole versions, and tables updated bucket by bucket.

Data files are written first, to a folder that nobody reads yet. A version becomes visible in
one step, when a single row is added to a small log. A write that stops halfway therefore never
shows, readers always find tables that belong together, and earlier versions stay as they
were. Nothing is deleted here: ``superseded`` lists the folders that may be cleared.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.sources.tables import write_table


class RowLog:
    """A small table to which jobs add single rows; each row appears whole or not at all."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path, self.schema = spark, path, schema

    def add(self, *values: object) -> None:
        self.spark.createDataFrame([values], self.schema).coalesce(1).write.mode("append").parquet(self.path)

    def table(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException:  # nothing has been added yet
            return self.spark.createDataFrame([], self.schema)


class Versions:
    """Sets of tables under ``path``, of which readers see the newest whole set."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.log = RowLog(spark, f"{self.path}/versions", "version long, published_at timestamp_ntz, folder string, tables array<string>")

    def publish(self, tables: dict[str, DataFrame], partition_by: list[str] | None = None) -> int:
        """Write ``tables`` and make them the current version; returns its number.

        When two jobs publish at the same time they can get the same number; the one that finishes
        last is then read.
        """
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        for name, df in tables.items():
            write_table(df, f"{folder}/{name}", partition_by)
        newest = self.newest()
        version = newest["version"] + 1 if newest else 1
        self.log.add(version, dt.datetime.now(), folder, list(tables))
        return version

    def newest(self, name: str | None = None, version: int | None = None) -> Row | None:
        """The log row of the newest version, of those that hold table ``name`` or have this number."""
        rows = self.log.table()
        if name is not None:
            rows = rows.where(F.array_contains("tables", name))
        if version is not None:
            rows = rows.where(F.col("version") == version)
        return rows.orderBy(F.desc("version"), F.desc("published_at")).first()

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Table ``name`` of the newest version that holds it, or of the version with this number."""
        found = self.newest(name, version)
        if found is None:
            raise LookupError(f"no published version{'' if version is None else f' {version}'} of {name} in {self.path}")
        return self.spark.read.parquet(f"{found['folder']}/{name}")

    def superseded(self, keep: int = 1) -> list[str]:
        """Folders of all versions but the newest ``keep``, which may be cleared once nobody reads them."""
        rows = self.log.table().orderBy(F.desc("version"), F.desc("published_at")).collect()
        return [r["folder"] for r in rows[keep:]]


class BucketedTable:
    """A table stored in buckets by a hash of ``key``, of which an update replaces only those it touches.

    Each update is one row of the log, with the buckets that it replaces and those that hold
    rows. Every bucket is read from the last update that replaced it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int) -> None:
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets
        kind = "version long, update_id long, folder string, replaced array<int>, filled array<int>, columns string"
        self.log = RowLog(spark, f"{self.path}/updates", kind)

    def bucket(self, key: str | None = None):
        """The bucket of a row as a column expression."""
        return F.pmod(F.xxhash64(key or self.key), F.lit(self.buckets)).cast("int")

    def replace(self, rows: DataFrame, replaced: list[int], update_id: int) -> None:
        """Make ``rows`` the whole content of the buckets ``replaced``, as update ``update_id``."""
        folder, version = f"{self.path}/data/{uuid.uuid4().hex}", self.version + 1
        write_table(rows.withColumn("_bucket", self.bucket()).repartition("_bucket").sortWithinPartitions("_bucket", self.key), folder, ["_bucket"])
        kind = T.StructType([*rows.schema.fields, T.StructField("_bucket", T.IntegerType())])
        filled = [r[0] for r in self.spark.read.schema(kind).parquet(folder).select("_bucket").distinct().collect()]
        self.log.add(version, update_id, folder, replaced, sorted(filled), json.dumps(rows.schema.jsonValue()))

    @property
    def version(self) -> int:
        """The number of the last update, -1 before the first."""
        found = self.log.table().agg(F.max("version")).first()[0]
        return -1 if found is None else found

    def applied(self, update_id: int) -> bool:
        return bool(self.log.table().where(F.col("update_id") == update_id).take(1))

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        updates = self.log.table().orderBy("version").collect()
        if not updates:
            raise LookupError(f"{self.path} holds no rows yet")
        places: dict[int, str | None] = {}
        for r in updates:
            filled = set(r["filled"])
            places.update({b: f"{r['folder']}/_bucket={b}" if b in filled else None for b in r["replaced"]})
        wanted = [p for b, p in places.items() if p and (buckets is None or b in set(buckets))]
        kind = T.StructType.fromJson(json.loads(updates[-1]["columns"]))
        return self.spark.read.schema(kind).parquet(*wanted) if wanted else self.spark.createDataFrame([], kind)
