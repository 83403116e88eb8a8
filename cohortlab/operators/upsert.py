"""Keyed upserts on plain Parquet: an append-only batch store read through a merge view.

Each delivered batch is written once to its own partition ``_batch=<n>`` (rewriting
that partition if the batch is delivered again) and then recorded in a small batch
log. Only recorded batches are visible, so a job stopped between the two steps simply
re-delivers the batch on restart: nothing is lost and nothing counted twice. The
curated table is the winning row per key over all visible batches, computed with a
grouped ``max`` of a struct (partial aggregation before the shuffle, so a hot key
never lands whole in one task). ``compact`` writes that view as a snapshot so later
reads start from it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.sources.versions import RowLog


class BatchStore:
    """Batches of rows under ``path``, with a log of the batches that were applied.

    With ``key`` the rows of each batch lie in ``buckets`` folders by a hash of that column, so that
    ``rows`` can read a few of them; both must stay the same for the life of the store.
    """

    def __init__(self, spark: SparkSession, path: str, key: str | None = None, buckets: int = 1) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/batches"
        self.log = RowLog(spark, f"{self.path}/log", "batch long, columns string, sources array<long>")
        self.key, self.buckets = key, buckets

    def applied(self) -> set[int]:
        return {r["batch"] for r in self.log.table().select("batch").collect()}

    def sources(self) -> set[int]:
        """The deliveries that applied batches were made of, as far as they were named."""
        return {k for r in self.log.table().select("sources").collect() for k in r["sources"]}

    def append(self, batch_id: int, rows: DataFrame, sources: Sequence[int] = ()) -> bool:
        """Store batch ``batch_id`` unless it was applied before; returns whether it was new.

        ``sources`` names the deliveries that it holds, for the log.
        """
        if batch_id in self.applied():
            return False
        staged = rows.withColumn("_seq", F.monotonically_increasing_id()).withColumn("_batch", F.lit(batch_id).cast("long"))
        parts = ["_batch"]
        if self.key is not None:
            parts.append("_bucket")
            staged = staged.withColumn("_bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))
            # ranges split the bucket of a very common key over several tasks
            staged = staged.repartitionByRange("_bucket", self.key, "_seq")
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.data_path)
        )
        self.log.add(batch_id, json.dumps(staged.schema.jsonValue()), list(sources))
        return True

    def rows(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows of applied batches, or those in some buckets, with ``_batch`` and ``_seq``."""
        log = self.log.table().collect()
        if not log:
            raise LookupError(f"{self.path} holds no batch yet")
        schema = T.StructType.fromJson(json.loads(log[0]["columns"]))
        df = self.spark.read.schema(schema).parquet(self.data_path).where(F.col("_batch").isin([r["batch"] for r in log]))
        return df if buckets is None else df.where(F.col("_bucket").isin(buckets))


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One row per key: the one whose ``order`` struct is greatest."""
    winner = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in columns if c not in keys]))
    picked = rows.groupBy(*keys).agg(winner.alias("_w"))
    return picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns if c not in keys]).select(*columns)
