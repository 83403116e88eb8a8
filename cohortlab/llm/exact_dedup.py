"""Exact duplicates by a persistent index of text digests, bucketed and sorted by digest.

A new batch is reduced to one row for each digest before it meets the index. The index is
stored in buckets by digest, so the anti-join that finds new digests reads it in place and
shuffles only the batch; what is new is appended.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import stored

BUCKETS = 64
SPACES = " \t\n\x0b\x0c\r"


def spaceless(text: Column) -> Column:
    """``text`` without ASCII white space; null becomes empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SPACES, F.coalesce(text, F.lit("")))


def add_documents(docs: DataFrame, index: str, path: str | None = None, buckets: int = BUCKETS, row: str | None = None) -> DataFrame:
    """Deduplicate ``docs`` (``doc_id``, ``text``) against table ``index`` and add their new texts to it.

    ``index`` is a table name; it is made on first use, at ``path`` if
    that is given, and keeps its number of ``buckets``.
    Returns for each row ``doc_id``, ``keep_id``, ``group_size`` (equal rows of this batch),
    ``kept``, ``text_sha256`` and ``row``, the value of the column that ``row`` names. To find the
    rows of ``docs`` again, that column must be stored with them; without one, rows get numbers that
    hold for this result alone. Texts are equal when they differ in ASCII white space alone; null counts as empty. Of equal texts in a batch the one with most code points
    stays, then the least id (a missing id last), then one of the repeated rows. A text that the
    index holds already is dropped for the earlier document; adding the same batch again
    gives the same decisions.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    found = stored(
        docs.select(
            "doc_id",
            F.unhex(F.sha2(spaceless(F.col("text")), 256)).alias("digest"),
            F.length(text).alias("points"),
            (F.monotonically_increasing_id() if row is None else F.col(row)).alias("row"),
        ),
        "text-digests",
    )
    rank = F.struct((-F.col("points")).alias("less"), F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    groups = found.groupBy("digest").agg(F.min(rank).alias("best"), F.count("*").alias("group_size")).select(
        "digest", "group_size", F.col("best.doc_id").alias("first_id"), F.col("best.row").alias("first_row")
    )
    fresh = groups
    if spark.catalog.tableExists(index):
        fresh = groups.join(spark.table(index), "digest", "left_anti")
    writer = fresh.select("digest", F.col("first_id").alias("keep_id")).repartition(buckets, "digest").write
    writer = writer.format("parquet").mode("append").bucketBy(buckets, "digest").sortBy("digest")
    (writer.option("path", path) if path else writer).saveAsTable(index)

    decisions = stored(groups.join(spark.table(index), "digest"), "text-decisions")
    return found.join(decisions, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        ((F.col("row") == F.col("first_row")) & F.col("first_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row",
    )
