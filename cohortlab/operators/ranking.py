"""Exact row ranks within groups without sending a whole group to one task.

A window partitioned by a class label or an analyte would sort each group in a single
task. Instead the caller gives an order-preserving bucket column: rows are counted per
(group, bucket), the small table of counts is prefix-summed, and only the rows of one
bucket are sorted together. The result equals ``row_number`` over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.joins import join_null_safe


def bucket_offsets(df: DataFrame, groups: Sequence[str], bucket: str, weight: str | None = None) -> DataFrame:
    """Per (group, bucket): its row count (or weight sum) and the count of all earlier buckets."""
    size = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(*groups, bucket).agg(size.cast("long").alias("_bucket_rows"))
    w = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(w), F.lit(0)).cast("long"))


def bucketed_rank(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str | Column],
    bucket: str,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its group by ``order``.

    ``bucket`` must not decrease along ``order`` within a group. Ties in ``order`` get
    consecutive ranks in an arbitrary order, as with ``row_number``.
    """
    offsets = bucket_offsets(df, groups, bucket).select(*groups, bucket, "_offset")
    joined = join_null_safe(df, offsets, [*groups, bucket])
    w = Window.partitionBy(*groups, bucket).orderBy(*order)
    return joined.withColumn(rank_col, (F.col("_offset") + F.row_number().over(w)).cast("long")).drop("_offset")
