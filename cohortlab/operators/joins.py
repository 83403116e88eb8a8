"""Joins on the subject key that stay balanced when one subject holds a large share of rows.

Many-to-one joins of row-level tables (contacts, lab results) to one row per subject
shuffle both sides on the subject key, so a subject with a third of all rows would end
up in one task. ``join_to_subjects`` finds such hot keys with a cheap per-key count,
joins their rows to a broadcast copy of just those subjects (at most a bounded number
of keys, so the broadcast has a proven size bound) and joins the remaining rows with
an ordinary shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt(df: DataFrame, parts: int | None, *columns: str) -> DataFrame:
    """``df`` dealt by ``columns`` into ``parts`` partitions, unless the session's own number is as large."""
    return df.repartition(parts, *columns) if parts and parts > shuffle_partitions(df) else df


def hot_keys(df: DataFrame, key: str, share: float | None = None, max_keys: int | None = None) -> list:
    """Keys holding at least ``share`` of the rows of ``df`` (non-null keys only).

    The default share is a quarter of one shuffle partition's fair share of rows, so
    there can never be more than ``4 * spark.sql.shuffle.partitions`` hot keys.
    """
    parts = shuffle_partitions(df)
    share = share if share is not None else 1.0 / (4 * parts)
    limit = max_keys if max_keys is not None else int(1.0 / share) + 1
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = counts.agg(F.sum("_rows").alias("total"), F.max("_rows").alias("largest")).first()
        total = stats["total"] or 0
        threshold = max(2, int(share * total))
        if total == 0 or stats["largest"] < threshold:
            return []
        top = counts.where(F.col("_rows") >= threshold).orderBy(F.desc("_rows")).limit(limit).collect()
    finally:
        counts.unpersist()
    return [r[key] for r in top]


def join_to_subjects(
    rows: DataFrame,
    subjects: DataFrame,
    key: str = "patient_id",
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Join row-level ``rows`` to ``subjects`` (a few rows per key) on ``key``.

    ``how`` is ``inner`` or ``left``. Rows of hot keys go through a broadcast hash join
    against only the hot subjects; all other rows through a shuffle join, whose
    partitions are then free of the hot keys.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    hot = list(hot) if hot is not None else hot_keys(rows, key)
    if not hot:
        return rows.join(subjects, key, how)
    is_hot = F.col(key).isin(hot)
    not_hot = F.coalesce(~is_hot, F.lit(True))
    hot_side = rows.where(is_hot).join(F.broadcast(subjects.where(is_hot)), key, how)
    cold_side = rows.where(not_hot).join(subjects.where(not_hot), key, how)
    return hot_side.unionByName(cold_side)


def join_distinct(rows: DataFrame, subjects: DataFrame, columns: Sequence[str], parts: int, key: str = "patient_id") -> DataFrame:
    """Inner join of ``columns`` of the distinct ``rows`` to ``subjects`` (a few rows per key) on ``key``.

    Rows are dealt by ``key`` into ``parts`` partitions, or the session's number if that is larger,
    which serves both for finding repeats and for the join: they are shuffled once. Rows of hot keys
    are spread by all their values and meet a broadcast copy of just those subjects.
    """
    parts = max(parts, shuffle_partitions(rows))
    hot = hot_keys(rows.select(key), key, 1 / (4 * parts))
    is_hot = F.col(key).isin(hot)
    cold = rows.where(~is_hot).repartition(parts, key).distinct().select(*columns)
    joined = cold.join(subjects.where(~is_hot).repartition(parts, key), key)
    if not hot:
        return joined
    return joined.unionByName(rows.where(is_hot).distinct().select(*columns).join(F.broadcast(subjects.where(is_hot)), key))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond: Column | None = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how) if cond is not None else left.join(renamed, how=how)
    return out.drop(*[f"__r_{k}" for k in keys])
