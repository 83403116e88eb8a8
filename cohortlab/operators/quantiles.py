"""Exact quartiles and box-plot statistics per group, computed without sorting a group in one task.

Quartile p of the n sorted values x0..x(n-1) lies at zero-based position n*p - 0.5,
clamped to [0, n-1] and interpolated linearly between neighbours. Whiskers are the most
extreme values within 1.5 IQR of the box; values beyond them are outliers.

Plan: values are first collapsed to (group, value, multiplicity), which map-side
combining shrinks a lot when values repeat. Approximate quantiles of the distinct
values give order-preserving buckets, the bucket counts are prefix-summed, and only the
few buckets holding a wanted rank are sorted, one bucket per task. Every step is a
grouped aggregate, a join with a small per-group table or a window over one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.joins import join_null_safe
from cohortlab.operators.ranking import bucket_offsets
from cohortlab.session import ensure_checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)


def _positions(n, p: float):
    pos = F.least(F.greatest(n.cast("double") * F.lit(p) - F.lit(0.5), F.lit(0.0)), n.cast("double") - F.lit(1.0))
    return pos


def value_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Distinct non-null values per group with their multiplicity ``_cnt`` (value as ``_v``).

    The table is checkpointed: every later step reads it, not the plan that built it.
    """
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v"))
    vc = vals.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    ensure_checkpoint_dir(df.sparkSession)
    return vc.checkpoint(eager=True)


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] = ("q1", "median", "q3"),
    buckets: int = 256,
) -> DataFrame:
    """Per group: ``n`` (non-null values) and the interpolated quantiles ``names``.

    ``value`` must already have NaN turned into NULL; NULLs are skipped. Groups may be
    NULL. Groups without values are absent.
    """
    groups = list(groups)
    return quantiles_from_counts(value_counts(df, groups, value), groups, probs, names, buckets)


def quantiles_from_counts(
    vc: DataFrame,
    groups: Sequence[str],
    probs: Sequence[float] = QUARTILES,
    names: Sequence[str] = ("q1", "median", "q3"),
    buckets: int = 256,
) -> DataFrame:
    """``exact_quantiles`` over a table of ``value_counts``."""
    groups = list(groups)
    fractions = [i / buckets for i in range(1, buckets)]
    stats = vc.groupBy(*groups).agg(
        F.sum("_cnt").cast("long").alias("n"),
        F.percentile_approx("_v", fractions, 10 * buckets).alias("_bounds"),
    )
    bucketed = join_null_safe(vc, stats.select(*groups, "_bounds"), groups).withColumn(
        "_b", F.size(F.filter("_bounds", lambda b: b < F.col("_v")))
    ).drop("_bounds")
    offsets = bucket_offsets(bucketed, groups, "_b", weight="_cnt")
    # Wanted 1-based ranks of each group: the two neighbours of every quantile position.
    targets = stats.select(
        *groups,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_q"), (F.floor(_positions(F.col("n"), p)) + 1).cast("long").alias("_r"))
                    for i, p in enumerate(probs)
                ],
                *[
                    F.struct(F.lit(i).alias("_q"), (F.ceil(_positions(F.col("n"), p)) + 1).cast("long").alias("_r"))
                    for i, p in enumerate(probs)
                ],
            )
        ).alias("_t"),
    ).select(*groups, "_t._r").distinct()
    hit = join_null_safe(offsets, targets, groups).where(
        (F.col("_r") > F.col("_offset")) & (F.col("_r") <= F.col("_offset") + F.col("_bucket_rows"))
    )
    wanted_buckets = hit.select(*groups, "_b", "_offset").distinct()
    sel = join_null_safe(bucketed, wanted_buckets, [*groups, "_b"])
    w = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    sel = sel.withColumn("_end", F.col("_offset") + F.sum("_cnt").over(w)).withColumn(
        "_start", F.col("_end") - F.col("_cnt") + 1
    )
    ranked = join_null_safe(sel, hit.select(*groups, "_b", "_r"), [*groups, "_b"]).where(
        (F.col("_r") >= F.col("_start")) & (F.col("_r") <= F.col("_end"))
    )
    at_rank = ranked.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct("_r", "_v"))).alias("_at"))
    out = join_null_safe(stats.select(*groups, "n"), at_rank, groups)
    cols = []
    for p, name in zip(probs, names, strict=True):
        pos = _positions(F.col("n"), p)
        lo = F.floor(pos)
        x_lo = F.element_at("_at", (lo + 1).cast("long"))
        x_hi = F.element_at("_at", (F.ceil(pos) + 1).cast("long"))
        cols.append((x_lo + (pos - lo) * (x_hi - x_lo)).alias(name))
    return out.select(*groups, "n", *cols)


def box_stats(df: DataFrame, groups: Sequence[str], value: str, buckets: int = 256) -> DataFrame:
    """Per group: n, q1, median, q3, lower and upper whisker and the number of outliers."""
    groups = list(groups)
    vc = value_counts(df, groups, value)
    q = quantiles_from_counts(vc, groups, buckets=buckets)
    fences = q.select(
        *groups,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    whiskers = join_null_safe(vc, fences, groups).groupBy(*groups).agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("_cnt"))), F.lit(0)).cast("long").alias("n_outliers"),
    )
    return join_null_safe(q, whiskers, groups).select(
        *groups, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )
