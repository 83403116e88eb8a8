"""Grouped aggregates of time-aligned measurements: extremes, counts, guarded slopes, trends.

All of them are built-in aggregate functions, so Spark combines partial results on
the map side before the shuffle; a subject with a huge history costs one partial row
per input partition, not one task holding every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slope_parts(x: str, y: str) -> list[Column]:
    """Partial aggregates from which ``guarded_slope`` is computed."""
    missing = F.col(y).isNull() | F.col(x).isNull()
    return [
        F.count(F.lit(1)).alias("_n_rows"),
        F.count_if(missing).alias("_n_missing"),
        F.min(x).alias("_x_min"),
        F.max(x).alias("_x_max"),
        F.regr_slope(F.col(y), F.col(x)).alias("_slope"),
    ]


def guarded_slope() -> Column:
    """Least-squares slope with the cohort rules, from the columns of ``slope_parts``.

    NULL when two or more rows include a missing value; 0.0 for a single row or when
    all x are equal; otherwise the ordinary least-squares slope of y on x.
    """
    return (
        F.when((F.col("_n_rows") >= 2) & (F.col("_n_missing") > 0), F.lit(None).cast("double"))
        .when(F.col("_n_rows") == 1, F.lit(0.0))
        .when(F.col("_x_min") == F.col("_x_max"), F.lit(0.0))
        .otherwise(F.col("_slope"))
    )


SLOPE_PARTS = ["_n_rows", "_n_missing", "_x_min", "_x_max", "_slope"]


def trend_line(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Ordinary least-squares line ``y = intercept + slope * x`` per group of ``by``.

    Points with a missing x or y are skipped. Slope, intercept and R squared are NULL
    when the group has fewer than two distinct x values.
    """
    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.min(x).alias("_x_min"),
        F.max(x).alias("_x_max"),
        F.regr_slope(F.col(y), F.col(x)).alias("_slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("_intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("_r2"),
    )
    flat = F.col("_x_min") == F.col("_x_max")

    def guard(c: str) -> Column:
        return F.when(flat, F.lit(None).cast("double")).otherwise(F.col(c))

    return agg.select(
        *by,
        "n_points",
        guard("_slope").alias("slope"),
        guard("_intercept").alias("intercept"),
        guard("_r2").alias("r2"),
    )
