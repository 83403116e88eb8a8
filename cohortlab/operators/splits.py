"""Seeded train/test splits and cross-validation folds with exact sizes.

Membership depends only on the seed and each row's key (a hash draw, not ``rand``), so
it does not change with partitioning. Sizes are exact: rows are ranked by their draw
within each class with ``bucketed_rank``, which never sorts a whole class in one task,
and the first rows up to each class quota go to the test set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.expressions import keyed_uniform
from cohortlab.operators.ranking import bucketed_rank

RANK_BUCKETS = 1024


def _exact(x: float) -> Fraction:
    return Fraction(repr(float(x)))


def test_quotas(class_sizes: dict, test_size: float) -> dict:
    """Test rows per class: ``ceil(test_size * n)`` in total, shared by largest remainder.

    Every class gets at least ``floor(test_size * n_c)``; the remaining rows go to the
    largest remainders, ties to the lower label.
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie strictly between 0 and 1")
    t = _exact(test_size)
    n = sum(class_sizes.values())
    total = math.ceil(t * n)
    floors = {c: math.floor(t * k) for c, k in class_sizes.items()}
    rest = total - sum(floors.values())
    order = sorted(class_sizes, key=lambda c: (-(t * class_sizes[c] - floors[c]), c))
    for c in order[:rest]:
        floors[c] += 1
    return floors


def _rank_by_draw(df: DataFrame, groups: Sequence[str], draw: Column, rank_col: str) -> DataFrame:
    with_draw = df.withColumn("_u", draw).withColumn("_ub", F.floor(F.col("_u") * RANK_BUCKETS).cast("int"))
    return bucketed_rank(with_draw, list(groups), ["_u", "_tiebreak"], "_ub", rank_col).drop("_ub")


def stratified_split(
    df: DataFrame, label: str, key: str | Sequence[str], test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping class shares with exact sizes."""
    keys = [key] if isinstance(key, str) else list(key)
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = test_quotas(sizes, test_size)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label).eqNullSafe(F.lit(c)), F.lit(q)).otherwise(quota)
    keyed = df.withColumn("_tiebreak", F.concat_ws(":", *[F.col(k).cast("string") for k in keys]))
    ranked = _rank_by_draw(keyed, [label], keyed_uniform(seed, "split", *keys), "_rank")
    out = ranked.withColumn("split", F.when(F.col("_rank") <= quota, F.lit("test")).otherwise(F.lit("train")))
    return out.drop("_rank", "_u", "_tiebreak")


def with_copy_ordinal(df: DataFrame, ordinal: str = "_copy") -> DataFrame:
    """Number identical rows 1, 2, ... so that repeated rows can be told apart.

    Identical rows are counted once per distinct row and expanded again; which copy
    gets which number cannot matter, since the copies are equal.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias(ordinal))


def row_key(df: DataFrame, ordinal: str = "_copy") -> Column:
    """A text key of the row's content and its copy number."""
    return F.concat_ws(
        "\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in df.columns if c != ordinal], F.col(ordinal).cast("string")
    )


def random_split(df: DataFrame, test_size: float = 0.25, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_size * n)`` rows are 'test', membership fixed by
    seed and row content. Repeated rows stay separate rows."""
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie strictly between 0 and 1")
    numbered = with_copy_ordinal(df)
    keyed = numbered.withColumn("_tiebreak", row_key(numbered)).withColumn("_all", F.lit(0))
    n = keyed.count()
    n_test = math.ceil(_exact(test_size) * n)
    ranked = _rank_by_draw(keyed, ["_all"], keyed_uniform(seed, "split", "_tiebreak"), "_rank")
    out = ranked.withColumn("split", F.when(F.col("_rank") <= n_test, F.lit("test")).otherwise(F.lit("train")))
    return out.drop("_rank", "_u", "_all", "_copy").withColumnRenamed("_tiebreak", "_row_key")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each class rows are dealt round-robin in draw order,
    so class fold sizes differ by at most one."""
    keyed = df.withColumn("_tiebreak", F.col(key).cast("string"))
    ranked = _rank_by_draw(keyed, [label], keyed_uniform(seed, "fold", key), "_rank")
    out = ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int"))
    return out.drop("_rank", "_u", "_tiebreak")
