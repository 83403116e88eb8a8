"""Reading input tables and storing intermediate ones in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import fresh_path

#: Bits of the filter that ``marked`` sends to every task: 8 MB, however many ids it holds.
FILTER_BITS = 1 << 26


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not the work before it.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marked(rows: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """``rows`` with ``marked``, true for every row whose ``column`` is in that column of ``ids``.

    It is true for a few other rows too (one in twenty for 3.5 million ids), so an exact join
    follows. That join then moves the marked rows only, not every text.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    alike = ids.select(F.col(column).cast(rows.schema[column].dataType))  # equal numbers of two types hash apart
    bits = alike.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("filter_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("filter_bits")
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("filter_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1, F.lit(False))
    return (
        rows.withColumn("filter_part", F.bitmap_bucket_number(place))
        .join(F.broadcast(bits), "filter_part", "left")
        .withColumn("marked", found)
        .drop("filter_part", "filter_bits")
    )
