"""Connected components of a graph that may hold more links than one machine can."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.tables import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them and the node itself.

    ``large``: the greater neighbours of every node; else the lesser ones and the node.
    """
    ways = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = ways.join(least, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return out.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the least node it is connected with.

    ``links`` has two columns of comparable ids; direction, repeats and loops don't matter
    and nodes without a link to another node are not returned. Alternates large and small
    stars until the links no longer change; each pass is stored, so no plan grows and no
    node's neighbours gather in one task.
    """
    a, b = links.columns
    links = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "links"
    )
    seen = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = mark
        links = stored(_star(_star(links, True), False), "links")
