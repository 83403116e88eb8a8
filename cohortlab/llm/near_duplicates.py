"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

1. One pass over the texts keeps a digest of each shingle set and the keys of its bands.
   Documents with equal sets collapse to one representative.
2. Representatives that share a band key are candidates. Each bucket becomes a star around
   its least id, so candidate edges grow with the documents, not with the pairs; the
   components of these stars are clusters that hold every pair of documents which meet
   in a bucket.
3. A cluster that fits one task is compared there, set by set. In a larger one each document
   is first compared with the centres of its buckets only. Then just the buckets whose
   documents are still apart are opened, and there the largest linked group isn't compared
   within itself. So a large group of near copies costs work in proportion to its size.
   Each task returns a star for each group it links, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm import arrays, sketches
from cohortlab.llm.components import connected_components
from cohortlab.llm.tables import marked, stored

SHINGLE_WORDS = 5
PERCENT = 75
#: 32 bands of 4 minima miss a pair at the similarity of 0.75 with a chance of 5 in a million.
BANDS = 32
#: Shingles in a block of documents; two blocks are compared in one task.
BLOCK_SHINGLES = 500_000


def _sketch(width: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(1))
            for low, high, part, places in arrays.pieces(data, offsets):
                sets = list(sketches.shingle_sets(part, places, width))
                sizes = np.array([len(found) for found in sets], np.int64)
                keys = np.zeros((len(sets), bands), np.uint64)
                full = np.flatnonzero(sizes)
                if len(full):
                    keys[full] = sketches.band_keys(sketches.signatures([sets[k] for k in full]), bands)
                digests = [hashlib.blake2b(found.tobytes(), digest_size=16).digest() for found in sets]
                ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[full].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(sizes), arrays.binary_column(digests), lists],
                    ["id", "n_shingles", "digest", "bands"],
                )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(0))
            for low, high, part, places in arrays.pieces(data, offsets):
                sets = arrays.binary_column(list(sketches.shingle_sets(part, places, width)))
                rest = [batch.column(k).slice(low, high - low) for k in range(1, batch.num_columns)]
                yield pa.RecordBatch.from_arrays([sets, *rest], ["shingles", *batch.schema.names[1:]])

    return run


def _links(percent: int):
    """Stars of the documents that one pair of blocks links, by exact set sizes."""

    def run(table: pa.Table) -> pa.Table:
        found = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        order = np.argsort([len(x) for x in found], kind="stable")
        ids = table["id"].to_numpy()[order]
        blocks = table["block"].to_numpy()[order]
        within = table["first"][0].as_py() == table["second"][0].as_py()
        sizes = np.array([len(found[k]) for k in order], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        words, codes = np.unique(np.concatenate([found[k] for k in order]), return_inverse=True)
        marks = np.zeros(len(words), np.int32)
        group = np.arange(len(ids))
        for k in range(len(ids) - 1):
            last = int(np.searchsorted(sizes, sizes[k] * 100 // percent, "right"))
            other = group[k + 1 : last] != group[k]
            if not within:
                other &= blocks[k + 1 : last] != blocks[k]
            if not other.any():
                continue
            own = codes[offsets[k] : offsets[k + 1]]
            marks[own] = 1
            shared = np.add.reduceat(marks[codes[offsets[k + 1] : offsets[last]]], offsets[k + 1 : last] - offsets[k + 1])
            marks[own] = 0
            linked = other & (100 * shared >= percent * (sizes[k] + sizes[k + 1 : last] - shared))
            joined = np.unique(group[k + 1 : last][linked])
            if len(joined):
                group[np.isin(group, joined)] = group[k]
        _, group = np.unique(group, return_inverse=True)
        least = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids)
        moved = least[group] != ids
        return pa.table({"a": ids[moved], "b": least[group][moved]})

    return run


def _compared(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` inside the units of ``members`` (``id``, its shingles ``n``, ``unit``, ``open``).

    Open documents are compared with all others of their unit, the rest with the open ones
    only. A text is cut into shingles once, however many units it belongs to.
    """
    shingles = lambda kind: F.sum(F.when(kind, F.col("n")).otherwise(0))
    units = members.groupBy("unit").agg(
        F.ceil(shingles(~F.col("open")) / BLOCK_SHINGLES).cast("int").alias("closed"),
        F.ceil(shingles(F.col("open")) / BLOCK_SHINGLES).cast("int").alias("opened"),
    )
    block = F.expr("cast(if(open, closed + pmod(xxhash64(id), opened), pmod(xxhash64(id), closed)) as int)")
    first = F.when(F.col("open"), 0).otherwise(F.col("closed"))
    place = F.struct("unit", block.alias("block"), first.alias("low"), (F.col("closed") + F.col("opened") - 1).alias("high"))
    places = stored(members.join(units, "unit").groupBy("id").agg(F.collect_list(place).alias("places")), "places")
    sets = (
        marked(texts, places)
        .where("marked")
        .join(places, "id")
        .select("text", "id", "places")
        .mapInArrow(_sets(width), "shingles binary, id long, places array<struct<unit: bigint, block: int, low: int, high: int>>")
        .where("length(shingles) > 0")
        .select("shingles", "id", F.inline("places"))
        .withColumn("other", F.explode(F.sequence("low", "high")))
        .select("shingles", "id", "unit", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )
    return sets.groupBy("unit", "first", "second").applyInArrow(_links(percent), "a long, b long")


def _still_apart(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the ``buckets`` (``band``, ``id``, ``n``) that hold several of the linked ``groups``.

    All but the largest group of a bucket are open. Of buckets with equal members one is returned.
    """
    named = buckets.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    marks = [F.sum(F.xxhash64("id", F.lit(seed)).cast("decimal(38,0)")) for seed in (0, 1)]
    parts = named.groupBy("band", "component").agg(F.count("*").alias("rows"), marks[0].alias("x"), marks[1].alias("y"))
    mixed = parts.groupBy("band").agg(
        F.max(F.struct("rows", "component"))["component"].alias("largest"), F.count("*").alias("parts"), F.sum("x").alias("x"), F.sum("y").alias("y")
    )
    chosen = mixed.where("parts > 1").groupBy("x", "y").agg(F.min(F.struct("band", "largest")).alias("bucket")).select("bucket.*")
    return named.join(chosen, "band").select("id", "n", F.col("band").alias("unit"), (F.col("component") != F.col("largest")).alias("open"))


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT, bands: int = BANDS
) -> DataFrame:
    """Columns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Documents are
    linked when the sets of their shingles of ``words`` lower-cased words have a Jaccard
    similarity of at least ``percent`` hundredths. ``component_id`` is the least id that
    links reach and ``kept`` marks that document.

    A text with fewer words is one shingle. Null, empty and blank texts have no shingle and
    link with nothing. Rows with the same id count as one document. A row without an id
    is its own group: its component is null and it is kept.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    found = stored(
        texts.mapInArrow(_sketch(words, bands), "id long, n_shingles long, digest binary, bands array<long>"), "sketches"
    )
    full = found.where("n_shingles > 0 and id is not null")
    unique = full.groupBy("digest").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    unique = stored(unique, "shingle-sets")
    keyed = unique.select("id", F.explode("bands").alias("band")).distinct()
    shared = keyed.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    stars = stored(keyed.join(shared.drop("most"), "band"), "buckets")
    clusters = connected_components(stars.select("id", "least"))

    sized = clusters.join(unique.groupBy(F.col("id").alias("node")).agg(F.sum("n").alias("n")), "node")
    large = sized.groupBy("component").agg((F.sum("n") > BLOCK_SHINGLES).alias("large"))
    sized = stored(sized.join(large, "component").withColumnRenamed("node", "id"), "clusters")
    buckets = stars.join(sized.where("large").select("id", "n"), "id")
    centred = buckets.select("id", "n", F.col("least").alias("unit"), (F.col("id") == F.col("least")).alias("open")).distinct()
    near = stored(_compared(texts, centred, words, percent), "centre-links")
    apart = _still_apart(buckets, connected_components(near))
    whole = sized.where("not large").select("id", "n", F.col("component").alias("unit"), F.lit(True).alias("open"))
    links = near.unionAll(_compared(texts, whole.unionAll(apart), words, percent))
    groups = connected_components(links).withColumnRenamed("node", "id")
    named = unique.select("digest", "id").join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return found.drop("bands").join(named, "digest", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.when(F.col("id").isNotNull(), own).alias("component_id"),
        F.coalesce(F.col("id") == own, F.lit(True)).alias("kept"),
    )
