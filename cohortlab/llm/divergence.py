"""How far the sources of a corpus differ in their choice of words.

Each group of documents (a language, or a source within one) gives every term of its language
a share of its words. Two sources are compared by the chi-square distance of these shares, summed
over all terms. Most terms occur in few sources, so the sum starts as if no term occurred in
either and is then corrected, first for the terms of each source alone and then for those that
both have. The latter come from a frequent-pattern tree: a term is a row of shares in the
order of the sources, equal beginnings of rows share their nodes, and each node is compared once
with each node above it, whatever the number of terms below.

All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm import arrays
from cohortlab.llm.tables import stored

#: A share of 1.
UNIT = 1_000_000_000
#: Documents of a language that a term must occur in.
MIN_DOCS = 3
#: Most telling terms listed for each source.
TOP_TERMS = 200
#: Text that a task counts at once, and pairs of nodes that it compares at once.
COUNTED_BYTES = 8 << 20
COMPARED = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The lower-case terms of all texts, and the text of each."""
    starts, ends, words = arrays.word_spans(data, offsets, _LETTER)
    letters = _LOWER[data[_LETTER[data]]]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return found.dictionary_encode(), arrays.owners(words)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term in each group of a batch."""
    for batch in batches:
        data, offsets = arrays.text_bytes(batch.column(2))
        langs, sources = (batch.column(k).dictionary_encode() for k in (0, 1))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        for low, high, part, places in arrays.pieces(data, offsets, COUNTED_BYTES):
            terms, text = _terms(part, places)
            size = max(1, len(terms.dictionary))
            in_text, times = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
            in_group, own = np.unique(group[low:high][in_text // size] * size + in_text % size, return_inverse=True)
            n = np.zeros(len(in_group), np.int64)
            np.add.at(n, own, times)
            lang, source = np.divmod(in_group // size, max(1, len(sources.dictionary)))
            yield pa.RecordBatch.from_arrays(
                [
                    langs.dictionary.take(pa.array(lang)),
                    sources.dictionary.take(pa.array(source)),
                    terms.dictionary.take(pa.array(in_group % size)).cast(pa.string()),
                    pa.array(n),
                    pa.array(np.bincount(own, minlength=len(in_group))),
                ],
                ["lang", "source", "term", "n", "docs"],
            )


def _share(n: str, words: str, terms: str) -> Column:
    """The share of a term that occurs ``n`` times; the decimal holds the product for any count."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * ({n} + 1)) div nullif({words} + {terms}, 0)")


def _distance(p: str, q: str) -> str:
    return f"(({p}) - ({q})) * (({p}) - ({q})) div ({q})"


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share add to their distance, from a tree of sorted rows.

    A row holds for each source with the term its number, its share ``p``, and the share ``z``
    that a missing term has there; ``times`` terms have that row.
    """
    for batch in batches:
        lang, rows = batch.column(0).dictionary_encode(), batch.column(1)
        bounds = rows.offsets.to_numpy().astype(np.int64)
        items = rows.values.slice(bounds[0], bounds[-1] - bounds[0]).flatten()
        source, share, zero = (x.to_numpy().astype(np.int64) for x in items)
        bounds -= bounds[0]
        code, times = lang.indices.to_numpy().astype(np.int64), batch.column(2).to_numpy()
        row = arrays.owners(bounds)
        depth = np.arange(len(source)) - bounds[row]
        # an item starts a node unless the row before agrees with it and all items above it
        above = np.where(row > 0, bounds[row - 1] + depth, 0)
        same = (row > 0) & (above < bounds[row]) & (code[row] == code[row - 1])
        same &= (source[above] == source) & (share[above] == share)
        shared = np.diff(bounds)
        np.minimum.at(shared, row[~same], depth[~same])
        node = np.flatnonzero(depth >= shared[row])
        # a node ends where a later row shares fewer items than its depth needs
        before, weight = np.concatenate([[0], np.cumsum(times)]), np.zeros(len(source), np.int64)
        for level in range(int(depth.max(initial=-1)) + 1):
            breaks = np.append(np.flatnonzero(shared <= level), len(shared))
            own = node[depth[node] == level]
            weight[own] = before[breaks[np.searchsorted(breaks, row[own], "right")]] - before[row[own]]
        node = node[depth[node] > 0]
        ends = np.cumsum(depth[node])
        sums, low = [], 0
        while low < len(node):
            done = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, done + COMPARED, "right")))
            lower = np.repeat(node[low:high], depth[node[low:high]])
            upper = np.arange(len(lower)) - np.repeat(ends[low:high] - depth[node[low:high]] - done, depth[node[low:high]])
            upper += bounds[row[lower]]
            for x, y in ((lower, upper), (upper, lower)):
                p, q, p0, q0 = share[x], share[y], zero[x], zero[y]
                value = weight[lower] * (_apart(p, q) - _apart(p, q0) - _apart(p0, q) + _apart(p0, q0))
                pairs, own = np.unique(np.stack([code[row[x]], source[x], source[y]]), axis=1, return_inverse=True)
                total = np.zeros(pairs.shape[1], np.int64)
                np.add.at(total, own.ravel(), value)
                sums.append((*pairs, total))
            low = high
        if sums:
            code, a, b, value = (np.concatenate(x) for x in zip(*sums, strict=True))
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(code)), pa.array(a), pa.array(b), pa.array(value)], ["lang", "a", "b", "value"]
            )


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How each source of each language departs from the others, and in which terms.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty. Terms are runs of ASCII
    letters, with A-Z as a-z, and of characters above ASCII. A language keeps the ``V`` terms
    that at least ``min_docs`` of its documents hold. In a group with ``N`` such words a term that
    occurs ``n`` times has the share ``p = 1 + floor(10**9 * (n + 1) / (N + V))``, and the distance of
    ``p`` from another group's share ``q`` is ``floor((p - q)**2 / q)``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has a row for every other source of
    the language, with the distance summed over all kept terms. Part ``term`` lists the ``top``
    terms that the source uses more than its language does, by their distance from the
    language's share. Ranks start at 1, by falling value and then by item. Each row of ``docs`` is a
    document of its own; a language without kept terms has pairs of value 0.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"), F.collect_list(F.struct("source", "n")).alias("held")
    )
    kept = stored(by_term.where(F.col("docs") >= min_docs).select("lang", "term", "n_lang", F.inline("held")), "terms")

    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("v"), F.sum("n").alias("all_words"))
    used = kept.groupBy("lang", "source").agg(F.count("*").alias("used"), F.sum("n").alias("words"))
    sources = texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["used", "words", "v", "all_words"]).withColumn("z", _share("0", "words", "v"))
    # the most used sources come first, so that rows share long beginnings
    number = F.expr("row_number() over (partition by lang order by used desc, source)")
    sources = stored(sources.withColumn("number", number), "sources")

    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "number", "z", _share("n", "words", "v").alias("p"), _share("n_lang", "all_words", "v").alias("q")
    )
    shares = stored(shares, "shares")
    rows = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "p", "z"))).alias("row"))
    rows = rows.groupBy("lang", "row").agg(F.count("*").alias("times"))
    rows = rows.repartitionByRange("lang", "row").sortWithinPartitions("lang", "row")
    both = rows.mapInArrow(_paths, "lang string, a long, b long, value long")

    ends = [sources.select("lang", F.col("number").alias(x), F.col("z").alias(f"z_{x}"), "v") for x in "ab"]
    pairs = ends[0].join(ends[1].drop("v"), "lang").where("a != b")
    neither = pairs.select("lang", "a", "b", F.expr(f"coalesce(v * ({_distance('z_a', 'z_b')}), 0)").alias("value"))
    alone = shares.groupBy("lang", "number", "p").agg(F.count("*").alias("times"))
    parts = [neither, both]
    for own, far, near in (("a", "p", "z_b"), ("b", "z_a", "p")):
        held = alone.withColumnRenamed("number", own).join(pairs, ["lang", own])
        change = f"times * ({_distance(far, near)} - {_distance('z_a', 'z_b')})"
        parts.append(held.select("lang", "a", "b", F.expr(change).alias("value")))
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    # single parts can be far greater than their sum
    total = total.groupBy("lang", "a", "b").agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("long").alias("value"))
    names = [sources.select("lang", F.col("number").alias(x), F.col("source").alias(name)) for x, name in (("a", "source"), ("b", "item"))]
    distances = total.join(names[0], ["lang", "a"]).join(names[1], ["lang", "b"])

    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(_distance("p", "q")).alias("value"))
    rank = F.expr("row_number() over (partition by lang, source order by value desc, item)").alias("rank")
    columns = ("lang", "source", "part", "item", "value", "rank")
    listed = terms.select("*", rank).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    return distances.select("*", rank).withColumn("part", F.lit("pair")).select(*columns).unionByName(listed.select(*columns))
