"""Benchmark passages in training documents, found in suffix arrays of the documents.

Each task sorts the word suffixes of its shard of documents and finds every benchmark window
there by binary search. Neighbouring windows of an item that also stand side by side in a document
join into the longest verbatim match, with its place in both. Words outside the benchmark's
vocabulary end a suffix, so those that cannot hold a whole window never enter the array. The
benchmark is a stated query set that every task holds whole, in blocks; its size must suit the workers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm import arrays

WINDOW_WORDS = 10
#: Bytes of benchmark text in a block, which is searched at once.
BLOCK_BYTES = 8 << 20


@dataclass
class Block:
    """The distinct windows of some benchmark items as rows of word codes (0: past the end).

    Window ``k`` stands in the items ``item[ends[k]:ends[k + 1]]``, at the words ``start`` there.
    """

    vocabulary: np.ndarray
    windows: np.ndarray
    sizes: np.ndarray
    names: list[str | None]
    ends: np.ndarray
    item: np.ndarray
    start: np.ndarray


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A value for each word of the texts and the number of words before each text.

    Small pieces are read one after the other, as the arrays over their bytes take many times their size.
    """
    values, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, part, places in arrays.pieces(data, offsets):
        starts, ends, words = arrays.word_spans(part, places, arrays.ALNUM)
        values.append(arrays.span_hashes(part, starts, ends, lower=True))
        counts.append(np.diff(words))
    return np.concatenate(values), np.cumsum(np.concatenate(counts))


def benchmark_block(items: pa.Table, width: int) -> Block:
    """The windows of ``items`` (``item_id`` as text, ``text``): each run of ``width`` words.

    An item with fewer words is one window; one without words has none.
    """
    texts = items["text"].combine_chunks() if items["text"].num_chunks != 1 else items["text"].chunk(0)
    values, words = _words(*arrays.text_bytes(texts))
    vocabulary, codes = np.unique(values, return_inverse=True)
    padded = np.concatenate([codes + 1, np.zeros(width, np.int64)])
    begins, sizes, owners = [], [], []
    for k, (a, b) in enumerate(zip(words[:-1].tolist(), words[1:].tolist(), strict=True)):
        if b > a:
            found = np.arange(a, max(a, b - width) + 1)
            begins.append(found)
            sizes.append(np.full(len(found), min(width, b - a)))
            owners.append(np.full(len(found), k))
    if not begins:
        none = np.zeros(0, np.int64)
        return Block(vocabulary, np.zeros((0, width), np.int64), none, [], np.zeros(1, np.int64), none, none)
    size, owner, begin = np.concatenate(sizes), np.concatenate(owners), np.concatenate(begins)
    rows = padded[begin[:, None] + np.arange(width)] * (np.arange(width) < size[:, None])
    rows, first, same = np.unique(rows, axis=0, return_index=True, return_inverse=True)
    order = np.argsort(same.ravel(), kind="stable")
    ends = np.searchsorted(same.ravel()[order], np.arange(len(rows) + 1))
    return Block(vocabulary, rows, size[first], items["item_id"].to_pylist(), ends, owner[order], (begin - words[owner])[order])


def _keys(columns: Iterable[np.ndarray], shape: tuple[int, int], codes: int) -> np.ndarray:
    """Rows of word codes, given column by column, packed into as few 64-bit keys as hold them, in the same order."""
    bits = int(codes).bit_length()
    each = 64 // bits
    keys = np.zeros((-(-shape[1] // each), shape[0]), np.uint64)
    for k, column in enumerate(columns):
        keys[k // each] |= column.astype(np.uint64) << np.uint64(bits * (each - 1 - k % each))
    return keys


def _search(array: np.ndarray, wanted: np.ndarray, right: bool) -> np.ndarray:
    """For each column of ``wanted``, where it belongs among the sorted columns of ``array``."""
    low, high = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], array.shape[1])
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        below, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
        for own, other in zip(array, wanted, strict=True):
            below |= equal & (own[middle] < other)
            equal &= own[middle] == other
        below |= equal & right
        low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
    return low


def matches(block: Block, values: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where windows of ``block`` stand in texts of these word values: word and window."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(block.windows) or not len(values):
        return none
    width = block.windows.shape[1]
    codes = np.searchsorted(block.vocabulary, values)
    codes[codes == len(block.vocabulary)] = 0
    codes = np.where(block.vocabulary[codes] == values, codes + 1, 0)
    # for each word, how many words of the vocabulary follow without a gap in the same text
    stops = np.union1d(np.flatnonzero(codes == 0), words)
    run = stops[np.searchsorted(stops, np.arange(len(codes)), "right").clip(max=len(stops) - 1)] - np.arange(len(codes))
    suffixes = np.flatnonzero((codes > 0) & (run >= block.sizes.min()))
    if not len(suffixes):
        return none
    padded, room = np.concatenate([codes, np.zeros(width, codes.dtype)]), run[suffixes]
    top = len(block.vocabulary) + 1  # above every code: the upper end of a short window's range
    array = _keys((padded[suffixes + k] * (k < room) for k in range(width)), (len(suffixes), width), top)
    order = np.lexsort(array[::-1])
    array, suffixes = array[:, order], suffixes[order]
    low = _search(array, _keys(block.windows.T, block.windows.shape, top), False)
    ends = (np.where(k < block.sizes, column, top) for k, column in enumerate(block.windows.T))
    high = _search(array, _keys(ends, block.windows.shape, top), True)
    counts = high - low
    found = np.repeat(np.arange(len(counts)), counts)
    ranks = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + low[found]
    return suffixes[ranks], found


def longest_matches(block: Block, at: np.ndarray, window: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows that stand side by side in a text and an item, joined: item, word in it, word, length."""
    counts = np.diff(block.ends)[window]
    index = np.repeat(block.ends[window] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    place, size = np.repeat(at, counts), np.repeat(block.sizes[window], counts)
    item, start = block.item[index], block.start[index]
    order = np.lexsort((place, start - place, item))
    place, size, item, start = place[order], size[order], item[order], start[order]
    text = np.searchsorted(words, place, "right")
    joined = (np.diff(item) == 0) & (np.diff(start) == 1) & (np.diff(place) == 1) & (np.diff(text) == 0)
    first = np.flatnonzero(np.concatenate([[True], ~joined])) if len(place) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(place))[: len(first)] - 1
    return item[first], start[first], place[first], place[last] + size[last] - place[first]


_MATCHES = "array<struct<item_id: string, item_word: long, word: long, length: long>>"


def _checked(blocks: list, at_text: int, carried: list[bool]):
    kind = pa.list_(pa.struct([("item_id", pa.string()), *((name, pa.int64()) for name in ("item_word", "word", "length"))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(at_text))
            for low, high, part, places in arrays.pieces(data, offsets, 4 << 20):
                values, words = _words(part, places)
                change, found = np.zeros(len(values) + 1, np.int64), [[] for _ in range(high - low)]
                for block in blocks:
                    at, window = matches(block.value, values, words)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + block.value.sizes[window], -1)
                    item, start, place, length = longest_matches(block.value, at, window, words)
                    text = np.searchsorted(words, place, "right") - 1
                    rows = (text, item, start, place - words[text], length)
                    for k, own, *match in zip(*(x.tolist() for x in rows), strict=True):
                        found[k].append((block.value.names[own], *match))
                hit = np.cumsum(change[:-1]) > 0
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c.slice(low, high - low) for k, c in enumerate(batch.columns) if carried[k]),
                        pa.array(np.diff(words)),
                        pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[words])),
                        pa.array([sorted(x, key=lambda m: (m[2], m[0] or "", m[1])) for x in found], kind),
                    ],
                    [*(c for k, c in enumerate(batch.schema.names) if carried[k]), "n_words", "n_hit", "matches"],
                )

    return run


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, columns: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """What each row of ``docs`` (``text``) holds of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters and digits and of all characters above ASCII, with A-Z as
    a-z. Every run of ``width`` words of an item is a window; an item with fewer words is one
    window. Returns ``columns`` of ``docs``, ``n_words``, ``n_hit`` (words inside a window that occurs)
    and ``matches``, each longest verbatim match of a window or more: ``item_id`` as text, its first
    word in the item and in the document (from 0) and its ``length`` in words. Null texts have no
    words; matches of items without an id have none either. Repeated items match once each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count, blocks = size // BLOCK_BYTES + 1, []
    for k in range(count):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k)
        blocks.append(spark.sparkContext.broadcast(benchmark_block(own.toArrow(), width)))
    found = T.StructType.fromDDL(f"n_words long, n_hit long, matches {_MATCHES}").fields
    texts = docs.select(*dict.fromkeys([*columns, "text"]))
    carried = [name in columns for name in texts.columns]
    kept = [x for x, own in zip(texts.schema.fields, carried, strict=True) if own]
    return texts.mapInArrow(_checked(blocks, texts.columns.index("text"), carried), T.StructType([*kept, *found]))
