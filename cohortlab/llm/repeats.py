"""Which fixed-size windows of a corpus also start earlier, without shipping every window.

A *sample* is a place in a text whose surroundings depend on the content alone, together
with the run of neighbouring windows that it stands for; equal windows always share a
sample. The work has two levels:

1. Each sample has a code of an anchor (a few units that all its windows hold) and a
   context (all bytes of its run of windows). A context met before settles its whole run.
2. Only samples whose anchor occurs elsewhere in other surroundings, the ends of repeated
   passages, leave open windows. These are named one by one and sorted bucket by bucket.

Codes travel as packed arrays. Each batch settles its own repeats first and ships one
row for each of its codes, so a passage that a third of all texts hold costs each bucket a
row for each batch, not for each text. The number of buckets follows the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm import arrays
from cohortlab.llm.tables import stored

#: Bytes of text for each bucket of codes, and for each set of rows that a task ships.
BUCKET_BYTES = 16 << 20
SHIPPED_BYTES = 8 << 20
_ANCHOR_BITS = 28
_TAG_BITS = 14
_PLACE_BITS = 62 - _TAG_BITS


@dataclass(frozen=True)
class Samples:
    """The samples of a piece of texts: window starts ``first`` to ``last`` and the anchor's fingerprint."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class Method:
    """How texts become units and samples, and which earlier windows count.

    ``units`` turns bytes and text offsets into a value for each unit and unit offsets;
    ``samples`` turns those into :class:`Samples`. ``within``: earlier windows of the same
    document count too. ``tagged``: some ids repeat, so places also name the text.
    """

    width: int
    units: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    samples: Callable[[np.ndarray, np.ndarray], Samples]
    within: bool
    tagged: bool = True


def _firsts(codes: np.ndarray, ids: np.ndarray, places: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """An order by code, then document and place; and which entries in it have an earlier one."""
    order = np.lexsort((places, ids, codes))
    codes, ids, places = codes[order], ids[order], places[order]
    fresh = np.ones(len(codes), bool)
    fresh[1:] = codes[1:] != codes[:-1]
    first = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
    later = ids > ids[first]
    if within:
        later |= (ids == ids[first]) & (places > places[first])
    return order, later


def _planes(values: np.ndarray) -> bytes:
    """Rising numbers as differences, one byte plane after another, which compress well."""
    return np.diff(values, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unplaned(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())


def _packed(codes: np.ndarray, ids: np.ndarray, places: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """A row for each bucket with its codes, documents and places."""
    order = np.lexsort((places, ids, bucket))
    bucket = bucket[order]
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])) if len(bucket) else np.zeros(0, int)
    rows = np.split(order, starts[1:]) if len(order) else []
    return pa.RecordBatch.from_arrays(
        [
            pa.array(bucket[starts], pa.int64()),
            arrays.binary_column([codes[at] for at in rows]),
            arrays.binary_column([_planes(ids[at]) for at in rows]),
            arrays.binary_column([_planes(places[at]) for at in rows]),
        ],
        ["bucket", "codes", "ids", "places"],
    )


def _shipped(
    codes: np.ndarray, ids: np.ndarray, places: np.ndarray, anchors: np.ndarray | None, buckets: int, within: bool
) -> Iterator[pa.RecordBatch]:
    """What other batches must see of a batch, and under negative buckets what it settles itself.

    Entries meet in the bucket of their anchor. Where several documents of the batch share
    an anchor, only two of them go there, to tell others of different surroundings; all go to
    buckets by their codes (numbered from ``buckets``), so no common anchor fills a bucket.
    Settled entries need not meet and are dealt out by document, so no common passage does either.
    """
    order, later = _firsts(codes, ids, places, within)
    done, rest = order[later], order[~later]
    own = arrays.mixed(ids[done].view(np.uint64)) % np.uint64(buckets)
    yield _packed(codes[done], ids[done], places[done], -1 - own.astype(np.int64))
    if anchors is None:
        yield _packed(codes[rest], ids[rest], places[rest], (codes[rest] % np.uint64(buckets)).astype(np.int64))
        return
    rest = rest[np.lexsort((ids[rest], anchors[rest]))]
    starts = np.flatnonzero(np.concatenate([[True], anchors[rest][1:] != anchors[rest][:-1]])) if len(rest) else np.zeros(0, int)
    ends = np.append(starts[1:], len(rest))
    several = ends - starts > 1 if within else ids[rest[starts]] != ids[rest[ends - 1]]
    common = rest[np.repeat(several, ends - starts)]
    single = np.concatenate([rest[np.repeat(~several, ends - starts)], rest[starts[several]], rest[ends[several] - 1]])
    for at, bucket in ((single, anchors[single] % np.uint64(buckets)), (common, codes[common] % np.uint64(buckets) + np.uint64(buckets))):
        yield _packed(codes[at], ids[at], places[at], bucket.astype(np.int64))


_PACKED = "bucket long, codes binary, ids binary, places binary"
_MARKS = pa.schema([("id", pa.int64()), ("mark", pa.int64())])


def _settle(method: Method, buckets: int, anchored: bool):
    """Marks of one bucket: place * 2 for a settled entry, + 1 for one whose windows are open."""

    def run(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        ids, places = (np.concatenate([_unplaned(x) for x in table[k].to_pylist()]) for k in ("ids", "places"))
        if bucket < 0:
            return pa.table([ids, places * 2], schema=_MARKS)
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint64)
        order, later = _firsts(codes, ids, places, method.within)
        codes, ids, places = codes[order], ids[order], places[order]
        marks = [(ids[later], places[later] * 2)]
        if anchored:
            left = ~later
            if bucket < buckets and len(codes):
                # an anchor whose surroundings are the same everywhere is settled by its first place;
                # settled entries count too, as they can stand for others of their batch that are open
                anchors = codes >> np.uint64(64 - _ANCHOR_BITS)
                starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
                ends = np.append(starts[1:], len(codes))
                several = codes[starts] != codes[ends - 1]
                if not method.within:
                    several &= np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
                left &= np.repeat(several, ends - starts)
            marks.append((ids[left], places[left] * 2 + 1))
        return pa.table([np.concatenate([m[k] for m in marks]) for k in (0, 1)], schema=_MARKS)

    return run


def _tags(method: Method, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A few bits of each text, which keep apart texts that share an id."""
    if not method.tagged:
        return np.zeros(len(offsets) - 1, np.int64)
    found = arrays.span_hashes(data, offsets[:-1], offsets[1:])
    return (found >> np.uint64(64 - _TAG_BITS)).astype(np.int64) << _PLACE_BITS


def _numbered(samples: Samples, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each sample and its number in that text."""
    text = np.searchsorted(offsets, samples.first, "right") - 1
    before = np.searchsorted(samples.first, offsets[:-1], "left")
    return text, np.arange(len(text)) - before[text]


def _sampled(method: Method, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = arrays.text_bytes(batch.column(1))
            found, size = [], 0
            for low, high, part, places in arrays.pieces(data, offsets):
                values, units = method.units(part, places)
                samples = method.samples(values, units)
                text, number = _numbered(samples, units)
                context = arrays.run_hashes(values, samples.first, samples.last + method.width)
                code = samples.anchor >> np.uint64(64 - _ANCHOR_BITS) << np.uint64(64 - _ANCHOR_BITS)
                code |= context >> np.uint64(_ANCHOR_BITS)
                found.append((code, ids[low:high][text], _tags(method, part, places)[text] + number, samples.anchor))
                size += len(part)
                if size >= SHIPPED_BYTES or high == len(ids):
                    yield from _shipped(*(np.concatenate([x[k] for x in found]) for k in range(4)), buckets, method.within)
                    found, size = [], 0

    return run


def window_marks(method: Method, part: np.ndarray, places: np.ndarray, marks: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """For a piece and each text's marks: units, their offsets, settled windows, open windows."""
    values, units = method.units(part, places)
    samples = method.samples(values, units)
    before = np.searchsorted(samples.first, units[:-1], "left")
    tags = _tags(method, part, places)
    size = len(values) + 1
    change = np.zeros((2, size + 1), np.int32)
    single = [np.zeros(0, np.int64)]
    for k, own in enumerate(marks):
        if not len(own):
            continue
        windows = own < 0  # marks of single windows, not of samples
        for rows, alone in ((own[~windows], False), (~own[windows], True)):
            place = rows >> 1
            fits = (place >> _PLACE_BITS << _PLACE_BITS) == tags[k]
            place = (place & ((1 << _PLACE_BITS) - 1))[fits]
            if alone:
                single.append(place + units[k])
            else:
                kind = (rows[fits] & 1).astype(int)
                np.add.at(change, (kind, samples.first[before[k] + place]), 1)
                np.add.at(change, (kind, samples.last[before[k] + place] + 1), -1)
    known = np.cumsum(change[0])[:-1] > 0
    known[np.concatenate(single)] = True
    return values, units, known[:-1], (np.cumsum(change[1])[:-2] > 0) & ~known[:-1]


def mark_lists(column: pa.Array) -> list[np.ndarray]:
    """Each text's marks as an array."""
    column = column.fill_null([]) if column.null_count else column
    flat, ends = column.flatten().to_numpy(), column.offsets.to_numpy()
    return [flat[a - ends[0] : b - ends[0]] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _opened(method: Method, buckets: int):
    """Name the open windows of texts one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = arrays.text_bytes(batch.column(1))
            marks, found, size = mark_lists(batch.column(2)), [], 0
            for low, high, part, places in arrays.pieces(data, offsets):
                values, units, _, left = window_marks(method, part, places, marks[low:high])
                at = np.flatnonzero(left)
                text = np.searchsorted(units, at, "right") - 1
                codes = arrays.mixed(arrays.window_hashes(values, method.width)[at])
                found.append((codes, ids[low:high][text], _tags(method, part, places)[text] + at - units[text]))
                size += len(part)
                if size >= SHIPPED_BYTES or high == len(ids):
                    yield from _shipped(*(np.concatenate([x[k] for x in found]) for k in range(3)), None, buckets, method.within)
                    found, size = [], 0

    return run


def with_marks(docs: DataFrame, method: Method) -> tuple[DataFrame, Method]:
    """``docs`` (``doc_id``, ``text``) and ``marks``, an array that :func:`window_marks` reads with the returned method."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("id is not null")
    method = replace(method, tagged=bool(texts.groupBy("id").count().where("count > 1").take(1)))
    kind = "id long, mark long"
    first = texts.mapInArrow(_sampled(method, buckets), _PACKED).groupBy("bucket").applyInArrow(_settle(method, buckets, True), kind)
    first = stored(first, "repeat-marks")
    gathered = first.groupBy("id").agg(F.collect_list("mark").alias("marks"))
    left = gathered.where(F.exists("marks", lambda m: m % 2 == 1))
    second = (
        texts.join(left, "id")
        .select("id", "text", "marks")
        .mapInArrow(_opened(method, buckets), _PACKED)
        .groupBy("bucket")
        .applyInArrow(_settle(method, buckets, False), kind)
    )
    both = first.where("mark % 2 = 0").unionAll(second.select("id", F.bitwise_not("mark").alias("mark")))
    marks = both.groupBy("id").agg(F.collect_list("mark").alias("marks"))
    # the same shuffle of the texts by id serves this join and the one above
    alone = docs.where("doc_id is null").select("doc_id", "text", F.lit(None).cast("array<bigint>").alias("marks"))
    return texts.join(marks, "id", "left").select(F.col("id").alias("doc_id"), "text", "marks").unionAll(alone), method
