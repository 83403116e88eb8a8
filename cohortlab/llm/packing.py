"""Best-fit decreasing packing of token sequences into sequences of a fixed capacity.

Which bins best-fit decreasing fills depends only on how many pieces have each length. The
plan is therefore made from that histogram, at most ``capacity`` numbers whatever the size
of the corpus: a segment tree over remaining capacities finds the tightest open bins, and
all bins in the same state are filled at once. Spark then numbers the pieces of each length
and looks their places up in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm import arrays
from cohortlab.llm.encoding import PIECE_BYTES, encoder
from cohortlab.llm.tables import stored

CAPACITY = 2048
#: Pieces of one length that one task numbers.
NUMBERED = 100_000
PLAN = "length int, first_rank long, last_rank long, first_bin long, each int, at int"


class OpenBins:
    """A segment tree over remaining capacities: finds the least one that still fits a piece."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.bins: dict[int, list[tuple[int, int, int]]] = defaultdict(list)

    def _mark(self, room: int, value: bool) -> None:
        node = room + self.leaves
        self.any[node] = value
        while node := node >> 1:
            self.any[node] = self.any[2 * node] | self.any[2 * node + 1]

    def add(self, room: int, first: int, count: int, at: int) -> None:
        """``count`` bins from number ``first`` on, filled up to ``at``, have ``room`` left."""
        if room and count:
            self.bins[room].append((first, count, at))
            self._mark(room, True)

    def take(self, least: int) -> tuple[int, int, int, int] | None:
        """The tightest bins with room for ``least``: room, first, count and filled part."""
        node = least + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: nothing above it in this subtree
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.leaves
        found = self.bins[room].pop()
        if not self.bins[room]:
            self._mark(room, False)
        return room, *found


def packing_plan(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where best-fit decreasing puts pieces, given how many there are of each length.

    Rows: length, first and last rank among the pieces of that length, first bin, pieces in
    each bin and where in the bin the first of them starts.
    """
    bins, total, plan = OpenBins(capacity), 0, []
    for length in sorted(lengths, reverse=True):
        rank, end = 0, lengths[length]
        while rank < end:
            room, first, count, at = bins.take(length) or (capacity, total, None, 0)
            each = room // length
            needed = -(-(end - rank) // each)
            if count is None:
                count = needed
                total += count
            full = min(count, (end - rank) // each)
            if full:
                plan.append((length, rank, rank + full * each - 1, first, each, at))
                bins.add(room - each * length, first, full, at + each * length)
                rank += full * each
            if full < count and rank < end:
                plan.append((length, rank, end - 1, first + full, end - rank, at))
                used = (end - rank) * length
                bins.add(room - used, first + full, 1, at + used)
                full, rank = full + 1, end
            bins.add(room, first + full, count - full, at)
    return plan


def _pieces(path: str, capacity: int, separator: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(1))
            for low, high, part, places in arrays.pieces(data, offsets, PIECE_BYTES):
                ids, ends = encoder(path).encode(part, places)
                rows = []
                for k, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
                    own = np.append(ids[a:b], np.uint32(separator)).astype("<u4")
                    first = len(own) % capacity or capacity
                    cuts = [0, *range(first, len(own) + 1, capacity)]
                    rows += [(k, n, x, y - x, zlib.crc32(own[x:y])) for n, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False))]
                text, piece, start, length, check = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low).take(pa.array(text)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(check),
                    ],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY, separator: int = 0) -> DataFrame:
    """Pack the token ids of ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` ids.

    Each text is encoded by the tokenizer file ``path`` without special tokens and ends with
    ``separator``; null texts are empty, so they are the separator alone. Only longer texts are
    cut, into full sequences after a first piece that takes the rest. Returns for each piece
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of its text before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset``, its place there; sequences have no gaps. Rows are packed one by one, so repeated
    rows are packed as often as they occur and missing ids stay missing.
    """
    kind = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_pieces(path, capacity, separator), kind), "pieces")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = docs.sparkSession.createDataFrame(packing_plan(lengths, capacity), PLAN)

    shares = max(1, sum(lengths.values()) // NUMBERED)
    keyed = pieces.withColumn("share", F.expr(f"cast(pmod(xxhash64(doc_id, piece, ids_crc32), {shares}) as int)"))
    before = keyed.groupBy("length", "share").count().select(
        "length",
        "share",
        (F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).alias("before"),
    )
    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = keyed.withColumn("rank", F.row_number().over(order) - 1).join(before, ["length", "share"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("before"))
    place = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(plan), "length").where("rank between first_rank and last_rank").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_bin") + F.floor(place / F.col("each"))).alias("sequence_id"),
        (F.col("at") + place % F.col("each") * F.col("length")).alias("offset"),
    )
