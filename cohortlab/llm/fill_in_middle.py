"""Documents rearranged so that a model learns to fill in a missing middle part.

Cuts are drawn by the number of a unit (a character or a line), while texts are UTF-8 bytes.
The places where units begin are kept as a compressed set: blocks of 65,536 places, each in
the smallest of three forms, with the number of places before each block. A cut is found by
searching these numbers for its block and selecting the place inside it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm import arrays

BLOCK = 1 << 16
#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Percent of documents that stay as they are, and of the others that begin with the suffix.
PLAIN, SUFFIX_FIRST = 10, 20


class Listed:
    """A block with few places: the places themselves."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.places[ranks].astype(np.int64)

    def rank(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.places, places)


class Mapped:
    """A block with many scattered places: a bit for each, and the number of bits before each word of 64."""

    def __init__(self, places: np.ndarray):
        bits = np.zeros(BLOCK, np.uint8)
        bits[places] = 1
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, ranks, "right") - 1
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return word * 64 + np.argmax(np.cumsum(bits, axis=1) > (ranks - self.before[word])[:, None], axis=1)

    def rank(self, places: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (places % 64).astype(np.uint64)) - np.uint64(1)
        return self.before[places // 64] + np.bitwise_count(self.words[places // 64] & below)


class Runs:
    """A block of neighbouring places: where each run begins, and the number of places before it."""

    def __init__(self, places: np.ndarray, first: np.ndarray):
        self.starts = places[first].astype(np.uint16)
        self.before = np.append(first, len(places)).astype(np.int32)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.starts[run] + (ranks - self.before[run])

    def rank(self, places: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, places, "right") - 1
        inside = np.minimum(places - self.starts[run], np.diff(self.before)[run])
        return np.where(run < 0, 0, self.before[run] + inside)


class Boundaries:
    """A set of places from 0 to before ``len(marks)``, given by a mark for each member."""

    def __init__(self, marks: np.ndarray):
        self.blocks = []
        for low in range(0, len(marks), BLOCK):
            places = np.flatnonzero(marks[low : low + BLOCK])
            first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            size = {Listed: 2 * len(places), Mapped: BLOCK // 8, Runs: 4 * len(first)}
            kind = min(size, key=size.get)
            self.blocks.append((len(places), Runs(places, first) if kind is Runs else kind(places)))
        self.before = np.concatenate([[0], np.cumsum([n for n, _ in self.blocks], dtype=np.int64)])

    def _each(self, block: np.ndarray, values: np.ndarray, method: str) -> np.ndarray:
        out = np.zeros(len(values), np.int64)
        for k in np.unique(block).tolist():
            own = block == k
            out[own] = getattr(self.blocks[k][1], method)(values[own])
        return out

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The places that have ``ranks`` lesser ones in the set."""
        block = np.searchsorted(self.before, ranks, "right") - 1
        return block * BLOCK + self._each(block, ranks - self.before[block], "select")

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many members are less than each of ``places``, which lie in the range of the set."""
        block = places // BLOCK
        return self.before[block] + self._each(block, places % BLOCK, "rank")


def _boundaries(data: np.ndarray, offsets: np.ndarray, unit: str) -> Boundaries:
    """Where units begin in texts, and the end of the last text."""
    marks = np.ones(len(data) + 1, bool)
    if unit == "line":
        marks[1:] = data == 0x0A
        marks[offsets] = True
    else:
        marks[:-1] = (data & 0xC0) != 0x80
    return Boundaries(marks)


def draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4], "big") for k in range(0, 16, 4))


def _rearranged(seed: int, unit: str, marks: tuple[str, ...], plain: int, suffix_first: int):
    taken = re.compile("|".join(map(re.escape, marks)).encode())
    before_prefix, before_suffix, before_middle = (m.encode() for m in marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            data, offsets = arrays.text_bytes(batch.column(1))
            for low, high, part, places in arrays.pieces(data, offsets):
                found = _boundaries(part, places, unit)
                first = found.rank(places)
                units = np.diff(first)
                drawn = np.array([draws(seed, k) for k in ids[low:high]], np.int64)
                cuts = np.sort(drawn[:, :2] % (units + 1)[:, None], axis=1)
                ends = found.select((first[:-1, None] + cuts).ravel()).reshape(-1, 2)
                forms, texts = [], []
                for k, (a, b) in enumerate(zip(places[:-1].tolist(), places[1:].tolist(), strict=True)):
                    text = part[a:b].tobytes()
                    if not text or drawn[k, 2] % 100 >= 100 - plain or taken.search(text):
                        forms.append("plain")
                        texts.append(text)
                        continue
                    x, y = (ends[k] - a).tolist()
                    prefix, middle, suffix = text[:x], text[x:y], text[y:]
                    forms.append("spm" if drawn[k, 3] % 100 < suffix_first else "psm")
                    head = (before_prefix, prefix, before_suffix, suffix)
                    texts.append(b"".join((*(head if forms[-1] == "psm" else head[2:] + head[:2]), before_middle, middle)))
                whole = np.array([form == "plain" for form in forms])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.array(units),
                        pa.array(forms),
                        pa.array(cuts[:, 0], mask=whole),
                        pa.array(cuts[:, 1] - cuts[:, 0], mask=whole),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "units", "form", "prefix_units", "middle_units", "output"],
                )

    return run


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    unit: str = "character",
    marks: tuple[str, str, str] = MARKS,
    plain: int = PLAIN,
    suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) cut at two places each, with the middle moved to the end.

    Returns for each row ``doc_id``, ``units`` (characters, or with ``unit="line"`` lines),
    ``form``, ``prefix_units``, ``middle_units`` and ``output``. Form ``psm`` is prefix, suffix,
    middle, and ``spm`` is suffix, prefix, middle, each part after its mark. A text that is
    empty or null, holds a mark itself or is among the ``plain`` percent of documents keeps its
    form (``plain``) and has no cuts. Draws depend on ``seed`` and id, so a document is cut alike in
    every run; rows without an id share their draws.
    """
    if unit not in ("character", "line"):
        raise ValueError("unit must be 'character' or 'line'")
    kind = "doc_id long, units long, form string, prefix_units long, middle_units long, output string"
    return docs.select("doc_id", "text").mapInArrow(_rearranged(seed, unit, tuple(marks), plain, suffix_first), kind)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that ``output`` in ``form`` was made of."""
    parts = F.split(output, "|".join(rf"\Q{mark}\E" for mark in marks))
    joined = lambda *order: F.concat(*(F.element_at(parts, k) for k in order))
    return F.when(form == "psm", joined(2, 4, 3)).when(form == "spm", joined(3, 4, 2)).otherwise(output)
