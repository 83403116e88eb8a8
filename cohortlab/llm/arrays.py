"""Vectorised text kernels for Arrow functions: words, fingerprints and windows over raw UTF-8 bytes.

A batch of texts stays one byte array. Fingerprints are 64-bit polynomials over random
byte values, so the fingerprint of any word or window comes from running sums instead of
a Python loop. Work goes through :func:`pieces` of about half a megabyte, which keeps the
arrays in the processor's cache and the memory of a task small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words that end at white space only: everything but ``[\x20\x09-\x0D]``.
UNSPACED = ~_SPACE
#: Bytes of alphanumeric words: ASCII digits and letters, and every byte above ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[0x80:] = True
for _low, _high in (("0", "9"), ("A", "Z"), ("a", "z")):
    ALNUM[ord(_low) : ord(_high) + 1] = True

_VALUES = np.random.default_rng(20_240_611).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWERED = _VALUES.copy()
_LOWERED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    global _powers, _inverses
    while len(_powers) < n:
        k = len(_powers)
        _powers = np.concatenate([_powers, _powers * np.uint64(pow(_BASE, k, 1 << 64))])
        _inverses = np.concatenate([_inverses, _inverses * np.uint64(pow(pow(_BASE, -1, 1 << 64), k, 1 << 64))])
    return _powers[:n], _inverses[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column of texts and the offset of each text; nulls are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def pieces(data: np.ndarray, offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first text, text after the last, bytes, offsets."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = min(n, max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1))
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words before each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    edge = inside[1:] != inside[:-1]
    full = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    cut = np.unique(full[inside[full] & inside[full + 1]])  # a word ends and the next begins at once
    places = np.flatnonzero(edge)
    if len(cut):
        places = np.sort(np.concatenate([places, cut, cut]), kind="stable")
    starts, ends = places[::2], places[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of the values of each run from ``starts`` to before ``ends``."""
    powers, inverses = _grown(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A fingerprint of the bytes of each span; ``lower`` reads A-Z as a-z."""
    return run_hashes((_LOWERED if lower else _VALUES)[data], starts, ends)


def byte_values(data: np.ndarray) -> np.ndarray:
    """The random value of each byte, as input of :func:`window_hashes`."""
    return _VALUES[data]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint of each run of ``width`` neighbouring values, by doubling the width."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    done, total, power, size, rest = 0, None, values, 1, width
    while rest:
        if rest & 1:
            part = power[done:]
            factor = np.uint64(pow(_WORD_BASE, size, 1 << 64))
            total = part if total is None else total[: len(part)] * factor + part[: len(total)]
            done += size
        rest >>= 1
        if rest:
            power = power[:-size] * np.uint64(pow(_WORD_BASE, size, 1 << 64)) + power[size:]
            size *= 2
    return total[: len(values) - width + 1]


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each item, the index of the text that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def whole_windows(offsets: np.ndarray, width: int) -> np.ndarray:
    """Which of the windows over all items lie inside one text."""
    count = int(offsets[-1]) - width + 1
    if count <= 0:
        return np.zeros(0, bool)
    marks = np.ones(count, bool)
    owner = owners(offsets)
    np.equal(owner[:count], owner[width - 1 :], out=marks)
    return marks


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in a window of ``width`` items at one of ``starts``."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def binary_column(rows: list[bytes] | list[np.ndarray]) -> pa.Array:
    """A binary column with the bytes of each row."""
    return pa.array([row if isinstance(row, bytes) else row.tobytes() for row in rows], pa.binary())
