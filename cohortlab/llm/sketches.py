"""Word-shingle sets and their one-permutation MinHash sketches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cohortlab.llm import arrays

BINS = 128
_rng = np.random.default_rng(5)
_FIRST = _rng.integers(0, BINS, BINS)
_STEP = _rng.integers(0, BINS // 2, BINS) * 2 + 1
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 7)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted fingerprints of each text's distinct shingles of ``width`` words.

    Words end at white space and A-Z count as a-z. A text with fewer words has its whole
    sequence as its only shingle; one without words has none.
    """
    starts, ends, words = arrays.word_spans(data, offsets, arrays.UNSPACED)
    values = arrays.span_hashes(data, starts, ends, lower=True)
    windows = arrays.mixed(arrays.window_hashes(values, width))
    for first, last in zip(words[:-1].tolist(), words[1:].tolist(), strict=True):
        if last - first >= width:
            found = np.sort(windows[first : last - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif last > first:
            yield arrays.mixed(arrays.window_hashes(values[first:last], last - first) + np.uint64(last - first))
        else:
            yield np.zeros(0, np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``BINS`` minima for each nonempty set.

    The top bits of a fingerprint choose its bin, so the minima of a sorted set are the
    first entries of its bins. An empty bin takes the value of a full one, which a hash of
    the empty bin's number and the attempt chooses alike for every set (optimal
    densification); odd steps reach every bin.
    """
    rows = np.zeros((len(sets), BINS), np.uint64)
    full = np.zeros((len(sets), BINS), bool)
    for k, found in enumerate(sets):
        at = np.searchsorted(found, _EDGES)
        ends = np.append(at[1:], len(found))
        full[k] = at < ends
        rows[k, full[k]] = found[at[full[k]]]
    out, empty = rows.copy(), ~full
    for attempt in range(BINS):
        at = np.nonzero(empty)
        if not len(at[0]):
            break
        source = (_FIRST[at[1]] + attempt * _STEP[at[1]]) % BINS
        hit = full[at[0], source]
        out[at[0][hit], at[1][hit]] = rows[at[0][hit], source[hit]]
        empty[at[0][hit], at[1][hit]] = False
    return out


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of neighbouring minima; equal keys mean equal minima and band."""
    grouped = rows.reshape(len(rows), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), grouped.shape[:2]).copy()
    for k in range(grouped.shape[2]):
        key = arrays.mixed(key * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, k])
    return key
