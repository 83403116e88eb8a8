"""Removal of byte strings that also occur in an earlier document.

No suffix array is built, and suffixes are not sorted by their bytes. Two strings count as equal
when their 64-bit fingerprints are. Places are sampled instead: those whose short string has the
least fingerprint in a window, which copies of a passage share. A sample with the same
surroundings as an earlier one settles all strings around it at once, whatever the length of
the passage. Only strings at the ends of repeated passages are fingerprinted one by one and
compared bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm import arrays, repeats

WIDTH = 50
_ANCHOR = 20


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return arrays.byte_values(data), offsets


def _samples(width: int):
    short = min(_ANCHOR, width)

    def run(values: np.ndarray, offsets: np.ndarray) -> repeats.Samples:
        anchors = arrays.mixed(arrays.window_hashes(values, short))
        # the least fingerprint of each window, the leftmost of equals: rank above, place below
        least = (anchors >> np.uint64(32) << np.uint64(32)) | (np.arange(len(anchors), dtype=np.uint64) & np.uint64(0xFFFFFFFF))
        size, span = 1, width - short + 1
        while size * 2 <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if span > size:
            least = np.minimum(least[: size - span], least[span - size :])
        at = np.flatnonzero(arrays.whole_windows(offsets, width))
        if not len(at):
            return repeats.Samples(at, at, np.zeros(0, np.uint64))
        place = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        edge = np.flatnonzero(place[1:] != place[:-1]) + 1
        return repeats.Samples(at[np.concatenate([[0], edge])], at[np.append(edge, len(at)) - 1], anchors[place[np.concatenate([[0], edge])]])

    return run


def _kept(method: repeats.Method):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(1))
            marks = repeats.mark_lists(batch.column(2))
            for low, high, part, places in arrays.pieces(data, offsets):
                sizes = np.diff(places)
                removed, spans, texts = np.zeros(high - low, np.int64), np.zeros(high - low, np.int64), []
                if any(map(len, marks[low:high])):
                    _, _, known, _ = repeats.window_marks(method, part, places, marks[low:high])
                    gone = arrays.covered(np.flatnonzero(known), method.width, len(part))
                else:
                    gone = np.zeros(len(part), bool)
                for k, (a, b) in enumerate(zip(places[:-1].tolist(), places[1:].tolist(), strict=True)):
                    own = gone[a:b]
                    removed[k] = np.count_nonzero(own)
                    spans[k] = (np.count_nonzero(own[1:] > own[:-1]) + int(own[0])) if removed[k] else 0
                    texts.append(part[a:b][~own].tobytes() if removed[k] else part[a:b].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(low, high - low),
                        pa.array(sizes),
                        pa.array(removed),
                        pa.array(spans),
                        arrays.binary_column(texts),
                    ],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def remove_repeated_strings(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without byte strings that also start in a lesser document.

    Returns for each row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the UTF-8 bytes that remain joined; a cut can fall inside a character. Every
    byte that lies in a string of ``width`` bytes which also starts in a document with a
    smaller id goes; strings never cross documents and are judged on the input. Null texts
    are empty. Rows without an id neither lose bytes nor take them from others, and rows
    that share an id don't take from each other.
    """
    method = repeats.Method(width, _units, _samples(width), within=False)
    marked, method = repeats.with_marks(docs, method)
    return marked.mapInArrow(
        _kept(method), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
