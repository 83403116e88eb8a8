"""Removal of repeated word passages by anchors at the places of a difference cover.

Words are numbered in each document and fingerprints of short runs are taken only where the
number modulo the period is in the cover. For any two places some shift brings both onto
the cover, so two copies of a long passage share an aligned anchor wherever they begin;
from there the match extends over the windows around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm import arrays, repeats

WIDTH = 20
#: Differences of these residues give every residue of the period.
PERIOD, COVER = 13, (0, 1, 3, 9)


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, words = arrays.word_spans(data, offsets, arrays.UNSPACED)
    return arrays.span_hashes(data, starts, ends), words


def _samples(width: int):
    if width < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    short = width - PERIOD + 1
    in_cover = np.isin(np.arange(PERIOD), COVER)

    def run(values: np.ndarray, offsets: np.ndarray) -> repeats.Samples:
        anchors = arrays.mixed(arrays.window_hashes(values, short))
        owner = arrays.owners(offsets)
        begin, end = offsets[:-1][owner], offsets[1:][owner]
        place = np.arange(len(values))
        at = np.flatnonzero(in_cover[(place - begin) % PERIOD] & (place + short <= end) & (end - begin >= width))
        first, last = np.maximum(at - PERIOD + 1, begin[at]), np.minimum(at, end[at] - width)
        return repeats.Samples(first, last, anchors[at])

    return run


def _kept(method: repeats.Method):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(1))
            marks = repeats.mark_lists(batch.column(2))
            for low, high, part, places in arrays.pieces(data, offsets):
                starts, ends, words = arrays.word_spans(part, places, arrays.UNSPACED)
                gone = np.zeros(len(starts), bool)
                if any(map(len, marks[low:high])):
                    _, _, known, _ = repeats.window_marks(method, part, places, marks[low:high])
                    gone = arrays.covered(np.flatnonzero(known), method.width, len(starts))
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words])
                # each kept word and the byte after it in its text, which becomes the space between words
                closing = np.zeros(len(part) + 1, bool)
                closing[places] = True
                stops, spaced = ends + ~closing[ends], part.copy()
                spaced[ends[~closing[ends]]] = 0x20
                change = np.zeros(len(part) + 1, np.int8)
                np.add.at(change, starts[~gone], 1)
                np.add.at(change, stops[~gone], -1)
                inside = np.cumsum(change[:-1], dtype=np.int8) > 0
                texts = [
                    spaced[a:b][inside[a:b]].tobytes().strip(b" ")
                    for a, b in zip(places[:-1].tolist(), places[1:].tolist(), strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low), pa.array(np.diff(words)), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return run


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without word passages that start earlier in the corpus.

    Returns for each row ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that
    remain joined by single spaces. Words end at white space. A word goes when it lies in a
    run of ``width`` words of its document that also starts earlier: in a document with a
    smaller id, or further up in the same one. Runs are judged on the input. Null texts have
    no words. Rows without an id are left as they are, and rows that repeat an id don't take
    from each other what stands at the same place.
    """
    method = repeats.Method(width, _units, _samples(width), within=True)
    marked, method = repeats.with_marks(docs, method)
    return marked.mapInArrow(_kept(method), "doc_id long, n_words long, n_removed long, kept string")
