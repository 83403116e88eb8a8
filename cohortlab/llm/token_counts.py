"""Token counts of whole texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm import arrays
from cohortlab.llm.encoding import PIECE_BYTES, encoder


def tokenizer_path(name: str) -> str:
    """The tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _counted(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(1))
            parts = [encoder(path).lengths(part, places) for _, _, part, places in arrays.pieces(data, offsets, PIECE_BYTES)]
            counts = np.concatenate([np.zeros(0, np.int64), *parts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"]
            )

    return run


def count_tokens(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs`` (``doc_id``, ``text``).

    ``path`` is a tokenizer file that every executor can read. No begin, end or other special
    tokens are added; their strings inside a text count as the tokenizer takes them. Texts are
    neither cut nor padded: batches are split by bytes, and texts at safe spaces. Null counts
    as empty, with no tokens. Rows are independent, so repeated or missing ids don't matter.
    """
    return docs.select("doc_id", "text").mapInArrow(_counted(path), "doc_id long, n_bytes long, n_tokens long")
