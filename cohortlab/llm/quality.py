"""Importance resampling of raw text towards labelled good text.

Two generative models over hashed n-grams, one of labelled good documents and one of the
whole corpus, give each document a log importance weight. Gumbel noise and a cut at the
k-th largest key turn the weights into a sample without replacement. The n-grams run over
the classes of characters and over how soon words return, so they describe the shape of
writing in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm import arrays
from cohortlab.llm.tables import stored

#: Hash buckets of each of the two kinds of n-grams.
BUCKETS = 1 << 13
CHARACTERS, RETURNS, REACH = 6, 3, 8
#: Labelled documents that the target model is fitted on, at most.
LABELLED = 100_000
#: Documents with a lesser log weight don't count towards the default sample size.
FLOOR = -15.0

_CLASSES = np.arange(256)
_CLASSES[0x80:] = ord("a")
_CLASSES[ord("a") : ord("z") + 1] = ord("a")
_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CLASSES[ord("0") : ord("9") + 1] = ord("0")


def _features(part: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of each n-gram."""
    shapes = arrays.mixed(arrays.window_hashes(arrays.byte_values(_CLASSES[part]), CHARACTERS))
    starts, ends, words = arrays.word_spans(part, places, arrays.UNSPACED)
    values = arrays.span_hashes(part, starts, ends, lower=True)
    back = np.ones(len(values), np.uint64)
    for distance in range(REACH, 0, -1):
        back[distance:][values[distance:] == values[:-distance]] = distance + 1
    returns = arrays.mixed(arrays.window_hashes(back, RETURNS))
    texts, buckets = [], []
    for k, (found, offsets, width) in enumerate(((shapes, places, CHARACTERS), (returns, words, RETURNS))):
        at = np.flatnonzero(arrays.whole_windows(offsets, width))
        texts.append(np.searchsorted(offsets, at, "right") - 1)
        buckets.append((found[at] % np.uint64(BUCKETS)).astype(np.int64) + k * BUCKETS)
    return np.concatenate(texts), np.concatenate(buckets)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 2 * BUCKETS), np.int64)
    for batch in batches:
        good = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
        data, offsets = arrays.text_bytes(batch.column(0))
        for low, high, part, places in arrays.pieces(data, offsets):
            text, bucket = _features(part, places)
            counts[0] += np.bincount(bucket, minlength=2 * BUCKETS)
            counts[1] += np.bincount(bucket[good[low:high][text]], minlength=2 * BUCKETS)
    at = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(x[at]) for x in counts)], ["bucket", "raw", "target"])


def fit_weights(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> np.ndarray:
    """The log ratio of target and raw model for each bucket.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). The raw model counts all ``docs``; the
    target model those of at most ``labelled`` good ids, taken in the order of a hash.
    Without any good document all ratios are 0.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled).withColumn("good", F.lit(True))
    marked = docs.select("doc_id", "text").join(F.broadcast(good), "doc_id", "left").select("text", "good")
    found = marked.mapInArrow(_counted, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    counts = np.zeros((2, 2 * BUCKETS))
    for bucket, raw, target in found.collect():  # a row for each bucket of the model
        counts[:, bucket] = raw, target
    ratios = np.zeros(2 * BUCKETS)
    for own in (slice(0, BUCKETS), slice(BUCKETS, None)):
        raw, target = counts[:, own]
        if target.sum():
            ratios[own] = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))
    return ratios


def with_log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``docs`` with the log importance weight of each text as ``log_weight``; 0 for texts without n-grams."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(at))
            weights = [np.zeros(0)]
            for low, high, part, places in arrays.pieces(data, offsets):
                text, bucket = _features(part, places)
                weights.append(np.bincount(text, ratios[bucket], minlength=high - low))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(weights))], [*batch.schema.names, "log_weight"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("log_weight", T.DoubleType())]))


def gumbel_key(seed: int = 0) -> Column:
    """The log weight plus Gumbel noise that depends on the document's id and weight alone."""
    draw = (F.pmod(F.xxhash64("doc_id", "log_weight", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return F.col("log_weight") - F.log(-F.log(draw))


def kth_largest(keys: DataFrame, k: int, bins: int = 1000, few: int = 10_000) -> float:
    """The ``k``-th largest value of the only column of ``keys``, by counting in ever narrower bins."""
    name = keys.columns[0]
    low, high = keys.agg(F.min(name), F.max(name)).first()
    while True:
        inside = keys.where(F.col(name).between(low, high))
        width = (high - low) / bins
        if width <= 0 or low + width == low or inside.count() <= few:
            rest = sorted((r[0] for r in inside.limit(few).collect()), reverse=True)
            return rest[min(k, len(rest)) - 1]
        at = F.least(F.floor((F.col(name) - low) / width), F.lit(bins - 1)).alias("bin")
        for row in inside.groupBy(at).agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).orderBy(F.desc("bin")).collect():
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]


def sample_threshold(weighted: DataFrame, size: int | None = None, seed: int = 0) -> float:
    """The least key in a sample of ``size`` rows of ``weighted`` (``doc_id``, ``log_weight``).

    By default the sample is as large as the number of rows with a log weight from ``FLOOR``
    up, so the raw text that the target model finds far less likely than chance is left out.
    """
    keys = stored(weighted.select("log_weight", gumbel_key(seed).alias("key")), "sample-keys")
    size = keys.where(F.col("log_weight") >= FLOOR).count() if size is None else size
    return kth_largest(keys.select("key"), size) if size > 0 else float("inf")


def resample(docs: DataFrame, labels: DataFrame, size: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` with ``log_weight`` and ``kept``: whether the sample towards good text holds the row.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality``. Null,
    empty and very short texts weigh 0, and rows with equal keys at the limit all stay,
    so repeated rows stay or go together. Columns ``log_weight`` and ``kept`` of ``docs`` are replaced.
    """
    docs = docs.drop("log_weight", "kept")
    ratios = fit_weights(docs, labels)
    limit = sample_threshold(with_log_weights(docs.select("doc_id", "text"), ratios), size, seed)
    return with_log_weights(docs, ratios).withColumn("kept", gumbel_key(seed) >= limit)
