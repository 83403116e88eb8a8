"""The operators applied to the tables of a folder, reduced to compact columns.

Each function takes ``(spark, folder)``, reads whole tables and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (
    decontamination,
    divergence,
    exact_dedup,
    fill_in_middle,
    licenses,
    near_duplicates,
    packing,
    passage_dedup,
    pieces,
    quality,
    suffix_dedup,
    token_counts,
    url_filter,
)
from cohortlab.llm.tables import read
from cohortlab.session import fresh_path

#: Tokens that a model reads at once.
CONTEXT = 2048


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page: host, path, the rule that fits, and the verdict."""
    pages = url_filter.judge(read(spark, folder, "pages").select("page_id", "url"))
    return pages.select("page_id", "host", "path", "rule", "verdict")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a model's context."""
    counts = token_counts.count_tokens(read(spark, folder, "documents"), token_counts.tokenizer_path("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, by a digest index of its own."""
    name = f"text_index_{uuid.uuid4().hex}"
    return exact_dedup.add_documents(read(spark, folder, "documents"), name, fresh_path(spark, "llm", name))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes, with the places of their names."""
    found = licenses.find_licenses(read(spark, folder, "documents"))
    places = F.transform("phrases", lambda x: x["word"])
    named, quoted = F.transform("phrases", lambda x: x["label"]), F.transform("spans", lambda x: x["label"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(named).alias("base_labels"),
        listed(F.concat(named, quoted)).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and which one stays."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the benchmark each document holds."""
    found = decontamination.find_benchmark_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    named = F.array_sort(F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"]))))
    return found.withColumn("items", named).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["length"])), F.lit(0)).alias("longest"),
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The importance weight of each document and whether the sample towards good text keeps it."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return quality.resample(documents, read(spark, folder, "labels")).select("doc_id", "log_weight", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in full training sequences."""
    return packing.pack_documents(read(spark, folder, "documents"), token_counts.tokenizer_path("byte_bpe_50k.json"), CONTEXT)


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of earlier ones."""
    found = suffix_dedup.remove_repeated_strings(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without word passages that occurred before."""
    found = passage_dedup.remove_repeated_passages(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "utf-8"), 256).alias("kept_sha256"))


def middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for learning to fill in its middle, and that it can be put together again."""
    found = fill_in_middle.fill_in_middle(read(spark, folder, "documents"))
    digest = lambda text: F.sha2(F.encode(text, "utf-8"), 256)
    return found.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        digest(F.col("output")).alias("output_sha256"),
        digest(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"),
    )


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and in which."""
    return divergence.source_divergence(read(spark, folder, "documents"))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to."""
    found = pieces.encode_pieces(read(spark, folder, "documents"), token_counts.tokenizer_path("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"),
    )
