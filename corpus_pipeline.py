"""From raw documents to packed training sequences, in stages that each read what the last one kept.

Every stage is a function of ``(spark, docs, folder)`` that returns a DataFrame; all but the last
return the columns of ``documents``. ``run`` writes each stage's result as Parquet to the
session's shared folder, so an interrupted machine costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import decontamination, exact_dedup, near_duplicates, packing, quality, token_counts
from cohortlab.llm.tables import marked, read, stored
from cohortlab.session import fresh_path


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with names of other columns than ``doc_id`` and ``text`` that no result can have."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"column {k}" for k, c in enumerate(docs.columns)))


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the sample towards text that is labelled good."""
    found = _numbered(docs)
    kept = quality.resample(found, read(spark, folder, "labels")).where("kept")
    return kept.select(*(f"`{c}`" for c in found.columns)).toDF(*docs.columns)


def distinct_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of equal texts."""
    name = f"text_index_{uuid.uuid4().hex}"
    # written once: a second scan can be split in other ways and would number the rows anew
    found = stored(_numbered(docs).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    kept = exact_dedup.add_documents(found, name, fresh_path(spark, "llm", name), row="row").where("kept").select("row")
    return found.join(kept, "row", "left_semi").drop("row").toDF(*docs.columns)


def distinct_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; rows without an id stay."""
    gone = stored(near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct(), "near-copies")
    found = marked(_numbered(docs), gone, "doc_id")
    kept = found.where("not marked").unionByName(found.where("marked").join(gone, "doc_id", "left_anti"))
    return kept.drop("marked").toDF(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    own = _numbered(docs)
    found = decontamination.find_benchmark_passages(own, read(spark, folder, "benchmark"), columns=tuple(own.columns))
    return found.where("n_hit = 0").select(*(f"`{c}`" for c in own.columns)).toDF(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each piece of each document in full training sequences."""
    return packing.pack_documents(docs, token_counts.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_text),
    ("exact dedup", distinct_text),
    ("near dedup", distinct_content),
    ("decontamination", without_benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder`` and return the last one's result."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
