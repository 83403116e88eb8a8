"""Helpers shared by the jobs: where they keep lasting results, and how they publish and reuse tables."""

from __future__ import annotations

import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import work_path
from cohortlab.sources.runs import ModelRegistry, RunStore
from cohortlab.sources.tables import list_files, table_path
from cohortlab.sources.versions import Versions


#: Raised when the layout of lasting results changes, so that jobs never read an earlier one.
LAYOUT = 2


def lasting_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """A place below the shared folder that belongs to the tables of ``folder``, the same for every job."""
    folder = folder.rstrip("/")
    name = f"{folder.rsplit('/', 1)[-1]}-{hashlib.sha1(folder.encode()).hexdigest()[:10]}"
    return work_path(spark, f"cohorts-{LAYOUT}", name, *parts)


def published(spark: SparkSession, folder: str, name: str) -> Versions:
    """The published versions of table ``name`` about the tables of ``folder``."""
    return Versions(spark, lasting_path(spark, folder, "tables", name))


def publish(spark: SparkSession, folder: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the current version of table ``name`` and return it read back.

    Results that read an earlier version still work.
    """
    versions = published(spark, folder, name)
    return versions.read(name, versions.publish({name: df}, partition_by))


def run_store(spark: SparkSession, folder: str) -> RunStore:
    """The training runs recorded for the tables of ``folder``, after those delivered in it."""
    return RunStore(spark, lasting_path(spark, folder, "runs"), folder)


def model_registry(spark: SparkSession, folder: str) -> ModelRegistry:
    """The saved models of the cohort in ``folder``."""
    return ModelRegistry(spark, lasting_path(spark, folder, "models"))


def code_fingerprint() -> str:
    """A hash of this package's source, so stored results never outlive the code that made them."""
    root = pathlib.Path(__file__).resolve().parents[1]
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def data_signature(folder: str, names: list[str]) -> str:
    """A short key of the path, size and time of each input file.

    Spark lists the files, so changed inputs are noticed on any storage it can read.
    """
    files = list_files(SparkSession.active(), *(table_path(folder, name) for name in names))
    total = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")))
    return hashlib.sha1(repr(tuple(total.first())).encode()).hexdigest()[:16]


def input_signature(folder: str, names: list[str], *params: object) -> str:
    """A short key for stored results: the code, ``params`` and the input files."""
    parts = [code_fingerprint(), data_signature(folder, names), *map(repr, params)]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def cached_table(spark: SparkSession, build, *name: str) -> DataFrame:
    """The table stored under ``name`` in the shared folder, built and written first if no whole one is there."""
    versions = Versions(spark, work_path(spark, "cache", *name))
    if versions.newest() is None:
        versions.publish({"table": build()})
    return versions.read("table")
