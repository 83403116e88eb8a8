"""Synthesis job: a linked synthetic cohort drawn from a given one, written and validated."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import synthesis as gen
from cohortlab.operators import validation as rules
from cohortlab.session import fresh_path
from cohortlab.sources.tables import partitions_for, read_cohort, table_path, write_table


def synthesize_cohort(spark: SparkSession, folder: str, out: str, n: int | None = None, seed: int | None = None) -> DataFrame:
    """Write ``n`` synthetic subjects, with contacts and results, after the patients of ``folder`` below ``out``.

    Without ``n`` there is one for each valid patient. The seed is secret and new for every run
    unless one is given; which patient a subject follows is kept apart from the written tables.
    Returns the violations of each rule and the row count of each written table; any
    violation fails the job.
    """
    registry, contacts, labs = read_cohort(spark, folder)
    seed = secrets.randbits(60) if seed is None else seed
    donors = fresh_path(spark, "donors")
    write_table(gen.draw_subjects(registry, seed, n), donors)
    subjects = spark.read.parquet(donors)
    write_table(subjects.drop("donor", "shift"), table_path(out, "cancer_registry"))
    parts = partitions_for(spark, folder, "lab_results")
    write_table(gen.draw_contacts(contacts, subjects, parts), table_path(out, "patient_contacts"))
    write_table(gen.draw_results(labs, subjects, seed, parts), table_path(out, "lab_results"))
    parts = []
    for name in rules.RULES:
        df = spark.read.parquet(table_path(out, name))
        counts = rules.count_violations(df, rules.RULES[name]()).select(F.lit(name).alias("table_name"), "rule", "violations")
        size = df.agg(F.count("*").alias("violations"))
        parts += [counts, size.select(F.lit(name).alias("table_name"), F.lit("rows").alias("rule"), "violations")]
    found = reduce(DataFrame.unionByName, parts)
    rules.require_valid(found.where("rule != 'rows'"))
    return found


def cohort_synthesis(spark: SparkSession, folder: str) -> DataFrame:
    """A synthetic cohort after the tables of ``folder``, in a new shared folder."""
    return synthesize_cohort(spark, folder, fresh_path(spark, "synthetic_cohort"))
