"""Synthetic cohorts drawn from a given one.

Every synthetic subject follows a donor from the registry, so visit counts, gaps between
visits and the course of results keep the joint distribution of the given tables. Ids are
drawn by number and say nothing about the donor, all dates of a subject move by the same number
of weeks, and ages and results carry noise. Draws depend on the seed and the subject alone, never on the
partitioning; who knows the seed and the registry can find the donors, so it is kept secret.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions import expressions as ex
from cohortlab.operators import validation as rules
from cohortlab.operators.joins import join_distinct
from cohortlab.operators.ranking import bucketed_rank
from cohortlab.operators.splits import RANK_BUCKETS

SHIFT_WEEKS = 26
AGE_NOISE = 2
RESULT_NOISE = 0.05
#: Stored where a laboratory had no result.
NO_RESULT = 99999.0


def valid(df: DataFrame, table: str) -> DataFrame:
    """The rows of ``df`` that keep every rule of ``table``."""
    return df.where(F.size(rules.broken_rules(rules.RULES[table]())) == 0)


def clean(df: DataFrame, table: str) -> DataFrame:
    """The distinct rows of ``df`` that keep every rule of ``table``."""
    return valid(df, table).distinct()


def with_donors(rows: DataFrame, subjects: DataFrame, parts: int) -> DataFrame:
    """The distinct ``rows`` of donors with the columns of each of their synthetic ``subjects``."""
    rows = rows.withColumnRenamed("patient_id", "donor")
    return join_distinct(rows, subjects, rows.columns, parts, "donor")


def draw_subjects(registry: DataFrame, seed: int, n: int | None = None) -> DataFrame:
    """``n`` synthetic subjects with ``donor`` and ``shift`` (days), each after a patient drawn with replacement.

    Without ``n`` every valid patient is the donor of one subject.
    """
    columns = [c for c in registry.columns if c != "patient_id"]
    one = clean(registry, "cancer_registry").groupBy("patient_id").agg(F.min(F.struct(*columns)).alias("r"))
    people = one.select(F.col("patient_id").alias("donor"), "r.*").withColumn("_draw", ex.keyed_uniform(seed, "donor", "donor"))
    people = people.withColumn("_bucket", F.floor(F.col("_draw") * RANK_BUCKETS).cast("int"))
    people = bucketed_rank(people, [], ["_draw", "donor"], "_bucket", "number").drop("_draw", "_bucket")
    if n is None:
        people = people.withColumn("subject", F.col("number"))
    else:
        donors = people.count()
        if n and not donors:
            raise ValueError("the registry holds no valid patient to draw from")
        drawn = F.floor(ex.keyed_uniform(seed, "subject", "subject") * donors) + 1
        subjects = registry.sparkSession.range(1, n + 1).select(F.col("id").alias("subject"))
        people = subjects.withColumn("number", drawn).join(people, "number")
    number = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), "subject")), 1, 15), 16, 10)
    weeks = ex.draw_int(ex.keyed_uniform(seed, "shift", "subject"), -SHIFT_WEEKS, SHIFT_WEEKS + 1)
    years = ex.draw_int(ex.keyed_uniform(seed, "age", "subject"), -AGE_NOISE, AGE_NOISE + 1)
    return (
        people.withColumn("patient_id", ex.format_id("SYNT-", number))
        .withColumn("shift", (weeks * 7).cast("int"))
        .withColumn("alder_ved_diagnose", ex.clip_int(F.col("alder_ved_diagnose") + years, 18, 120))
        .withColumn("diagnosedato", ex.add_days("diagnosedato", F.col("shift")))
        .select("donor", "shift", *registry.columns)
    )


def draw_contacts(contacts: DataFrame, subjects: DataFrame, parts: int = 1) -> DataFrame:
    """The donors' valid contacts as contacts of their synthetic subjects; notes become the diagnosis.

    The work is dealt into at least ``parts`` partitions.
    """
    own = subjects.select("patient_id", "donor", "shift", "icd10_primaer")
    joined = with_donors(valid(contacts, "patient_contacts"), own, parts)
    return (
        joined.withColumn("dato_ind", ex.add_days("dato_ind", F.col("shift")))
        .withColumn("p_diagnose", F.col("icd10_primaer"))
        .select(*contacts.columns)
    )


def draw_results(labs: DataFrame, subjects: DataFrame, seed: int, parts: int = 1) -> DataFrame:
    """The donors' valid results, moved in time and with relative noise, never below zero.

    The work is dealt into at least ``parts`` partitions.
    """
    rows = valid(labs.where(F.col("resultat") != NO_RESULT), "lab_results")
    joined = with_donors(rows, subjects.select("patient_id", "donor", "shift"), parts)
    draw = lambda name: ex.keyed_uniform(seed, name, "patient_id", "proevedato", "analyse_kode")
    noisy = F.col("resultat") * ex.draw_normal(draw("size"), draw("angle"), 1.0, RESULT_NOISE)
    return (
        joined.withColumn("resultat", ex.round_value(ex.lower_bound(noisy, 0.0), 2))
        .withColumn("proevedato", ex.add_days("proevedato", F.col("shift")))
        .withColumn("modtaget", ex.add_days("modtaget", F.col("shift")))
        .select(*labs.columns)
    )
