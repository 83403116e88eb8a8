"""Rule-driven table validation: one aggregate counts the violations of every rule.

A rule is a name and a condition that a valid row satisfies. A condition that
evaluates to NULL counts as a violation, so a NULL value breaks its value rule as well
as its not-null rule. ``require_valid`` raises when any count is non-zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    name: str
    passes: Column

    def violated(self) -> Column:
        return ~F.coalesce(self.passes, F.lit(False))


def not_null_rules(columns: Sequence[str]) -> list[Rule]:
    return [Rule(f"not_null:{c}", F.col(c).isNotNull()) for c in columns]


def subject_rules() -> list[Rule]:
    cols = ["patient_id", "koen", "alder_ved_diagnose", "diagnosedato", "icd10_primaer", "progression_speed_latent"]
    return [
        *not_null_rules(cols),
        Rule("koen_in_set", F.col("koen").isin("M", "K")),
        Rule("age_range", F.col("alder_ved_diagnose").try_cast("bigint").between(18, 120)),
        Rule("outcome_in_set", F.col("progression_speed_latent").try_cast("bigint").isin(0, 1)),
    ]


def contact_rules() -> list[Rule]:
    cols = ["dw_ek_kontakt", "patient_id", "dato_ind", "kontakttype", "p_diagnose"]
    return [
        *not_null_rules(cols),
        Rule("dato_ind_timestamp", F.col("dato_ind").try_cast("timestamp_ntz").isNotNull()),
        Rule("type_in_set", F.col("kontakttype").isin("Ambulant", "Indlagt")),
    ]


def measurement_rules() -> list[Rule]:
    cols = ["patient_id", "proevedato", "analyse_kode", "analyse_navn", "resultat", "enhed"]
    value = F.col("resultat").try_cast("double")
    return [
        *not_null_rules(cols),
        Rule("result_non_negative", value.isNotNull() & ~F.isnan(value) & (value >= 0)),
    ]


RULES = {
    "cancer_registry": subject_rules,
    "patient_contacts": contact_rules,
    "lab_results": measurement_rules,
}

# Exact column types the subject table must have, in order.
SUBJECT_TYPES = [
    ("patient_id", ("string",)),
    ("koen", ("string",)),
    ("alder_ved_diagnose", ("bigint",)),
    ("diagnosedato", ("timestamp", "timestamp_ntz")),
    ("icd10_primaer", ("string",)),
    ("progression_speed_latent", ("bigint",)),
]


def schema_violation(schema: T.StructType, expected=SUBJECT_TYPES) -> int:
    """1 when the table lacks a column of ``expected`` or holds it with another type, else 0."""
    found = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    names = [n for n, _ in found]
    if any(name not in names for name, _ in expected):
        return 1
    order = [names.index(name) for name, _ in expected]
    if order != sorted(order):
        return 1
    types = dict(found)
    return int(any(types[name] not in allowed for name, allowed in expected))


def count_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule``, ``violations`` and ``valid``, in one pass over ``df``."""
    wide = df.agg(*[F.count_if(r.violated()).alias(f"_{i}") for i, r in enumerate(rules)])
    stacked = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(r.name).alias("rule"), F.col(f"_{i}").alias("violations")) for i, r in enumerate(rules)])
        ).alias("r")
    ).select("r.rule", F.col("r.violations").cast("long").alias("violations"))
    return stacked.withColumn("valid", F.col("violations") == 0)


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Per row: the names of the rules it breaks (empty for a clean row)."""
    return F.filter(F.array(*[F.when(r.violated(), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())


def require_valid(counts: DataFrame) -> None:
    """Raise when any rule of ``counts`` (rule, violations) has violations."""
    bad = counts.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['rule']}={r['violations']}" for r in bad)
        raise ValueError(f"validation failed: {detail}")
