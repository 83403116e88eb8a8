"""Cuts and their compressed boundaries against plain versions, on texts made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import fill_in_middle as fim

KIND = "doc_id long, text string, form string"  # a column named like a result


def test_boundaries_of_every_form():
    rng = np.random.default_rng(2)
    parts = [np.ones(70_000, bool), rng.random(70_000) < 0.5, rng.random(70_000) < 0.001, np.zeros(70_000, bool)]
    marks = np.concatenate([*parts, np.arange(200_000) % 9000 < 4000, [True]])
    found, places = fim.Boundaries(marks), np.flatnonzero(marks)
    assert {type(block) for _, block in found.blocks} == {fim.Listed, fim.Mapped, fim.Runs}
    assert (found.select(np.arange(len(places))) == places).all()
    at = np.arange(len(marks))
    assert (found.rank(at) == np.searchsorted(places, at)).all()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    made = ["".join(rng.choice("ab é漢\n\U0001F600<PSM>") for _ in range(rng.randrange(200))) for _ in range(150)]
    texts = [None, "", "x", "a <P> b", "<M>", "<S", "é" * 70_000, "\n\n", *made]
    return [*enumerate(texts), (None, "no id"), (3, "twice"), (3, "twice")]


@pytest.mark.parametrize("unit", ["character", "line"])
def test_cuts(spark, rows, unit):
    docs = spark.createDataFrame([(*r, "x") for r in rows], KIND).repartition(3)
    found = fim.fill_in_middle(docs, unit=unit).withColumn("restored", fim.restored(F.col("output"), F.col("form")))
    want, forms = [], set()
    for k, text in rows:
        text = text or ""
        parts = list(text) if unit == "character" else text.splitlines(keepends=True) if "\r" not in text else None
        a, b, keep, order = fim.draws(1, k)
        a, b = sorted((a % (len(parts) + 1), b % (len(parts) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (parts[:a], parts[a:b], parts[b:]))
        plain = not text or keep % 100 >= 90 or any(mark in text for mark in fim.MARKS)
        form = "plain" if plain else "spm" if order % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        want.append((k, len(parts), form, None if plain else a, None if plain else b - a, output, text))
        forms.add(form)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))
    assert forms == {"plain", "psm", "spm"}


def test_draws_and_empty_tables(spark):
    # the first hexadecimal digits of the SHA-256 of "1:0"
    assert fim.draws(1, 0)[0] == int(spark.sql("select left(sha2('1:0', 256), 8)").first()[0], 16)
    assert fim.fill_in_middle(spark.createDataFrame([], KIND)).count() == 0
    with pytest.raises(ValueError):
        fim.fill_in_middle(spark.createDataFrame([], KIND), unit="word")
