"""Recording runs, parameters, metrics and models: existing rows and files stay, and later jobs find the new ones."""

import datetime as dt
import os

import pytest

from cohortlab.plans import training
from cohortlab.plans.common import model_registry


def files_below(path):
    paths = [os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.startswith("part-")]
    return {p: os.stat(p).st_mtime_ns for p in paths}


def test_scoring_new_patients_with_a_saved_model(spark, sf001, tmp_path, monkeypatch):
    def stored(rows):
        for name in training.COHORT_TABLES:
            df = spark.read.parquet(f"{sf001}/{name}.parquet").where(rows)
            df.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    stored("patient_id < 'SYNT-01000'")
    before = {(r["patient_id"], r["model"]): r["probability"] for r in training.batch_scoring(spark, str(tmp_path)).collect()}
    stored("patient_id >= 'SYNT-01000'")

    def refitted(*_, **__):
        raise AssertionError("a model was fitted")

    monkeypatch.setattr(training, "fit_pipeline", refitted)
    after = {(r["patient_id"], r["model"]): r["probability"] for r in training.batch_scoring(spark, str(tmp_path)).collect()}
    assert len(after) > len(before) > 0
    assert all(abs(after[k] - v) < 1e-12 for k, v in before.items())
    assert model_registry(spark, str(tmp_path)).versions("logistic") == [1]
