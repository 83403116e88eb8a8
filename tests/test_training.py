"""Splits, preprocessing and cohort models: DuckDB SQL, invariants and an independent
Newton solution of the logistic objective."""

import math

import numpy as np
import pytest
from helpers import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from cohortlab.operators import splits
from cohortlab.plans import training, tuning

SQL_CASES = [
    (training.stratified_split, training.STRATIFIED_SPLIT_SQL),
    (training.impute_median, training.IMPUTE_MEDIAN_SQL),
    (training.impute_mode, training.IMPUTE_MODE_SQL),
    (training.standardize, training.STANDARDIZE_SQL),
    (training.one_hot, training.ONE_HOT_SQL),
    (training.design_table, training.DESIGN_TABLE_SQL),
    (training.preprocess, training.PREPROCESS_SQL),
    (tuning.labelled_source, tuning.LABELLED_SOURCE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql), rel=1e-9, abs_tol=1e-9)


def test_quota_examples():
    assert splits.test_quotas({0: 75, 1: 25}, 0.2) == {0: 15, 1: 5}
    q = splits.test_quotas({0: 7, 1: 3}, 0.25)
    assert sum(q.values()) == math.ceil(0.25 * 10) and q[0] >= 1 and q[1] >= 0
    with pytest.raises(ValueError):
        splits.test_quotas({0: 3}, 1.0)


def test_splits_are_exact_and_partition_independent(spark):
    # Made-up patients for the test: 75 negatives and 25 positives.
    rows = [(f"p{i:04d}", 1 if i % 4 == 0 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "patient_id string, y long")
    a = splits.stratified_split(df, "y", "patient_id", 0.2, 42)
    b = splits.stratified_split(df.repartition(7), "y", "patient_id", 0.2, 42)
    got = {(r["patient_id"], r["split"]) for r in a.collect()}
    assert got == {(r["patient_id"], r["split"]) for r in b.collect()}
    test = a.where(F.col("split") == "test").groupBy("y").count().collect()
    assert {r["y"]: r["count"] for r in test} == {0: 15, 1: 5}


def test_random_split_sizes_and_copies(spark):
    # 569 rows, three of them repeated, to check exact sizes with repeated rows kept apart.
    rows = [(i, i % 3) for i in range(566)] + [(1, 1), (2, 2), (3, 0)]
    df = spark.createDataFrame(rows, "sample_id long, target long")
    out = splits.random_split(df, 0.25, 42)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 426, "test": 143}
    again = splits.random_split(df.repartition(5), 0.25, 42)
    key = ["sample_id", "target", "split"]
    assert out.select(*key).exceptAll(again.select(*key)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_folds_are_class_balanced(spark, request, which):
    folder = request.getfixturevalue(which)
    folds = tuning.stratified_folds(spark, folder)
    per = folds.groupBy("target", "fold").count().collect()
    by_class = {}
    for r in per:
        by_class.setdefault(r["target"], []).append(r["count"])
    for counts in by_class.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    n_train = tuning.random_split(spark, folder).where(F.col("split") == "train").count()
    assert folds.count() == n_train


def newton_logistic(x, y, C, penalise_bias=False, iters=100):
    """Minimise 0.5 |w|^2 (+ 0.5 b^2) + C * sum(log loss) by Newton's method."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    reg = np.ones(d + 1)
    if not penalise_bias:
        reg[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ beta))
        grad = reg * beta + C * xb.T @ (p - y)
        hess = np.diag(reg) + C * (xb.T * (p * (1 - p))) @ xb
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_logistic_matches_newton_solution(spark, sf001):
    pre = training.preprocess(spark, sf001).where(F.col("split") == "train").collect()
    x = np.array([r["features"] for r in pre])
    y = np.array([r["label"] for r in pre])
    beta = newton_logistic(x, y, 1.0)
    got = {r["feature"]: r["coefficient"] for r in training.logistic(spark, sf001).collect()}
    names = [r["feature"] for r in training.design_table(spark, sf001).select("feature", "position").distinct().orderBy("position").collect()]
    for name, b in zip(names + ["__intercept__"], beta):
        assert got[name] == pytest.approx(b, rel=1e-4, abs=1e-5)


def test_penalised_bias_matches_newton_solution(spark, sf001):
    from cohortlab.operators.preprocess import CohortPreprocessor

    split = tuning._design(tuning.split_table(spark, sf001))
    features = tuning.feature_columns(spark.read.parquet(f"{sf001}/tumour_samples.parquet"))
    train = split.where(F.col("split") == "train")
    model = CohortPreprocessor(numericCols=features, outputCol="scaled").fit(train)
    rows = model.transform(train).select("scaled", "label").collect()
    x = np.array([r["scaled"].toArray() for r in rows])
    y = np.array([r["label"] for r in rows])
    beta = newton_logistic(x, y, 1.0, penalise_bias=True)
    got = {r["feature"]: r["coefficient"] for r in tuning.logistic_penalised_bias(spark, sf001).collect()}
    for name, b in zip(features + ["__intercept__"], beta):
        assert got[name] == pytest.approx(b, rel=1e-4, abs=1e-5)


def test_cohort_models_separate_classes_and_reload(spark, sf001):
    report = {(r["model"], r["class"]): r for r in training.cohort_model_training(spark, sf001).collect()}
    for model in ("logistic", "random_forest"):
        assert report[(model, "1")]["roc_auc"] > 0.9
    n_test = training.stratified_split(spark, sf001).where(F.col("split") == "test").count()
    assert report[("logistic", "macro avg")]["support"] == n_test
    imp = training.feature_importance(spark, sf001).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert [r["importance"] for r in imp] == sorted(r["importance"] for r in imp)
    ranks = {r["feature"]: i for i, r in enumerate(imp)}
    assert ranks["lpr_antal_besoeg"] > ranks["koen_M"]
    scores = training.batch_scoring(spark, sf001)
    direct = training.fit_preprocess_and_classifier(spark, sf001)
    joined = scores.where(F.col("model") == "logistic").join(direct, "patient_id").select(
        F.max(F.abs(scores["probability"] - direct["probability"]))
    )
    assert joined.first()[0] < 1e-9
