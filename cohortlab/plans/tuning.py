"""Tuned comparison on the wide labelled table: split, cross-validated grid search,
refit, test, record the runs and save the winners.

The forest grid is searched on unscaled features; the penalised-bias logistic
regression on features centred and scaled by statistics of all training rows. Folds
are class-balanced and fixed by a hash of each row, and each candidate's score is the
mean accuracy over the five folds. Candidates are fitted in parallel driver threads; each
fit is itself a distributed job.

A search is written below the shared folder once per input, so the queries that read
its results (ranks, winners, saved models, recorded runs) do not repeat it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import metrics, splits
from cohortlab.operators.models import PenalisedBiasLogisticRegression, positive_probability, random_forest, with_bias
from cohortlab.operators.preprocess import CohortPreprocessor
from cohortlab.operators.search import accuracy_of, mean_fold_accuracies
from cohortlab.plans.common import cached_table, input_signature, run_store
from cohortlab.session import work_path
from cohortlab.sources.runs import RunStore
from cohortlab.sources.tables import read_table

TABLE = "tumour_samples"
KEY = "sample_id"
LABEL_COL = "target"
TEST_SIZE = 0.25
SEED = 42
FOLDS = 5
# Forest grid, in the order ties are resolved: depth, then min split, then trees.
DEPTHS = [None, 5, 10, 20]
MIN_SPLITS = [2, 5, 10]
TREES = [50, 100, 200]
C_GRID = [0.01, 0.1, 1.0, 10.0, 100.0]
FOREST_RUN = "Random_Forest_Tuned"
LOGISTIC_RUN = "Logistic_Regression_Tuned"
EXPERIMENT = "Model_Comparison_Exercise"
# Part of the key of stored searches: bump when the search itself changes.
SEARCH_VERSION = 2


def feature_columns(df: DataFrame, key: str = KEY, label: str = LABEL_COL) -> list[str]:
    return [c for c in df.columns if c not in (key, label)]


def require_labels(df: DataFrame, label: str = LABEL_COL) -> None:
    """Raise when a row's label is missing or not 0 or 1."""
    y = F.col(label).try_cast("double")
    bad = df.agg(F.count_if(~F.coalesce(y.isin(0.0, 1.0), F.lit(False)))).first()[0]
    if bad:
        raise ValueError(f"{label} must be 0 or 1; {bad} rows differ")


def labelled_rows(df: DataFrame, key: str = KEY, label: str = LABEL_COL, features: list[str] | None = None) -> DataFrame:
    """Key, features as an array of doubles in the given order, and a 0/1 double label.

    A row whose label is missing or not 0 or 1 makes the job fail before anything is returned.
    """
    require_labels(df, label)
    features = features or feature_columns(df, key, label)
    values = F.array(*[F.col(c).cast("double") for c in features])
    return df.select(F.col(key), values.alias("features"), F.col(label).cast("double").alias("label"))


def labelled_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row of the wide table as key, feature array and label."""
    return labelled_rows(read_table(spark, folder, TABLE))


# Feature columns of the wide table in stored order (DuckDB SQL of labelled_source).
TUMOUR_FEATURES = [
    f"{kind}{m}{suffix}"
    for kind, suffix in (("mean_", ""), ("", "_error"), ("worst_", ""))
    for m in (
        "nucleus_width", "chromatin_texture", "outline_length", "cell_area", "edge_smoothness",
        "density_index", "indentation_depth", "indented_points", "shape_symmetry", "border_complexity",
    )
]

LABELLED_SOURCE_SQL = (
    "SELECT sample_id, [" + ", ".join(f"{c}::DOUBLE" for c in TUMOUR_FEATURES) + "] AS features, "
    "target::DOUBLE AS label FROM tumour_samples"
)


def split_table(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table's rows with ``split`` (75/25, seed 42) and training ``fold``, written once."""

    def build() -> DataFrame:
        raw = read_table(spark, folder, TABLE)
        require_labels(raw)
        split = splits.random_split(raw, TEST_SIZE, SEED)
        train = split.where(F.col("split") == "train")
        folded = splits.stratified_folds(train, LABEL_COL, "_row_key", FOLDS, SEED)
        test = split.where(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
        return folded.unionByName(test)

    return cached_table(spark, build, "tumour_split", input_signature(folder, [TABLE], TEST_SIZE, SEED, FOLDS))


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored row with its split, 'train' or 'test'."""
    return split_table(spark, folder).select(KEY, LABEL_COL, "split")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row with its cross-validation fold."""
    return split_table(spark, folder).where(F.col("split") == "train").select(KEY, LABEL_COL, "fold")


def _design(split: DataFrame) -> DataFrame:
    features = feature_columns(split.drop("split", "fold", "_row_key"))
    return split.select(
        KEY,
        *features,
        array_to_vector(F.array(*[F.col(c).cast("double") for c in features])).alias("raw_features"),
        F.col(LABEL_COL).cast("double").alias("label"),
        "split",
        "fold",
    )


def scaler(features: list[str]) -> CohortPreprocessor:
    return CohortPreprocessor(numericCols=features, categoricalCols=[], outputCol="scaled")


def forest_candidates(n_features: int, features: str, depths=DEPTHS, min_splits=MIN_SPLITS, trees_grid=TREES) -> list:
    """(grid values, estimator) of every forest candidate, in grid order."""
    return [
        (
            {"n_estimators": trees, "max_depth": depth, "min_samples_split": m},
            random_forest(n_features, trees, depth, m, SEED, features=features),
        )
        for depth in depths for m in min_splits for trees in trees_grid
    ]


def default_parallelism(spark: SparkSession) -> int:
    """Candidate fits that run at once: as many as there are cores, up to 32."""
    return max(1, min(32, spark.sparkContext.defaultParallelism))


def _rank(scores: list[float]) -> list[int]:
    order = sorted(range(len(scores)), key=lambda i: (-scores[i], i))
    ranks = [0] * len(scores)
    for r, i in enumerate(order, start=1):
        ranks[i] = r
    return ranks


def search_path(spark: SparkSession, folder: str, grids: tuple) -> str:
    return work_path(spark, "tuning", input_signature(folder, [TABLE], SEARCH_VERSION, TEST_SIZE, SEED, FOLDS, *grids))


def run_search(
    spark: SparkSession,
    folder: str,
    parallelism: int | None = None,
    depths=DEPTHS,
    min_splits=MIN_SPLITS,
    trees_grid=TREES,
    c_grid=C_GRID,
) -> str:
    """Run both grid searches, refit and save the winners; returns the result folder.

    ``parallelism`` candidate fits run at once (default: the cluster's default
    parallelism, at most 32). Overlapping fits keeps executors busy while each fit waits
    on its per-level jobs; beyond the core count the driver becomes the bottleneck.
    """
    out = search_path(spark, folder, (depths, min_splits, trees_grid, c_grid))
    parallelism = parallelism or default_parallelism(spark)
    split = _design(split_table(spark, folder))
    features = feature_columns(read_table(spark, folder, TABLE))
    train = split.where(F.col("split") == "train").persist()
    test = split.where(F.col("split") == "test")

    cands = forest_candidates(len(features), "raw_features", depths, min_splits, trees_grid)
    rf_scores = mean_fold_accuracies(train, [e for _, e in cands], FOLDS, parallelism)
    rf_ranks = _rank(rf_scores)
    forest_rows = [
        (g["n_estimators"], "None" if g["max_depth"] is None else str(g["max_depth"]), g["min_samples_split"], s, r)
        for (g, _), s, r in zip(cands, rf_scores, rf_ranks)
    ]
    spark.createDataFrame(
        forest_rows, "n_estimators int, max_depth string, min_samples_split int, mean_accuracy double, rank int"
    ).write.mode("overwrite").parquet(f"{out}/forest_cv")

    pre = scaler(features).fit(train.select(KEY, *features, "label", "fold"))
    bias_stages = with_bias("scaled", "scaled_bias")
    scaled_train = train
    for stage in [pre, *bias_stages]:
        scaled_train = stage.transform(scaled_train)
    scaled_train = scaled_train.persist()
    lrs = [PenalisedBiasLogisticRegression(C=c, featuresCol="scaled_bias", labelCol="label") for c in c_grid]
    lr_scores = mean_fold_accuracies(scaled_train, lrs, FOLDS, parallelism)
    lr_ranks = _rank(lr_scores)
    spark.createDataFrame(
        list(zip(c_grid, lr_scores, lr_ranks)), "C double, mean_accuracy double, rank int"
    ).write.mode("overwrite").parquet(f"{out}/logistic_cv")

    rf_best = cands[rf_ranks.index(1)][1].fit(train)
    lr_best = lrs[lr_ranks.index(1)].fit(scaled_train)
    forest_model = PipelineModel(stages=[rf_best])
    logistic_model = PipelineModel(stages=[pre, *bias_stages, lr_best])
    forest_model.write().overwrite().save(f"{out}/models/{FOREST_RUN}")
    logistic_model.write().overwrite().save(f"{out}/models/{LOGISTIC_RUN}")

    best_rf = cands[rf_ranks.index(1)][0]
    best_c = c_grid[lr_ranks.index(1)]
    rows = []
    for name, model, params, cv_score in (
        (FOREST_RUN, forest_model, {k: "None" if v is None else str(v) for k, v in best_rf.items()}, max(rf_scores)),
        (LOGISTIC_RUN, logistic_model, {"C": repr(float(best_c))}, max(lr_scores)),
    ):
        rows.append((name, params, float(cv_score), accuracy_of(model, test)))
    spark.createDataFrame(
        rows, "model string, best_params map<string,string>, cv_best_score double, accuracy double"
    ).write.mode("overwrite").parquet(f"{out}/best")
    scaled_train.unpersist()
    train.unpersist()
    return out


def search_results(spark: SparkSession, folder: str) -> str:
    """The folder of this input's search, running the search first if it is absent."""
    out = search_path(spark, folder, (DEPTHS, MIN_SPLITS, TREES, C_GRID))
    try:
        spark.read.parquet(f"{out}/best").limit(1).collect()  # written last
        return out
    except AnalysisException:
        return run_search(spark, folder)


def tune_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 5-fold accuracy and rank of all 36 forest candidates."""
    return spark.read.parquet(f"{search_results(spark, folder)}/forest_cv")


def tune_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 5-fold accuracy and rank of the five regularisation strengths."""
    return spark.read.parquet(f"{search_results(spark, folder)}/logistic_cv")


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each winner's parameters, cross-validation score and test accuracy."""
    return spark.read.parquet(f"{search_results(spark, folder)}/best")


def logistic_penalised_bias(spark: SparkSession, folder: str, C: float = 1.0) -> DataFrame:
    """Coefficients of penalised-bias logistic regression on standardised training rows."""
    split = _design(split_table(spark, folder))
    features = feature_columns(read_table(spark, folder, TABLE))
    train = split.where(F.col("split") == "train")
    pre = scaler(features).fit(train)
    scaled = train
    for stage in [pre, *with_bias("scaled", "scaled_bias")]:
        scaled = stage.transform(scaled)
    model = PenalisedBiasLogisticRegression(C=C, featuresCol="scaled_bias", labelCol="label").fit(scaled)
    coef = [float(v) for v in model.coefficients.toArray()]
    rows = list(zip(features, coef[:-1])) + [("__intercept__", coef[-1])]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every stored row by each saved winner, reloaded from durable storage.

    The winners are saved below the shared folder by the search, and their locations
    are recorded as ``model_path`` of their runs.
    """
    out = search_results(spark, folder)
    record_comparison(spark, out, run_store(spark, folder))
    raw = read_table(spark, folder, TABLE)
    features = feature_columns(raw)
    rows = raw.select(
        KEY, *features, array_to_vector(F.array(*[F.col(c).cast("double") for c in features])).alias("raw_features")
    )
    scored = None
    for name in (FOREST_RUN, LOGISTIC_RUN):
        model = PipelineModel.load(f"{out}/models/{name}")
        s = model.transform(rows).select(
            KEY, F.lit(name).alias("model"), "prediction", positive_probability("probability").alias("probability")
        )
        scored = s if scored is None else scored.unionByName(s)
    return scored


def tuned_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support of both winners per class of the test rows, and their averages."""
    out = search_results(spark, folder)
    test = _design(split_table(spark, folder)).where(F.col("split") == "test")
    reports = [
        metrics.classification_report(PipelineModel.load(f"{out}/models/{name}").transform(test)).select(
            F.lit(name).alias("model"), "class", "precision", "recall", "f1", "support"
        )
        for name in (FOREST_RUN, LOGISTIC_RUN)
    ]
    return reports[0].unionByName(reports[1])


# --- recording runs -------------------------------------------------------------------------


def record_comparison(spark: SparkSession, out: str, store: RunStore, start: dt.datetime | None = None) -> list[str]:
    """Record a run with parameters, metrics and model location for each winner of the search in ``out``."""
    run_ids = []
    for row in spark.read.parquet(f"{out}/best").collect():
        end = dt.datetime.now()
        place = f"{out}/models/{row['model']}"
        run_id = store.log_run(EXPERIMENT, row["model"], start or end, end, "FINISHED", place)
        store.log_params(run_id, dict(row["best_params"]) | {"test_size": TEST_SIZE})
        store.log_metrics(run_id, {"accuracy": row["accuracy"], "cv_best_score": row["cv_best_score"]})
        run_ids.append(run_id)
    return run_ids


def tuned_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Tune both models, test the winners and record their runs, params and metrics."""
    start = dt.datetime.now()
    out = search_results(spark, folder)
    record_comparison(spark, out, run_store(spark, folder), start)
    return spark.read.parquet(f"{out}/best")


def log_run_query(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered runs and the two tuned runs recorded now; the store also keeps those of other jobs."""
    store, start = run_store(spark, folder), dt.datetime.now()
    own = [store.log_run(EXPERIMENT, name, start, dt.datetime.now(), "FINISHED") for name in (FOREST_RUN, LOGISTIC_RUN)]
    return store.runs(own)


def _forest_winner(spark: SparkSession, folder: str):
    return best_model(spark, folder).where(F.col("model") == FOREST_RUN).first()


def log_params_query(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered params and, recorded now, the tuned forest's winning parameters and test size."""
    store = run_store(spark, folder)
    run_id = store.new_run_id()
    store.log_params(run_id, dict(_forest_winner(spark, folder)["best_params"]) | {"test_size": TEST_SIZE})
    return store.params([run_id])


def log_metrics_query(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered metrics and, recorded now, the tuned forest's accuracy and best CV score."""
    store, row = run_store(spark, folder), _forest_winner(spark, folder)
    run_id = store.new_run_id()
    store.log_metrics(run_id, {"accuracy": row["accuracy"], "cv_best_score": row["cv_best_score"]})
    return store.metrics([run_id])
