"""Cohort classification: split the feature rows, learn preprocessing, fit, score and evaluate.

The model rows are the feature-table rows with a 0/1 outcome and sex M, K or unknown.
A stratified 80/20 split is written once per input and reused, so every model sees
the same split and the same partitioning (forests depend on both). Fitted pipelines
(preprocessing plus classifier) are saved below the shared folder and reloaded by
later jobs, for instance batch scoring.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import cohort as ops
from cohortlab.operators import metrics
from cohortlab.operators.models import LogisticRegressionC, fit_pipeline, positive_probability, random_forest
from cohortlab.operators.preprocess import (
    CohortPreprocessor,
    impute_categorical,
    impute_numeric,
    learn_levels,
    learn_medians,
    learn_modes,
    learn_scaling,
)
from cohortlab.operators.splits import stratified_split as split_rows
from cohortlab.plans.common import cached_table, input_signature, model_registry, publish
from cohortlab.session import work_path
from cohortlab.sources.tables import read_cohort

NUMERIC = ["alder_ved_diagnose", "alc_max", "alc_min", "alc_antal_proever", "alc_slope", "lpr_antal_besoeg"]
CATEGORICAL = ["koen"]
LABEL = "progression_speed_latent"
COHORT_TABLES = ["cancer_registry", "patient_contacts", "lab_results"]
MODEL_NAMES = ("logistic", "random_forest")


def scorable_rows(features: DataFrame) -> DataFrame:
    """Feature rows a cohort model can score: sex M, K or unknown."""
    return features.where(F.col("koen").isin("M", "K") | F.col("koen").isNull())


def model_rows(features: DataFrame) -> DataFrame:
    """Scorable feature rows with a 0/1 outcome."""
    return scorable_rows(features).where(F.col(LABEL).isin(0, 1))


def split_table(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Model rows with ``split`` and a double ``label``, written once per input and reused."""

    def build() -> DataFrame:
        subjects, contacts, labs = read_cohort(spark, folder)
        rows = model_rows(ops.feature_matrix(subjects, contacts, labs))
        return split_rows(rows, LABEL, "patient_id", test_size, seed).withColumn("label", F.col(LABEL).cast("double"))

    sig = input_signature(folder, COHORT_TABLES, test_size, seed)
    return cached_table(spark, build, "cohort_split", sig)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each model row with its split, 'train' or 'test'."""
    return split_table(spark, folder).select("patient_id", LABEL, "split")


def _train(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def _imputed(spark: SparkSession, folder: str, approx_error: float | None) -> DataFrame:
    split = split_table(spark, folder)
    medians = learn_medians(_train(split), NUMERIC, approx_error)
    return split.select("patient_id", "split", *impute_numeric(medians, NUMERIC))


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric features with gaps filled by exact training medians."""
    return _imputed(spark, folder, None)


def approx_impute_median(spark: SparkSession, folder: str, rank_error: float = 0.001) -> DataFrame:
    """Numeric features with gaps filled by approximate training medians (rank error ``rank_error``)."""
    return _imputed(spark, folder, rank_error)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Sex with gaps filled by the most frequent training value."""
    split = split_table(spark, folder)
    modes = learn_modes(_train(split), CATEGORICAL)
    return split.select("patient_id", "split", *impute_categorical(modes, CATEGORICAL))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed numeric features centred and scaled by training mean and population deviation."""
    imputed = impute_median(spark, folder)
    cols = [c for c in NUMERIC if c in imputed.columns]
    scaling = learn_scaling(_train(imputed), cols)
    return imputed.select(
        "patient_id", "split", *[((F.col(c) - F.lit(scaling[c][0])) / F.lit(scaling[c][1])).alias(c) for c in cols]
    )


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators of the training sex levels but the first, in long form; unseen levels fail."""
    filled = impute_mode(spark, folder)
    levels = learn_levels(_train(filled), CATEGORICAL)["koen"]
    unseen = filled.where(~F.coalesce(F.col("koen").isin(*levels), F.lit(False))).limit(1).count()
    if unseen:
        raise ValueError("a sex level was not seen in training")
    entries = [
        F.struct(F.lit(f"koen_{lv}").alias("feature"), (F.col("koen") == F.lit(lv)).cast("double").alias("value"))
        for lv in levels[1:]
    ]
    if not entries:
        return filled.where(F.lit(False)).select("patient_id", "split", F.lit("").alias("feature"), F.lit(0.0).alias("value"))
    return filled.select("patient_id", "split", F.explode(F.array(*entries)).alias("x")).select(
        "patient_id", "split", "x.feature", "x.value"
    )


def preprocessor() -> CohortPreprocessor:
    return CohortPreprocessor(numericCols=NUMERIC, categoricalCols=CATEGORICAL, outputCol="features")


def preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """The design vector of every model row, with statistics learned on training rows."""
    split = split_table(spark, folder)
    model = preprocessor().fit(_train(split))
    return model.transform(split).select("patient_id", "split", vector_to_array("features").alias("features"), "label")


def design_table(spark: SparkSession, folder: str) -> DataFrame:
    """The design rows in long form: one row per patient and named design feature."""
    split = split_table(spark, folder)
    model = preprocessor().fit(_train(split))
    names = model.feature_names()
    arr = model.transform(split).select("patient_id", "split", vector_to_array("features").alias("f"))
    return arr.select("patient_id", "split", F.posexplode("f").alias("position", "value")).select(
        "patient_id",
        "split",
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("position") + 1).alias("feature"),
        F.col("position").cast("int"),
        "value",
    )


def _model_stages(name: str, n_features: int) -> list:
    if name == "logistic":
        return [preprocessor(), LogisticRegressionC(C=1.0, maxIter=1000)]
    return [preprocessor(), random_forest(n_features, n_estimators=100, max_depth=None, seed=42)]


def model_path(spark: SparkSession, folder: str, name: str) -> str:
    return work_path(spark, "models", "cohort", input_signature(folder, COHORT_TABLES), name)


def _is_saved(spark: SparkSession, path: str) -> bool:
    """Whether a saved model exists at ``path`` (its metadata can be read)."""
    try:
        spark.read.text(f"{path}/metadata").limit(1).collect()
        return True
    except AnalysisException:
        return False


def cohort_models(
    spark: SparkSession, folder: str, refit: bool = False, names: tuple[str, ...] = MODEL_NAMES
) -> dict[str, PipelineModel]:
    """The fitted pipelines ``names`` of this input, each fitted and saved if needed."""
    split = split_table(spark, folder)
    train = _train(split)
    out = {}
    n_features = None
    for name in names:
        path = model_path(spark, folder, name)
        if not refit and _is_saved(spark, path):
            out[name] = PipelineModel.load(path)
            continue
        if n_features is None:
            n_features = len(preprocessor().fit(train).feature_names())
        model = fit_pipeline(_model_stages(name, n_features), train)
        model.write().overwrite().save(path)
        out[name] = PipelineModel.load(path)
    return out


def _scored_test(spark: SparkSession, folder: str, name: str) -> DataFrame:
    split = split_table(spark, folder)
    model = cohort_models(spark, folder, names=(name,))[name]
    test = split.where(F.col("split") == "test")
    return model.transform(test).select(
        "patient_id", "label", "prediction", positive_probability("probability").alias("probability")
    )


def logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the C = 1 logistic regression per design feature, and its intercept."""
    model = cohort_models(spark, folder, names=("logistic",))["logistic"]
    names = model.stages[0].feature_names()
    lr = model.stages[-1]
    rows = list(zip(names, [float(v) for v in lr.coefficients.toArray()])) + [("__intercept__", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class of every test row by the logistic model."""
    return _scored_test(spark, folder, "logistic").select("patient_id", "label", "prediction")


def predict_proba(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-class probability of every test row by the logistic model."""
    return _scored_test(spark, folder, "logistic").select("patient_id", "label", "probability")


def random_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Forest prediction and positive-class probability of every test row."""
    return _scored_test(spark, folder, "random_forest")


def fit_preprocess_and_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocessing and logistic regression fitted as one unit, scoring raw test feature rows."""
    split = split_table(spark, folder)
    model = fit_pipeline(_model_stages("logistic", 0), _train(split))
    test = split.where(F.col("split") == "test").select("patient_id", *NUMERIC, *CATEGORICAL, "label")
    return model.transform(test).select(
        "patient_id", "label", "prediction", positive_probability("probability").alias("probability")
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity importances of the forest per design feature, ascending."""
    model = cohort_models(spark, folder, names=("random_forest",))["random_forest"]
    names = model.stages[0].feature_names()
    imp = model.stages[-1].featureImportances.toArray()
    rows = [(n, float(v)) for n, v in zip(names, imp)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy("importance", "feature")


def _test_scores(spark: SparkSession, folder: str, models: dict[str, PipelineModel]) -> DataFrame:
    split = split_table(spark, folder)
    test = split.where(F.col("split") == "test")
    scored = None
    for name, model in models.items():
        s = model.transform(test).select(
            F.lit(name).alias("model"), "label", "prediction", positive_probability("probability").alias("score")
        )
        scored = s if scored is None else scored.unionByName(s)
    return scored


def save_cohort_models(spark: SparkSession, folder: str) -> dict[str, PipelineModel]:
    """Fit both cohort models and save each as a new version of its name; later jobs load them from there."""
    models = cohort_models(spark, folder, refit=True)
    for name, model in models.items():
        model_registry(spark, folder).save(name, model)
    return models


def cohort_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both cohort models on one split and report per-class test metrics and ROC AUC."""
    models = save_cohort_models(spark, folder)
    parts = []
    for name, model in models.items():
        scored = _test_scores(spark, folder, {name: model})
        report = metrics.classification_report(scored).where(F.col("class") != "accuracy")
        auc = metrics.roc_auc(scored).first()["auc"]
        parts.append(
            report.select(
                F.lit(name).alias("model"),
                "class",
                "precision",
                "recall",
                "f1",
                "support",
                F.lit(auc).cast("double").alias("roc_auc"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, ROC AUC and positive-class precision, recall and F1 of each model on one split."""
    models = cohort_models(spark, folder)
    parts = []
    for name, model in models.items():
        scored = _test_scores(spark, folder, {name: model})
        acc = metrics.accuracy(scored).select("n", F.col("accuracy").alias("v"))
        auc = metrics.roc_auc(scored).first()["auc"]
        rep = metrics.classification_report(scored).where(F.col("class") == "1").first()
        a = acc.first()
        values = [
            ("accuracy", a["v"]),
            ("roc_auc", auc),
            ("precision_1", rep["precision"] if rep else 0.0),
            ("recall_1", rep["recall"] if rep else 0.0),
            ("f1_1", rep["f1"] if rep else 0.0),
        ]
        parts += [(name, m, float(v) if v is not None else None, int(a["n"])) for m, v in values]
    return spark.createDataFrame(parts, "model string, metric string, value double, n_test bigint")


def batch_scoring(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """Score every scorable patient with the saved cohort models and publish the scores.

    The newest version of each model is loaded, or the given one; new patients or results never
    cause a refit. Models are fitted here only when the cohort has none yet.
    """
    registry = model_registry(spark, folder)
    if version is None and not all(registry.versions(name) for name in MODEL_NAMES):
        save_cohort_models(spark, folder)
    subjects, contacts, labs = read_cohort(spark, folder)
    rows = publish(spark, folder, "scorable", scorable_rows(ops.feature_matrix(subjects, contacts, labs)))
    scores = None
    for name in MODEL_NAMES:
        s = registry.load(name, version).transform(rows).select(
            "patient_id",
            F.lit(name).alias("model"),
            positive_probability("probability").alias("probability"),
        ).withColumn("prediction", (F.col("probability") > 0.5).cast("long"))
        scores = s if scores is None else scores.unionByName(s)
    written = publish(spark, folder, "scores", scores, partition_by=["model"])
    return written.select("patient_id", "model", "prediction", "probability")


# --- DuckDB SQL for the split and the learned preprocessing ----------------------------

def _split_sql() -> str:
    from cohortlab.plans.cohort import _FEATURE_SELECT, _feature_matrix_ctes

    return f"""
{_feature_matrix_ctes(None)},
fm AS ({_FEATURE_SELECT}),
mr AS (SELECT * FROM fm WHERE progression_speed_latent IN (0, 1) AND (koen IN ('M', 'K') OR koen IS NULL)),
u AS (SELECT mr.*, (('0x' || substr(md5('42:split:' || patient_id), 1, 13))::UBIGINT::DOUBLE + 0.5)
                   / 4503599627370496.0 AS u FROM mr),
sizes AS (SELECT progression_speed_latent AS c, count(*) AS n_c, count(*) // 5 AS fl, count(*) % 5 AS rem
          FROM u GROUP BY ALL),
extra AS (SELECT (sum(n_c) + 4) // 5 - sum(fl) AS k FROM sizes),
q AS (SELECT c, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, c) <= (SELECT k FROM extra) THEN 1 ELSE 0 END
             AS quota FROM sizes),
r AS (SELECT u.*, row_number() OVER (PARTITION BY progression_speed_latent ORDER BY u, patient_id) AS rk FROM u),
sp AS (SELECT r.*, CASE WHEN rk <= quota THEN 'test' ELSE 'train' END AS split
       FROM r JOIN q ON r.progression_speed_latent = q.c)"""


_NUM_LIST = ", ".join(NUMERIC)
STRATIFIED_SPLIT_SQL = f"WITH {_split_sql()}\nSELECT patient_id, progression_speed_latent, split FROM sp"

_IMPUTED = f"""{_split_sql()},
med AS (SELECT {", ".join(f"median({c}) AS {c}" for c in NUMERIC)} FROM sp WHERE split = 'train'),
imp AS (SELECT sp.patient_id, sp.split, sp.koen,
               {", ".join(f"coalesce(sp.{c}::DOUBLE, med.{c}) AS {c}" for c in NUMERIC)} FROM sp, med)"""

IMPUTE_MEDIAN_SQL = f"WITH {_IMPUTED}\nSELECT patient_id, split, {_NUM_LIST} FROM imp"

_SCALED = f"""{_IMPUTED},
st AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in NUMERIC)} FROM imp WHERE split = 'train'),
sc AS (SELECT imp.patient_id, imp.split, imp.koen,
              {", ".join(f"(imp.{c} - m_{c}) / CASE WHEN s_{c} = 0 THEN 1 ELSE s_{c} END AS {c}" for c in NUMERIC)}
       FROM imp, st)"""

STANDARDIZE_SQL = f"WITH {_SCALED}\nSELECT patient_id, split, {_NUM_LIST} FROM sc"

_FILLED = f"""{_split_sql()},
mode AS (SELECT koen FROM sp WHERE split = 'train' AND koen IS NOT NULL GROUP BY koen ORDER BY count(*) DESC, koen LIMIT 1),
filled AS (SELECT sp.patient_id, sp.split, coalesce(sp.koen, (SELECT koen FROM mode)) AS koen FROM sp)"""

IMPUTE_MODE_SQL = f"WITH {_FILLED}\nSELECT patient_id, split, koen FROM filled"

_LEVELS = """levels AS (SELECT koen AS level, row_number() OVER (ORDER BY koen) - 1 AS i
           FROM (SELECT DISTINCT koen FROM filled WHERE split = 'train'))"""

ONE_HOT_SQL = f"""WITH {_FILLED},
{_LEVELS}
SELECT f.patient_id, f.split, 'koen_' || l.level AS feature, (f.koen = l.level)::DOUBLE AS value
FROM filled f, levels l WHERE l.i > 0
"""

_DESIGN = f"""{_SCALED},
filled AS (SELECT patient_id, split, coalesce(koen, (SELECT koen FROM sp WHERE split = 'train' AND koen IS NOT NULL
           GROUP BY koen ORDER BY count(*) DESC, koen LIMIT 1)) AS koen FROM sc),
{_LEVELS},
design AS (
  {" UNION ALL ".join(f"SELECT patient_id, split, '{c}' AS feature, {i} AS position, {c} AS value FROM sc"
                      for i, c in enumerate(NUMERIC))}
  UNION ALL SELECT f.patient_id, f.split, 'koen_' || l.level, {len(NUMERIC) - 1} + l.i, (f.koen = l.level)::DOUBLE
  FROM filled f, levels l WHERE l.i > 0)"""

DESIGN_TABLE_SQL = f"WITH {_DESIGN}\nSELECT patient_id, split, feature, position::INTEGER AS position, value FROM design"

PREPROCESS_SQL = f"""WITH {_DESIGN}
SELECT d.patient_id, d.split, list(d.value ORDER BY d.position) AS features,
       any_value(s.progression_speed_latent)::DOUBLE AS label
FROM design d JOIN sp s ON d.patient_id = s.patient_id GROUP BY d.patient_id, d.split
"""
