"""Classifiers on ``pyspark.ml``: C-parameterised logistic regression, a penalised-bias
variant and a seeded random forest with the usual grid-search parameters.

``LogisticRegressionC`` minimises ``0.5 * |w|^2 + C * sum(logistic loss)`` with an
unpenalised intercept. MLlib minimises ``mean(loss) + regParam / 2 * |w|^2``, so the
estimator counts the rows it is given and sets ``regParam = 1 / (C * n)``; each
cross-validation fold therefore gets its own ``n``.

``PenalisedBiasLogisticRegression`` penalises the intercept too. Its input vector ends
with a constant 1 whose weight is the intercept; fitting without an intercept on that
vector gives the penalised objective. MLlib leaves a constant column at weight 0, so
for about half of the rows (by a hash of the row) the whole vector is negated and the
label flipped, which leaves every loss term unchanged but makes the column vary.
Scoring uses the unflipped rows, so the fitted model is a plain MLlib model.
"""

from __future__ import annotations

import math
import warnings

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasMaxIter, HasTol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _CParams(HasFeaturesCol, HasLabelCol, HasMaxIter, HasTol):
    C = Param(Params._dummy(), "C", "inverse regularisation strength", TypeConverters.toFloat)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(C=1.0, maxIter=1000, tol=1e-10, featuresCol="features", labelCol="label")


def _fit_lr(df: DataFrame, features: str, label: str, C: float, max_iter: int, tol: float, intercept: bool) -> LogisticRegressionModel:
    n = df.count()
    if n == 0:
        raise ValueError("no training rows")
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=1.0 / (C * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=intercept,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    model = lr.fit(df)
    if model.summary.totalIterations >= max_iter:
        warnings.warn(f"logistic regression stopped at max_iter={max_iter} before converging", stacklevel=2)
    return model


class LogisticRegressionC(Estimator, _CParams, DefaultParamsReadable, DefaultParamsWritable):
    """L2 logistic regression with an unpenalised intercept, parameterised by C."""

    @keyword_only
    def __init__(self, C=1.0, maxIter=1000, tol=1e-10, featuresCol="features", labelCol="label"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        g = self.getOrDefault
        return _fit_lr(dataset, g(self.featuresCol), g(self.labelCol), g(self.C), g(self.maxIter), g(self.tol), True)


class PenalisedBiasLogisticRegression(Estimator, _CParams, DefaultParamsReadable, DefaultParamsWritable):
    """L2 logistic regression whose intercept is penalised like the weights.

    ``featuresCol`` must end with a constant 1 (see ``with_bias``); the last coefficient
    of the fitted model is the intercept.
    """

    @keyword_only
    def __init__(self, C=1.0, maxIter=1000, tol=1e-10, featuresCol="features", labelCol="label"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        g = self.getOrDefault
        features, label = g(self.featuresCol), g(self.labelCol)
        values = vector_to_array(F.col(features))
        flip = F.pmod(F.xxhash64(values, F.col(label)), F.lit(2)) == 1
        flipped = dataset.select(
            F.when(flip, array_to_vector(F.transform(values, lambda x: -x))).otherwise(F.col(features)).alias(features),
            F.when(flip, F.lit(1.0) - F.col(label).cast("double")).otherwise(F.col(label).cast("double")).alias(label),
        )
        return _fit_lr(flipped, features, label, g(self.C), g(self.maxIter), g(self.tol), False)


def with_bias(features: str = "features", out: str = "features_bias") -> list:
    """Pipeline stages appending a constant 1 to the ``features`` vector as ``out``."""
    return [
        SQLTransformer(statement="SELECT *, 1.0 AS __bias FROM __THIS__"),
        VectorAssembler(inputCols=[features, "__bias"], outputCol=out),
    ]


def sqrt_features(n_features: int) -> str:
    """Features tried per split: the square root of the count, rounded down (at least 1)."""
    return str(max(1, math.isqrt(n_features)))


# Deepest tree MLlib grows; stands for "no depth limit".
MAX_TREE_DEPTH = 30


def random_forest(
    n_features: int,
    n_estimators: int = 100,
    max_depth: int | None = None,
    min_samples_split: int = 2,
    seed: int = 42,
    features: str = "features",
    label: str = "label",
    max_bins: int = 32,
) -> RandomForestClassifier:
    """Bootstrap Gini forest; ``min_samples_split`` m maps to ``minInstancesPerNode = ceil(m / 2)``."""
    return RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=n_estimators,
        maxDepth=MAX_TREE_DEPTH if max_depth is None else max_depth,
        minInstancesPerNode=max(1, math.ceil(min_samples_split / 2)),
        featureSubsetStrategy=sqrt_features(n_features),
        impurity="gini",
        bootstrap=True,
        subsamplingRate=1.0,
        maxBins=max_bins,
        seed=seed,
        # Caching each row's current node and grouping more nodes per pass halve the
        # number and cost of passes over the data for deep trees. The node cache is not
        # checkpointed: its lineage is at most one step per tree level over persisted
        # input, so a lost executor recomputes a few passes, while checkpoints cost a
        # write per ten levels in every fit.
        cacheNodeIds=True,
        checkpointInterval=-1,
        maxMemoryInMB=1024,
    )


def fit_pipeline(stages: list, train: DataFrame) -> PipelineModel:
    """Chain stages into one unit and fit it on the training rows."""
    return Pipeline(stages=stages).fit(train)


def positive_probability(col: str = "probability"):
    """The positive-class entry of a probability vector."""
    return vector_to_array(F.col(col))[1]
