"""Learned preprocessing for classifiers, as a ``pyspark.ml`` estimator and model.

Numeric columns: gaps (NULL or NaN) are filled with the training median, then values
are centred by the training mean and divided by the training population deviation (1
when it is 0), computed after imputation. Categorical columns: gaps are filled with the
most frequent training value (ties to the smallest), then each sorted level but the
first becomes a 0/1 indicator named ``<column>_<level>``. Unseen levels make the
transform fail. Statistics come from the training rows only and are stored as model
parameters, so a saved pipeline carries them.

The statistics are global aggregates; the exact median uses the bucketed quantile
operator, so no column is ever held whole in one task.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.expressions import clean_double
from cohortlab.operators.quantiles import exact_quantiles


def learn_medians(train: DataFrame, columns: list[str], approx_error: float | None = None) -> dict[str, float]:
    """Median of the non-missing training values of each column; columns without any are absent.

    ``approx_error`` switches to approximate medians whose rank lies within that share
    of the column's count from the exact median rank.
    """
    if not columns:
        return {}
    long = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), clean_double(c).alias("value")) for c in columns])).alias("x")
    ).select("x.feature", "x.value")
    if approx_error is None:
        med = exact_quantiles(long, ["feature"], "value", probs=(0.5,), names=("median",))
    else:
        acc = int(round(1.0 / approx_error)) * 10
        med = long.where(F.col("value").isNotNull()).groupBy("feature").agg(
            F.percentile_approx("value", 0.5, acc).alias("median")
        )
    return {r["feature"]: float(r["median"]) for r in med.collect() if r["median"] is not None}


def learn_modes(train: DataFrame, columns: list[str]) -> dict[str, str]:
    """Most frequent non-null training value of each column, ties to the smallest."""
    if not columns:
        return {}
    row = train.agg(*[F.mode(F.col(c), True).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns if row[c] is not None}


def impute_numeric(medians: dict[str, float], columns: list[str]) -> list[Column]:
    return [F.coalesce(clean_double(c), F.lit(medians[c])).alias(c) for c in columns if c in medians]


def impute_categorical(modes: dict[str, str], columns: list[str]) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit(modes.get(c))).alias(c) for c in columns]


def learn_scaling(imputed_train: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (1 when 0) of each imputed training column."""
    if not columns:
        return {}
    row = imputed_train.agg(*[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = {}
    for c in columns:
        sd = row[f"s_{c}"]
        out[c] = (float(row[f"m_{c}"]), float(sd) if sd not in (None, 0.0) else 1.0)
    return out


def learn_levels(imputed_train: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted distinct values of each categorical training column."""
    out = {}
    for c in columns:
        out[c] = sorted(r[c] for r in imputed_train.select(c).distinct().collect() if r[c] is not None)
    return out


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level}"


class _PreprocessParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical input columns", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "features vector column", TypeConverters.toString)
    scale = Param(Params._dummy(), "scale", "centre and scale numeric columns", TypeConverters.toBoolean)
    medianError = Param(Params._dummy(), "medianError", "rank error of approximate medians; 0 for exact", TypeConverters.toFloat)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], outputCol="features", scale=True, medianError=0.0)


class CohortPreprocessor(Estimator, _PreprocessParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator learning imputation, scaling and indicator statistics from training rows."""

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, outputCol="features", scale=True, medianError=0.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> CohortPreprocessorModel:
        numeric = self.getOrDefault(self.numericCols)
        categorical = self.getOrDefault(self.categoricalCols)
        error = self.getOrDefault(self.medianError) or None
        medians = learn_medians(dataset, numeric, error)
        kept = [c for c in numeric if c in medians]
        modes = learn_modes(dataset, categorical)
        imputed = dataset.select(*impute_numeric(medians, kept), *impute_categorical(modes, categorical))
        scaling = learn_scaling(imputed, kept) if self.getOrDefault(self.scale) else {}
        levels = learn_levels(imputed, categorical)
        stats = {"medians": medians, "modes": modes, "scaling": scaling, "levels": levels, "numeric": kept}
        model = CohortPreprocessorModel(
            numericCols=numeric,
            categoricalCols=categorical,
            outputCol=self.getOrDefault(self.outputCol),
            scale=self.getOrDefault(self.scale),
            medianError=self.getOrDefault(self.medianError),
            statistics=json.dumps(stats),
        )
        return model


class CohortPreprocessorModel(Model, _PreprocessParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies learned statistics; adds the design vector and keeps the input columns."""

    statistics = Param(Params._dummy(), "statistics", "learned statistics as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, outputCol="features", scale=True, medianError=0.0, statistics="{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def stats(self) -> dict:
        return json.loads(self.getOrDefault(self.statistics))

    def feature_names(self) -> list[str]:
        s = self.stats
        names = list(s["numeric"])
        for c in self.getOrDefault(self.categoricalCols):
            names += [indicator_name(c, lv) for lv in s["levels"][c][1:]]
        return names

    def numeric_exprs(self) -> list[Column]:
        s = self.stats
        out = []
        for c in s["numeric"]:
            x = F.coalesce(clean_double(c), F.lit(s["medians"][c]))
            if c in s["scaling"]:
                mean, sd = s["scaling"][c]
                x = (x - F.lit(mean)) / F.lit(sd)
            out.append(x.alias(c))
        return out

    def category_exprs(self) -> list[Column]:
        s = self.stats
        out = []
        for c in self.getOrDefault(self.categoricalCols):
            filled = F.coalesce(F.col(c), F.lit(s["modes"].get(c)))
            for lv in s["levels"][c][1:]:
                out.append((filled == F.lit(lv)).cast("double").alias(indicator_name(c, lv)))
        return out

    def known_levels(self) -> Column:
        s = self.stats
        ok = F.lit(True)
        for c in self.getOrDefault(self.categoricalCols):
            filled = F.coalesce(F.col(c), F.lit(s["modes"].get(c)))
            ok = ok & F.coalesce(filled.isin(*s["levels"][c]), F.lit(False))
        return ok

    def design_array(self) -> Column:
        values = F.array(*[x.cast("double") for x in self.numeric_exprs() + self.category_exprs()])
        return F.when(self.known_levels(), values).otherwise(
            F.raise_error(F.lit("a categorical value was not seen in training")).cast("array<double>")
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOrDefault(self.outputCol), array_to_vector(self.design_array()))
