"""Spark-native analytics for longitudinal cohort data and tabular classification.

The package turns linked registry tables (subjects, hospital contacts and laboratory
results) into per-subject features, summarises them, trains and evaluates
classifiers with ``pyspark.ml`` and records training runs as queryable tables.
Every operator takes and returns Spark DataFrames; the jobs in ``cohortlab.plans``
bind the operators to the Parquet tables of one folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
