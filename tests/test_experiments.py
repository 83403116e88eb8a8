"""Experiment-table queries against DuckDB SQL."""

import pytest
from helpers import assert_same_rows, duckdb_rows

from cohortlab.plans import experiments

CASES = [
    (experiments.run_metric_history, experiments.RUN_METRIC_HISTORY_SQL),
    (experiments.run_status_summary, experiments.RUN_STATUS_SUMMARY_SQL),
    (experiments.experiment_leaderboard, experiments.EXPERIMENT_LEADERBOARD_SQL),
    (experiments.param_accuracy_summary, experiments.PARAM_ACCURACY_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql), rel=1e-9, abs_tol=1e-9)
