"""Distribution summaries against DuckDB SQL, and approximate ones against exact counts."""

import pytest
from helpers import assert_same_rows, duckdb_rows

from cohortlab.plans import summaries

CASES = [
    (summaries.box_stats, summaries.BOX_STATS_SQL),
    (summaries.visits_by_outcome, summaries.VISITS_BY_OUTCOME_SQL),
    (summaries.marker_distribution, summaries.MARKER_DISTRIBUTION_SQL),
    (summaries.marker_distribution_all_analytes, summaries.MARKER_DISTRIBUTION_ALL_ANALYTES_SQL),
    (summaries.trend_line, summaries.TREND_LINE_SQL),
    (summaries.marker_trend_by_outcome, summaries.MARKER_TREND_BY_OUTCOME_SQL),
    (summaries.marker_trajectory, summaries.MARKER_TRAJECTORY_SQL),
    (summaries.lab_arrival_lateness, summaries.LAB_ARRIVAL_LATENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql), rel=1e-6, abs_tol=1e-6)


def test_box_stats_hand_examples(spark):
    from pyspark.sql import functions as F

    from cohortlab.operators.quantiles import box_stats

    # Made-up values for the test, with the hand-worked quartiles below.
    rows = [("a", float(v)) for v in (1, 2, 3, 10)] + [("b", float(v)) for v in (1, 2, 3, 4, 5, 6, 7, 100)]
    rows += [("c", None), (None, 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in box_stats(df, ["g"], "v", buckets=4).collect()}
    assert (got["a"]["q1"], got["a"]["median"], got["a"]["q3"]) == (1.5, 2.5, 6.5)
    assert (got["a"]["lower_whisker"], got["a"]["upper_whisker"], got["a"]["n_outliers"]) == (1.0, 10.0, 0)
    assert (got["b"]["q1"], got["b"]["median"], got["b"]["q3"]) == (2.5, 4.5, 6.5)
    assert (got["b"]["lower_whisker"], got["b"]["upper_whisker"], got["b"]["n_outliers"]) == (1.0, 7.0, 1)
    assert "c" not in got and got[None]["n"] == 1 and got[None]["median"] == 5.0
    assert df.where(F.col("v").isNotNull()).count() == 13


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = summaries.approx_marker_quantiles(spark, folder).collect()
    exact = duckdb_rows(
        folder,
        "SELECT analyse_kode, list(resultat ORDER BY resultat) AS xs FROM lab_results "
        "WHERE resultat IS NOT NULL AND NOT isnan(resultat) GROUP BY analyse_kode",
    )
    by_code = {r.analyse_kode if isinstance(r.analyse_kode, str) else None: list(r.xs) for r in exact.itertuples()}
    assert len(got) == len(by_code)
    for row in got:
        xs = by_code[row["analyse_kode"]]
        n = len(xs)
        assert row["n"] == n
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = row[name]
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert v in xs
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_patients_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["analyse_kode"]: r for r in summaries.approx_patients_per_analyte(spark, folder).collect()}
    exact = duckdb_rows(
        folder,
        "SELECT analyse_kode, count(*) AS n_rows, count(DISTINCT patient_id) AS n FROM lab_results GROUP BY ALL",
    )
    assert len(got) == len(exact)
    for r in exact.itertuples():
        code = r.analyse_kode if isinstance(r.analyse_kode, str) else None
        assert got[code]["n_rows"] == r.n_rows
        assert abs(got[code]["approx_patients"] - r.n) <= 0.05 * r.n
