"""Cohort jobs against their DuckDB SQL, on the regular and the odd tables."""

import pytest
from helpers import assert_same_rows, duckdb_rows

from cohortlab.plans import cohort

CASES = [
    (cohort.align_to_index, cohort.ALIGN_TO_INDEX_SQL, False),
    (cohort.elapsed_days_to_contacts, cohort.ELAPSED_DAYS_SQL, False),
    (cohort.alc_group_stats, cohort.ALC_GROUP_STATS_SQL, False),
    (cohort.alc_slope, cohort.ALC_SLOPE_SQL, False),
    (cohort.visit_counts, cohort.VISIT_COUNTS_SQL, False),
    (cohort.feature_matrix, cohort.FEATURE_MATRIX_SQL, False),
    (cohort.feature_matrix_horizon, cohort.FEATURE_MATRIX_HORIZON_SQL, False),
    (cohort.analyte_features, cohort.ANALYTE_FEATURES_SQL, False),
    (cohort.cohort_kpis, cohort.COHORT_KPIS_SQL, False),
    (cohort.missing_cells, cohort.MISSING_CELLS_SQL, False),
    (cohort.age_histogram, cohort.AGE_HISTOGRAM_SQL, False),
    (cohort.recode_prognosis, cohort.RECODE_PROGNOSIS_SQL, False),
    (cohort.drop_pre_index, cohort.DROP_PRE_INDEX_SQL, False),
    (cohort.preview_subjects, cohort.PREVIEW_SUBJECTS_SQL, True),
    (cohort.distinct_analytes, cohort.DISTINCT_ANALYTES_SQL, True),
    (cohort.orphan_rows, cohort.ORPHAN_ROWS_SQL, False),
    (cohort.dedup_lab_results, cohort.DEDUP_LAB_RESULTS_SQL, False),
    (cohort.harmonised_feature_matrix, cohort.HARMONISED_FEATURE_MATRIX_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duckdb_rows(folder, sql), ordered=ordered, rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sort_timeline_order_and_numbering(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = cohort.sort_timeline(spark, folder).collect()
    raw = duckdb_rows(folder, "SELECT count(*) AS n FROM patient_contacts")
    assert len(rows) == int(raw.n[0])
    keys = [(r["patient_id"], r["dato_ind"]) for r in rows]
    assert keys == sorted(keys)
    expected_seq, last = 0, None
    for r in rows:
        expected_seq = expected_seq + 1 if r["patient_id"] == last else 1
        last = r["patient_id"]
        assert r["seq"] == expected_seq
