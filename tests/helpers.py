"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "cancer_registry",
    "patient_contacts",
    "lab_results",
    "tumour_samples",
    "experiment_runs",
    "run_params",
    "run_metrics",
]


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def stored_rows(folder: str, sql: str) -> pd.DataFrame:
    """``duckdb_rows`` over tables that Spark stored as directories."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], (list, tuple)) or hasattr(v.get("key"), "tolist"):
            v = dict(zip(list(v["key"]), list(v["value"])))
        return tuple(sorted(v.items()))
    if isinstance(v, list) and v and isinstance(v[0], tuple) and len(v[0]) == 2:
        return tuple(sorted(v))
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)) and all(isinstance(x, (int, float)) or x is None for x in v):
        return FloatList(float(x) if x is not None else None for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (AttributeError, ValueError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


class FloatList(tuple):
    """A list of numbers, compared element by element with a tolerance."""


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        elif isinstance(v, FloatList):
            out.append((1, ",".join(f"{round(x, 4):.4f}" if x is not None else "-" for x in v)))
        else:
            out.append((1, str(v)))
    return out


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame or pandas frame as normalised tuples."""
    if isinstance(df, pd.DataFrame):
        records = df.astype(object).where(df.notna(), None).itertuples(index=False, name=None)
    else:
        records = (tuple(r) for r in df.collect())
    return [tuple(_norm(v) for v in r) for r in records]


def assert_same_rows(actual, expected, ordered: bool = False, rel: float = 1e-9, abs_tol: float = 1e-9):
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"column counts differ at row {i}"
        for va, ve in zip(ra, re_):
            if isinstance(va, FloatList) or isinstance(ve, FloatList):
                assert len(va) == len(ve) and all(_close(x, y, rel, abs_tol) for x, y in zip(va, ve)), f"row {i}"
            elif isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, f"row {i}: {ra} vs {re_}"
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), f"row {i}: {ra} vs {re_}"
            else:
                assert va == ve, f"row {i}: {ra} vs {re_}"
