"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["candle_feed", "candle_payloads", "corporate_actions", "index_members", "instrument_master"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _is_null(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _cell_equal(a, b, tol: float) -> bool:
    a_null, b_null = _is_null(a), _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _sort_key(row) -> tuple:
    return tuple("\0" if _is_null(v) else str(v) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9, sort_cols: list[str] | None = None) -> None:
    """Same columns (by name, in order) and the same multiset of rows."""
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    cols = sort_cols or list(got.columns)
    g_rows = sorted((tuple(r) for r in got.astype(object).itertuples(index=False)), key=lambda r: _sort_key([r[got.columns.get_loc(c)] for c in cols]))
    e_rows = sorted((tuple(r) for r in exp.astype(object).itertuples(index=False)), key=lambda r: _sort_key([r[exp.columns.get_loc(c)] for c in cols]))
    bad = []
    for g, e in zip(g_rows, e_rows):
        if not all(_cell_equal(a, b, tol) for a, b in zip(g, e)):
            bad.append((g, e))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
