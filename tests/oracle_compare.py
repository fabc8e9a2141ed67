"""Helpers comparing a Spark job's rows with rows of an independent DuckDB statement."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ["ticks", "vendor_bars", "vendor_csv_files", "daily_quotes", "currency_panel", "instruments",
                  "forecast_requests", "macro_events"]


def duck_connection(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        sample = out[c].dropna()
        if len(sample) and isinstance(sample.iloc[0], (list, tuple, np.ndarray)):
            out[c] = out[c].map(lambda v: None if v is None else [float(x) for x in v])
            continue
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        elif out[c].dtype == object and len(out[c].dropna()) and hasattr(out[c].dropna().iloc[0], "year") \
                and not isinstance(out[c].dropna().iloc[0], str):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out


def _same(p, q, rtol: float, atol: float) -> bool:
    if p is None or q is None:
        return p is None and q is None
    if isinstance(p, list) and isinstance(q, list):
        return len(p) == len(q) and bool(np.allclose(np.array(p, float), np.array(q, float), rtol=rtol, atol=atol, equal_nan=True))
    return p == q


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rtol: float = 1e-9,
                     atol: float = 1e-9) -> None:
    """Same columns, same keys, and equal values (numbers within tolerance, NULLs aligned)."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = _normalise(actual).sort_values(keys, kind="stable").reset_index(drop=True)
    b = _normalise(expected)[list(actual.columns)].sort_values(keys, kind="stable").reset_index(drop=True)
    for c in actual.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.to_numpy(dtype=float), y.to_numpy(dtype=float)
            same_null = np.isnan(xv) == np.isnan(yv)
            assert same_null.all(), f"{c}: NULLs differ at {np.where(~same_null)[0][:5]}"
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            assert ok.all(), f"{c}: {int((~ok).sum())} values differ, first at {np.where(~ok)[0][:3]}: {xv[~ok][:3]} vs {yv[~ok][:3]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if not _same(p, q, rtol, atol)]
            assert not bad, f"{c}: {len(bad)} values differ, first {xs[bad[0]]!r} vs {ys[bad[0]]!r}"
