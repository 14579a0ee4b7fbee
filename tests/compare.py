"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, date)).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("float64") if s.isna().any() else s.astype("int64")
    return out


def _sort(pdf: pd.DataFrame, keys) -> pd.DataFrame:
    tmp = pdf.copy()
    order = []
    for c in list(keys) + [c for c in pdf.columns if c not in keys]:
        k = f"__k_{c}"
        s = tmp[c]
        if pd.api.types.is_float_dtype(s):
            tmp[k] = s.round(6)
        else:
            tmp[k] = s.astype(str).where(s.notna(), "￿")
        order.append(k)
    return pdf.loc[tmp.sort_values(order, kind="mergesort").index].reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame, keys=(), rtol=1e-9, ordered=False, max_bad=0):
    """Same columns, same rows as a multiset (or in order), floats within rtol."""
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = _sort(got, keys), _sort(exp, keys)
    bad = 0
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = a.astype("float64").to_numpy()
            b = b.astype("float64").to_numpy()
            eq = np.isclose(a, b, rtol=rtol, atol=1e-12) | (np.isnan(a) & np.isnan(b))
        else:
            eq = (a.astype(object).where(a.notna(), None).to_numpy() == b.astype(object).where(b.notna(), None).to_numpy())
        n = int((~eq).sum())
        if n:
            idx = np.where(~eq)[0][:5]
            print(f"column {c}: {n} differences, e.g.", list(zip(np.asarray(a)[idx], np.asarray(b)[idx])))
        bad += n
    assert bad <= max_bad, f"{bad} differing values"
