"""Comparing a Spark result with the same result computed by DuckDB from SQL."""

import datetime as dt

import numpy as np
import pandas as pd


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if s.dtype == object:
            sample = s.dropna()
            if len(sample) and isinstance(sample.iloc[0], (dt.date, dt.datetime)):
                out[c] = pd.to_datetime(s)
            elif len(sample) and isinstance(sample.iloc[0], (bool, np.bool_)):
                out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else bool(v))
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) is not None else s.astype(
                "datetime64[us]")
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.astype("float64") if pd.api.types.is_integer_dtype(s) else s
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
    return out


def _sort(df: pd.DataFrame, key) -> pd.DataFrame:
    cols = list(key) if key else list(df.columns)
    tmp = df.copy()
    sort_cols = []
    for c in cols:
        k = f"__s_{c}"
        if pd.api.types.is_float_dtype(tmp[c]):
            tmp[k] = tmp[c].round(6)
        else:
            tmp[k] = tmp[c]
        sort_cols.append(k)
    tmp = tmp.sort_values(sort_cols, na_position="last", kind="mergesort").drop(columns=sort_cols)
    return tmp.reset_index(drop=True)


def assert_matches(spark_df, con, sql: str, key=None, rtol=1e-7, atol=1e-6):
    got = _normalize(spark_df.toPandas())
    want = _normalize(con.execute(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: got {len(got)}, want {len(want)}"
    got, want = _sort(got, key), _sort(want, key)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").astype("float64")
            b = pd.to_numeric(b, errors="coerce").astype("float64")
            both_null = a.isna() & b.isna()
            close = np.isclose(a.fillna(0), b.fillna(0), rtol=rtol, atol=atol) & (a.isna() == b.isna())
            bad = ~(both_null | close)
            assert not bad.any(), f"column {c}: {pd.DataFrame({'got': a[bad], 'want': b[bad]}).head(10)}"
        else:
            eq = (a == b) | (a.isna() & b.isna())
            assert eq.all(), f"column {c}: {pd.DataFrame({'got': a[~eq], 'want': b[~eq]}).head(10)}"
