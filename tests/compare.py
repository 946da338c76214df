"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pandas as pd


def _norm(v, json_col: bool = False, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if v is pd.NaT:
        return None
    if json_col and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if math.isinf(f):
            return str(f)
        return float(f"{f:.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, False, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, False, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, False, digits)) for k, x in v.asDict().items())
    return v


def rows_of(records, columns, json_cols=()):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], c in json_cols) for c in columns))
    return out


def spark_rows(df, json_cols=()):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols, json_cols)


def duck_rows(con, sql, json_cols=()):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    recs = [dict(zip(cols, r)) for r in res.fetchall()]
    return cols, rows_of(recs, cols, json_cols)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(df, con, sql, json_cols=(), allow_empty=False):
    s_cols, s_rows = spark_rows(df, json_cols)
    d_cols, d_rows = duck_rows(con, sql, json_cols)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if not allow_empty:
        assert s_rows, "empty result"
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    if s_sorted != d_sorted:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = [r for r in s_sorted if r not in d_set][:5]
        only_d = [r for r in d_sorted if r not in s_set][:5]
        raise AssertionError(f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_s}; only duckdb: {only_d}")
