"""Helpers to compare small result frames exactly, independent of row order."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, dt.datetime):
        return _norm_value(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return np.datetime64(v, "D").astype("datetime64[us]")
    if isinstance(v, np.generic):
        return v.item() if not isinstance(v, np.datetime64) else v.astype("datetime64[us]")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, columns, float_columns=()):
    """Same multiset of rows; floats in ``float_columns`` compared to 1e-9 relative."""
    exact = [c for c in columns if c not in float_columns]
    order = exact + list(float_columns)
    lrows = sorted(rows_of(left, order), key=_sort_key)
    rrows = sorted(rows_of(right, order), key=_sort_key)
    assert len(lrows) == len(rrows), f"row counts differ: {len(lrows)} vs {len(rrows)}"
    n_exact = len(exact)
    for a, b in zip(lrows, rrows):
        assert a[:n_exact] == b[:n_exact], f"{a} != {b}"
        for x, y in zip(a[n_exact:], b[n_exact:]):
            assert _close(x, y), f"{a} != {b}"


def spark_rows(df) -> pd.DataFrame:
    """A small Spark result as pandas, timestamps as UTC-naive values."""
    return df.toPandas()
