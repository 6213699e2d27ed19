"""Order-insensitive comparison of result tables with a floating-point tolerance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)) and not isinstance(v, str):
        # Map columns arrive from Arrow as lists of (key, value) pairs.
        items = list(v)
        if items and all(isinstance(x, tuple) and len(x) == 2 for x in items):
            return tuple(sorted((k, _norm_value(x)) for k, x in items))
        return tuple(_norm_value(x) for x in items)
    if isinstance(v, (float, np.floating)):
        if v is None or math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def _sort_key(v):
    if isinstance(v, float):
        return ("n", float(f"{v:.6g}") + 0.0)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    if v is None:
        return ("", "")
    return ("s", str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_sort_key(v) for v in r))


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not close(x, y, rel, abs_tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
