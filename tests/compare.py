"""Order-insensitive comparison of two result tables with a float tolerance."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _cell(x):
    if x is None or x is pd.NaT:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if isinstance(x, (np.floating, float)):
        return float(x)
    if isinstance(x, (np.integer, int)) and not isinstance(x, (bool, np.bool_)):
        return int(x)
    if isinstance(x, (bool, np.bool_)):
        return bool(x)
    if isinstance(x, (datetime.date, datetime.datetime, np.datetime64)):
        return pd.Timestamp(x).isoformat()
    return str(x)


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}" if not v.is_integer() else str(int(v))))
        elif isinstance(v, int) and not isinstance(v, bool):
            out.append((1, str(v)))
        else:
            out.append((2, str(v)))
    return out


def rows_of(df: pd.DataFrame) -> list[list]:
    return [[_cell(v) for v in r] for r in df.itertuples(index=False, name=None)]


def same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9) -> tuple[bool, str]:
    """True when both frames hold the same multiset of rows (floats compared with tolerance)."""
    if got.shape != expected.shape:
        return False, f"shape {got.shape} != {expected.shape}"
    a = sorted(rows_of(got), key=_key)
    b = sorted(rows_of(expected), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, v) in enumerate(zip(x, y)):
            if u is None or v is None:
                if u is not v and not (u is None and v is None):
                    return False, f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
                continue
            if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
                if not math.isclose(float(u), float(v), rel_tol=rtol, abs_tol=atol):
                    return False, f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
            elif u != v:
                return False, f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
    return True, ""
