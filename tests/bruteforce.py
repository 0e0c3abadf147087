"""Sequential, single-machine versions of the load rules, used only to check the Spark jobs."""

from __future__ import annotations

import math
import re
from datetime import date

import pandas as pd

NULLS = {
    "polymers": ["polymer_id", "polymer_name", "polymer_type"],
    "formulations": ["formulation_id", "formulation_code", "polymer_id", "polymer_conc_pct",
                     "mixing_speed_rpm", "temperature_c", "drug_loading_pct", "solvent"],
    "batches": ["batch_id", "batch_code", "formulation_id", "batch_date", "is_valid"],
    "release_profiles": ["measurement_id", "batch_id", "time_point_hours",
                         "cumulative_release_pct", "ph_value"],
}
KEYS = {
    "polymers": [("polymer_id",), ("polymer_name",)],
    "formulations": [("formulation_id",), ("formulation_code",)],
    "batches": [("batch_id",), ("batch_code",)],
    "release_profiles": [("measurement_id",), ("batch_id", "time_point_hours")],
}
IDS = {"polymers": "polymer_id", "formulations": "formulation_id", "batches": "batch_id",
       "release_profiles": "measurement_id"}
PARENT = {"formulations": ("polymer_id", "polymers"), "batches": ("formulation_id", "formulations"),
          "release_profiles": ("batch_id", "batches")}


def isnull(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def real_date(text: str) -> bool:
    t = text.strip()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return False
    try:
        date(int(t[:4]), int(t[5:7]), int(t[8:10]))
        return True
    except ValueError:
        return False


def outside(v, lo, hi) -> bool:
    return not isnull(v) and not (lo <= v <= hi)


def first_rule(table: str, row: dict) -> str | None:
    for c in NULLS[table]:
        if isnull(row[c]):
            return f"null:{c}"
    if table == "formulations":
        for c, lo, hi in (("polymer_conc_pct", 1, 50), ("mixing_speed_rpm", 100, 1200),
                          ("drug_loading_pct", 1, 40)):
            if outside(row[c], lo, hi):
                return f"range:{c}"
    if table == "batches":
        if not real_date(row["batch_date"]):
            return "date:batch_date"
        if row["is_valid"] not in (0, 1):
            return "range:is_valid"
        if outside(row["yield_pct"], 0, 100):
            return "range:yield_pct"
    if table == "release_profiles":
        if row["time_point_hours"] < 0:
            return "range:time_point_hours"
        if outside(row["cumulative_release_pct"], 0, 100):
            return "range:cumulative_release_pct"
    return None


def sequential_load(table: str, raw: pd.DataFrame, accepted_parent_ids: set | None) -> pd.DataFrame:
    """Report of a load computed row by row in (created_at, id) order."""
    cols = list(raw.columns)
    raw = raw.astype(object).where(raw.notna(), None)
    grouped = raw.groupby(cols, dropna=False, sort=False).size().reset_index(name="copies")
    grouped = grouped.astype(object).where(grouped.notna(), None)
    # (created_at, id) orders the rows; distinct rows tied on both are ordered
    # by the remaining columns in table order, nulls first.
    rest = [c for c in cols if c not in ("created_at", IDS[table])]

    def order(r):
        tail = tuple((0,) if isnull(r[c]) else (1, r[c]) for c in rest)
        return (r["created_at"], r[IDS[table]] if r[IDS[table]] is not None else -math.inf) + tail

    grouped["__k"] = grouped.apply(order, axis=1)
    grouped = grouped.sort_values("__k", kind="stable")
    seen = [set() for _ in KEYS[table]]
    out = []
    for row in grouped.to_dict("records"):
        reason = first_rule(table, row)
        status = "invalid" if reason else None
        if status is None:
            for i, key in enumerate(KEYS[table]):
                if tuple(row[c] for c in key) in seen[i]:
                    status, reason = "conflict", "key:" + ",".join(key)
                    break
        if status is None:
            for i, key in enumerate(KEYS[table]):
                seen[i].add(tuple(row[c] for c in key))
            if table in PARENT and row[PARENT[table][0]] not in accepted_parent_ids:
                status, reason = "orphan", f"parent:{PARENT[table][0]}"
            else:
                status = "accepted"
        row["status"], row["reason"] = status, reason
        out.append(row)
    return pd.DataFrame(out).drop(columns="__k")
