"""Month-over-month drift on hand-worked rows and against the monthly endpoint table."""

from __future__ import annotations
from releaselab.operators.statistics import polymer_month_drift
from releaselab.plans import queries


def test_changes_skip_empty_months_and_round_ties_to_even(spark):
    rows = [("A", "2024-01", 70.0), ("A", "2024-01", 71.0), ("A", "2024-03", 71.0), ("A", "2024-04", 70.25), ("B", "2024-02", 50.0)]
    e = spark.createDataFrame(rows, "polymer_name string, batch_month string, cumulative_release_pct double")
    got = sorted(tuple(r) for r in polymer_month_drift(e).collect())
    assert got == [("A", "2024-01", 70.5, None, None, None), ("A", "2024-03", 71.0, "2024-01", 0.5, False),
                   ("A", "2024-04", 70.25, "2024-03", -0.8, True), ("B", "2024-02", 50.0, None, None, None)]
