"""Dates as they are written in batch rows."""

from __future__ import annotations

from datetime import date

from releaselab.functions.labels import parse_iso_date


def test_only_real_dates_written_in_full_count(spark, capsys):
    texts = {"2024-02-29": date(2024, 2, 29), " \t2021-01-05\r\n": date(2021, 1, 5), "2023-02-29": None, "2023-13-01": None,
             "0000-01-01": None, "0001-01-01": date(1, 1, 1), "2023/04/05": None, "2023-4-5": None, "12023-04-05": None,
             "2023-04-05 10:00:00": None, "2023-04-05T": None, " 2023-04-05": None, "TBD": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_iso_date("t").alias("d"))
    assert {r.t: r.d for r in rows.collect()} == texts
    # A date pattern and a replacement on every row took most of a load's time for batches.
    capsys.readouterr()
    rows.explain()
    plan = capsys.readouterr().out
    assert "regexp_replace" not in plan and "gettimestamp" not in plan
