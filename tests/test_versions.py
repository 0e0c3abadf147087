"""Stored tables are replaced as a whole, and a stopped run leaves the version before."""

from __future__ import annotations

import pytest

from releaselab.sources import versions


def test_a_second_run_replaces_the_first(spark, tmp_path):
    table = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError):
        versions.read_table(spark, table)
    versions.replace_table(spark.range(5), table)
    before = versions.read_table(spark, table)
    versions.replace_table(before.where("id > 2").selectExpr("id", "id % 2 as part"), table, ["part"])
    assert sorted(r[0] for r in versions.read_table(spark, table).collect()) == [3, 4]
    assert before.count() == 5  # jobs that read the earlier version go on


def test_a_stopped_run_leaves_the_version_before(spark, tmp_path):
    table = str(tmp_path / "t")
    versions.replace_table(spark.range(3), table)

    def stopped(path):
        spark.range(9).write.parquet(path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        versions.replace_version(spark, table, stopped)
    assert versions.read_table(spark, table).count() == 3
    versions.replace_table(spark.range(4), table)
    assert versions.read_table(spark, table).count() == 4


def test_a_version_written_early_waits_for_the_one_before(spark, tmp_path):
    table, seen = str(tmp_path / "t"), []
    versions.replace_table(spark.range(3), table, number=2020)
    versions.replace_table(spark.range(4), table, number=2021, after=lambda: seen.append(versions.read_table(spark, table).count()))
    assert seen == [3] and versions.read_table(spark, table).count() == 4
