"""Exact means keep every digit or stop the job."""

from __future__ import annotations

import pytest

from releaselab.functions.exact import exact_mean, exact_mean_round


def test_values_with_more_decimals_than_the_scale_are_refused(spark):
    df = spark.createDataFrame([(0.123456789,), (None,), (2.0,)], "v double")
    with pytest.raises(Exception, match="more than 6 decimals"):
        df.agg(exact_mean("v")).collect()
    assert df.agg(exact_mean_round("v", 9, scale=10)).first()[0] == 1.061728395
    assert df.where("v = 2 OR v IS NULL").agg(exact_mean("v")).first()[0] == 2.0
