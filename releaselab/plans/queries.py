"""Named jobs over one folder of raw tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. They share one
:class:`~releaselab.plans.lab.Lab` per session and folder, so the four
validated loads run once and every report reads the written load results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from releaselab.operators import (
    audit, comparison, dashboard, neighbours, reports, series, statistics,
)
from releaselab.operators import master as master_ops
from releaselab.sources.csv_io import read_master_csv, write_csv
from releaselab.sources.raw import BASE_TABLES
from releaselab.sources.versions import replace_table, replace_version


# -- loads and integrity -------------------------------------------------------------------------


# -- cleaned and joined tables -----------------------------------------------------------------


# -- the four analytical reports ---------------------------------------------------------------


# -- endpoint statistics ------------------------------------------------------------------------


# -- rankings and dashboard ---------------------------------------------------------------------


# -- series ----------------------------------------------------------------------------------


# -- choosing recipes ------------------------------------------------------------------------------


# -- watching production ---------------------------------------------------------------------------
