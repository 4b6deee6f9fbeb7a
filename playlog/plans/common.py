"""Shared pieces of the jobs: reading a table folder and the default report settings."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from playlog.session import prepare
from playlog.sources.store import read_table

# Default report settings: the month, date and zone the jobs report on unless told
# otherwise. Reports are parameterised; these only make a job runnable as is.
AS_OF = _dt.date(2019, 6, 15)
MAY_2019 = (_dt.datetime(2019, 5, 1), _dt.datetime(2019, 6, 1))
JUNE_2019 = (_dt.datetime(2019, 6, 1), _dt.datetime(2019, 7, 1))
MARCH_2019 = (_dt.datetime(2019, 3, 1), _dt.datetime(2019, 4, 1))
APRIL_2019 = (_dt.datetime(2019, 4, 1), _dt.datetime(2019, 5, 1))
NEW_YEAR_2020 = _dt.datetime(2020, 1, 1)
REPORT_DAY = _dt.date(2019, 5, 28)
FEED_NOW = _dt.datetime(2020, 6, 21)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` datasets, with the session prepared."""
    prepare(spark)
    return read_table(spark, tables, name)
