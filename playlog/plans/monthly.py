"""A stored summary of plays per listener, month and artist, kept up to date with each load.

The summary is a Parquet table partitioned by month. After a load, the months of the landed plays are counted anew from
the store, and those whose counts differ from the stored ones are written. A month's counts thus never build on
earlier counts: a refresh that failed half-way is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators.plays import distinct_plays
from playlog.plans.common import table
from playlog.session import scratch_path
from playlog.sources.store import path_exists, remove_path

COUNTS_DDL = "listener string, artist string, plays long, flagged long, ym int"
COUNTS_COLUMNS = ["listener", "ym", "artist", "plays", "flagged"]


def monthly_counts(activity: DataFrame) -> DataFrame:
    """Plays, and those flagged as repeats, per listener, UTC month and exact artist name (NULL is a name of its own)."""
    plays = distinct_plays(activity.select("id", "listener", "ym", "artist", F.coalesce("duplicate", F.lit(False)).alias("duplicate")))
    return plays.groupBy("listener", "ym", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if("duplicate").alias("flagged"))


def read_monthly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The summary stored at ``path``."""
    return spark.read.schema(COUNTS_DDL).parquet(path).select(*COUNTS_COLUMNS)


def refresh_monthly_counts(spark: SparkSession, activity: DataFrame, path: str, months: Iterable[int] | None = None) -> list[int]:
    """Bring the summary at ``path`` up to date with the plays of ``activity`` and return the months written.

    Only ``months`` (``yyyyMM``) are counted; all are without it, or where no summary is stored yet. Other months, and months whose
    counts are right already, keep their files. Plays may be added and flagged between refreshes; a month that loses
    all its plays keeps its old counts.
    """
    begun = path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
    months = months if begun else None
    stored = read_monthly_counts(spark, path) if begun else spark.createDataFrame([], COUNTS_DDL)
    if months is not None:
        chosen = F.col("ym").isin(sorted(set(months)))
        activity, stored = activity.where(chosen), stored.where(chosen)
    staging = scratch_path(spark, "counts")
    monthly_counts(activity).write.parquet(f"{staging}/fresh")
    fresh = spark.read.parquet(f"{staging}/fresh").select(*COUNTS_COLUMNS)
    both = fresh.withColumn("side", F.lit(1)).unionByName(stored.withColumn("side", F.lit(-1)))
    differ = both.groupBy(*COUNTS_COLUMNS).agg(F.sum("side").alias("side")).where("side <> 0")
    changed = sorted(r[0] for r in differ.select("ym").distinct().collect())  # calendar months
    if changed:
        (fresh.where(F.col("ym").isin(changed)).repartitionByRange("ym", "listener", "artist").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("ym").parquet(path))
    if not begun:
        # an append marks the folder, which an overwrite of partitions does not: from here on all months are there
        spark.createDataFrame([], COUNTS_DDL).write.mode("append").partitionBy("ym").parquet(path)
    remove_path(spark, staging)
    return changed


def run_refresh_monthly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise the store, load the landed pages beside it, and return the summary that the load brought up to date."""
    from playlog.plans.ingest import load_pages

    path = scratch_path(spark, "monthly-counts")
    refresh_monthly_counts(spark, table(spark, tables, "activity"), path)
    load_pages(spark, table(spark, tables, "feed_pages"), scratch_path(spark, "store"), base=tables, monthly_counts=path)
    return read_monthly_counts(spark, path)
