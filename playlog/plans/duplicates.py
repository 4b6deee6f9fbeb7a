"""Repeat-detection jobs: marks, summaries, and persisting flags in a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import duplicates
from playlog.plans.common import table
from playlog.session import scratch_path
from playlog.sources.store import initialise_store, load_store, remove_path, table_path, write_activity

FLAG_SINCE = 1546300800  # 2019-01-01 00:00 UTC


def run_find_duplicates(spark: SparkSession, tables: str, since: int = 0, threshold: int = 5) -> DataFrame:
    return duplicates.duplicate_marks(table(spark, tables, "activity"), since, threshold)


def run_duplicate_summary(spark: SparkSession, tables: str, since: int = 0, threshold: int = 5) -> DataFrame:
    return duplicates.duplicate_summary(table(spark, tables, "activity"), since, threshold)


def run_duplicate_rate_per_listener(spark: SparkSession, tables: str, since: int = 0,
                                    threshold: int = 5) -> DataFrame:
    return duplicates.duplicate_rate_per_listener(table(spark, tables, "activity"), since, threshold)


def _set_flags(spark: SparkSession, root: str, activity: DataFrame, found: DataFrame) -> None:
    """Flag the plays of ``activity`` (whole months of the store at ``root``) whose id is in ``found``.

    A play's new flag is its stored flag OR found; flags are never cleared and no play is removed. Only month partitions
    holding a play whose flag changes are rewritten: their rows are staged below the checkpoint folder, then written
    back with dynamic partition overwrite, so a failure before the overwrite leaves the store untouched.
    """
    staging = scratch_path(spark, "flags")
    found.select("id", F.lit(True).alias("found")).write.parquet(f"{staging}/found")
    marked = activity.join(spark.read.parquet(f"{staging}/found"), "id", "left")
    changed = marked.where(F.col("found") & ~F.coalesce(F.col("duplicate"), F.lit(False)))
    months = sorted(r[0] for r in changed.select("ym").distinct().collect())
    if months:
        rewritten = (marked.where(F.col("ym").isin(months))
                     .withColumn("duplicate", F.coalesce(F.col("duplicate"), F.lit(False))
                                 | F.coalesce(F.col("found"), F.lit(False)))
                     .select(*activity.columns))
        rewritten.write.parquet(f"{staging}/months")
        staged = spark.read.parquet(f"{staging}/months").select(*activity.columns)
        (staged.repartitionByRange("ym", "uts").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("ym").parquet(table_path(root, "activity")))
    remove_path(spark, staging)


def flag_duplicates(spark: SparkSession, root: str, since: int, threshold: int = 5,
                    bucket: int = duplicates.DEFAULT_BUCKET) -> int:
    """Persist repeat flags for plays since ``since`` in the store at ``root``.

    Returns the number of plays since ``since`` (distinct ids) whose flag is now true. Months before ``since`` are not read.
    """
    month = F.date_format(F.timestamp_seconds(F.lit(since)), "yyyyMM").cast("int")

    def current() -> DataFrame:
        return load_store(spark, root).activity.where(F.col("ym") >= month)

    activity = current()
    _set_flags(spark, root, activity, duplicates.duplicate_marks(activity, since, threshold, bucket))
    return (current().where((F.col("uts") >= F.lit(since)) & F.coalesce(F.col("duplicate"), F.lit(False)))
            .select("id").distinct().count())


def plays_near(activity: DataFrame, times: DataFrame, threshold: int, bucket: int = duplicates.DEFAULT_BUCKET) -> DataFrame:
    """The plays of the listeners and time buckets within ``threshold`` seconds of ``times`` (``listener``, ``uts``).

    A play decides only about itself and the play after it, so repeats that new plays bring lie among these rows. At the
    scan, months without such a bucket are skipped, and in the others the time before the first and after the last one.
    """
    bucket = max(int(bucket), int(threshold) + 1)
    spread = F.array_distinct(F.array(*[F.floor((F.col("uts") + step) / bucket) for step in (-threshold, threshold)]))
    near = times.select("listener", F.explode(spread).alias("_bucket")).distinct()
    edges = near.select(F.explode(F.array(F.col("_bucket") * bucket, F.col("_bucket") * bucket + bucket - 1)).alias("edge"))
    month = F.date_format(F.timestamp_seconds("edge"), "yyyyMM").cast("int")
    # a row per calendar month; a bucket over the end of a month counts in both
    spans = edges.groupBy(month.alias("ym")).agg(F.min("edge").alias("lo"), F.max("edge").alias("hi")).collect()
    within = F.lit(False)
    for ym, lo, hi in spans:
        within = within | (F.col("ym") == ym) & F.col("uts").between(lo // bucket * bucket, hi // bucket * bucket + bucket - 1)
    placed = activity.where(within).withColumn("_bucket", F.floor(F.col("uts") / bucket))
    return placed.join(near, ["listener", "_bucket"], "left_semi").drop("_bucket")


def repeats_near(context: DataFrame, times: DataFrame, threshold: int) -> DataFrame:
    """``id`` and ``uts`` of the repeats in ``context`` at or right beside ``times`` (``listener``, ``uts``), worked out once."""
    return duplicates.duplicate_marks(plays_near(context, times, threshold), -2**62, threshold).select("id", "uts").checkpoint()


def flag_stored(spark: SparkSession, root: str, found: DataFrame) -> None:
    """Persist repeat flags in the store at ``root`` for the plays of ``found`` (``id``, ``uts``) that it holds."""
    months = [r[0] for r in found.select(F.date_format(F.timestamp_seconds("uts"), "yyyyMM").cast("int")).distinct().collect()]
    if months:
        _set_flags(spark, root, load_store(spark, root).activity.where(F.col("ym").isin(months)), found)


def flag_near(spark: SparkSession, root: str, times: DataFrame, threshold: int) -> None:
    """Persist repeat flags in the store at ``root`` among the plays at or right beside ``times`` (``listener``, ``uts``)."""
    flag_stored(spark, root, repeats_near(load_store(spark, root).activity, times, threshold))


def run_flag_duplicates_store(spark: SparkSession, tables: str, since: int = FLAG_SINCE,
                              threshold: int = 5) -> DataFrame:
    """Flag repeats in the months since ``since``, written as a new store; one row per distinct id with its flag."""
    root = scratch_path(spark, "store")
    activity = table(spark, tables, "activity")
    month = F.date_format(F.timestamp_seconds(F.lit(since)), "yyyyMM").cast("int")
    initialise_store(spark, root)
    write_activity(activity.where(F.col("ym") >= month), root)
    flag_duplicates(spark, root, since, threshold)
    both = load_store(spark, root).activity.unionByName(activity.where(F.col("ym") < month))
    return both.select("id", F.coalesce("duplicate", F.lit(False)).alias("duplicate")).dropDuplicates(["id"])


def _found_sql(since: int, threshold: int) -> str:
    return f"""
WITH p AS (SELECT DISTINCT * FROM activity WHERE uts >= {since}),
w AS (SELECT id, listener, uts, title, artist, album,
             lag(id) OVER o AS prev_id, lag(uts) OVER o AS prev_uts, lag(title) OVER o AS pt,
             lag(artist) OVER o AS pa, lag(album) OVER o AS pb, row_number() OVER o AS rn
      FROM p WINDOW o AS (PARTITION BY listener ORDER BY uts, id))
SELECT id, listener, uts, prev_id, uts - prev_uts AS gap FROM w
WHERE rn > 1 AND title IS NOT DISTINCT FROM pt AND artist IS NOT DISTINCT FROM pa
  AND album IS NOT DISTINCT FROM pb AND uts - prev_uts <= {threshold}
"""


# Plays repeating the listener's immediately preceding play within 5 seconds.
FIND_DUPLICATES_SQL = _found_sql(0, 5)

# Plays checked, repeats found and their share in percent.
DUPLICATE_SUMMARY_SQL = f"""
WITH f AS ({_found_sql(0, 5)}),
c AS (SELECT count(DISTINCT id) AS checked FROM activity WHERE uts >= 0)
SELECT checked, (SELECT count(*) FROM f) AS found,
       CASE WHEN checked > 0 THEN round(100.0 * (SELECT count(*) FROM f) / checked, 2) END AS percent
FROM c
"""

# The same per listener.
DUPLICATE_RATE_PER_LISTENER_SQL = f"""
WITH f AS ({_found_sql(0, 5)}),
c AS (SELECT listener, count(DISTINCT id) FILTER (WHERE uts >= 0) AS checked FROM activity GROUP BY listener),
n AS (SELECT listener, count(*) AS found FROM f GROUP BY listener)
SELECT c.listener, c.checked, coalesce(n.found, 0) AS found,
       CASE WHEN c.checked > 0 THEN round(100.0 * coalesce(n.found, 0) / c.checked, 2) END AS percent
FROM c LEFT JOIN n ON c.listener IS NOT DISTINCT FROM n.listener
"""

# Every distinct play with its flag after flagging repeats since 2019-01-01.
FLAG_DUPLICATES_STORE_SQL = f"""
WITH f AS ({_found_sql(FLAG_SINCE, 5)})
SELECT DISTINCT a.id, coalesce(a.duplicate, false) OR a.id IN (SELECT id FROM f) AS duplicate
FROM activity a
"""
