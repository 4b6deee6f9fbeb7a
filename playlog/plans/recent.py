"""Recent-plays jobs: a listener's paged history, every listener's first page, the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import recent
from playlog.operators.ranking import top_n
from playlog.operators.zones import latest_listener_zone
from playlog.plans.common import FEED_NOW, table


def busiest_listener(activity: DataFrame) -> DataFrame:
    """The listener with the most activity rows (ties by smallest name), as one row."""
    per = activity.groupBy("listener").agg(F.count(F.lit(1)).alias("rows"))
    return top_n(per, [F.col("rows").desc(), F.col("listener").asc_nulls_first()], 1).select("listener")


def run_recent_tracks(spark: SparkSession, tables: str, listener: str | None = None, page: int = 2,
                      count: int = 20) -> DataFrame:
    """One page of a listener's plays, newest first; by default the busiest listener."""
    activity = table(spark, tables, "activity")
    if listener is None:
        chosen = F.broadcast(busiest_listener(activity))
        plays = activity.join(chosen, "listener", "left_semi")
    else:
        plays = activity.where(F.col("listener") == F.lit(listener))
    return recent.recent_tracks(plays, table(spark, tables, "image"), page, count)


def run_recent_tracks_per_listener(spark: SparkSession, tables: str, page: int = 0, count: int = 20) -> DataFrame:
    activity = table(spark, tables, "activity")
    return recent.recent_tracks(activity, table(spark, tables, "image"), page, count, by=["listener"])


def run_recent_activity_feed(spark: SparkSession, tables: str, now=FEED_NOW, count: int = 20) -> DataFrame:
    zones = latest_listener_zone(table(spark, tables, "listener_zone"))
    return recent.activity_feed(table(spark, tables, "activity"), table(spark, tables, "image"), zones, now, count)


# Page 2 (rows 41-60) of the busiest listener's plays, newest first.
RECENT_TRACKS_SQL = """
WITH l AS (SELECT listener FROM activity GROUP BY listener ORDER BY count(*) DESC, listener LIMIT 1),
p AS (SELECT DISTINCT * FROM activity WHERE listener = (SELECT listener FROM l)),
r AS (SELECT *, row_number() OVER (ORDER BY dt DESC, id DESC) AS rn FROM p)
SELECT rn - 40 AS position, r.id, title, artist, album, dt,
       CASE WHEN i.url IS NULL THEN []::VARCHAR[] ELSE [i.url] END AS urls
FROM r LEFT JOIN image i ON r.image_id = i.id WHERE rn > 40 AND rn <= 60
"""

# Every listener's 20 newest plays.
RECENT_TRACKS_PER_LISTENER_SQL = """
WITH p AS (SELECT DISTINCT * FROM activity),
r AS (SELECT *, row_number() OVER (PARTITION BY listener ORDER BY dt DESC, id DESC) AS rn FROM p)
SELECT listener, rn AS position, r.id, title, artist, album, dt,
       CASE WHEN i.url IS NULL THEN []::VARCHAR[] ELSE [i.url] END AS urls
FROM r LEFT JOIN image i ON r.image_id = i.id WHERE rn <= 20
"""
