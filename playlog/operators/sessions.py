"""Listening sessions: plays that follow each other without a long pause.

Plays are ordered per listener and time bucket, never per listener, so a heavy listener is spread over
tasks. A play near the end of a bucket is copied into the next one, which tells every play whether it
starts a session. A session that runs on into later buckets takes its start from the last bucket
before them in which one began: a lookup among one row per listener and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE = 1800
BUCKET = 86_400


def _placed(plays: DataFrame, pause: int, bucket: int) -> DataFrame:
    """Each play once, with its bucket ``home`` and the start of its session if that lies in the bucket."""
    home = F.floor(F.col("uts") / bucket)
    spread = plays.withColumn("home", home).withColumn(
        "b", F.explode(F.array_distinct(F.array(home, F.floor((F.col("uts") + pause) / bucket)))))
    order = Window.partitionBy("listener", "b").orderBy("uts", "id")
    before = F.lag(F.struct("id", "uts")).over(order)
    marked = spread.withColumn("before", before).withColumn(
        "begins", F.when((F.col("b") == F.col("home")) & (F.col("before").isNull() | (F.col("uts") - F.col("before.uts") > pause)), F.col("uts")))
    begun = marked.withColumn("begun", F.max("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    # a stored copy of a play directly follows its twin
    return begun.where((F.col("b") == F.col("home")) & (F.col("before").isNull() | (F.col("before.id") != F.col("id"))))


def listening_sessions(plays: DataFrame, pause: int = PAUSE, bucket: int = BUCKET) -> DataFrame:
    """One row per session: its first and last play, its plays and its distinct artist names.

    A play more than ``pause`` seconds after the listener's play before it starts a session. ``bucket`` steers how the
    work is spread, not the result. Stored copies (same id) are one play.
    """
    if pause < 0:
        raise ValueError("pause must not be negative")
    bucket = max(int(bucket), int(pause) + 1)
    parts = _placed(plays.select("id", "listener", "uts", "artist"), pause, bucket).groupBy("listener", "home", "begun", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.max("uts").alias("last"))
    earlier = Window.partitionBy("listener").orderBy("home").rowsBetween(Window.unboundedPreceding, -1)
    carried = (_placed(plays.select("id", "listener", "uts"), pause, bucket).groupBy("listener", "home").agg(F.max("begun").alias("latest"))
               .select("listener", "home", F.max("latest").over(earlier).alias("carried")))
    found = parts.join(carried, ["listener", "home"]).withColumn("start", F.coalesce("begun", "carried"))
    by_artist = found.groupBy("listener", "start", "artist").agg(F.sum("plays").alias("plays"), F.max("last").alias("last"))
    return by_artist.groupBy("listener", "start").agg(
        F.max("last").alias("last"), F.sum("plays").alias("plays"), F.count("artist").alias("artists")).select(
        "listener", F.timestamp_seconds("start").alias("start_dt"), F.timestamp_seconds("last").alias("end_dt"), "plays", "artists")
