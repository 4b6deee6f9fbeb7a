"""Plain counting reports over distinct plays: totals, year lists, series and logs.

Each takes plays already cut to what it reports on (range, repeats excluded or
not) and returns sparse rows; ``by=("listener",)`` gives one report per listener.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.time import as_utc, ts_literal, week_label
from playlog.operators.ranking import global_row_number, null_safe_join, top_n


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("long").alias("plays")


def monthly_totals(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Plays per UTC month 'yyyy-MM'."""
    return plays.groupBy(*by, F.date_format("dt", "yyyy-MM").alias("month")).agg(_count())


def artists_report(plays: DataFrame, more_than: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Artist names with more than ``more_than`` plays; no limit."""
    return plays.groupBy(*by, "artist").agg(_count()).where(F.col("plays") > more_than)


def albums_report(plays: DataFrame, more_than: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """(artist, album) name pairs with more than ``more_than`` plays; album_id plays no part."""
    return plays.groupBy(*by, "artist", "album").agg(_count()).where(F.col("plays") > more_than)


def tracks_report(plays: DataFrame, n: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Top ``n`` (title, artist) by plays, then artist, then title; no covers."""
    per = plays.groupBy(*by, "title", "artist").agg(_count())
    order = [F.col("plays").desc(), F.col("artist").asc_nulls_first(), F.col("title").asc_nulls_first()]
    return top_n(per, order, n, by).select(*by, "rank", "title", "artist", "plays")


def artist_month_histogram(plays: DataFrame) -> DataFrame:
    """Sparse plays per UTC month 'MM' (pass one artist's plays of one year)."""
    return plays.groupBy(F.date_format("dt", "MM").alias("month")).agg(_count())


def artists_discovered_since(all_plays: DataFrame, since, more_than: int = 5,
                             by: Sequence[str] = ()) -> DataFrame:
    """Artist names first played at or after ``since`` with more than ``more_than`` plays.

    Reads all history: the first play must not be cut by the date.
    """
    per = all_plays.groupBy(*by, "artist").agg(F.min("dt").alias("first_dt"), _count())
    return per.where((F.col("first_dt") >= ts_literal(as_utc(since))) & (F.col("plays") > more_than))


def daily_artist_timeline(plays: DataFrame) -> DataFrame:
    """Per artist: plays and the mean uts of those plays (pass one day's plays)."""
    return plays.groupBy("artist").agg(_count(), F.avg("uts").cast("double").alias("mean_uts"))


def day_play_log(plays: DataFrame) -> DataFrame:
    """Every play in time order with its UTC hour 'HH'; ``seq`` numbers them from 1 by (dt, id).

    The numbering is distributed (range partitions plus per-partition offsets), so
    a busy day is never gathered into one task.
    """
    out = plays.select("id", F.date_format("dt", "HH").alias("hour"), "artist", "dt")
    out = global_row_number(out, ["dt", "id"], col="seq")
    return out.select("seq", "id", "hour", "artist", "dt")


def weekly_series(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sparse plays per Monday-based week label 'YYYY-WW'."""
    return plays.groupBy(*by, week_label(F.col("dt")).alias("week")).agg(_count())


def artist_weekly_sparklines(plays: DataFrame, n: int = 10) -> DataFrame:
    """Weekly series for each of the ``n`` most played artist names.

    Counting per (artist, week) first and ranking on the sums reads the plays once.
    """
    weekly = weekly_series(plays, by=["artist"])
    totals = weekly.groupBy("artist").agg(F.sum("plays").alias("total"))
    top = top_n(totals, [F.col("total").desc(), F.col("artist").asc_nulls_first()], n).select("artist")
    return null_safe_join(weekly, F.broadcast(top), ["artist"], "left_semi").select("artist", "week", "plays")


def listening_streaks(plays: DataFrame) -> DataFrame:
    """Each listener's longest run of consecutive UTC days with at least one play.

    Days are reduced to distinct (listener, day) pairs first, so the window runs over
    at most one row per calendar day per listener however many plays a day holds.
    Consecutive days share ``day - row_number``; ties go to the earliest run.
    """

    days = plays.select("listener", F.to_date("dt").alias("day")).distinct()
    w = Window.partitionBy("listener").orderBy("day")
    runs = (days.withColumn("run", F.date_sub(F.col("day"), F.row_number().over(w)))
            .groupBy("listener", "run")
            .agg(F.count(F.lit(1)).cast("long").alias("days"), F.min("day").alias("first_day"),
                 F.max("day").alias("last_day")))
    best = top_n(runs, [F.col("days").desc(), F.col("first_day").asc()], 1, by=["listener"])
    return best.select("listener", "days", "first_day", "last_day")


def artist_retention(plays: DataFrame) -> DataFrame:
    """Per month of discovery and months since: the artists discovered then, and those still played.

    A discovery is a listener's first play of an artist name. Every month up to the latest one in ``plays`` has a row. Plays
    are cut to one row per listener, artist and month first, and all later steps see a few rows per pair of months.
    """
    month = F.year("dt") * 12 + F.month("dt") - 1
    played = plays.select("listener", "artist", month.alias("month")).distinct()
    first = F.when(F.col("artist").isNotNull(), F.min("month").over(Window.partitionBy("listener", "artist")))
    counts = played.withColumn("first", first).groupBy("first", "month").agg(F.count(F.lit(1)).alias("kept"))
    every = Window.partitionBy(F.lit(0))
    cohorts = (counts.withColumn("latest", F.max("month").over(every)).where("first = month")
               .select("first", F.col("kept").alias("discovered"), F.explode(F.sequence("first", "latest")).alias("month")))
    return cohorts.join(counts, ["first", "month"], "left").select(
        (F.floor(F.col("first") / 12) * 100 + F.col("first") % 12 + 1).cast("int").alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_after"), "discovered", F.coalesce("kept", F.lit(0)).alias("kept"))
