"""The tracks page of one period: top tracks, top new artists and the listening clock.

The three parts are lazy DataFrames over the same store. The period's distinct
plays feed the chart; new artists read all history (first plays look back); the
clock reads the period plus its six-period baseline in one scan. They are
returned as one DataFrame with a ``section`` column, so a caller can write all
three in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.time import Period, period
from playlog.operators import charts, clock
from playlog.operators.plays import distinct_plays, in_range
from playlog.plans.common import AS_OF, table

SECTION_COLUMNS = ["section", "rank", "artist", "title", "hour", "plays", "avg_plays", "urls"]


def _shape(df: DataFrame, section: str) -> DataFrame:
    cols = []
    for c in SECTION_COLUMNS[1:]:
        if c in df.columns:
            cols.append(F.col(c))
        elif c == "urls":
            cols.append(F.lit(None).cast("array<string>").alias(c))
        elif c in ("artist", "title"):
            cols.append(F.lit(None).cast("string").alias(c))
        else:
            cols.append(F.lit(None).cast("long").alias(c))
    return df.select(F.lit(section).alias("section"), *cols)


def tracks_dashboard(activity: DataFrame, image: DataFrame, p: Period, n: int = 20,
                     more_than: int = 3) -> DataFrame:
    """Sections 'top_tracks', 'top_new_artists' and 'clock' of one period."""
    period_plays = distinct_plays(in_range(activity, p.start, p.end).select("id", "artist", "title", "image_id"))
    tracks = charts.top_tracks(period_plays, image, n)
    history = distinct_plays(activity.select("id", "artist", "dt", "image_id"))
    new = charts.top_new_artists(history, image, p.start, p.end, more_than)
    clock_plays = distinct_plays(in_range(activity, p.baseline_start, p.end).select("id", "dt"))
    hours = clock.listening_clock(clock_plays, p)
    return _shape(tracks, "top_tracks").unionByName(_shape(new, "top_new_artists")).unionByName(
        _shape(hours, "clock"))


def run_tracks_dashboard(spark: SparkSession, tables: str, mode: str = "month", offset: int = 1,
                         tz: str = "UTC", as_of=AS_OF) -> DataFrame:
    p = period(mode, offset, tz, as_of=as_of)
    return tracks_dashboard(table(spark, tables, "activity"), table(spark, tables, "image"), p)
