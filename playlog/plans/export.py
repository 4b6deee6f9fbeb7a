"""Exporting every period report as JSON documents, one per listener and report kind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.time import period
from playlog.operators import charts, clock, recent
from playlog.operators.plays import distinct_plays, in_range
from playlog.plans.common import AS_OF, table
from playlog.session import scratch_path
from playlog.sources import export
from playlog.sources.store import read_table


def export_period_reports(activity: DataFrame, image: DataFrame, path: str, mode: str = "month",
                          offset: int = 1, tz: str = "UTC", as_of=AS_OF, n: int = 20, page: int = 0,
                          count: int = 20) -> None:
    """Write artists, new artists, tracks, clock and recent-activity documents per listener to ``path``.

    A listener without plays in the period gets documents with empty lists.
    """
    p = period(mode, offset, tz, as_of=as_of)
    by = ["listener"]
    plays = distinct_plays(in_range(activity, p.start, p.end).select("id", "listener", "artist", "title",
                                                                      "image_id"))
    artists = charts.top_artists(plays, image, n, by=by)
    tracks = charts.top_tracks(plays, image, n, by=by)
    history = distinct_plays(activity.select("id", "listener", "artist", "dt", "image_id"))
    new_artists = charts.top_new_artists(history, image, p.start, p.end, by=by).where(F.col("rank") <= n)
    clock_plays = distinct_plays(in_range(activity, p.baseline_start, p.end).select("id", "listener", "dt"))
    listeners = activity.select("listener").distinct()
    hours = clock.listening_clock(clock_plays, p, by=by, groups=listeners)
    page_rows = recent.recent_tracks(activity, image, page, count, by=by)
    docs = [
        export.period_documents(artists, "artists", [F.col("rank"), F.col("artist"), F.col("plays").alias("count"),
                                                     F.col("urls")], "rank", mode, p.start, p.end, listeners),
        export.period_documents(new_artists, "newArtists", [F.col("rank"), F.col("artist"), F.col("plays").alias("count"),
                                                            F.col("urls")], "rank", mode, p.start, p.end, listeners),
        export.period_documents(tracks, "tracks", [F.col("rank"), F.col("artist"), F.col("title"),
                                                   F.col("plays").alias("count"), F.col("urls")],
                                "rank", mode, p.start, p.end, listeners),
        export.period_documents(hours, "clock", [F.col("hour"), F.col("plays").alias("count"),
                                                 F.col("avg_plays").alias("avgCount")], "hour",
                                mode, p.start, p.end, listeners),
        export.recent_documents(page_rows, page, count, listeners),
    ]
    export.write_documents(reduce(DataFrame.unionByName, docs), path)


def run_export_period_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Export the default period's reports and read the documents back."""
    path = scratch_path(spark, "export")
    export_period_reports(table(spark, tables, "activity"), read_table(spark, tables, "image"), path)
    return export.read_documents(spark, path)
