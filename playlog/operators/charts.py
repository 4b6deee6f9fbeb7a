"""Charts: most played tracks and artists, new artists and artist histories.

Plan shape shared by the ranked charts: count plays per (group, image_id) once,
rank the groups on those counts, and only then look up cover URLs for the ``n``
winners. The image join and the collect_set therefore touch ``n`` groups instead
of every track, and the fact table is never joined to the image dimension.

All operators take *distinct* plays (see ``plays.distinct_plays``) already cut to
the period they report on, unless they say they read all history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.time import as_utc, ts_literal
from playlog.operators.plays import distinct_plays
from playlog.operators.ranking import null_safe_join, number_rows, top_n


def _ranked_with_covers(plays: DataFrame, image: DataFrame, keys: Sequence[str], n: int,
                        by: Sequence[str], with_art_only: bool = False) -> DataFrame:
    """Rank groups by plays and attach ascending distinct cover URLs of the kept groups.

    Each group's image ids travel with its count, so the plays are read and aggregated
    once and only the kept groups look up their covers.
    """
    group = [*by, *keys]
    per_image = plays.groupBy(*group, "image_id").agg(F.count(F.lit(1)).alias("n"))
    if with_art_only:
        img_ids = image.select(F.col("id").alias("image_id"))
        per_image = per_image.join(img_ids, "image_id", "left_semi")
    counted = per_image.groupBy(*group).agg(F.sum("n").cast("long").alias("plays"), F.collect_set("image_id").alias("images"))
    order = [F.col("plays").desc(), *[F.col(k).asc_nulls_first() for k in keys]]
    top = top_n(counted, order, n, by).withColumn("image_id", F.explode_outer("images"))
    img = image.select(F.col("id").alias("image_id"), "url")
    out = (top.join(img, "image_id", "left")
           .groupBy(*group, "rank", "plays")
           .agg(F.sort_array(F.collect_set("url")).alias("urls")))
    return out if by else out.orderBy("rank")


def top_tracks(plays: DataFrame, image: DataFrame, n: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Most played (artist, title) pairs with their distinct cover URLs, ranked from 1.

    Order: plays descending, then artist, then title ascending (NULL first).
    A NULL or unmatched image_id adds no URL but the play still counts.
    """
    out = _ranked_with_covers(plays, image, ["artist", "title"], n, by)
    return out.select(*by, "rank", "artist", "title", "plays", "urls")


def top_artists(plays: DataFrame, image: DataFrame, n: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Most played artist names (exact strings; artist_id plays no part) with cover URLs."""
    out = _ranked_with_covers(plays, image, ["artist"], n, by)
    return out.select(*by, "rank", "artist", "plays", "urls")


def top_albums(plays: DataFrame, image: DataFrame, n: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Most played (artist, album) name pairs with their distinct cover URLs; album may be ''."""
    out = _ranked_with_covers(plays, image, ["artist", "album"], n, by)
    return out.select(*by, "rank", "artist", "album", "plays", "urls")


def top_artists_with_art(plays: DataFrame, image: DataFrame, n: int = 20,
                         by: Sequence[str] = ()) -> DataFrame:
    """As ``top_artists``, counting only plays whose image_id matches an image row."""
    out = _ranked_with_covers(plays, image, ["artist"], n, by, with_art_only=True)
    return out.select(*by, "rank", "artist", "plays", "urls")


def top_new_artists(all_plays: DataFrame, image: DataFrame, start, end, more_than: int = 3,
                    by: Sequence[str] = ()) -> DataFrame:
    """Artist names first played in [start, end) with more than ``more_than`` plays in all.

    Reads all history (distinct plays): "first played" and the play count both look
    beyond the period, so the period filter must not be pushed below the aggregate.
    One cover each: the smallest non-empty URL, else '' if only '' occurs, else none.
    No limit; ranked by plays descending, then artist.
    """
    group = [*by, "artist"]
    per_image = all_plays.groupBy(*group, "image_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("dt").alias("first"))
    per_artist = per_image.groupBy(*group).agg(
        F.sum("n").cast("long").alias("plays"), F.min("first").alias("first"))
    new = per_artist.where(_between("first", start, end) & (F.col("plays") > more_than))
    img = image.select(F.col("id").alias("image_id"), "url")
    cover = (
        null_safe_join(per_image.select(*group, "image_id"), new.select(*group), group, "left_semi")
        .join(img, "image_id")
        .groupBy(*group)
        .agg(F.coalesce(F.min(F.nullif("url", F.lit(""))), F.min("url")).alias("cover"))
    )
    out = null_safe_join(new, cover, group, "left").withColumn(
        "urls",
        F.when(F.col("cover").isNull(), F.array().cast("array<string>")).otherwise(F.array("cover")),
    )
    out = number_rows(out, [F.col("plays").desc(), F.col("artist").asc_nulls_first()], by)
    return out.select(*by, "rank", "artist", "plays", "urls")


def _between(column: str, start, end):
    """start <= column < end for UTC bounds."""
    return (F.col(column) >= ts_literal(as_utc(start))) & (F.col(column) < ts_literal(as_utc(end)))


def new_among_top_artists(range_plays: DataFrame, all_activity: DataFrame, image: DataFrame,
                          start, end, n: int = 20) -> DataFrame:
    """Of the range's top ``n`` (artist, artist_id) groups by plays with artwork, the new ones.

    Step one ranks the range's plays whose image_id matches an image row. Step two
    takes each kept artist_id's first play over all history (any image) and keeps
    the groups first played inside the range.
    """
    top = _ranked_with_covers(range_plays, image, ["artist", "artist_id"], n, (), with_art_only=True)
    ids = top.select("artist_id").where(F.col("artist_id").isNotNull()).distinct()
    initial = (all_activity.select("artist_id", "dt").join(ids, "artist_id", "left_semi")
               .groupBy("artist_id").agg(F.min("dt").alias("initial")))
    return (
        top.join(initial, "artist_id")
        .where(_between("initial", start, end))
        .select("artist", "artist_id", "plays", "initial", "urls")
    )


def top_artist_history(range_plays: DataFrame, all_activity: DataFrame, n: int = 20) -> DataFrame:
    """All-time first play, last play and total plays of the range's top ``n`` artist ids."""
    keys = ["artist", "artist_id"]
    grouped = range_plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("artist").asc_nulls_first(), F.col("artist_id").asc_nulls_first()]
    top = top_n(grouped, order, n)
    ids = top.select("artist_id").where(F.col("artist_id").isNotNull()).distinct()
    history = distinct_plays(all_activity.select("id", "artist_id", "dt").join(ids, "artist_id", "left_semi"))
    return history.groupBy("artist_id").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).cast("long").alias("total_plays"),
    )


def top_artists_by_month(plays: DataFrame, n: int = 10) -> DataFrame:
    """Sparse (artist, month 'MM', plays) for the ``n`` most played names of the plays given."""
    monthly = plays.groupBy("artist", F.date_format("dt", "MM").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("plays"))
    totals = monthly.groupBy("artist").agg(F.sum("plays").alias("total"))
    top = top_n(totals, [F.col("total").desc(), F.col("artist").asc_nulls_first()], n)
    chosen = top.select("artist")
    return null_safe_join(monthly, chosen, ["artist"], "left_semi").select("artist", "month", "plays")


def artist_leaderboard(plays: DataFrame, n: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """All-time most played artist names with their first and last play."""
    per = plays.groupBy(*by, "artist").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).cast("long").alias("plays"))
    top = top_n(per, [F.col("plays").desc(), F.col("artist").asc_nulls_first()], n, by)
    return top.select(*by, "rank", "artist", "first_dt", "last_dt", "plays")


def longest_span_artists(plays: DataFrame, n: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """Artist names listened to over the longest stretch (max uts - min uts seconds)."""
    per = plays.groupBy(*by, "artist").agg(
        F.count(F.lit(1)).cast("long").alias("plays"),
        (F.max("uts") - F.min("uts")).cast("long").alias("span"),
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    top = top_n(per, [F.col("span").desc(), F.col("artist").asc_nulls_first()], n, by)
    return top.select(*by, "rank", "artist", "plays", "span", "first_dt", "last_dt")
