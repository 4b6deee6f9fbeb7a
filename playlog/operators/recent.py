"""Recent plays: paged newest-first lists and the recent-activity feed.

Stored copies of a row share (dt, id), so ``dense_rank`` over (dt, id) gives
copies one shared number; filtering on it is planned as a window group limit,
which keeps each task's first rows per listener before the shuffle. Only the
kept rows are then de-duplicated, so the whole table is never shuffled by id. A page far
from the newest play is found by counting plays per hour first; only the hours that hold it are then ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.time import as_utc, day_label, epoch_seconds, local_wall_time, relative_age, ts_literal


def _cover_urls(plays: DataFrame, image: DataFrame) -> DataFrame:
    img = image.select(F.col("id").alias("_img"), F.col("url").alias("cover"))
    return plays.join(img, plays["image_id"] == img["_img"], "left").drop("_img")


def newest_plays(plays: DataFrame, first: int, last: int, by: Sequence[str] = ()) -> DataFrame:
    """Plays at newest-first positions first..last (1-based, inclusive) per group."""
    order = [F.col("dt").desc(), F.col("id").desc()]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = plays.withColumn("_pos", F.dense_rank().over(w)).where(F.col("_pos") <= last)
    return (ranked.where(F.col("_pos") >= first)
            .dropDuplicates([*by, "id"])
            .withColumn("position", (F.col("_pos") - first + 1).cast("long"))
            .drop("_pos"))


def plays_by_hour(plays: DataFrame, first: int, last: int, by: Sequence[str] = ()) -> DataFrame:
    """The same rows as ``newest_plays``; only the hours that hold the positions are put in order.

    ``plays`` has the month ``ym``, so that months without a wanted hour need not be read again.
    """
    hour = F.date_trunc("hour", "dt")
    counts = plays.select(*by, "ym", "id", hour.alias("_hour")).distinct().groupBy(*by, "ym", "_hour").agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy(*by, F.lit(0)).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    held = counts.withColumn("_newer", F.coalesce(F.sum("_n").over(newer), F.lit(0))).where(
        (F.col("_newer") < last) & (F.col("_newer") + F.col("_n") >= first)).drop("_n")
    rows = plays.withColumn("_hour", hour).join(held, [*by, "ym", "_hour"])
    place = F.dense_rank().over(Window.partitionBy(*by, "_hour").orderBy(F.desc("dt"), F.desc("id"))) + F.col("_newer")
    return (rows.withColumn("_pos", place).where(F.col("_pos").between(first, last)).dropDuplicates([*by, "id"])
            .withColumn("position", (F.col("_pos") - first + 1).cast("long")).drop("_pos", "_hour", "_newer"))


NEAR = 10_000  # positions up to which ordering beats counting


def recent_tracks(plays: DataFrame, image: DataFrame, page: int = 0, count: int = 20,
                  by: Sequence[str] = ()) -> DataFrame:
    """Newest plays first: page ``page`` of ``count`` rows (skips page x count plays).

    ``urls`` holds the play's cover URL, or is empty when it has none.
    """
    if page < 0 or count < 0:
        raise ValueError("page and count must not be negative")
    cols = [*by, "id", "title", "artist", "album", "dt", "image_id"]
    first, last = page * count + 1, page * count + count
    if last > NEAR and "ym" in plays.columns:
        picked = plays_by_hour(plays.select(*cols, "ym"), first, last, by)
    else:
        picked = newest_plays(plays.select(*cols), first, last, by)
    out = _cover_urls(picked, image)
    return out.select(*by, "position", "id", "title", "artist", "album", "dt",
                      F.array_compact(F.array("cover")).alias("urls"))


def activity_feed(plays: DataFrame, image: DataFrame, zones: DataFrame, now, count: int = 20) -> DataFrame:
    """Each listener's newest plays as the recent page shows them.

    ``zones`` has one row per listener with a valid ``zone``; others use UTC.
    Adds local time, a day label against ``now``'s local date, a relative age, the
    cover URL and a marker on the first row of each day.
    """
    cols = ["listener", "id", "title", "artist", "album", "dt", "uts", "image_id"]
    picked = newest_plays(plays.select(*cols), 1, count, by=["listener"])
    z = zones.select("listener", "zone")
    out = (_cover_urls(picked, image)
           .join(z, "listener", "left")
           .withColumn("zone", F.coalesce("zone", F.lit("UTC"))))
    now_ts = ts_literal(as_utc(now))
    now_s = epoch_seconds(as_utc(now))
    local = local_wall_time(F.col("dt"), F.col("zone"))
    local_now = local_wall_time(now_ts, F.col("zone"))
    out = out.select(
        "listener", F.col("position").cast("int").alias("position"), "id", "title", "artist", "album",
        F.date_format(local, "yyyy-MM-dd HH:mm:ss").alias("local_time"),
        day_label(local, local_now).alias("day_label"),
        relative_age(F.lit(now_s) - F.col("uts"), local).alias("age"),
        "cover",
    )
    w = Window.partitionBy("listener").orderBy("position")
    prev = F.lag("day_label").over(w)
    return out.withColumn("first_of_day", (F.col("position") == 1) | prev.isNull() | (prev != F.col("day_label")))
