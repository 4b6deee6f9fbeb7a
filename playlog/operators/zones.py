"""Each listener's current time zone, from the zones chosen at login."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.zones import zone_or_default


def latest_listener_zone(listener_zone: DataFrame) -> DataFrame:
    """One row per listener: ``tz`` of the latest choice and the usable ``zone``.

    Among rows sharing the latest ``set_at`` the greatest non-NULL tz wins. ``zone``
    is tz when it is a case-exact IANA zone id, otherwise UTC. A plain aggregate:
    max_by over (set_at, tz) orders NULL tz below any text.
    """
    spark = listener_zone.sparkSession
    latest = listener_zone.groupBy("listener").agg(
        F.max_by(F.col("tz"), F.struct(F.col("set_at"), F.col("tz").isNotNull(), F.col("tz"))).alias("tz"))
    return latest.select("listener", "tz", zone_or_default(F.col("tz"), spark).alias("zone"))


def zone_choices(listener_zone: DataFrame) -> DataFrame:
    """``listener``, ``set_at`` and the usable ``zone`` of every choice.

    Rows repeated whole count once; choices sharing a ``set_at`` resolve to the greatest non-NULL tz; an invalid or missing
    tz means UTC.
    """
    per_instant = listener_zone.groupBy("listener", "set_at").agg(
        F.max_by(F.col("tz"), F.struct(F.col("tz").isNotNull(), F.col("tz"))).alias("tz"))
    return per_instant.select("listener", "set_at", zone_or_default(F.col("tz"), listener_zone.sparkSession).alias("zone"))


def with_zone_at_play(plays: DataFrame, choices: DataFrame, bucket: int = 86_400) -> DataFrame:
    """``plays`` (with ``listener`` and ``dt``) and the ``zone`` in force at each: chosen at or before it, else UTC.

    Plays and choices are merged in time order per listener and bucket of ``bucket`` seconds, so a heavy listener is
    spread over tasks. The zone with which a bucket begins is looked up among one row per listener and bucket.
    """
    def place(at: str) -> Column:
        return F.floor(F.unix_seconds(F.col(at)) / bucket)

    chosen = choices.select("listener", F.col("set_at").alias("_at"), place("set_at").alias("_bucket"), "zone")
    played = plays.withColumns({"_at": F.col("dt"), "_bucket": place("dt"), "_play": F.lit(1)})
    merged = played.unionByName(chosen, allowMissingColumns=True)
    so_far = Window.partitionBy("listener", "_bucket").orderBy("_at", F.col("_play").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    known = merged.withColumn("zone", F.last("zone", ignorenulls=True).over(so_far)).where(F.col("_play") == 1)

    latest = chosen.groupBy("listener", "_bucket").agg(F.max_by("zone", "_at").alias("zone"))
    steps = latest.unionByName(plays.select("listener", place("dt").alias("_bucket")).distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("listener").orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    begins = steps.select("listener", "_bucket", F.last("zone", ignorenulls=True).over(earlier).alias("_begins")).distinct()
    return known.join(begins, ["listener", "_bucket"]).select(
        *plays.columns, F.coalesce("zone", "_begins", F.lit("UTC")).alias("zone"))
