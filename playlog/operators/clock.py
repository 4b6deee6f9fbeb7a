"""Listening clocks: plays by hour, in UTC or folded onto a zone's 24 hours.

Plays are first counted per UTC hour bucket (a partial aggregate absorbs any
skew), and only those buckets are converted to local hours, so the zone
conversion runs once per hour bucket rather than once per play. Zero-filled
clocks are built by folding a group's (at most 24) hour counts into an array of
24 slots and exploding it, which needs no join against a table of hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.time import BASELINE_PERIODS, Period, local_hour_of_utc_hour, ts_literal
from playlog.operators.zones import with_zone_at_play

HOURS = 24


def hourly_plays(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sparse counts per UTC hour bucket (``hour`` is the hour's start)."""
    return plays.groupBy(*by, F.date_trunc("hour", "dt").alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("plays"))


def utc_hour_of_day(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sparse counts per UTC hour of day, labelled 'HH'."""
    return plays.groupBy(*by, F.date_format("dt", "HH").alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("plays"))


def _zero_filled(hour_counts: DataFrame, by: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Expand sparse (by, hour, values) to exactly 24 rows per group, zeros where missing.

    Rows with a NULL hour only make their group appear. Without ``by`` the whole
    input is one group, which gives 24 rows even when the input is empty.
    """
    packed = hour_counts.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("hour").isNotNull(), F.struct(
            F.col("hour").cast("int"), F.struct(*[F.col(c) for c in value_cols]))))).alias("m"))
    slots = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS - 1)),
        lambda h: F.struct(
            h.cast("long").alias("hour"),
            *[F.coalesce(F.element_at(F.col("m"), h)[c], F.lit(0).cast("long")).alias(c) for c in value_cols],
        ),
    )
    return packed.select(*by, F.explode(slots).alias("s")).select(*by, "s.*")


def hour_of_day(plays: DataFrame, tz="UTC", by: Sequence[str] = (),
                groups: DataFrame | None = None) -> DataFrame:
    """24 rows per group: plays per local hour of the UTC hour bucket in ``tz``.

    ``tz`` is one zone name for all rows. ``groups`` lists the
    groups that must appear even without plays; without ``by`` there is one group.
    """
    from playlog.functions.zones import checked_zone

    buckets = hourly_plays(plays, by)
    local = buckets.groupBy(*by, local_hour_of_utc_hour(F.col("hour"), checked_zone(tz)).alias("hour")).agg(
        F.sum("plays").cast("long").alias("plays"))
    return _fill_groups(local, by, ["plays"], groups)


def _fill_groups(local: DataFrame, by: Sequence[str], value_cols: Sequence[str],
                 groups: DataFrame | None) -> DataFrame:
    """24 rows per group; without ``by`` the whole input is one group (24 rows even if empty)."""
    if by and groups is not None:
        pad = groups.select(*by).distinct().select(
            *by, F.lit(None).cast("int").alias("hour"),
            *[F.lit(None).cast("long").alias(c) for c in value_cols])
        local = local.unionByName(pad)
    return _zero_filled(local, by, value_cols)


def listening_clock(plays: DataFrame, p: Period, by: Sequence[str] = (),
                    groups: DataFrame | None = None) -> DataFrame:
    """Hour-of-day plays in the period beside the six preceding periods' average.

    One scan of [baseline start, end): the period's plays and the baseline's plays
    are conditional counts of the same buckets; ``avg_plays`` is the baseline
    count integer-divided by 6, however short the history.
    """
    start = ts_literal(p.start)
    buckets = plays.groupBy(*by, F.date_trunc("hour", "dt").alias("bucket")).agg(
        F.count_if(F.col("dt") >= start).alias("cur"),
        F.count_if(F.col("dt") < start).alias("base"))
    local = buckets.groupBy(*by, local_hour_of_utc_hour(F.col("bucket"), p.tz).alias("hour")).agg(
        F.sum("cur").cast("long").alias("plays"), F.sum("base").cast("long").alias("base"))
    filled = _fill_groups(local, by, ["plays", "base"], groups)
    return filled.select(*by, "hour", "plays",
                         F.floor(F.col("base") / BASELINE_PERIODS).cast("long").alias("avg_plays"))


QUARTER_HOUR = 900


def listening_clock_by_zone(plays: DataFrame, zones: DataFrame, as_of, offset: int = 1,
                            groups: DataFrame | None = None) -> DataFrame:
    """The monthly clock per listener, each in the listener's own zone.

    ``zones`` has one row per listener with a valid ``zone``; listeners without a
    row use UTC. ``plays`` should already be cut to a range covering every zone's
    baseline (see ``functions.time.month_period_bounds_range``).

    Plays are first counted per (listener, UTC quarter hour), a partial aggregate
    that spreads a heavy listener over many keys, and only those counts meet the
    zones. Period bounds are local midnights, which fall on quarter hours in UTC for
    every zone offset in use, so classifying whole quarter hours is exact; a bound
    off a quarter hour stops the job with an error instead of miscounting.
    """
    from playlog.functions.time import month_period_columns

    quarter = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("dt")) / QUARTER_HOUR) * QUARTER_HOUR)
    counts = plays.groupBy("listener", quarter.alias("q")).agg(F.count(F.lit(1)).alias("n"))
    z = zones.select("listener", "zone")
    joined = counts.join(z, "listener", "left").withColumn("zone", F.coalesce("zone", F.lit("UTC")))
    base_start, start, end = month_period_columns(as_of, offset, F.col("zone"))
    off_quarter = F.lit(False)
    for bound in (base_start, start, end):
        off_quarter = off_quarter | (F.unix_seconds(bound) % QUARTER_HOUR != 0)
    aligned = F.when(off_quarter, F.raise_error(F.concat(
        F.lit("period bound off a quarter hour in zone "), F.col("zone")))).otherwise(F.lit(True))
    scoped = joined.where(aligned & (F.col("q") >= base_start) & (F.col("q") < end))
    # quarter-hour counts are few, so each is converted to its local hour directly
    local = scoped.groupBy("listener", local_hour_of_utc_hour(F.col("q"), F.col("zone")).alias("hour")).agg(
        F.sum(F.when(F.col("q") >= start, F.col("n")).otherwise(0)).cast("long").alias("plays"),
        F.sum(F.when(F.col("q") < start, F.col("n")).otherwise(0)).cast("long").alias("base"))
    filled = _fill_groups(local, ["listener"], ["plays", "base"], groups)
    return filled.select("listener", "hour", "plays",
                         F.floor(F.col("base") / BASELINE_PERIODS).cast("long").alias("avg_plays"))


def hour_of_day_by_zone_history(plays: DataFrame, choices: DataFrame,
                                groups: DataFrame | None = None) -> DataFrame:
    """24 rows per listener: plays by local hour in the zone in force at each play (``operators.zones.zone_choices``)."""
    placed = with_zone_at_play(plays, choices)
    buckets = placed.groupBy("listener", "zone", F.date_trunc("hour", "dt").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"))
    local = buckets.groupBy("listener", local_hour_of_utc_hour(F.col("bucket"), F.col("zone")).alias("hour")).agg(
        F.sum("n").cast("long").alias("plays"))
    return _fill_groups(local, ["listener"], ["plays"], groups)
