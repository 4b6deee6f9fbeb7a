"""Listening-clock jobs: hourly buckets, zone-folded clocks and period baselines."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from playlog.functions.time import month_period_bounds_range, period
from playlog.operators import clock
from playlog.operators.plays import distinct_plays, in_range, not_flagged
from playlog.operators.zones import latest_listener_zone, zone_choices
from playlog.plans.common import APRIL_2019, AS_OF, MAY_2019, table


def _plays(spark, tables, start, end, cols, exclude_flagged=False) -> DataFrame:
    plays = table(spark, tables, "activity")
    if exclude_flagged:
        plays = not_flagged(plays)
    return distinct_plays(in_range(plays, start, end).select("id", *cols))


def run_hourly_plays(spark: SparkSession, tables: str, start=APRIL_2019[0], end=APRIL_2019[1]) -> DataFrame:
    """Sparse plays per UTC hour bucket over a range."""
    return clock.hourly_plays(_plays(spark, tables, start, end, ["dt"]))


def run_hour_of_day_clock(spark: SparkSession, tables: str, start=MAY_2019[0], end=MAY_2019[1],
                          tz: str = "Asia/Kolkata") -> DataFrame:
    """24 zero-filled hours of the day in ``tz`` over a range."""
    return clock.hour_of_day(_plays(spark, tables, start, end, ["dt"]), tz)


def run_utc_hour_counts(spark: SparkSession, tables: str, start=APRIL_2019[0], end=APRIL_2019[1]) -> DataFrame:
    """Sparse plays per UTC hour of day ('HH'), repeats excluded."""
    return clock.utc_hour_of_day(_plays(spark, tables, start, end, ["dt"], exclude_flagged=True))


def run_listening_clock(spark: SparkSession, tables: str, mode: str = "month", offset: int = 1,
                        tz: str = "America/New_York", as_of=AS_OF) -> DataFrame:
    """The period's clock beside the six preceding periods' average, in ``tz``."""
    p = period(mode, offset, tz, as_of=as_of)
    return clock.listening_clock(_plays(spark, tables, p.baseline_start, p.end, ["dt"]), p)


def run_listening_clock_week(spark: SparkSession, tables: str, as_of=_dt.date(2019, 5, 15)) -> DataFrame:
    """Last seven days' clock beside the six weeks before, in UTC."""
    return run_listening_clock(spark, tables, "week", 0, "UTC", as_of)


def run_listening_clock_per_listener(spark: SparkSession, tables: str, as_of=AS_OF, offset: int = 1) -> DataFrame:
    """The monthly clock for every listener in the listener's own current zone."""
    activity = table(spark, tables, "activity")
    zones = latest_listener_zone(table(spark, tables, "listener_zone"))
    lo, hi = month_period_bounds_range(as_of, offset)
    plays = distinct_plays(in_range(activity, lo, hi).select("id", "listener", "dt"))
    listeners = activity.select("listener").distinct()
    return clock.listening_clock_by_zone(plays, zones, as_of, offset, groups=listeners)


def run_listening_clock_zone_at_play(spark: SparkSession, tables: str, start=MAY_2019[0],
                                     end=MAY_2019[1]) -> DataFrame:
    """Each listener's hour-of-day plays over a range, each play in the zone chosen at its time."""
    activity = table(spark, tables, "activity")
    listeners = activity.select("listener").distinct()
    choices = zone_choices(table(spark, tables, "listener_zone"))
    plays = distinct_plays(in_range(activity, start, end).select("id", "listener", "dt"))
    return clock.hour_of_day_by_zone_history(plays, choices, groups=listeners)


def _clock_sql(cur_start: str, end: str, base_start: str, tz: str) -> str:
    hour = f"hour(timezone('{tz}', date_trunc('hour', dt)))" if tz != "UTC" else "hour(timezone('UTC', dt))"
    return f"""
WITH p AS (SELECT DISTINCT * FROM activity
           WHERE dt >= TIMESTAMPTZ '{base_start}' AND dt < TIMESTAMPTZ '{end}'),
h AS (SELECT {hour} AS hour,
             count(*) FILTER (WHERE dt >= TIMESTAMPTZ '{cur_start}') AS plays,
             count(*) FILTER (WHERE dt < TIMESTAMPTZ '{cur_start}') AS base
      FROM p GROUP BY 1)
SELECT r.range AS hour, coalesce(h.plays, 0) AS plays, coalesce(h.base, 0) // 6 AS avg_plays
FROM range(24) r LEFT JOIN h ON h.hour = r.range
"""


# Sparse plays per UTC hour of April 2019.
HOURLY_PLAYS_SQL = """
SELECT date_trunc('hour', timezone('UTC', dt)) AS hour, count(*) AS plays
FROM (SELECT DISTINCT * FROM activity)
WHERE dt >= TIMESTAMPTZ '2019-04-01 00:00:00+00' AND dt < TIMESTAMPTZ '2019-05-01 00:00:00+00'
GROUP BY 1
"""

# May 2019 plays folded onto Asia/Kolkata hours of their UTC hour bucket, zero-filled.
HOUR_OF_DAY_CLOCK_SQL = """
WITH h AS (
  SELECT hour(timezone('Asia/Kolkata', date_trunc('hour', dt))) AS hour, count(*) AS plays
  FROM (SELECT DISTINCT * FROM activity)
  WHERE dt >= TIMESTAMPTZ '2019-05-01 00:00:00+00' AND dt < TIMESTAMPTZ '2019-06-01 00:00:00+00'
  GROUP BY 1)
SELECT r.range AS hour, coalesce(h.plays, 0) AS plays FROM range(24) r LEFT JOIN h ON h.hour = r.range
"""

# Plays per UTC hour of day in April 2019, repeats excluded.
UTC_HOUR_COUNTS_SQL = """
SELECT strftime(timezone('UTC', dt), '%H') AS hour, count(*) AS plays
FROM (SELECT DISTINCT * FROM activity)
WHERE dt >= TIMESTAMPTZ '2019-04-01 00:00:00+00' AND dt < TIMESTAMPTZ '2019-05-01 00:00:00+00'
  AND NOT coalesce(duplicate, false)
GROUP BY 1
"""

# May 2019 in America/New_York beside the six months before it.
LISTENING_CLOCK_SQL = _clock_sql("2019-05-01 04:00:00+00", "2019-06-01 04:00:00+00",
                                 "2018-11-01 04:00:00+00", "America/New_York")
# 8-14 May 2019 beside the six weeks before, in UTC.
LISTENING_CLOCK_WEEK_SQL = _clock_sql("2019-05-08 00:00:00+00", "2019-05-15 00:00:00+00",
                                      "2019-03-27 00:00:00+00", "UTC")

# May 2019 plays per listener and local hour, each play in the zone chosen at or before it (UTC before any).
LISTENING_CLOCK_ZONE_AT_PLAY_SQL = """
WITH z0 AS (SELECT DISTINCT * FROM listener_zone),
z1 AS (SELECT listener, set_at, max(tz) AS tz FROM z0 GROUP BY listener, set_at),
z AS (SELECT listener, set_at,
             CASE WHEN tz IN (SELECT name FROM pg_timezone_names()) THEN tz ELSE 'UTC' END AS zone FROM z1),
p AS (SELECT DISTINCT id, listener, dt FROM activity
      WHERE dt >= TIMESTAMPTZ '2019-05-01 00:00:00+00' AND dt < TIMESTAMPTZ '2019-06-01 00:00:00+00'),
j AS (SELECT p.listener, p.dt, coalesce(z.zone, 'UTC') AS zone
      FROM p ASOF LEFT JOIN z ON p.listener = z.listener AND p.dt >= z.set_at),
h AS (SELECT listener, hour(timezone(zone, date_trunc('hour', dt))) AS hour, count(*) AS plays FROM j GROUP BY 1, 2),
l AS (SELECT DISTINCT listener FROM activity)
SELECT l.listener, r.range AS hour, coalesce(h.plays, 0) AS plays
FROM l CROSS JOIN range(24) r LEFT JOIN h ON h.listener = l.listener AND h.hour = r.range
"""
