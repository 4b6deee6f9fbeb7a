"""Counting-report jobs: totals, year-in-review lists, ranges, series and day logs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.time import day_range, period, year_range
from playlog.operators import reports
from playlog.operators.plays import distinct_plays, in_period, in_range, not_flagged
from playlog.operators.ranking import top_n
from playlog.operators.sessions import PAUSE, listening_sessions
from playlog.plans.common import MARCH_2019, REPORT_DAY, table


def _plays(spark, tables, cols, start=None, end=None, exclude_flagged=False) -> DataFrame:
    plays = table(spark, tables, "activity")
    if exclude_flagged:
        plays = not_flagged(plays)
    return distinct_plays(in_range(plays, start, end).select("id", *cols))


def run_monthly_totals(spark: SparkSession, tables: str) -> DataFrame:
    return reports.monthly_totals(_plays(spark, tables, ["dt"], exclude_flagged=True))


def run_monthly_totals_per_listener(spark: SparkSession, tables: str) -> DataFrame:
    return reports.monthly_totals(_plays(spark, tables, ["listener", "dt"], exclude_flagged=True), by=["listener"])


def run_artists_of_year(spark: SparkSession, tables: str, year: int = 2018, more_than: int = 20) -> DataFrame:
    s, e = year_range(year)
    return reports.artists_report(_plays(spark, tables, ["artist"], s, e, True), more_than)


def run_artists_of_year_per_listener(spark: SparkSession, tables: str, year: int = 2019,
                                     more_than: int = 20) -> DataFrame:
    s, e = year_range(year)
    plays = _plays(spark, tables, ["listener", "artist"], s, e, True)
    return reports.artists_report(plays, more_than, by=["listener"])


def run_albums_of_year(spark: SparkSession, tables: str, year: int = 2019, more_than: int = 20) -> DataFrame:
    s, e = year_range(year)
    return reports.albums_report(_plays(spark, tables, ["artist", "album"], s, e, True), more_than)


def run_artists_report(spark: SparkSession, tables: str, start=MARCH_2019[0], end=MARCH_2019[1],
                       more_than: int = 20) -> DataFrame:
    return reports.artists_report(_plays(spark, tables, ["artist"], start, end, True), more_than)


def run_albums_report(spark: SparkSession, tables: str, start=MARCH_2019[0], end=MARCH_2019[1],
                      more_than: int = 20) -> DataFrame:
    return reports.albums_report(_plays(spark, tables, ["artist", "album"], start, end, True), more_than)


def run_tracks_report(spark: SparkSession, tables: str, start=MARCH_2019[0], end=MARCH_2019[1],
                      n: int = 20) -> DataFrame:
    return reports.tracks_report(_plays(spark, tables, ["title", "artist"], start, end, True), n)


def run_tracks_report_per_listener(spark: SparkSession, tables: str, start=MARCH_2019[0], end=MARCH_2019[1],
                                   n: int = 20) -> DataFrame:
    plays = _plays(spark, tables, ["listener", "title", "artist"], start, end, True)
    return reports.tracks_report(plays, n, by=["listener"])


def most_played_artist(plays: DataFrame) -> DataFrame:
    """The single most played artist name (ties by smallest name), as one row."""
    totals = plays.groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
    return top_n(totals, [F.col("plays").desc(), F.col("artist").asc_nulls_first()], 1).select("artist")


def run_artist_month_histogram(spark: SparkSession, tables: str, year: int = 2018,
                               artist: str | None = None) -> DataFrame:
    """One artist's monthly plays in a year; by default the year's most played name."""
    s, e = year_range(year)
    plays = _plays(spark, tables, ["artist", "dt"], s, e, True)
    if artist is None:
        chosen = F.broadcast(most_played_artist(plays))
        plays = plays.join(chosen, plays["artist"].eqNullSafe(chosen["artist"]), "left_semi")
    else:
        plays = plays.where(F.col("artist") == F.lit(artist))
    return reports.artist_month_histogram(plays)


def run_artists_discovered_since(spark: SparkSession, tables: str, since=_dt.datetime(2019, 5, 1),
                                 more_than: int = 5) -> DataFrame:
    return reports.artists_discovered_since(_plays(spark, tables, ["artist", "dt"]), since, more_than)


def run_daily_artist_timeline(spark: SparkSession, tables: str, day=REPORT_DAY) -> DataFrame:
    s, e = day_range(day)
    return reports.daily_artist_timeline(_plays(spark, tables, ["artist", "uts"], s, e))


def run_day_play_log(spark: SparkSession, tables: str, day=REPORT_DAY) -> DataFrame:
    s, e = day_range(day)
    return reports.day_play_log(_plays(spark, tables, ["artist", "dt"], s, e))


def run_artist_weekly_series(spark: SparkSession, tables: str, artist: str | None = None) -> DataFrame:
    """One artist's weekly plays over all history; by default the most played name."""
    plays = _plays(spark, tables, ["artist", "dt"])
    if artist is None:
        chosen = F.broadcast(most_played_artist(plays))
        plays = plays.join(chosen, plays["artist"].eqNullSafe(chosen["artist"]), "left_semi")
    else:
        plays = plays.where(F.col("artist") == F.lit(artist))
    return reports.weekly_series(plays).select("week", "plays")


def run_artist_weekly_sparklines(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    return reports.artist_weekly_sparklines(_plays(spark, tables, ["artist", "dt"]), n)


_PLAYS = "(SELECT DISTINCT * FROM activity)"
_NOT_FLAGGED = "NOT coalesce(duplicate, false)"


def _range(start: str, end: str) -> str:
    return f"dt >= TIMESTAMPTZ '{start} 00:00:00+00' AND dt < TIMESTAMPTZ '{end} 00:00:00+00'"


_WEEK = ("strftime(timezone('UTC', dt), '%Y') || '-' || "
         "lpad(CAST((dayofyear(timezone('UTC', dt)) + 6 - isodow(timezone('UTC', dt)) + 1) // 7 AS VARCHAR), 2, '0')")

# Plays per UTC month over all history, repeats excluded.
MONTHLY_TOTALS_SQL = f"""
SELECT strftime(timezone('UTC', dt), '%Y-%m') AS month, count(*) AS plays
FROM {_PLAYS} WHERE {_NOT_FLAGGED} GROUP BY 1
"""
# The same per listener.
MONTHLY_TOTALS_PER_LISTENER_SQL = f"""
SELECT listener, strftime(timezone('UTC', dt), '%Y-%m') AS month, count(*) AS plays
FROM {_PLAYS} WHERE {_NOT_FLAGGED} GROUP BY 1, 2
"""
# Artist names with more than 20 plays in 2018, repeats excluded.
ARTISTS_OF_YEAR_SQL = f"""
SELECT artist, count(*) AS plays FROM {_PLAYS}
WHERE {_range('2018-01-01', '2019-01-01')} AND {_NOT_FLAGGED} GROUP BY artist HAVING count(*) > 20
"""
# Each listener's artist names with more than 20 plays in 2019, repeats excluded.
ARTISTS_OF_YEAR_PER_LISTENER_SQL = f"""
SELECT listener, artist, count(*) AS plays FROM {_PLAYS}
WHERE {_range('2019-01-01', '2020-01-01')} AND {_NOT_FLAGGED} GROUP BY listener, artist HAVING count(*) > 20
"""
# (artist, album) pairs with more than 20 plays in 2019, repeats excluded.
ALBUMS_OF_YEAR_SQL = f"""
SELECT artist, album, count(*) AS plays FROM {_PLAYS}
WHERE {_range('2019-01-01', '2020-01-01')} AND {_NOT_FLAGGED} GROUP BY artist, album HAVING count(*) > 20
"""
# Artist names with more than 20 plays in March 2019, repeats excluded.
ARTISTS_REPORT_SQL = f"""
SELECT artist, count(*) AS plays FROM {_PLAYS}
WHERE {_range('2019-03-01', '2019-04-01')} AND {_NOT_FLAGGED} GROUP BY artist HAVING count(*) > 20
"""
# (artist, album) pairs with more than 20 plays in March 2019, repeats excluded.
ALBUMS_REPORT_SQL = f"""
SELECT artist, album, count(*) AS plays FROM {_PLAYS}
WHERE {_range('2019-03-01', '2019-04-01')} AND {_NOT_FLAGGED} GROUP BY artist, album HAVING count(*) > 20
"""
# Top 20 (title, artist) of March 2019, repeats excluded.
TRACKS_REPORT_SQL = f"""
SELECT rank, title, artist, plays FROM (
  SELECT title, artist, count(*) AS plays,
         row_number() OVER (ORDER BY count(*) DESC, artist ASC NULLS FIRST, title ASC NULLS FIRST) AS rank
  FROM {_PLAYS} WHERE {_range('2019-03-01', '2019-04-01')} AND {_NOT_FLAGGED} GROUP BY title, artist
) WHERE rank <= 20
"""
# Each listener's top 20 (title, artist) of March 2019, repeats excluded.
TRACKS_REPORT_PER_LISTENER_SQL = f"""
SELECT listener, rank, title, artist, plays FROM (
  SELECT listener, title, artist, count(*) AS plays,
         row_number() OVER (PARTITION BY listener
                            ORDER BY count(*) DESC, artist ASC NULLS FIRST, title ASC NULLS FIRST) AS rank
  FROM {_PLAYS} WHERE {_range('2019-03-01', '2019-04-01')} AND {_NOT_FLAGGED} GROUP BY listener, title, artist
) WHERE rank <= 20
"""
# Monthly plays in 2018 of that year's most played artist name, repeats excluded.
ARTIST_MONTH_HISTOGRAM_SQL = f"""
WITH p AS (SELECT * FROM {_PLAYS} WHERE {_range('2018-01-01', '2019-01-01')} AND {_NOT_FLAGGED}),
t AS (SELECT artist FROM p GROUP BY artist ORDER BY count(*) DESC, artist ASC NULLS FIRST LIMIT 1)
SELECT strftime(timezone('UTC', dt), '%m') AS month, count(*) AS plays
FROM p WHERE artist IS NOT DISTINCT FROM (SELECT artist FROM t) GROUP BY 1
"""
# Artist names first played on or after 1 May 2019 with more than five plays.
ARTISTS_DISCOVERED_SINCE_SQL = f"""
SELECT artist, min(dt) AS first_dt, count(*) AS plays FROM {_PLAYS} GROUP BY artist
HAVING min(dt) >= TIMESTAMPTZ '2019-05-01 00:00:00+00' AND count(*) > 5
"""
# Per artist on 28 May 2019: plays and mean uts.
DAILY_ARTIST_TIMELINE_SQL = f"""
SELECT artist, count(*) AS plays, avg(uts)::DOUBLE AS mean_uts FROM {_PLAYS}
WHERE {_range('2019-05-28', '2019-05-29')} GROUP BY artist
"""
# Every play of 28 May 2019 in time order.
DAY_PLAY_LOG_SQL = f"""
SELECT row_number() OVER (ORDER BY dt, id) AS seq, id, strftime(timezone('UTC', dt), '%H') AS hour, artist, dt
FROM {_PLAYS} WHERE {_range('2019-05-28', '2019-05-29')}
"""
# Weekly plays (Monday weeks) of the most played artist name.
ARTIST_WEEKLY_SERIES_SQL = f"""
WITH p AS {_PLAYS},
t AS (SELECT artist FROM p GROUP BY artist ORDER BY count(*) DESC, artist ASC NULLS FIRST LIMIT 1)
SELECT {_WEEK} AS week, count(*) AS plays
FROM p WHERE artist IS NOT DISTINCT FROM (SELECT artist FROM t) GROUP BY 1
"""
# Weekly plays (Monday weeks) of the ten most played artist names.
ARTIST_WEEKLY_SPARKLINES_SQL = f"""
WITH p AS {_PLAYS},
t AS (SELECT artist FROM p GROUP BY artist ORDER BY count(*) DESC, artist ASC NULLS FIRST LIMIT 10)
SELECT artist, {_WEEK} AS week, count(*) AS plays
FROM p WHERE artist IN (SELECT artist FROM t) GROUP BY 1, 2
"""


def run_period_plays(spark: SparkSession, tables: str, mode: str = "month", offset: int = 2,
                     tz: str = "America/New_York", as_of=_dt.date(2019, 5, 15)) -> DataFrame:
    """The plays of a calendar period counted back from ``as_of`` in ``tz``, with its bounds and title."""
    p = period(mode, offset, tz, as_of=as_of)
    plays = distinct_plays(in_range(table(spark, tables, "activity"), p.start, p.end).select("id", "listener", "dt"))
    return in_period(plays, p).select("id", "listener", "dt", "period_start", "period_end",
                                      F.col("title_of_period").alias("title"))


# Plays of March 2019 in America/New_York with the period's bounds and title.
PERIOD_PLAYS_SQL = """
SELECT DISTINCT id, listener, dt, TIMESTAMP '2019-03-01 05:00:00' AS period_start,
       TIMESTAMP '2019-04-01 04:00:00' AS period_end, 'March 2019' AS title
FROM activity
WHERE dt >= TIMESTAMPTZ '2019-03-01 05:00:00+00' AND dt < TIMESTAMPTZ '2019-04-01 04:00:00+00'
"""


def run_listening_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Each listener's longest run of consecutive days with plays, over all history."""
    return reports.listening_streaks(table(spark, tables, "activity").select("listener", "dt"))


def run_artist_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many of each month's discovered artists are still played in the months after."""
    return reports.artist_retention(table(spark, tables, "activity"))


# Discoveries per month and how many are played again each month after.
ARTIST_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT listener, artist, CAST(date_trunc('month', timezone('UTC', dt)) AS DATE) AS month FROM activity),
f AS (SELECT *, min(month) OVER (PARTITION BY listener, artist) AS first FROM m WHERE artist IS NOT NULL),
c AS (SELECT first, date_diff('month', first, month) AS after, count(*) AS n FROM f GROUP BY 1, 2),
d AS (SELECT first, n AS discovered, unnest(range(date_diff('month', first, (SELECT max(month) FROM m)) + 1)) AS after FROM c WHERE after = 0)
SELECT year(d.first) * 100 + month(d.first) AS cohort, d.after AS months_after, discovered, coalesce(c.n, 0) AS kept
FROM d LEFT JOIN c ON d.first = c.first AND d.after = c.after
"""


def run_listening_sessions(spark: SparkSession, tables: str, pause: int = PAUSE) -> DataFrame:
    """Each listener's sittings: runs of plays without a pause of more than ``pause`` seconds."""
    return listening_sessions(table(spark, tables, "activity"), pause)


# Runs of plays with at most 1,800 seconds between neighbours.
LISTENING_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT id, listener, uts, artist FROM activity),
s AS (SELECT *, CASE WHEN uts - lag(uts) OVER o <= 1800 THEN 0 ELSE 1 END AS starts
      FROM p WINDOW o AS (PARTITION BY listener ORDER BY uts, id)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY listener ORDER BY uts, id) AS session FROM s)
SELECT listener, to_timestamp(min(uts)) AS start_dt, to_timestamp(max(uts)) AS end_dt, count(*) AS plays, count(DISTINCT artist) AS artists
FROM r GROUP BY listener, session
"""

# Each listener's longest run of consecutive UTC days with plays (earliest run on ties).
LISTENING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT listener, CAST(timezone('UTC', dt) AS DATE) AS day FROM activity),
r AS (SELECT listener, day, day - CAST(row_number() OVER (PARTITION BY listener ORDER BY day) AS INTEGER) AS run
      FROM d),
g AS (SELECT listener, run, count(*) AS days, min(day) AS first_day, max(day) AS last_day FROM r GROUP BY 1, 2)
SELECT listener, days, first_day, last_day FROM (
  SELECT *, row_number() OVER (PARTITION BY listener ORDER BY days DESC, first_day) AS rk FROM g) WHERE rk = 1
"""
