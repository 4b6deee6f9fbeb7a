"""Chart jobs: ranked tracks and artists of a period, new artists, artist histories.

Each ``run_*`` job reads a folder of tables and runs one chart with default
settings; the SQL constants beside them state the same result for DuckDB over
the same tables, and the tests compare the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from playlog.functions.time import period
from playlog.operators import charts
from playlog.operators.plays import distinct_plays, in_range, not_flagged
from playlog.plans.common import AS_OF, JUNE_2019, MAY_2019, table


def _period_plays(spark, tables, start, end, *, exclude_flagged=False, per_listener=False) -> DataFrame:
    plays = table(spark, tables, "activity")
    if exclude_flagged:
        plays = not_flagged(plays)
    cols = ["id", "listener", "artist", "title", "image_id"] if per_listener else ["id", "artist", "title", "image_id"]
    return distinct_plays(in_range(plays, start, end).select(*cols))


def run_top_tracks(spark: SparkSession, tables: str, start=MAY_2019[0], end=MAY_2019[1], n: int = 20) -> DataFrame:
    """The period's most played tracks with their cover URLs (the flagship report)."""
    return charts.top_tracks(_period_plays(spark, tables, start, end), table(spark, tables, "image"), n)


def run_top_tracks_without_duplicates(spark: SparkSession, tables: str, start=MAY_2019[0], end=MAY_2019[1],
                                      n: int = 20) -> DataFrame:
    """Top tracks counting only plays not flagged as repeats."""
    plays = _period_plays(spark, tables, start, end, exclude_flagged=True)
    return charts.top_tracks(plays, table(spark, tables, "image"), n)


def run_top_tracks_week(spark: SparkSession, tables: str, as_of=_dt.date(2019, 5, 15), n: int = 20) -> DataFrame:
    """Top tracks of the seven days before ``as_of`` (week mode of the period selector)."""
    p = period("week", 0, "UTC", as_of=as_of)
    return charts.top_tracks(_period_plays(spark, tables, p.start, p.end), table(spark, tables, "image"), n)


def run_top_tracks_per_listener(spark: SparkSession, tables: str, start=MAY_2019[0], end=MAY_2019[1],
                                n: int = 20) -> DataFrame:
    """Every listener's own top tracks of the period, all listeners in one run."""
    plays = _period_plays(spark, tables, start, end, per_listener=True)
    return charts.top_tracks(plays, table(spark, tables, "image"), n, by=["listener"])


def run_top_artists(spark: SparkSession, tables: str, start=MAY_2019[0], end=MAY_2019[1], n: int = 20) -> DataFrame:
    """The period's most played artist names with their cover URLs."""
    return charts.top_artists(_period_plays(spark, tables, start, end), table(spark, tables, "image"), n)


def run_top_artists_per_listener(spark: SparkSession, tables: str, start=MAY_2019[0], end=MAY_2019[1],
                                 n: int = 20) -> DataFrame:
    plays = _period_plays(spark, tables, start, end, per_listener=True)
    return charts.top_artists(plays, table(spark, tables, "image"), n, by=["listener"])


def run_top_albums(spark: SparkSession, tables: str, start=MAY_2019[0], end=MAY_2019[1], n: int = 20) -> DataFrame:
    """The period's most played albums (artist and album name) with their cover URLs."""
    plays = table(spark, tables, "activity")
    plays = distinct_plays(in_range(plays, start, end).select("id", "artist", "album", "image_id"))
    return charts.top_albums(plays, table(spark, tables, "image"), n)


def run_top_artists_year(spark: SparkSession, tables: str, as_of=AS_OF, tz: str = "Asia/Kolkata",
                         n: int = 20) -> DataFrame:
    """Top artists of the previous calendar year as seen in ``tz``."""
    p = period("year", 1, tz, as_of=as_of)
    return charts.top_artists(_period_plays(spark, tables, p.start, p.end), table(spark, tables, "image"), n)


def run_top_artists_with_art(spark: SparkSession, tables: str, start=JUNE_2019[0], end=JUNE_2019[1],
                             n: int = 20) -> DataFrame:
    """Top artists counting only plays that have an image row."""
    return charts.top_artists_with_art(_period_plays(spark, tables, start, end), table(spark, tables, "image"), n)


def run_top_new_artists(spark: SparkSession, tables: str, start=MAY_2019[0], end=MAY_2019[1],
                        more_than: int = 3) -> DataFrame:
    """Artists first played in the period with more than three plays in all."""
    plays = distinct_plays(table(spark, tables, "activity").select("id", "artist", "dt", "image_id"))
    return charts.top_new_artists(plays, table(spark, tables, "image"), start, end, more_than)


def run_top_new_artists_per_listener(spark: SparkSession, tables: str, start=MAY_2019[0], end=MAY_2019[1],
                                     more_than: int = 3) -> DataFrame:
    plays = distinct_plays(table(spark, tables, "activity").select("id", "listener", "artist", "dt", "image_id"))
    return charts.top_new_artists(plays, table(spark, tables, "image"), start, end, more_than, by=["listener"])


def run_new_among_top_artists(spark: SparkSession, tables: str, start=JUNE_2019[0], end=JUNE_2019[1],
                              n: int = 20) -> DataFrame:
    activity = table(spark, tables, "activity")
    range_plays = distinct_plays(in_range(activity, start, end).select("id", "artist", "artist_id", "image_id"))
    return charts.new_among_top_artists(range_plays, activity, table(spark, tables, "image"), start, end, n)


def run_top_artist_history(spark: SparkSession, tables: str, start=JUNE_2019[0], end=JUNE_2019[1],
                           n: int = 20) -> DataFrame:
    activity = table(spark, tables, "activity")
    range_plays = distinct_plays(in_range(activity, start, end).select("id", "artist", "artist_id"))
    return charts.top_artist_history(range_plays, activity, n)


def run_top_artists_by_month(spark: SparkSession, tables: str, year: int = 2018, n: int = 10) -> DataFrame:
    plays = not_flagged(table(spark, tables, "activity"))
    plays = distinct_plays(in_range(plays, _dt.datetime(year, 1, 1), _dt.datetime(year + 1, 1, 1))
                           .select("id", "artist", "dt"))
    return charts.top_artists_by_month(plays, n)


def run_artist_leaderboard(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    plays = distinct_plays(table(spark, tables, "activity").select("id", "artist", "dt"))
    return charts.artist_leaderboard(plays, n)


def run_longest_span_artists(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    plays = distinct_plays(table(spark, tables, "activity").select("id", "artist", "uts", "dt"))
    return charts.longest_span_artists(plays, n)


_PLAYS = "(SELECT DISTINCT * FROM activity)"


def _ranked_covers_sql(keys: list[str], where: str, n: int, with_art: bool = False, by: str = "") -> str:
    k = ", ".join(keys)
    part = f"PARTITION BY {by} " if by else ""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in keys)
    join = "JOIN" if with_art else "LEFT JOIN"
    sel_by = f"{by}, " if by else ""
    return f"""
WITH p AS (SELECT * FROM {_PLAYS} WHERE {where}),
g AS (
  SELECT {sel_by}{k}, count(*) AS plays, list_sort(list_distinct(list(i.url))) AS urls
  FROM p {join} image i ON p.image_id = i.id
  GROUP BY {sel_by}{k}
)
SELECT {sel_by}rank, {k}, plays, urls FROM (
  SELECT *, row_number() OVER ({part}ORDER BY plays DESC, {order}) AS rank FROM g
) WHERE rank <= {n}
"""


def _range(start: str, end: str) -> str:
    return f"dt >= TIMESTAMPTZ '{start}+00' AND dt < TIMESTAMPTZ '{end}+00'"


MAY = _range("2019-05-01 00:00:00", "2019-06-01 00:00:00")
JUNE = _range("2019-06-01 00:00:00", "2019-07-01 00:00:00")

# Top 20 tracks of May 2019 with their distinct cover URLs.
TOP_TRACKS_SQL = _ranked_covers_sql(["artist", "title"], MAY, 20)
# The same, counting only plays not flagged as repeats.
TOP_TRACKS_WITHOUT_DUPLICATES_SQL = _ranked_covers_sql(
    ["artist", "title"], MAY + " AND NOT coalesce(duplicate, false)", 20)
# Top 20 tracks of 8-14 May 2019 (the week before 15 May).
TOP_TRACKS_WEEK_SQL = _ranked_covers_sql(["artist", "title"], _range("2019-05-08 00:00:00", "2019-05-15 00:00:00"), 20)
# Every listener's top 20 tracks of May 2019.
TOP_TRACKS_PER_LISTENER_SQL = _ranked_covers_sql(["artist", "title"], MAY, 20, by="listener")
# Top 20 (artist, album) pairs of May 2019 with their distinct cover URLs.
TOP_ALBUMS_SQL = _ranked_covers_sql(["artist", "album"], MAY, 20)
# Top 20 artist names of May 2019.
TOP_ARTISTS_SQL = _ranked_covers_sql(["artist"], MAY, 20)
# Every listener's top 20 artist names of May 2019.
TOP_ARTISTS_PER_LISTENER_SQL = _ranked_covers_sql(["artist"], MAY, 20, by="listener")
# Top 20 artist names of 2018 in Asia/Kolkata.
TOP_ARTISTS_YEAR_SQL = _ranked_covers_sql(["artist"], _range("2017-12-31 18:30:00", "2018-12-31 18:30:00"), 20)
# Top 20 artist names of June 2019 counting only plays with an image row.
TOP_ARTISTS_WITH_ART_SQL = _ranked_covers_sql(["artist"], JUNE, 20, with_art=True)


def _new_artists_sql(by: str = "") -> str:
    sel_by = f"{by}, " if by else ""
    part = f"PARTITION BY {by} " if by else ""
    return f"""
WITH p AS (SELECT DISTINCT * FROM activity),
a AS (
  SELECT {sel_by}artist, count(*) AS plays, min(dt) AS first,
         coalesce(min(nullif(i.url, '')), min(i.url)) AS cover
  FROM p LEFT JOIN image i ON p.image_id = i.id
  GROUP BY {sel_by}artist
)
SELECT {sel_by}row_number() OVER ({part}ORDER BY plays DESC, artist ASC NULLS FIRST) AS rank,
       artist, plays, CASE WHEN cover IS NULL THEN []::VARCHAR[] ELSE [cover] END AS urls
FROM a WHERE {MAY.replace('dt', 'first')} AND plays > 3
"""


# Artists first played in May 2019 with more than three plays in all.
TOP_NEW_ARTISTS_SQL = _new_artists_sql()
# The same per listener.
TOP_NEW_ARTISTS_PER_LISTENER_SQL = _new_artists_sql("listener")

# Of June 2019's top 20 (artist, artist_id) by plays with artwork, those first played in June.
NEW_AMONG_TOP_ARTISTS_SQL = f"""
WITH p AS (SELECT * FROM {_PLAYS} WHERE {JUNE}),
g AS (
  SELECT artist, artist_id, count(*) AS plays, list_sort(list_distinct(list(i.url))) AS urls
  FROM p JOIN image i ON p.image_id = i.id GROUP BY artist, artist_id
),
t AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY plays DESC, artist ASC NULLS FIRST,
                                               artist_id ASC NULLS FIRST) AS rk FROM g) WHERE rk <= 20
),
f AS (SELECT artist_id, min(dt) AS initial FROM activity GROUP BY artist_id)
SELECT t.artist, t.artist_id, t.plays, f.initial, t.urls
FROM t JOIN f ON t.artist_id = f.artist_id
WHERE {JUNE.replace('dt', 'f.initial')}
"""

# All-time first play, last play and plays of June 2019's top 20 artist ids.
TOP_ARTIST_HISTORY_SQL = f"""
WITH p AS (SELECT * FROM {_PLAYS} WHERE {JUNE}),
g AS (SELECT artist, artist_id, count(*) AS plays FROM p GROUP BY artist, artist_id),
t AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY plays DESC, artist ASC NULLS FIRST,
                                               artist_id ASC NULLS FIRST) AS rk FROM g) WHERE rk <= 20
)
SELECT a.artist_id, min(a.dt) AS first_dt, max(a.dt) AS last_dt, count(*) AS total_plays
FROM {_PLAYS} a WHERE a.artist_id IN (SELECT artist_id FROM t WHERE artist_id IS NOT NULL)
GROUP BY a.artist_id
"""

# Monthly plays in 2018 of that year's ten most played artist names, repeats excluded.
TOP_ARTISTS_BY_MONTH_SQL = f"""
WITH p AS (SELECT * FROM {_PLAYS}
           WHERE {_range('2018-01-01 00:00:00', '2019-01-01 00:00:00')} AND NOT coalesce(duplicate, false)),
t AS (SELECT artist FROM (SELECT artist, row_number() OVER (ORDER BY count(*) DESC, artist ASC NULLS FIRST) AS rk
                          FROM p GROUP BY artist) WHERE rk <= 10)
SELECT artist, strftime(timezone('UTC', dt), '%m') AS month, count(*) AS plays
FROM p WHERE artist IN (SELECT artist FROM t) OR (artist IS NULL AND EXISTS (SELECT 1 FROM t WHERE artist IS NULL))
GROUP BY artist, month
"""

# All-time 20 most played artist names with first and last play.
ARTIST_LEADERBOARD_SQL = f"""
SELECT rank, artist, first_dt, last_dt, plays FROM (
  SELECT artist, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS plays,
         row_number() OVER (ORDER BY count(*) DESC, artist ASC NULLS FIRST) AS rank
  FROM {_PLAYS} GROUP BY artist
) WHERE rank <= 20
"""

# The 20 artist names listened to over the longest stretch of time.
LONGEST_SPAN_ARTISTS_SQL = f"""
SELECT rank, artist, plays, span, first_dt, last_dt FROM (
  SELECT artist, count(*) AS plays, max(uts) - min(uts) AS span, min(dt) AS first_dt, max(dt) AS last_dt,
         row_number() OVER (ORDER BY max(uts) - min(uts) DESC, artist ASC NULLS FIRST) AS rank
  FROM {_PLAYS} GROUP BY artist
) WHERE rank <= 20
"""
