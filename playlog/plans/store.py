"""Store-level jobs: integrity audit, high-water marks, listener zones and reach sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import integrity, sketches
from playlog.operators.zones import latest_listener_zone
from playlog.plans.common import table
from playlog.plans.ingest import high_water_marks
from playlog.sources.store import Store


def _store(spark: SparkSession, tables: str) -> Store:
    return Store(*(table(spark, tables, n) for n in ("activity", "artist", "album", "image")))


def run_store_integrity_audit(spark: SparkSession, tables: str) -> DataFrame:
    """14 rules with their violation counts (0 when the rule holds)."""
    return integrity.check_integrity(_store(spark, tables))


def run_store_integrity_offenders(spark: SparkSession, tables: str) -> DataFrame:
    """The offending keys behind the audit's counts."""
    return integrity.integrity_offenders(_store(spark, tables))


def run_high_water_marks(spark: SparkSession, tables: str) -> DataFrame:
    return high_water_marks(table(spark, tables, "activity"))


def run_latest_listener_zone(spark: SparkSession, tables: str) -> DataFrame:
    return latest_listener_zone(table(spark, tables, "listener_zone"))


def run_approx_artist_reach(spark: SparkSession, tables: str) -> DataFrame:
    return sketches.artist_reach(table(spark, tables, "activity").select("artist", "listener"))


def run_approx_monthly_distinct_artists(spark: SparkSession, tables: str) -> DataFrame:
    activity = table(spark, tables, "activity")
    plays = activity.select("listener", (F.year("dt") * 100 + F.month("dt")).cast("int").alias("ym"), "artist")
    return sketches.monthly_distinct_artists(plays)


# Latest stored uts per listener.
HIGH_WATER_MARKS_SQL = "SELECT listener, max(uts) AS mark FROM activity GROUP BY listener"

# Each listener's latest zone choice; UTC unless it is a case-exact IANA zone id.
LATEST_LISTENER_ZONE_SQL = """
WITH z AS (SELECT DISTINCT * FROM listener_zone),
r AS (SELECT listener, tz, row_number() OVER (PARTITION BY listener
        ORDER BY set_at DESC, tz IS NULL, tz DESC) AS rn FROM z)
SELECT listener, tz,
       CASE WHEN tz IN (SELECT name FROM pg_timezone_names()) THEN tz ELSE 'UTC' END AS zone
FROM r WHERE rn = 1
"""

# Exact distinct listeners per artist name (an estimate within 5% is accepted).
APPROX_ARTIST_REACH_SQL = """
SELECT artist, count(DISTINCT listener)::DOUBLE AS listeners FROM activity GROUP BY artist
"""

# Exact distinct artist names per listener and month (an estimate within 5% is accepted).
APPROX_MONTHLY_DISTINCT_ARTISTS_SQL = """
SELECT listener, (year(timezone('UTC', dt)) * 100 + month(timezone('UTC', dt)))::INTEGER AS ym,
       count(DISTINCT artist)::DOUBLE AS artists
FROM activity GROUP BY 1, 2
"""

# Violations of the declared key, not-null, unique and foreign-key rules.
STORE_INTEGRITY_AUDIT_SQL = """
SELECT 'activity' AS tbl, 'pk' AS rule,
       (SELECT count(*) FROM (SELECT id FROM activity GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'activity', 'uts_null', (SELECT count(*) FROM activity WHERE uts IS NULL)
UNION ALL SELECT 'activity', 'artist_fk', (SELECT count(*) FROM activity
          WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT id FROM artist))
UNION ALL SELECT 'activity', 'album_fk', (SELECT count(*) FROM activity
          WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT id FROM album))
UNION ALL SELECT 'activity', 'image_fk', (SELECT count(*) FROM activity
          WHERE image_id IS NOT NULL AND image_id NOT IN (SELECT id FROM image))
UNION ALL SELECT 'artist', 'pk', (SELECT count(*) FROM (SELECT id FROM artist GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'album', 'pk', (SELECT count(*) FROM (SELECT id FROM album GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'image', 'pk', (SELECT count(*) FROM (SELECT id FROM image GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'artist', 'unique', (SELECT count(*) FROM
          (SELECT name, mbid FROM artist GROUP BY name, mbid HAVING count(*) > 1))
UNION ALL SELECT 'album', 'unique', (SELECT count(*) FROM
          (SELECT name, mbid FROM album GROUP BY name, mbid HAVING count(*) > 1))
UNION ALL SELECT 'image', 'unique', (SELECT count(*) FROM (SELECT url FROM image GROUP BY url HAVING count(*) > 1))
UNION ALL SELECT 'artist', 'name_null', (SELECT count(*) FROM artist WHERE name IS NULL)
UNION ALL SELECT 'album', 'name_null', (SELECT count(*) FROM album WHERE name IS NULL)
UNION ALL SELECT 'image', 'url_null', (SELECT count(*) FROM image WHERE url IS NULL)
"""
