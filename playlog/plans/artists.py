"""Jobs about artists as such: which are alike, which a listener may like next, and which rows mean the same one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import recommend, similar, unify
from playlog.operators.plays import in_range
from playlog.plans.common import NEW_YEAR_2020, table


def run_similar_artists(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """For every artist, the artists whose listeners overlap most with its own."""
    return similar.similar_artists(table(spark, tables, "activity"), n)


def run_recommend_artists(spark: SparkSession, tables: str, before: datetime = NEW_YEAR_2020, n: int = 10) -> DataFrame:
    """For every listener, artists to take up next, learnt from all plays before ``before`` (UTC)."""
    return recommend.recommend_artists(in_range(table(spark, tables, "activity"), end=before), n)


def run_unify_artists(spark: SparkSession, tables: str) -> DataFrame:
    """For every artist row, the main row of the artist that it stands for."""
    return unify.unify_artists(table(spark, tables, "artist"), table(spark, tables, "activity"))


# Every artist's ten most similar artists by shared listeners over listeners of either.
SIMILAR_ARTISTS_SQL = """
WITH k AS (SELECT DISTINCT listener, artist FROM activity WHERE artist IS NOT NULL),
n AS (SELECT artist, count(*) AS n FROM k GROUP BY artist),
s AS (SELECT a.artist, b.artist AS other, count(*) AS shared
      FROM k a JOIN k b ON a.listener = b.listener AND a.artist <> b.artist GROUP BY 1, 2),
j AS (SELECT s.*, shared / (x.n + y.n - shared)::DOUBLE AS similarity
      FROM s JOIN n x ON s.artist = x.artist JOIN n y ON s.other = y.artist)
SELECT artist, row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, shared DESC, other) AS rank,
       other AS similar_artist, shared, similarity
FROM j QUALIFY rank <= 10
"""
