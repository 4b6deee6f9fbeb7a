"""Distinct counts for reach and variety charts: exact by default, sketched on request.

Exact counts are two aggregates: distinct (group, value) pairs first, de-duplicated
map-side, then a count per group. No group's values are ever gathered in one
task, so a popular artist or a heavy listener costs no more than its distinct
pairs. A HyperLogLog++ sketch (``rsd``) is cheaper still, but its error on small
groups is a matter of chance: two values landing in one register make a count of
13 read 12, so it cannot promise a bound for every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _distinct_count(plays: DataFrame, by: list[str], value: str, out: str, rsd: float | None) -> DataFrame:
    if rsd is not None:
        return plays.groupBy(*by).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))
    pairs = plays.select(*by, value).distinct()
    return pairs.groupBy(*by).agg(F.count(value).cast("double").alias(out))


def artist_reach(plays: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct listeners per exact artist name (a NULL name is its own row)."""
    return _distinct_count(plays, ["artist"], "listener", "listeners", rsd)


def monthly_distinct_artists(plays: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct artist names (NULL not counted) per listener and ym."""
    return _distinct_count(plays, ["listener", "ym"], "artist", "artists", rsd)
