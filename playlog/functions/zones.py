"""Validating time-zone names sent by browsers.

Spark throws on an unknown zone, so a name is checked before it is used: it must
be a case-exact zone id of the IANA time zone database ('UTC' is valid, 'utc',
'GMT+25' and 'America/New York' are not). The set of ids is read from the tz
database installed with Python, and kept to ids that Spark can convert with, by themselves or through
another name of the same zone.
"""

from __future__ import annotations

import functools
import zoneinfo

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_ZONE = "UTC"

# Ids of the database that Spark refuses, with the zone that keeps the same time.
SAME_TIME = {"ROC": "Asia/Taipei", "Factory": "UTC"}


@functools.lru_cache(maxsize=1)
def _python_zone_ids() -> frozenset[str]:
    ids = frozenset(z for z in zoneinfo.available_timezones() if z != "localtime")
    if not ids:
        raise RuntimeError("no time zone database found; install tzdata")
    return ids


def zone_ids(spark: SparkSession | None = None) -> list[str]:
    """Sorted zone ids usable both as IANA names and by Spark's zone functions."""
    ids = set(_python_zone_ids())
    if spark is not None:
        jvm = spark.sparkContext._jvm
        known = set(jvm.java.time.ZoneId.getAvailableZoneIds())
        ids = {z for z in ids if z in known or z in SAME_TIME or _spark_reads(jvm, z)}
    return sorted(ids)


def _spark_reads(jvm, zone: str) -> bool:
    """Whether Spark converts times with an id that Java does not list, such as EST."""
    try:
        jvm.org.apache.spark.sql.catalyst.util.DateTimeUtils.getZoneId(zone)
    except PySparkException:
        return False
    return True


def is_valid_zone(tz: Column, spark: SparkSession | None = None) -> Column:
    return tz.isNotNull() & tz.isin(zone_ids(spark))


def zone_or_default(tz: Column, spark: SparkSession | None = None) -> Column:
    """The zone itself when valid, otherwise UTC."""
    return F.when(is_valid_zone(tz, spark), tz).otherwise(F.lit(DEFAULT_ZONE))


def convertible(tz: Column | str) -> Column:
    """The name under which Spark converts times of a valid zone."""
    zone = tz if isinstance(tz, Column) else F.lit(tz)
    out = zone
    for name, same in SAME_TIME.items():
        out = F.when(zone == name, F.lit(same)).otherwise(out)
    return out


def checked_zone(tz: str) -> str:
    """A single zone argument: itself when valid, else UTC (with a warning)."""
    if tz in _python_zone_ids():
        return tz
    import warnings

    warnings.warn(f"unknown time zone {tz!r}; using {DEFAULT_ZONE}", stacklevel=2)
    return DEFAULT_ZONE
