"""Auditing the store's declared rules, which Parquet files do not enforce.

Rules: primary keys (an id on more than one row), NOT NULL columns, unique
natural keys (NULL mbid equal to NULL) and foreign keys from activity to the
three dimensions (a NULL key is allowed, an unmatched one is not). Each rule is a
distributed aggregate or anti-join; the offending keys are listed beside the
counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.sources.store import Store

OFFENDER_DDL = "tbl string, rule string, offending_key string"


def _repeated(df: DataFrame, tbl: str, rule: str, keys: list[str]) -> DataFrame:
    """One row per key value (NULL equal to NULL) found on more than one row."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return grouped.select(F.lit(tbl).alias("tbl"), F.lit(rule).alias("rule"),
                          F.to_json(F.struct(*keys)).alias("offending_key"))


def _null(df: DataFrame, tbl: str, rule: str, column: str, key: str) -> DataFrame:
    return df.where(F.col(column).isNull()).select(
        F.lit(tbl).alias("tbl"), F.lit(rule).alias("rule"), F.to_json(F.struct(key)).alias("offending_key"))


def _orphans(activity: DataFrame, dim: DataFrame, fk: str, rule: str) -> DataFrame:
    ids = dim.select(F.col("id").alias(fk)).distinct()
    # popular keys are compared once, not once per play; only the few unmatched ones meet the plays
    unmatched = activity.select(fk).where(F.col(fk).isNotNull()).distinct().join(ids, fk, "left_anti")
    return (activity.join(unmatched, fk, "left_semi")
            .select(F.lit("activity").alias("tbl"), F.lit(rule).alias("rule"),
                    F.to_json(F.struct("id", fk)).alias("offending_key")))


RULES = [
    ("activity", "pk"), ("activity", "uts_null"), ("activity", "artist_fk"), ("activity", "album_fk"),
    ("activity", "image_fk"), ("artist", "pk"), ("album", "pk"), ("image", "pk"),
    ("artist", "unique"), ("album", "unique"), ("image", "unique"),
    ("artist", "name_null"), ("album", "name_null"), ("image", "url_null"),
]


def integrity_offenders(store: Store) -> DataFrame:
    """One row per offending key and broken rule (tbl, rule, offending_key as JSON)."""
    a = store.activity
    parts = [
        _repeated(a.select("id"), "activity", "pk", ["id"]),
        _null(a, "activity", "uts_null", "uts", "id"),
        _orphans(a.select("id", "artist_id"), store.artist, "artist_id", "artist_fk"),
        _orphans(a.select("id", "album_id"), store.album, "album_id", "album_fk"),
        _orphans(a.select("id", "image_id"), store.image, "image_id", "image_fk"),
        _repeated(store.artist.select("id"), "artist", "pk", ["id"]),
        _repeated(store.album.select("id"), "album", "pk", ["id"]),
        _repeated(store.image.select("id"), "image", "pk", ["id"]),
        _repeated(store.artist, "artist", "unique", ["name", "mbid"]),
        _repeated(store.album, "album", "unique", ["name", "mbid"]),
        _repeated(store.image, "image", "unique", ["url"]),
        _null(store.artist, "artist", "name_null", "name", "id"),
        _null(store.album, "album", "name_null", "name", "id"),
        _null(store.image, "image", "url_null", "url", "id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def check_integrity(store: Store, offenders: DataFrame | None = None) -> DataFrame:
    """Exactly one row per rule with its number of violations (0 when it holds).

    ``activity pk`` counts id values on more than one row; the row-level rules
    count rows; ``unique`` rules count key values repeated.
    """
    offenders = offenders if offenders is not None else integrity_offenders(store)
    spark = store.activity.sparkSession
    rules = spark.createDataFrame(RULES, "tbl string, rule string")
    counts = offenders.groupBy("tbl", "rule").agg(F.count(F.lit(1)).cast("long").alias("violations"))
    return (rules.join(counts, ["tbl", "rule"], "left")
            .select("tbl", "rule", F.coalesce("violations", F.lit(0).cast("long")).alias("violations")))
