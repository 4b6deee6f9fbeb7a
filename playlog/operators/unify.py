"""Artist rows that are one artist under different spellings or ids.

Rows are the same when they share an MBID or when their names match but for case, Unicode form and white
space at the ends; sameness carries over. Rows and what they share form a graph, whose
connected groups are found by handing the smallest known row id through each shared value.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from playlog.session import checkpoint_dir


def folded_name(name: str | None) -> str | None:
    """The form in which names are compared (canonical caseless matching); None for a blank name."""
    text = (name or "").strip()
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold()) if text else None


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    return names.map(folded_name)


def connected_groups(shares: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that is reachable through shared values, of every id in ``shares``.

    ``shares`` has one row per ``id`` and ``value``. In each step every value hands the smallest root among its
    ids to all of them, then every id takes over the root of its root, which shortens long chains by
    half. A value that very many ids share is aggregated before it is shuffled.
    """
    checkpoint_dir(shares.sparkSession)
    shares = shares.select("id", "value").distinct().checkpoint()
    roots, mark = shares.select("id").distinct().withColumn("root", F.col("id")), None
    while True:
        least = shares.join(roots, "id").groupBy("value").agg(F.min("root").alias("root"))
        handed = shares.join(least, "value").groupBy("id").agg(F.min("root").alias("root"))
        further = handed.select(F.col("id").alias("root"), F.col("root").alias("further"))
        roots = handed.join(further, "root", "left").select("id", F.least("root", "further").alias("root")).checkpoint()
        now = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == mark:  # roots only ever fall, so an equal sum means that none moved
            return roots
        mark = now


def unify_artists(artist: DataFrame, plays: DataFrame) -> DataFrame:
    """``id``, ``main_id`` and ``main_name`` of every artist row: the row of its group with most plays.

    Ties go to the smallest id. NULL and '' MBIDs and blank names match nothing. Stored copies of a play count once.
    """
    named = artist.select("id", "name", "mbid", name_key("name").alias("key"))
    values = F.array_compact(F.array(F.concat(F.lit("name "), "key"), F.concat(F.lit("mbid "), F.nullif("mbid", F.lit("")))))
    groups = connected_groups(named.select("id", F.explode(values).alias("value")))
    counts = plays.select("id", "artist_id").distinct().groupBy("artist_id").agg(F.count(F.lit(1)).alias("plays"))
    rows = (artist.select("id", "name").join(groups, "id", "left").join(counts, F.col("id") == F.col("artist_id"), "left")
            .select("id", "name", F.coalesce("root", "id").alias("root"), F.coalesce("plays", F.lit(0)).alias("plays")))
    main = rows.groupBy("root").agg(F.min_by(F.struct("id", "name"), F.struct(-F.col("plays"), F.col("id"))).alias("main"))
    return rows.select("id", "root").join(main, "root").select("id", F.col("main.id").alias("main_id"), F.col("main.name").alias("main_name"))
