"""Repeat detection: a play that repeats the listener's immediately preceding play.

A play is *found* when its predecessor (same listener, order uts then id) has the
same title, artist and album (exact; NULL equals NULL) and is at most
``threshold`` seconds earlier. Only the immediate predecessor counts (A, B, A has
none), runs chain, and of two identical same-second plays the higher id is found.

Scale: a window over a whole listener would put a listener holding a third of
all plays into one task. Instead plays are cut into time buckets of ``bucket``
seconds (``bucket > threshold``) and each play near the end of a bucket is copied
into the next one, so every play sees any predecessor close enough to matter.
Each bucket is ordered on its own; only the home copy of each play is kept.
Stored copies of a row (same id) sit next to each other in that order and are
dropped after the window, so no separate shuffle by id is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 5
DEFAULT_BUCKET = 3600


def find_duplicates(plays: DataFrame, since: int = 0, threshold: int = DEFAULT_THRESHOLD,
                    bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """All plays with uts >= ``since``, one row per id, with ``found``, ``prev_id`` and ``gap``."""
    if threshold < 0:
        raise ValueError("threshold must not be negative")
    bucket = max(int(bucket), int(threshold) + 1)
    cols = ["id", "listener", "uts", "title", "artist", "album"]
    scoped = plays.select(*cols).where(F.col("uts") >= F.lit(since))
    home = F.floor(F.col("uts") / bucket)
    spread = scoped.select(
        "*",
        home.alias("home"),
        F.explode(F.array_distinct(F.array(home, F.floor((F.col("uts") + threshold) / bucket)))).alias("b"),
    )
    w = Window.partitionBy("listener", "b").orderBy("uts", "id")
    prev = F.lag(F.struct("id", "uts", "title", "artist", "album")).over(w)
    marked = spread.select("*", prev.alias("p")).where(F.col("b") == F.col("home"))
    # a stored copy directly follows its twin: keep the first of each id only
    marked = marked.where(F.col("p").isNull() | (F.col("p.id") != F.col("id")))
    same = (
        F.col("p").isNotNull()
        & F.col("p.title").eqNullSafe(F.col("title"))
        & F.col("p.artist").eqNullSafe(F.col("artist"))
        & F.col("p.album").eqNullSafe(F.col("album"))
        & ((F.col("uts") - F.col("p.uts")) <= threshold)
    )
    return marked.select(
        "id", "listener", "uts",
        same.alias("found"),
        F.when(same, F.col("p.id")).alias("prev_id"),
        F.when(same, (F.col("uts") - F.col("p.uts")).cast("long")).alias("gap"),
    )


def duplicate_marks(plays: DataFrame, since: int = 0, threshold: int = DEFAULT_THRESHOLD,
                    bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """One row per found play: (id, listener, uts, prev_id, gap)."""
    return (find_duplicates(plays, since, threshold, bucket)
            .where("found").select("id", "listener", "uts", "prev_id", "gap"))


def _percent(found, checked):
    return F.when(checked > 0, F.round(F.lit(100.0) * found / checked, 2)).cast("double")


def duplicate_summary(plays: DataFrame, since: int = 0, threshold: int = DEFAULT_THRESHOLD,
                      bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """One row: plays checked, plays found and the found share in percent (2 decimals)."""
    checked = find_duplicates(plays, since, threshold, bucket)
    return checked.agg(
        F.count(F.lit(1)).cast("long").alias("checked"),
        F.count_if("found").cast("long").alias("found"),
    ).select("checked", "found", _percent(F.col("found"), F.col("checked")).alias("percent"))


def duplicate_rate_per_listener(plays: DataFrame, since: int = 0, threshold: int = DEFAULT_THRESHOLD,
                                bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Per listener of ``plays``: checked, found and percent (NULL when nothing is checked)."""
    checked = find_duplicates(plays, since, threshold, bucket)
    per = checked.groupBy("listener").agg(
        F.count(F.lit(1)).cast("long").alias("checked"),
        F.count_if("found").cast("long").alias("found"))
    listeners = plays.select("listener").distinct()
    out = listeners.join(per, "listener", "left").select(
        "listener",
        F.coalesce("checked", F.lit(0).cast("long")).alias("checked"),
        F.coalesce("found", F.lit(0).cast("long")).alias("found"),
    )
    return out.withColumn("percent", _percent(F.col("found"), F.col("checked")))
