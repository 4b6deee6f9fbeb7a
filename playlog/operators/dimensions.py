"""From good feed records to store rows: dimension pairs, keys and play rows.

Natural keys compare exactly (case, spaces and Unicode form count) and a NULL
mbid equals a NULL mbid; every lookup is a null-safe equi-join, so Spark plans
it as a hash or sort-merge join on (value, is-null) keys.

New rows get ids hashed from their natural key, so a batch needs no id sequence and a
rerun assigns the same ids; existing rows keep theirs. A hash that another row has already is
noticed and replaced (``operators.ids``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.ids import natural_hash, with_unused_ids
from playlog.operators.ranking import null_safe_join
from playlog.schema import PLAY_IDENTITY

ARTIST_SEED_TAG = "artist"
ALBUM_SEED_TAG = "album"
IMAGE_SEED_TAG = "image"


def new_artist_rows(records: DataFrame, artist: DataFrame) -> DataFrame:
    """Distinct (artist, artist_mbid) pairs of ``records`` missing from ``artist``."""
    pairs = records.select(F.col("artist").alias("name"), F.col("artist_mbid").alias("mbid")).distinct()
    return null_safe_join(pairs, artist.select("name", "mbid"), ["name", "mbid"], "left_anti")


def new_album_rows(records: DataFrame, album: DataFrame) -> DataFrame:
    """Distinct (album, album_mbid) pairs missing from ``album``; albums carry no artist."""
    pairs = records.select(F.col("album").alias("name"), F.col("album_mbid").alias("mbid")).distinct()
    return null_safe_join(pairs, album.select("name", "mbid"), ["name", "mbid"], "left_anti")


def new_image_rows(records: DataFrame, image: DataFrame) -> DataFrame:
    """Distinct chosen cover URLs missing from ``image`` ('' included)."""
    urls = records.select(F.col("image_url").alias("url")).distinct()
    return urls.join(image.select("url"), "url", "left_anti")


def with_new_ids(rows: DataFrame, tag: str, stored: DataFrame) -> DataFrame:
    """Give new dimension rows ids hashed from their natural key, none of which a row of ``stored`` has."""
    keys = ["url"] if tag == IMAGE_SEED_TAG else ["name", "mbid"]
    return with_unused_ids(rows, keys, stored, natural_hash(keys, tag)).select("id", *keys)


def build_activity_rows(good: DataFrame) -> DataFrame:
    """One row per distinct play identity, shaped as the play table stores it.

    When files disagree on the other fields, the record from the earliest file
    (landed_at, then page_id, then position) wins. dt is the uts as a UTC
    instant, ym its yyyyMM, and the duplicate flag starts false.
    """
    rank = F.struct("landed_at", "page_id", "position")
    payload = F.struct("mbid", "url", "artist_mbid", "album_mbid", "image_url")
    first = good.groupBy(*PLAY_IDENTITY).agg(F.min_by(payload, rank).alias("p"))
    return first.select(
        *PLAY_IDENTITY,
        F.timestamp_seconds("uts").alias("dt"),
        "p.mbid", "p.url", "p.artist_mbid", "p.album_mbid", "p.image_url",
        (F.year(F.timestamp_seconds("uts")) * 100 + F.month(F.timestamp_seconds("uts"))).cast("int").alias("ym"),
        F.lit(False).alias("duplicate"),
    ).select("listener", "uts", "artist", "title", "album", "occurrence", "dt", "mbid", "url",
             "artist_mbid", "album_mbid", "image_url", "ym", "duplicate")


def resolve_keys(rows: DataFrame, artist: DataFrame, album: DataFrame, image: DataFrame) -> DataFrame:
    """Attach artist_id, album_id and image_id from the (already extended) dimensions."""
    a = artist.select(F.col("name").alias("artist"), F.col("mbid").alias("artist_mbid"),
                      F.col("id").alias("artist_id"))
    b = album.select(F.col("name").alias("album"), F.col("mbid").alias("album_mbid"),
                     F.col("id").alias("album_id"))
    i = image.select(F.col("url").alias("image_url"), F.col("id").alias("image_id"))
    out = null_safe_join(rows, _one_per_key(a, ["artist", "artist_mbid"], "artist_id"),
                         ["artist", "artist_mbid"], "left")
    out = null_safe_join(out, _one_per_key(b, ["album", "album_mbid"], "album_id"), ["album", "album_mbid"], "left")
    return null_safe_join(out, _one_per_key(i, ["image_url"], "image_id"), ["image_url"], "left")


def _one_per_key(dim: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Guard against a dimension that repeats a natural key: keep its smallest id."""
    return dim.groupBy(*keys).agg(F.min(id_col).alias(id_col))


MONTH_BITS = 12


def play_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Give new plays ids, none of which a play of ``stored`` has; ``stored`` needs the months of ``rows`` only.

    The upper bits of an id are the play's month and the lower ones a hash of its identity, so ids made here
    for different months never clash, and a load needn't read the ids of the whole history.
    """
    month = F.year("dt") * 12 + F.month("dt")
    hashed = natural_hash(PLAY_IDENTITY)
    return with_unused_ids(rows, PLAY_IDENTITY, stored, lambda attempt: F.shiftleft(month.cast("long"), 64 - MONTH_BITS).bitwiseOR(
        F.shiftrightunsigned(hashed(attempt), MONTH_BITS)))


def missing_from_store(rows: DataFrame, activity: DataFrame) -> DataFrame:
    """Rows whose play identity has no stored activity row (exact, NULL equal to NULL)."""
    stored = activity.select(*PLAY_IDENTITY)
    return null_safe_join(rows, stored, PLAY_IDENTITY, "left_anti")
