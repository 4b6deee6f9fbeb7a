"""Landed feed pages: reading, validating and flattening the XML records.

A landed file is one ``<page>`` holding ``<track>`` records. The whole file is
parsed with Spark's XML expression (``from_xml``) into a nested row and its
records are exploded. Text is kept exactly as decoded; a missing element or attribute reads as ''.

A record is
* *now playing* when its ``nowplaying`` attribute is exactly "true" (dropped),
* *rejected* when its ``date`` element or ``uts`` attribute is missing, or the
  uts is not an optionally signed decimal integer without surrounding spaces,
* *good* otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.functions.images import best_image_url
from playlog.schema import CORRUPT_COLUMN, PAGE_DDL, XML_OPTIONS

UTS_PATTERN = r"\A[+-]?[0-9]+\z"
LATEST_UTS = 253402300799  # the end of the year 9999, the last instant Spark prints

KIND_NOW_PLAYING = "now_playing"
KIND_REJECTED = "rejected"
KIND_GOOD = "good"
KIND_FILE = "file"

REJECT_NO_DATE = "missing date"
REJECT_NO_UTS = "missing uts"
REJECT_BAD_UTS = "uts not an integer"
REJECT_FAR_UTS = "uts out of range"

# The parser drops text of white space alone where an element has attributes, so a marker is put before such
# text (plain, as character references or in CDATA) until it is parsed. Groups repeat possessively: anything
# else makes Java's matcher call itself once per blank, and a long run of blanks would end the executor.
BLANK_TEXT = r"(?s)>((?:\s|&#(?:x[0-9A-Fa-f]+|[0-9]+);|<!\[CDATA\[\s*+\]\]>|<!--.*?-->)++)</(artist|album|image)(\s*+)>"
# Parts of a file in which tags mean nothing.
NOT_MARKUP = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
CLOSED_PAGE = r"</page\s*+>"
EMPTY_PAGE = r"""\A\s*+<page\b(?:[^<>"'/]|/(?!>)|"[^"]*+"|'[^']*+')*+/>\s*+\z"""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each landed file; adds ``page`` (nested), ``well_formed`` and ``marker``.

    ``pages`` needs at least ``page_id`` and ``xml``. A file is well formed when
    the XML parser reads it without error and nothing but white space, comments and processing
    instructions follows its one root element. Files are parsed where they are read: the text itself is
    never shuffled. ``marker`` stands before blank texts in ``page``; it holds a hash of the whole file, so no
    text of the file contains it.
    """
    marker = F.concat(F.lit("\ue000"), F.hex(F.xxhash64("xml")), F.lit("\ue000"))
    marked = pages.withColumn("marker", marker)
    held = F.regexp_replace("xml", F.lit(BLANK_TEXT), F.concat(F.lit(">"), F.col("marker"), F.lit("$1</$2$3>")))
    parsed = marked.withColumn("page", F.from_xml(held, PAGE_DDL, XML_OPTIONS))
    markup = F.regexp_replace("xml", NOT_MARKUP, "")
    one_root = markup.rlike(CLOSED_PAGE + r"\s*+\z") & (F.regexp_count(markup, F.lit(CLOSED_PAGE)) == 1) | markup.rlike(EMPTY_PAGE)
    return parsed.withColumn("well_formed", F.col("xml").isNotNull() & one_root & F.col(f"page.{CORRUPT_COLUMN}").isNull())


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _element_text(c: Column, marker: Column) -> Column:
    """Text of an element with attributes, white space alone included."""
    return F.replace(_text(c), marker, F.lit(""))


def _uts_value(t: Column) -> Column:
    """The uts as a number when it is an optionally signed decimal integer within range, else NULL."""
    uts_text = t["date"]["_uts"]
    value = uts_text.try_cast("bigint")
    return F.when(uts_text.rlike(UTS_PATTERN) & value.between(-LATEST_UTS, LATEST_UTS), value)


def record_kind(t: Column) -> Column:
    return (
        F.when(t["_nowplaying"].eqNullSafe(F.lit("true")), F.lit(KIND_NOW_PLAYING))
        .when(t["date"].isNull() | _uts_value(t).isNull(), F.lit(KIND_REJECTED))
        .otherwise(F.lit(KIND_GOOD))
    )


def _reject_reason(t: Column) -> Column:
    return (
        F.when(t["date"].isNull(), F.lit(REJECT_NO_DATE))
        .when(t["date"]["_uts"].isNull(), F.lit(REJECT_NO_UTS))
        .when(t["date"]["_uts"].rlike(UTS_PATTERN), F.lit(REJECT_FAR_UTS))
        .otherwise(F.lit(REJECT_BAD_UTS))
    )


def _record_columns(t: Column, position: Column, kind: Column | None = None) -> list[Column]:
    """Columns of one exploded record at 1-based document ``position``; its file's ``marker`` lies beside it."""
    marker = F.col("marker")
    uts_text = t["date"]["_uts"]
    kind = record_kind(t) if kind is None else kind
    return [
        position.cast("int").alias("position"),
        kind.alias("kind"),
        F.when(kind == KIND_REJECTED, _reject_reason(t)).alias("reason"),
        uts_text.alias("uts_text"),
        F.when(kind == KIND_GOOD, _uts_value(t)).alias("uts"),
        _text(t["name"]).alias("title"),
        _text(t["mbid"]).alias("mbid"),
        _text(t["url"]).alias("url"),
        _element_text(t["artist"]["_VALUE"], marker).alias("artist"),
        F.nullif(_text(t["artist"]["_mbid"]), F.lit("")).alias("artist_mbid"),
        _element_text(t["album"]["_VALUE"], marker).alias("album"),
        F.nullif(_text(t["album"]["_mbid"]), F.lit("")).alias("album_mbid"),
        _element_text(best_image_url(t["image"]), marker).alias("image_url"),
    ]


def _occurrences(tracks: Column, marker: Column) -> Column:
    """Per track of a file: its number among identical good records (same uts, artist, title, album).

    Only a small key per track is built inside the array, and each key is compared
    with the keys before it; pages are bounded by the feed's page size. Used on
    streams, where a window over the file is not available.
    """
    keys = F.transform(tracks, lambda t: F.named_struct(
        F.lit("g"), record_kind(t) == F.lit(KIND_GOOD), F.lit("u"), _uts_value(t),
        F.lit("a"), _element_text(t["artist"]["_VALUE"], marker), F.lit("n"), _text(t["name"]),
        F.lit("b"), _element_text(t["album"]["_VALUE"], marker)))

    def same(e: Column, k: Column) -> Column:
        return e["g"] & (e["u"] == k["u"]) & (e["a"] == k["a"]) & (e["n"] == k["n"]) & (e["b"] == k["b"])

    return F.transform(keys, lambda k, i: F.when(
        k["g"], F.size(F.filter(F.slice(keys, 1, i), lambda e: same(e, k))) + 1))


def page_records(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of every well-formed file, with the file's ``keep`` columns.

    Record fields are plain column expressions after the explode, compiled by
    whole-stage codegen. Identical good records of a file are numbered with a
    window over (page_id, record key), which shuffles records, not files. A streaming
    DataFrame cannot take such a window, so there the numbers are worked out per
    file before the explode.
    """
    keep = keep or ["page_id", "listener", "landed_at"]
    if "page_id" not in keep:
        raise ValueError("page_records needs page_id among the kept columns")
    # a filter on well_formed would be pushed below the parsed column and parse every file again
    tracks = F.when(F.col("well_formed"), F.coalesce(F.col("page.track"), F.array())).otherwise(F.array())
    files = parsed
    if parsed.isStreaming:
        # numbered once per file, below the explode (beside a generator it would run once per record)
        per_file = files.select(*keep, "marker", tracks.alias("_tracks"), _occurrences(tracks, F.col("marker")).alias("_occ"))
        exploded = per_file.select(*keep, "marker", "_occ", F.posexplode("_tracks").alias("pos", "t"))
        return exploded.select(
            *keep, *_record_columns(F.col("t"), F.col("pos") + 1),
            F.element_at(F.col("_occ"), F.col("pos") + 1).cast("int").alias("occurrence"))
    exploded = files.select(*keep, "marker", F.posexplode(tracks).alias("pos", "t"))
    return _numbered(exploded.select(*keep, *_record_columns(F.col("t"), F.col("pos") + 1)))


def _numbered(records: DataFrame) -> DataFrame:
    same_record = Window.partitionBy("page_id", "kind", "uts", "artist", "title", "album").orderBy("position")
    return records.withColumn(
        "occurrence", F.when(F.col("kind") == KIND_GOOD, F.row_number().over(same_record)).cast("int"))


def file_and_record_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One marker row per landed file (kind 'file', position 0) plus one row per record.

    Lets a load keep both the file list (with ``well_formed`` among ``keep``) and the
    records from a single parse: the marker is a NULL element put in front of the
    file's tracks, so one explode yields both and positions of records start at 1.
    Malformed files give only their marker.
    """
    if parsed.isStreaming:
        raise ValueError("file_and_record_rows works on batches")
    track_type = parsed.schema["page"].dataType["track"].dataType.elementType
    tracks = F.when(F.col("well_formed"), F.coalesce(F.col("page.track"), F.array())).otherwise(F.array())
    elements = F.concat(F.array(F.lit(None).cast(track_type)), tracks)
    exploded = parsed.select(*keep, "marker", F.posexplode(elements).alias("pos", "t"))
    kind = F.when(F.col("pos") == 0, F.lit(KIND_FILE)).otherwise(record_kind(F.col("t")))
    return _numbered(exploded.select(*keep, *_record_columns(F.col("t"), F.col("pos"), kind)))


def good_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("kind") == KIND_GOOD).withColumn("dt", F.timestamp_seconds("uts"))


def rejected_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("kind") == KIND_REJECTED)


def read_landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Read a landing folder of XML files (``listener=<name>/<fetch>/page-N.xml``) as pages.

    Each file becomes one row: its text, path, listener (from the path) and landing
    time (the file's modification time). ``page_id`` is a hash of the path.
    """
    raw = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .load(landing)
    )
    return files_as_pages(raw)


def files_as_pages(raw: DataFrame) -> DataFrame:
    """Shape rows of a whole-text file source into the feed_pages layout."""
    path = F.col("_metadata.file_path")
    return raw.select(
        F.xxhash64(path).alias("page_id"),
        # the path is percent-encoded, but for a plus sign, which stands for itself
        F.try_url_decode(F.replace(F.regexp_extract(path, r"listener=([^/]+)", 1), F.lit("+"), F.lit("%2B"))).alias("listener"),
        path.alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("xml"),
    )
