"""Feed jobs: validating landed files, flattening records and comparing them with the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from playlog.operators import dimensions as dims
from playlog.plans.common import table
from playlog.plans.ingest import SUMMARY_COLUMNS, high_water_marks
from playlog.schema import PLAY_IDENTITY
from playlog.session import scratch_path
from playlog.sources import feed


def _records(spark: SparkSession, tables: str) -> DataFrame:
    pages = table(spark, tables, "feed_pages")
    return feed.page_records(feed.parse_pages(pages), keep=["page_id", "listener", "landed_at"])


def run_parse_scrobbles(spark: SparkSession, tables: str) -> DataFrame:
    """Every good record of every well-formed file as one typed row."""
    good = feed.good_records(_records(spark, tables))
    return good.select("page_id", "position", "listener", "uts", "dt", "title", "mbid", "url", "artist",
                       "artist_mbid", "album", "album_mbid", "image_url")


def run_scrobble_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Records that cannot be stored because their timestamp is missing or not an integer."""
    rejected = feed.rejected_records(_records(spark, tables))
    return rejected.select("page_id", "position", "listener", "title", "artist", "uts_text")


def feed_page_audit(pages: DataFrame) -> DataFrame:
    """Per landed file: well-formedness, record counts by kind, and whether it repeats an earlier file.

    A repeat has the same listener and exactly the same text as a file landed
    earlier (landed_at, then page_id). Text equality is tested on its SHA-256
    digest, so the window shuffles 32-byte digests rather than whole files.
    """
    parsed = feed.parse_pages(pages.select("page_id", "listener", "landed_at", "xml",
                                           F.sha2("xml", 256).alias("digest")))
    kinds = F.transform(F.coalesce(F.col("page.track"), F.array()),
                        lambda t: feed.record_kind(t))
    counted = parsed.select(
        "page_id", "listener", "landed_at", "digest", "well_formed",
        F.when(F.col("well_formed"), F.size(kinds)).alias("tracks"),
        F.when(F.col("well_formed"), F.size(F.filter(kinds, lambda k: k == feed.KIND_NOW_PLAYING))).alias("now_playing"),
        F.when(F.col("well_formed"), F.size(F.filter(kinds, lambda k: k == feed.KIND_REJECTED))).alias("rejected"),
        F.when(F.col("well_formed"), F.size(F.filter(kinds, lambda k: k == feed.KIND_GOOD))).alias("good"),
    )
    w = Window.partitionBy("listener", "digest").orderBy("landed_at", "page_id")
    return counted.select(
        "page_id", "listener", "well_formed",
        *[F.col(c).cast("int").alias(c) for c in ("tracks", "now_playing", "rejected", "good")],
        (F.row_number().over(w) > 1).alias("repeat"),
    )


def run_feed_page_audit(spark: SparkSession, tables: str) -> DataFrame:
    return feed_page_audit(table(spark, tables, "feed_pages"))


def fetch_gaps(pages: DataFrame) -> DataFrame:
    """Runs of pages that a fetch never landed whole, and the times between which its plays must be fetched again.

    A fetch is the files of one listener in one folder; it should hold pages 1 to its greatest ``total_pages``, newest plays
    first. Plays with ``from_uts`` <= uts < ``to_uts`` are missing; a bound is NULL where no landed page sets it. Fetches that
    only repeat earlier files have no rows. Files are parsed once, and each fetch is put in order by itself.
    """
    keep = ["page_id", "listener", "fetch", "landed_at", "page_number", "total_pages", "digest", "well_formed"]
    named = pages.withColumns({"digest": F.sha2("xml", 256), "fetch": F.regexp_extract("path", r"(?s)\A(.*)/", 1)})
    rows = feed.file_and_record_rows(feed.parse_pages(named), keep)
    files = rows.groupBy(*keep).agg(F.min("uts").alias("lo"), F.max("uts").alias("hi"))
    same = Window.partitionBy("listener", "digest").orderBy("landed_at", "page_id")
    marked = files.withColumn("repeat", F.row_number().over(same) > 1)
    whole = marked.where("well_formed").groupBy("listener", "fetch", F.col("page_number").alias("page")).agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.lit(True).alias("landed"))
    due = (marked.groupBy("listener", "fetch").agg(F.max("total_pages").alias("total"), F.bool_and("repeat").alias("copy"))
           .where("not copy and total >= 1").select("listener", "fetch", F.explode(F.sequence(F.lit(1), "total")).alias("page")))
    order = Window.partitionBy("listener", "fetch").orderBy("page")
    # a lost page has no plays of its own, so these look past the whole run it is in
    near = due.join(whole, ["listener", "fetch", "page"], "left").select(
        "listener", "fetch", "page", "landed",
        F.last("lo", ignorenulls=True).over(order).alias("newer"),
        F.first("hi", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("older"))
    run = F.col("page") - F.row_number().over(order)
    return near.where("landed is null").withColumn("run", run).groupBy("listener", "fetch", "run").agg(
        F.min("page").alias("first_page"), F.max("page").alias("last_page"), F.max("older").alias("from_uts"),
        (F.max("newer") + 1).alias("to_uts")).drop("run")


def run_fetch_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return fetch_gaps(table(spark, tables, "feed_pages"))


def _good(spark: SparkSession, tables: str) -> DataFrame:
    return feed.good_records(_records(spark, tables))


def run_new_artist_rows(spark: SparkSession, tables: str) -> DataFrame:
    return dims.new_artist_rows(_good(spark, tables), table(spark, tables, "artist"))


def run_new_album_rows(spark: SparkSession, tables: str) -> DataFrame:
    return dims.new_album_rows(_good(spark, tables), table(spark, tables, "album"))


def run_new_image_rows(spark: SparkSession, tables: str) -> DataFrame:
    return dims.new_image_rows(_good(spark, tables), table(spark, tables, "image"))


def run_build_activity_rows(spark: SparkSession, tables: str) -> DataFrame:
    return dims.build_activity_rows(_good(spark, tables))


def late_feed_rows(good: DataFrame, activity: DataFrame) -> DataFrame:
    """Distinct landed play identities at or below the listener's mark that the store lacks."""
    marks = high_water_marks(activity)
    ids = good.select(*PLAY_IDENTITY).distinct()
    late = (ids.join(marks, "listener", "left")
            .where(F.col("uts") <= F.coalesce(F.col("mark"), F.lit(0))).drop("mark"))
    return dims.missing_from_store(late, activity)


def run_late_feed_rows(spark: SparkSession, tables: str) -> DataFrame:
    return late_feed_rows(_good(spark, tables), table(spark, tables, "activity"))


def _load(spark: SparkSession, tables: str, *, existing: bool, only_newer: bool) -> DataFrame:
    from playlog.plans.ingest import load_pages

    root = scratch_path(spark, "store")
    summary = load_pages(spark, table(spark, tables, "feed_pages"), root, only_newer=only_newer, base=tables if existing else None)
    return summary.select(*SUMMARY_COLUMNS)


def run_load_history_initial(spark: SparkSession, tables: str) -> DataFrame:
    """Load every landed page into a new, empty store; one summary row per listener."""
    return _load(spark, tables, existing=False, only_newer=False)


def run_load_history_incremental(spark: SparkSession, tables: str) -> DataFrame:
    """Load landed pages beside the existing store, late plays included."""
    return _load(spark, tables, existing=True, only_newer=False)


def run_load_history_newer_only(spark: SparkSession, tables: str) -> DataFrame:
    """Incremental load keeping only plays newer than each listener's mark."""
    return _load(spark, tables, existing=True, only_newer=True)
