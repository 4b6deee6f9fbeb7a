"""Loading landed feed pages into the play store, initially or incrementally.

Steps of one load (``load_pages``):

1. Parse every file once and stage its records (a written table cuts the
   lineage, so a lost executor never re-parses and later steps read a fixed
   input).
2. Quarantine files that are not well formed; keep rejected records with their
   file and reason. Both appends skip rows already kept, so a rerun adds nothing.
3. Shape the good records into distinct plays (``build_activity_rows``) and keep
   those the store lacks: an anti-join on the play identity, limited to the
   months the batch touches. With ``only_newer`` plays at or below the
   listener's high-water mark are skipped, like a fetcher that asks only for newer plays.
4. Append unseen artist, album and image rows, then the new plays partitioned by
   month. Every step is repeatable, so a failed run can simply be run again.
5. With ``threshold``, flag repeats among the landed plays and those right beside them: new plays as they are written,
   stored ones in their months.
6. With ``monthly_counts``, bring that summary up to date in the months of the landed plays.
7. Report per listener: plays added, records rejected (identical files counted
   once) and the highest uts added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import dimensions as dims
from playlog.operators.ranking import null_safe_join
from playlog.plans.duplicates import flag_stored, repeats_near
from playlog.plans.monthly import refresh_monthly_counts
from playlog.schema import ACTIVITY_COLUMNS, PLAY_IDENTITY
from playlog.session import prepare, scratch_path
from playlog.sources import feed
from playlog.sources.store import (
    Store,
    initialise_store,
    load_store,
    path_exists,
    remove_path,
    table_path,
    write_activity,
    write_dimension,
)

SUMMARY_COLUMNS = ["listener", "added", "rejected", "max_uts"]


@dataclass
class StagedBatch:
    """The parsed form of one batch of landed files, written once."""

    files: DataFrame      # page_id, listener, path, landed_at, digest, well_formed
    records: DataFrame    # one row per record of the well-formed files


def stage_pages(spark: SparkSession, pages: DataFrame, staging: str) -> StagedBatch:
    """Parse the batch's files once and write file markers and records below ``staging``."""
    parsed = feed.parse_pages(pages.withColumn("digest", F.sha2(F.col("xml"), 256)))
    keep = ["page_id", "listener", "path", "landed_at", "digest", "well_formed"]
    feed.file_and_record_rows(parsed, keep).write.mode("overwrite").parquet(f"{staging}/records")
    rows = spark.read.parquet(f"{staging}/records")
    kind = F.col("kind")
    return StagedBatch(
        files=rows.where(kind == feed.KIND_FILE).select(*keep),
        records=rows.where(kind != feed.KIND_FILE).drop("well_formed"),
    )


def distinct_file_records(batch: StagedBatch) -> DataFrame:
    """Records of the first landing of each (listener, file text): identical files count once."""
    first = (batch.files.where("well_formed")
             .groupBy("listener", "digest").agg(F.min_by("page_id", F.struct("landed_at", "page_id")).alias("page_id")))
    return batch.records.join(first.select("page_id"), "page_id", "left_semi")


def _append_missing(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append rows whose keys the table at ``path`` lacks (creating it when absent)."""
    if path_exists(spark, path):
        existing = spark.read.parquet(path).select(*keys)
        rows = null_safe_join(rows, existing, keys, "left_anti")
    rows.write.mode("append").parquet(path)


def high_water_marks(activity: DataFrame) -> DataFrame:
    """Latest stored uts per listener (a listener with no plays has no row)."""
    return activity.groupBy("listener").agg(F.max("uts").alias("mark"))


def _months(df: DataFrame) -> list[int]:
    """The distinct months of a staged batch: a bounded list (calendar months)."""
    return sorted(r[0] for r in df.select("ym").distinct().collect() if r[0] is not None)


def stored_rows(spark: SparkSession, root: str, base: str | None) -> Store:
    """The store at ``root``, together with the one at ``base`` if given."""
    own = load_store(spark, root)
    if base is None:
        return own
    given = load_store(spark, base)
    return Store(*(getattr(given, t).unionByName(getattr(own, t)) for t in ("activity", "artist", "album", "image")))


def load_pages(spark: SparkSession, pages: DataFrame, root: str, only_newer: bool = False, base: str | None = None,
               threshold: int | None = None, monthly_counts: str | None = None) -> DataFrame:
    """Load landed pages (feed_pages layout) into the store at ``root``; returns the summary.

    The store is created when ``root`` holds none. Existing rows are never changed, but for the repeat flags that
    ``threshold`` (seconds) asks for. With ``base``, a store that is only read, ``root`` gets just the rows that neither has.
    ``monthly_counts`` is the path of a summary (``plans.monthly``) to keep up to date.
    """
    prepare(spark)
    if not path_exists(spark, table_path(root, "activity")):
        initialise_store(spark, root)
    staging = scratch_path(spark, "load")
    store = stored_rows(spark, root, base)
    batch = stage_pages(spark, pages, staging)

    # quarantine and rejects: kept beside the store, once per file and record
    quarantine = (batch.files.where(~F.col("well_formed"))
                  .select("page_id", "listener", "path", "landed_at", "digest",
                          F.lit("not well-formed XML").alias("reason")))
    _append_missing(spark, quarantine, table_path(root, "quarantine"), ["page_id"])
    rejects = feed.rejected_records(batch.records).select(
        "page_id", "position", "listener", "path", "title", "artist", "uts_text", "reason")
    _append_missing(spark, rejects, table_path(root, "rejects"), ["page_id", "position"])

    good = feed.good_records(batch.records)
    if only_newer:
        marks = high_water_marks(store.activity)
        marks.write.mode("overwrite").parquet(f"{staging}/marks")
        marks = spark.read.parquet(f"{staging}/marks")
        good = (good.join(marks, "listener", "left")
                .where(F.col("uts") > F.coalesce(F.col("mark"), F.lit(0))).drop("mark"))
    rows = dims.build_activity_rows(good)
    months = _months(good.select((F.year("dt") * 100 + F.month("dt")).alias("ym")))
    stored = store.activity.where(F.col("ym").isin(months)) if months else store.activity.limit(0)
    new = null_safe_join(rows, stored.select(*PLAY_IDENTITY, "ym"), [*PLAY_IDENTITY, "ym"], "left_anti")
    new.write.mode("overwrite").parquet(f"{staging}/new")
    new = spark.read.parquet(f"{staging}/new")

    # dimensions first, so every stored play's keys resolve
    for name, finder, tag in (("artist", dims.new_artist_rows, dims.ARTIST_SEED_TAG),
                              ("album", dims.new_album_rows, dims.ALBUM_SEED_TAG),
                              ("image", dims.new_image_rows, dims.IMAGE_SEED_TAG)):
        current = stored_rows(spark, root, base)
        known = getattr(current, name)
        write_dimension(dims.with_new_ids(finder(good, known), tag, known), root, name)

    current = stored_rows(spark, root, base)
    added = dims.play_ids(dims.resolve_keys(new, current.artist, current.album, current.image), stored).select(*ACTIVITY_COLUMNS)
    if threshold is None:
        write_activity(added, root)
    else:
        # new plays are written with their flags, so that no month is rewritten for them. Stored plays may become
        # repeats of new ones; a load that runs again after a crash adds no plays but may still have such flags to set
        context = current.activity.unionByName(added)
        found = repeats_near(context, feed.good_records(batch.records).select("listener", "uts"), threshold)
        repeats = found.withColumn("_found", F.lit(True))
        flagged = added.join(repeats, ["id", "uts"], "left").withColumn("duplicate", F.col("_found").isNotNull())
        write_activity(flagged.select(*ACTIVITY_COLUMNS), root)
        flag_stored(spark, root, found.join(added, ["id", "uts"], "left_anti"))

    if monthly_counts is not None:
        # as above: the months of all landed plays, and of the plays beside them that may have been flagged
        near = feed.good_records(batch.records).select(F.explode(F.array(*[F.col("uts") + step for step in (0, threshold or 0)])).alias("uts"))
        touched = _months(near.select(F.date_format(F.timestamp_seconds("uts"), "yyyyMM").cast("int").alias("ym")))
        refresh_monthly_counts(spark, stored_rows(spark, root, base).activity, monthly_counts, touched)

    summary = load_summary(batch, added)
    summary.write.mode("overwrite").parquet(f"{staging}/summary")
    for part in STAGED_PARTS:
        remove_path(spark, f"{staging}/{part}")
    return spark.read.parquet(f"{staging}/summary")


# staged intermediates of one load, removed once the summary is written
STAGED_PARTS = ["records", "marks", "new"]


def load_summary(batch: StagedBatch, added: DataFrame) -> DataFrame:
    """Per listener with at least one good or rejected record: added, rejected and highest uts added.

    Now-playing records count nowhere and malformed files add nothing, so a listener
    whose files hold neither good nor rejected records gets no row.
    """
    kinds = F.col("kind").isin(feed.KIND_GOOD, feed.KIND_REJECTED)
    listeners = batch.records.where(kinds).select("listener").distinct()
    rej = (feed.rejected_records(distinct_file_records(batch))
           .groupBy("listener").agg(F.count(F.lit(1)).alias("rejected")))
    add = added.groupBy("listener").agg(F.count(F.lit(1)).alias("added"), F.max("uts").alias("max_uts"))
    return (listeners.join(add, "listener", "left").join(rej, "listener", "left")
            .select("listener",
                    F.coalesce("added", F.lit(0)).cast("long").alias("added"),
                    F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
                    F.col("max_uts").cast("long").alias("max_uts")))
