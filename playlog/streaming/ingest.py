"""Structured Streaming over a landing folder of feed pages.

Landed files are read as a whole-text file stream (one row per file, oldest
modification time first), so every file is parsed by the same code as a batch
load. Where pages land faster than one by one, a landed file may also be a Parquet bundle of
many (``*.parquet``, laid out like feed_pages): a micro-batch costs much the same for one page as for thousands.
Progress lives in the query's checkpoint: a stopped and restarted query resumes with the next unread file.

* ``ingest_stream`` runs the batch load (``plans.ingest.load_pages``) on every
  micro-batch against the current store. Its anti-join on the play identity makes
  a replayed micro-batch add nothing, so the store ends up as a batch
  incremental load of the same files would leave it. With ``threshold`` it also
  flags repeats among the plays of each micro-batch and those right beside them, however old they are.
* ``stream_high_water_marks`` keeps each listener's latest landed play time in a table that every micro-batch merges
  its own into and writes out in full. Spark's state store would cost each of them several files for every shuffle partition.
* ``stream_hourly_plays`` counts distinct plays per listener and UTC hour. Plays counted
  before are looked up in a stored table, of which each micro-batch reads only the months it brings plays for, so
  the query keeps no state that grows with the history, and no late record is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlog.operators.ranking import null_safe_join
from playlog.schema import PLAY_IDENTITY, TABLE_DDL
from playlog.session import checkpoint_dir, prepare
from playlog.sources import feed
from playlog.sources.store import path_exists


def landed_page_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                       pattern: str = "*.xml") -> DataFrame:
    """Landed files as a stream in the feed_pages layout (page_id, listener, path, landed_at, xml).

    Files are XML, one page each; with a ``pattern`` that ends in ``.parquet`` they are bundles of many pages in that layout.
    """
    prepare(spark)
    reader = (spark.readStream
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", pattern)
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if pattern.endswith(".parquet"):
        return reader.schema(TABLE_DDL["feed_pages"]).parquet(landing).select("page_id", "listener", "path", "landed_at", "xml")
    return feed.files_as_pages(reader.format("text").option("wholetext", "true").load(landing))


def _start(writer, checkpoint: str, every: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def ingest_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, every: str | None = None,
                  threshold: int | None = None, max_files_per_trigger: int | None = None, pattern: str = "*.xml",
                  base: str | None = None, monthly_counts: str | None = None) -> StreamingQuery:
    """Load landed pages into the store at ``root`` as they arrive.

    ``every`` is a processing-time trigger such as "1 minute"; without it the query
    reads what has landed and stops (available-now). ``monthly_counts`` is the path of a
    summary (``plans.monthly``) to keep up to date. Returns the started query.
    """
    from playlog.plans.ingest import load_pages

    pages = landed_page_stream(spark, landing, max_files_per_trigger, pattern)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_pages(batch.sparkSession, batch, root, base=base, threshold=threshold, monthly_counts=monthly_counts)

    return _start(pages.writeStream.foreachBatch(load_batch), checkpoint, every)


def _good_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None, pattern: str) -> DataFrame:
    pages = landed_page_stream(spark, landing, max_files_per_trigger, pattern)
    records = feed.page_records(feed.parse_pages(pages), keep=["page_id", "listener"])
    return feed.good_records(records)


MARKS_DDL = "listener string, mark long"


def stream_high_water_marks(spark: SparkSession, landing: str, marks_path: str, checkpoint: str,
                            every: str | None = None, max_files_per_trigger: int | None = None, pattern: str = "*.xml") -> StreamingQuery:
    """Maintain per-listener max uts of landed good records in the table at ``marks_path``.

    Each micro-batch raises the marks that the one before it left. Two copies beside the table take turns, so one that
    runs again after a crash finds its starting point unharmed.
    """
    times = _good_stream(spark, landing, max_files_per_trigger, pattern).select("listener", F.col("uts").alias("mark"))

    def kept(batch_id: int) -> str:
        return f"{marks_path.rstrip('/')}-kept/{batch_id % 2}"

    def raise_marks(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id:
            # marks written by a query that kept no copies are in the table alone
            before = kept(batch_id - 1) if path_exists(session, kept(batch_id - 1)) else marks_path
            batch = batch.unionByName(session.read.schema(MARKS_DDL).parquet(before))
        batch.groupBy("listener").agg(F.max("mark").alias("mark")).write.mode("overwrite").parquet(kept(batch_id))
        session.read.schema(MARKS_DDL).parquet(kept(batch_id)).write.mode("overwrite").parquet(marks_path)

    return _start(times.writeStream.foreachBatch(raise_marks), checkpoint, every)


HOURLY_DDL = "listener string, hour timestamp, plays long, ym int"
COUNTED_DDL = "listener string, uts long, artist string, title string, album string, occurrence int, ym int"


def read_hourly_plays(spark: SparkSession, counts_path: str) -> DataFrame:
    """The counts that ``stream_hourly_plays`` keeps at ``counts_path``."""
    return spark.read.schema(HOURLY_DDL).parquet(counts_path).select("listener", "hour", "plays")


def stream_hourly_plays(spark: SparkSession, landing: str, counts_path: str, checkpoint: str, plays_path: str | None = None,
                        every: str | None = None, max_files_per_trigger: int | None = None, pattern: str = "*.xml") -> StreamingQuery:
    """Maintain distinct plays per (listener, UTC hour) of landed good records at ``counts_path``.

    The plays counted so far lie at ``plays_path`` (by default beside the counts). Both tables are partitioned by UTC month, like
    the play store, and a micro-batch rewrites the counts of its own months alone, from the stored plays: one that runs
    again after a crash changes nothing.
    """
    plays_path = plays_path or f"{counts_path.rstrip('/')}-counted"
    pages = landed_page_stream(spark, landing, max_files_per_trigger, pattern)
    for path, ddl in ((counts_path, HOURLY_DDL), (plays_path, COUNTED_DDL)):
        if not path_exists(spark, path):
            spark.createDataFrame([], ddl).write.partitionBy("ym").parquet(path)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        checkpoint_dir(session)
        good = feed.good_records(feed.page_records(feed.parse_pages(batch), keep=["page_id", "listener"]))
        month = (F.year("dt") * 100 + F.month("dt")).cast("int")
        landed = good.select(*PLAY_IDENTITY, month.alias("ym")).distinct().checkpoint()
        months = [r[0] for r in landed.select("ym").distinct().collect()]  # calendar months

        def counted() -> DataFrame:
            return session.read.schema(COUNTED_DDL).parquet(plays_path).where(F.col("ym").isin(months))

        if months:
            new = null_safe_join(landed, counted(), [*PLAY_IDENTITY, "ym"], "left_anti")
            new.repartitionByRange("ym", "uts").write.mode("append").partitionBy("ym").parquet(plays_path)
            hours = counted().groupBy("listener", F.date_trunc("hour", F.timestamp_seconds("uts")).alias("hour"), "ym").agg(
                F.count(F.lit(1)).alias("plays"))
            (hours.select("listener", "hour", "plays", "ym").repartitionByRange("ym", "hour").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("ym").parquet(counts_path))

    return _start(pages.writeStream.foreachBatch(count_batch), checkpoint, every)
