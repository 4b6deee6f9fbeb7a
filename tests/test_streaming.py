"""Streams over a small landing folder written here: restart safety and equality with a batch load."""

import os
import tempfile

from pyspark.sql import functions as F

from support import rows_of
from playlog.plans.ingest import load_pages
from playlog.schema import PLAY_IDENTITY
from playlog.session import scratch_path
from playlog.sources.feed import read_landed_files
from playlog.sources.store import initialise_store, load_store
from playlog.streaming import ingest_stream, read_hourly_plays, stream_high_water_marks, stream_hourly_plays


# Feed pages made up for this test: two listeners, a file landed twice, a cut-off file.
def _page(*tracks):
    return "<page>" + "".join(tracks) + "</page>"


def _track(title, uts, artist="Band", album="LP"):
    return (f'<track><artist mbid="">{artist}</artist><name>{title}</name><album mbid="">{album}</album>'
            f'<image size="large">https://img.test/{artist}.png</image><date uts="{uts}">x</date></track>')


WAVE_ONE = {
    "listener=ann/t1/page-0001.xml": (_page(_track("A", 1556793900), _track("A", 1556793903), _track("B", 1556790000)),
                                      1_600_000_000),
    "listener=bob/t1/page-0001.xml": (_page(_track("C", 1556700000, artist="Solo")), 1_600_000_100),
}
WAVE_TWO = {
    "listener=ann/t2/page-0001.xml": (_page(_track("A", 1556793903), _track("D", 1556800000)), 1_600_000_200),
    "listener=ann/t3/page-0001.xml": (_page(_track("A", 1556793903), _track("D", 1556800000)), 1_600_000_300),
    "listener=bob/t2/page-0001.xml": (_page(_track("E", 1556900000))[:-20], 1_600_000_400),
}


def _land(folder, files):
    for rel, (xml, mtime) in files.items():
        path = os.path.join(folder, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(xml)
        os.utime(path, (mtime, mtime))


def test_stream_with_restart_equals_batch_load(spark):
    landing = tempfile.mkdtemp(prefix="playlog-landing-")
    stream_root, batch_root = scratch_path(spark, "s"), scratch_path(spark, "b")
    initialise_store(spark, stream_root)
    checkpoint = scratch_path(spark, "chk")
    for wave in (WAVE_ONE, WAVE_TWO):
        _land(landing, wave)
        ingest_stream(spark, landing, stream_root, checkpoint, threshold=5, max_files_per_trigger=1).awaitTermination()
    # a restart with nothing new adds nothing
    ingest_stream(spark, landing, stream_root, checkpoint, threshold=5).awaitTermination()

    load_pages(spark, read_landed_files(spark, landing), batch_root)
    streamed = load_store(spark, stream_root).activity.select(*PLAY_IDENTITY).collect()
    batched = load_store(spark, batch_root).activity.select(*PLAY_IDENTITY).collect()
    assert rows_of(streamed) == rows_of(batched)
    assert len(streamed) == 5
    flagged = load_store(spark, stream_root).activity.where(F.col("duplicate")).select("title", "uts").collect()
    assert [(r.title, r.uts) for r in flagged] == [("A", 1556793903)]
    quarantined = spark.read.parquet(f"{stream_root}/quarantine.parquet").count()
    assert quarantined == 1


def test_bundles_of_pages_stream_like_single_files(spark):
    """Pages landed many to a file need a micro-batch per file, not per page, and give the same rows."""
    folder, bundles = tempfile.mkdtemp(prefix="playlog-landing-"), scratch_path(spark, "bundles")
    for wave in (WAVE_ONE, WAVE_TWO):
        _land(folder, wave)
    pages = read_landed_files(spark, folder).withColumns({"page_number": F.lit(1), "total_pages": F.lit(1)})
    pages.coalesce(1).write.parquet(bundles)
    stores = {}
    for landing, pattern in ((folder, "*.xml"), (bundles, "*.parquet")):
        root, marks, counts = (scratch_path(spark, name) for name in ("s", "m", "h"))
        query = ingest_stream(spark, landing, root, scratch_path(spark, "c"), threshold=5, pattern=pattern)
        query.awaitTermination()
        stream_high_water_marks(spark, landing, marks, scratch_path(spark, "c"), max_files_per_trigger=1, pattern=pattern).awaitTermination()
        hourly = stream_hourly_plays(spark, landing, counts, scratch_path(spark, "c"), max_files_per_trigger=1, pattern=pattern)
        hourly.awaitTermination()
        stores[pattern] = [rows_of(df.collect()) for df in (
            load_store(spark, root).activity.select(*PLAY_IDENTITY, "id", "duplicate"), spark.read.parquet(f"{root}/quarantine.parquet").select("page_id"),
            spark.read.parquet(marks), read_hourly_plays(spark, counts))]
    assert stores["*.xml"] == stores["*.parquet"]
    assert hourly.lastProgress["batchId"] == 0


def test_streamed_marks_and_hourly_counts(spark):
    landing = tempfile.mkdtemp(prefix="playlog-landing-")
    marks, counts = scratch_path(spark, "m"), scratch_path(spark, "h")
    chk_m, chk_h = scratch_path(spark, "cm"), scratch_path(spark, "ch")
    for wave in (WAVE_ONE, WAVE_TWO):
        _land(landing, wave)
        stream_high_water_marks(spark, landing, marks, chk_m, max_files_per_trigger=2).awaitTermination()
        stream_hourly_plays(spark, landing, counts, chk_h, max_files_per_trigger=2).awaitTermination()
    got = {r.listener: r.mark for r in spark.read.parquet(marks).collect()}
    assert got == {"ann": 1556800000, "bob": 1556700000}
    hourly = [(r.listener, r.plays) for r in spark.read.parquet(counts).collect()]
    assert sum(p for _, p in hourly) == 5


def test_marks_survive_restarts_without_a_state_store(spark):
    landing, marks, checkpoint = tempfile.mkdtemp(prefix="playlog-landing-"), scratch_path(spark, "m"), scratch_path(spark, "c")
    late = {"listener=ann/t4/page-0001.xml": (_page(_track("Old", 1500000000)), 1_600_000_500)}
    for wave in (WAVE_ONE, WAVE_TWO, late):
        _land(landing, wave)
        query = stream_high_water_marks(spark, landing, marks, checkpoint, max_files_per_trigger=2)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    assert rows_of(spark.read.parquet(marks).collect()) == rows_of([("ann", 1556800000), ("bob", 1556700000)])


def test_hourly_counts_of_a_month_lie_in_one_folder(spark):
    """A folder for each day would cost a micro-batch thousands of small files when fetches bring years of plays."""
    landing, counts = tempfile.mkdtemp(prefix="playlog-landing-"), scratch_path(spark, "h")
    _land(landing, WAVE_ONE)
    stream_hourly_plays(spark, landing, counts, scratch_path(spark, "c")).awaitTermination()
    hours = read_hourly_plays(spark, counts)
    assert hours.select(F.to_date("hour")).distinct().count() == 2
    assert len({os.path.dirname(f) for f in hours.inputFiles()}) == 1


def test_new_repeats_leave_stored_plays_in_their_files(spark):
    """Only a stored play that becomes a repeat has its month written again."""
    folder, root = tempfile.mkdtemp(prefix="playlog-landing-"), scratch_path(spark, "s")

    def load(name, *tracks):
        _land(folder, {f"listener=ann/{name}/page-0001.xml": (_page(*tracks), 1_600_000_000)})
        load_pages(spark, read_landed_files(spark, folder), root, threshold=5)
        activity = load_store(spark, root).activity
        return set(activity.inputFiles()), sorted(r.uts for r in activity.where("duplicate").collect())

    first, flagged = load("t1", _track("A", 1556793900))
    assert flagged == []
    second, flagged = load("t2", _track("A", 1556793903), _track("B", 1556790000), _track("B", 1556790002))
    assert flagged == [1556790002, 1556793903] and first < second
    third, flagged = load("t3", _track("A", 1556793897))
    assert flagged == [1556790002, 1556793900, 1556793903] and not second & third
