"""Feed parsing against a brute-force Python parser and hand-worked edge cases."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from brute import brute_records
from support import data_dir, rows_of
from playlog.operators import dimensions as dims
from playlog.plans import feed as feed_jobs
from playlog.sources import feed


def folders():
    base = os.environ["TEST_DATA_DIR"]
    return [data_dir("sf0.001"), data_dir("sf0.01"), os.path.join(base, "odd")]


@pytest.mark.parametrize("folder", folders(), ids=lambda p: os.path.basename(p))
def test_parse_matches_brute_force(spark, folder):
    pages = spark.read.parquet(f"{folder}/feed_pages.parquet").select("page_id", "listener", "xml").collect()
    good, rejected, audit = [], [], {}
    for p in pages:
        ok, recs = brute_records(p.page_id, p.listener, p.xml)
        audit[p.page_id] = (ok, len(recs) if ok else None)
        for r in recs:
            if r["kind"] == "good":
                good.append((r["page_id"], r["position"], r["listener"], r["uts"], r["title"], r["mbid"], r["url"],
                             r["artist"], r["artist_mbid"], r["album"], r["album_mbid"], r["image_url"]))
            elif r["kind"] == "rejected":
                rejected.append((r["page_id"], r["position"], r["listener"], r["title"], r["artist"], r["uts_text"]))
    got = feed_jobs.run_parse_scrobbles(spark, folder).drop("dt").collect()
    assert rows_of(got) == rows_of(good)
    got_rej = feed_jobs.run_scrobble_rejects(spark, folder).collect()
    assert rows_of(got_rej) == rows_of(rejected)
    got_audit = {r.page_id: (r.well_formed, r.tracks) for r in feed_jobs.run_feed_page_audit(spark, folder).collect()}
    assert got_audit == audit


# A landed page written for this test; the values are made up.
EDGE_PAGE = """<page>
  <track nowplaying="true"><artist mbid="">A</artist><name>Live</name><album mbid=""></album></track>
  <track>
    <artist mbid="ar-1">A &amp; B</artist><name> One </name><mbid></mbid><album mbid="">007</album>
    <image size="small">s</image><image size="large">l1</image><image size="large">l2</image><image size="mega">m</image>
    <date uts="1556793900">02 May 2019, 10:45</date>
  </track>
  <track><artist mbid="">C</artist><name>Bad</name><date uts="oops">x</date></track>
  <track>
    <artist mbid="">C</artist><name>Two</name><album mbid=""></album>
    <image size="small">s</image><image size="extralarge"></image>
    <date uts="1556793000">02 May 2019, 10:30</date>
  </track>
  <track><artist mbid="">C</artist><name>Pad</name><date uts=" 12 ">x</date></track>
  <track><artist mbid="">C</artist><name>Sci</name><date uts="1.5e9">x</date></track>
  <track><artist mbid="">C</artist><name>NoDate</name></track>
  <track><artist mbid="">C</artist><name>Two</name><album mbid=""></album><date uts="+1556793000">x</date></track>
</page>"""


def _pages(spark, *xmls):
    rows = [(i + 1, "u1", f"landing/listener=u1/t/page-{i + 1}.xml", datetime.datetime(2020, 1, 1, 0, 0, i), x)
            for i, x in enumerate(xmls)]
    return spark.createDataFrame(rows, "page_id long, listener string, path string, landed_at timestamp, xml string")


def test_edge_page_records(spark):
    recs = feed.page_records(feed.parse_pages(_pages(spark, EDGE_PAGE))).collect()
    by_title = {}
    for r in recs:
        by_title.setdefault(r.title, []).append(r)
    assert by_title["Live"][0].kind == "now_playing"
    one = by_title[" One "][0]
    assert (one.kind, one.artist, one.album, one.mbid, one.album_mbid, one.artist_mbid, one.image_url) == (
        "good", "A & B", "007", "", None, "ar-1", "l1")
    assert by_title["Bad"][0].kind == "rejected"
    two = sorted(by_title["Two"], key=lambda r: r.position)
    assert [t.kind for t in two] == ["good", "good"]
    assert (two[0].album, two[0].image_url) == ("", "")
    # '+1556793000' is the same instant as '1556793000': an identical record, numbered 2
    assert [t.occurrence for t in two] == [1, 2]
    for name in ("Pad", "Sci", "NoDate"):
        assert by_title[name][0].kind == "rejected"
    assert by_title["NoDate"][0].uts_text is None


def test_truncated_file_is_not_well_formed(spark):
    cut = EDGE_PAGE[: EDGE_PAGE.index("<name>Bad") + 6]
    parsed = feed.parse_pages(_pages(spark, EDGE_PAGE, cut)).select("page_id", "well_formed").collect()
    assert {r.page_id: r.well_formed for r in parsed} == {1: True, 2: False}


def test_dimension_pairs_null_mbid_equals_null(spark):
    # X with no mbid twice, X with m1, and lower-case x: three pairs, none stored yet
    recs = spark.createDataFrame([("X", None), ("X", None), ("X", "m1"), ("x", None)], "artist string, artist_mbid string")
    empty = spark.createDataFrame([], "id long, name string, mbid string")
    assert dims.new_artist_rows(recs, empty).count() == 3
    stored = spark.createDataFrame([(1, "X", None)], "id long, name string, mbid string")
    assert rows_of(dims.new_artist_rows(recs, stored).collect()) == rows_of([("X", "m1"), ("x", None)])


def test_build_rows_earliest_file_wins(spark):
    later = EDGE_PAGE.replace('<mbid></mbid>', '<mbid>tr-9</mbid>')
    rows = dims.build_activity_rows(feed.good_records(feed.page_records(feed.parse_pages(_pages(spark, EDGE_PAGE,
                                                                                                 later)))))
    got = {(r.title, r.occurrence): r.mbid for r in rows.collect()}
    assert got[(" One ", 1)] == ""
    assert rows.where(F.col("duplicate")).count() == 0
    assert {r.ym for r in rows.collect()} == {201905}


@pytest.mark.parametrize("folder", folders()[1:], ids=lambda p: os.path.basename(p))
def test_store_comparisons_match_brute_force(spark, folder):
    from brute import good_plays

    pages = spark.read.parquet(f"{folder}/feed_pages.parquet").collect()
    activity = spark.read.parquet(f"{folder}/activity.parquet").collect()
    stored = {(r.listener, r.uts, r.artist, r.title, r.album, r.occurrence) for r in activity}
    marks = {}
    for r in activity:
        marks[r.listener] = max(marks.get(r.listener, 0), r.uts)
    plays = good_plays(pages)
    late = {i for i, _ in plays if i[1] <= marks.get(i[0], 0) and i not in stored}
    assert rows_of(feed_jobs.run_late_feed_rows(spark, folder).collect()) == rows_of(late)

    records = []
    for p in pages:
        ok, recs = brute_records(p.page_id, p.listener, p.xml)
        records += [r for r in recs if r["kind"] == "good"]
    artists = {(r.name, r.mbid) for r in spark.read.parquet(f"{folder}/artist.parquet").collect()}
    albums = {(r.name, r.mbid) for r in spark.read.parquet(f"{folder}/album.parquet").collect()}
    images = {r.url for r in spark.read.parquet(f"{folder}/image.parquet").collect()}
    want_artists = {(r["artist"], r["artist_mbid"]) for r in records} - artists
    want_albums = {(r["album"], r["album_mbid"]) for r in records} - albums
    want_images = {(r["image_url"],) for r in records if r["image_url"] not in images}
    assert rows_of(feed_jobs.run_new_artist_rows(spark, folder).collect()) == rows_of(want_artists)
    assert rows_of(feed_jobs.run_new_album_rows(spark, folder).collect()) == rows_of(want_albums)
    assert rows_of(feed_jobs.run_new_image_rows(spark, folder).collect()) == rows_of(want_images)

    first = {}
    landed = {p.page_id: p.landed_at for p in pages}
    for r in records:
        ident = (r["listener"], r["uts"], r["artist"], r["title"], r["album"], r["occurrence"])
        rank = (landed[r["page_id"]], r["page_id"], r["position"])
        if ident not in first or rank < first[ident][0]:
            first[ident] = (rank, r)
    built = feed_jobs.run_build_activity_rows(spark, folder).select(
        "listener", "uts", "artist", "title", "album", "occurrence", "mbid", "url", "artist_mbid", "album_mbid",
        "image_url", "ym", "duplicate").collect()
    expected = []
    for ident, (_, r) in first.items():
        t = datetime.datetime.fromtimestamp(r["uts"], datetime.timezone.utc)
        expected.append((*ident, r["mbid"], r["url"], r["artist_mbid"], r["album_mbid"], r["image_url"],
                         t.year * 100 + t.month, False))
    assert rows_of(built) == rows_of(expected)


@pytest.mark.parametrize("folder", folders(), ids=lambda p: os.path.basename(p))
def test_page_audit_matches_brute_force(spark, folder):
    pages = spark.read.parquet(f"{folder}/feed_pages.parquet").collect()
    expected = []
    for p in pages:
        ok, recs = brute_records(p.page_id, p.listener, p.xml)
        kinds = [r["kind"] for r in recs]
        counts = (len(kinds), kinds.count("now_playing"), kinds.count("rejected"), kinds.count("good")) if ok \
            else (None, None, None, None)
        repeat = any(q.listener == p.listener and q.xml == p.xml and (q.landed_at, q.page_id) < (p.landed_at, p.page_id)
                     for q in pages)
        expected.append((p.page_id, p.listener, ok, *counts, repeat))
    assert rows_of(feed_jobs.run_feed_page_audit(spark, folder).collect()) == rows_of(expected)


def test_lost_pages_and_the_times_to_fetch_again(spark):
    def rows(fetch, total, pages, day):
        out = []
        for n, times in pages.items():
            tracks = "".join(f'<track><artist mbid="">A</artist><name>{fetch}</name><date uts="{u}">d</date></track>' for u in times or ())
            xml = f"<page>{tracks}</page>" if times is not None else "<page><track>"
            out.append((f"landing/listener=u/{fetch}/page-{n}.xml", n, total, datetime.datetime(2020, 1, day), xml))
        return out

    files = rows("f1", 7, {1: (90, 80), 2: None, 4: (), 5: (40, 30), 7: (10,)}, 1) + rows("f2", 3, {2: (5,)}, 2) + rows("f3", 1, {1: (7,)}, 3)
    again = [(path.replace("f1", "copy"), n, total, datetime.datetime(2020, 2, 1), xml) for path, n, total, _, xml in files[:5]]
    df = spark.createDataFrame([(i, "u", *f) for i, f in enumerate(files + again)],
                               "page_id long, listener string, path string, page_number int, total_pages int, landed_at timestamp, xml string")
    got = sorted(tuple(r) for r in feed_jobs.fetch_gaps(df).collect())
    base = "landing/listener=u/"
    assert got == [("u", f"{base}f1", 2, 3, 40, 81), ("u", f"{base}f1", 6, 6, 10, 31), ("u", f"{base}f2", 1, 1, 5, None), ("u", f"{base}f2", 3, 3, None, 6)]
