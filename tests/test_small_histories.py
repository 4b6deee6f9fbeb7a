"""Reports and loads on small histories made up for these tests."""

import json
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from playlog.functions.time import local_midnight_column, local_wall_time
from playlog.functions.zones import zone_ids
from playlog.operators import charts, reports
from playlog.operators.dimensions import play_ids
from playlog.operators.recent import newest_plays, plays_by_hour, recent_tracks
from playlog.operators.zones import with_zone_at_play
from playlog.plans.duplicates import flag_duplicates, flag_near, plays_near
from playlog.plans.export import export_period_reports
from playlog.plans.ingest import load_pages
from playlog.schema import ACTIVITY_DDL, FEED_PAGES_DDL, IMAGE_DDL
from playlog.session import prepare, scratch_path
from playlog.sources import export, feed
from playlog.sources.store import initialise_store, load_store, table_path, write_activity
from playlog.streaming import ingest_stream


def seconds(day: str) -> int:
    return int(datetime.fromisoformat(day).replace(tzinfo=timezone.utc).timestamp())


def plays(spark, rows):
    """(listener, day, artist, title) per play."""
    out = []
    for i, (listener, day, artist, title) in enumerate(rows):
        uts = seconds(day)
        when = datetime.fromtimestamp(uts, timezone.utc)
        out.append((i + 1, uts, when, title, "", "", artist, sum(map(ord, artist)), "", 1, 7, None, listener, 1,
                    when.year * 100 + when.month))
    return spark.createDataFrame(out, ACTIVITY_DDL)


@pytest.fixture(scope="module")
def image(spark):
    prepare(spark)
    return spark.createDataFrame([(7, "cover")], IMAGE_DDL)


HISTORY = ([("ann", f"2019-05-0{d}", "New", "a") for d in range(1, 6)]
           + [("ann", "2019-04-30 23:59:59", "Old", "b")] + [("ann", f"2019-05-1{d}", "Old", "b") for d in range(5)]
           + [("ann", f"2019-05-2{d}", "Few", "c") for d in range(2)])


def test_new_artists_leave_out_those_played_a_second_before(spark, image):
    activity = plays(spark, HISTORY)
    got = charts.top_new_artists(activity, image, "2019-05-01", "2019-06-01").collect()
    assert [(r["rank"], r.artist, r.plays, r.urls) for r in got] == [(1, "New", 5, ["cover"])]
    found = charts.new_among_top_artists(activity.where("ym = 201905"), activity, image, "2019-05-01", "2019-06-01")
    assert {r.artist for r in found.collect()} == {"New", "Few"}


def test_discoveries_hold_first_plays_of_the_range(spark, image):
    found = reports.artists_discovered_since(plays(spark, HISTORY), "2019-05-01", more_than=4).collect()
    assert [r.artist for r in found] == ["New"]


def test_long_lists_agree_with_short_ones(spark, image):
    activity = plays(spark, [("ann", f"2019-05-{1 + i % 28:02d} 00:{i % 60:02d}:{i // 60:02d}", f"x{i}", "t") for i in range(1500)])
    short = charts.top_artists(activity, image, 900).collect()
    long = charts.top_artists(activity, image, 1200).collect()
    assert len(long) == 1200 and long[:900] == short
    deep = recent_tracks(activity, image, page=60, by=["listener"])
    assert deep.count() == 20
    assert "WindowGroupLimit" in deep._jdf.queryExecution().executedPlan().toString()


def test_a_deep_page_equals_a_plain_ordering(spark):
    rng = random.Random(3)
    rows = [(i, name, datetime(2019, 1, 30) + timedelta(minutes=rng.randrange(6000))) for i, name in enumerate(rng.choices("aaab", k=500))]
    df = spark.createDataFrame(rows + rows[::9], "id long, listener string, dt timestamp").withColumn("ym", F.year("dt") * 100 + F.month("dt"))
    for by, first, last in ((["listener"], 95, 130), ([], 1, 7), ([], 200, 460), ([], 495, 520)):
        deep, plain = plays_by_hour(df, first, last, by), newest_plays(df, first, last, by)
        key = [*by, "position", "id"]
        assert sorted(map(tuple, deep.select(*key).collect())) == sorted(map(tuple, plain.select(*key).collect()))


@pytest.mark.parametrize("bucket", [60, 3600, 10**8])
def test_each_play_takes_the_zone_of_its_time(spark, bucket):
    rng, start = random.Random(4), datetime(2019, 1, 1)
    plays = [(i, rng.choice("ab"), start + timedelta(seconds=rng.randrange(20_000))) for i in range(200)]
    choices = [("a", start + timedelta(seconds=rng.randrange(20_000)), f"z{i}") for i in range(12)] + [("a", plays[0][2], "same")]
    got = with_zone_at_play(spark.createDataFrame(plays, "id long, listener string, dt timestamp"),
                            spark.createDataFrame(choices, "listener string, set_at timestamp, zone string"), bucket)
    want = {i: max(((at, z) for who, at, z in choices if who == name and at <= dt), default=(0, "UTC"))[1] for i, name, dt in plays}
    assert {r.id: r.zone for r in got.collect()} == want and got.count() == len(plays)


def test_only_the_surroundings_of_new_plays_are_checked_again(spark):
    rows = plays(spark, [("ann", "2018-03-05 10:00:00", "A", "t"), ("ann", "2018-03-05 10:00:03", "A", "t"), ("ann", "2018-03-05 23:00:00", "A", "t"),
                         ("bob", "2018-03-05 10:00:04", "A", "t"), ("ann", "2018-07-01 00:00:00", "A", "t"), ("ann", "2019-02-05 10:00:00", "A", "t")])
    late = spark.createDataFrame([("ann", seconds("2018-03-05 10:00:01")), ("ann", seconds("2018-06-30 23:59:58"))], "listener string, uts long")
    assert sorted(r.id for r in plays_near(rows, late, 5).collect()) == [1, 2, 5]
    root = scratch_path(spark, "near")
    initialise_store(spark, root)
    write_activity(rows, root)
    flag_near(spark, root, late, 5)
    assert [r.id for r in load_store(spark, root).activity.where("duplicate").collect()] == [2]


def test_new_ids_avoid_those_of_the_month(spark):
    new = plays(spark, [("ann", "2018-03-05", "A", "t"), ("ann", "2018-04-05", "A", "t")]).drop("id")
    first = {r.uts: r.id for r in play_ids(new, new.limit(0).withColumn("id", F.lit(0).cast("long"))).collect()}
    taken = spark.createDataFrame([(first[seconds("2018-03-05")],)], "id long")
    again = {r.uts: r.id for r in play_ids(new, taken).collect()}
    assert [again[u] == first[u] for u in sorted(first)] == [False, True]
    assert all((i >> 52) % 4096 == (2018 * 12 + m) % 4096 for i, m in zip([again[u] for u in sorted(again)], (3, 4)))


def page(spark, tracks: str, tail: str = "", page_id: int = 1):
    xml = f'<page user="u" number="1" pages="1" total="1">{tracks}</page>{tail}'
    return spark.createDataFrame([(page_id, "ann", "p", datetime(2020, 1, 1), 1, 1, xml)], FEED_PAGES_DDL)


def track(uts: str, artist: str = "A", title: str = "t") -> str:
    return (f'<track><artist mbid="">{artist}</artist><name>{title}</name><mbid/><album mbid=""> </album><url>u</url>'
            f'<date uts="{uts}">d</date></track>')


def records(pages):
    return feed.page_records(feed.parse_pages(pages)).orderBy("position").collect()


def test_blank_text_is_kept_and_odd_times_are_rejected(spark, image):
    got = records(page(spark, track("1557000000", "  ") + track("1557000000&#10;") + track("99999999999999")))
    assert [(r.kind, r.artist, r.album) for r in got][0] == ("good", "  ", " ")
    assert [r.reason for r in got[1:]] == [feed.REJECT_BAD_UTS, feed.REJECT_FAR_UTS]


def test_long_runs_of_blanks_do_not_end_the_parser(spark, image):
    blanks = " \n" * 50_000
    got = records(page(spark, track("1557000000", blanks), blanks))
    assert [(r.kind, r.artist) for r in got] == [("good", blanks)]
    assert not feed.parse_pages(page(spark, track("1557000000"), blanks + "<")).first().well_formed


def test_text_comes_back_as_it_was_written(spark, image):
    private = "\ue000"
    album = f'<album mbid=""><![CDATA[ ]]></album><image size="small">  </image><image size="large"> {private} </image>'
    one = f'<track><artist mbid=""><![CDATA[  ]]></artist><name> </name>{album}<date uts="5">d</date></track>'
    two = f'<track><artist mbid="">{private}Band</artist><name>{private}</name><image size="small">  </image><date uts="6">d</date></track>'
    got = records(page(spark, one + two))
    assert [(r.artist, r.album, r.image_url) for r in got] == [("  ", " ", f" {private} "), (f"{private}Band", "", "  ")]
    assert got[1].title == private


@pytest.mark.parametrize("inside", ["<!-- </page> -->", "<track><name><![CDATA[</page>]]></name></track>", "<?note </page> ?>"])
def test_a_closing_tag_that_is_no_markup_changes_nothing(spark, image, inside):
    rows = page(spark, inside + track("1557000000"))
    assert feed.parse_pages(rows).first().well_formed and records(rows)[-1].uts == 1557000000


@pytest.mark.parametrize("xml, fine", [("<page/>", True), ('<page user="a>b/" />\n', True), ("<page/><page/>", False), ("", False)])
def test_pages_without_records(spark, image, xml, fine):
    rows = page(spark, "").withColumn("xml", F.lit(xml))
    assert feed.parse_pages(rows).first().well_formed is fine and records(rows) == []


@pytest.mark.parametrize("tail, fine", [("", True), ("\n<!-- end -->", True), ("<junk/>", False), ("<page", False), ("<page></page>", False)])
def test_nothing_may_follow_the_root(spark, image, tail, fine):
    assert feed.parse_pages(page(spark, track("1557000000"), tail)).first().well_formed is fine


def test_files_are_parsed_once_and_not_shuffled(spark, image):
    rows = feed.page_records(feed.parse_pages(page(spark, track("1557000000"))))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_xml") == 1 and "xml" not in "".join(x for x in plan.splitlines() if "Exchange" in x)


def test_a_load_beside_a_store_writes_only_what_it_lacks(spark, image):
    given, root = scratch_path(spark, "given"), scratch_path(spark, "new")
    load_pages(spark, page(spark, track("1557000000")), given)
    summary = load_pages(spark, page(spark, track("1557000000") + track("1557000100"), page_id=2), root, base=given)
    assert [(r.added, r.rejected) for r in summary.collect()] == [(1, 0)]
    assert [r.uts for r in load_store(spark, root).activity.collect()] == [1557000100]
    assert load_store(spark, root).artist.count() == 0 and load_store(spark, given).activity.count() == 1


def test_flags_count_and_leave_other_months_alone(spark, image):
    root = scratch_path(spark, "flag")
    initialise_store(spark, root)
    write_activity(plays(spark, [("ann", "2019-01-05", "A", "t"), ("ann", "2019-02-05 00:00:00", "A", "t"),
                                 ("ann", "2019-02-05 00:00:03", "A", "t"), ("ann", "2019-03-05", "A", "t")]), root)

    def files(month):
        return {r[0] for r in spark.read.parquet(f"{table_path(root, 'activity')}/ym={month}").select("_metadata.file_path").collect()}

    before = {m: files(m) for m in (201901, 201902, 201903)}
    assert flag_duplicates(spark, root, since=seconds("2019-01-01")) == 1
    assert [files(m) == before[m] for m in before] == [True, False, True]
    assert flag_duplicates(spark, root, since=seconds("2019-01-01")) == 1


def test_stream_reads_listener_names_and_flags_after_a_stop(spark, image):
    landing, root = scratch_path(spark, "landing"), scratch_path(spark, "stream")
    for i, name in enumerate(("a b", "p+q")):
        text = page(spark, track(str(1557000000 + i)) + track(str(1557000003 + i))).select("xml")
        text.coalesce(1).write.text(f"{landing}/listener={name}")
    # the first run stops before it flags, as after a crash; a new progress folder makes it read the files again
    ingest_stream(spark, landing, root, scratch_path(spark, "one"), pattern="*.txt").awaitTermination()
    ingest_stream(spark, landing, root, scratch_path(spark, "two"), threshold=5, pattern="*.txt").awaitTermination()
    rows = load_store(spark, root).activity.collect()
    assert {r.listener for r in rows} == {"a b", "p+q"} and len(rows) == 4
    assert sorted(r.uts for r in rows if r.duplicate) == [1557000003, 1557000004]


def test_all_zones_that_spark_converts_are_valid(spark):
    assert {"EST", "HST", "MST", "UTC", "Europe/Berlin", "ROC", "Factory"} <= set(zone_ids(spark))
    rows = spark.createDataFrame([("ROC",), ("Factory",), ("Asia/Tokyo",)], "zone string")
    noon = F.lit("2019-01-01 12:00:00").cast("timestamp")
    got = rows.select(F.hour(local_wall_time(noon, F.col("zone"))), F.hour(local_midnight_column(date(2019, 1, 2), F.col("zone")))).collect()
    assert [tuple(r) for r in got] == [(20, 16), (12, 0), (21, 15)]


def test_export_writes_five_plain_documents_per_listener(spark, image):
    path = scratch_path(spark, "export")
    activity = plays(spark, HISTORY + [("bob", "2018-01-01", "Old", "b")])
    export_period_reports(activity, image, path, as_of="2019-06-15")
    docs = {(r.kind, r.listener): json.loads(r.document) for r in export.read_documents(spark, path).collect()}
    assert {k for k, _ in docs} == {"artists", "newArtists", "tracks", "clock", "activity"} and len(docs) == 10
    assert docs["artists", "ann"]["artists"][0] == {"rank": 1, "artist": "New", "count": 5, "urls": ["cover"]}
    assert docs["newArtists", "ann"]["newArtists"][0]["artist"] == "New"
    assert docs["tracks", "bob"]["tracks"] == [] and docs["tracks", "bob"]["startDate"] == "2019-05-01T00:00:00Z"
    assert len(docs["activity", "bob"]["activity"]) == 1
