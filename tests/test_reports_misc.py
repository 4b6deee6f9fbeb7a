"""Zones, the recent feed, the integrity audit, sketches, the dashboard and the JSON export."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from support import data_dir, duck, rows_of
from playlog.operators import integrity, recent, sketches
from playlog.operators.zones import latest_listener_zone
from playlog.plans import dashboard, export, recent as recent_jobs
from playlog.sources.store import Store, read_table

ZONE_DDL = "listener string, tz string, set_at timestamp"


def test_latest_zone_rules(spark):
    t1, t2 = dt.datetime(2019, 1, 1), dt.datetime(2019, 2, 1)
    rows = [("a", "Europe/Berlin", t1), ("a", "utc", t2),                 # latest is invalid: UTC
            ("b", None, t2), ("b", "Asia/Tokyo", t2), ("b", "Africa/Lagos", t2),  # tie: greatest non-NULL
            ("c", "America/New York", t1), ("d", None, t1), ("e", "", t1), ("f", "GMT+25", t1),
            ("g", "UTC", t1), ("g", "UTC", t1)]
    got = {r.listener: (r.tz, r.zone) for r in latest_listener_zone(spark.createDataFrame(rows, ZONE_DDL)).collect()}
    assert got == {"a": ("utc", "UTC"), "b": ("Asia/Tokyo", "Asia/Tokyo"), "c": ("America/New York", "UTC"),
                   "d": (None, "UTC"), "e": ("", "UTC"), "f": ("GMT+25", "UTC"), "g": ("UTC", "UTC")}


PLAY_DDL = "id long, listener string, uts long, dt timestamp, title string, artist string, album string, image_id long"


def _play(i, ts, listener="u1", image_id=None):
    t = dt.datetime.fromisoformat(ts)
    return (i, listener, int(t.replace(tzinfo=dt.timezone.utc).timestamp()), t, f"T{i}", "A", "B", image_id)


def test_recent_paging_takes_the_oldest_on_the_last_page(spark):
    base = dt.datetime(2019, 5, 1)
    rows = [_play(i, (base + dt.timedelta(minutes=i)).isoformat()) for i in range(45)]
    rows.append(rows[3])  # a stored copy of one play
    plays = spark.createDataFrame(rows, PLAY_DDL)
    image = spark.createDataFrame([], "id long, url string")
    page = recent.recent_tracks(plays, image, page=2, count=20).collect()
    assert sorted(r.id for r in page) == [0, 1, 2, 3, 4]
    assert sorted(r.position for r in page) == [1, 2, 3, 4, 5]
    assert recent.recent_tracks(plays, image, page=0, count=0).count() == 0
    with pytest.raises(ValueError):
        recent.recent_tracks(plays, image, page=-1)


def test_activity_feed_labels(spark):
    now = dt.datetime(2020, 6, 21, 12, 0, 0)
    rows = [_play(1, "2020-06-21 11:59:30", image_id=7), _play(2, "2020-06-21 10:00:00"),
            _play(3, "2020-06-20 09:15:00"), _play(4, "2020-06-18 15:04:00")]
    plays = spark.createDataFrame(rows, PLAY_DDL)
    image = spark.createDataFrame([(7, "c.png")], "id long, url string")
    zones = spark.createDataFrame([("u1", "UTC")], "listener string, zone string")
    got = {r.id: r for r in recent.activity_feed(plays, image, zones, now).collect()}
    assert [got[i].age for i in (1, 2, 3, 4)] == ["just now", "2 hours ago", "9:15AM", "3:04PM"]
    assert [got[i].day_label for i in (1, 2, 3, 4)] == ["Today", "Today", "Yesterday", "Thu Jun 18 2020"]
    assert [got[i].first_of_day for i in (1, 2, 3, 4)] == [True, False, True, True]
    assert (got[1].cover, got[2].cover) == ("c.png", None)
    assert got[4].local_time == "2020-06-18 15:04:00"


def test_activity_feed_in_a_zone(spark):
    folder = data_dir("sf0.01")
    feed_rows = recent_jobs.run_recent_activity_feed(spark, folder).collect()
    per = {}
    for r in feed_rows:
        per.setdefault(r.listener, []).append(r.position)
    assert all(sorted(p) == list(range(1, len(p) + 1)) and len(p) <= 20 for p in per.values())


def test_integrity_lists_offenders(spark):
    activity = spark.createDataFrame(
        [(1, 10, 100, 200, 300), (1, 10, 100, 200, 300), (2, None, 999, None, None)],
        "id long, uts long, artist_id long, album_id long, image_id long")
    store = Store(activity=activity,
                  artist=spark.createDataFrame([(100, "A", None), (101, "A", None)], "id long, name string, mbid string"),
                  album=spark.createDataFrame([(200, "", None)], "id long, name string, mbid string"),
                  image=spark.createDataFrame([(300, ""), (300, "x")], "id long, url string"))
    audit = {(r.tbl, r.rule): r.violations for r in integrity.check_integrity(store).collect()}
    assert audit[("activity", "pk")] == 1 and audit[("activity", "uts_null")] == 1
    assert audit[("activity", "artist_fk")] == 1 and audit[("activity", "album_fk")] == 0
    assert audit[("artist", "unique")] == 1 and audit[("image", "pk")] == 1 and audit[("image", "unique")] == 0
    offenders = integrity.integrity_offenders(store).where(F.col("rule") == "artist_fk").collect()
    assert [json.loads(r.offending_key) for r in offenders] == [{"id": 2, "artist_id": 999}]


@pytest.mark.parametrize("rsd", [None, 0.01])
def test_distinct_counts(spark, rsd):
    folder = data_dir("sf0.1")
    if not os.path.isdir(folder):
        pytest.skip("no sf0.1 tables")
    activity = read_table(spark, folder, "activity")
    est = {r.artist: r.listeners for r in sketches.artist_reach(activity, rsd).collect()}
    exact = dict(duck(folder).execute("SELECT artist, count(DISTINCT listener) FROM activity GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    if rsd is None:
        assert est == {a: float(v) for a, v in exact.items()}
    else:
        # a sketch is close on average; single small groups may be off by a register collision
        assert sum(abs(est[a] - exact[a]) for a in exact) <= 0.02 * sum(exact.values())


def test_dashboard_sections(spark):
    rows = dashboard.run_tracks_dashboard(spark, data_dir("sf0.01")).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r.section, []).append(r)
    assert len(sections["clock"]) == 24
    assert sorted(r.rank for r in sections["top_tracks"]) == list(range(1, len(sections["top_tracks"]) + 1))


def test_export_documents(spark):
    docs = export.run_export_period_reports(spark, data_dir("sf0.001")).collect()
    kinds = {r.kind for r in docs}
    assert kinds == {"artists", "newArtists", "tracks", "clock", "activity"}
    clock_doc = json.loads(next(r.document for r in docs if r.kind == "clock"))
    assert clock_doc["mode"] == "month" and len(clock_doc["clock"]) == 24
    assert clock_doc["startDate"] == "2019-05-01T00:00:00Z"
    art = json.loads(next(r.document for r in docs if r.kind == "artists"))
    assert [a["rank"] for a in art["artists"]] == list(range(1, len(art["artists"]) + 1))
    assert rows_of([]) == []


def test_global_row_number_over_many_partitions(spark):
    import random

    from playlog.operators.ranking import global_row_number

    rng = random.Random(7)
    keys = [(rng.randrange(50), i) for i in range(2000)]
    rng.shuffle(keys)
    df = spark.createDataFrame(keys, "a long, b long").repartition(13)
    got = {(r.a, r.b): r.seq for r in global_row_number(df, ["a", "b"]).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert got == expected


def test_image_join_left_keeps_plays_inner_drops_them(spark):
    from playlog.operators.plays import with_image_urls

    plays = spark.createDataFrame([(1, 7), (2, None), (3, 99)], "id long, image_id long")
    image = spark.createDataFrame([(7, "a.png")], "id long, url string")
    left = {r.id: r.image_url for r in with_image_urls(plays, image).collect()}
    assert left == {1: "a.png", 2: None, 3: None}
    assert [r.id for r in with_image_urls(plays, image, how="inner").collect()] == [1]


def test_global_row_number_with_sampled_range_bounds(spark):
    from pyspark.sql import Window

    from playlog.operators.ranking import global_row_number

    # enough rows that range bounds come from a sample, not from every row
    df = spark.range(120000).select(((F.col("id") * 7919) % 120011).alias("a"), F.col("id").alias("b"))
    out = global_row_number(df.repartition(24), ["a", "b"])
    check = out.select((F.col("seq") == F.row_number().over(Window.orderBy("a", "b"))).alias("ok"))
    assert check.where(~F.col("ok")).count() == 0
    assert out.count() == 120000
