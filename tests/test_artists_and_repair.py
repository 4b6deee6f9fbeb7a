"""Similar artists, sessions, artist groups and store repair on small histories made up for these tests."""

import random
import unicodedata
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from playlog.operators.ids import natural_hash, with_unused_ids
from playlog.operators.integrity import check_integrity
from playlog.operators.sessions import listening_sessions
from playlog.operators.similar import shared_listeners, similar_artists
from playlog.operators.unify import connected_groups, unify_artists
from playlog.plans.repair import described_plays, merge_replays, repair_store
from playlog.schema import ACTIVITY_DDL, ALBUM_DDL, ARTIST_DDL, IMAGE_DDL
from playlog.session import prepare, scratch_path
from playlog.sources.store import Store


def test_a_long_list_of_artists_is_paired_in_blocks(spark):
    rng = random.Random(0)
    knows = {"much": set(range(60)), "some": set(rng.sample(range(60), 12)), "one": {7}}
    df = spark.createDataFrame([(name, a) for name, artists in knows.items() for a in artists], "listener string, artist long")
    want = {}
    for artists in knows.values():
        for a in artists:
            for b in artists:
                if a < b:
                    want[a, b] = want.get((a, b), 0) + 1
    got = {(r.a, r.b): r.shared for r in shared_listeners(df, block=7).collect()}
    assert got == want


def test_similar_artists_in_blocks_keep_every_tie(spark):
    rng = random.Random(2)
    fans = {f"a{i:02}": set(rng.sample(range(9), rng.randint(1, 5))) for i in range(40)}
    plays = spark.createDataFrame([(f"l{who}", a) for a, whos in fans.items() for who in whos], "listener string, artist string")
    want = {}
    for a in fans:
        near = [(-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), -len(fans[a] & fans[b]), b) for b in fans if b != a and fans[a] & fans[b]]
        want |= {(a, rank): (b, -shared, -s) for rank, (s, shared, b) in enumerate(sorted(near)[:4], 1)}
    for block in (7, 4096):
        got = similar_artists(plays, 4, block)
        assert {(r.artist, r.rank): (r.similar_artist, r.shared, r.similarity) for r in got.collect()} == want


def test_pairs_met_are_counted_not_listed(spark):
    """Rows between the steps grow with what listeners know and with artists, not with pairs of artists."""
    known = spark.range(30).selectExpr("cast(id % 3 as string) as listener").distinct().crossJoin(spark.range(500).withColumnRenamed("id", "artist"))
    assert shared_listeners(known, nearest=3).count() < 500 * 6 < shared_listeners(known).count() == 500 * 499 // 2


def test_sessions_do_not_depend_on_the_bucket(spark):
    rng, rows, now = random.Random(1), [], -5000
    for i in range(400):
        now += rng.choice((0, 1, 40, 99, 100, 101, 900))
        rows.append((i, rng.choice("xxxxy"), now, rng.choice(("A", "B", None))))
    df = spark.createDataFrame(rows + rows[::7], "id long, listener string, uts long, artist string")
    want = []
    for name in "xy":
        plays = sorted((u, i, a) for i, who, u, a in rows if who == name)
        sittings = [[plays[0]]]
        for p in plays[1:]:
            sittings.append([p]) if p[0] - sittings[-1][-1][0] > 100 else sittings[-1].append(p)
        want += [(name, s[0][0], s[-1][0], len(s), len({a for _, _, a in s} - {None})) for s in sittings]
    for bucket in (1, 150, 1000, 10**7):
        got = listening_sessions(df, pause=100, bucket=bucket).withColumns({c: F.unix_seconds(c) for c in ("start_dt", "end_dt")})
        assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_long_chains_of_shared_values_join_up(spark):
    rows = [(i * 37 % 101, f"v{i}") for i in range(101)] + [(i * 37 % 101, f"v{i + 1}") for i in range(100)] + [(500, "w"), (400, "w"), (600, "alone")]
    got = {r.id: r.root for r in connected_groups(spark.createDataFrame(rows, "id long, value string")).collect()}
    assert got == {**{i: 0 for i in range(101)}, 400: 400, 500: 400, 600: 600}


ARTISTS = [(1, "Straße", None), (2, " STRASSE\n", "m1"), (3, "Other", "m1"), (4, "Café", None), (5, "CAFÉ", ""), (6, "Cafe", ""),
           (7, "", None), (8, "  ", None), (9, "A  B", "m2"), (10, "a b", None), (11, None, "m2"), (12, "ΑΣ", None), (13, "ας", None)]


@pytest.mark.parametrize("change", [str, str.upper, str.lower, lambda s: unicodedata.normalize("NFD", s)])
def test_spellings_of_one_artist_are_one_group(spark, change):
    artist = spark.createDataFrame([(i, name and change(name), mbid) for i, name, mbid in ARTISTS], ARTIST_DDL)
    plays = spark.createDataFrame([(1, 3), (1, 3), (2, 2), (3, 2), (4, 5), (5, None)], "id long, artist_id long")
    got = {r.id: r.main_id for r in unify_artists(artist, plays).collect()}
    assert got == {1: 2, 2: 2, 3: 2, 4: 5, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 9, 12: 12, 13: 12}


def test_clashing_hashes_get_ids_of_their_own(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "name string")
    taken = spark.createDataFrame([(0,), (0,), (3,)], "id long")
    # a made-up hash that clashes: everyone gets 0 first, then the attempt's number
    got = with_unused_ids(rows, ["name"], taken, lambda attempt: F.lit(attempt).cast("long")).collect()
    assert {r.name: r.id for r in got} == {"a": 1, "b": 2, "c": 4, "d": 5}
    first = with_unused_ids(rows, ["name"], taken, natural_hash(["name"], "x")).collect()
    assert len({r.id for r in first}) == 4


def damaged(spark):
    """A store with replays, copies, doubled dimension rows and keys that lead nowhere."""
    prepare(spark)

    def play(i, uts, artist, artist_id, album="LP", album_id=20, image_id=30, flag=None):
        when = datetime.fromtimestamp(uts, timezone.utc)
        return i, uts, when, "t", "", "", artist, artist_id, album, album_id, image_id, flag, "ann", 1, when.year * 100 + when.month

    plays = [play(5, 100, "A", 10), play(4, 100, "A", 11, flag=True), play(4, 100, "A", 11, flag=True), play(6, 200, "A", 99), play(7, 300, "New", 98),
             play(8, 400, None, 97), play(9, 500, "A", None, image_id=77), play(12, 600, "B", 12, "Gone", 55, None), play(13, 700, "New", 10, image_id=31)]
    artist = [(10, "A", "m2"), (11, "A", "m2"), (12, "B", None), (14, "A", "m1"), (15, None, "m3"), (12, "C", None)]
    return Store(spark.createDataFrame(plays, ACTIVITY_DDL), spark.createDataFrame(artist, ARTIST_DDL),
                 spark.createDataFrame([(20, "LP", None)], ALBUM_DDL), spark.createDataFrame([(30, "u"), (31, "u"), (32, None)], IMAGE_DDL))


def test_a_repaired_store_keeps_every_rule_and_stays_as_it_is(spark):
    store = damaged(spark)
    assert sum(r.violations > 0 for r in check_integrity(store).collect()) >= 8
    once = repair_store(spark, store, scratch_path(spark, "once"))
    assert {r.violations for r in check_integrity(once).collect()} == {0}
    got = {r.id: tuple(r)[1:] for r in described_plays(once).collect()}
    lp = ("LP", None)
    assert got == {4: (True, "A", "m2", *lp, "u"), 6: (False, "A", "m1", *lp, "u"), 7: (False, "New", None, *lp, "u"), 8: (False, None, None, *lp, "u"),
                   9: (False, None, None, *lp, None), 12: (False, "B", None, "Gone", None, None), 13: (False, "A", "m2", *lp, "u")}
    twice = repair_store(spark, once, scratch_path(spark, "twice"))
    for name in ("activity", "artist", "album", "image"):
        assert sorted(map(repr, getattr(once, name).collect())) == sorted(map(repr, getattr(twice, name).collect()))


def test_replays_merge_where_plays_lie_by_time(spark):
    """Plays move once, to a range of time: the repaired months are written from there."""
    merged = merge_replays(damaged(spark).activity)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning(uts") == 1
    assert sorted(r.id for r in merged.collect()) == [4, 6, 7, 8, 9, 12, 13]
