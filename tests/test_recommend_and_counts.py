"""Recommended artists and the stored monthly summary, on tables and on small histories made up for these tests."""

import os
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from support import data_dir
from playlog.operators.recommend import best_likeness, first_absent, recommend_artists
from playlog.plans.artists import run_recommend_artists
from playlog.plans.ingest import load_pages, stored_rows
from playlog.plans.monthly import COUNTS_COLUMNS, monthly_counts, read_monthly_counts, refresh_monthly_counts, run_refresh_monthly_counts
from playlog.session import scratch_path
from playlog.sources.store import read_table


def test_the_first_absent_places(spark):
    rng = random.Random(3)
    knows = {"none of the first": {9, 12}, "all": set(range(1, 13)), "all but one": set(range(1, 13)) - {5},
             **{f"r{i}": set(rng.sample(range(1, 13), rng.randint(1, 12))) for i in range(20)}}
    df = spark.createDataFrame([(who, p) for who, places in knows.items() for p in places], "listener string, place long")
    got = {}
    for r in first_absent(df, 12, 4).collect():
        got.setdefault(r.listener, []).append(r.place)
    want = {who: [p for p in range(1, 13) if p not in places][:4] for who, places in knows.items()}
    assert {who: sorted(p) for who, p in got.items()} == {who: p for who, p in want.items() if p}


def plain_recommendations(knows, n, neighbours):
    """Every artist scored for every listener."""
    fans = {}
    for who, artists in knows.items():
        for a in artists:
            fans.setdefault(a, set()).add(who)
    alike = {}
    for a in fans:
        near = [(-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), -len(fans[a] & fans[b]), b) for b in fans if b != a and fans[a] & fans[b]]
        alike[a] = {b: -s for s, _, b in sorted(near)[:neighbours]}
    out = {}
    for who, artists in knows.items():
        scores = [(-round(sum(alike[a].get(b, 0) for a in artists) / len(artists) + len(fans[b]) / len(knows), 9), -len(fans[b]), b)
                  for b in fans if b not in artists]
        for rank, (score, _, b) in enumerate(sorted(scores)[:n], 1):
            out[who, rank] = b, pytest.approx(-score, abs=2e-9)
    return out


@pytest.mark.parametrize("neighbours", [2, 50])
def test_recommendations_rank_every_artist(spark, neighbours):
    rng = random.Random(4)
    names = [f"a{i}" for i in range(30)] + ["", " "]
    knows = {f"l{i}": set(rng.sample(names, rng.randint(1, 25))) for i in range(12)} | {"all": set(names), "most": set(names[2:])}
    rows = [(who, a) for who, artists in knows.items() for a in artists]
    plays = spark.createDataFrame(rows + rows[::5] + [("l1", None), ("nothing named", None)], "listener string, artist string")
    got = {(r.listener, r.rank): (r.artist, r.score) for r in recommend_artists(plays, 6, neighbours).collect()}
    assert got == plain_recommendations(knows, 6, neighbours)


@pytest.mark.parametrize("listeners, artists", [(4, 7), (1000, 1000)])
def test_likeness_adds_up_in_blocks(spark, listeners, artists):
    """Blocks lose none of a listener's best artists, and the others don't become rows."""
    rng = random.Random(5)
    knows = {f"l{i}": rng.sample(range(1, 41), rng.randint(1, 39)) for i in range(15)}
    alike = {(own, place): rng.random() for own in range(1, 41) for place in rng.sample(range(1, 41), 20) if place != own}
    share = {place: rng.random() for place in range(1, 41)}
    got = {}
    for r in best_likeness(spark.createDataFrame([(who, p) for who, places in knows.items() for p in places], "listener string, place long"),
                           spark.createDataFrame([(*k, v) for k, v in alike.items()], "own long, place long, similarity double"),
                           spark.createDataFrame(list(share.items()), "place long, share double"), 3, listeners, artists).collect():
        got.setdefault(r.listener, {})[r.place] = r.likeness
    for who, places in knows.items():
        want = {p: sum(alike.get((own, p), 0) for own in places) for p in share if p not in places}
        best = sorted((p for p in want if want[p]), key=lambda p: -want[p] / len(places) - share[p])[:3]
        found = got.get(who, {})
        assert set(best) <= set(found) and len(found) <= 3 * (40 // artists + 1)
        assert found == {p: pytest.approx(want[p]) for p in found}


def test_no_plays_no_recommendations(spark):
    assert recommend_artists(spark.createDataFrame([], "listener string, artist string")).collect() == []


def test_recommended_artists_are_taken_up_more_often_than_others(spark):
    folder = data_dir("sf0.1")
    plays = read_table(spark, folder, "activity").select("listener", "artist", (F.col("uts") >= 1577836800).alias("later")).distinct().collect()
    before, after = {}, {}
    for r in plays:
        (after if r.later else before).setdefault(r.listener, set()).add(r.artist)
    everything = set().union(*before.values())
    picks = {}
    for r in run_recommend_artists(spark, folder).collect():
        picks.setdefault(r.listener, []).append(r.artist)
    hits = chance = total = 0
    for who, known in before.items():
        lacks = everything - known
        assert len(set(picks.get(who, ())) & lacks) == min(10, len(lacks)) == len(picks.get(who, ()))
        if len(lacks) >= 100:
            hits += len(set(picks[who]) & after.get(who, set()))
            chance += 10 * len(lacks & after.get(who, set())) / len(lacks)
            total += 1
    assert total > 100 and hits > 2.5 * chance


def as_dict(df):
    rows = df.select(*COUNTS_COLUMNS).collect()
    assert len({tuple(r)[:3] for r in rows}) == len(rows)
    return {tuple(r)[:3]: tuple(r)[3:] for r in rows}


def month_files(path):
    """The data files of each month of a summary."""
    return {d: sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")) for d in os.listdir(path) if d.startswith("ym=")}


def local(path):
    return path.removeprefix("file:")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_a_load_keeps_the_summary_equal_to_a_fresh_count(spark, name):
    folder = data_dir(name)
    activity = read_table(spark, folder, "activity")
    pages = read_table(spark, folder, "feed_pages")
    root, path = scratch_path(spark, "test-store"), scratch_path(spark, "test-counts")
    refresh_monthly_counts(spark, activity, path)
    before = month_files(local(path))
    load_pages(spark, pages, root, base=folder, monthly_counts=path)
    plays = {}
    for r in stored_rows(spark, root, folder).activity.collect():
        plays[r.id] = (r.listener, int(datetime.fromtimestamp(r.uts, timezone.utc).strftime("%Y%m")), r.artist), bool(r.duplicate)
    want = {}
    for key, flag in plays.values():
        n, flagged = want.get(key, (0, 0))
        want[key] = n + 1, flagged + flag
    assert as_dict(read_monthly_counts(spark, path)) == want == as_dict(run_refresh_monthly_counts(spark, folder))

    after = month_files(local(path))
    added = {f"ym={r.ym}" for r in read_table(spark, root, "activity").select("ym").distinct().collect()}
    assert {m for m in after if after[m] != before.get(m)} == added
    load_pages(spark, pages, root, base=folder, monthly_counts=path)
    assert month_files(local(path)) == after


def test_a_lost_month_and_new_flags_are_counted_again(spark):
    rows = [(1, "x", 202001, "A", None), (2, "x", 202001, "A", True), (2, "x", 202001, "A", True), (3, "y", 202002, None, False)]
    ddl = "id long, listener string, ym int, artist string, duplicate boolean"
    path = scratch_path(spark, "test-counts")
    assert refresh_monthly_counts(spark, spark.createDataFrame(rows[:3], ddl), path) == [202001]
    # as if the refresh after the load of February had failed
    later = spark.createDataFrame([*rows, (4, "y", 202001, "a", None)], ddl)
    assert refresh_monthly_counts(spark, later, path, [202002]) == [202002]
    assert refresh_monthly_counts(spark, later, path, [202001, 202002]) == [202001]
    assert as_dict(read_monthly_counts(spark, path)) == as_dict(monthly_counts(later)) == {
        ("x", 202001, "A"): (2, 1), ("y", 202001, "a"): (1, 0), ("y", 202002, None): (1, 0)}
    assert refresh_monthly_counts(spark, later, path) == []


def test_an_empty_store_has_an_empty_summary(spark):
    nothing = spark.createDataFrame([], "id long, listener string, ym int, artist string, duplicate boolean")
    path = scratch_path(spark, "test-counts")
    for _ in range(2):
        assert refresh_monthly_counts(spark, nothing, path, [202001]) == []
        assert read_monthly_counts(spark, path).collect() == []
