"""Loads: summaries against a brute-force computation, reruns, and the loaded store's integrity."""

import os

import pytest
from pyspark.sql import functions as F

from brute import brute_records, good_plays, rejects_once_per_text
from support import data_dir, rows_of
from playlog.operators.integrity import check_integrity
from playlog.plans.ingest import load_pages
from playlog.schema import PLAY_IDENTITY
from playlog.session import scratch_path
from playlog.sources.store import import_store, load_store, read_table


def expected_summary(pages, stored_ids, marks, only_newer):
    plays = {}
    for ident, _ in good_plays(pages):
        if only_newer and ident[1] <= marks.get(ident[0], 0):
            continue
        if ident not in stored_ids:
            plays[ident] = True
    rejected = rejects_once_per_text(pages)
    listeners = set()
    for p in pages:
        ok, recs = brute_records(p.page_id, p.listener, p.xml)
        if any(r["kind"] in ("good", "rejected") for r in recs):
            listeners.add(p.listener)
    out = []
    for listener in listeners:
        mine = [i for i in plays if i[0] == listener]
        out.append((listener, len(mine), rejected.get(listener, 0), max((i[1] for i in mine), default=None)))
    return out


FOLDERS = ["sf0.001", "odd"]


def folder_of(name):
    return data_dir(name) if name != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("existing,only_newer", [(False, False), (True, False), (True, True)])
@pytest.mark.parametrize("name", FOLDERS)
def test_load_summary_matches_brute_force(spark, name, existing, only_newer):
    folder = folder_of(name)
    pages_df = read_table(spark, folder, "feed_pages")
    pages = pages_df.collect()
    root = scratch_path(spark, "test-store")
    stored, marks = set(), {}
    if existing:
        import_store(spark, folder, root)
        activity = read_table(spark, folder, "activity").select(*PLAY_IDENTITY).collect()
        stored = {tuple(r) for r in activity}
        for r in activity:
            marks[r.listener] = max(marks.get(r.listener, 0), r.uts)
    summary = load_pages(spark, pages_df, root, only_newer=only_newer)
    got = summary.select("listener", "added", "rejected", "max_uts").collect()
    assert rows_of(got) == rows_of(expected_summary(pages, stored, marks, only_newer))

    # loading the same pages again adds nothing and changes no row
    before = load_store(spark, root).activity.count()
    again = load_pages(spark, pages_df, root, only_newer=only_newer)
    assert again.agg(F.sum("added")).first()[0] == 0
    assert load_store(spark, root).activity.count() == before


def test_initial_load_store_is_consistent(spark):
    folder = folder_of("odd")
    root = scratch_path(spark, "test-store")
    load_pages(spark, read_table(spark, folder, "feed_pages"), root)
    store = load_store(spark, root)
    audit = {(r.tbl, r.rule): r.violations for r in check_integrity(store).collect()}
    assert len(audit) == 14 and all(v == 0 for v in audit.values()), audit
    ids = store.activity.select(*PLAY_IDENTITY).distinct().count()
    assert ids == store.activity.count()
    assert store.activity.where(F.col("duplicate")).count() == 0
