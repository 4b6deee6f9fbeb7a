"""Repeat detection: worked cases, bucket-width invariance and a brute-force check."""

import pytest

from support import data_dir, rows_of
from playlog.operators import duplicates

PLAY_DDL = "id long, listener string, uts long, title string, artist string, album string"


def plays(spark, rows, listener="u1"):
    """Plays given as (id, title, uts); same artist and album unless the title says otherwise."""
    data = [(i, listener, uts, title, "Art", "Alb") for i, title, uts in rows]
    return spark.createDataFrame(data, PLAY_DDL)


def marked(df, **kw):
    return sorted(r.id for r in duplicates.duplicate_marks(df, **kw).collect())


CASES = [
    ([(1, "A", 0), (2, "A", 5)], [2]),              # the threshold is inclusive
    ([(1, "A", 0), (2, "A", 6)], []),               # just outside
    ([(1, "A", 0), (2, "A", 4), (3, "A", 8)], [2, 3]),  # runs chain
    ([(1, "A", 0), (2, "B", 1), (3, "A", 2)], []),  # only neighbours count
    ([(1, "A", 0), (2, "A", 0)], [2]),              # same second: the higher id
    ([(1, "A", 86399), (2, "A", 86401)], [2]),      # across a bucket boundary
]


@pytest.mark.parametrize("rows,expected", CASES)
@pytest.mark.parametrize("bucket", [6, 7, 60, 3600, 86400])
def test_worked_cases(spark, rows, expected, bucket):
    assert marked(plays(spark, rows), threshold=5, bucket=bucket) == expected


def test_album_listener_and_since(spark):
    df = spark.createDataFrame([(1, "u1", 0, "A", "Art", "X"), (2, "u1", 3, "A", "Art", "Y"),
                                (3, "u1", 10, "A", "Art", "Y"), (4, "u2", 12, "A", "Art", "Y")], PLAY_DDL)
    assert marked(df) == []
    df2 = plays(spark, [(1, "A", 0), (2, "A", 3)])
    assert marked(df2, since=1) == []


def test_null_equals_null_and_copies(spark):
    df = spark.createDataFrame([(1, "u1", 0, None, "Art", None), (2, "u1", 2, None, "Art", None),
                                (2, "u1", 2, None, "Art", None)], PLAY_DDL)
    got = duplicates.duplicate_marks(df).collect()
    assert [(r.id, r.prev_id, r.gap) for r in got] == [(2, 1, 2)]
    summary = duplicates.duplicate_summary(df).first()
    assert (summary.checked, summary.found, summary.percent) == (2, 1, 50.0)


def test_empty_summary_percent_is_null(spark):
    s = duplicates.duplicate_summary(spark.createDataFrame([], PLAY_DDL)).first()
    assert (s.checked, s.found, s.percent) == (0, 0, None)


def brute_force(rows, since, threshold):
    by = {}
    for r in {r.id: r for r in rows}.values():
        if r.uts >= since:
            by.setdefault(r.listener, []).append(r)
    out = []
    for ps in by.values():
        ps.sort(key=lambda r: (r.uts, r.id))
        for a, b in zip(ps, ps[1:]):
            if (a.title, a.artist, a.album) == (b.title, b.artist, b.album) and b.uts - a.uts <= threshold:
                out.append((b.id, b.listener, b.uts, a.id, b.uts - a.uts))
    return out


@pytest.mark.parametrize("bucket", [6, 600, 86400])
def test_matches_brute_force_on_store(spark, bucket):
    activity = spark.read.parquet(f"{data_dir('sf0.01')}/activity.parquet")
    rows = activity.select("id", "listener", "uts", "title", "artist", "album").collect()
    got = duplicates.duplicate_marks(activity, since=0, threshold=5, bucket=bucket).collect()
    assert rows_of(got) == rows_of(brute_force(rows, 0, 5))
