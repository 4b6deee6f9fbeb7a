"""Property tests on random small histories built here: repeat marks and top-k ranks."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from support import rows_of
from playlog.operators import duplicates
from playlog.operators.ranking import top_n

PLAY_DDL = "id long, listener string, uts long, title string, artist string, album string"

play = st.tuples(
    st.sampled_from(["u1", "u2"]),
    st.integers(min_value=0, max_value=40),
    st.sampled_from(["A", "B", None]),
    st.sampled_from(["X", None]),
    st.sampled_from(["L", "", None]),
)


def brute(rows, since, threshold):
    by = {}
    for r in {r[0]: r for r in rows}.values():
        if r[2] >= since:
            by.setdefault(r[1], []).append(r)
    out = []
    for ps in by.values():
        ps.sort(key=lambda r: (r[2], r[0]))
        for a, b in zip(ps, ps[1:]):
            if a[3:] == b[3:] and b[2] - a[2] <= threshold:
                out.append((b[0], b[1], b[2], a[0], b[2] - a[2]))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(plays=st.lists(play, min_size=0, max_size=30), copies=st.lists(st.integers(0, 29), max_size=4),
       since=st.integers(0, 10), threshold=st.integers(0, 6), bucket=st.integers(1, 20))
def test_repeat_marks_match_brute_force(spark, plays, copies, since, threshold, bucket):
    rows = [(i, *p) for i, p in enumerate(plays)]
    rows += [rows[c] for c in copies if c < len(rows)]
    df = spark.createDataFrame(rows, PLAY_DDL)
    got = duplicates.duplicate_marks(df, since=since, threshold=threshold, bucket=bucket).collect()
    assert rows_of(got) == rows_of(brute(rows, since, threshold))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(counts=st.dictionaries(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.sampled_from(["a", "b", "c", "d", None])),
                              st.integers(1, 5), max_size=15), n=st.integers(0, 4))
def test_grouped_top_n_keeps_first_n_in_order(spark, counts, n):
    rows = [(g, k, v) for (g, k), v in counts.items()]
    df = spark.createDataFrame(rows, "g string, k string, v long")
    got = top_n(df, [F.col("v").desc(), F.col("k").asc_nulls_first()], n, by=["g"]).collect()
    expected = []
    for g in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1] is not None, r[1] or ""))
        expected += [(g, k, v, i + 1) for i, (_, k, v) in enumerate(mine) if i < n]
    assert sorted((r.g, r.k or "", r.v, r.rank) for r in got) == sorted((g, k or "", v, i) for g, k, v, i in expected)
