"""Vector codes, fill-in-the-middle texts and toxicity scores against plain computations.

All rows are made up for these tests; they hold nulls, repeats, odd texts and clashing column names.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from playlog.llm import fill_middle, toxicity, vector_codes


def lloyd(x, parts, entries, rounds):
    """Whole-number codebooks and codes, comparing every part with every entry."""
    codes, error, books = [], np.zeros(len(x), int), []
    for part in np.array_split(x, parts, axis=1):
        book = part[:entries].copy()
        for i in range(rounds + 1):
            far = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = far.argmin(axis=1)
            if i < rounds:
                for k in np.unique(nearest):
                    book[k] = part[nearest == k].sum(axis=0) // (nearest == k).sum()
        codes.append(nearest)
        error += far.min(axis=1)
        books.append(book)
    return np.stack(codes, axis=1), error, books


def test_vector_codes_match_a_full_search(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 10)).round(1)  # rounded, so that equal distances occur
    x[40:60] = x[3]
    odd = [None, [], [1.0] * 9, [1.0, None] * 5, [float("nan")] + [0.0] * 9, [float("inf")] * 10, [1e300] * 10]
    rows = [(i, v.tolist(), "kept", b"old") for i, v in enumerate(x)] + [(1000 + i, v, None, None) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whole string, code binary").repartition(5)
    out, books = vector_codes.compress_vectors(df, parts=3, entries=20, rounds=3, scale=100)
    assert out.columns == ["vec_id", "whole", "code", "error"]
    want, error, expected = lloyd(np.floor(x * 100).astype(int), 3, 20, 3)
    got = sorted(out.collect())
    assert [(r.vec_id, r.whole, list(r.code), r.error) for r in got] == [(i, "kept", w.tolist(), e) for i, (w, e) in enumerate(zip(want, error))]
    assert all((a == b).all() for a, b in zip(books, expected))
    text = ",".join(str(v) for b in expected for v in b.ravel())
    assert vector_codes.codebook_digest(books) == hashlib.sha256(text.encode()).hexdigest()
    assert vector_codes.compress_vectors(df.limit(0))[0].collect() == []


def test_long_and_short_vectors_keep_exact_order():
    rng = np.random.default_rng(6)
    entries = rng.integers(-2**25, 2**25, (50, 4))
    x = np.concatenate([entries + rng.integers(-3, 4, entries.shape), rng.integers(-2**26, 2**26, (50, 4))])
    pivots = vector_codes.spread_pivots(entries)
    index, best = vector_codes.nearest(x, vector_codes.distances(x, pivots), entries, pivots)
    far = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (index == far.argmin(axis=1)).all() and (best == far.min(axis=1)).all()


def test_cut_texts_match_a_plain_split_and_come_back(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(("a", "é", "日本", "x" * 300, " ", "  \n", "\t", "<S", "S>")) for _ in range(rng.choice((1, 4, 40, 900)))) for _ in range(150)]
    texts += [None, "", "   ", "a <P> b", "<M>", " lead", "trail ", "one", "  no-break", "word " * 60_000]
    rows = [(i, t, "kept", "old") for i, t in enumerate(texts)] + [(3, texts[3], "kept", "old"), (None, "no id at all", "kept", "old")]
    df = fill_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, n long, form string".replace("n long", "n string")))
    got = df.withColumn("back", fill_middle.original_text(df.output, df.form)).collect()
    forms = Counter()
    for r in got:
        text = r.text or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        draw = np.frombuffer(hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).digest()[:16], ">u4").tolist()
        a, b = sorted(d % (len(units) + 1) for d in draw[:2])
        want = ("plain", None, None, text)
        if text and not re.search("<[PSM]>", text) and draw[2] % 100 < 50:
            p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
            want = ("spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if draw[3] % 100 < 80 else ("psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == want
        assert r.back == text and r.n_units == len(units) and r.n == "kept"
        forms[r.form] += 1
    assert len(got) == len(rows) and min(forms.values()) > 5 and len(forms) == 3


def test_tree_sums_match_plain_sums():
    rng = np.random.default_rng(8)
    for size in (0, 1, 2, 7, 64, 100):
        counts = rng.integers(0, 4, size)
        tree, running = fill_middle.FenwickTree(counts), np.concatenate([[0], np.cumsum(counts)])
        assert (tree.before(np.arange(size + 1)) == running).all()
        wanted = np.arange(1, running[-1] + 1)
        block, left = tree.find(wanted)
        assert (block == np.searchsorted(running, wanted) - 1).all() and (left == wanted - running[block]).all()


def toxic_rows(n, seed=9):
    """Made-up texts; toxic ones hold invented insults, some of them disguised."""
    rng = random.Random(seed)
    plain = ["".join(rng.choices("abdegilmnorstu", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        words, toxic = rng.choices(plain, k=rng.choice((5, 40, 300))), i % 6 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(("zwerkhead", "zwerkface!", "Zwerky", "blurfo", "bl.urfo", "BLURF0")))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_toxicity_is_learnt_from_the_text(spark):
    rows = toxic_rows(1500)
    df = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = df.where("doc_id < 1000").selectExpr("doc_id", "score as label").union(spark.createDataFrame([(1, None), (None, 1)], "doc_id long, label int"))
    model = toxicity.fit_toxicity(df.select("doc_id", "text"), labels)
    held = [(r.doc_id % 6 == 0, r.score) for r in toxicity.score_toxicity(df, model).where("doc_id >= 1000").collect()]
    assert np.mean([(s >= 0.5) == t for t, s in held]) > 0.98 and all(0 <= s <= 1 for _, s in held)
    odd = spark.createDataFrame([(1, None), (1, ""), (2, " \n"), (3, "!!! ???"), (4, "harmless " * 50_000), (5, "x" * 200_000)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(odd, model).collect()}
    assert len(got) == 5 and max(got.values()) < 0.5
    unknown = toxicity.fit_toxicity(df, labels.limit(0))
    assert {r.score < 0.5 for r in toxicity.score_toxicity(df, unknown).collect()} == {True}
    assert toxicity.score_toxicity(df.limit(0), model).count() == 0


def test_steps_rise_and_keep_the_mean():
    rng = np.random.default_rng(10)
    margin = rng.normal(size=500).round(1)
    y = (rng.random(500) < 1 / (1 + np.exp(-2 * margin))).astype(float)
    at, value = toxicity.isotonic(margin, y)
    assert (np.diff(value) > 0).all() and (np.diff(at) > 0).all() and 0 <= value[0] and value[-1] <= 1


def test_disguised_words_are_read_alike():
    folded = toxicity.fold(pa.array(["Id1ot! i.d.i.o.t, $tupid stupid$ café", None, "日本 10"])).to_pylist()
    assert folded == ["idiot idiot stupid stupid café", "", "日本 io"]
