"""Each operator against a plain computation, on small tables made up for these tests.

The tables hold null, empty and blank texts, repeated rows, null ids and an extra column.
"""

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from playlog.llm import mixing, near_duplicates, pieces, quality, similar_vectors, substrings, token_files, top_products
from playlog.llm.words import mix
from playlog.session import scratch_path

DDL = "doc_id long, text string, lang string, source string, n_chars long, size string"


def made_up_texts(seed=0):
    rng = random.Random(seed)
    words = [a + b for a in ("ba", "ke", "Ti", "so", "nu", "é") for b in ("r", "lo", "m,", "ska", "t.", "日")]
    base = [" ".join(rng.choices(words, k=rng.choice((3, 60, 120, 300)))) for _ in range(24)]
    passage = " ".join(rng.choices(words, k=70))
    near = [base[1] if len(base[1]) > 400 else passage + " " + base[1]]
    near += [near[0].replace("baska", "other", 2), near[0] + "  tail\n end"]
    return base + near + [base[2], passage + "\n" + base[3], base[4] + " " + passage, None, "", " \t\n", "one", "a  b ", "x" * 3000]


def documents(spark, texts):
    rows = [(i, t, "en", ("web", "book", None)[i % 3], len(t or ""), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[2], (None, texts[0], None, None, None, None), (5, "another text", "en", "web", 1, "x")], DDL)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, made_up_texts()).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def words(text):
    return (text or "").encode().split()


def test_repeats_match_a_window_by_window_search(docs, rows):
    width, first = 50, {}
    for i, t in rows:
        w = words(t)
        for k in range(len(w) - width + 1 if i is not None else 0):
            window = tuple(w[k:k + width])
            first[window] = min(first.get(window, i), i)
    want = []
    for i, t in rows:
        w = words(t)
        keep = [True] * len(w)
        for k in range(len(w) - width + 1 if i is not None else 0):
            if first[tuple(w[k:k + width])] < i:
                keep[k:k + width] = [False] * width
        kept = b" ".join(x for x, y in zip(w, keep) if y)
        want.append((i, len(w), len(w) - sum(keep), hashlib.sha256(kept).hexdigest(), kept.split()))
    got = substrings.remove_repeats(docs).collect()
    assert sum(r.n_removed for r in got) > 100 and "size" in got[0]
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256, words(r.text)) for r in got), key=repr) == sorted(want, key=repr)


def test_a_frequent_passage_is_compared_in_bounded_blocks(spark, monkeypatch):
    rng, width, count = random.Random(3), 10, 400
    passage = [f"p{i}" for i in range(14)]
    texts = [[f"w{rng.randrange(10**6)}" for _ in range(20)] + passage + [f"w{rng.randrange(10**6)}" for _ in range(20)] for _ in range(count)]
    df = spark.createDataFrame([(i, 0, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, version long, text string")
    packed, pack = [], substrings.pack_stretches
    monkeypatch.setattr(substrings, "pack_stretches", lambda *a: packed.append(pack(*a)) or packed[0])
    got = {(r.doc_id, r.start + i) for r in substrings.repeated_windows(df, width, size=20).collect() for i in range(r.n)}
    assert got == {(d, 20 + i) for d in range(1, count) for i in range(len(passage) - width + 1)}
    blocks = [r["count"] for r in packed[0].groupBy("bucket", "block").count().collect()]
    assert sum(blocks) >= count and max(blocks) <= 50


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = []
    for _, t in rows:
        w = [x.lower() for x in words(t)]
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    ids = {}
    for (i, _), r in zip(rows, root):
        ids[r] = min((x for x in (i, ids.get(r)) if x is not None), default=None)
    want = sorted(((i, len(s), ids[r]) for (i, _), s, r in zip(rows, sets, root)), key=repr)
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_the_mix_follows_its_targets(docs, rows):
    mixed = mixing.mix_sources(docs, mixing.weights_in_turn(docs, (5, 2, 1)))
    got = mixed.collect()
    assert sorted(map(repr, got)) == sorted(map(repr, mixed.collect())) and len(got) == len(rows)
    taken, longest = Counter(), max(r.size for r in got)
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size) and r.size == len(words(r.text))
        taken[r.source] += r.taken
    for r in got:
        assert abs(taken[r.source] - r.target) <= longest and r.target <= 2 * r.source_size + 1e-6


def vectors(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 8))
    x = [v + rng.normal(size=8) * 0.08 for v in base for _ in range(4)] + [base[0], base[0]]
    rows = [(i % 150, [float(c) for c in v], 0) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)]


def usable(rows, zero):
    return [(i, np.array(v)) for i, v, _ in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all() and (zero or any(v))]


def test_similar_vectors_match_all_pairs(spark):
    rows = vectors(spark)
    good = usable(rows, zero=False)
    m = np.stack([v for _, v in good])
    m /= np.linalg.norm(m, axis=1)[:, None]
    near = m @ m.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.arange(len(m))
    for _ in m:
        label = np.array([min([label[i], *label[near[i]]]) for i in range(len(m))])
    want = [(i, int(near[k].sum()), min(good[j][0] for j in np.flatnonzero(label == label[k]))) for k, (i, _) in enumerate(good)]
    alone = Counter(i for i, _, _ in rows) - Counter(i for i, _ in good)
    want += [(i, 0, i) for i in alone.elements()]
    got = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == sorted(want)


def test_similar_vectors_meet_across_many_cells(spark, monkeypatch):
    for name, value in (("CELL", 8), ("BLOCK", 3), ("VISITORS", 5)):
        monkeypatch.setattr(similar_vectors, name, value)
    test_similar_vectors_match_all_pairs(spark)


def test_top_products_match_a_full_scan(spark):
    rows = vectors(spark)
    good = [(i, np.floor(256 * v.astype(np.float32).astype(float))) for i, v in usable(rows, zero=True)]
    want = []
    for q, (i, v) in enumerate(good):
        if i % 50 == 0:
            found = sorted((-int(v @ w), j) for k, (j, w) in enumerate(good) if k != q)[:5]
            want += [(i, r + 1, j, -s) for r, (s, j) in enumerate(found)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = top_products.top_products(df.where("size(embedding) <> 2 or embedding is null"), df.vec_id % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_token_files_give_back_every_text(docs, rows, spark, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    files = token_files.write_token_files(docs, path, scratch_path(spark, "tokens"), end_id=2)
    got = token_files.read_token_files(files).orderBy("start").collect()
    tokenizer, at = token_files.load_encoder(path).tokenizer, 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4")
        assert r.start == at and ids[-1] == 2
        at += len(ids)
    want = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, 2) for i, t in rows)
    assert Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want


def test_damaged_frames_are_noticed(tmp_path):
    from pyarrow import fs

    system, path = fs.LocalFileSystem(), str(tmp_path / "one.zst")
    writer = token_files.TokenFileWriter(system.open_output_stream(path, compression=None))
    for i in range(5):
        writer.add(i, np.arange(50_000, dtype="<u4").tobytes())
    writer.close()
    wanted = np.array([False, False, True, False, False])
    with system.open_input_file(path) as stream:
        assert [d for d, _ in token_files.TokenFile(stream).documents(wanted)] == [2]
    data = bytearray(open(path, "rb").read())
    data[2000] ^= 255
    (tmp_path / "bad.zst").write_bytes(data)
    with system.open_input_file(str(tmp_path / "bad.zst")) as stream, pytest.raises(Exception):
        list(token_files.TokenFile(stream).documents())


def test_words_are_encoded_as_in_whole_texts(tokenizers):
    encoder, rng = token_files.Encoder(f"{tokenizers}/byte_bpe_50k.json"), random.Random(5)
    parts = [" "] * 4 + ["\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "a", "it's", "'s", "Word", "12", "...", "!", "é", "漢字", "😀", "\x00",
                         "<|endoftext|>", "<|endof"]
    for _ in range(10):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(200)]
        want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert encoder.encode(texts) == want


def test_plain_words_go_straight_to_the_model(tokenizers, monkeypatch):
    encoder = token_files.Encoder(f"{tokenizers}/byte_bpe_50k.json")
    texts = ["Many words, größer and smaller... no!)", "слово за словом?\nNext line; it ends", "one"]
    want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    monkeypatch.setattr(encoder, "_ids", lambda texts: pytest.fail(f"cut by the whole tokenizer: {texts}"))
    assert encoder.encode(texts) == want


def test_piece_counts_and_dropout_agree_with_the_library(docs, rows, tokenizers):
    model = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    want = sorted(((i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in rows), key=repr)
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens) for r in pieces.count_pieces(docs, model).collect()), key=repr) == want
    plain = pieces.encode_with_dropout(docs, model, dropout=0.0).collect()
    assert all((r.ids or []) == library.encode(r.text or "") for r in plain)
    varied = pieces.decode_ids(pieces.encode_with_dropout(docs, model, dropout=0.3), model).collect()
    assert all(r.decoded == r.text for r in varied) and sum(len(r.ids or []) for r in varied) > sum(len(r.ids or []) for r in plain)


def test_marks_nulls_and_spaces_in_any_order(spark, tokenizers):
    model, rng = f"{tokenizers}/piece_bpe_32k.model", random.Random(11)
    texts = ["".join(rng.choices(("▁", " ", "\0", "the", "a", "\U000f0000", "é"), k=rng.randint(1, 12))) for _ in range(600)] + ["▁ ", " ▁", "▁"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert all(r.n_tokens == len(library.encode(r.text)) for r in pieces.count_pieces(df, model).collect())
    for dropout in (0.0, 0.4):
        assert all(r.decoded == r.text for r in pieces.decode_ids(pieces.encode_with_dropout(df, model, dropout=dropout), model).collect())


def test_words_merged_together_are_cut_as_one_by_one(tokenizers, monkeypatch):
    known, rng = pieces.load_pieces(f"{tokenizers}/piece_bpe_32k.model"), random.Random(6)
    words, keys = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 21))) for _ in range(2000)], np.arange(2000, dtype=np.uint64)
    for dropout in (0.0, 0.3):
        encoder = pieces.DropoutEncoder(known, dropout)
        each = mix(keys + mix(np.zeros(1, np.uint64)))
        want = [np.array(encoder._cut(" " + w, each[i:i + 1]), np.int32).tobytes() for i, w in enumerate(words)]
        with monkeypatch.context() as only:
            only.setattr(known, "merge", lambda *_: pytest.fail("a plain word was merged by itself"))
            assert encoder.encode(words, keys) == want


def test_every_occurrence_of_a_word_is_cut_on_its_own(spark, tokenizers):
    model = f"{tokenizers}/piece_bpe_32k.model"
    text = " ".join(["international"] * 2000)
    df = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted(r.ids for r in pieces.encode_with_dropout(df, model).collect())
    assert got[0] != got[1] != got[2]
    assert got == sorted(r.ids for r in pieces.encode_with_dropout(df.repartition(3), model).collect())
    known, cuts = pieces.load_pieces(model), Counter()
    for ids in got:
        starts = [i for i, x in enumerate(ids) if known.texts[x].startswith(pieces.MARK)] + [len(ids)]
        cuts.update(tuple(ids[a:b]) for a, b in zip(starts, starts[1:]))
    assert sum(cuts.values()) == 6000 and len(cuts) > 20
    # what was remembered from other texts has no part in a result
    keys = np.arange(40, dtype=np.uint64)
    texts = [f"{'international ' * (i % 7)}nation {'long' * 30} ▁ {i}" for i in range(40)]
    used, fresh = pieces.DropoutEncoder(known, 0.2), pieces.DropoutEncoder(known, 0.2)
    used.encode(texts[::-1], keys)
    assert used.encode(texts, keys) == [fresh.encode([t], keys[i:i + 1])[0] for i, t in enumerate(texts)]


def test_quality_is_learnt_from_the_text(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        text = [rng.choice(("alpha", "beta", "gamma", "delta", "of", "the")) for _ in range(60)]
        rows.append((i, " ".join(text) + "." if i % 2 else " | ".join(x.upper() for x in text), i % 2))
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.fit_quality(df.select("doc_id", "text"), df.where("doc_id < 250").select("doc_id", "label"))
    scored = quality.score_quality(df, model).where("doc_id >= 250").collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.97
    empty = quality.fit_quality(df.limit(0), df.select("doc_id", "label"))
    assert {r.score for r in quality.score_quality(df, empty).collect()} == {0.5}


def test_pipeline_stages_keep_the_columns(docs, spark):
    folder = scratch_path(spark, "tables")
    docs.selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(f"{folder}/labels.parquet")
    df = docs.drop("size")
    for _, apply in corpus_pipeline.STAGES[:-1]:
        df = apply(spark, df, folder)
        assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert df.count() > 0


def test_columns_named_like_those_of_a_step_survive(docs, spark, tokenizers):
    names = ["_key", "_earlier", "_source", "_version", "_spans", "_document", "finish", "weight", "a.b"]
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    more = rows.select("doc_id", "text", "source", *[F.concat(F.lit(n), "doc_id").alias(n) for n in names])
    results = [mixing.mix_sources(more, mixing.weights_in_turn(more, (5, 2, 1))), substrings.remove_repeats(more),
               pieces.encode_with_dropout(more, f"{tokenizers}/piece_bpe_32k.model")]
    for df in results:
        assert df.columns[:len(more.columns)] == more.columns
        got = df.select("doc_id", *[f"`{n}`" for n in names]).collect()
        assert len(got) == rows.count() and all(r[n] == f"{n}{r.doc_id}" for r in got for n in names)
