"""Scores how toxic texts are, with boosted trees over a few dense features.

The lexicon is learnt: words and word beginnings that labelled toxic texts hold far more often than other
labelled texts. Words are compared in a folded form (lower case, look-alike digits read as letters, other
marks dropped), so that disguised spellings count too. The trees see how many lexicon words a text has and how dense and how
telling they are, how near they stand to a second-person pronoun, and rates of capitals, punctuation and disguise.
Isotonic regression turns the trees' sums into chances. Features of the labelled texts, and the sums to
calibrate on, always come from lexicons and trees learnt without the text's own part of the sample.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.quality import held_out
from playlog.llm.words import Words, find_words, hash_words, text_bytes, text_slices

SAMPLE = 10_000
FOLDS = 5
LEXICON = 50_000
TELLING = 5.5  # standard deviations above chance from which a term is in the lexicon
BEGINNINGS = (4, 5, 6)
NEAR = 5
ROWS = 2000
SECOND_PERSON = ("you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta tes vous votre vos tú ti tus usted ustedes").split()
LOOK_ALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}


def _folding() -> np.ndarray:
    """What each byte is read as; 0 drops it."""
    table = np.arange(256, dtype=np.uint8)
    table[33:128] = 0
    for c in range(97, 123):
        table[c] = table[c - 32] = c
    for mark, letter in LOOK_ALIKES.items():
        table[ord(mark)] = ord(letter)
    return table


FOLDING = _folding()


def fold(column: pa.Array) -> pa.Array:
    """Texts in the form in which words are compared; symbols stand for letters only before a letter."""
    data, offsets = text_bytes(column)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    out = FOLDING[data]
    letter = (data > 127) | (data > 64) & (data < 91) | (data > 96) & (data < 123)
    symbol = np.flatnonzero((data == 36) | (data == 64))
    out[symbol[~np.append(letter, False)[symbol + 1]]] = 0
    keep = out != 0
    at = np.concatenate([[0], np.cumsum(keep)])[offsets]
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(out[keep]))


def terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words and hashes of a term that each holds: the word itself, then its beginnings."""
    yield np.arange(len(words.start)), hash_words(words)
    for n in BEGINNINGS:
        longer = np.flatnonzero(words.end - words.start > n)
        begin = Words(words.data, words.start[longer], words.start[longer] + n, words.first)
        yield longer, hash_words(begin) ^ np.uint64(n)


def _second_person() -> np.ndarray:
    return np.sort(hash_words(find_words(pa.array(SECOND_PERSON))))


def _holds(values: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``found`` are among the sorted ``values``, and where."""
    if not len(values):
        return np.zeros(len(found), bool), np.zeros(len(found), np.int64)
    place = np.minimum(np.searchsorted(values, found), len(values) - 1)
    return values[place] == found, place


@dataclass
class Lexicon:
    """Sorted term hashes and how telling each is (log odds)."""

    terms: np.ndarray
    weights: np.ndarray

    def features(self, column: pa.Array) -> np.ndarray:
        """One row of dense features per text; a text without words has zeros."""
        words = find_words(fold(column))
        n, count = np.diff(words.first), len(words.start)
        doc = np.repeat(np.arange(len(column)), n)
        weight, distinct = np.zeros(count, np.float32), []
        for place, hashes in terms(words):
            known, term = _holds(self.terms, hashes)
            np.maximum.at(weight, place[known], self.weights[term[known]])
            distinct.append(doc[place[known]] * len(self.terms) + term[known])
            if len(place) == count:
                second = _holds(_second_person(), hashes)[0]
        hit = weight > 0
        spread = np.concatenate([[0], np.cumsum(second)])
        lo, hi = np.maximum(np.arange(count) - NEAR, words.first[doc]), np.minimum(np.arange(count) + NEAR + 1, words.first[doc + 1])
        near = hit & (spread[hi] > spread[lo])
        different = np.bincount(np.unique(np.concatenate(distinct)) // max(1, len(self.terms)), minlength=len(column))
        top = np.zeros(len(column), np.float32)
        np.maximum.at(top, doc, weight)
        per_text = [np.bincount(doc, w, minlength=len(column)) for w in (hit, weight, near, second)]
        size = np.maximum(n, 1)

        data, offsets = text_bytes(column)
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        upper, solid = (data > 64) & (data < 91), data > 32
        letter = upper | (data > 96) & (data < 123) | (data > 127)
        inside = np.zeros(len(data), bool)
        inside[1:-1] = solid[1:-1] & ~letter[1:-1] & letter[:-2] & letter[2:] & (data[1:-1] != 39) & (data[1:-1] != 45)
        drawn_out = np.zeros(len(data), bool)
        drawn_out[2:] = letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
        rates = [upper, (data == 33) | (data == 63), solid & ~letter, inside, drawn_out]
        shares = [np.diff(np.concatenate([[0], np.cumsum(r)])[offsets]) / np.maximum(np.diff(offsets), 1) for r in rates]
        return np.stack([np.log1p(n), np.log1p(per_text[0]), np.log1p(different), top, *(x / size for x in per_text), np.log1p(per_text[2]), *shares],
                        axis=1).astype(np.float32)


KINDS = 14


@dataclass
class Trees:
    """Complete trees of one depth: per tree, a feature and a threshold per inner node, and a value per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(x), np.int64)
            while at[:1].size and at[0] < len(feature):
                at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
            total += leaf[at - len(feature)] if len(x) else 0
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.15, bins: int = 64) -> Trees:
    """Boost on the logistic loss; each node takes the split with the greatest second-order gain."""
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, v) for e, v in zip(edges, x.T)], axis=1)
    inner = 2**depth - 1
    features, thresholds, leaves = np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1))
    total = np.zeros(len(x))
    for t in range(rounds):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        at = np.zeros(len(x), np.int64)
        for first in (2**d - 1 for d in range(depth)):
            nodes = first + 1
            for f in range(x.shape[1]):
                cell = (at - first) * bins + binned[:, f]
                g, h = (np.bincount(cell, w, minlength=nodes * bins).reshape(nodes, bins).cumsum(axis=1) for w in (slope, bend))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = np.where((h > 0.5) & (h[:, -1:] - h > 0.5), gain, 0)[:, :-1]
                best = gain.argmax(axis=1)
                value = gain[np.arange(nodes), best]
                if not f:
                    most = np.full(nodes, 1e-6)
                better = np.flatnonzero(value > most)
                most[better] = value[better]
                features[t, first + better], thresholds[t, first + better] = f, edges[f][best[better]]
            at = 2 * at + 1 + (x[np.arange(len(x)), features[t, at]] > thresholds[t, at])
        g, h = (np.bincount(at - inner, w, minlength=inner + 1) for w in (slope, bend))
        leaves[t] = rate * g / (h + 1)
        total += leaves[t, at - inner]
    return Trees(features, thresholds, leaves)


def isotonic(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to ``y``, as the mean margin and the mean label of each step."""
    steps: list[list[float]] = []
    for m, label in sorted(zip(margin.tolist(), y.tolist())):
        steps.append([m, label, 1])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    m, label, n = np.array(steps).T
    return m / n, label / n


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    trees: Trees
    steps: tuple[np.ndarray, np.ndarray]

    def score(self, column: pa.Array) -> np.ndarray:
        margin = self.trees.margin(self.lexicon.features(column))
        # a little of the plain chance keeps the order of texts that share a step
        return 0.99 * np.interp(margin, *self.steps) + 0.01 / (1 + np.exp(-margin))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, rows=ROWS):
        words = find_words(fold(batch.column("text")))
        doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        group = batch.column("fold").to_numpy() * 2 + batch.column("label").to_numpy()
        places, hashes = (np.concatenate(x) for x in zip(*terms(words)))
        order = np.argsort(doc[places], kind="stable")
        distinct = [np.unique(h) for h in np.split(hashes[order], np.searchsorted(doc[places][order], np.arange(1, batch.num_rows)))]
        for cell in np.unique(group):
            found, n = np.unique(np.concatenate([distinct[i] for i in np.flatnonzero(group == cell)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), cell)), pa.array(n)], names=["term", "cell", "n"])


def _surprise(toxic: Column | np.ndarray, other: Column | np.ndarray, share: float) -> Column | np.ndarray:
    """Standard deviations by which toxic texts with a term outnumber what ``share`` of them suggests."""
    return (toxic - (toxic + other) * share) / ((toxic + other) * share * (1 - share) + 1e-9) ** 0.5


def fit_lexicons(texts: DataFrame, sizes: np.ndarray, most: int = LEXICON) -> list[Lexicon]:
    """A lexicon learnt without each fold, then one learnt from all; ``sizes`` counts texts by fold and label."""
    cells = [F.sum(F.when(F.col("cell") == i, F.col("n")).otherwise(0)).alias(f"c{i}") for i in range(2 * FOLDS)]
    counted = texts.mapInArrow(_count_terms, "term long, cell long, n long").groupBy("term").agg(*cells)
    views = [[k for k in range(FOLDS) if k != f] for f in range(FOLDS)] + [list(range(FOLDS))]
    shares = [np.clip(sizes[v, 1].sum() / max(1, sizes[v].sum()), 1e-3, 1 - 1e-3) for v in views]
    surprise = F.greatest(*[_surprise(*(reduce(Column.__add__, [F.col(f"c{2 * k + label}") for k in v]) for label in (1, 0)), float(share))
                            for v, share in zip(views, shares)])
    rows = counted.withColumn("surprise", surprise).where(F.col("surprise") >= TELLING).orderBy(F.desc("surprise"), "term").limit(most).collect()
    known = np.array([r[:-1] for r in rows], np.int64).reshape(-1, 2 * FOLDS + 1)
    hashes, counts = known[:, 0].astype(np.int64).view(np.uint64), known[:, 1:].reshape(-1, FOLDS, 2)
    lexicons = []
    for v, share in zip(views, shares):
        other, toxic = counts[:, v].sum(axis=1).T.astype(float)
        used = _surprise(toxic, other, share) >= TELLING
        weight = np.log((toxic + 0.5) / (other + 0.5) * (1 - share) / share)
        order = np.flatnonzero(used)[np.argsort(hashes[used])]
        lexicons.append(Lexicon(hashes[order], weight[order].astype(np.float32)))
    return lexicons


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 not); rows with a null in either are ignored. Without
    labelled documents no text counts as toxic.
    """
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("long").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("text", "label", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).alias("fold")))
    sizes = np.zeros((FOLDS, 2), np.int64)
    for fold_, label, n in texts.groupBy("fold", "label").agg(F.count("*")).collect():
        sizes[fold_, label] = n
    if not sizes.any():
        return ToxicityModel(Lexicon(np.zeros(0, np.uint64), np.zeros(0, np.float32)), Trees(np.zeros((0, 1), int), np.zeros((0, 1)), np.zeros((0, 2))),
                             (np.zeros(1), np.zeros(1)))
    lexicons = fit_lexicons(texts, sizes)

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, rows=ROWS):
            folds = batch.column("fold").to_numpy()
            for f in np.unique(folds):
                part = batch.filter(pa.array(folds == f))
                x = lexicons[f].features(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("fold"), part.column("label"), pa.array(list(x), pa.list_(pa.float32()))],
                                                 names=["fold", "label", "features"])

    # a repeated document counts as often as it occurs, at most twice the sample in all
    rows = texts.mapInArrow(featurise, "fold long, label long, features array<float>").orderBy("fold", "label", "features").limit(2 * sample).collect()
    folds, y = np.array([r.fold for r in rows]), np.array([r.label for r in rows], float)
    x = np.array([r.features for r in rows], np.float32)
    margin = np.zeros(len(rows))
    for f in np.unique(folds):
        margin[folds == f] = fit_trees(x[folds != f], y[folds != f]).margin(x[folds == f]) if (folds != f).any() else 0
    return ToxicityModel(lexicons[-1], fit_trees(x, y), isotonic(margin, y))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score``, the chance from 0 to 1 that a text is toxic, replacing a column of that name.

    Only the text counts. Null, empty and blank texts share one score, that of a text without words.
    """
    rows = documents.drop("score")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields] + ["score double"])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, rows=ROWS):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column("text")))], names=[*batch.schema.names, "score"])

    return rows.mapInArrow(score, schema)


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from the labels of four fifths of the ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(documents, labels.where(~held_out(5, 0)))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
