"""A quality classifier: a factorisation machine over hashed words and structure statistics.

Each text becomes one sparse vector: how often each of ``WORDS`` hashed words occurs, and in which of
``BINS`` ranges each statistic of its structure falls. The model adds a weight per feature and, per pair of
features, the product of two short vectors. All pairs together cost linear time, since
their sum is half of the square of the sum less the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.words import find_words, hash_words, text_slices

WORDS = 2048
BINS = 12
RANK = 8
SAMPLE = 4000
ROWS = 500  # texts featurised at once: each takes an array of all hashed words


def _per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed word counts and structure statistics, one row per text; an empty text has zeros."""
    words = find_words(column)
    hashes = hash_words(words, lower=True)
    n = np.diff(words.first)
    doc = np.repeat(np.arange(len(column)), n)
    bucket = (hashes % np.uint64(WORDS)).astype(np.int64)
    counts = np.bincount(doc * WORDS + bucket, minlength=len(column) * WORDS).reshape(-1, WORDS).astype(np.float32)

    size = words.end - words.start
    total = np.concatenate([[0], np.cumsum(size)])[words.first]
    letters, per_word = np.maximum(np.diff(total), 1), np.maximum(n, 1)
    lo, hi = (words.start[0], words.end[-1]) if len(size) else (0, 0)
    part = words.data[lo:hi]
    edge = np.append(words.start, hi)[words.first] - lo
    first, last = words.data[words.start], words.data[words.end - 1]
    repeat = np.zeros(len(hashes), bool)
    repeat[1:] = hashes[1:] == hashes[:-1]

    def words_where(mask: np.ndarray) -> np.ndarray:
        return _per_text(mask, words.first) / per_word

    def bytes_where(mask: np.ndarray, over: np.ndarray) -> np.ndarray:
        return _per_text(mask, edge) / over

    punctuation = (part > 32) & (part < 48) | (part > 57) & (part < 65) | (part > 90) & (part < 97) | (part > 122) & (part < 127)
    ordinary = np.isin(part, np.frombuffer(b".,;:'\"?-()", np.uint8))
    statistics = [
        np.log1p(n), letters / per_word, bytes_where((part > 64) & (part < 91), letters), bytes_where(punctuation & ~ordinary, per_word),
        bytes_where(ordinary, per_word), bytes_where((part > 47) & (part < 58), letters), bytes_where(part > 127, letters),
        bytes_where(part == 10, per_word), words_where(repeat), words_where((first > 64) & (first < 91)),
        words_where((last == 46) | (last == 33) | (last == 63)), words_where(size > 20), counts.max(axis=1) / per_word,
        (counts > 0).sum(axis=1) / np.minimum(per_word, WORDS)]
    return counts, np.stack(statistics, axis=1).astype(np.float32)


@dataclass
class QualityModel:
    """``edges`` cut each statistic into ranges; ``bias``, ``weight`` and ``factors`` are the machine's."""

    edges: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def vectors(self, counts: np.ndarray, statistics: np.ndarray) -> np.ndarray:
        words = np.log1p(counts)
        words /= np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-6)
        place = (statistics[:, :, None] > self.edges[None]).sum(axis=2)
        ranges = np.eye(BINS, dtype=np.float32)[place].reshape(len(counts), -1)
        return np.concatenate([words, ranges], axis=1)

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - (x * x) @ (self.factors ** 2)
        return self.bias + x @ self.weight + 0.5 * pairs.sum(axis=1)

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.vectors(*features(column))).astype(np.float64), -50, 50)))


def fit_machine(counts: np.ndarray, statistics: np.ndarray, labels: np.ndarray, rounds: int = 30, seed: int = 0) -> QualityModel:
    """Fit on labelled rows by Adam on the logistic loss, in small batches."""
    rng = np.random.default_rng(seed)
    edges = np.quantile(statistics, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    size = WORDS + statistics.shape[1] * BINS
    share = np.clip(labels.mean(), 0.01, 0.99)
    model = QualityModel(edges.astype(np.float32), float(np.log(share / (1 - share))), np.zeros(size, np.float32),
                         rng.normal(0, 0.02, (size, RANK)).astype(np.float32))
    x = model.vectors(counts, statistics)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weight, model.factors)]
    step = 0
    for _ in range(rounds):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 128)):
            part, step = x[rows], step + 1
            error = (1 / (1 + np.exp(-np.clip(model.margin(part), -50, 50))) - labels[rows]).astype(np.float32) / len(rows)
            summed = part @ model.factors
            slopes = (part.T @ error + 1e-4 * model.weight,
                      part.T @ (error[:, None] * summed) - (part * part).T @ error[:, None] * model.factors + 1e-4 * model.factors)
            model.bias -= 0.05 * float(error.sum())
            for value, slope, (mean, square) in zip((model.weight, model.factors), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def _featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, rows=ROWS):
        counts, statistics = features(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array([c.tobytes() for c in np.minimum(counts, 65535).astype(np.uint16)], pa.binary()),
             pa.array([s.tobytes() for s in statistics], pa.binary())], names=["label", "counts", "statistics"])


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 poor); rows with a null in either are ignored.
    Without any labelled document every text scores 0.5.
    """
    chosen = (labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # the chosen labels are at most ``sample`` rows, so they go to the texts rather than the texts to them
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
            .mapInArrow(_featurise, "label int, counts binary, statistics binary").limit(2 * sample).collect())
    if not rows:
        kinds = features(pa.array([""]))[1].shape[1]
        size = WORDS + kinds * BINS
        return QualityModel(np.zeros((kinds, BINS - 1), np.float32), 0.0, np.zeros(size, np.float32), np.zeros((size, RANK), np.float32))
    counts = np.frombuffer(b"".join(r.counts for r in rows), np.uint16).reshape(len(rows), -1).astype(np.float32)
    statistics = np.frombuffer(b"".join(r.statistics for r in rows), np.float32).reshape(len(rows), -1)
    return fit_machine(counts, statistics, np.array([r.label for r in rows], np.float32))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``score``, the chance from 0 to 1 that a text is good, replacing a column of that name.

    Only the text counts. Null, empty and blank texts share one score, that of a text without words.
    """
    rows = documents.drop("score")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields] + ["score double"])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, rows=ROWS):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column("text")))],
                                             names=[*batch.schema.names, "score"])

    return rows.mapInArrow(score, schema)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training, by the remainder of a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learnt from the labels of two thirds of the ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(documents, labels.where(~held_out(3, 1)))
    return score_quality(documents, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
