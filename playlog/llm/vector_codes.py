"""Compresses vectors to one byte per part: a product quantiser fitted on every row, in whole numbers.

Each component becomes an integer, a vector is cut into consecutive parts, and each part is replaced by the
number of its nearest codebook entry. The search for it first looks at a few fixed pivots. How far every
part lies from them is worked out once; in each round, the distances from pivots to entries then bound every
distance from below (two points are at least as far apart as their distances to a pivot differ).
Entries are tried in the order of their bounds, exactly, until none left can be as near as the best.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, FloatType, LongType, StructField, StructType

from playlog.llm.tables import stage

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
PIVOTS = 16
ROWS = 2048  # rows compared at once
TRIED = 8  # entries compared at once
ROUNDING = 1e-6  # pivot distances are stored in single precision


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances from the rows of ``x`` to ``pivots``."""
    gap = (x[:, None] - pivots[None]).astype(np.float64)
    return np.sqrt(np.einsum("ijk,ijk->ij", gap, gap)).astype(np.float32)


def spread_pivots(entries: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """Up to ``n`` of the entries, each as far as possible from those before it."""
    chosen, far = [0], distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(n, len(entries)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest(x: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row (the first of equally near ones) and its squared distance."""
    from_pivots = distances(entries, pivots)
    bound = np.zeros((len(x), len(entries)), np.float32)
    for row, entry in zip(to_pivots.T, from_pivots.T):
        np.maximum(bound, np.abs(row[:, None] - entry), out=bound)
    bound -= ROUNDING * (to_pivots.max(axis=1, keepdims=True) + from_pivots.max())
    order = np.argsort(bound, axis=1)
    least = np.maximum(np.take_along_axis(bound, order, axis=1), 0).astype(np.float64) ** 2
    best, index = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), len(entries))
    rows = np.arange(len(x))
    for at in range(0, len(entries), TRIED):
        rows = rows[least[rows, at] <= best[rows]]
        if not len(rows):
            break
        tried = order[rows, at:at + TRIED]
        gap = entries[tried] - x[rows][:, None]
        found = np.einsum("ijk,ijk->ij", gap, gap)
        low = found.min(axis=1)
        first = np.where(found == low[:, None], tried, len(entries)).min(axis=1)
        better = (low < best[rows]) | (low == best[rows]) & (first < index[rows])
        best[rows[better]], index[rows[better]] = low[better], first[better]
    return index, best


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


class Quantiser:
    """``cuts`` are the places between parts; each part has its codebook and its pivots."""

    def __init__(self, start: np.ndarray, parts: int):
        self.cuts = [len(x) for x in np.array_split(np.arange(start.shape[1]), parts)]
        self.cuts = np.cumsum(self.cuts)[:-1]
        self.books = np.split(start, self.cuts, axis=1)
        self.pivots = [spread_pivots(book) for book in self.books]

    def pivot_distances(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([distances(part, p) for part, p in zip(np.split(x, self.cuts, axis=1), self.pivots)], axis=1)

    def assign(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per part: its rows, their entries and squared distances."""
        x, known = _matrix(batch.column("whole"), np.int64), _matrix(batch.column("pivots"), np.float32)
        places = np.cumsum([len(p) for p in self.pivots])[:-1]
        for part, far, book, pivots in zip(np.split(x, self.cuts, axis=1), np.split(known, places, axis=1), self.books, self.pivots):
            yield part, *nearest(part, far, book, pivots)


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, ROWS):
            yield batch.slice(lo, ROWS)


def refit(rows: DataFrame, quantiser: Quantiser) -> None:
    """Move every entry to the floor of the mean of its parts; entries without parts stay."""
    width = max(book.shape[1] for book in quantiser.books)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(b), width), np.int64) for b in quantiser.books]
        counts = [np.zeros(len(b), np.int64) for b in quantiser.books]
        for batch in _slices(batches):
            for k, (part, entry, _) in enumerate(quantiser.assign(batch)):
                np.add.at(sums[k][:, :part.shape[1]], entry, part)
                counts[k] += np.bincount(entry, minlength=len(counts[k]))
        for k, (total, n) in enumerate(zip(sums, counts)):
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"part": np.full(len(used), k), "entry": used, "n": n[used], "sums": list(total[used])})

    partial = rows.select("whole", "pivots").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
    totals = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    for part, entry, n, sums in totals.collect():  # at most ENTRIES rows a part
        book = quantiser.books[part]
        book[entry] = np.array(sums[:book.shape[1]]) // n


def compress_vectors(df: DataFrame, id_column: str = "vec_id", column: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, list[np.ndarray]]:
    """``df`` with its vectors replaced by ``code`` (a byte per part) and ``error`` (squared distance), and the codebooks.

    Codebooks start as the parts of the ``entries`` (256 at most) smallest ids and are fitted ``rounds`` times on all
    rows. Rows are left out when their vector is null, empty, of another length than the first id's, holds a
    component that is null or not finite, or is so long that its squared distances would not fit 64 bits. Repeated rows count
    each time; parts of unequal length differ by one. Other columns stay, except ones named ``code`` or ``error``.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code holds up to 256 entries a part")
    component = F.transform(column, lambda x: x.cast("double"))
    usable = (F.aggregate(component, F.lit(0.0), lambda total, x: total + x * x) < 2.0**60 / scale**2) & (F.size(column) > 0)
    kept = df.where(F.coalesce(usable, F.lit(False)))
    others = [c for c in df.columns if c not in (column, "code", "error")]
    whole = kept.select(F.struct(*others).alias("row"), F.transform(component, lambda x: F.floor(x * scale)).alias("whole"))
    order = [F.col("row")[id_column].asc_nulls_last(), F.col("whole")]
    first = whole.orderBy(*order).select(F.size("whole")).first()
    if first is None:
        return kept.select(*others, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), []
    whole = whole.where(F.size("whole") == first[0])
    start = np.array([r.whole for r in whole.orderBy(*order).limit(entries).select("whole").collect()], np.int64)
    quantiser = Quantiser(start, parts)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            far = quantiser.pivot_distances(_matrix(batch.column("whole"), np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(far), pa.list_(pa.float32()))], names=["row", "whole", "pivots"])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            found = list(quantiser.assign(batch))
            codes = np.stack([entry for _, entry, _ in found], axis=1).astype(np.uint8)
            error = sum(far for _, _, far in found)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error, pa.int64())],
                                             names=["row", "code", "error"])

    row = whole.schema["row"]
    rows = stage(whole.mapInArrow(measure, StructType([row, whole.schema["whole"], StructField("pivots", ArrayType(FloatType()))])), "vector-parts")
    for _ in range(rounds):
        refit(rows, quantiser)
    coded = rows.mapInArrow(encode, StructType([row, StructField("code", BinaryType()), StructField("error", LongType())]))
    return coded.select("row.*", "code", "error"), quantiser.books


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every vector, beside the error of all vectors with its label."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = compress_vectors(vectors)
    coded = stage(coded, "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
