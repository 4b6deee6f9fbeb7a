"""Groups of near-duplicate texts by MinHash signatures and a multi-index Hamming join.

Texts with equal shingle sets form one class, so copies are handled once. Each class has a
signature of 40 values of 16 bits; two sets of Jaccard similarity s differ in about
40 * (1 - s) of them. The signature is cut into 10 chunks of 4 values. If two signatures
differ in at most 19 values, then by the pigeonhole principle some chunk differs in at most
one, so each class is filed under every chunk with every one of its values left out: all pairs
within that distance meet. Classes that meet and are within the distance form coarse groups,
and only inside these are the full shingle sets compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.components import components, local_labels, smallest_members
from playlog.llm.tables import split_groups, stage, whole_groups
from playlog.llm.words import find_words, hash_words, mix, run_hashes, text_slices

CHUNKS, CHUNK = 10, 4
VALUES = CHUNKS * CHUNK
DISTANCE = 2 * CHUNKS - 1
BLOCK = 1000


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word shingles, words read in lower case.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = find_words(column)
    hashes = hash_words(words, lower=True)
    runs = run_hashes(hashes, size)
    sets = []
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        n = hi - lo
        sets.append(np.unique(runs[lo:hi - size + 1]) if n >= size else run_hashes(hashes[lo:hi], max(n, 1)))
    return sets


def _sketch(size: int):
    factors = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = shingle_sets(batch.column("text"), size)
            signatures = [(s[:, None] * factors if len(s) < 4096 else None) for s in sets]
            lowest = [(x.min(axis=0) if x is not None else np.array([(s * f).min() for f in factors])) if len(s) else None
                      for s, x in zip(sets, signatures)]
            # the top bits of a minimum are mostly zero, so its value is taken after mixing
            packed = [None if m is None else mix(m).astype(np.uint16).tobytes() for m in lowest]
            digest = [[int(mix(s ^ np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("version"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digest[0], pa.int64()), pa.array(digest[1], pa.int64()), pa.array(packed, pa.binary())],
                names=["doc_id", "version", "n_shingles", "set_a", "set_b", "signature"])

    return sketch


def _file_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk and left-out value, keyed by a hash of the values that stay."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, CHUNKS, CHUNK)
        keys = []
        for c in range(CHUNKS):
            for out in range(CHUNK):
                rest = [i for i in range(CHUNK) if i != out]
                kept = values[:, c, rest].astype(np.uint64)
                joined = kept[:, 0] | kept[:, 1] << np.uint64(16) | kept[:, 2] << np.uint64(32)
                keys.append(mix(joined | np.uint64(c * CHUNK + out) << np.uint64(48)).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys)), pa.array(np.tile(batch.column("node").to_numpy(), len(keys)))],
            names=["key", "node"])


def _links(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A star per local component: as connected as all the links, with at most one row per node."""
    label = local_labels(len(nodes), a, b)
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _near_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the classes of a unit whose signatures differ in at most ``DISTANCE`` values."""
    for table, cuts in whole_groups(batches, ["key", "lo", "hi"]):
        node = table.column("node").to_numpy()
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)
        ends = np.repeat(cuts[1:], np.diff(cuts))
        found_a, found_b = [], []
        for step in range(1, int(np.diff(cuts).max())):
            a = np.flatnonzero(np.arange(len(node)) + step < ends)
            near = (values[a] != values[a + step]).sum(axis=1) <= DISTANCE
            found_a.append(a[near])
            found_b.append(a[near] + step)
        if found_a:
            a, b = _links(node, np.concatenate(found_a), np.concatenate(found_b))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def linked_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows with 100 * intersection >= percent * union, by counting along posting lists."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    posted = owner[order]
    begin = np.searchsorted(code[order], np.arange(code.max() + 2))
    at = np.concatenate([[0], np.cumsum(sizes)])
    found_a, found_b = [], []
    for i in range(len(sets) - 1):
        codes = code[at[i]:at[i + 1]]
        length = begin[codes + 1] - begin[codes]
        skip = np.repeat(begin[codes] - np.concatenate([[0], np.cumsum(length)[:-1]]), length)
        both = np.bincount(posted[np.arange(len(skip)) + skip], minlength=len(sets))[i + 1:]
        match = np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[i + 1:] - both)) + i + 1
        found_a.append(np.full(len(match), i))
        found_b.append(match)
    return np.concatenate(found_a), np.concatenate(found_b)


def _confirm(size: int, percent: int):
    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["group", "lo", "hi"]):
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if hi - lo < 2:
                    continue
                unit = table.slice(lo, hi - lo)
                sets = shingle_sets(unit.column("text").combine_chunks(), size)
                a, b = _links(unit.column("node").to_numpy(), *linked_sets(sets, percent))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return confirm


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``version``, ``n_shingles``, ``component_id`` and ``kept`` of each row of ``documents``.

    Texts are linked when 100 * intersection >= ``percent`` * union of their shingle sets; a component
    is everything reachable by links, named by its smallest ``doc_id``, whose row is ``kept``.
    ``percent`` is 80 or more, the range the signatures are made for: a pair of exactly 80 is missed with
    a chance of about 1 in 100,000, and copies of other similar texts still connect it.
    Null, empty and blank texts have no shingles and stand alone; rows with a null id never name a
    component unless all of its ids are null, and are kept only then. Repeated rows get the same result.
    ``version`` is ``xxhash64(text)``, which tells different texts of one id apart.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), "text")
    sketches = stage(texts.mapInArrow(
        _sketch(shingle_words),
        "doc_id long, version long, n_shingles long, set_a long, set_b long, signature binary"), "sketches")
    content = ["n_shingles", "set_a", "set_b"]
    full = sketches.where("n_shingles > 0")
    classes = stage(full.groupBy(*content).agg(
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "version"))).alias("known"),
        F.min("version").alias("version"), F.min("signature").alias("signature"),
    ).withColumn("sample", F.coalesce("known", F.struct(F.lit(None).cast("long").alias("doc_id"), "version"))).drop("known", "version").withColumn("node", F.monotonically_increasing_id()), "classes")

    filed = split_groups(classes.select("signature", "node").mapInArrow(_file_chunks, "key long, node long"), "key", "node", BLOCK)
    near = (filed.join(classes.select("node", "signature"), "node").repartition("key", "lo", "hi")
            .sortWithinPartitions("key", "lo", "hi").mapInArrow(_near_signatures, "a long, b long"))
    coarse = components(near).select(F.col("id").alias("node"), F.col("component_id").alias("group"))

    units = (split_groups(coarse, "group", "node", BLOCK).join(classes.select("node", "sample"), "node")
             .select("group", "lo", "hi", "node", F.col("sample.doc_id").alias("doc_id"), F.col("sample.version").alias("version")))
    one_each = texts.where("text is not null").join(units, (texts.doc_id.eqNullSafe(units.doc_id)) & (texts.version == units.version))
    confirmed = (one_each.select("group", "lo", "hi", "node", "text").repartition("group", "lo", "hi")
                 .sortWithinPartitions("group", "lo", "hi").mapInArrow(_confirm(shingle_words, percent), "a long, b long"))
    named = classes.select(*content, "node").join(
        smallest_members(classes.select("node", F.col("sample.doc_id").alias("first")), confirmed), "node").drop("node")
    out = sketches.join(named, content, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "version", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, on four-word shingles at 80 percent."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(documents, shingle_words=4).drop("version")
