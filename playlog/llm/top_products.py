"""Exact top-k search by inner product over vectors sorted by length.

Vectors are scaled to integers, sorted by descending length and packed into blocks. The
longest ones are compared with every query first, which gives each query a score to beat.
In a block, products are summed over the leading axes of a rotation (from a singular value
decomposition) that gathers most of the length there; by Cauchy-Schwarz the axes left out add at most
the product of the residual lengths. Pairs that cannot reach the score to beat are dropped, and the
rest are scored exactly on the integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.tables import stage, whole_groups
from playlog.llm.vectors import matrices, sample_vectors, unpack
from playlog.operators.ranking import top_n

SAMPLE = 10_000
HEAD = 4096
BLOCK = 4096
QUERIES = 1024


def _scaled(scale: float):
    def scaled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in matrices(batch.column("embedding")):
                fit = np.isfinite(values).all(axis=1)
                whole = np.floor(values[fit] * scale) + 0.0
                yield pa.RecordBatch.from_arrays(
                    [c.take(pa.array(rows[fit])) for c in (batch.column("vec_id"), batch.column("is_query"))]
                    + [pa.array([w.tobytes() for w in whole], pa.binary()), pa.array(np.linalg.norm(whole, axis=1)),
                       pa.array(np.full(fit.sum(), values.shape[1]))], names=["vec_id", "is_query", "whole", "length", "dim"])

    return scaled


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of integers held as doubles; beyond 2**53, where doubles round, by Python integers."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = [[[int(x) for x in row] for row in m] for m in (queries, vectors)]
    exact = [[sum(x * y for x, y in zip(q, v)) for v in whole[1]] for q in whole[0]]
    return np.array([[min(max(x, -2**63), 2**63 - 1) for x in row] for row in exact], np.int64).reshape(len(queries), len(vectors))


def best(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((vec_id, np.invert(score), query))
    sorted_query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_query, sorted_query) < k]


def _beat(head: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    """Add the score that each query has to beat: its ``k``-th best among the longest vectors."""

    def beat(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            floor = np.full(batch.num_rows, np.iinfo(np.int64).min)
            dims, rows = batch.column("dim").to_numpy(), batch.column("row").to_numpy()
            for dim in set(dims.tolist()) & set(head):
                at = np.flatnonzero(dims == dim)
                ids, vectors = head[dim]
                for part in np.array_split(at, -(-len(at) // QUERIES)):
                    score = products(unpack(batch.column("whole").take(pa.array(part))), vectors)
                    score[rows[part][:, None] == ids] = np.iinfo(np.int64).min
                    if score.shape[1] >= k:
                        floor[part] = np.partition(score, -k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floor)], names=[*batch.schema.names, "floor"])

    return beat


def _search(rotations: dict[int, np.ndarray], k: int):
    """Score a unit, one block of vectors against one block of queries."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["dim", "block", "part"]):
            for begin, end in zip(cuts[:-1], cuts[1:]):
                unit = table.slice(begin, end - begin)
                asks = unit.column("asks").to_numpy()
                values, rows, ids = unpack(unit.column("whole")), unit.column("row").to_numpy(), unit.column("vec_id").to_numpy()
                q, v = np.flatnonzero(asks), np.flatnonzero(~asks)
                if not len(q) or not len(v):
                    continue
                floor = unit.column("floor").to_numpy()[q]
                turned = values @ rotations.get(values.shape[1], np.eye(values.shape[1]))
                lead = max(1, values.shape[1] // 4)
                rest = np.linalg.norm(turned[:, lead:], axis=1)
                reach = turned[q, :lead] @ turned[v, :lead].T + rest[q][:, None] * rest[v]
                slack = 1 + 1e-9 * np.linalg.norm(values[q], axis=1) * np.linalg.norm(values[v], axis=1).max()
                hope = reach + slack[:, None] >= floor[:, None]
                wanted = np.flatnonzero(hope.any(axis=0))
                score = products(values[q], values[v[wanted]])
                a, b = np.nonzero(hope[:, wanted] & (score >= floor[:, None]) & (rows[q][:, None] != rows[v[wanted]]))
                score, b = score[a, b], v[wanted[b]]
                top = best(a, score, ids[b], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (rows[q[a[top]]], ids[q[a[top]]], ids[b[top]], score[top])],
                    names=["query_row", "query_id", "vec_id", "score"])

    return search


def top_products(embeddings: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` other rows of highest inner product with each query row.

    Components are ``floor(scale * x)``. Ties go to the smaller ``vec_id``. Null and empty vectors and those with
    a null or non-finite component take no part, vectors of different lengths are not compared, and
    a repeated row is another row, so it can be found. Scores beyond 64 bits stay at the limit.
    """
    rows = embeddings.where("vec_id is not null").select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    whole = stage(rows.mapInArrow(_scaled(scale), "vec_id long, is_query boolean, whole binary, length double, dim long")
                  .repartitionByRange(F.desc("dim"), F.desc("length"), "vec_id").sortWithinPartitions(F.desc("dim"), F.desc("length"))
                  .withColumn("row", F.monotonically_increasing_id()), "by-length")
    # a row's number is its partition and its place there, so dividing it cuts the sorted order into blocks
    vectors = whole.withColumn("block", F.floor(F.col("row") / BLOCK))
    head: dict[int, list] = {}
    for r in whole.orderBy(F.desc("length"), "row").limit(HEAD).select("dim", "row", "whole").collect():
        head.setdefault(r.dim, []).append((r.row, bytes(r.whole)))
    longest = {d: (np.array([r for r, _ in v]), unpack(pa.array([w for _, w in v]))) for d, v in head.items()}
    rotations = {m.shape[1]: np.linalg.svd(m.T @ m)[0] for m in sample_vectors(whole, "whole", SAMPLE)}

    asked = stage(whole.where("is_query").select("dim", "row", "vec_id", "whole").mapInArrow(
        _beat(longest, k), "dim long, row long, vec_id long, whole binary, floor long"), "queries")
    parts = max(1, -(-asked.count() // QUERIES))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    blocks = vectors.select("dim", "block").distinct().withColumn("part", every_part)
    queries = asked.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts))).join(blocks, ["dim", "part"])
    columns = ["dim", "block", "part", "row", "vec_id", "whole", "floor", "asks"]
    dealt = vectors.withColumn("part", every_part)
    units = (dealt.withColumn("floor", F.lit(0).cast("long")).withColumn("asks", F.lit(False)).select(columns)
             .unionByName(queries.withColumn("asks", F.lit(True)).select(columns)))
    found = units.repartition("dim", "block", "part").sortWithinPartitions("dim", "block", "part").mapInArrow(
        _search(rotations, k), "query_row long, query_id long, vec_id long, score long")
    ranked = top_n(found, [F.desc("score"), F.asc("vec_id")], k, by=["query_row"])
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings of highest inner product with every fiftieth one."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_products(embeddings, F.col("vec_id") % 50 == 0)
