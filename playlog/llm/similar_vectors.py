"""Near-duplicate embeddings: spherical k-means cells with blocked cosine products inside.

Vectors at a cosine of ``least`` or more lie within sqrt(2 - 2 * least) of each other on the unit
sphere. If they belong to two cells, one of them is no further than half of that from the
plane between the two centres. So each vector also visits the cells whose plane is that close,
and every linked pair meets in the cell of one of the two: the search is exact whatever the centres are. Visitors are
compared with the vectors that belong to a cell, never with each other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.components import local_labels, smallest_members
from playlog.llm.tables import stage, whole_groups
from playlog.llm.vectors import matrices, sample_vectors, unpack

SAMPLE = 20_000
CELL = 1000
BLOCK, VISITORS = 2000, 6000
MOST_CELLS = 500


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, home, vectors)
        length = np.linalg.norm(total, axis=1)
        centres = np.where(length[:, None] > 1e-9, total / np.maximum(length, 1e-9)[:, None], centres)
    return np.unique(centres, axis=0)


def _units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with its vector at length 1, or null where it can link with nothing."""
    for batch in batches:
        units: list[bytes | None] = [None] * batch.num_rows
        for rows, values in matrices(batch.column("embedding")):
            most = np.abs(values).max(axis=1, initial=0)
            fit = np.isfinite(most) & (most > 0)
            scaled = values[fit] / most[fit][:, None]
            for r, u in zip(rows[fit], scaled / np.linalg.norm(scaled, axis=1)[:, None] + 0.0):
                units[r] = u.tobytes()
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(units, pa.binary())], names=["vec_id", "unit"])


def _assign(centres: dict[int, np.ndarray], reach: float):
    """File each vector under its own cell and those it visits; ``cells`` starts with its own."""
    gaps = {d: np.linalg.norm(c[:, None] - c[None], axis=2) + np.eye(len(c)) for d, c in centres.items()}

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column("unit")).to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                nodes, dim = batch.column("node").take(pa.array(rows)), int(size) // 8
                if dim in centres:
                    close = unpack(batch.column("unit").take(pa.array(rows))) @ centres[dim].T
                    home = close.argmax(axis=1)
                    off = (close[np.arange(len(rows)), home][:, None] - close) / gaps[dim][home]
                    cells = [[int(h), *(int(c) for c in np.flatnonzero(o <= reach) if c != h)] for h, o in zip(home, off)]
                else:
                    cells = [[0]] * len(rows)
                yield pa.RecordBatch.from_arrays(
                    [nodes, pa.array([dim] * len(rows), pa.int64()), pa.array(cells, pa.list_(pa.int32()))],
                    names=["node", "dim", "cells"])

    return assign


def _units_of_work(filed: DataFrame) -> DataFrame:
    """Deal each cell's own vectors and its visitors into blocks and pair every own block with all blocks.

    A pair of blocks is a unit (``cell``, ``lo``, ``hi``), whose size is bounded; a visitor is copied once for each block
    of the cell's own vectors, of which there are few.
    """
    sizes = filed.groupBy("cell").agg(F.count_if("own").alias("_own"), F.count_if(~F.col("own")).alias("_visitors")).where("_own > 0 and _own + _visitors > 1")
    own, visiting = F.ceil(F.col("_own") / BLOCK), F.ceil(F.col("_visitors") / VISITORS)
    dealt = filed.join(sizes, "cell").withColumn(
        "block", F.when(F.col("own"), F.pmod(F.xxhash64("node"), own)).otherwise(own + F.pmod(F.xxhash64("node"), F.greatest(visiting, F.lit(1)))))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("own"), own + visiting).otherwise(own) - 1)
    return dealt.withColumn("_other", F.explode(others)).select(
        "cell", "node", "block", F.least("block", "_other").alias("lo"), F.greatest("block", "_other").alias("hi"))


def _compare(least: float):
    """Links of a unit: per vector the copies it links with, and a star per local component."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, ["cell", "lo", "hi"]):
            for begin, end in zip(cuts[:-1], cuts[1:]):
                unit = table.slice(begin, end - begin)
                vectors, node = unpack(unit.column("unit")), unit.column("node").to_numpy()
                cell, lo, hi = (unit.column(c)[0].as_py() for c in ("cell", "lo", "hi"))
                cell &= 0xFFFFFFFF
                copies, block = unit.column("copies").to_numpy(), unit.column("block").to_numpy()
                cells = unit.column("cells").to_pylist()
                home = np.array([c[0] for c in cells])
                visits = np.zeros((len(cells), max(map(max, cells)) + 1), bool)
                for i, c in enumerate(cells):
                    visits[i, c] = True
                left, right = np.flatnonzero(block == lo), np.flatnonzero(block == hi)
                a, b = np.nonzero(vectors[left] @ vectors[right].T >= least)
                a, b = left[a], right[b]
                own_a, own_b = home[a] == cell, home[b] == cell
                # of a pair from two cells that meets in both, the cell of the lower number counts it
                elsewhere = np.where(own_a, visits[a, home[b]] & (home[b] < cell), visits[b, home[a]] & (home[a] < cell))
                keep = (own_a | own_b) & ((own_a & own_b) | ~elsewhere) & ((a < b) if lo == hi else True)
                a, b = a[keep], b[keep]
                links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
                label, some = local_labels(len(node), a, b), np.flatnonzero(links)
                if len(some):
                    yield pa.RecordBatch.from_arrays([pa.array(node[some]), pa.array(node[label[some]]), pa.array(links[some].astype(np.int64))],
                                                     names=["a", "b", "links"])

    return compare


def similar_vectors(embeddings: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of each row of ``embeddings``.

    Rows are linked when the cosine of their vectors (column ``embedding``) is at least ``least``, whatever
    other columns say; a component is named by its smallest ``vec_id``, whose row is kept.
    Null, empty and zero vectors and those with a null or non-finite component link with nothing,
    as do vectors of different lengths. Repeated rows count as separate vectors.
    Centres are fitted on at most ``SAMPLE`` vectors; they steer the cost, not the result.
    """
    rows = embeddings.select("vec_id", "embedding")
    units = stage(rows.mapInArrow(_units, "vec_id long, unit binary"), "units")
    vectors = stage(units.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                    .withColumn("node", F.monotonically_increasing_id()), "vectors")
    cells = min(MOST_CELLS, -(-vectors.count() // CELL))
    centres = {m.shape[1]: fit_centres(m, cells) for m in sample_vectors(vectors, "unit", SAMPLE)}
    reach = np.sqrt(2 - 2 * least) / 2 + 1e-6

    homes = stage(vectors.select("node", "unit").mapInArrow(_assign(centres, reach), "node long, dim long, cells array<int>"), "cells")
    cell = F.shiftleft("dim", 32).bitwiseOR(F.col("cell").cast("long"))
    filed = homes.select("node", "dim", F.posexplode("cells").alias("place", "cell")).select("node", cell.alias("cell"), (F.col("place") == 0).alias("own"))
    units_of = _units_of_work(filed).join(homes.drop("dim"), "node").join(vectors.drop("first"), "node")
    links = stage(units_of.repartition("cell", "lo", "hi").sortWithinPartitions("cell", "lo", "hi")
                  .mapInArrow(_compare(least), "a long, b long, links long"), "vector-links")

    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (vectors.join(smallest_members(vectors, links.select("a", "b")), "node").join(counts, "node", "left")
             .select("unit", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = units.join(named, "unit").drop("unit")
    alone = units.where("unit is null").select("vec_id", F.col("vec_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return found.select("vec_id", "component_id", "n_links").unionByName(alone).select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def run_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every embedding at a cosine of 0.95 or more."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
