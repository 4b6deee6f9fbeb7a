"""Which artists share their listeners.

Two artists are as similar as the listeners who know both, divided by those who know either. Artists
are numbered in the order of their names and dealt into blocks of bounded size. Each pair of blocks is a
group of its own, whose task counts the shared listeners in a table of one block by the other: memory
stays the same however many listeners there are, and the pairs met are never rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators.ranking import global_row_number, top_n
from playlog.session import checkpoint_dir

BLOCK = 4096
SLICE = 1 << 20  # cells of a table that are ranked at once


def _nearest(shared: np.ndarray, own: np.ndarray, other: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``n`` most similar columns; ties go to more shared listeners, then to the first column."""
    rows, columns = [], []
    step = max(1, SLICE // shared.shape[1])
    for start in range(0, len(shared), step):
        part = shared[start:start + step]
        similarity = part / np.maximum(own[start:start + step, None] + other - part, 1)
        least = np.partition(similarity, -n, axis=1)[:, -n, None] if n < shared.shape[1] else 0
        row, column = np.nonzero((similarity >= least) & (part > 0))
        order = np.lexsort((column, -part[row, column], -similarity[row, column], row))
        row, column = row[order], column[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < n
        rows.append(row[first] + start)
        columns.append(column[first])
    return np.concatenate(rows), np.concatenate(columns)


def _pair_counter(block: int, last: int, nearest: int | None):
    """A function that counts the shared listeners of the artists of two blocks; ``last`` is the greatest artist number."""

    def lists(column: pa.Array) -> list[np.ndarray]:
        return np.split(column.flatten().to_numpy(), column.offsets.to_numpy()[1:-1] - column.offsets[0].as_py())

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lo, hi = (k.as_py() for k in key)
        shared = np.zeros([min(block, last + 1 - k * block) for k in (lo, hi)], np.int32)
        sizes = [np.zeros(length, np.int64) for length in shared.shape]
        for batch in batches:
            for side, left, right in zip(batch["side"].to_pylist(), lists(batch["left"]), lists(batch["right"])):
                if side is None:
                    shared[left[:, None], right] += 1  # a listener has each artist once
                else:
                    sizes[side][left] = right
        if lo == hi:
            np.fill_diagonal(shared, 0)
        if nearest is None:
            a, b = np.nonzero(shared)
        else:
            a, b = _nearest(shared, sizes[0], sizes[1], nearest)
            of_b, of_a = _nearest(np.ascontiguousarray(shared.T), sizes[1], sizes[0], nearest)
            a, b = np.divmod(np.unique(np.concatenate((a * block + b, of_a * block + of_b))), block)
        if lo == hi:
            a, b = a[a < b], b[a < b]
        for start in range(0, len(a), SLICE):
            x, y = a[start:start + SLICE], b[start:start + SLICE]
            yield pa.RecordBatch.from_arrays([pa.array(x + lo * block), pa.array(y + hi * block), pa.array(shared[x, y].astype(np.int64))],
                                             names=["a", "b", "shared"])

    return count


def shared_listeners(known: DataFrame, block: int = BLOCK, nearest: int | None = None) -> DataFrame:
    """``a``, ``b`` (a < b) and ``shared``: how many listeners know both artists, for pairs that share any.

    ``known`` has one row per ``listener`` and ``artist`` number; numbers run from 0 or 1 without wide gaps. With ``nearest``, pairs
    may be missing that are not among the ``nearest`` most similar ones of either artist (see ``similar_artists``).
    """
    last = known.agg(F.max("artist")).first()[0] or 0
    blocks = last // block + 1
    own = F.floor(F.col("artist") / block)
    place = (F.col("artist") % block).cast("int")
    lists = known.groupBy("listener", own.alias("lo")).agg(F.collect_list(place).alias("left"))
    met = lists.join(lists.toDF("listener", "hi", "right"), "listener").where("lo <= hi").select(
        "lo", "hi", F.lit(None).cast("int").alias("side"), "left", "right")
    units = met
    if nearest is not None:
        sizes = known.groupBy("artist").agg(F.count(F.lit(1)).cast("int").alias("n")).groupBy(own.alias("own")).agg(
            F.collect_list(F.struct(place.alias("place"), "n")).alias("s"))
        every = sizes.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
        for side, lo, hi in ((0, "own", "other"), (1, "other", "own")):
            units = units.unionByName(every.where(F.col(lo) <= F.col(hi)).select(
                F.col(lo).alias("lo"), F.col(hi).alias("hi"), F.lit(side).alias("side"), F.col("s.place").alias("left"), F.col("s.n").alias("right")))
    # a number of partitions of its own: groups are few and small, but each is much work
    dealt = units.repartition(min(blocks * (blocks + 1), 4000), "lo", "hi")
    return dealt.groupBy("lo", "hi").applyInArrow(_pair_counter(block, last, nearest), "a long, b long, shared long")


def similar_artists(plays: DataFrame, n: int = 10, block: int = BLOCK) -> DataFrame:
    """Each artist's ``n`` most similar artists, ranked from 1; ties go to more shared listeners, then to the name.

    Artists are exact names; plays without a name count for none. An artist that shares no listener has no row.
    """
    checkpoint_dir(plays.sparkSession)
    known = plays.select("listener", "artist").where(F.col("artist").isNotNull()).distinct().checkpoint()
    names = global_row_number(known.groupBy("artist").agg(F.count(F.lit(1)).alias("listeners")), ["artist"], "number")
    numbered = known.join(names.select("artist", "number"), "artist").select("listener", F.col("number").alias("artist")).checkpoint()
    pairs = shared_listeners(numbered, block, n)
    sizes = names.select("number", "listeners")
    sized = (pairs.join(sizes.toDF("a", "of_a"), "a").join(sizes.toDF("b", "of_b"), "b")
             .withColumn("similarity", F.col("shared") / (F.col("of_a") + F.col("of_b") - F.col("shared"))))
    both = sized.select("shared", "similarity", F.explode(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")),
                                                                  F.struct(F.col("b").alias("own"), F.col("a").alias("other")))).alias("p"))
    top = top_n(both.select("p.*", "shared", "similarity"), [F.desc("similarity"), F.desc("shared"), F.asc("other")], n, ["own"])
    return (top.join(names.select(F.col("number").alias("own"), "artist"), "own")
            .join(names.select(F.col("number").alias("other"), F.col("artist").alias("similar_artist")), "other")
            .select("artist", "rank", "similar_artist", "shared", "similarity"))
