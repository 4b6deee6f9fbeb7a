"""Staged tables, whole groups from sorted partitions, and groups split into blocks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.session import scratch_path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps start from the written files, so a lost executor never repeats the work
    before them, and several readers share one computation.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup the batches of a partition sorted by integer ``keys`` so that no group is cut.

    Yields tables with the row offsets of their groups (first 0, last the row count).
    """
    held: list[pa.RecordBatch] = []

    def offsets(table: pa.Table) -> np.ndarray:
        change = np.zeros(table.num_rows - 1, bool)
        for k in keys:
            v = table.column(k).to_numpy()
            change |= v[1:] != v[:-1]
        return np.concatenate([[0], np.flatnonzero(change) + 1])

    def same(a: pa.RecordBatch, b: pa.RecordBatch) -> bool:
        return all(a.column(k)[a.num_rows - 1] == b.column(k)[b.num_rows - 1] for k in keys)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if len(held) > 1 and same(held[0], batch):
            continue
        table = pa.Table.from_batches(held)
        cuts = offsets(table)
        if len(cuts) > 1:
            yield table.slice(0, cuts[-1]), cuts
        held = table.slice(cuts[-1]).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.append(offsets(table), table.num_rows)


def split_groups(df: DataFrame, key: str, row: str, size: int) -> DataFrame:
    """Deal each group of ``key`` into blocks of about ``size`` rows and pair the blocks.

    Every unordered pair of a group's rows meets in at least one (``key``, ``lo``, ``hi``)
    unit: its two rows lie in block ``lo`` and block ``hi`` (column ``block``). A unit holds
    about two blocks whatever the size of the group. Groups of one row are left out.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    blocks = F.ceil(F.col("_rows") / F.lit(size))
    dealt = df.join(counts, key).withColumn("_blocks", blocks).withColumn("block", F.pmod(F.xxhash64(row), "_blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    return (dealt.withColumn("_other", other)
            .withColumn("lo", F.least("block", "_other")).withColumn("hi", F.greatest("block", "_other"))
            .drop("_rows", "_blocks", "_other"))


def hide_names(df: DataFrame, used: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with all columns but ``used`` under names that no operator uses, and the columns that turn them back."""
    names = [c if c in used else f"_column_{i}" for i, c in enumerate(df.columns)]
    return df.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, df.columns)]
