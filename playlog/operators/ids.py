"""New ids for rows: hashes of their natural key, with clashes noticed and settled."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.session import checkpoint_dir


def natural_hash(keys: Sequence[str], tag: str = "") -> Callable[[int], Column]:
    """A 64-bit hash of the key columns (NULL differs from '') that changes with the attempt."""
    parts = [p for k in keys for p in (F.coalesce(F.col(k).cast("string"), F.lit("")), F.col(k).isNull())]

    def hashed(attempt: int) -> Column:
        return F.xxhash64(F.lit(tag), *parts, *([F.lit(attempt)] if attempt else []))

    return hashed


def with_unused_ids(rows: DataFrame, keys: Sequence[str], taken: DataFrame, hashed: Callable[[int], Column]) -> DataFrame:
    """``rows`` (one per natural key) with an ``id`` that no other row and no row of ``taken`` has.

    A row's id is the hash of its key. Where two rows share a hash, or ``taken`` holds it, the row that comes
    later by its key is hashed again with the next attempt. The same rows and ids always give the same result.
    """
    checkpoint_dir(rows.sparkSession)
    placed, taken, attempt = [], taken.select("id"), 0
    while True:
        tried = rows.withColumn("id", hashed(attempt))
        first = F.row_number().over(Window.partitionBy("id").orderBy(*keys)) == 1
        held = taken.join(tried.select("id").distinct(), "id", "left_semi").distinct().withColumn("_held", F.lit(True))
        marked = tried.withColumn("_first", first).join(held, "id", "left").withColumn(
            "_free", F.col("_first") & F.col("_held").isNull()).drop("_first", "_held").checkpoint()
        free = marked.where("_free").drop("_free")
        placed.append(free)
        rows = marked.where("not _free").drop("_free", "id")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, placed)
        taken, attempt = taken.unionByName(free.select("id")), attempt + 1
