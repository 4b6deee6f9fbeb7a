"""Top-k with ranks, globally or per group.

Ranks are row numbers, so ties get different ranks; every ordering ends with the
grouping keys so the order among ties is defined. A filter ``row_number() <= n``
is planned as a window group limit: each task keeps its own first ``n`` rows per
group before the shuffle, so a hot group sends at most ``n`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, by: Sequence[str] = (),
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows (per ``by`` group) in ``order`` and number them from 1."""
    if n < 0:
        raise ValueError("n must not be negative")
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w).cast("long"))
        .where(F.col(rank_col) <= n)
    )


def number_rows(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (),
                col: str = "rank") -> DataFrame:
    """Number every row from 1 in ``order`` (per group); no limit. ``order`` tells all rows of a group apart."""
    if not by:
        return global_row_number(df, order, col)
    return df.withColumn(col, F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str,
                   prefix: str = "_r_") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; right key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(prefix + c) if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[prefix + k])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[prefix + k for k in keys])


def global_row_number(df: DataFrame, order: Sequence[Column | str], col: str = "seq") -> DataFrame:
    """Number all rows from 1 in ``order`` (a unique key) without a single-task window.

    Rows are range-partitioned and sorted on ``order``; inside a partition the
    position comes from ``monotonically_increasing_id`` (partition index in the
    upper bits, row index in the lower 33), and each partition's offset is the
    number of rows in the partitions before it, a table of one row per partition.
    The numbered partitions are checkpointed (written once, reliably) so that the
    counts and the rows cannot come from two differently sampled range exchanges.
    """
    from playlog.session import checkpoint_dir

    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    local = local.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33))
    # counts and rows must see the same partitions: a second range exchange could sample other
    # bounds, so the numbered partitions are written once to the shared checkpoint folder
    checkpoint_dir(df.sparkSession)
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(col, (F.col("_off") + F.col("_pos") + 1).cast("long"))
            .drop("_part", "_mid", "_pos", "_off"))
