"""Mix text sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled order that depends only on the seed.
A document's virtual finish time is the number of words its source has handed out up to and
including it, divided by the source's target. Taking all documents in the order of their finish
times gives every source its share at any moment; the mix ends when the total budget is used up.
A source asked for more words than it has goes through its documents again.

Running totals are taken per slice of a source (by shuffle order) and per slot of virtual time,
on top of the totals of the slices and slots before, so that no source and no moment is one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.tables import hide_names, stage
from playlog.llm.words import WORD

SLICES = 4096
ADDED = ["size", "source_size", "target", "copies", "taken"]


def weights_in_turn(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: sources by code point, null last, take the weights of ``cycle`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return documents.select("source").distinct().select("source", F.get(weights, place % len(cycle)).alias("weight"))


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Each source's ``target``: ``share`` of all words dealt by weight, at most ``most`` times its size.

    ``sizes`` has ``source_size`` and ``weight``. What a source cannot take goes to the others by weight.
    In the order of limit over weight, a source is at its limit if an even deal among it and
    the sources after it would give it that much.
    """
    limit, everything = F.col("source_size") * F.lit(float(most)), Window.partitionBy()
    order = Window.orderBy(F.when(F.col("weight") > 0, limit / F.col("weight")).asc_nulls_last(), F.col("_source"))
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    dealt = sizes.withColumn("_level", left / F.nullif(F.sum("weight").over(rest), F.lit(0.0)))
    full = F.col("_level") * F.col("weight") >= limit
    level = F.max(F.when(~full, F.col("_level"))).over(everything)
    return (dealt.withColumn("target", F.when(F.col("weight") <= 0, 0.0).when(full, limit)
                             .otherwise(level * F.col("weight"))).drop("_level"))


def _finish(copy: Column | int) -> Column:
    return (F.col("_passed") + F.col("source_size") * copy) / F.nullif("target", F.lit(0.0))


def _slot(finish: Column) -> Column:
    """Slots of virtual time in order, evenly wide up to 2 and then by the logarithm: a small target spreads far."""
    return F.when(finish < 2, F.floor(finish * SLICES)).otherwise(2 * SLICES + F.floor(F.log2(finish / 2) * SLICES))


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``documents`` with how often and how much of each the mix takes.

    Adds ``size`` (words), ``source_size``, ``target`` (words wanted of its source), ``copies`` and ``taken``
    (words taken, repeats counted), replacing columns of those names. ``weights`` has one row
    per ``source``, null included; a source without a positive weight gives nothing. The mix holds
    ``share`` times all words, and no document more than ``most`` times, rounded up. Null, empty and
    blank texts have size 0 and are never taken. Runs on the same rows take the same documents.
    """
    def named(df: DataFrame) -> DataFrame:
        return df.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))

    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    hidden, restored = hide_names(documents.drop(*ADDED), ["doc_id", "source", "text"])
    rows = named(hidden).withColumn("_order", order).withColumn(
        "_slice", F.pmod(F.shiftright("_order", 40), F.lit(SLICES))).withColumn(
        "size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    slim = stage(rows.select("_source", "_slice", "_order", "doc_id", "size"), "mix-sizes")

    slices = slim.groupBy("_source", "_slice").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_earlier", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    sizes = (slices.groupBy("_source").agg(F.sum("_words").alias("source_size"))
             .join(named(weights).select("_source", F.col("weight").cast("double")), "_source", "left").fillna(0.0, ["weight"]))
    queues = stage(slices.drop("_words").join(source_targets(sizes, share, most), "_source"), "mix-queues")

    def queued(df: DataFrame) -> DataFrame:
        running = Window.partitionBy("_source", "_slice").orderBy("_order", "doc_id", "size").rowsBetween(
            Window.unboundedPreceding, 0)
        return df.join(queues, ["_source", "_slice"]).withColumn("_passed", F.col("_earlier") + F.sum("size").over(running))

    rounds = range(math.ceil(most))
    copies = (queued(slim.where("size > 0")).select("size", F.explode(F.array(*[_finish(k) for k in rounds])).alias("finish"))
              .where("finish is not null").withColumn("slot", _slot(F.col("finish"))))
    slots = copies.groupBy("slot").agg(F.sum("size").alias("_words")).withColumn(
        "_earlier", F.coalesce(F.sum("_words").over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    budget = queues.select("_source", "target").distinct().agg(F.sum("target")).first()[0] or 0.0
    total = F.col("_earlier") + F.sum("size").over(Window.partitionBy("slot").orderBy("finish"))
    # half a word of slack keeps the last document when the targets add up to it exactly
    last = (copies.join(slots.where(F.col("_earlier") <= budget), "slot").select("finish", total.alias("total"))
            .where(F.col("total") <= budget + 0.5).agg(F.max("finish")).first()[0])
    taken = sum((F.when(_finish(k) <= F.lit(last), 1).otherwise(0) for k in rounds), F.lit(0))
    mixed = queued(rows).withColumn("copies", F.when(F.col("size") > 0, taken).otherwise(0))
    return mixed.withColumn("taken", F.col("size") * F.col("copies")).select(*restored, *ADDED)


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources, weighted 5, 2, 1 in turn, takes."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix_sources(documents, weights_in_turn(documents, (5, 2, 1)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
