"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.tables import stage


def local_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of ``n`` rows over the links ``a[i]``-``b[i]``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (smallest reachable id) of every id in ``links`` (columns ``a``, ``b``).

    Alternates two star operations: each id hands its larger, then its smaller neighbours to
    the smallest one, which takes a number of rounds logarithmic in the longest path. Every round
    is a minimum per id and a join, so no list of neighbours is ever built, and adaptive
    execution may split the join of an id with very many links.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                  "links")
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = stage(larger, "links")
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stage(moved.unionByName(low.withColumnRenamed("m", "v")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = edges.select(F.col("v").alias("id")).distinct().withColumn("component_id", F.col("id"))
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)


def smallest_members(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the smallest ``first`` of all classes reachable over ``links``.

    ``classes`` has ``node`` and ``first``; ``links`` joins nodes. Classes without links stand alone.
    """
    grouped = components(links).withColumnRenamed("component_id", "root")
    rooted = classes.select("node", "first").join(grouped, F.col("node") == F.col("id"), "left").select(
        "node", "first", F.coalesce("root", "node").alias("root"))
    return rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("node", "component_id")
