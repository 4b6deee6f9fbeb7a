"""Which artists a listener is likely to take up next.

An artist's score for a listener is its mean similarity to the artists that the listener knows, plus the share of all
listeners who know it. Every known artist speaks only for the few artists most like it. Likeness is added up for a block of
listeners and a block of artists at a time, and only a listener's best artists of each block become rows. All other artists
differ by their share of listeners alone: of these, the best known ones that the listener lacks are enough to rank every artist.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.operators.ranking import global_row_number, top_n
from playlog.operators.similar import similar_artists

LISTENERS = 4096  # of a block, about
ARTISTS = 16384  # of a block


def first_absent(known: DataFrame, last: int, n: int) -> DataFrame:
    """The ``n`` smallest of the places 1 to ``last`` that each listener lacks, or all if there are fewer.

    ``known`` has one row per ``listener`` and ``place``.
    """
    ends = known.select("listener").distinct().withColumn("place", F.lit(last + 1).cast("long"))
    order = Window.partitionBy("listener").orderBy("place")
    gaps = known.select("listener", "place").unionByName(ends).select(
        "listener", "place", F.lag("place", 1, 0).over(order).alias("before"), F.row_number().over(order).alias("nth"))
    absent = F.col("before") - (F.col("nth") - 1)  # places lacking up to the start of this gap
    cut = gaps.withColumn("to", F.least(F.col("place") - 1, F.col("before") + n - absent)).where(F.col("to") > F.col("before"))
    return cut.select("listener", F.explode(F.sequence(F.col("before") + 1, F.col("to"))).alias("place"))


def _adder(artists: int, n: int):
    """A function that adds up likeness for the listeners and artists of one group of ``best_likeness``."""

    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = key[1].as_py() * artists
        listeners, known, own, other, similarity = [], [], [], [], []
        share = np.zeros(artists)
        for batch in batches:
            columns = [batch[c] for c in ("listener", "own", "place", "value")]
            for row in range(batch.num_rows):
                listener, left, right, value = (c[row] for c in columns)
                if listener.is_valid:
                    listeners.append(listener.as_py())
                    known.append(left.values.to_numpy())
                elif left.is_valid:
                    own.append(left.values.to_numpy())
                    other.append(right.values.to_numpy() - first)
                    similarity.append(value.values.to_numpy())
                else:
                    places = right.values.to_numpy() - first
                    share[places] = value.values.to_numpy()
        if not own or not known:
            return
        own, other, similarity = (np.concatenate(x) for x in (own, other, similarity))
        order = np.argsort(own, kind="stable")
        own, other, similarity = own[order], other[order], similarity[order]
        for listener, places in zip(listeners, known):
            start, end = np.searchsorted(own, places), np.searchsorted(own, places, "right")
            length = end - start
            at = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
            likeness = np.bincount(other[at], similarity[at], artists)
            here = places - first
            likeness[here[(here >= 0) & (here < artists)]] = 0
            found = np.flatnonzero(likeness)
            score = likeness[found] / len(places) + share[found]
            if len(found) > n:
                # scores are rounded later, so near ties stay
                found = found[score >= np.partition(score, -n)[-n] - 3e-9]
            yield pa.RecordBatch.from_arrays([pa.array([listener] * len(found), pa.string()), pa.array(found + first, pa.int64()),
                                              pa.array(likeness[found], pa.float64())], names=["listener", "place", "likeness"])

    return add_up


def best_likeness(known: DataFrame, alike: DataFrame, shares: DataFrame, n: int, listeners: int = LISTENERS, artists: int = ARTISTS) -> DataFrame:
    """``listener``, ``place`` and ``likeness``, the summed similarity to what the listener knows, of artists that it lacks.

    ``known`` has one row per ``listener`` and ``place``, ``alike`` a ``similarity`` per ``own`` and other ``place``, and ``shares`` every
    place's ``share`` of listeners. Artists may be missing that are not among a listener's ``n`` best by mean similarity plus share.
    """
    lists = known.groupBy("listener").agg(F.collect_list("place").alias("own"))
    rows = lists.count()
    last = shares.agg(F.max("place")).first()[0] or 0
    groups, blocks = -(-rows // listeners) or 1, last // artists + 1
    block = F.floor(F.col("place") / artists)

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    none = F.lit(None)
    units = lists.select(F.pmod(F.xxhash64("listener"), F.lit(groups)).alias("group"), every(blocks).alias("block"), "listener", "own",
                         none.cast("array<long>").alias("place"), none.cast("array<double>").alias("value"))
    near = alike.groupBy(block.alias("block"), F.floor(F.col("own") / artists).alias("_own")).agg(
        F.collect_list(F.struct("own", "place", "similarity")).alias("s"))
    units = units.unionByName(near.select(every(groups).alias("group"), "block", none.cast("string").alias("listener"), F.col("s.own").alias("own"),
                                          F.col("s.place").alias("place"), F.col("s.similarity").alias("value")))
    parts = shares.groupBy(block.alias("block")).agg(F.collect_list(F.struct("place", "share")).alias("s"))
    units = units.unionByName(parts.select(every(groups).alias("group"), "block", none.cast("string").alias("listener"), none.cast("array<long>").alias("own"),
                                           F.col("s.place").alias("place"), F.col("s.share").alias("value")))
    # a number of partitions of its own: groups are few and small, but each is much work
    dealt = units.repartition(min(2 * groups * blocks, 4000), "group", "block")
    return dealt.groupBy("group", "block").applyInArrow(_adder(artists, n), "listener string, place long, likeness double")


def recommend_artists(plays: DataFrame, n: int = 10, neighbours: int = 50) -> DataFrame:
    """For every listener of ``plays``, the ``n`` likeliest artists that it lacks, or all if it lacks fewer.

    Artists are exact names; plays without a name count for none. Ranks run from 1; ties go to the better known artist, then to
    the name. ``neighbours`` is how many similar artists each known artist speaks for.
    """
    pairs = plays.select("listener", "artist").where("listener is not null and artist is not null").distinct()
    counts = pairs.groupBy("artist").agg(F.count(F.lit(1)).alias("listeners"))
    artists = global_row_number(counts, [F.desc("listeners"), F.asc("artist")], "place")
    known = pairs.join(artists.select("artist", "place"), "artist").select("listener", "place").checkpoint()

    place = artists.select("artist", "place")
    alike = (similar_artists(plays, neighbours).join(place.withColumnRenamed("place", "own"), "artist")
             .join(place.withColumnRenamed("artist", "similar_artist"), "similar_artist").select("own", "place", "similarity"))
    sizes = known.groupBy("listener").agg(F.count(F.lit(1)).alias("knows"))
    total = sizes.count()
    named = best_likeness(known, alike, artists.select("place", (F.col("listeners") / F.lit(total)).alias("share")), n)
    absent = first_absent(known, artists.count(), n).withColumn("likeness", F.lit(0.0))
    both = named.unionByName(absent).groupBy("listener", "place").agg(F.sum("likeness").alias("likeness"))

    # rounded, so that the order in which tasks add up decides no tie
    score = F.round(F.col("likeness") / F.col("knows") + F.col("listeners") / F.lit(total), 9)
    scored = both.join(sizes, "listener").join(artists.select("place", "listeners"), "place").select("listener", "place", score.alias("score"))
    top = top_n(scored, [F.desc("score"), F.asc("place")], n, ["listener"])
    return top.join(place, "place").select("listener", "rank", "artist", "score")
