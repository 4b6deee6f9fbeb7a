"""Selecting plays: time ranges, periods, repeats and stored copies.

Every range filter is written on ``dt`` and, redundantly, on the ``ym`` partition
column, because a filter on ``dt`` alone does not prune month partitions. Both
reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.time import Period, as_utc, ts_literal, yyyymm


def distinct_plays(plays: DataFrame) -> DataFrame:
    """One row per play id: stored copies of a row (same id) count once.

    Rows sharing an id are whole copies, so a plain ``distinct`` over the projected
    columns (which include ``id``) keeps exactly one per id. It plans as a hash
    aggregate with a map-side partial step, unlike ``dropDuplicates(["id"])``,
    whose ``first()`` over strings falls back to a sort-based aggregate.
    """
    if "id" not in plays.columns:
        raise ValueError("distinct_plays needs the id column")
    return plays.distinct()


def not_flagged(plays: DataFrame) -> DataFrame:
    """Drop plays flagged as repeats; a NULL flag reads as not flagged."""
    return plays.where(~F.coalesce(F.col("duplicate"), F.lit(False)))


def range_condition(start: _dt.datetime | None, end: _dt.datetime | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ym") >= F.lit(yyyymm(start))) & (F.col("dt") >= ts_literal(start))
    if end is not None:
        # end is exclusive; the month holding the instant just before it is the last
        last = end - _dt.timedelta(microseconds=1)
        cond = cond & (F.col("ym") <= F.lit(yyyymm(last))) & (F.col("dt") < ts_literal(end))
    return cond


def in_range(plays: DataFrame, start=None, end=None) -> DataFrame:
    """Plays with start <= dt < end (UTC); either bound may be omitted."""
    start = as_utc(start) if start is not None else None
    end = as_utc(end) if end is not None else None
    return plays.where(range_condition(start, end))


def filter_plays(plays: DataFrame, start=None, end=None, year: int | None = None,
                 artist: str | None = None) -> DataFrame:
    """Select by time range, UTC year and exact artist name (all optional)."""
    if year is not None:
        plays = in_range(plays, _dt.datetime(year, 1, 1), _dt.datetime(year + 1, 1, 1))
    if start is not None or end is not None:
        plays = in_range(plays, start, end)
    if artist is not None:
        plays = plays.where(F.col("artist") == F.lit(artist))
    return plays


def in_period(plays: DataFrame, p: Period) -> DataFrame:
    """Plays of a resolved period, tagged with its bounds and title."""
    return in_range(plays, p.start, p.end).select(
        "*",
        ts_literal(p.start).alias("period_start"),
        ts_literal(p.end).alias("period_end"),
        F.lit(p.title).alias("title_of_period"),
    )


def with_image_urls(plays: DataFrame, image: DataFrame, how: str = "left") -> DataFrame:
    """Attach the cover URL of each play's image_id (``image_url``).

    ``how="inner"`` keeps only plays whose image_id matches an image row.
    """
    img = image.select(F.col("id").alias("_image_key"), F.col("url").alias("image_url"))
    return plays.join(img, plays["image_id"] == img["_image_key"], how).drop("_image_key")
