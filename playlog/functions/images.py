"""Choosing a play's cover image from the sizes the feed offers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Image size names in increasing order of preference; their weight is the
# 1-based position (small 1, medium 2, large 3, extralarge 4). Other sizes weigh 0.
IMAGE_SIZES = ["small", "medium", "large", "extralarge"]


def size_weight(size: Column) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in IMAGE_SIZES]), size)


def best_image_url(images: Column) -> Column:
    """URL of the first image with the greatest positive weight, '' when none.

    An empty text still wins when its size is the largest, so the result can be ''.
    """
    start = F.struct(F.lit(0).cast("long").alias("w"), F.lit("").alias("url"))
    return F.aggregate(
        F.coalesce(images, F.array()),
        start,
        lambda acc, img: F.when(
            size_weight(img["_size"]) > acc["w"],
            F.struct(
                size_weight(img["_size"]).cast("long").alias("w"),
                F.coalesce(img["_VALUE"], F.lit("")).alias("url"),
            ),
        ).otherwise(acc),
        lambda acc: acc["url"],
    )
