"""The JSON report sink: one document per report kind and listener.

Documents follow the report records of the application's data routes:
``{listener, mode, startDate, endDate, artists|newArtists|tracks|clock}`` for period reports
and ``{listener, offset, count, activity}`` for recent plays. Rows of a group are gathered with
``collect_list`` only after the report has been cut to its top ``n`` (or 24
clock hours), so a document never holds more than one bounded report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.functions.time import as_utc, ts_literal

ISO = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _iso(ts: Column) -> Column:
    return F.date_format(ts, ISO)


def _documents(report: DataFrame, kind: str, item: Column, order: str, envelope: Sequence[Column], groups: DataFrame,
               by: Sequence[str]) -> DataFrame:
    """One document per row of ``groups``, with an empty list where the report has no rows."""
    rows = report.select(*by, F.struct(F.col(order).alias("_order"), item.alias("item")).alias("row"))
    gathered = rows.groupBy(*by).agg(F.sort_array(F.collect_list("row")).alias("rows"))
    items = F.coalesce(F.transform("rows", lambda r: r["item"]), F.array())
    document = F.struct(*by, *envelope, items.alias(kind))
    return groups.join(gathered, list(by), "left").select(F.lit(kind).alias("kind"), *by, F.to_json(document).alias("document"))


def period_documents(report: DataFrame, kind: str, items: Sequence[Column], order: str, mode: str, start, end,
                     groups: DataFrame, by: Sequence[str] = ("listener",)) -> DataFrame:
    """One JSON document per group: the period envelope and the report's items in order."""
    envelope = [F.lit(mode).alias("mode"), _iso(ts_literal(as_utc(start))).alias("startDate"),
                _iso(ts_literal(as_utc(end))).alias("endDate")]
    return _documents(report, kind, F.struct(*items), order, envelope, groups, by)


def recent_documents(report: DataFrame, page: int, count: int, groups: DataFrame,
                     by: Sequence[str] = ("listener",)) -> DataFrame:
    item = F.struct("title", "artist", "album", _iso(F.col("dt")).alias("when"), "urls")
    envelope = [F.lit(page).alias("offset"), F.lit(count).alias("count")]
    return _documents(report, "activity", item, "position", envelope, groups, by)


def write_documents(docs: DataFrame, path: str) -> None:
    """Write each document as a line of plain JSON, one folder per report kind."""
    docs.select("kind", "document").write.mode("overwrite").partitionBy("kind").text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``kind``, ``listener`` and ``document`` of every document written per listener."""
    lines = spark.read.schema("value string, kind string").text(path)
    return lines.select("kind", F.get_json_object("value", "$.listener").alias("listener"), F.col("value").alias("document"))
