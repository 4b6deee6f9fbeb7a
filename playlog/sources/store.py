"""The Parquet play store: ``activity`` partitioned by UTC month plus three dimensions.

A store folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files; ``activity.parquet`` written by this
library is partitioned by ``ym``). Reads always use the fixed schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playlog.schema import TABLE_DDL


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a store folder with its fixed schema."""
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(root, name))


@dataclass
class Store:
    activity: DataFrame
    artist: DataFrame
    album: DataFrame
    image: DataFrame


def load_store(spark: SparkSession, root: str) -> Store:
    """Scan the four stored tables. A missing table is an error; an empty one is valid."""
    return Store(
        activity=read_table(spark, root, "activity"),
        artist=read_table(spark, root, "artist"),
        album=read_table(spark, root, "album"),
        image=read_table(spark, root, "image"),
    )


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLE_DDL[name])


def write_activity(df: DataFrame, root: str, mode: str = "append") -> None:
    """Write play rows partitioned by their UTC month.

    Range-partitioning on (ym, uts) gives balanced write tasks that each cover a
    contiguous stretch of time, so files are few per month and their uts/dt
    statistics are tight enough for row-group skipping on time filters.
    """
    (df.repartitionByRange("ym", "uts")
       .write.mode(mode)
       .partitionBy("ym")
       .parquet(table_path(root, "activity")))


def write_dimension(df: DataFrame, root: str, name: str, mode: str = "append") -> None:
    df.write.mode(mode).parquet(table_path(root, name))


def initialise_store(spark: SparkSession, root: str) -> None:
    """Create an empty store (four empty tables) at ``root``; rows that are there stay."""
    for name in ("artist", "album", "image"):
        write_dimension(empty_table(spark, name), root, name)
    (empty_table(spark, "activity").write.mode("append")
        .partitionBy("ym").parquet(table_path(root, "activity")))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (staging only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def import_store(spark: SparkSession, source_root: str, root: str) -> Store:
    """Copy a store into the new folder ``root`` in this library's layout (activity partitioned by ym).

    Used to take a snapshot of an existing store before loading into it, or to
    convert a flat activity file into month partitions.
    """
    for name in ("artist", "album", "image"):
        write_dimension(read_table(spark, source_root, name), root, name, mode="error")
    write_activity(read_table(spark, source_root, "activity"), root, mode="error")
    return load_store(spark, root)
