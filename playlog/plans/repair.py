"""Rebuilding a damaged play store so that its key, unique and foreign-key rules hold again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators.ids import natural_hash, with_unused_ids
from playlog.operators.ranking import null_safe_join
from playlog.plans.common import table
from playlog.schema import ACTIVITY_COLUMNS, PLAY_IDENTITY
from playlog.session import scratch_path
from playlog.sources.store import Store, load_store, table_path, write_dimension


def merge_replays(activity: DataFrame) -> DataFrame:
    """One row per play identity: the one with the smallest id, flagged if any of them was.

    Replays meet in ranges of time, so that the rows needn't be moved again to be written by month.
    """
    rest = [c for c in ACTIVITY_COLUMNS if c not in (*PLAY_IDENTITY, "id", "duplicate")]
    known = activity.withColumn("uts", F.coalesce("uts", F.unix_seconds("dt")))
    ranged = known.repartitionByRange("uts", *(c for c in PLAY_IDENTITY if c != "uts"))
    return ranged.groupBy(*PLAY_IDENTITY).agg(
        F.min_by(F.struct("id", *rest), "id").alias("kept"), F.coalesce(F.bool_or("duplicate"), F.lit(False)).alias("duplicate")).select(
        *PLAY_IDENTITY, "kept.*", "duplicate").select(*ACTIVITY_COLUMNS)


def merge_rows(rows: DataFrame, keys: list[str], tag: str) -> tuple[DataFrame, DataFrame]:
    """The dimension with one row per natural key (smallest id), and where each old id now leads.

    Rows without a name or URL go. An id that stands for several keys stays with the first of them; the others get new ids.
    """
    whole = rows.where(F.col(keys[0]).isNotNull())
    merged = whole.groupBy(*keys).agg(F.min("id").alias("id"))
    owner = merged.groupBy("id").agg(F.min(F.struct(*keys)).alias("owner"))
    owned = merged.join(owner, "id").withColumn("_own", F.struct(*keys).eqNullSafe(F.col("owner"))).drop("owner").checkpoint()
    kept = owned.where("_own").select("id", *keys)
    others = owned.where("not _own").select(*keys)
    if not others.isEmpty():
        kept = kept.unionByName(with_unused_ids(others, keys, rows, natural_hash(keys, tag)).select("id", *keys))
    moved = null_safe_join(whole.withColumnRenamed("id", "old"), kept, keys, "inner").groupBy("old").agg(F.min("id").alias("id"))
    return kept, moved


def resolve_names(plays: DataFrame, kind: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired dimension and what each pair of stored key and name in ``plays`` now leads to.

    A key without a row leads to the row of that name (without an MBID if there is one, else the smallest MBID),
    or to a new row of that name; without a name it leads nowhere.
    """
    kept, moved = merge_rows(rows, ["name", "mbid"], kind)
    used = plays.select(F.col(f"{kind}_id").alias("old"), F.col(kind).alias("name")).where("old is not null").distinct().join(moved, "old", "left").checkpoint()
    lost = used.where("id is null and name is not null").drop("id")
    absent = lost.select("name").distinct().join(kept, "name", "left_anti").withColumn("mbid", F.lit(None).cast("string"))
    added = with_unused_ids(absent, ["name"], rows.select("id").unionByName(plays.select(F.col(f"{kind}_id").alias("id"))),
                            natural_hash(["name", "mbid"], kind)).select("id", "name", "mbid")
    dimension = kept.unionByName(added)
    by_name = dimension.groupBy("name").agg(F.min_by("id", F.struct(F.col("mbid").isNotNull(), F.col("mbid"))).alias("id"))
    found = used.where("id is not null or name is null").unionByName(lost.join(by_name, "name").select("old", "name", "id"))
    return dimension, found.select(F.col("old").alias(f"{kind}_id"), F.col("name").alias(kind), F.col("id").alias("_new"))


def repair_store(spark: SparkSession, store: Store, root: str) -> Store:
    """Write a repaired copy of ``store`` to the new folder ``root``; every rule of the integrity audit holds there.

    Replays of a play become one, as do dimension rows with the same natural key, and plays follow them. Keys that match no
    dimension row are led back by name (see ``resolve_names``); unmatched covers become NULL. No play is lost, and
    repairing the result again changes nothing. Only distinct pairs of key and name are looked up, and plays are joined only with
    the keys that change.
    """
    staging = scratch_path(spark, "repair")
    merge_replays(store.activity).write.parquet(f"{staging}/plays")
    plays = spark.read.parquet(f"{staging}/plays")

    def follow(rows: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
        """``rows`` with the first of ``keys`` led to ``_new`` where ``found`` changes it."""
        # written first: Spark sees how few they are and leaves the plays where they lie
        found.where(~F.col(keys[0]).eqNullSafe(F.col("_new"))).withColumn("_changed", F.lit(True)).write.parquet(f"{staging}/{keys[0]}")
        changed = spark.read.parquet(f"{staging}/{keys[0]}")
        return null_safe_join(rows, changed, keys, "left").withColumn(
            keys[0], F.when(F.col("_changed"), F.col("_new")).otherwise(F.col(keys[0]))).drop("_new", "_changed")

    image, moved = merge_rows(store.image, ["url"], "image")
    covers = plays.select("image_id").where("image_id is not null").distinct().join(
        moved.select(F.col("old").alias("image_id"), F.col("id").alias("_new")), "image_id", "left")
    dimensions = {"image": image}
    repaired = follow(plays, covers, ["image_id"])
    for kind in ("artist", "album"):
        dimensions[kind], found = resolve_names(plays, kind, getattr(store, kind))
        repaired = follow(repaired, found, [f"{kind}_id", kind])
    for name, rows in dimensions.items():
        write_dimension(rows, root, name, mode="error")
    repaired.select(*ACTIVITY_COLUMNS).write.mode("error").partitionBy("ym").parquet(table_path(root, "activity"))
    return load_store(spark, root)


def described_plays(store: Store) -> DataFrame:
    """Every play's id and flag with the rows that its keys match."""
    def rows(kind: str, *columns: str) -> DataFrame:
        return getattr(store, kind).select(F.col("id").alias(f"{kind}_id"), *(F.col(c).alias(f"{kind}_{c}") for c in columns))

    return (store.activity.select("id", "duplicate", "artist_id", "album_id", "image_id")
            .join(rows("artist", "name", "mbid"), "artist_id", "left").join(rows("album", "name", "mbid"), "album_id", "left")
            .join(rows("image", "url"), "image_id", "left")
            .select("id", "duplicate", "artist_name", "artist_mbid", "album_name", "album_mbid", "image_url"))


def run_repair_store(spark: SparkSession, tables: str) -> DataFrame:
    """Repair the store into a new folder and describe its plays."""
    given = Store(*(table(spark, tables, n) for n in ("activity", "artist", "album", "image")))
    return described_plays(repair_store(spark, given, scratch_path(spark, "store")))


def _key_sql(kind: str) -> str:
    return f"""
       CASE WHEN p.{kind}_id IS NULL THEN NULL WHEN {kind}_row.id IS NULL THEN p.{kind} ELSE {kind}_row.name END AS {kind}_name,
       CASE WHEN p.{kind}_id IS NULL THEN NULL WHEN {kind}_row.id IS NULL THEN {kind}_first.mbid ELSE {kind}_row.mbid END AS {kind}_mbid"""


# One row per play identity with its keys led back to dimension rows.
REPAIR_STORE_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM activity),
p AS (SELECT *, bool_or(coalesce(duplicate, false)) OVER (PARTITION BY listener, uts, artist, title, album, occurrence) AS flag,
             row_number() OVER (PARTITION BY listener, uts, artist, title, album, occurrence ORDER BY id) AS n FROM a),
artist_first AS (SELECT name, mbid FROM artist QUALIFY row_number() OVER (PARTITION BY name ORDER BY mbid NULLS FIRST) = 1),
album_first AS (SELECT name, mbid FROM album QUALIFY row_number() OVER (PARTITION BY name ORDER BY mbid NULLS FIRST) = 1)
SELECT p.id, p.flag AS duplicate,{_key_sql("artist")},{_key_sql("album")}, image.url AS image_url
FROM p LEFT JOIN artist artist_row ON p.artist_id = artist_row.id LEFT JOIN artist_first ON p.artist = artist_first.name
LEFT JOIN album album_row ON p.album_id = album_row.id LEFT JOIN album_first ON p.album = album_first.name
LEFT JOIN image ON p.image_id = image.id
WHERE p.n = 1
"""
