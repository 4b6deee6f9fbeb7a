"""Turns a table of raw documents into a training corpus of token ids.

Poor texts are rejected, one document of each group of near duplicates is kept, passages that an
earlier document holds are cut out, the sources are mixed to their weights, and the result is
encoded. ``run`` writes each stage as a Parquet table in the shared checkpoint folder and reads it
back, so that a stage never repeats the ones before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.mixing import mix_sources, weights_in_turn
from playlog.llm.near_duplicates import near_duplicates
from playlog.llm.pieces import encode_with_dropout
from playlog.llm.quality import fit_quality, score_quality
from playlog.llm.substrings import remove_repeats
from playlog.llm.tables import stage

WEIGHTS = (5, 2, 1)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more; it learns from the labels that ``docs`` has."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return score_quality(docs, fit_quality(docs, labels)).where("score >= 0.5").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group; of repeated rows, one stays."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    rows = docs.withColumn("_text", F.xxhash64("text")).join(
        kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_version")), "left_semi")
    return rows.dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 50-word windows that an earlier document holds; ``n_chars`` follows the text."""
    cut = remove_repeats(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources, each document as many times as the mix takes it."""
    mixed = mix_sources(docs, weights_in_turn(docs, WEIGHTS)).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document of the mix, cut by merge-dropout."""
    return encode_with_dropout(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").select("doc_id", "source", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated passage removal", cut_repeats),
    ("source mix", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
