"""From raw documents to packed training windows.

Each stage takes all rows that the stage before it kept. Its result is written as
Parquet and read again, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import mixing, near_duplicates, packing, quality, secret_scan
from tessera.session import fresh_dir, write_parquet

# Rejected texts are gone by then, so the mix only has to hold down toxic ones.
DOMAIN_TARGETS = {"clean": 0.99, "toxic": 0.01}


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.mask_secrets(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that the domains reach their target weights."""
    return mixing.mix_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), DOMAIN_TARGETS)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training windows of 2048 token ids."""
    return packing.pack_documents(docs, packing.read_tokenizer(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("domain mix", mix_domains),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; results lie in new folders of the session's shared work folder."""
    rows = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        rows = write_parquet(stage(spark, rows, data_dir), fresh_dir(spark, name.replace(" ", "-")))
    return rows
