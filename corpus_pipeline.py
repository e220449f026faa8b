"""From raw documents to packed training sequences, in stages that each read what the last one wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanlake.llm.exact_duplicates import distinct_documents
from loanlake.llm.mixing import repeat_documents
from loanlake.llm.near_duplicates import one_per_group
from loanlake.llm.packing import pack_documents
from loanlake.llm.quality import good_documents
from loanlake.sources.lake import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of low quality."""
    return good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), threshold=0.3)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its 5-word shingles."""
    return one_per_group(docs, shingle=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2, 1 in turn."""
    return repeat_documents(docs, weights=(5, 2, 1), total=1.5, most=2)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", capacity=2048)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return STAGES[-1][1](spark, docs, tables_dir)
