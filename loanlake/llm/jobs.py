"""Jobs over a folder of Parquet tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.exact_duplicates import exact_duplicate_groups
from loanlake.llm.infilling import fill_in_middle, original_text
from loanlake.llm.language import identify_languages
from loanlake.llm.mixing import mixed_documents
from loanlake.llm.near_duplicates import near_duplicate_groups
from loanlake.llm.packing import pack_documents
from loanlake.llm.passages import remove_repeated_passages
from loanlake.llm.quality import quality_scores
from loanlake.llm.resampling import importance_ranks
from loanlake.llm.tokens import token_counts
from loanlake.llm.toxicity import toxicity_scores
from loanlake.llm.vectors import near_equal_vectors
from loanlake.sources.lake import new_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document after passages of 20 words seen earlier in the corpus are cut."""
    cut = remove_repeated_passages(_table(spark, tables_dir, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of texts that share four fifths of their 4-word shingles."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle=4, percent=80)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that stays of all rows with the same text."""
    return exact_duplicate_groups(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with those over 512 tokens marked; starts a cache of its own."""
    docs = _table(spark, tables_dir, "documents")
    return token_counts(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", new_path(docs, "token-counts"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1 in turn."""
    mixed = mixed_documents(_table(spark, tables_dir, "documents"), weights=(5, 2, 1), total=1.5, most=2)
    return mixed.select("doc_id", *[F.col(f"mix.{name}").alias(name) for name in ("size", "source_size", "target", "taken")])


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled good ones."""
    return quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), threshold=0.3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents whose language is known."""
    return identify_languages(_table(spark, tables_dir, "documents"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its links of cosine 0.9 or more and their group."""
    return near_equal_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.9)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), threshold=0.5)


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for infilling, with digests of the new text and of the old one rebuilt from it."""
    cut = fill_in_middle(_table(spark, tables_dir, "documents"), percent=100, suffix_first=50, seed=7)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                      F.sha2(original_text("text", "form"), 256).alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the tenth drawn."""
    docs, target = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return importance_ranks(docs, target, percent=10, least_words=20, buckets=10_000, seed=2024)
