"""The text operators applied to whole tables of an input folder.

Each job takes a session and a folder with one Parquet table per name and returns a
DataFrame. Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import (
    bpe,
    collocations,
    decontamination,
    extraction,
    near_duplicates,
    personal_data,
    quality,
    repeats,
    shards,
    token_counts,
    whitening,
)

SHARDS = 40


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_main_text(read(spark, base, "pages"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard and slot: equal row counts, each shard with the mixture of sources."""
    placed = shards.assign_shards(read(spark, base, "documents"), SHARDS)
    return placed.selectExpr(
        "doc_id", "size", "text_crc32", "'rows' as law", "shard", "slot", "cast(null as int) as grown_shard", "source"
    )


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of each document's ids and decoded text."""
    return bpe.encoding_digests(read(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.duplicate_classes(read(spark, base, "documents"))


def token_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Documents by encoded length, with the totals for every context limit."""
    lengths = token_counts.encoded_lengths(read(spark, base, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return token_counts.length_histogram(lengths)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.find_items(read(spark, base, "documents"), read(spark, base, "benchmark"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What remains of each document without passages of 200 bytes that occur more than once."""
    return repeats.repeat_digests(read(spark, base, "documents"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The quality measurements and verdict of every document."""
    return quality.verdicts(read(spark, base, "documents"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The four leading whitened components of every embedding.

    ``deviation`` is NULL where it doesn't fit a long; ``exact_deviation`` has more digits.
    """
    whitened = whitening.whiten(read(spark, base, "embeddings"), "vec_id", "embedding")
    long = F.expr("try_cast(deviation as long)")
    return whitened.withColumn("exact_deviation", F.col("deviation")).withColumn("deviation", long)


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, base, "documents"))


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where each document holds personal data or words that disclose it."""
    return personal_data.personal_data_report(read(spark, base, "documents"))
