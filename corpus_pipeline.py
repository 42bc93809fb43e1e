"""From raw documents to token ids: the stages of a training corpus, each written as a table.

Every stage takes a session, the documents that the stage before kept, and the input folder
(for the benchmark items), and returns a DataFrame. All stages but the last return the columns
of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import bpe, decontamination, near_duplicates, quality, repeats
from reelmart.llm.jobs import read, tokenizer_file
from reelmart.session import work_location


def reject_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.accepted(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate class, that of the smallest id."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, without the passages of 200 bytes or more that occur more than once."""
    cut = repeats.remove_repeats(docs)
    if "n_chars" not in cut.columns:
        return cut
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.clean_documents(docs, read(spark, base, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the token ``ids`` of each document."""
    encoded = bpe.encode(docs, tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", reject_low_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents of ``base``; each result is written and read again."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES:
        location = work_location(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
