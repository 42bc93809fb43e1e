"""Exact token length histogram: one aggregate that answers every context limit.

Documents are grouped by encoded length. Sums from the longest length downwards then give,
for any limit, how many documents exceed it and how many tokens remain after truncation,
without reading a text again. The histogram has one row per distinct length, so its size is
bounded by the longest document, not by the corpus.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encoded_lengths(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``length``: the token count of each whole text, one row per document; NULL counts as empty."""
    ranks = read_ranks(ranks_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in batches:
            lengths = [len(encoding.encode_to_numpy(text.as_py(), disallowed_special=())) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["length"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "length bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``length`` with counts for it and for all documents at least as long.

    ``docs`` and ``tokens`` hold the documents of this length, ``docs_from`` and ``tokens_from``
    those of this length or more, ``share_up_to`` the share of documents no longer than it, and
    ``truncated_tokens`` the corpus total if every document were cut at this length. An empty
    table gives an empty histogram.
    """
    counts = lengths.groupBy("length").agg(F.count("*").alias("docs")).withColumn("tokens", F.col("length") * F.col("docs"))
    longest_first = Window.orderBy(F.col("length").desc())
    everything = longest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = counts.select(
        "*",
        F.sum("docs").over(longest_first).alias("docs_from"),
        F.sum("tokens").over(longest_first).alias("tokens_from"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("all_tokens"),
    )
    return sums.select(
        "length",
        "docs",
        "tokens",
        "docs_from",
        "tokens_from",
        ((F.col("all_docs") - F.col("docs_from") + F.col("docs")) / F.col("all_docs")).alias("share_up_to"),
        (F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("docs_from")).alias("truncated_tokens"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> DataFrame:
    """Tokens left in the corpus when every document is cut at ``limit``, which need not occur as a length."""
    return histogram.agg(
        F.coalesce(F.sum(F.least("length", F.lit(limit)) * F.col("docs")), F.lit(0)).alias("tokens")
    )


def quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of all documents do not exceed; NULL for no documents."""
    return histogram.filter(F.col("share_up_to") >= share).agg(F.min("length").alias("length"))
