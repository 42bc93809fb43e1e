"""Training shards that all carry the corpus mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source. Sorting all rows by
their fractional rank, (rank + 1/2) / rows of the source, interleaves the sources in
proportion, so every stretch of that order holds the mixture; cutting it into equal
stretches gives the shards. Only row keys and sizes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.ordering import numbered

ROW_OVERHEAD_BYTES = 16


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """One row per document with its ``shard`` (from 0) and gapless ``slot`` within it.

    Takes ``doc_id``, ``source`` and ``text``; further columns are ignored. Shard sizes
    differ by one row at most. A NULL text counts as empty, a NULL source is a source of its
    own, repeated rows are placed one by one, and an empty table gives no rows. The
    ``size`` is the text's UTF-8 bytes plus a fixed row overhead.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_draw"),
    )
    ties = [F.col(c) for c in ("_draw", "doc_id", "size", "text_crc32")]
    ranked = numbered(rows, ties, group="source")
    share = (F.col("position") + 0.5) / F.col("total")
    mixed = numbered(ranked.select("*", share.alias("_share")).drop("position", "total"), [F.col("_share"), *ties])
    shard = F.expr(f"position * {shards} div total")
    first = F.expr(f"(shard * total + {shards} - 1) div {shards}")
    return mixed.withColumn("shard", shard.cast("int")).select(
        "doc_id", "source", "size", "text_crc32", "shard", (F.col("position") - first).cast("bigint").alias("slot")
    )
