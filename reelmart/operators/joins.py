"""Join helpers: size-checked broadcasts, and lookups that spread the rows of a hot key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow key table (a few longs per row) that are cheap to ship to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``side`` marked for a broadcast join when it has at most ``max_rows`` rows.

    The side is checkpointed (into the shared checkpoint folder) and counted, so the
    decision rests on its real size and the join reads the materialised rows instead
    of computing them again. Above the limit it is returned unmarked and joins by
    shuffle, which works at any size.
    """
    pinned = side.checkpoint()
    return F.broadcast(pinned) if pinned.count() <= max_rows else pinned


# Tasks that the rows of one key are spread over; the key table is repeated as often.
SPREAD = 16


def flag_known(rows: DataFrame, column: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """``rows`` with ``flag``: true where ``column`` is among the ``key`` values of ``keys``, else NULL.

    Repeated keys never multiply a row. A hot value of ``column`` would put all its rows into
    one task, so rows are dealt over ``SPREAD`` parts by their content, and every distinct key
    is present in each part. Both sides are shuffled: Spark's size estimate doesn't count the
    repeated keys, so it would broadcast millions of them through the driver.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    known = keys.select(F.col(key).alias("_key")).distinct().select("_key", parts.alias("_key_part"), F.lit(True).alias(flag))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int"))
    same = (dealt[column] == known["_key"]) & (dealt["_part"] == known["_key_part"])
    return dealt.join(known.hint("merge"), same, "left").drop("_part", "_key", "_key_part")


def join_spread(rows: DataFrame, lookup: DataFrame, *columns: str) -> DataFrame:
    """Inner join of ``rows`` with ``lookup`` on ``columns``, with the rows of a hot value dealt over ``SPREAD`` tasks.

    ``lookup`` is repeated as often, so it should have few rows per value, such as an aggregate.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int"))
    repeated = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return dealt.join(repeated, [*columns, "_part"]).drop("_part")
