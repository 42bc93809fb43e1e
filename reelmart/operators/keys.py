"""Dense surrogate keys and dense ranks that hold at any scale.

A window with ``orderBy`` and no ``partitionBy`` numbers rows in one task, which is
fine only for small, bounded domains (genre names, calendar dates). For unbounded
domains (tag texts, sub-second times, ranks over many movies) the values are
range-partitioned, sorted within each partition, tagged with their partition and
position, and checkpointed so the sampled range boundaries stay fixed. Each row's
number is then the count of rows in earlier partitions (a tiny aggregate, one row
per partition) plus its position inside its own partition. No task ever holds more
than one range partition, and the result does not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.session import checkpoint_dir


def _sort_order(order_cols: Sequence[str], descending: Sequence[str]) -> list[Column]:
    return [
        F.col(c).desc_nulls_last() if c in descending else F.col(c).asc_nulls_last()
        for c in order_cols
    ]


def range_layout(
    df: DataFrame, order: Sequence[Column], partitions: int | None = None
) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, with ``_part`` and ``_pos``.

    ``_part`` is the partition index and ``_pos`` grows with the sort order inside a
    partition. The result is checkpointed into the shared checkpoint folder: range
    boundaries come from sampling, and every later reader must see the same layout.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    return laid.checkpoint(eager=True)


def dense_rank(
    df: DataFrame,
    order_cols: Sequence[str],
    rank_col: str,
    partition_cols: Sequence[str] = (),
    descending: Sequence[str] = (),
) -> DataFrame:
    """Distinct ``(partition_cols, order_cols)`` values with their dense rank.

    Ranks run 1..n inside each partition group, ascending with NULLs last unless a
    column is listed in ``descending`` (then descending, NULLs last). Equal values
    share a rank; with no ``partition_cols`` this is a dense surrogate key.
    """
    partition_cols = list(partition_cols)
    values = df.select(*partition_cols, *order_cols).distinct()
    order = [F.col(c).asc_nulls_last() for c in partition_cols] + _sort_order(order_cols, descending)
    laid = range_layout(values, order)
    groups = [f"_g{i}" for i in range(len(partition_cols))]
    firsts = laid.groupBy(
        F.col("_part").alias("_fpart"), *[F.col(c).alias(g) for c, g in zip(partition_cols, groups)]
    ).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_fpart").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cond = [F.col("_part") == F.col("_fpart")] + [
        F.col(c).eqNullSafe(F.col(g)) for c, g in zip(partition_cols, groups)
    ]
    if partition_cols:
        joined = laid.join(firsts, cond)
    else:
        # One row per range partition: its size is bounded by the partition count.
        joined = laid.join(F.broadcast(firsts), cond)
    rank = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return joined.select(*partition_cols, *order_cols, rank.alias(rank_col))


def dense_key(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Distinct values of ``value_col`` numbered 1..n ascending, NULL last (any size)."""
    return dense_rank(df, [value_col], key_col)


def dense_key_small(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Same numbering as :func:`dense_key` through one global window.

    Only for domains with a proven small bound, such as a lookup table or the
    calendar dates of a fixed span.
    """
    values = df.select(value_col).distinct()
    w = Window.orderBy(F.col(value_col).asc_nulls_last())
    return values.select(F.row_number().over(w).cast("bigint").alias(key_col), value_col)


def dense_key_bucketed(df: DataFrame, value_col: str, key_col: str, bucket: Column, buckets: int) -> DataFrame:
    """Same numbering as :func:`dense_key` for a domain cut into ``buckets`` ordered buckets.

    ``bucket`` maps each non-NULL value to 0..buckets-1 so that bucket order agrees
    with value order, and the domain bounds the values per bucket (for example one
    bucket per second of the day, at most a million microsecond values each). Each
    value's key is the count of values in earlier buckets (one row per bucket) plus
    its position in its bucket. Deterministic, so nothing needs checkpointing.
    """
    values = df.select(value_col).distinct()
    tagged = values.withColumn("_b", F.coalesce(bucket, F.lit(buckets)))  # NULL gets the last bucket
    sizes = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    offsets = sizes.select("_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_b").orderBy(F.col(value_col).asc_nulls_last())
    numbered = tagged.withColumn("_pos", F.row_number().over(inside))
    # At most `buckets + 1` rows: a bounded broadcast.
    joined = numbered.join(F.broadcast(offsets), "_b")
    return joined.select((F.col("_before") + F.col("_pos")).cast("bigint").alias(key_col), value_col)
