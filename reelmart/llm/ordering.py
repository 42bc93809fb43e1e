"""Row numbers over a whole table or within groups, without a window over all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.keys import range_layout


def numbered(df: DataFrame, order: Sequence[Column], group: str | None = None) -> DataFrame:
    """``df`` with ``position`` (from 0, by ``order``) and ``total`` rows, per value of ``group``.

    Rows are range-partitioned and sorted, so a group may span many tasks; a row's position
    is its place in its own partition plus the group's rows in earlier partitions. NULL is a
    group of its own. Rows that tie in ``order`` get different positions.
    """
    keyed = df.withColumn("_group", F.col(group) if group else F.lit(0))
    laid = range_layout(keyed, [F.col("_group"), *order])
    # One row per partition and group: at most partitions + groups rows.
    parts = laid.groupBy("_group", "_part").agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    of_group = Window.partitionBy("_group")
    earlier = of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("_group").alias("_g"),
        F.col("_part").alias("_p"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(of_group).alias("total"),
    )
    joined = laid.join(parts, (F.col("_part") == F.col("_p")) & F.col("_group").eqNullSafe(F.col("_g")))
    return joined.withColumn("position", F.col("_pos") + F.col("_shift")).drop(
        "_group", "_part", "_pos", "_g", "_p", "_shift"
    )
