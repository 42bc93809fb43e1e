"""A profile of every column of a set of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmart.functions.calendar import ntz_from_epoch_micros
from reelmart.operators.sequences import epoch_micros

VALUE = "column_name string, number bigint, text string"


def _value(field: T.StructField) -> Column:
    """The column's name and its value: a number for integers and times, else a text."""
    column, number, text = F.col(field.name), F.lit(None).cast("bigint"), F.lit(None).cast("string")
    if isinstance(field.dataType, T.LongType):
        number = column
    elif isinstance(field.dataType, T.TimestampNTZType):
        number = epoch_micros(column)
    else:
        text = column.cast("string")
    return F.struct(F.lit(field.name.lower()).alias("column_name"), number.alias("number"), text.alias("text"))


def _as_text(value: Column, is_time: Column) -> Column:
    """A value as text; only the few that are reported are written out."""
    time = ntz_from_epoch_micros(value["number"]).cast("string")
    time = F.rpad(F.when(time.contains("."), time).otherwise(F.concat(time, F.lit("."))), 26, "0")
    return F.coalesce(value["text"], F.when(is_time, time).otherwise(value["number"].cast("string")))


def _value_counts(name: str, table: DataFrame) -> DataFrame:
    """How often each column of ``table`` holds each value; one scan for all columns."""
    values = table.select(F.inline(F.array(*[_value(field) for field in table.schema])))
    counted = values.groupBy("column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    # Columns of an empty table are reported too.
    rows = [(field.name.lower(), None, None, 0) for field in table.schema]
    columns = table.sparkSession.createDataFrame(rows, f"{VALUE}, n bigint")
    return counted.unionByName(columns).withColumn("table_name", F.lit(name))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs, exact distinct values, least, greatest and most frequent value.

    Texts compare by code point, integers and times by value; ties go to the least value. All
    figures follow from one count per column and value, so a frequent value is summed up where it
    is read, and no list of distinct values is ever held in one place.
    """
    counts = reduce(DataFrame.unionByName, [_value_counts(name, table) for name, table in tables.items()])
    is_value = F.col("number").isNotNull() | F.col("text").isNotNull()
    times = [f"{name}.{f.name.lower()}" for name, t in tables.items() for f in t.schema if isinstance(f.dataType, T.TimestampNTZType)]
    is_time = F.concat_ws(".", "table_name", "column_name").isin(times)
    value = F.when(is_value, F.struct("number", "text"))
    ranked = F.when(is_value, F.struct((-F.col("n")).alias("rank"), "number", "text"))
    profile = counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(is_value, 0).otherwise(F.col("n"))).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        F.min(ranked).alias("top"),
    )
    return profile.select(
        "table_name", "column_name", "row_count", "null_count", "distinct_count",
        _as_text(F.col("least"), is_time).alias("min_value"), _as_text(F.col("greatest"), is_time).alias("max_value"),
        _as_text(F.col("top"), is_time).alias("top_value"), F.coalesce(-F.col("top.rank"), F.lit(0)).cast("bigint").alias("top_count"),
    )
