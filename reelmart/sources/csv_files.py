"""CSV files on storage: written, and loaded into typed staging rows with bad records set aside.

Files have a header line and optionally double-quoted fields, and bind to the declared columns
by position. A quoted field may hold line breaks, so where a record ends depends on every quote
before it. Files are still read in splits: each split counts its quotes, and the counts of the splits
before it (one row per split) tell whether it begins inside a quoted field. Only splits with records
that span several lines are shuffled, to bring their lines together; in all others each line is a
record where it is read. The checks are those of uploaded records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.sources.csv_records import FileSpec, checked, typed_column


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as CSV files under ``path``: NULL as an unquoted empty field, ``""`` for an empty text.

    Every part file has the header. All texts are quoted where they need it, so they are read back unchanged.
    """
    (
        rows.write.option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its file, the start of its split, its place in the split and its quotes."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
    )


def _splits(lines: DataFrame) -> DataFrame:
    """One row per split: its first place, its lines, whether it begins inside a quoted field, and if it is ``mixed``.

    A split is mixed if any of its lines isn't a whole record.
    """
    splits = lines.groupBy("file", "split").agg(
        F.min("place").alias("first"), F.count("*").alias("lines"),
        F.sum("quotes").alias("quotes"), F.max(F.col("quotes") % 2).alias("odd"),
    )
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1
    splits = splits.withColumn("inside", inside).withColumn("mixed", F.col("inside") | (F.col("odd") == 1))
    return splits.select("file", "split", "first", "lines", "inside", "mixed")


def _placed(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Lines of mixed splits with ``starts`` (whether a record starts there) and ``so_far``, the starts up to there."""
    lines = lines.join(F.broadcast(splits.where("mixed").select("file", "split", "inside")), ["file", "split"])
    in_split = Window.partitionBy("file", "split").orderBy("place")
    odd = F.coalesce(F.sum("quotes").over(in_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    # A split that begins inside a quoted field has its record starts where the others have none.
    placed = lines.withColumn("starts", (odd == 1) == F.col("inside"))
    upto = in_split.rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("so_far", F.sum(F.col("starts").cast("bigint")).over(upto))


def read_records(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """``file_name``, ``line_no`` and ``line`` of every CSV record of the files under ``path``.

    ``line`` holds the whole record, its line breaks included. Headers have ``line_no`` 1, other
    records their number in their own part file. A quote that is never closed takes the lines up to
    the next quote into its record, which the checks then reject.
    """
    lines = _lines(spark, path)
    splits = _splits(lines)
    placed = _placed(lines, splits)
    started = placed.groupBy("file", "split").agg(F.max("so_far").alias("started"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    records = F.when(F.col("mixed"), F.coalesce("started", F.lit(0))).otherwise(F.col("lines"))
    before = F.coalesce(F.sum(records).over(earlier), F.lit(0))
    # One row per split: small enough for every task.
    splits = splits.join(started, ["file", "split"], "left").withColumn("before", before)
    plain = lines.join(F.broadcast(splits.where("not mixed").select("file", "split", "first", "before")), ["file", "split"])
    plain = plain.select((F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), F.col("value").alias("line"))

    mixed = placed.join(F.broadcast(splits.where("mixed").select("file", "split", "before")), ["file", "split"])
    mixed = mixed.withColumn("line_no", F.col("before") + F.col("so_far"))
    is_whole = F.col("starts") & (F.col("quotes") % 2 == 0)
    ordered = F.array_sort(F.collect_list(F.struct("split", "place", "value")))
    spanning = mixed.where(~is_whole).groupBy("file", "line_no").agg(F.array_join(ordered["value"], "\n").alias("line"))
    single = mixed.where(is_whole).select("line_no", F.col("value").alias("line"))
    every = plain.unionByName(single).unionByName(spanning.select("line_no", "line"))
    return every.select(F.lit(file_name).alias("file_name"), "line_no", "line")


def load_csv_file(spark: SparkSession, path: str, spec: FileSpec) -> tuple[DataFrame, DataFrame]:
    """(typed accepted rows, rejected records with file name, record and reason)."""
    rows = checked(read_records(spark, path, spec.file_name), spec)
    columns = [typed_column(column, F.col("_fields")[column.name]) for column in spec.columns]
    accepted = rows.where(F.col("reason").isNull()).select(*columns)
    rejected = rows.where(F.col("reason").isNotNull()).select("file_name", "line_no", F.col("line").alias("record"), "reason")
    return accepted, rejected
