"""Read the raw input tables with their declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the input folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema.

    Parquet scans prune columns and push filters down, so callers select only
    the columns they need and Catalyst trims the read.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Inputs:
    """Lazy accessor for the raw tables of one input folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def stream_path(base: str, name: str) -> str:
    """Path of table ``name`` for a file stream source.

    File streams read folders or globs, not a single file; a one-character class
    makes the path a glob that still matches exactly this table (file or folder).
    """
    return f"{base.rstrip('/')}/{name}.parque[t]"
