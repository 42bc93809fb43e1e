"""Full refresh of the star: typed staging scans, dimensions, fact, row counts, publish.

The refresh is a sequence of steps, each of which writes one table with Spark's
commit protocol. A step is complete when its ``_SUCCESS`` marker exists, so a
refresh stopped at any point (between or during writes) can be started again on
the same inputs and output location: complete steps are skipped, an interrupted
write is redone in overwrite mode, and nothing is duplicated.

Layout under the output location::

    _runs/<run id>/tables/<table>            the star tables of that run
    _runs/<run id>/row_counts                rows written per table
    _published/<time>-<run id>               one empty marker per published run

The run id is a digest of the mode and the inputs' sizes and modification times,
so a restart on unchanged inputs resumes the same run. Readers resolve the latest
marker (:func:`published_tables`), so they never see a half-written star, and the
previous star stays readable until the new marker is created. Earlier runs are kept;
removing them is left to the owner of the output location.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.files import HadoopFiles
from reelmart.plans.star import Star
from reelmart.sources.tables import Inputs, read_table, table_path

REFRESH_INPUTS = {
    "as_written": ["users", "occupations", "movies", "genres", "movie_genres", "tags", "ratings", "age_bands"],
    "corrected": ["users", "occupations", "movies", "genres", "movie_genres", "tags", "ratings"],
}
DIMENSIONS = ["dim_users", "dim_movies", "dim_tags", "dim_time", "dim_date", "dim_genres"]
FACT_TABLES = {
    "as_written": ["fact_ratings"],
    "corrected": ["fact_ratings", "bridge_movie_genres", "bridge_rating_tags"],
}


class RefreshStopped(RuntimeError):
    """Raised after the named step when a refresh is asked to stop there."""


class _StagedInputs(Inputs):
    """Inputs served from the staging frames."""

    def __init__(self, spark: SparkSession, base: str, staged: dict[str, DataFrame]):
        super().__init__(spark, base)
        self._staged = staged

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in self._staged:
            return self._staged[name]
        return super().__getattr__(name)


def _complete(files: HadoopFiles, path: str) -> bool:
    return files.exists(f"{path}/_SUCCESS")


def _build(spark, files, run, mode, staging, input_dir, counts_path, step_done) -> None:
    """Write every table of the run that is not complete yet, then the row counts."""
    for name in REFRESH_INPUTS[mode]:
        step_done(name)
    star = Star(_StagedInputs(spark, input_dir, staging), mode)
    written: dict[str, DataFrame] = {}
    for name in DIMENSIONS + FACT_TABLES[mode]:
        target = f"{run}/tables/{name}"
        if not _complete(files, target):
            # Facts are built from the dimensions as written, so their keys agree
            # even when the dimensions were written before a restart.
            star.with_tables(**written)
            getattr(star, name).write.mode("overwrite").parquet(target)
        written[name] = spark.read.parquet(target)
        step_done(name)
    if not _complete(files, counts_path):
        rows = [(name, df.count()) for name, df in written.items()]
        spark.createDataFrame(rows, "table_name string, row_count bigint").coalesce(1).write.mode(
            "overwrite"
        ).parquet(counts_path)
    step_done("row_counts")


def run_id(spark: SparkSession, input_dir: str, mode: str) -> str:
    files = HadoopFiles(spark)
    parts = [mode] + [files.signature(table_path(input_dir, n)) for n in REFRESH_INPUTS[mode]]
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]


def published_run(spark: SparkSession, output_dir: str) -> str | None:
    """Folder of the most recently published run, or None before the first refresh."""
    markers = HadoopFiles(spark).names(f"{output_dir}/_published")
    if not markers:
        return None
    return f"{output_dir}/_runs/{markers[-1].split('-', 1)[1]}"


def published_tables(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """The star tables of the latest published run."""
    run = published_run(spark, output_dir)
    if run is None:
        return {}
    files = HadoopFiles(spark)
    return {
        name: spark.read.parquet(f"{run}/tables/{name}")
        for name in files.names(f"{run}/tables")
        if _complete(files, f"{run}/tables/{name}")
    }


def register_published(spark: SparkSession, output_dir: str, database: str) -> list[str]:
    """Point views ``database.<table>`` at the latest published star; returns the table names.

    Views are replaced one by one after the run is published, so a reader of a view
    always sees a complete table; other objects of the database are left alone.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    run = published_run(spark, output_dir)
    tables = published_tables(spark, output_dir)
    for name in tables:
        location = f"{run}/tables/{name}".replace("`", "``")
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{location}`")
    return sorted(tables)


def publish_tables(
    spark: SparkSession, output_dir: str, tables: dict[str, Callable[[dict[str, DataFrame]], DataFrame]]
) -> dict[str, DataFrame]:
    """Write ``tables`` anew and publish them together as the current version of ``output_dir``.

    Each table is a function of those written before it, so all of them agree. Nothing that
    readers or the tables themselves read is overwritten: until the last table is complete, the
    version before stays the current one.
    """
    run = uuid.uuid4().hex
    written: dict[str, DataFrame] = {}
    for name, build in tables.items():
        target = f"{output_dir}/_runs/{run}/tables/{name}"
        build(written).write.parquet(target)
        written[name] = spark.read.parquet(target)
    HadoopFiles(spark).touch(f"{output_dir}/_published/{int(time.time() * 1000):015d}-{run}")
    return written


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name`` and ``row_count`` of written tables."""
    return spark.createDataFrame([(name, df.count()) for name, df in tables.items()], "table_name string, row_count bigint")


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    mode: str = "as_written",
    stop_after: str | None = None,
) -> DataFrame:
    """Rebuild and publish the star from ``input_dir``; returns (table_name, row_count).

    ``stop_after`` names a step (an input or table name) after which the refresh
    stops with :class:`RefreshStopped`, to exercise restarts.
    """
    files = HadoopFiles(spark)
    rid = run_id(spark, input_dir, mode)
    run = f"{output_dir}/_runs/{rid}"
    counts_path = f"{run}/row_counts"
    current = published_run(spark, output_dir) == run

    def step_done(name: str) -> None:
        if stop_after == name:
            raise RefreshStopped(name)

    if not (current and _complete(files, counts_path)):
        # Staging: the inputs scanned with their declared schemas. The inputs are
        # typed Parquet already, so no copy is written: each table build reads only
        # the columns it needs, and a restart re-reads the unchanged inputs.
        staging = {name: read_table(spark, input_dir, name) for name in REFRESH_INPUTS[mode]}
        _build(spark, files, run, mode, staging, input_dir, counts_path, step_done)
        if not current:
            files.touch(f"{output_dir}/_published/{int(time.time() * 1000):015d}-{rid}")
        step_done("publish")

    return spark.read.parquet(counts_path).select("table_name", F.col("row_count").cast("bigint"))


def refresh_with_restart(
    spark: SparkSession, input_dir: str, output_dir: str, stop_after: str, mode: str = "as_written"
) -> DataFrame:
    """Run a refresh that stops after ``stop_after``, then start it again to completion."""
    try:
        full_refresh(spark, input_dir, output_dir, mode, stop_after=stop_after)
    except RefreshStopped:
        pass
    return full_refresh(spark, input_dir, output_dir, mode)
