"""The whole load from a folder of eight CSV files: staging, star, staging discarded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.files import HadoopFiles
from reelmart.plans.refresh import full_refresh
from reelmart.session import work_location
from reelmart.sources.csv_files import load_csv_file
from reelmart.sources.csv_records import REFERENCE_SPECS, SPECS
from reelmart.sources.tables import table_path

#: The staging table that each file fills.
STAGED = {
    "age_group": "age_bands",
    "occupations": "occupations",
    "users": "users",
    "movies": "movies",
    "genres": "genres",
    "genres_movies": "movie_genres",
    "tags": "tags",
    "ratings": "ratings",
}


def refresh_from_csv(spark: SparkSession, csv_dir: str, output_dir: str, mode: str = "as_written") -> DataFrame:
    """Load ``<csv_dir>/<name>.csv`` for all names of ``STAGED`` and publish the star under ``output_dir``.

    Rejected records are kept in ``<output_dir>/_rejected/<run>/<name>`` with the reason. The typed
    staging tables are removed once the star is published; after a failure they are left for inspection.

    Returns ``kind`` ('file' or 'table'), ``name``, ``row_count`` (loaded or written) and ``rejected_count``.
    """
    staging = work_location(spark, "staging")
    rejected_to = f"{output_dir}/_rejected/{staging.rsplit('-', 1)[1]}"
    specs, rows = SPECS | REFERENCE_SPECS, []
    for name, table in STAGED.items():
        accepted, rejected = load_csv_file(spark, f"{csv_dir}/{name}.csv", specs[f"{name}.csv"])
        accepted.write.parquet(table_path(staging, table))
        rejected.write.parquet(f"{rejected_to}/{name}")
        loaded, refused = (spark.read.parquet(p).count() for p in (table_path(staging, table), f"{rejected_to}/{name}"))
        rows.append(("file", name, loaded, refused))
    written = full_refresh(spark, staging, output_dir, mode)
    rows += [("table", row.table_name, row.row_count, 0) for row in written.collect()]  # one row per table
    HadoopFiles(spark).delete(staging)
    return spark.createDataFrame(rows, "kind string, name string, row_count bigint, rejected_count bigint")
