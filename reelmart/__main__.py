"""Run one job from the command line: ``python -m reelmart JOB INPUT_FOLDER [OUTPUT_FOLDER]``.

The job's result is written as Parquet to OUTPUT_FOLDER when given (replacing it),
otherwise its first rows are shown. The session comes from the environment
(``spark-submit`` settings, ``spark-defaults.conf``), so the same command runs
locally or on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reelmart import jobs


def available_jobs() -> dict[str, object]:
    """Every job of :mod:`reelmart.jobs` by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m reelmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(catalog), metavar="JOB")
    parser.add_argument("input", help="folder with one Parquet table per raw input")
    parser.add_argument("output", nargs="?", help="folder to write the result to as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"reelmart-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.input)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
