"""CSV files on storage: round trips, records across splits, and the checks of uploaded records."""

from __future__ import annotations

import os

import pytest

from reelmart import jobs
from reelmart.plans.refresh import full_refresh, published_tables
from reelmart.sources.csv_files import read_records
from reelmart.sources.tables import read_table

LOADS = {
    "ratings.csv": jobs.load_ratings_csv,
    "tags.csv": jobs.load_tags_csv,
    "users.csv": jobs.load_users_csv,
    "movies.csv": jobs.load_movies_csv,
}


@pytest.fixture()
def small_splits(spark):
    """Files are cut into splits of 200 bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ["200b", "1b"]):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_lines_that_are_records_stay_where_they_are_read(spark, scratch, small_splits, capsys):
    # Made-up ratings; splits end within lines.
    path = os.path.join(scratch, "ratings.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("id,user_id,movie_id,rating,rated_at\n" + "".join(f'{i},"{i % 7}",2,3,\n' for i in range(500)))
    read = read_records(spark, path, "ratings.csv")
    rows = read.collect()
    assert sorted((row.line_no, row.line.split(",")[0]) for row in rows)[1:] == [(i + 2, str(i)) for i in range(500)]
    read.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final and not [line for line in final.splitlines() if "Sort [" in line and "place" in line]
