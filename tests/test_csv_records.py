"""CSV record loads against an independent parser, on the uploaded lines and made-up edge cases."""

from __future__ import annotations

from collections import Counter

import pytest

from reelmart import jobs
from reelmart.sources.tables import read_table
from tests.compare import norm_rows
from tests.conftest import data_dir
from tests.csv_oracle import check, is_record

LOADS = {
    "ratings.csv": jobs.load_ratings_csv,
    "tags.csv": jobs.load_tags_csv,
    "users.csv": jobs.load_users_csv,
    "movies.csv": jobs.load_movies_csv,
}


def _expected(lines):
    accepted, rejected = {}, {}
    for file_name, line_no, line in lines:
        if not is_record(line_no, line):
            continue
        values, reason = check(file_name, line)
        if reason is None:
            accepted.setdefault(file_name, []).append(values)
        else:
            rejected[(file_name, line_no)] = line
    return accepted, rejected


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_loads_match_independent_parser(spark, dataset):
    base = data_dir(dataset)
    lines = [tuple(r) for r in read_table(spark, base, "upload_lines").collect()]
    accepted, rejected = _expected(lines)
    for file_name, job in LOADS.items():
        got = Counter(norm_rows(job(spark, base).collect()))
        assert got == Counter(norm_rows(accepted.get(file_name, []))), file_name
    got_rejected = {(r.file_name, r.line_no): r.line for r in jobs.rejected_csv_lines(spark, base).collect()}
    assert got_rejected == rejected
    counts = {r.file_name: (r.records, r.loaded, r.rejected) for r in jobs.load_line_counts(spark, base).collect()}
    for file_name, (records, loaded, bad) in counts.items():
        assert loaded + bad == records
        assert loaded == len(accepted.get(file_name, []))
