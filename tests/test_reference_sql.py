"""Every job with reference SQL returns the same rows (and order, where it sorts)."""

from __future__ import annotations

import pytest

from reelmart import jobs
from reelmart.plans.reference_sql import available, reference_sql
from tests.compare import duckdb_rows, norm_rows, same_bag
from tests.conftest import data_dir

# Jobs whose result order is part of the result and fully fixed by their sort keys.
ORDERED = {
    "ratings_by_gender_genre", "ratings_by_gender_genre_corrected", "avg_rating_by_release_year",
    "ratings_by_hour", "ratings_by_hour_corrected", "avg_rating_by_month",
    "avg_rating_by_month_corrected", "avg_rating_by_genre_age", "avg_rating_by_genre_age_corrected",
    "ratings_by_day_of_week", "monthly_rating_trend", "top_rated_movies", "most_rated_movies",
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, dataset):
    base = data_dir(dataset)
    df = getattr(jobs, name)(spark, base)
    got = norm_rows(df.collect())
    cols, want = duckdb_rows(base, reference_sql(name))
    assert df.columns == cols
    ok, report = same_bag(got, want)
    assert ok, report
    if name in ORDERED:
        assert got == want
