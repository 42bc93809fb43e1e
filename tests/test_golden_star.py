"""A five-rating star built by hand, with results derived by reading the as-written load.

Rating 1 is doubled by the genre links; rating 2 gets a mismatched tag and genre;
rating 3 is lost to the tag join; rating 4 has an unknown occupation; rating 5 has no
time. Both the as-written and the corrected star are checked, row order included.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest

from reelmart.plans import reports
from reelmart.plans.star import Star


@pytest.fixture(scope="module")
def inputs(spark):
    # Made-up rows for the test.
    t = dt.datetime
    mk = spark.createDataFrame
    return SimpleNamespace(
        occupations=mk([(0, "Unlisted"), (5, "Engineer"), (13, "None")], "id long, name string"),
        users=mk([(1, 17, "F", 5, "01234"), (2, 50, "M", 13, "98101"), (3, None, "M", 0, "55455"),
                  (4, 55, "F", 99, "10001")], "id long, age long, gender string, occupation_id long, zip_code string"),
        movies=mk([(1, "Alpha", "1995"), (2, "Beta, The", "1995"), (3, "Gamma", "2000")],
                  "id long, title string, release_year string"),
        genres=mk([(1, "Drama"), (2, "Action")], "id long, name string"),
        movie_genres=mk([(1, 1, 1), (2, 1, 2), (3, 2, 1)], "id long, movie_id long, genre_id long"),
        tags=mk([(1, 1, 1, "slow", None), (2, 2, 2, "funny", None), (3, 1, 1, "funny", None)],
                "id long, user_id long, movie_id long, tags string, created_at timestamp_ntz"),
        ratings=mk([(1, 1, 1, 5, t(2000, 12, 31)), (2, 2, 2, 2, t(2001, 1, 1, 12)), (3, 3, 1, 4, t(2001, 1, 1, 11, 59, 59)),
                    (4, 4, 1, 3, t(2001, 5, 5, 12)), (5, 2, 1, 1, None)],
                   "id long, user_id long, movie_id long, rating long, rated_at timestamp_ntz"),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions_in_both_modes(spark, inputs):
    for mode in ["as_written", "corrected"]:
        star = Star(inputs, mode)
        assert sorted(rows(star.dim_users)) == [
            (1, "F", "01234", "Under 18", "Engineer"), (2, "M", "98101", "45-54", "None"),
            (3, "M", "55455", "Unknown", "Unlisted")]
        assert sorted(rows(star.dim_movies)) == [(1, "Alpha", "1995", 3.25), (2, "Beta, The", "1995", 2.0),
                                                 (3, "Gamma", "2000", None)]
        assert sorted(rows(star.dim_tags)) == [(1, "funny"), (2, "slow")]
        assert sorted(rows(star.dim_genres)) == [(1, "Action"), (2, "Drama")]
        assert sorted(rows(star.dim_time), key=lambda r: r[0]) == [
            (1, 0, 0, "AM"), (2, 43_199_000_000, 11, "AM"), (3, 43_200_000_000, 12, "PM"), (4, None, None, "PM")]
        dates = {r.dim_date_id: (r.timestamp, r.day_of_week, r.day_string) for r in star.dim_date.collect()}
        assert dates[4] == (None, None, None)
        weekdays = [dates[k][1:] for k in (1, 2, 3)]
        if mode == "as_written":
            assert weekdays == [(1, "Monday"), (2, "Tuesday"), (7, "Sunday")]
        else:
            assert weekdays == [(7, "Sunday"), (1, "Monday"), (6, "Saturday")]
        assert [dates[k][0] for k in (1, 2, 3)] == [dt.date(2000, 12, 31), dt.date(2001, 1, 1), dt.date(2001, 5, 5)]
        assert rows(reports.avg_rating_by_release_year(star.dim_movies)) == [("1995", 2.625), ("2000", None)]


def test_as_written_fact_and_reports(spark, inputs):
    star = Star(inputs, "as_written")
    assert sorted(rows(star.fact_ratings)) == [
        (1, 5, 1, 1, 1, 1, 1, 1), (1, 5, 1, 1, 1, 1, 2, 1), (2, 2, 2, 2, 3, 2, 1, 2)]
    assert rows(reports.ratings_by_gender_genre(star.fact_ratings, star.dim_users, star.dim_genres)) == [
        ("F", "Action", 1), ("F", "Drama", 1), ("M", "Action", 1)]
    assert rows(reports.ratings_by_hour(star.fact_ratings, star.dim_time)) == [(0, 2), (12, 1)]
    assert rows(reports.avg_rating_by_month(star.fact_ratings, star.dim_date)) == [("January", 2.0), ("December", 5.0)]
    assert rows(reports.avg_rating_by_genre_age(star.fact_ratings, star.dim_users, star.dim_genres)) == [
        ("Action", "45-54", 2.0), ("Action", "Under 18", 5.0), ("Drama", "Under 18", 5.0)]


def test_corrected_fact_bridges_and_reports(spark, inputs):
    star = Star(inputs, "corrected")
    assert sorted(rows(star.fact_ratings)) == [(1, 5, 1, 1, 1, 1), (2, 2, 2, 2, 3, 2), (3, 4, 3, 1, 2, 2)]
    assert sorted(rows(star.bridge_movie_genres)) == [(1, 1), (1, 2), (2, 2)]
    assert sorted(rows(star.bridge_rating_tags)) == [(1, 1), (1, 2), (2, 1)]
    kept, users, names = star.corrected_rows, star.dim_users, star.movie_genre_names
    assert rows(reports.ratings_by_gender_genre_corrected(kept, users, names)) == [
        ("F", "Action", 1), ("F", "Drama", 1), ("M", "Drama", 2), ("M", "Action", 1)]
    assert rows(reports.ratings_by_hour_corrected(kept)) == [(0, 1), (11, 1), (12, 1)]
    assert rows(reports.avg_rating_by_month_corrected(kept)) == [("January", 3.0), ("December", 5.0)]
    assert rows(reports.avg_rating_by_genre_age_corrected(kept, users, names)) == [
        ("Action", "Under 18", 5.0), ("Action", "Unknown", 4.0), ("Drama", "45-54", 2.0),
        ("Drama", "Under 18", 5.0), ("Drama", "Unknown", 4.0)]
