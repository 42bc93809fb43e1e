"""Dimension builders of the ratings star.

Source-key dimensions (users, movies) copy their ids; generated-key dimensions
(tags, times, dates, genres) number their distinct values 1..n in sort order,
NULL last, so that the fact can resolve them by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.calendar import (
    MICROS_PER_SECOND,
    age_group,
    am_pm,
    calendar_attributes,
    hour_of_micros,
    minute_of_micros,
    time_of_day_micros,
    to_date,
)
from reelmart.operators.keys import dense_key, dense_key_bucketed, dense_key_small


def dim_users(users: DataFrame, occupations: DataFrame) -> DataFrame:
    """One row per users row whose occupation id is in the lookup, age banded.

    Users with a NULL or unknown occupation are dropped; repeated users rows are
    kept. ``occupations`` is a fixed-size lookup, so it is broadcast.
    """
    occ = occupations.select(F.col("id").alias("_occ_id"), F.col("name").alias("occupation"))
    return users.join(F.broadcast(occ), users["occupation_id"] == occ["_occ_id"]).select(
        users["id"].alias("dim_user_id"),
        users["gender"],
        users["zip_code"],
        age_group(users["age"]).alias("age_group"),
        occ["occupation"],
    )


def movie_rating_means(ratings: DataFrame) -> DataFrame:
    """Mean of the non-NULL ratings per movie id, every row counted.

    Aggregating before any join lets the partial (map-side) aggregate absorb hot
    movies, so one popular title never lands in a single task.
    """
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("avg_rating"))
    )


def dim_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per distinct (id, title, release_year), with the movie's mean rating."""
    distinct_movies = movies.select("id", "title", "release_year").distinct()
    means = movie_rating_means(ratings)
    return distinct_movies.join(means, distinct_movies["id"] == means["movie_id"], "left").select(
        distinct_movies["id"].alias("dim_movie_id"),
        "title",
        "release_year",
        means["avg_rating"],
    )


def dim_tags(tags: DataFrame) -> DataFrame:
    """Distinct exact tag texts numbered 1..n in code point order, NULL last."""
    keyed = dense_key(tags.select(F.col("tags").alias("tag")), "tag", "dim_tags_id")
    return keyed.select("dim_tags_id", "tag")


SECONDS_PER_DAY = 86_400


def _time_members(ratings: DataFrame) -> DataFrame:
    """Distinct times of day numbered in order, NULL last.

    Times of day form a bounded domain: one bucket per second of the day, each with
    at most a million microsecond values, so keys come from per-second offsets.
    """
    tod = ratings.select(time_of_day_micros(F.col("rated_at")).alias("timestamp"))
    second = F.floor(F.col("timestamp") / F.lit(MICROS_PER_SECOND))
    return dense_key_bucketed(tod, "timestamp", "dim_time_id", second, SECONDS_PER_DAY)


def dim_time(ratings: DataFrame) -> DataFrame:
    """Distinct times of day (microseconds since midnight) with hour and AM/PM."""
    keyed = _time_members(ratings)
    hour = hour_of_micros(F.col("timestamp"))
    return keyed.select("dim_time_id", "timestamp", hour.alias("hour"), am_pm(hour).alias("am_pm"))


def dim_time_minutes(ratings: DataFrame) -> DataFrame:
    """The time dimension with the minute of the hour added."""
    keyed = _time_members(ratings)
    ts = F.col("timestamp")
    hour = hour_of_micros(ts)
    return keyed.select(
        "dim_time_id",
        "timestamp",
        hour.alias("hour"),
        minute_of_micros(ts).alias("minute"),
        am_pm(hour).alias("am_pm"),
    )


def date_members(dates: DataFrame, iso: bool) -> DataFrame:
    """Calendar attributes of a one-column ``timestamp`` date frame with ``dim_date_id``."""
    d = F.col("timestamp")
    return dates.select("dim_date_id", "timestamp", *calendar_attributes(d, iso))


def dim_date(ratings: DataFrame, iso: bool = False) -> DataFrame:
    """Distinct rating dates numbered 1..n, NULL last, with calendar attributes.

    Rating dates span a bounded calendar (one row per day), so one global window
    numbers them. ``iso=False`` keeps the as-written weekday labelling (Sunday
    counted as day 1 and named 'Monday'); ``iso=True`` numbers Monday = 1.
    """
    days = ratings.select(to_date(F.col("rated_at")).alias("timestamp"))
    keyed = dense_key_small(days, "timestamp", "dim_date_id")
    return date_members(keyed, iso)


def dim_genres(genres: DataFrame) -> DataFrame:
    """Distinct genre names numbered 1..n in code point order; source ids dropped.

    Genres are a fixed-size lookup, so one global window suffices.
    """
    keyed = dense_key_small(genres.select(F.col("name").alias("genre")), "genre", "dim_genres_id")
    return keyed.select("dim_genres_id", "genre")
