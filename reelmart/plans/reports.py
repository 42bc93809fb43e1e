"""The five dashboard reports, over the as-written fact and over the corrected star.

Every report aggregates the fact to the grain of the dimension it joins before the
join (partial aggregation absorbs hot keys), so joins and shuffles carry one row
per key instead of one row per rating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.calendar import iso_weekday, month_name, to_date, weekday_name


def mean_of(total: Column, count: Column) -> Column:
    """total / count as a double, NULL when nothing was counted."""
    return F.when(count > 0, total / count)


def _sum_count(rating: str = "rating") -> list[Column]:
    return [F.sum(rating).alias("_sum"), F.count(rating).alias("_cnt")]


# ---- over the as-written fact -------------------------------------------------------


def ratings_by_gender_genre(fact: DataFrame, dim_users: DataFrame, dim_genres: DataFrame) -> DataFrame:
    """Rating count by gender and genre; repeated users rows multiply, as written."""
    per_key = fact.groupBy("dim_user_id", "dim_genres_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_key.join(dim_users.select("dim_user_id", "gender"), "dim_user_id").join(
        F.broadcast(dim_genres), "dim_genres_id"
    )
    return (
        joined.groupBy("gender", "genre")
        .agg(F.sum("_n").cast("bigint").alias("rating_count"))
        .orderBy(F.col("gender").asc_nulls_last(), F.col("rating_count").desc(), F.col("genre").asc())
    )


def avg_rating_by_release_year(dim_movies: DataFrame) -> DataFrame:
    """Mean of per-movie means by release year text: every rated movie weighs the same."""
    return (
        dim_movies.groupBy("release_year")
        .agg(F.avg("avg_rating").alias("avg_rating"))
        .orderBy(F.col("release_year").asc_nulls_last())
    )


def ratings_by_hour(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Rating count per hour of day over the fact rows."""
    per_key = fact.groupBy("dim_time_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_key.join(dim_time.select("dim_time_id", "hour"), "dim_time_id")
    return (
        joined.groupBy("hour")
        .agg(F.sum("_n").cast("bigint").alias("rating_count"))
        .orderBy("hour")
    )


def avg_rating_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Mean rating by calendar month, all years pooled, January first."""
    per_key = fact.groupBy("dim_date_id").agg(*_sum_count())
    joined = per_key.join(F.broadcast(dim_date.select("dim_date_id", "month", "month_string")), "dim_date_id")
    return (
        joined.groupBy("month_string", "month")
        .agg(mean_of(F.sum("_sum"), F.sum("_cnt")).alias("avg_rating"))
        .orderBy("month")
        .select("month_string", "avg_rating")
    )


def avg_rating_by_genre_age(fact: DataFrame, dim_users: DataFrame, dim_genres: DataFrame) -> DataFrame:
    """Mean rating by genre and age band; age bands sort as text."""
    per_key = fact.groupBy("dim_user_id", "dim_genres_id").agg(*_sum_count())
    joined = per_key.join(dim_users.select("dim_user_id", "age_group"), "dim_user_id").join(
        F.broadcast(dim_genres), "dim_genres_id"
    )
    return (
        joined.groupBy("genre", "age_group")
        .agg(mean_of(F.sum("_sum"), F.sum("_cnt")).alias("avg_rating"))
        .orderBy("genre", "age_group")
    )


# ---- over the corrected star ------------------------------------------------------


def genres_of_movies(bridge: DataFrame, dim_genres: DataFrame) -> DataFrame:
    """(dim_movie_id, genre) through the movie-genre bridge."""
    return bridge.join(F.broadcast(dim_genres), "dim_genres_id").select("dim_movie_id", "genre")


def _per_movie_and(user_attr: str, rows: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Per (movie, user attribute): rating count, rating sum and non-NULL count.

    A rating pairs once with every distinct value of the attribute among its user's
    dimension rows. Collapsing to movie grain before the genre fan-out keeps the
    fan-out join small however many ratings there are.
    """
    attrs = dim_users.select(F.col("dim_user_id").alias("user_id"), user_attr).distinct()
    return (
        rows.join(attrs, "user_id")
        .groupBy(F.col("movie_id").alias("dim_movie_id"), user_attr)
        .agg(F.count(F.lit(1)).alias("_n"), *_sum_count())
    )


def ratings_by_gender_genre_corrected(
    rows: DataFrame, dim_users: DataFrame, movie_genre_names: DataFrame
) -> DataFrame:
    """Rating count by gender and genre, each rating once per genre of its movie."""
    per_movie = _per_movie_and("gender", rows, dim_users)
    return (
        per_movie.join(movie_genre_names, "dim_movie_id")
        .groupBy("gender", "genre")
        .agg(F.sum("_n").cast("bigint").alias("rating_count"))
        .orderBy(F.col("gender").asc_nulls_last(), F.col("rating_count").desc(), F.col("genre").asc())
    )


def avg_rating_by_genre_age_corrected(
    rows: DataFrame, dim_users: DataFrame, movie_genre_names: DataFrame
) -> DataFrame:
    """Mean rating by genre and age band, each rating once per genre of its movie."""
    per_movie = _per_movie_and("age_group", rows, dim_users)
    return (
        per_movie.join(movie_genre_names, "dim_movie_id")
        .groupBy("genre", "age_group")
        .agg(mean_of(F.sum("_sum"), F.sum("_cnt")).alias("avg_rating"))
        .orderBy("genre", "age_group")
    )


def ratings_by_hour_corrected(rows: DataFrame) -> DataFrame:
    """Rating count per wall-clock hour of the distinct ratings."""
    return (
        rows.groupBy(F.hour("rated_at").cast("bigint").alias("hour"))
        .agg(F.count(F.lit(1)).alias("rating_count"))
        .orderBy("hour")
    )


def avg_rating_by_month_corrected(rows: DataFrame) -> DataFrame:
    """Mean rating by calendar month of the distinct ratings, January first."""
    month = F.month("rated_at")
    return (
        rows.groupBy(month.alias("_month"))
        .agg(F.avg("rating").alias("avg_rating"))
        .orderBy("_month")
        .select(month_name(F.col("_month")).alias("month_string"), "avg_rating")
    )


def ratings_by_day_of_week(rows: DataFrame) -> DataFrame:
    """Rating count and mean by ISO weekday of the distinct ratings, Monday first."""
    dow = iso_weekday(to_date(F.col("rated_at")))
    return (
        rows.groupBy(dow.alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"))
        .orderBy("day_of_week")
        .select("day_of_week", weekday_name(F.col("day_of_week")).alias("day_string"), "rating_count", "avg_rating")
    )


def rating_cube_gender_age_genre(
    rows: DataFrame, dim_users: DataFrame, movie_genre_names: DataFrame
) -> DataFrame:
    """Rating count and mean over every subset of {gender, age band, genre}.

    ``rolled_up`` is the bitmask of dimensions summed away (4 gender, 2 age band,
    1 genre). A rating belongs once to each group its user's distinct (gender, age
    band) projections and its movie's genres reach. Those groups are the product of
    the user's projections and the movie's projections, so ratings are summed per
    (movie, user projection) first and only those totals fan out to genres: no
    rating row is copied once per grouping set.
    """
    attrs = dim_users.select(F.col("dim_user_id").alias("user_id"), "gender", "age_group").distinct()
    user_masks = F.explode(F.array(*[F.lit(m).cast("bigint") for m in (0, 2, 4, 6)])).alias("_um")
    projected = attrs.select("user_id", user_masks, "gender", "age_group").select(
        "user_id", "_um",
        F.when(F.col("_um").bitwiseAND(4) == 0, F.col("gender")).alias("gender"),
        F.when(F.col("_um").bitwiseAND(2) == 0, F.col("age_group")).alias("age_group"),
    ).distinct()
    per_movie = (
        rows.select("user_id", "movie_id", "rating")
        .join(projected, "user_id")
        .groupBy("movie_id", "_um", "gender", "age_group")
        .agg(F.count(F.lit(1)).alias("_n"), *_sum_count())
    )
    genres = movie_genre_names.select(F.col("dim_movie_id").alias("movie_id"), "genre")
    genre_sets = genres.select("movie_id", F.lit(0).cast("bigint").alias("_gm"), "genre").unionByName(
        genres.select("movie_id", F.lit(1).cast("bigint").alias("_gm"), F.lit(None).cast("string").alias("genre")).distinct()
    )
    return (
        per_movie.join(genre_sets, "movie_id")
        .groupBy("gender", "age_group", "genre", (F.col("_um") + F.col("_gm")).alias("rolled_up"))
        .agg(F.sum("_n").cast("bigint").alias("rating_count"), mean_of(F.sum("_sum"), F.sum("_cnt")).alias("avg_rating"))
    )
