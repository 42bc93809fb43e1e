"""Analytical reports over the raw ratings: popularity, trends, cohorts and distributions.

Design rules used throughout:

* aggregate ratings to the grain of the table they join (movie, user, day) first, so
  partial aggregation absorbs hot movies and users before any shuffle;
* join the fixed-size lookups (genres, occupations) by broadcast and everything that
  grows with the data by shuffle, leaving adaptive execution to split skewed keys;
* use windows only over groups with a proven bound (rating values of a genre, the
  genres of a user, the top 20 rows); unbounded rankings use the range layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.calendar import am_pm, to_date
from reelmart.functions.text import folded_tag
from reelmart.operators.joins import join_spread
from reelmart.operators.keys import dense_rank
from reelmart.plans.facts import genre_names_by_movie, ratings_per_user_and_movie
from reelmart.plans.reports import mean_of


def _rating_totals() -> list[Column]:
    """Row count, rating sum and non-NULL rating count: enough to merge means exactly."""
    return [
        F.count(F.lit(1)).alias("_n"),
        F.sum("rating").alias("_sum"),
        F.count("rating").alias("_cnt"),
    ]


def _merged_totals() -> list[Column]:
    return [
        F.sum("_n").cast("bigint").alias("rating_count"),
        mean_of(F.sum("_sum"), F.sum("_cnt")).alias("avg_rating"),
    ]


def per_movie_totals(ratings: DataFrame) -> DataFrame:
    """Per movie id: ``_n`` rows, ``_sum`` and ``_cnt`` of non-NULL ratings."""
    return ratings.groupBy("movie_id").agg(*_rating_totals())


def ratings_by_occupation(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Rating volume and mean by the rater's occupation name, unknown ones as 'Unknown'.

    A user id listed with several occupation ids counts its ratings once under each.
    """
    per_user = ratings.groupBy("user_id").agg(*_rating_totals())
    occ = F.broadcast(occupations.select(F.col("id").alias("_occ"), F.col("name").alias("_name")))
    user_occ = users.select(F.col("id").alias("_uid"), "occupation_id").distinct()
    named = user_occ.join(occ, user_occ["occupation_id"] == occ["_occ"], "left").select("_uid", "_name")
    joined = per_user.join(named, per_user["user_id"] == named["_uid"], "left")
    return joined.groupBy(F.coalesce(F.col("_name"), F.lit("Unknown")).alias("occupation")).agg(*_merged_totals())


def rating_histogram(ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """(genre, rating, rating_count) over non-NULL ratings, once per genre of the movie."""
    per_movie = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id", "rating").agg(
        F.count(F.lit(1)).alias("_n")
    )
    named = genre_names_by_movie(movie_genres, genres)
    return (
        per_movie.join(named, "movie_id")
        .groupBy("genre", "rating")
        .agg(F.sum("_n").cast("bigint").alias("rating_count"))
    )


def rating_histogram_by_genre(ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Distribution of rating values within each genre, with each value's share."""
    hist = rating_histogram(ratings, movie_genres, genres)
    genre_total = F.sum("rating_count").over(Window.partitionBy("genre"))  # one row per rating value
    return hist.select("genre", "rating", "rating_count", (F.col("rating_count") / genre_total).alias("share"))


def rating_quantiles_by_genre(ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Quartiles and median of ratings per genre, read off the rating histogram.

    Ratings take few distinct values, so the cumulative histogram gives the exact
    value of rank ceil(q n); this is cheaper than a sketch and within any tolerance.
    """
    hist = rating_histogram(ratings, movie_genres, genres)
    w = Window.partitionBy("genre").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select(
        "genre", "rating",
        F.sum("rating_count").over(w).alias("_cum"),
        F.sum("rating_count").over(Window.partitionBy("genre")).alias("_n"),
    )

    def at(q: float) -> Column:
        return F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(q)), F.col("rating")))

    return cum.groupBy("genre").agg(
        at(0.25).alias("p25"), at(0.5).alias("p50"), at(0.75).alias("p75"),
        F.max("_n").cast("bigint").alias("rating_count"),
    )


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_ratings: int = 50, top: int = 20) -> DataFrame:
    """The best-rated movies among those with at least ``min_ratings`` ratings."""
    stats = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("rating").alias("rating_count"), F.avg("rating").alias("avg_rating"))
        .where(F.col("rating_count") >= min_ratings)
    )
    titles = movies.groupBy(F.col("id").alias("_mid")).agg(F.min("title").alias("title"))
    ranked_by = [F.col("avg_rating").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()]
    best = stats.join(titles, stats["movie_id"] == titles["_mid"]).orderBy(*ranked_by).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*ranked_by)).cast("bigint").alias("rank"),  # over `top` rows
        "movie_id", "title", "rating_count", "avg_rating",
    ).orderBy("rank")


def most_rated_movies(ratings: DataFrame, top: int = 20) -> DataFrame:
    """The movies with the most ratings rows, with distinct raters and mean rating."""
    stats = (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.countDistinct("user_id").alias("distinct_users"),
            F.avg("rating").alias("avg_rating"),
        )
    )
    ranked_by = [F.col("rating_count").desc(), F.col("movie_id").asc()]
    best = stats.orderBy(*ranked_by).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*ranked_by)).cast("bigint").alias("rank"),
        "movie_id", "rating_count", "distinct_users", "avg_rating",
    ).orderBy("rank")


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Rating volume, mean and distinct raters per calendar month over time."""
    ts = F.col("rated_at")
    return (
        ratings.where(ts.isNotNull())
        .groupBy(F.year(ts).cast("bigint").alias("year"), F.month(ts).cast("bigint").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.avg("rating").alias("avg_rating"),
            F.countDistinct("user_id").alias("distinct_users"),
        )
        .orderBy("year", "month")
    )


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Per rater: how many ratings, how many movies, mean rating and active period."""
    return (
        ratings.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.countDistinct("movie_id").alias("distinct_movies"),
            F.avg("rating").alias("avg_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )


def genre_popularity_by_release_year(
    ratings: DataFrame, movies: DataFrame, movie_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Rating volume and mean per (release year, genre) of the rated movie."""
    per_movie = per_movie_totals(ratings)
    years = (
        movies.where(F.col("release_year").isNotNull())
        .select(F.col("id").alias("movie_id"), "release_year")
        .distinct()
    )
    pairs = years.join(genre_names_by_movie(movie_genres, genres), "movie_id")
    return per_movie.join(pairs, "movie_id").groupBy("release_year", "genre").agg(*_merged_totals())


def single_gender_users(users: DataFrame) -> DataFrame:
    """Users whose rows carry exactly one distinct gender, which is 'F' or 'M'."""
    return (
        users.groupBy(F.col("id").alias("user_id"))
        .agg(F.countDistinct("gender").alias("_k"), F.min("gender").alias("gender"))
        .where((F.col("_k") == 1) & F.col("gender").isin("F", "M"))
        .select("user_id", "gender")
    )


def gender_rating_gap_by_genre(
    ratings: DataFrame, users: DataFrame, movie_genres: DataFrame, genres: DataFrame
) -> DataFrame:
    """Women's minus men's mean rating in each genre, with both means and counts."""
    rated = ratings.where(F.col("rating").isNotNull())
    per = (
        rated.join(single_gender_users(users), "user_id")
        .groupBy("movie_id", "gender")
        .agg(F.sum("rating").alias("_sum"), F.count("rating").alias("_cnt"))
    )
    joined = per.join(genre_names_by_movie(movie_genres, genres), "movie_id")

    def part(g: str, c: str) -> Column:
        return F.sum(F.when(F.col("gender") == g, F.col(c)))

    sums = joined.groupBy("genre").agg(
        part("F", "_sum").alias("_sf"), part("F", "_cnt").alias("_cf"),
        part("M", "_sum").alias("_sm"), part("M", "_cnt").alias("_cm"),
    )
    avg_f = mean_of(F.col("_sf"), F.col("_cf"))
    avg_m = mean_of(F.col("_sm"), F.col("_cm"))
    return sums.select(
        "genre",
        avg_f.alias("avg_f"),
        avg_m.alias("avg_m"),
        (avg_f - avg_m).alias("gap"),
        F.coalesce(F.col("_cf"), F.lit(0)).cast("bigint").alias("count_f"),
        F.coalesce(F.col("_cm"), F.lit(0)).cast("bigint").alias("count_m"),
    )


def user_favorite_genre(ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Each rater's most-rated genre; ties go to the genre name first in code point order."""
    counts = (
        ratings_per_user_and_movie(ratings)
        .join(genre_names_by_movie(movie_genres, genres), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("n").cast("bigint").alias("rating_count"))
    )
    # At most one row per genre for each user, so every window partition is small.
    w = Window.partitionBy("user_id").orderBy(F.col("rating_count").desc(), F.col("genre").asc())
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "user_id", "genre", "rating_count"
    )


def am_pm_rating_summary(ratings: DataFrame) -> DataFrame:
    """Rating volume and mean before and after noon."""
    ts = F.col("rated_at")
    return (
        ratings.where(ts.isNotNull())
        .groupBy(am_pm(F.hour(ts)).alias("am_pm"))
        .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating"))
    )


def movie_rank_within_genre(
    ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame, min_ratings: int = 50
) -> DataFrame:
    """Dense rank of movies by mean rating inside each genre (equal means share a rank).

    A genre can hold any number of movies, so ranks come from the range layout
    rather than one window partition per genre.
    """
    stats = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("rating").alias("rating_count"), F.avg("rating").alias("avg_rating"))
        .where(F.col("rating_count") >= min_ratings)
    )
    members = stats.join(genre_names_by_movie(movie_genres, genres), "movie_id")
    ranks = dense_rank(members, ["avg_rating"], "rank", partition_cols=["genre"], descending=["avg_rating"])
    return members.join(ranks, ["genre", "avg_rating"]).select(
        "genre", "movie_id", "rating_count", "avg_rating", "rank"
    )


def daily_ratings_moving_average(ratings: DataFrame, days: int = 7) -> DataFrame:
    """Daily rating volume and mean with a trailing ``days``-day mean rating.

    Each day's totals are sent to the ``days`` days whose trailing span covers it
    and summed there: a distributed aggregate, not a global ordered window.
    """
    per_day = (
        ratings.where(F.col("rated_at").isNotNull())
        .groupBy(to_date(F.col("rated_at")).alias("date"))
        .agg(*_rating_totals())
    )
    spread = per_day.select(
        F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), days - 1))).alias("date"),
        "_sum", "_cnt",
    )
    trailing = spread.groupBy("date").agg(mean_of(F.sum("_sum"), F.sum("_cnt")).alias("avg_7d"))
    return per_day.join(trailing, "date").select(
        "date",
        F.col("_n").alias("rating_count"),
        mean_of(F.col("_sum"), F.col("_cnt")).alias("avg_rating"),
        "avg_7d",
    )


def first_rating_cohorts(ratings: DataFrame) -> DataFrame:
    """Active users per month since each cohort's first-rating month, with cohort size."""
    rows = ratings.where(F.col("user_id").isNotNull() & F.col("rated_at").isNotNull())
    months = rows.select("user_id", F.trunc(to_date(F.col("rated_at")), "month").alias("month")).distinct()
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("bigint")
    active = (
        months.join(cohorts, "user_id")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month", "months_since", "active_users", "cohort_size"
    )


def hll_estimate(col: str, lg_k: int = 16) -> Column:
    """Distinct-count estimate from a HyperLogLog sketch (exact list mode for small sets)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Estimated distinct raters per movie, with the exact row count."""
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(hll_estimate("user_id").alias("distinct_users_estimate"), F.count(F.lit(1)).alias("exact_row_count"))
    )


def approx_distinct_users_by_month(ratings: DataFrame) -> DataFrame:
    """Estimated monthly active raters."""
    ts = F.col("rated_at")
    return (
        ratings.where(ts.isNotNull())
        .groupBy(F.year(ts).cast("bigint").alias("year"), F.month(ts).cast("bigint").alias("month"))
        .agg(hll_estimate("user_id").alias("active_users_estimate"))
    )


def distinctive_movie_tags(tags: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` tags that set each movie apart: given by many of its users, and to few other movies.

    The score is ``users * ln(movies with any tag / movies with this tag)``, rounded to 6 decimals.
    Variants of a tag in case, spacing and Unicode form count as one.
    """
    given = tags.select("user_id", "movie_id", folded_tag("tags").alias("tag")).dropna().where("tag != ''").distinct()
    pairs = given.groupBy("movie_id", "tag").agg(F.count(F.lit(1)).alias("user_count"))
    of_tag = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("movie_count"))
    tagged_movies = pairs.agg(F.countDistinct("movie_id")).scalar()
    score = F.round(F.col("user_count") * F.log(tagged_movies / F.col("movie_count")), 6)
    scored = join_spread(pairs, of_tag, "tag").withColumn("score", score)
    best = Window.partitionBy("movie_id").orderBy(F.desc("score"), "tag")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("movie_id", "rank", "tag", "user_count", "movie_count", "score")
