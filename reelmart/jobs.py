"""Runnable jobs: each takes a SparkSession and an input folder and returns a DataFrame.

The input folder holds one Parquet table per raw input (``ratings.parquet``,
``users.parquet``, ...). Results are lazy; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans import dimensions as dims
from reelmart.operators import sessions
from reelmart.plans import (
    analytics,
    duplicates,
    facts,
    history,
    learning,
    loads,
    profile,
    quality,
    refresh,
    reports,
    segments,
    sentiment,
    similarity,
)
from reelmart.session import work_location
from reelmart.sources import csv_records
from reelmart.plans.star import Star
from reelmart.sources.tables import Inputs, stream_path
from reelmart.streaming import ratings as stream
from reelmart.streaming.star import StreamedStar, publish_first, run_star_update


def _star(spark: SparkSession, base: str, mode: str = "as_written") -> Star:
    return Star(Inputs(spark, base), mode)


# ---- dimensions ---------------------------------------------------------------------


def dim_users(spark: SparkSession, base: str) -> DataFrame:
    """User dimension: age band and occupation name; users of unknown occupation dropped."""
    return _star(spark, base).dim_users


def dim_movies(spark: SparkSession, base: str) -> DataFrame:
    """Movie dimension with each movie's mean rating (NULL when unrated)."""
    return _star(spark, base).dim_movies


def dim_tags(spark: SparkSession, base: str) -> DataFrame:
    """Tag dimension: distinct exact tag texts numbered in code point order."""
    return _star(spark, base).dim_tags


def dim_time(spark: SparkSession, base: str) -> DataFrame:
    """Time-of-day dimension with hour and AM/PM."""
    return _star(spark, base).dim_time


def dim_time_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Time-of-day dimension with the minute of the hour added."""
    return dims.dim_time_minutes(Inputs(spark, base).ratings)


def dim_date(spark: SparkSession, base: str) -> DataFrame:
    """Date dimension with the as-written weekday labelling."""
    return _star(spark, base).dim_date


def dim_date_corrected(spark: SparkSession, base: str) -> DataFrame:
    """Date dimension with ISO weekdays, Monday = 1."""
    return _star(spark, base, "corrected").dim_date


def dim_genres(spark: SparkSession, base: str) -> DataFrame:
    """Genre dimension: distinct genre names numbered in code point order."""
    return _star(spark, base).dim_genres


# ---- facts and bridges --------------------------------------------------------------


def fact_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The as-written rating fact with its seven inner joins."""
    return _star(spark, base).fact_ratings


def fact_ratings_corrected(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct rating linked to user, date and time."""
    return _star(spark, base, "corrected").fact_ratings


def bridge_movie_genres(spark: SparkSession, base: str) -> DataFrame:
    """Movie to genre-key bridge, resolved through the genre name."""
    return _star(spark, base, "corrected").bridge_movie_genres


def bridge_rating_tags(spark: SparkSession, base: str) -> DataFrame:
    """Rating to tag-key bridge: tags the rating's user gave the same movie."""
    return _star(spark, base, "corrected").bridge_rating_tags


def fact_rejected_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ratings the corrected fact cannot take, with the reason."""
    star = _star(spark, base, "corrected")
    return facts.fact_rejected_ratings(star.inputs.ratings, star.dim_users)


# ---- dashboard reports --------------------------------------------------------------


def ratings_by_gender_genre(spark: SparkSession, base: str) -> DataFrame:
    """Report 1 over the as-written fact: rating count by gender and genre."""
    star = _star(spark, base)
    return reports.ratings_by_gender_genre(star.fact_ratings, star.dim_users, star.dim_genres)


def avg_rating_by_release_year(spark: SparkSession, base: str) -> DataFrame:
    """Report 2: mean of per-movie means by release year."""
    return reports.avg_rating_by_release_year(_star(spark, base).dim_movies)


def ratings_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Report 3 over the as-written fact: rating count per hour of day."""
    star = _star(spark, base)
    return reports.ratings_by_hour(star.fact_ratings, star.dim_time)


def avg_rating_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Report 4 over the as-written fact: mean rating by calendar month."""
    star = _star(spark, base)
    return reports.avg_rating_by_month(star.fact_ratings, star.dim_date)


def avg_rating_by_genre_age(spark: SparkSession, base: str) -> DataFrame:
    """Report 5 over the as-written fact: mean rating by genre and age band."""
    star = _star(spark, base)
    return reports.avg_rating_by_genre_age(star.fact_ratings, star.dim_users, star.dim_genres)


def ratings_by_gender_genre_corrected(spark: SparkSession, base: str) -> DataFrame:
    """Rating count by gender and genre, each rating once per genre of its movie."""
    star = _star(spark, base, "corrected")
    return reports.ratings_by_gender_genre_corrected(star.corrected_rows, star.dim_users, star.movie_genre_names)


def ratings_by_hour_corrected(spark: SparkSession, base: str) -> DataFrame:
    """Rating count per hour of day, each distinct rating once."""
    return reports.ratings_by_hour_corrected(_star(spark, base, "corrected").corrected_rows)


def avg_rating_by_month_corrected(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating by calendar month, each distinct rating once."""
    return reports.avg_rating_by_month_corrected(_star(spark, base, "corrected").corrected_rows)


def avg_rating_by_genre_age_corrected(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating by genre and age band, each rating once per genre of its movie."""
    star = _star(spark, base, "corrected")
    return reports.avg_rating_by_genre_age_corrected(star.corrected_rows, star.dim_users, star.movie_genre_names)


def ratings_by_day_of_week(spark: SparkSession, base: str) -> DataFrame:
    """Rating count and mean by ISO weekday of the distinct ratings."""
    return reports.ratings_by_day_of_week(_star(spark, base, "corrected").corrected_rows)


def rating_cube_gender_age_genre(spark: SparkSession, base: str) -> DataFrame:
    """All subtotals of rating count and mean over gender, age band and genre."""
    star = _star(spark, base, "corrected")
    return reports.rating_cube_gender_age_genre(star.corrected_rows, star.dim_users, star.movie_genre_names)


# ---- analytics ----------------------------------------------------------------------


def ratings_by_occupation(spark: SparkSession, base: str) -> DataFrame:
    """Rating volume and mean by the rater's occupation, unknown ones included."""
    i = Inputs(spark, base)
    return analytics.ratings_by_occupation(i.ratings, i.users, i.occupations)


def rating_histogram_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of rating values within each genre."""
    i = Inputs(spark, base)
    return analytics.rating_histogram_by_genre(i.ratings, i.movie_genres, i.genres)


def approx_rating_quantiles_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Median and quartiles of ratings within each genre."""
    i = Inputs(spark, base)
    return analytics.rating_quantiles_by_genre(i.ratings, i.movie_genres, i.genres)


def top_rated_movies(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best-rated movies with at least 50 ratings."""
    i = Inputs(spark, base)
    return analytics.top_rated_movies(i.ratings, i.movies)


def most_rated_movies(spark: SparkSession, base: str) -> DataFrame:
    """The 20 movies with the most ratings."""
    return analytics.most_rated_movies(Inputs(spark, base).ratings)


def monthly_rating_trend(spark: SparkSession, base: str) -> DataFrame:
    """Rating volume, mean and distinct raters per calendar month over time."""
    return analytics.monthly_rating_trend(Inputs(spark, base).ratings)


def user_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-user rating count, distinct movies, mean rating and active period."""
    return analytics.user_activity_summary(Inputs(spark, base).ratings)


def genre_popularity_by_release_year(spark: SparkSession, base: str) -> DataFrame:
    """Rating volume and mean per (release year, genre)."""
    i = Inputs(spark, base)
    return analytics.genre_popularity_by_release_year(i.ratings, i.movies, i.movie_genres, i.genres)


def gender_rating_gap_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Women's minus men's mean rating per genre."""
    i = Inputs(spark, base)
    return analytics.gender_rating_gap_by_genre(i.ratings, i.users, i.movie_genres, i.genres)


def user_favorite_genre(spark: SparkSession, base: str) -> DataFrame:
    """Each user's most-rated genre."""
    i = Inputs(spark, base)
    return analytics.user_favorite_genre(i.ratings, i.movie_genres, i.genres)


def am_pm_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rating volume and mean before and after noon."""
    return analytics.am_pm_rating_summary(Inputs(spark, base).ratings)


def movie_rank_within_genre(spark: SparkSession, base: str) -> DataFrame:
    """Dense rank of movies (50+ ratings) by mean rating within each genre."""
    i = Inputs(spark, base)
    return analytics.movie_rank_within_genre(i.ratings, i.movie_genres, i.genres)


def daily_ratings_moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Daily rating volume and mean with a trailing seven-day mean."""
    return analytics.daily_ratings_moving_average(Inputs(spark, base).ratings)


def first_rating_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly retention of users grouped by the month of their first rating."""
    return analytics.first_rating_cohorts(Inputs(spark, base).ratings)


def approx_distinct_raters_per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based estimate of distinct raters per movie."""
    return analytics.approx_distinct_raters_per_movie(Inputs(spark, base).ratings)


def approx_distinct_users_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based estimate of monthly active raters."""
    return analytics.approx_distinct_users_by_month(Inputs(spark, base).ratings)


def user_rating_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's ratings grouped into sessions split by 30 idle minutes."""
    return sessions.rating_sessions(Inputs(spark, base).ratings)


# ---- data quality -------------------------------------------------------------------


def _tables(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    i = Inputs(spark, base)
    return {n: getattr(i, n) for n in names}


def audit_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    """Declared primary keys broken by repeated or NULL ids."""
    return quality.audit_primary_keys(_tables(spark, base, quality.PRIMARY_KEY_TABLES))


def audit_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Orphan values of the five declared foreign keys."""
    names = {n for c, _, p in quality.FOREIGN_KEYS for n in (c, p)}
    return quality.audit_foreign_keys(_tables(spark, base, names))


def distinct_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ratings rows with their number of copies."""
    return quality.distinct_ratings(Inputs(spark, base).ratings)


def conflicting_rating_ids(spark: SparkSession, base: str) -> DataFrame:
    """Rating ids restated with different values."""
    return quality.conflicting_rating_ids(Inputs(spark, base).ratings)


def invalid_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Ratings rows with missing or out-of-range values or broken references."""
    i = Inputs(spark, base)
    return quality.invalid_ratings(i.ratings, i.users, i.movies)


def late_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Ratings rated more than a day before the latest rating of a smaller id."""
    return quality.late_ratings(Inputs(spark, base).ratings)


def tag_usage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tag use counted over the folded (case, space, Unicode form) tag text."""
    return quality.tag_usage_counts(Inputs(spark, base).tags)


def staging_length_check(spark: SparkSession, base: str) -> DataFrame:
    """Staged text values longer than the declared column length."""
    return quality.staging_length_check(_tables(spark, base, ["users", "movies", "tags"]))


def star_key_check(spark: SparkSession, base: str) -> DataFrame:
    """Keys of the corrected star's fact and bridges that resolve to no dimension row."""
    return quality.star_key_check(_star(spark, base, "corrected"))


# ---- history ------------------------------------------------------------------------


def scd2_user_history(spark: SparkSession, base: str) -> DataFrame:
    """Type 2 history of user attributes with validity intervals."""
    i = Inputs(spark, base)
    return history.scd2_user_history(i.users, i.user_updates)


def users_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Type 1: each user's current attributes after all updates."""
    i = Inputs(spark, base)
    return history.users_latest_state(i.users, i.user_updates)


def scd0_dim_tags(spark: SparkSession, base: str) -> DataFrame:
    """Type 0 tag dimension: tags seen before 2020 keep keys, later texts appended."""
    return history.scd0_dim_tags(Inputs(spark, base).tags, history.TYPE0_CUTOFF)


def scd0_dim_date(spark: SparkSession, base: str) -> DataFrame:
    """Type 0 date dimension: dates before 2020 keep keys, later dates appended."""
    return history.scd0_dim_date(Inputs(spark, base).ratings, history.TYPE0_CUTOFF)


def movie_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Movie dimension with sorted genre-name and tag-text lists."""
    star = _star(spark, base)
    i = star.inputs
    return history.movie_attributes(star.dim_movies, i.movie_genres, i.genres, i.tags)


def age_band_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Users' raw ages banded through the age-band lookup table."""
    i = Inputs(spark, base)
    return history.age_band_lookup(i.users, i.age_bands)


# ---- CSV loads ----------------------------------------------------------------------


def _uploads(spark: SparkSession, base: str) -> DataFrame:
    return Inputs(spark, base).upload_lines


def load_ratings_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed staging rows of the accepted ratings.csv records."""
    return csv_records.accepted(_uploads(spark, base), csv_records.SPECS["ratings.csv"])


def load_tags_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed staging rows of the accepted tags.csv records."""
    return csv_records.accepted(_uploads(spark, base), csv_records.SPECS["tags.csv"])


def load_users_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed staging rows of the accepted users.csv records."""
    return csv_records.accepted(_uploads(spark, base), csv_records.SPECS["users.csv"])


def load_movies_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed staging rows of the accepted movies.csv records."""
    return csv_records.accepted(_uploads(spark, base), csv_records.SPECS["movies.csv"])


def rejected_csv_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every record the four loads reject, with the reason."""
    return csv_records.rejected(_uploads(spark, base))


def load_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records, loaded and rejected per uploaded file."""
    return csv_records.line_counts(_uploads(spark, base))


def merge_loaded_ratings(spark: SparkSession, base: str) -> DataFrame:
    """The ratings table upserted with the accepted ratings.csv batch, one row per id."""
    i = Inputs(spark, base)
    batch = csv_records.accepted(i.upload_lines, csv_records.SPECS["ratings.csv"], keep_line_no=True)
    return loads.merge_ratings(i.ratings, batch)


# ---- refresh ------------------------------------------------------------------------


def full_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Full refresh of the as-written star into a new output location; rows per table."""
    return refresh.full_refresh(spark, base, work_location(spark, "full_refresh"))


def full_refresh_corrected(spark: SparkSession, base: str) -> DataFrame:
    """Full refresh of the corrected star (fact, bridges, ISO dates); rows per table."""
    return refresh.full_refresh(spark, base, work_location(spark, "full_refresh_corrected"), mode="corrected")


def refresh_restart(spark: SparkSession, base: str) -> DataFrame:
    """A full refresh stopped after the time dimension and started again; rows per table."""
    return refresh.refresh_with_restart(spark, base, work_location(spark, "refresh_restart"), stop_after="dim_time")


# ---- streaming ----------------------------------------------------------------------


def _stream_paths(spark: SparkSession, name: str) -> stream.StreamPaths:
    return stream.StreamPaths(work_location(spark, name))


def stream_ratings_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream ratings.csv records into a typed sink with a quarantine, exactly once."""
    paths = _stream_paths(spark, "stream_ratings_ingest")
    stream.run_ratings_ingest(spark, stream_path(base, "upload_lines"), paths)
    return stream.current_ingested(spark, paths)


def stream_dedupe_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Stream ratings, passing each rating id on once."""
    paths = _stream_paths(spark, "stream_dedupe_ratings")
    stream.run_dedupe(spark, stream_path(base, "ratings"), paths)
    return stream.current_deduplicated(spark, paths)


def stream_hourly_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stream ratings into one-hour event-time windows with count and mean."""
    paths = _stream_paths(spark, "stream_hourly_rating_counts")
    stream.run_hourly_counts(spark, stream_path(base, "ratings"), paths)
    return stream.current_hourly_counts(spark, paths)


def stream_movie_running_stats(spark: SparkSession, base: str) -> DataFrame:
    """Stream ratings into running per-movie count, sum, mean and latest time."""
    paths = _stream_paths(spark, "stream_movie_running_stats")
    stream.run_movie_stats(spark, stream_path(base, "ratings"), paths)
    return stream.current_movie_stats(spark, paths)


def stream_daily_top_movies(spark: SparkSession, base: str) -> DataFrame:
    """Stream ratings into per-day movie counts; the ten most-rated movies of each day."""
    paths = _stream_paths(spark, "stream_daily_top_movies")
    stream.run_daily_movie_counts(spark, stream_path(base, "ratings"), paths)
    return stream.current_daily_top(spark, paths)


def stream_user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Stream ratings into per-user sessions split by 30 idle minutes."""
    paths = _stream_paths(spark, "stream_user_sessions")
    stream.run_user_sessions(spark, stream_path(base, "ratings"), paths)
    return stream.current_user_sessions(spark, paths)


def stream_fact_append(spark: SparkSession, base: str) -> DataFrame:
    """Stream ratings into the corrected fact, appending date and time members with stable keys."""
    paths = _stream_paths(spark, "stream_fact_append")
    i = Inputs(spark, base)
    stream.run_fact_append(spark, stream_path(base, "ratings"), i.users, i.occupations, paths)
    return stream.current_fact(spark, paths)


def stream_star_update(spark: SparkSession, base: str) -> DataFrame:
    """The star of the time before 2020, kept current by streams of all later ratings and tags: ratings with their tags."""
    i = Inputs(spark, base)
    star = StreamedStar(spark, work_location(spark, "streamed-star"), _star(spark, base).dim_users)
    publish_first(star, i.ratings, i.tags, history.TYPE0_CUTOFF)
    run_star_update(star, stream_path(base, "ratings"), stream_path(base, "tags"), history.TYPE0_CUTOFF)
    return star.tagged_ratings()


# ---- models -------------------------------------------------------------------------


def similar_movies(spark: SparkSession, base: str) -> DataFrame:
    """Ten most cosine-similar movies per movie over at least 20 common raters."""
    return similarity.similar_movies(Inputs(spark, base).ratings)


def movie_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ten unrated movies per user from an ALS model of the rating matrix."""
    return learning.movie_recommendations(Inputs(spark, base).ratings)


def rating_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Train/test error of rating predictors (global mean, biases, ALS)."""
    i = Inputs(spark, base)
    return learning.rating_prediction(i.ratings, i.users, i.movies, i.movie_genres)


def tag_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Lexicon sentiment score and label of each distinct tag text."""
    return sentiment.tag_sentiment(Inputs(spark, base).tags)


def tag_sentiment_by_movie(spark: SparkSession, base: str) -> DataFrame:
    """Mean tag sentiment and positive share per movie next to its mean rating."""
    i = Inputs(spark, base)
    return sentiment.tag_sentiment_by_movie(i.tags, i.ratings)


def rating_prediction_by_user_segment(spark: SparkSession, base: str) -> DataFrame:
    """Train/test error of the rating predictors per user activity band."""
    i = Inputs(spark, base)
    return learning.rating_prediction_by_user_segment(i.ratings, i.users, i.movies, i.movie_genres)


def users_snapshot_merge(spark: SparkSession, base: str) -> DataFrame:
    """Type 2 merge of every user's latest state into the initial user history."""
    i = Inputs(spark, base)
    return history.users_snapshot_merge(i.users, i.user_updates)


# ---- deliveries, versions and profiles ----------------------------------------------


def apply_upload_batch(spark: SparkSession, base: str) -> DataFrame:
    """Sources updated with the uploaded files and the corrected star built from them; rows per star table."""
    i = Inputs(spark, base)
    names = ["ratings", "tags", "users", "movies", "occupations", "genres", "movie_genres"]
    published = loads.apply_upload_batch(
        spark, i.upload_lines, _tables(spark, base, names), work_location(spark, "upload-batch")
    )
    return refresh.row_counts(spark, {name: published[name] for name in loads.star_names()})


def fact_ratings_user_versions(spark: SparkSession, base: str) -> DataFrame:
    """The rating fact with each user's attributes at the time of rating, written with its user dimension."""
    i = Inputs(spark, base)
    published = refresh.publish_tables(
        spark,
        work_location(spark, "versioned-star"),
        {
            "dim_user_versions": lambda done: history.scd2_user_history(i.users, i.user_updates),
            "fact_ratings": lambda done: facts.fact_ratings_user_versions(i.ratings, done["dim_user_versions"], i.occupations),
        },
    )
    return published["fact_ratings"]


def unify_duplicate_movies(spark: SparkSession, base: str) -> DataFrame:
    """Movie ids grouped into films, with the ratings of all ids of a film pooled."""
    i = Inputs(spark, base)
    return duplicates.unify_duplicate_movies(i.movies, i.ratings)


def distinctive_movie_tags(spark: SparkSession, base: str) -> DataFrame:
    """The ten tags that best set each movie apart."""
    return analytics.distinctive_movie_tags(Inputs(spark, base).tags)


def user_taste_segments(spark: SparkSession, base: str) -> DataFrame:
    """Users in eight segments of similar genre taste."""
    i = Inputs(spark, base)
    return segments.taste_segments(i.ratings, i.movie_genres, i.genres)


def staging_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, NULLs, distinct values, range and most frequent value of every staging column."""
    names = ["age_bands", "occupations", "users", "movies", "genres", "movie_genres", "tags", "ratings"]
    return profile.profile_tables(_tables(spark, base, names))
