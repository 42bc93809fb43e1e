"""Rating facts and bridges.

``fact_ratings`` reproduces the as-written load: seven inner joins, including its
mismatched keys (the rating id joined to a tag's movie id, the tag row id joined to
the tag rank, the source genre id joined to the genre rank), so every rating is
repeated once per genre link and matched tag row.

The corrected star keeps one row per distinct rating, linked to user, date and
time, and moves genres and tags into two de-duplicated bridge tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.calendar import age_group, time_of_day_micros, to_date
from reelmart.operators.joins import broadcast_if_small, flag_known, join_spread
from reelmart.operators.sequences import latest_before

RATING_COLUMNS = ["id", "user_id", "movie_id", "rating", "rated_at"]


def _date_keys(dim_date: DataFrame) -> DataFrame:
    # One row per calendar day of the rating span: a bounded, broadcastable lookup.
    return F.broadcast(dim_date.select(F.col("timestamp").alias("_date_value"), "dim_date_id"))


def _time_keys(dim_time: DataFrame) -> DataFrame:
    # Sub-second times make this table grow with the data, so it joins by shuffle;
    # adaptive execution turns the join into a broadcast at run time when it is small.
    return dim_time.select(F.col("timestamp").alias("_time_value"), "dim_time_id")


def with_calendar_keys(rows: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Resolve ``rated_at`` to the date and time-of-day keys (NULL matches nothing)."""
    keyed = rows.withColumn("_date", to_date(F.col("rated_at"))).withColumn(
        "_tod", time_of_day_micros(F.col("rated_at"))
    )
    dates = _date_keys(dim_date)
    times = _time_keys(dim_time)
    return keyed.join(dates, keyed["_date"] == dates["_date_value"]).join(
        times, keyed["_tod"] == times["_time_value"]
    )


def fact_ratings(
    ratings: DataFrame,
    dim_users: DataFrame,
    dim_date: DataFrame,
    dim_time: DataFrame,
    movie_genres: DataFrame,
    dim_genres: DataFrame,
    tags: DataFrame,
    dim_tags: DataFrame,
) -> DataFrame:
    """The as-written fact: bag semantics over all seven joins.

    The tag joins are the selective ones (a rating survives only when its id equals
    the movie id of a tag row whose row id is a tag rank), so they run first and the
    genre fan-out runs last, on the few surviving ratings.
    """
    tag_links = tags.select(F.col("movie_id").alias("_rating_id"), F.col("id").alias("_tag_row"))
    tag_keys = tag_links.join(
        dim_tags.select("dim_tags_id"), tag_links["_tag_row"] == F.col("dim_tags_id")
    ).select("_rating_id", "dim_tags_id")
    # At most one tag row per tag rank survives, so this side is tag-dimension sized: when
    # it is small enough the ratings are filtered against it without being shuffled.
    tag_keys = broadcast_if_small(tag_keys)
    rows = ratings.select(*RATING_COLUMNS)
    fact = rows.join(tag_keys, rows["id"] == tag_keys["_rating_id"])
    users = dim_users.select(F.col("dim_user_id"))
    fact = fact.join(users, fact["user_id"] == users["dim_user_id"])
    fact = with_calendar_keys(fact, dim_date, dim_time)
    genre_links = movie_genres.select(F.col("movie_id").alias("_link_movie"), "genre_id").join(
        F.broadcast(dim_genres.select("dim_genres_id")),  # fixed-size lookup
        F.col("genre_id") == F.col("dim_genres_id"),
    )
    fact = fact.join(genre_links, fact["movie_id"] == genre_links["_link_movie"])
    return fact.select(
        fact["id"].alias("fact_rating_id"),
        "rating",
        "dim_user_id",
        fact["movie_id"].alias("dim_movie_id"),
        "dim_time_id",
        "dim_date_id",
        "dim_genres_id",
        "dim_tags_id",
    )


def corrected_rating_rows(ratings: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Distinct ratings rows with a known user and a rating time.

    These are exactly the rows of the corrected fact. Reports that only need the
    rating's own columns (hour, month, weekday) aggregate these rows directly
    instead of joining the calendar dimensions back. Repeats go before the join, and the
    user side is not aggregated, so adaptive execution can split the ratings of a hot user.
    Few rows repeat, so they are shuffled by id before they are compared: a task that reads
    a large file then doesn't hold all its ratings in memory.
    """
    rows = ratings.select(*RATING_COLUMNS).where(F.col("rated_at").isNotNull()).repartition("id").distinct()
    known = dim_users.select(F.col("dim_user_id").alias("_known_user"))
    return rows.join(known, rows["user_id"] == known["_known_user"], "left_semi")


def fact_ratings_corrected(
    ratings: DataFrame, dim_users: DataFrame, dim_date: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """One row per distinct rating with user, movie, date and time keys."""
    rows = corrected_rating_rows(ratings, dim_users)
    keyed = with_calendar_keys(rows, dim_date, dim_time)
    return keyed.select(
        F.col("id").alias("fact_rating_id"),
        "rating",
        F.col("user_id").alias("dim_user_id"),
        F.col("movie_id").alias("dim_movie_id"),
        "dim_time_id",
        "dim_date_id",
    )


def fact_rejected_ratings(ratings: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Distinct ratings rows the corrected fact cannot take, with the reason."""
    rows = ratings.select(*RATING_COLUMNS).distinct()
    flagged = flag_known(rows, "user_id", dim_users, "dim_user_id", "_is_known")
    reason = F.when(F.col("rated_at").isNull(), F.lit("rated_at_null")).when(
        F.col("_is_known").isNull(), F.lit("user_not_in_dim_users")
    )
    return flagged.select(*RATING_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def ratings_per_user_and_movie(ratings: DataFrame) -> DataFrame:
    """``user_id``, ``movie_id`` and ``n``, the number of ratings rows, of every pair with a user.

    Most users rate a movie once, so rows are shuffled before they are counted: a task that
    reads a large file then doesn't hold a count for each of its ratings.
    """
    rows = ratings.where(F.col("user_id").isNotNull()).select("user_id", "movie_id")
    return rows.repartition("user_id", "movie_id").groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))


def genre_names_by_movie(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) name pairs through links to existing genre ids.

    Genres are a fixed-size lookup and are broadcast; a pair listed twice counts once.
    """
    links = movie_genres.where(F.col("movie_id").isNotNull()).select("movie_id", "genre_id").distinct()
    names = genres.select(F.col("id").alias("_genre_id"), F.col("name").alias("genre"))
    return (
        links.join(F.broadcast(names), links["genre_id"] == names["_genre_id"])
        .select("movie_id", "genre")
        .distinct()
    )


def bridge_movie_genres(movie_genres: DataFrame, genres: DataFrame, dim_genres: DataFrame) -> DataFrame:
    """Distinct (dim_movie_id, dim_genres_id), resolved through the genre name."""
    named = genre_names_by_movie(movie_genres, genres)
    return named.join(F.broadcast(dim_genres), "genre").select(
        F.col("movie_id").alias("dim_movie_id"), "dim_genres_id"
    ).distinct()


def bridge_rating_tags(corrected_rows: DataFrame, tags: DataFrame, dim_tags: DataFrame) -> DataFrame:
    """Distinct (fact_rating_id, dim_tags_id): tags the rating's user gave the same movie.

    A user who rates and tags one movie over and over has as many links as the product of both, so
    links are neither gathered in one task nor compared with each other. Only a rating id that comes in
    several rows can reach a tag twice; repeats are removed among the links of such ids.
    """
    given = (
        tags.where(F.col("tags").isNotNull())
        .select("user_id", "movie_id", F.col("tags").alias("tag"))
        .distinct()
    )
    keyed = given.join(dim_tags, "tag").select("user_id", "movie_id", "dim_tags_id")
    rated = corrected_rows.select("id", "user_id", "movie_id")
    rated = rated.withColumn("_restated", F.count(F.lit(1)).over(Window.partitionBy("id")) > 1)

    def links(rows: DataFrame) -> DataFrame:
        joined = join_spread(rows.select("id", "user_id", "movie_id"), keyed, "user_id", "movie_id")
        return joined.select(F.col("id").alias("fact_rating_id"), "dim_tags_id")

    return links(rated.where(~F.col("_restated"))).unionByName(links(rated.where("_restated")).distinct())


def fact_ratings_user_versions(ratings: DataFrame, versions: DataFrame, occupations: DataFrame) -> DataFrame:
    """One row per distinct rating with the attributes its user had when rating.

    ``versions`` are the rows of the type 2 user history. Ratings from before a user's first
    version, without a user or time, or of a version whose occupation is unknown are left out.
    """
    occ = occupations.select(F.col("id").alias("occupation_id"), F.col("name").alias("occupation"))
    attributes = versions.select("user_id", "valid_from", "gender", "age", "occupation_id")
    rows = ratings.select(*RATING_COLUMNS).distinct()
    dated = latest_before(rows, attributes, "user_id", "rated_at", "valid_from", "version")
    known = dated.withColumn("occupation_id", F.col("version.occupation_id")).join(F.broadcast(occ), "occupation_id")
    return known.select(
        F.col("id").alias("fact_rating_id"),
        "rating",
        F.col("user_id").alias("dim_user_id"),
        F.col("movie_id").alias("dim_movie_id"),
        "rated_at",
        F.col("version.valid_from").alias("user_valid_from"),
        F.col("version.gender").alias("gender"),
        age_group(F.col("version.age")).alias("age_group"),
        "occupation",
    )
