"""Films listed under several movie ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import folded_tag
from reelmart.operators.components import connected_components
from reelmart.operators.joins import SPREAD


def _links(names: DataFrame) -> DataFrame:
    """``node``, ``other``: each id with the smallest id of the same name, at most two links an id.

    The ids of a common name are dealt over parts; each part's smallest id is then linked to the
    smallest of all, so no name gathers its ids in a task and none makes pairs.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(SPREAD))
    dealt = names.withColumn("part", part)
    heads = dealt.groupBy("title", "release_year", "part").agg(F.min("id").alias("head"))
    in_part = dealt.join(heads, ["title", "release_year", "part"]).select(F.col("id").alias("node"), F.col("head").alias("other"))
    least = heads.groupBy("title", "release_year").agg(F.min("head").alias("least"))
    across = heads.join(least, ["title", "release_year"]).select(F.col("head").alias("node"), F.col("least").alias("other"))
    return in_part.unionByName(across).where("node != other")


def unify_duplicate_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every movie id with its film and the film's pooled ratings.

    Ids are one film if they share a title (whatever its case, spacing and Unicode form) and release
    year, directly or through other ids. ``film_id`` is the film's lowest id. Missing or blank
    titles and years link nothing.
    """
    names = movies.select("id", folded_tag("title").alias("title"), "release_year").distinct()
    named = names.where((F.col("title") != "") & (folded_tag("release_year") != ""))
    films = connected_components(_links(named))
    ids = movies.select(F.col("id").alias("movie_id")).distinct()
    of_film = ids.join(films, F.col("movie_id") == F.col("node"), "left").select(
        "movie_id", F.coalesce("component", "movie_id").alias("film_id")
    )
    rated = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    pooled = of_film.join(rated, "movie_id", "left").groupBy("film_id").agg(
        F.count(F.lit(1)).alias("id_count"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("rating_count"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
    )
    return of_film.join(pooled, "film_id").select("movie_id", "film_id", "id_count", "rating_count", "avg_rating")
