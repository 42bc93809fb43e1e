"""Assemble the star from one set of inputs, building each table once per plan."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from reelmart.plans import dimensions as dims
from reelmart.plans import facts
from reelmart.plans.reports import genres_of_movies
from reelmart.sources.tables import Inputs


class Star:
    """Lazily built star tables over ``inputs``.

    ``mode`` is ``"as_written"`` (the as-written seven-join fact and Sunday-first
    weekday numbers) or ``"corrected"`` (one row per rating, ISO weekdays, bridges).
    Tables are plain DataFrames; callers decide what to write or cache.
    """

    def __init__(self, inputs: Inputs, mode: str = "as_written"):
        if mode not in ("as_written", "corrected"):
            raise ValueError(f"unknown mode {mode!r}")
        self.inputs = inputs
        self.mode = mode

    @cached_property
    def dim_users(self) -> DataFrame:
        return dims.dim_users(self.inputs.users, self.inputs.occupations)

    @cached_property
    def dim_movies(self) -> DataFrame:
        return dims.dim_movies(self.inputs.movies, self.inputs.ratings)

    @cached_property
    def dim_tags(self) -> DataFrame:
        return dims.dim_tags(self.inputs.tags)

    @cached_property
    def dim_time(self) -> DataFrame:
        return dims.dim_time(self.inputs.ratings)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.inputs.ratings, iso=self.mode == "corrected")

    @cached_property
    def dim_genres(self) -> DataFrame:
        return dims.dim_genres(self.inputs.genres)

    @cached_property
    def corrected_rows(self) -> DataFrame:
        return facts.corrected_rating_rows(self.inputs.ratings, self.dim_users)

    @cached_property
    def rated_movies(self) -> DataFrame:
        """Rating id, user and movie of every row of the corrected fact."""
        return self.corrected_rows.select("id", "user_id", "movie_id")

    @cached_property
    def fact_ratings(self) -> DataFrame:
        i = self.inputs
        if self.mode == "corrected":
            return facts.fact_ratings_corrected(i.ratings, self.dim_users, self.dim_date, self.dim_time)
        return facts.fact_ratings(
            i.ratings, self.dim_users, self.dim_date, self.dim_time,
            i.movie_genres, self.dim_genres, i.tags, self.dim_tags,
        )

    @cached_property
    def bridge_movie_genres(self) -> DataFrame:
        return facts.bridge_movie_genres(self.inputs.movie_genres, self.inputs.genres, self.dim_genres)

    @cached_property
    def bridge_rating_tags(self) -> DataFrame:
        return facts.bridge_rating_tags(self.rated_movies, self.inputs.tags, self.dim_tags)

    @cached_property
    def movie_genre_names(self) -> DataFrame:
        return genres_of_movies(self.bridge_movie_genres, self.dim_genres)

    def with_tables(self, **tables: DataFrame) -> "Star":
        """Use already built tables (for example, ones read back after writing) for later builds."""
        self.__dict__.update(tables)
        if self.mode == "corrected" and "fact_ratings" in tables:
            self.__dict__["rated_movies"] = tables["fact_ratings"].selectExpr(
                "fact_rating_id AS id", "dim_user_id AS user_id", "dim_movie_id AS movie_id"
            )
        return self

    def published(self) -> dict[str, DataFrame]:
        """The tables a refresh publishes, by their published names."""
        tables = {
            "dim_users": self.dim_users,
            "dim_movies": self.dim_movies,
            "dim_tags": self.dim_tags,
            "dim_time": self.dim_time,
            "dim_date": self.dim_date,
            "dim_genres": self.dim_genres,
            "fact_ratings": self.fact_ratings,
        }
        if self.mode == "corrected":
            tables["bridge_movie_genres"] = self.bridge_movie_genres
            tables["bridge_rating_tags"] = self.bridge_rating_tags
        return tables
