"""Data-quality jobs: key audits, repeats, restated ids, invalid and late ratings.

The raw tables declare keys they do not enforce; these jobs turn the declarations
into checks that report offending values with their row counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import folded_tag
from reelmart.operators.joins import flag_known
from reelmart.operators.sequences import epoch_micros, running_max_before
from reelmart.plans.facts import RATING_COLUMNS
from reelmart.sources.schemas import LENGTH_LIMITS

# Declared primary keys: every raw table's ``id`` column.
PRIMARY_KEY_TABLES = [
    "age_bands", "occupations", "users", "movies", "genres", "movie_genres", "tags", "ratings",
]

# Declared foreign keys: (child table, child column, parent table).
FOREIGN_KEYS = [
    ("users", "occupation_id", "occupations"),
    ("movie_genres", "movie_id", "movies"),
    ("movie_genres", "genre_id", "genres"),
    ("ratings", "user_id", "users"),
    ("ratings", "movie_id", "movies"),
]


def audit_primary_key(table_name: str, df: DataFrame, key: str = "id") -> DataFrame:
    """Ids held by more than one row, and the NULL id if any row lacks one."""
    counts = df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col("id").isNull()).select(
        F.lit(table_name).alias("table_name"), "id", "row_count"
    )


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [audit_primary_key(n, tables[n]) for n in PRIMARY_KEY_TABLES])


def audit_foreign_key(child_name: str, child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Non-NULL child values that match no parent id, with the rows carrying them.

    Child values are counted before the anti join, so the join carries one row per
    distinct value, however many rows repeat it.
    """
    counts = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col("id").alias("_pid")).distinct()
    orphans = counts.join(parents, counts["value"] == parents["_pid"], "left_anti")
    return orphans.select(F.lit(f"{child_name}.{column}").alias("child_column"), "value", "row_count")


def audit_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [audit_foreign_key(c, tables[c], col, tables[p]) for c, col, p in FOREIGN_KEYS]
    return reduce(DataFrame.unionByName, parts)


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct ratings rows (NULL equals NULL) with the number of copies of each."""
    return ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def conflicting_rating_ids(ratings: DataFrame) -> DataFrame:
    """Rating ids carried by two or more distinct rows, with a summary of the versions."""
    versions = distinct_ratings(ratings)
    return (
        versions.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("copies").cast("bigint").alias("row_count"),
            F.min("rated_at").alias("min_rated_at"),
            F.max("rated_at").alias("max_rated_at"),
            F.array_sort(F.collect_set("rating")).alias("ratings"),
        )
        .where(F.col("versions") >= 2)
    )


def invalid_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings rows with missing or out-of-range values or broken references.

    References are checked against distinct parent ids, so a repeated parent id never
    multiplies a rating row, and the rows of a hot user or movie are spread over tasks.
    """
    rows = flag_known(ratings.select(*RATING_COLUMNS), "user_id", users, "id", "_u")
    checked = flag_known(rows, "movie_id", movies, "id", "_m")
    rating = F.col("rating")
    problems = F.array_compact(
        F.array(
            F.when(rating.isNull(), F.lit("rating_null")),
            F.when(~rating.between(1, 5), F.lit("rating_out_of_range")),
            F.when(F.col("rated_at").isNull(), F.lit("rated_at_null")),
            F.when(F.col("_u").isNull(), F.lit("user_unknown")),
            F.when(F.col("_m").isNull(), F.lit("movie_unknown")),
        )
    )
    return checked.select("id", "user_id", "movie_id", problems.alias("problems")).where(
        F.size("problems") > 0
    )


def late_ratings(ratings: DataFrame, tolerance_seconds: int = 86_400) -> DataFrame:
    """Ratings rated more than ``tolerance_seconds`` before the latest rating of a smaller id.

    Arrival order is id order, except for restated ids (several distinct rows), which were sent
    again later: they can be late but set no high-water mark. The mark of each id is the latest
    rating time among smaller ids, computed as a range-partitioned running maximum.
    """
    distinct = ratings.select(*RATING_COLUMNS).distinct()
    rows = distinct.where(F.col("rated_at").isNotNull())
    own = F.when(F.count(F.lit(1)) == 1, F.max("rated_at"))
    per_id = distinct.groupBy("id").agg(own.alias("_id_max"))
    marks = running_max_before(per_id, "id", "_id_max", "high_water")
    joined = rows.select("id", "rated_at").join(marks, "id")
    behind = epoch_micros(F.col("high_water")) - epoch_micros(F.col("rated_at"))
    return joined.where(behind > tolerance_seconds * 1_000_000).select(
        "id", "rated_at", "high_water", F.floor(behind / 1_000_000).cast("bigint").alias("lateness_seconds")
    )


def tag_usage_counts(tags: DataFrame) -> DataFrame:
    """Tag use after folding Unicode form, case and white space.

    The normal form is computed once per distinct raw text (Arrow-batched), then
    joined back, so the Python step scales with the vocabulary, not the rows.
    """
    texts = tags.where(F.col("tags").isNotNull()).select("tags").distinct()
    forms = texts.select("tags", folded_tag(F.col("tags")).alias("tag")).where(F.col("tag") != "")
    used = tags.select("tags", "user_id", "movie_id").join(forms, "tags")
    return used.groupBy("tag").agg(
        F.count(F.lit(1)).alias("use_count"),
        F.countDistinct("user_id").alias("distinct_users"),
        F.countDistinct("movie_id").alias("distinct_movies"),
        F.countDistinct("tags").alias("variants"),
    )


def staging_length_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Staged text values longer than their declared length, in code points."""
    parts = []
    for (table, column), limit in LENGTH_LIMITS.items():
        length = F.char_length(F.col(column)).cast("bigint")
        parts.append(
            tables[table]
            .where(length > limit)
            .select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col("id"), length.alias("length"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def key_resolution(child: DataFrame, column: str, parent: DataFrame, parent_key: str, label: str) -> DataFrame:
    """Rows of ``child`` and how many of them carry a NULL or unmatched ``column``."""
    counts = child.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = counts.join(keys, counts["_v"] == keys["_k"], "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("unresolved"),
    ).select(F.lit(label).alias("key_column"), "checked", "unresolved")


def star_key_check(star) -> DataFrame:
    """Fact and bridge keys of a corrected star that resolve to no dimension row.

    The fact feeds five of the seven checks and the tag bridge, so it is checkpointed once
    (into the shared checkpoint folder) instead of being rebuilt for each.
    """
    fact = star.fact_ratings.checkpoint()
    star.with_tables(fact_ratings=fact)
    checks = [
        (fact, "dim_user_id", star.dim_users, "dim_user_id", "fact.dim_user_id"),
        (fact, "dim_movie_id", star.dim_movies, "dim_movie_id", "fact.dim_movie_id"),
        (fact, "dim_time_id", star.dim_time, "dim_time_id", "fact.dim_time_id"),
        (fact, "dim_date_id", star.dim_date, "dim_date_id", "fact.dim_date_id"),
        (star.bridge_movie_genres, "dim_genres_id", star.dim_genres, "dim_genres_id",
         "bridge_movie_genres.dim_genres_id"),
        (star.bridge_rating_tags, "dim_tags_id", star.dim_tags, "dim_tags_id", "bridge_rating_tags.dim_tags_id"),
        (star.bridge_rating_tags, "fact_rating_id", fact, "fact_rating_id", "bridge_rating_tags.fact_rating_id"),
    ]
    return reduce(DataFrame.unionByName, [key_resolution(*c) for c in checks])
