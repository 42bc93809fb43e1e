"""Declared schemas of the raw inputs and the text length limits of the staging tables.

Integers are 64-bit, free text is a string with a declared maximum length in Unicode
code points, and times are wall-clock ``timestamp_ntz`` values with no zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "age_bands": "id bigint, name string",
    "occupations": "id bigint, name string",
    "genres": "id bigint, name string",
    "users": "id bigint, age bigint, gender string, occupation_id bigint, zip_code string",
    "movies": "id bigint, title string, release_year string",
    "movie_genres": "id bigint, movie_id bigint, genre_id bigint",
    "ratings": "id bigint, user_id bigint, movie_id bigint, rating bigint, rated_at timestamp_ntz",
    "tags": "id bigint, user_id bigint, movie_id bigint, tags string, created_at timestamp_ntz",
    "user_updates": (
        "user_id bigint, age bigint, gender string, occupation_id bigint, "
        "zip_code string, updated_at timestamp_ntz"
    ),
    "upload_lines": "file_name string, line_no bigint, line string",
}

# Declared maximum lengths (code points) of the staging text columns:
# users.gender CHAR(1), users.zip_code VARCHAR(25), movies.title VARCHAR(255),
# movies.release_year CHAR(4), tags.tags VARCHAR(4000).
LENGTH_LIMITS: dict[tuple[str, str], int] = {
    ("users", "gender"): 1,
    ("users", "zip_code"): 25,
    ("movies", "title"): 255,
    ("movies", "release_year"): 4,
    ("tags", "tags"): 4000,
}


_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "timestamp_ntz": T.TimestampNTZType()}


def struct_type(name: str) -> T.StructType:
    """The declared schema of table ``name`` as a StructType (no session needed)."""
    fields = []
    for part in SCHEMAS[name].split(","):
        column, type_name = part.split()
        fields.append(T.StructField(column, _TYPES[type_name], True))
    return T.StructType(fields)
