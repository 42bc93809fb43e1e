"""Row comparison helpers: Spark results against DuckDB reference SQL or brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "age_bands", "occupations", "genres", "users", "movies", "movie_genres",
    "ratings", "tags", "user_updates", "upload_lines",
]


def norm(value):
    """Comparable form of one value: floats to 9 significant digits, lists to tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return norm(value.tolist())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in rows]


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, norm_rows(cur.fetchall())


def sort_key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def same_bag(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    """Multiset equality with a short report of the differences."""
    lc, rc = Counter(left), Counter(right)
    if lc == rc:
        return True, ""
    only_l = list((lc - rc).elements())[:5]
    only_r = list((rc - lc).elements())[:5]
    return False, f"only in first ({sum((lc - rc).values())}): {only_l}\nonly in second ({sum((rc - lc).values())}): {only_r}"
