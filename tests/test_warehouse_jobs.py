"""Versioned facts, uploaded deliveries, duplicate films, profiles and distinctive tags against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from reelmart import jobs
from reelmart.functions.text import fold_tag
from reelmart.plans import duplicates, facts, profile, quality
from reelmart.plans.refresh import published_tables
from reelmart.sources.tables import read_table
from tests.conftest import data_dir

RATINGS = "id bigint, user_id bigint, movie_id bigint, rating bigint, rated_at timestamp_ntz"


def test_restated_ids_set_no_high_water_mark(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    rows = [(1, 1, 1, 3, day(5)), (2, 1, 1, 3, day(6)), (2, 1, 1, 4, day(28)), (3, 1, 1, 3, day(7)), (3, 1, 1, 3, day(7)), (4, 1, 1, 3, day(2))]
    found = quality.late_ratings(spark.createDataFrame(rows, RATINGS)).collect()
    assert [(row.id, row.high_water, row.lateness_seconds) for row in found] == [(4, day(7), 5 * 86400)]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_each_rating_meets_the_version_of_its_time(spark, dataset):
    base = data_dir(dataset)
    versions = defaultdict(list)
    for row in jobs.scd2_user_history(spark, base).collect():
        versions[row.user_id].append(row)
    names = {row.id: row.name for row in read_table(spark, base, "occupations").collect()}
    expected = Counter()
    for row in set(read_table(spark, base, "ratings").collect()):
        if row.user_id is None or row.rated_at is None:
            continue
        for v in versions[row.user_id]:
            if v.valid_from <= row.rated_at and (v.valid_to is None or row.rated_at < v.valid_to) and v.occupation_id in names:
                expected[row.id, row.rating, row.user_id, row.movie_id, row.rated_at, v.valid_from, v.gender, names[v.occupation_id]] += 1
    got = jobs.fact_ratings_user_versions(spark, base).drop("age_group")
    assert Counter(map(tuple, got.collect())) == expected


def test_update_at_the_time_of_rating_counts_for_a_user_with_many_of_both(spark):
    start = dt.datetime(2020, 1, 1)
    hours = lambda n: start + dt.timedelta(hours=n)
    ratings = spark.createDataFrame([(i, 7, 1, 3, hours(5 * i)) for i in range(3000)], RATINGS)
    kind = "user_id bigint, valid_from timestamp_ntz, gender string, age bigint, occupation_id bigint"
    versions = spark.createDataFrame([(7, hours(15 * i), "F", i, 1) for i in range(1, 500)], kind)
    occupations = spark.createDataFrame([(1, "artist")], "id bigint, name string")
    found = facts.fact_ratings_user_versions(ratings, versions, occupations).collect()
    assert {row.fact_rating_id: row.user_valid_from for row in found} == {i: hours(15 * min(i // 3, 499)) for i in range(3, 3000)}


def _films(movies):
    """Film of each id by repeated merging."""
    film, named = {row.id: row.id for row in movies}, defaultdict(set)
    for row in movies:
        if row.title and fold_tag(row.title) and row.release_year and fold_tag(row.release_year):
            named[fold_tag(row.title), row.release_year].add(row.id)
    changed = True
    while changed:
        changed = False
        for ids in named.values():
            least = min(film[i] for i in ids)
            changed |= any(film[i] != least for i in ids)
            film.update(dict.fromkeys(ids, least))
    return film


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "chain"])
def test_duplicate_movies(spark, dataset):
    if dataset == "chain":
        # Film 40 - i shares a title with film 39 - i; 300 more share one title; the rest have none.
        rows = [(40 - i, f"Part  {i + j}", "1999") for i in range(40) for j in (0, 1)] + [(i, "ＨIT " * (i % 2) or "hit", "2001") for i in range(100, 400)]
        movies = spark.createDataFrame([*rows, (500, None, "1999"), (501, " ", "1999"), (502, "hit", " "), (503, "hit", None)], "id bigint, title string, release_year string")
        ratings = spark.createDataFrame([(i, 1, i % 45, i % 6 or None, None) for i in range(500)], RATINGS)
    else:
        movies, ratings = (read_table(spark, data_dir(dataset), name) for name in ("movies", "ratings"))
    film, given = _films(movies.collect()), defaultdict(list)
    for row in ratings.collect():
        if row.rating is not None and row.movie_id in film:
            given[film[row.movie_id]].append(row.rating)
    sizes = Counter(film.values())
    found = {row.movie_id: row for row in duplicates.unify_duplicate_movies(movies, ratings).collect()}
    assert {i: (row.film_id, row.id_count, row.rating_count) for i, row in found.items()} == {
        i: (f, sizes[f], len(given[f])) for i, f in film.items()
    }
    for i, row in found.items():
        assert row.avg_rating is None if not given[film[i]] else math.isclose(row.avg_rating, sum(given[film[i]]) / len(given[film[i]]))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_profile(spark, dataset):
    base, profile = data_dir(dataset), {}
    for row in jobs.staging_profile(spark, base).collect():
        profile[row.table_name, row.column_name] = tuple(row)[2:]
    as_text = lambda v: v.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(v, dt.datetime) else str(v)
    for name in ("age_bands", "occupations", "users", "movies", "genres", "movie_genres", "tags", "ratings"):
        table = read_table(spark, base, name)
        rows = table.collect()
        for column in table.columns:
            values = Counter(row[column] for row in rows)
            nulls = values.pop(None, 0)
            top = min(values, key=lambda v: (-values[v], v), default=None)
            expected = (len(rows), nulls, len(values), *([as_text(v) for v in (min(values), max(values), top)] if values else [None] * 3), values[top] if values else 0)
            assert profile.pop((name, column)) == expected, (name, column)
    assert not profile


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_distinctive_tags(spark, dataset):
    base, users, movies = data_dir(dataset), defaultdict(set), defaultdict(set)
    for row in read_table(spark, base, "tags").collect():
        if None not in (row.user_id, row.movie_id, row.tags) and fold_tag(row.tags):
            users[row.movie_id, fold_tag(row.tags)].add(row.user_id)
            movies[fold_tag(row.tags)].add(row.movie_id)
    total = len({movie for movie, _ in users})
    ranked = defaultdict(list)
    for (movie, tag), given in users.items():
        ranked[movie].append((-round(len(given) * math.log(total / len(movies[tag])), 6), tag, len(given), len(movies[tag])))
    expected = {(m, i): (tag, n, k, -score) for m, of in ranked.items() for i, (score, tag, n, k) in enumerate(sorted(of)[:10], 1)}
    found = {(row.movie_id, row.rank): tuple(row)[2:] for row in jobs.distinctive_movie_tags(spark, base).collect()}
    assert found == expected


def test_profile_counts_integers_and_times_without_their_texts(spark):
    rows = spark.sql("SELECT 10 AS id, TIMESTAMP_NTZ '2021-03-28 02:30:00.5' AS at, 'b' AS name UNION ALL SELECT 9, NULL, ''")
    rows = rows.withColumn("id", rows.id.cast("bigint"))
    texts = {(r.column_name, r.text) for r in profile._value_counts("t", rows).where("n > 0").collect()}
    assert texts == {("id", None), ("at", None), ("name", "b"), ("name", "")}
    found = {r.column_name: (r.distinct_count, r.min_value, r.max_value) for r in profile.profile_tables({"t": rows}).collect()}
    time = "2021-03-28 02:30:00.500000"
    assert found == {"id": (2, "9", "10"), "at": (1, time, time), "name": (2, "", "b")}
