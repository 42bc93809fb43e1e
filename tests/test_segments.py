"""Taste segments: profiles by plain counting, and the law that holds for segments."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from reelmart import jobs
from reelmart.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_users_are_nearest_to_their_own_segment(spark, dataset):
    base = data_dir(dataset)
    names = {row.id: row.name for row in read_table(spark, base, "genres").collect()}
    genres, taste = defaultdict(set), defaultdict(Counter)
    for row in read_table(spark, base, "movie_genres").collect():
        if row.genre_id in names:
            genres[row.movie_id].add(names[row.genre_id])
    for row in read_table(spark, base, "ratings").collect():
        if row.user_id is not None and row.movie_id is not None:
            taste[row.user_id].update(genres[row.movie_id])
    taste = {user: counts for user, counts in taste.items() if counts}
    found = {row.user_id: row for row in jobs.user_taste_segments(spark, base).collect()}
    assert {user: row.genre_ratings for user, row in found.items()} == {user: sum(c.values()) for user, c in taste.items()}
    order = sorted(set(names.values()))
    profiles = np.array([[taste[user][name] for name in order] for user in found], float)
    profiles /= profiles.sum(axis=1, keepdims=True)
    segment = np.array([row.segment for row in found.values()])
    assert set(segment) == set(range(1, 9))
    means = np.array([profiles[segment == number].mean(axis=0) for number in range(1, 9)])
    distances = np.linalg.norm(profiles[:, None] - means, axis=2)
    own = distances[np.arange(len(segment)), segment - 1]
    assert np.allclose(own, [row.distance for row in found.values()], atol=1e-9)
    assert (distances.min(axis=1) < own - 1e-12).mean() <= 0.01
