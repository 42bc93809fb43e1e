"""A star kept current by two streams equals the star built from whole tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart import jobs
from reelmart.plans.facts import fact_rejected_ratings
from reelmart.plans.star import Star
from reelmart.sources.tables import Inputs
from tests.compare import norm_rows
from tests.conftest import data_dir

MIDDLE = dt.datetime(2020, 1, 1)


def by_value(star: Star):
    """The rows that the streamed star returns, from a star built at once."""
    links = star.bridge_rating_tags.join(star.dim_tags, "dim_tags_id").select(F.col("fact_rating_id").alias("id"), "tag")
    rows = star.corrected_rows.join(links, "id", "left")
    return rows.select("id", "rating", "user_id", "movie_id", "rated_at", "tag")


def same(one, other) -> bool:
    return Counter(norm_rows(one.collect())) == Counter(norm_rows(other.collect()))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_job_equals_the_star_of_whole_tables(spark, dataset):
    base = data_dir(dataset)
    assert same(jobs.stream_star_update(spark, base), by_value(Star(Inputs(spark, base), "corrected")))
