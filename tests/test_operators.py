"""Scalable operators against brute force, for any partitioning and time zone."""

from __future__ import annotations

import datetime as dt
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmart.functions.calendar import age_group, time_of_day_micros
from reelmart.operators.joins import flag_known, join_spread
from reelmart.operators.keys import dense_key, dense_rank
from reelmart.plans.facts import bridge_rating_tags, corrected_rating_rows
from reelmart.plans.star import Star


@pytest.mark.parametrize("partitions", ["1", "3", "8"])
def test_dense_key_sorts_code_points_nulls_last(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.createDataFrame([(v,) for v in ["b", None, "A", "a", "B", "a"]], "v string")
        got = {r.v: r.k for r in dense_key(df, "v", "k").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == {"A": 1, "B": 2, "a": 3, "b": 4, None: 5}


def test_dense_key_matches_sorted_positions(spark):
    rng = random.Random(7)
    values = [rng.randrange(0, 5000) for _ in range(20000)] + [None] * 3
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(13)
    got = {r.v: r.k for r in dense_key(df, "v", "k").collect()}
    expected = {v: i for i, v in enumerate(sorted(set(v for v in values if v is not None)), start=1)}
    expected[None] = len(expected) + 1
    assert got == expected


def test_dense_rank_within_groups_descending(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xyz"), float(rng.randrange(0, 40))) for _ in range(3000)] + [(None, 1.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.v): r.r for r in dense_rank(df, ["v"], "r", partition_cols=["g"], descending=["v"]).collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        for i, v in enumerate(sorted({v for gg, v in rows if gg == g}, reverse=True), start=1):
            expected[(g, v)] = i
    assert got == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_time_of_day_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:05.25' AS t")
        assert df.select(time_of_day_micros(F.col("t"))).first()[0] == 9_005_250_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_age_bands_edges(spark):
    ages = [-1, 17, 18, 24, 25, 34, 35, 44, 45, 54, 55, None]
    df = spark.createDataFrame([(a,) for a in ages], "age long")
    got = [r.g for r in df.select(age_group(F.col("age")).alias("g")).collect()]
    assert got == ["Under 18", "Under 18", "18-24", "18-24", "25-34", "25-34", "35-44", "35-44",
                   "45-54", "45-54", "55+", "Unknown"]


def test_bucketed_key_equals_range_key(spark):
    from reelmart.operators.keys import dense_key_bucketed

    rng = random.Random(5)
    values = [rng.randrange(0, 86_400_000_000) for _ in range(5000)] + [rng.randrange(0, 50) for _ in range(50)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    bucket = F.floor(F.col("v") / F.lit(1_000_000))
    got = {r.v: r.k for r in dense_key_bucketed(df, "v", "k", bucket, 86_400).collect()}
    assert got == {r.v: r.k for r in dense_key(df, "v", "k").collect()}


def test_broadcast_only_below_the_row_limit(spark):
    from reelmart.operators.joins import broadcast_if_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")

    def joins(side):
        plan = big.join(side, "k")._jdf.queryExecution().optimizedPlan().toString()
        return "strategy=broadcast" in plan or "broadcast" in plan.lower()

    assert joins(broadcast_if_small(small, max_rows=10))
    assert not joins(broadcast_if_small(big.select("k"), max_rows=10))
    assert broadcast_if_small(big.select("k"), max_rows=10).count() == 1000


def test_flag_known_keeps_every_row_once_and_spreads_a_hot_key(spark):
    rows = spark.createDataFrame([(i, 7) for i in range(500)] + [(500, 8), (501, None)], "id long, user_id long")
    keys = spark.createDataFrame([(7,), (7,), (9,), (None,)], "id long")
    flagged = flag_known(rows, "user_id", keys, "id", "known")
    assert flagged.columns == ["id", "user_id", "known"]
    found = {r.id: r.known for r in flagged.collect()}
    assert flagged.count() == 502 and found == {i: True if i < 500 else None for i in range(502)}


def test_flag_known_joins_a_hot_key_in_several_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = spark.createDataFrame([(i, 7) for i in range(500)], "id long, user_id long")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        flagged = flag_known(rows, "user_id", rows.select("user_id"), "user_id", "known")
        tasks = flagged.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 300


def test_flag_known_sends_no_repeated_keys_through_the_driver(spark):
    rows = spark.createDataFrame([(1, 7), (2, 8)], "id long, user_id long")
    flagged = flag_known(rows, "user_id", spark.range(100), "id", "known")
    assert "Broadcast" not in flagged._jdf.queryExecution().executedPlan().toString()


def test_join_spread_deals_a_hot_pair_over_several_tasks(spark):
    rows = spark.range(2000).selectExpr("id", "1 as user_id", "2 as movie_id")
    lookup = spark.createDataFrame([(1, 2, "x"), (1, 2, "y"), (1, 3, "z")], "user_id int, movie_id int, tag string")
    off = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in off}
    try:
        for name, value in off.items():
            spark.conf.set(name, value)
        joined = join_spread(rows, lookup, "user_id", "movie_id")
        counts = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in counts) == 4000
    assert len(counts) > 1


def test_bridge_rating_tags_keeps_one_link_of_a_restated_rating(spark):
    # Rating 1 was restated with another value, rating 2 for another movie with the same tag.
    rated = [(1, 1, 1, 3), (1, 1, 1, 4), (2, 1, 1, 5), (2, 1, 2, 5), (3, 2, 1, 1)]
    rows = spark.createDataFrame(rated, "id long, user_id long, movie_id long, rating long")
    tags = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 1, "b"), (1, 2, "a")], "user_id long, movie_id long, tags string")
    keys = spark.createDataFrame([(1, "a"), (2, "b")], "dim_tags_id long, tag string")
    links = bridge_rating_tags(rows, tags, keys).collect()
    assert sorted(map(tuple, links)) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def _plan(frame, capsys) -> str:
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_tag_bridge_is_built_from_the_fact_that_is_there(spark):
    fact = spark.createDataFrame([(1, 1, 1), (2, 1, 2)], "fact_rating_id long, dim_user_id long, dim_movie_id long")
    tags = spark.createDataFrame([(1, 1, "a")], "user_id long, movie_id long, tags string")
    keys = spark.createDataFrame([(1, "a")], "dim_tags_id long, tag string")
    star = Star(SimpleNamespace(tags=tags), "corrected").with_tables(fact_ratings=fact, dim_tags=keys)
    assert [tuple(row) for row in star.bridge_rating_tags.collect()] == [(1, 1)]
