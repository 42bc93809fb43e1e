"""Jobs without reference SQL, checked against brute force, laws and round trips."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from reelmart import jobs
from reelmart.sources.tables import read_table
from tests.compare import norm_rows
from tests.conftest import data_dir


def _duck(base: str, sql: str):
    con = duckdb.connect()
    for t in ["ratings", "users", "movies", "tags", "occupations", "upload_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approx_distinct_raters_within_tolerance(spark, dataset):
    base = data_dir(dataset)
    exact = dict(((m, (u, n)) for m, u, n in _duck(
        base, "SELECT movie_id, count(DISTINCT user_id), count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1")))
    got = {r.movie_id: (r.distinct_users_estimate, r.exact_row_count)
           for r in jobs.approx_distinct_raters_per_movie(spark, base).collect()}
    assert set(got) == set(exact)
    for m, (est, rows) in got.items():
        users, n = exact[m]
        assert rows == n
        if users <= 100:
            assert est == users
        else:
            assert abs(est - users) <= 0.05 * users


def test_approx_distinct_users_by_month_within_tolerance(spark):
    base = data_dir("sf0.01")
    exact = {(y, m): u for y, m, u in _duck(
        base, "SELECT year(rated_at), month(rated_at), count(DISTINCT user_id) FROM ratings "
              "WHERE rated_at IS NOT NULL GROUP BY 1, 2")}
    got = {(r.year, r.month): r.active_users_estimate for r in jobs.approx_distinct_users_by_month(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _fold(text: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", text).casefold()).strip()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_tag_usage_counts_brute_force(spark, dataset):
    base = data_dir(dataset)
    rows = read_table(spark, base, "tags").select("user_id", "movie_id", "tags").collect()
    use, users, movies, variants = Counter(), defaultdict(set), defaultdict(set), defaultdict(set)
    for r in rows:
        if r.tags is None or _fold(r.tags) == "":
            continue
        key = _fold(r.tags)
        use[key] += 1
        variants[key].add(r.tags)
        if r.user_id is not None:
            users[key].add(r.user_id)
        if r.movie_id is not None:
            movies[key].add(r.movie_id)
    expected = {(k, use[k], len(users[k]), len(movies[k]), len(variants[k])) for k in use}
    got = {tuple(r) for r in jobs.tag_usage_counts(spark, base).collect()}
    assert got == expected


def test_star_key_check_laws(spark):
    base = data_dir("sf0.01")
    got = {r.key_column: (r.checked, r.unresolved) for r in jobs.star_key_check(spark, base).collect()}
    fact_rows = jobs.fact_ratings_corrected(spark, base).count()
    for col in ["fact.dim_user_id", "fact.dim_time_id", "fact.dim_date_id"]:
        assert got[col] == (fact_rows, 0)
    orphans = jobs.fact_ratings_corrected(spark, base).join(
        read_table(spark, base, "movies").selectExpr("id AS dim_movie_id"), "dim_movie_id", "left_anti").count()
    assert got["fact.dim_movie_id"] == (fact_rows, orphans)
    assert got["bridge_rating_tags.fact_rating_id"][1] == 0
    assert got["bridge_movie_genres.dim_genres_id"][1] == 0


def test_merge_loaded_ratings_brute_force(spark):
    base = data_dir("sf0.01")
    table = defaultdict(set)
    for r in read_table(spark, base, "ratings").collect():
        table[r.id].add((r.user_id, r.movie_id, r.rating, r.rated_at))
    batch = {}
    for r in jobs.stream.csv_records.accepted(read_table(spark, base, "upload_lines"),
                                             jobs.csv_records.SPECS["ratings.csv"], keep_line_no=True).collect():
        if r.id is not None and (r.id not in batch or r.line_no > batch[r.id][0]):
            batch[r.id] = (r.line_no, (r.user_id, r.movie_id, r.rating, r.rated_at))

    def best(versions):
        def key(v):
            u, m, rating, t = v
            return (t is not None, t or 0, rating is not None, rating or 0, u is not None, u or 0, m is not None, m or 0)
        return max(versions, key=key)

    expected = {i: (*best(v), "table") for i, v in table.items() if i not in batch}
    expected.update({i: (*v, "batch") for i, (_, v) in batch.items()})
    got = {r.id: (r.user_id, r.movie_id, r.rating, r.rated_at, r.source)
           for r in jobs.merge_loaded_ratings(spark, base).collect()}
    assert got == expected


def test_recommendations_are_unrated_and_ten(spark):
    base = data_dir("sf0.001")
    recs = jobs.movie_recommendations(spark, base).collect()
    rated = {(r.user_id, r.movie_id) for r in read_table(spark, base, "ratings").collect()}
    per_user = defaultdict(list)
    for r in recs:
        assert (r.user_id, r.movie_id) not in rated
        per_user[r.user_id].append(r.rank)
    n_movies = len({m for _, m in rated if m is not None})
    for ranks in per_user.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
        assert len(ranks) == 10 or len(ranks) < n_movies


def test_rating_prediction_reports_both_splits(spark):
    rows = jobs.rating_prediction(spark, data_dir("sf0.001")).collect()
    assert {(r.model, r.split) for r in rows} == {
        (m, s) for m in ["global_mean", "biases", "als"] for s in ["train", "test"]}
    assert all(0 < r.rmse < 5 and r.ratings > 0 for r in rows)


def test_tag_sentiment_labels(spark):
    # Made-up tag texts for the test.
    df = spark.createDataFrame([(1, 1, 1, t, None) for t in ["Must  See", "boring", "plot holes but funny", "heist", None]],
                               "id long, user_id long, movie_id long, tags string, created_at timestamp_ntz")
    got = {r.tag: (r.sentiment, r.score) for r in jobs.sentiment.tag_sentiment(df).collect()}
    assert got == {"Must  See": ("positive", 1.0), "boring": ("negative", -1.0),
                   "plot holes but funny": ("neutral", 0.0), "heist": ("neutral", 0.0)}


def test_refresh_is_repeatable_and_restartable(spark, scratch):
    from reelmart.plans import refresh

    base = data_dir("sf0.001")
    once = os.path.join(scratch, "once")
    first = {tuple(r) for r in refresh.full_refresh(spark, base, once).collect()}
    tables = refresh.published_tables(spark, once)
    snapshot = {n: Counter(norm_rows(df.collect())) for n, df in tables.items()}
    again = {tuple(r) for r in refresh.full_refresh(spark, base, once).collect()}
    assert again == first
    assert {n: Counter(norm_rows(df.collect())) for n, df in refresh.published_tables(spark, once).items()} == snapshot
    for stop in ["ratings", "dim_tags", "fact_ratings", "row_counts"]:
        out = os.path.join(scratch, f"restart-{stop}")
        with pytest.raises(refresh.RefreshStopped):
            refresh.full_refresh(spark, base, out, stop_after=stop)
        if stop != "row_counts":
            assert refresh.published_tables(spark, out) == {}
        resumed = {tuple(r) for r in refresh.full_refresh(spark, base, out).collect()}
        assert resumed == first
        got = {n: Counter(norm_rows(df.collect())) for n, df in refresh.published_tables(spark, out).items()}
        assert got == snapshot


def test_tag_sentiment_by_movie_brute_force(spark):
    from reelmart.plans.sentiment import tag_sentiment

    base = data_dir("sf0.001")
    score = {r.tag: (r.score, r.sentiment) for r in tag_sentiment(read_table(spark, base, "tags")).collect()}
    uses = defaultdict(list)
    for r in read_table(spark, base, "tags").collect():
        if r.tags is not None and r.movie_id is not None:
            uses[r.movie_id].append(score[r.tags])
    ratings = defaultdict(list)
    for r in read_table(spark, base, "ratings").collect():
        if r.movie_id is not None and r.rating is not None:
            ratings[r.movie_id].append(r.rating)
    got = {r.movie_id: (r.tag_uses, r.mean_sentiment, r.positive_share, r.avg_rating)
           for r in jobs.tag_sentiment_by_movie(spark, base).collect()}
    assert set(got) == set(uses)
    for m, s in uses.items():
        n, mean, share, avg = got[m]
        assert n == len(s)
        assert abs(mean - sum(x for x, _ in s) / len(s)) < 1e-12
        assert abs(share - sum(1 for _, lab in s if lab == "positive") / len(s)) < 1e-12
        assert avg == (sum(ratings[m]) / len(ratings[m]) if ratings[m] else None) or abs(avg - sum(ratings[m]) / len(ratings[m])) < 1e-12


def test_prediction_segments_add_up(spark):
    base = data_dir("sf0.001")
    overall = {(r.model, r.split): r.ratings for r in jobs.rating_prediction(spark, base).collect()}
    parts = defaultdict(int)
    for r in jobs.rating_prediction_by_user_segment(spark, base).collect():
        parts[(r.model, r.split)] += r.ratings
    assert dict(parts) == overall


def test_published_star_registers_as_views(spark, scratch):
    from reelmart.plans import refresh

    out = os.path.join(scratch, "star")
    counts = {r.table_name: r.row_count for r in refresh.full_refresh(spark, data_dir("sf0.001"), out).collect()}
    names = refresh.register_published(spark, out, "star_test")
    assert set(names) == set(counts)
    assert all(spark.table(f"star_test.{n}").count() == counts[n] for n in names)


def test_command_line_writes_a_job_result(spark, scratch):
    from reelmart.__main__ import available_jobs, main

    assert "ratings_by_gender_genre" in available_jobs()
    out = os.path.join(scratch, "report")
    main(["ratings_by_hour_corrected", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == jobs.ratings_by_hour_corrected(spark, data_dir("sf0.001")).count()


def test_users_snapshot_merge_matches_latest_state(spark):
    base = data_dir("sf0.01")
    merged = jobs.users_snapshot_merge(spark, base).where("is_current")
    latest = jobs.users_latest_state(spark, base).drop("updated_at")
    cols = ["user_id", "age", "gender", "occupation_id", "zip_code"]
    assert Counter(norm_rows(merged.select(cols).collect())) == Counter(norm_rows(latest.select(cols).collect()))


def test_corrected_hour_counts_sum_to_fact_rows(spark):
    base = data_dir("sf0.01")
    total = sum(r.rating_count for r in jobs.ratings_by_hour_corrected(spark, base).collect())
    assert total == jobs.fact_ratings_corrected(spark, base).count()


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_star_does_not_depend_on_session_zone(spark, zone):
    base = data_dir("sf0.001")
    names = ["dim_time", "dim_date", "fact_ratings_corrected", "daily_ratings_moving_average"]
    utc = {n: Counter(norm_rows(getattr(jobs, n)(spark, base).collect())) for n in names}
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        other = {n: Counter(norm_rows(getattr(jobs, n)(spark, base).collect())) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_refresh_publishes_the_mode_it_was_asked_for(spark, scratch):
    from reelmart.plans import refresh

    base = data_dir("sf0.001")
    for mode in ("as_written", "corrected", "as_written"):
        counts = {r.table_name: r.row_count for r in refresh.full_refresh(spark, base, scratch, mode).collect()}
        assert {n: df.count() for n, df in refresh.published_tables(spark, scratch).items()} == counts
