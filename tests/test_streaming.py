"""Streaming jobs fed in two phases with a restart in between, against batch results."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from reelmart import jobs
from reelmart.sources.tables import read_table
from reelmart.streaming import ratings as stream
from tests.compare import norm_rows
from tests.conftest import data_dir

BASE = "sf0.001"


def _split(table_file: str, folder: str, parts: int, late_last: bool = False) -> list[str]:
    """Cut one Parquet table into ``parts`` files; optionally the last holds the earliest rows."""
    table = pq.read_table(table_file)
    if late_last and "rated_at" in table.column_names:
        table = table.sort_by([("rated_at", "descending")])
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture()
def feed(scratch):
    """Returns (source folder, add(k) that moves the next k files in)."""
    staged = os.path.join(scratch, "staged")
    source = os.path.join(scratch, "source")
    os.makedirs(staged)
    os.makedirs(source)
    state = {"files": [], "next": 0}

    def prepare(table: str, parts: int = 4, late_last: bool = False):
        state["files"] = _split(os.path.join(data_dir(BASE), f"{table}.parquet"), staged, parts, late_last)

    def add(k: int):
        # Files arrive one after another: the stream source orders them by modification time.
        for i, path in enumerate(state["files"][state["next"]: state["next"] + k], start=state["next"]):
            target = shutil.copy(path, source)
            os.utime(target, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
        state["next"] += k

    return source, prepare, add, scratch


def _two_phases(run, spark, source, add, paths, **options):
    add(2)
    run(spark, source, paths, max_files_per_trigger=1, **options)
    add(2)
    run(spark, source, paths, max_files_per_trigger=1, **options)


def test_dedupe_keeps_one_row_per_id_across_restart(spark, feed):
    source, prepare, add, scratch = feed
    prepare("ratings")
    paths = stream.StreamPaths(os.path.join(scratch, "job"))
    _two_phases(stream.run_dedupe, spark, source, add, paths)
    got = stream.current_deduplicated(spark, paths).collect()
    rows_by_id = {}
    for r in read_table(spark, data_dir(BASE), "ratings").collect():
        rows_by_id.setdefault(r.id, set()).add(tuple(r))
    assert Counter(r.id for r in got) == Counter(rows_by_id.keys())
    assert all(tuple(r) in rows_by_id[r.id] for r in got)


def test_hourly_counts_with_late_rows_in_feed_order(spark, feed):
    source, prepare, add, scratch = feed
    prepare("ratings")
    paths = stream.StreamPaths(os.path.join(scratch, "job"))
    _two_phases(stream.run_hourly_counts, spark, source, add, paths)
    got = Counter(norm_rows(stream.current_hourly_counts(spark, paths).collect()))
    want = Counter(norm_rows(jobs.stream_hourly_rating_counts(spark, data_dir(BASE)).collect()))
    assert got == want
    assert sum(r[2] for r in got) == read_table(spark, data_dir(BASE), "ratings").where("rated_at IS NOT NULL").count()


def test_movie_stats_and_daily_top(spark, feed):
    source, prepare, add, scratch = feed
    prepare("ratings")
    stats = stream.StreamPaths(os.path.join(scratch, "stats"))
    daily = stream.StreamPaths(os.path.join(scratch, "daily"))
    add(2)
    stream.run_movie_stats(spark, source, stats, max_files_per_trigger=1)
    stream.run_daily_movie_counts(spark, source, daily, max_files_per_trigger=1)
    add(2)
    stream.run_movie_stats(spark, source, stats, max_files_per_trigger=1)
    stream.run_daily_movie_counts(spark, source, daily, max_files_per_trigger=1)
    base = data_dir(BASE)
    assert Counter(norm_rows(stream.current_movie_stats(spark, stats).collect())) == Counter(
        norm_rows(jobs.stream_movie_running_stats(spark, base).collect()))
    assert Counter(norm_rows(stream.current_daily_top(spark, daily).collect())) == Counter(
        norm_rows(jobs.stream_daily_top_movies(spark, base).collect()))


def test_sessions_follow_late_rows(spark, feed):
    source, prepare, add, scratch = feed
    prepare("ratings")
    paths = stream.StreamPaths(os.path.join(scratch, "job"))
    _two_phases(stream.run_user_sessions, spark, source, add, paths)
    got = Counter(norm_rows(stream.current_user_sessions(spark, paths).collect()))
    batch = jobs.user_rating_sessions(spark, data_dir(BASE)).drop("distinct_movies")
    assert got == Counter(norm_rows(batch.collect()))


def test_fact_append_keeps_keys_stable(spark, feed):
    source, prepare, add, scratch = feed
    prepare("ratings")
    paths = stream.StreamPaths(os.path.join(scratch, "job"))
    base = data_dir(BASE)
    users, occupations = read_table(spark, base, "users"), read_table(spark, base, "occupations")
    add(2)
    stream.run_fact_append(spark, source, users, occupations, paths, max_files_per_trigger=1)
    dates_before = {tuple(r) for r in stream.current_date_dimension(spark, paths).collect()}
    add(2)
    stream.run_fact_append(spark, source, users, occupations, paths, max_files_per_trigger=1)
    dates_after = {tuple(r) for r in stream.current_date_dimension(spark, paths).collect()}
    assert dates_before <= dates_after
    keys = [r.dim_date_id for r in stream.current_date_dimension(spark, paths).collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    fact = stream.current_fact(spark, paths)
    corrected = jobs.fact_ratings_corrected(spark, base)
    project = ["fact_rating_id", "rating", "dim_user_id", "dim_movie_id"]
    assert Counter(norm_rows(fact.select(project).collect())) == Counter(norm_rows(corrected.select(project).collect()))


def test_ingest_exactly_once_across_restart(spark, feed):
    source, prepare, add, scratch = feed
    prepare("upload_lines")
    paths = stream.StreamPaths(os.path.join(scratch, "job"))
    _two_phases(stream.run_ratings_ingest, spark, source, add, paths)
    run_again = stream.run_ratings_ingest
    run_again(spark, source, paths, max_files_per_trigger=1)  # nothing new: no repeats
    got = Counter(norm_rows(stream.current_ingested(spark, paths).collect()))
    lines = read_table(spark, data_dir(BASE), "upload_lines")
    want = jobs.csv_records.accepted(lines, jobs.csv_records.SPECS["ratings.csv"], keep_line_no=True)
    assert got == Counter(norm_rows(want.collect()))


def test_latest_rows_first(spark, feed):
    source, prepare, add, scratch = feed
    prepare("ratings", parts=3, late_last=True)
    add(3)
    hourly, sessions = (stream.StreamPaths(os.path.join(scratch, name)) for name in ("hourly", "sessions"))
    stream.run_hourly_counts(spark, source, hourly, max_files_per_trigger=1)
    stream.run_user_sessions(spark, source, sessions, max_files_per_trigger=1)
    timed = read_table(spark, data_dir(BASE), "ratings").where("rated_at IS NOT NULL").count()
    assert sum(r.rating_count for r in stream.current_hourly_counts(spark, hourly).collect()) == timed
    batch = jobs.user_rating_sessions(spark, data_dir(BASE)).drop("distinct_movies")
    assert Counter(norm_rows(stream.current_user_sessions(spark, sessions).collect())) == Counter(norm_rows(batch.collect()))


def test_streams_leave_the_session_settings_alone(spark, feed):
    source, prepare, add, scratch = feed
    prepare("ratings")
    add(1)
    before = spark.conf.get(stream.STATE_STORE)
    stream.run_dedupe(spark, source, stream.StreamPaths(os.path.join(scratch, "job")))
    assert spark.conf.get(stream.STATE_STORE) == before != stream.ROCKSDB_STATE_STORE
