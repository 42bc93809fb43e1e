"""Streaming jobs over the rating feed and the uploaded ratings.csv records.

Each job starts a Structured Streaming query that reads a Parquet folder (or file)
as a file stream, keeps its progress and state in a checkpoint folder, and writes
through an exactly-once sink. ``run_*`` functions drain what is available
(``availableNow``), so the same code serves scheduled catch-up runs and tests;
``current_*`` functions read the sink's current result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.calendar import ntz_from_epoch_micros, time_of_day_micros, to_date
from reelmart.operators.sequences import epoch_micros
from reelmart.operators.sessions import SESSION_GAP_SECONDS
from reelmart.plans.dimensions import date_members, dim_users
from reelmart.plans.facts import RATING_COLUMNS
from reelmart.plans.history import append_members
from reelmart.sources import csv_records
from reelmart.sources.schemas import SCHEMAS, struct_type
from reelmart.streaming.sessions import STRETCHES, joined_sessions, stretch_totals
from reelmart.streaming.sinks import BatchLog, event_time

RATINGS_SCHEMA = struct_type("ratings")

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint and its sink(s)."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def sink(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``path`` with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB (local disk, checkpointed), not in executor memory.

    No job here drops late rows, so state lives as long as its stream. A query takes its settings
    over when it starts; the session's own settings are put back afterwards. Rows of the state aren't
    counted, as that looks up every key once more when it is written.
    """
    settings = {STATE_STORE: ROCKSDB_STATE_STORE, COUNT_STATE_ROWS: "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _start_batches(stream: DataFrame, paths: StreamPaths, handler, mode: str = "append", large_state: bool = False):
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    with _state_on_disk(stream.sparkSession) if large_state else nullcontext():
        query = writer.start()
    _drain(query)


# ---- ingest ratings.csv records ---------------------------------------------------

INGESTED = T.StructType(
    [T.StructField("line_no", T.LongType())] + list(RATINGS_SCHEMA.fields)
)
QUARANTINE = T.StructType(
    [T.StructField(n, t) for n, t in [("file_name", T.StringType()), ("line_no", T.LongType()),
                                       ("line", T.StringType()), ("reason", T.StringType())]]
)


def run_ratings_ingest(spark: SparkSession, lines_path: str, paths: StreamPaths, max_files_per_trigger=None) -> None:
    """Parse streamed ratings.csv records into a typed sink and a quarantine sink."""
    spec = csv_records.SPECS["ratings.csv"]
    lines = read_stream(spark, lines_path, "upload_lines", max_files_per_trigger)
    checked = csv_records.checked(lines, spec)
    accepted_log = BatchLog(paths.sink("accepted"), INGESTED)
    quarantine_log = BatchLog(paths.sink("quarantine"), QUARANTINE)
    typed = [csv_records.typed_column(c, F.col("_fields")[c.name]) for c in spec.columns]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        accepted_log.write(batch.where(F.col("reason").isNull()).select("line_no", *typed), batch_id)
        quarantine_log.write(batch.where(F.col("reason").isNotNull()).drop("_fields"), batch_id)
        batch.unpersist()

    _start_batches(checked, paths, handle)


def current_ingested(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return BatchLog(paths.sink("accepted"), INGESTED).read(spark).drop("batch_id")


# ---- de-duplicate rating ids --------------------------------------------------------


def run_dedupe(spark: SparkSession, ratings_path: str, paths: StreamPaths, max_files_per_trigger=None) -> None:
    """Pass each rating id on once, however far apart its repeats arrive.

    Seen ids live in the checkpointed state store, one entry per id for as long as
    the stream runs. The file sink commits each batch through its metadata log, so
    restarts neither repeat nor lose ids.
    """
    stream = read_stream(spark, ratings_path, "ratings", max_files_per_trigger)
    writer = (
        stream.dropDuplicates(["id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
    )
    with _state_on_disk(spark):
        query = writer.start(paths.sink("deduplicated"))
    _drain(query)


def current_deduplicated(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(RATINGS_SCHEMA).parquet(paths.sink("deduplicated"))


# ---- hourly counts ------------------------------------------------------------------

HOURLY = T.StructType(
    [T.StructField(n, t) for n, t in [("window_start", T.TimestampNTZType()), ("window_end", T.TimestampNTZType()),
                                       ("rating_count", T.LongType()), ("rating_sum", T.LongType()),
                                       ("rated_count", T.LongType())]]
)


def run_hourly_counts(
    spark: SparkSession, ratings_path: str, paths: StreamPaths, max_files_per_trigger=None
) -> None:
    """Count ratings per one-hour event-time window, however late they arrive.

    State holds one row per hour with ratings, so it is bounded by the time span;
    updated windows of each micro-batch go to the batch log.
    """
    stream = read_stream(spark, ratings_path, "ratings", max_files_per_trigger)
    windows = (
        stream.where(F.col("rated_at").isNotNull())
        .withColumn("_event", event_time(F.col("rated_at")))
        .groupBy(F.window("_event", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rated_count"),
        )
    )
    log = BatchLog(paths.sink("windows"), HOURLY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = ntz_from_epoch_micros(F.unix_micros(F.col("window.start")))
        end = ntz_from_epoch_micros(F.unix_micros(F.col("window.end")))
        log.write(batch.select(start.alias("window_start"), end.alias("window_end"), "rating_count",
                               "rating_sum", "rated_count"), batch_id)

    _start_batches(windows, paths, handle, mode="update")


def current_hourly_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    latest = BatchLog(paths.sink("windows"), HOURLY).latest(spark, ["window_start"])
    avg = F.when(F.col("rated_count") > 0, F.col("rating_sum") / F.col("rated_count"))
    return latest.select("window_start", "window_end", "rating_count", avg.alias("avg_rating"))


# ---- per-movie running statistics ---------------------------------------------------

MOVIE_STATS = T.StructType(
    [T.StructField(n, t) for n, t in [("movie_id", T.LongType()), ("rating_count", T.LongType()),
                                       ("rating_sum", T.LongType()), ("last_rated_at", T.TimestampNTZType())]]
)


def run_movie_stats(spark: SparkSession, ratings_path: str, paths: StreamPaths, max_files_per_trigger=None) -> None:
    """Keep each movie's rating count, sum and latest time current; upserts go to the log."""
    stream = read_stream(spark, ratings_path, "ratings", max_files_per_trigger)
    stats = (
        stream.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count("rating").alias("rating_count"),
            F.coalesce(F.sum("rating"), F.lit(0)).cast("bigint").alias("rating_sum"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    log = BatchLog(paths.sink("movies"), MOVIE_STATS)
    _start_batches(stats, paths, log.write, mode="update")


def current_movie_stats(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    latest = BatchLog(paths.sink("movies"), MOVIE_STATS).latest(spark, ["movie_id"])
    avg = F.when(F.col("rating_count") > 0, F.col("rating_sum") / F.col("rating_count"))
    return latest.select("movie_id", "rating_count", "rating_sum", avg.alias("avg_rating"), "last_rated_at")


# ---- daily top movies ---------------------------------------------------------------

DAILY_COUNTS = T.StructType(
    [T.StructField(n, t) for n, t in [("date", T.DateType()), ("movie_id", T.LongType()),
                                       ("rating_count", T.LongType())]]
)


def run_daily_movie_counts(
    spark: SparkSession, ratings_path: str, paths: StreamPaths, max_files_per_trigger=None
) -> None:
    """Keep per-day, per-movie rating counts current; late rows update their day."""
    stream = read_stream(spark, ratings_path, "ratings", max_files_per_trigger)
    counts = (
        stream.where(F.col("rated_at").isNotNull() & F.col("movie_id").isNotNull())
        .withColumn("_event", event_time(F.col("rated_at")))
        .groupBy(F.window("_event", "1 day"), "movie_id")
        .agg(F.count(F.lit(1)).alias("rating_count"), F.min("rated_at").alias("_any"))
    )
    log = BatchLog(paths.sink("daily"), DAILY_COUNTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select(to_date(F.col("_any")).alias("date"), "movie_id", "rating_count"), batch_id)

    _start_batches(counts, paths, handle, mode="update", large_state=True)


def current_daily_top(spark: SparkSession, paths: StreamPaths, top: int = 10) -> DataFrame:
    """The ``top`` most-rated movies of each day from the current counts."""
    counts = BatchLog(paths.sink("daily"), DAILY_COUNTS).latest(spark, ["date", "movie_id"])
    # The rank filter lets Spark keep only the top rows per day before the shuffle.
    w = Window.partitionBy("date").orderBy(F.col("rating_count").desc(), F.col("movie_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select("date", "rank", "movie_id", "rating_count")


# ---- sessions -----------------------------------------------------------------------


def run_user_sessions(
    spark: SparkSession, ratings_path: str, paths: StreamPaths, max_files_per_trigger=None
) -> None:
    """Sessionise users' ratings as they stream in; late rows extend, join or add sessions.

    Distinct rows (all five columns) pass a checkpointed de-duplication. Each micro-batch
    adds its totals per user and half-hour stretch to the log, from which the current
    sessions follow.
    """
    stream = read_stream(spark, ratings_path, "ratings", max_files_per_trigger)
    rows = (
        stream.where(F.col("user_id").isNotNull() & F.col("rated_at").isNotNull())
        .dropDuplicates(RATING_COLUMNS)
        .select("user_id", epoch_micros(F.col("rated_at")).alias("_t"))
    )
    log = BatchLog(paths.sink("stretches"), STRETCHES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(stretch_totals(batch, SESSION_GAP_SECONDS), batch_id)

    _start_batches(rows, paths, handle, large_state=True)


def current_user_sessions(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One row per session over all ratings that have arrived."""
    return joined_sessions(BatchLog(paths.sink("stretches"), STRETCHES).read(spark), SESSION_GAP_SECONDS)


# ---- incremental star append ------------------------------------------------------

FACT = T.StructType(
    [T.StructField(n, T.LongType()) for n in
     ["fact_rating_id", "rating", "dim_user_id", "dim_movie_id", "dim_time_id", "dim_date_id"]]
)
DATE_KEYS = T.StructType([T.StructField("dim_date_id", T.LongType()), T.StructField("timestamp", T.DateType())])
TIME_KEYS = T.StructType([T.StructField("dim_time_id", T.LongType()), T.StructField("timestamp", T.LongType())])


def run_fact_append(
    spark: SparkSession, ratings_path: str, users: DataFrame, occupations: DataFrame, paths: StreamPaths,
    max_files_per_trigger=None,
) -> None:
    """Append arriving ratings to the corrected fact, adding date and time members with stable keys.

    Per micro-batch: distinct new rows of known users with a rating time are kept;
    their dates and times missing from the dimensions are appended with keys after
    the current highest (type 0); then the rows are resolved to keys and appended.
    A replayed batch recomputes from the dimension parts of earlier batches only,
    so it writes the same keys again.
    """
    known = dim_users(users, occupations).select(F.col("dim_user_id").alias("user_id")).distinct()
    stream = read_stream(spark, ratings_path, "ratings", max_files_per_trigger)
    rows = (
        stream.where(F.col("rated_at").isNotNull())
        .dropDuplicates(RATING_COLUMNS)
    )
    dates = BatchLog(paths.sink("dim_date"), DATE_KEYS)
    times = BatchLog(paths.sink("dim_time"), TIME_KEYS)
    fact = BatchLog(paths.sink("fact_ratings"), FACT)

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.join(known, "user_id", "left_semi").persist()
        keyed = kept.withColumn("_date", to_date(F.col("rated_at"))).withColumn(
            "_tod", time_of_day_micros(F.col("rated_at"))
        )
        old_dates = dates.until(spark, batch_id - 1)
        all_dates = append_members(old_dates, keyed.select(F.col("_date").alias("timestamp")), "timestamp",
                                   "dim_date_id", small=True)
        dates.write(all_dates.join(old_dates, "dim_date_id", "left_anti"), batch_id)
        old_times = times.until(spark, batch_id - 1)
        all_times = append_members(old_times, keyed.select(F.col("_tod").alias("timestamp")), "timestamp",
                                   "dim_time_id", small=False)
        times.write(all_times.join(old_times, "dim_time_id", "left_anti"), batch_id)
        date_keys = dates.read(spark).where(F.col("batch_id") <= batch_id).select(
            F.col("timestamp").alias("_date"), "dim_date_id")
        time_keys = times.read(spark).where(F.col("batch_id") <= batch_id).select(
            F.col("timestamp").alias("_tod"), "dim_time_id")
        resolved = keyed.join(F.broadcast(date_keys), "_date").join(time_keys, "_tod")
        fact.write(resolved.select(
            F.col("id").alias("fact_rating_id"), "rating", F.col("user_id").alias("dim_user_id"),
            F.col("movie_id").alias("dim_movie_id"), "dim_time_id", "dim_date_id",
        ), batch_id)
        kept.unpersist()

    _start_batches(rows, paths, handle, large_state=True)


def current_fact(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return BatchLog(paths.sink("fact_ratings"), FACT).read(spark).drop("batch_id")


def current_date_dimension(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    keys = BatchLog(paths.sink("dim_date"), DATE_KEYS).read(spark).drop("batch_id")
    return date_members(keys, iso=True)
