"""Remove passages that occur more than once, by bucket refinement over sampled suffixes.

A byte goes if a 200-byte string that covers it starts anywhere else too. As in suffix sorting
by bucket pointers, strings get bucket identifiers that grow by looking at the identifiers of
later offsets: those of 8 bytes give those of 16, 32, 64, 128 and 200. Equal strings get equal
identifiers in every document, so Spark sorts them into buckets by grouping on them.

Not every suffix is sorted. Each 200-byte string is filed under the smallest 32-byte bucket in
it, and neighbouring strings filed under the same place form a run, one row for about 85 bytes.
A bucket with a single run holds no repeat; one whose runs are all equal holds nothing else.
Only buckets with both equal and unequal parts are refined again, first into stretches of 16
strings, then into single strings, each time for one run of every kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.words import mix, slices, text_bytes
from reelmart.session import work_location

LENGTH = 200
SAMPLE = 32  # length of the strings that choose where a run is filed
STRETCH = 16
#: Every stretch of neighbouring strings shares this many bytes.
CORE = LENGTH - STRETCH + 1
MANY = np.uint64(0x9E3779B97F4A7C15)

RUN = "row bigint, at int, n int, key bigint, whole bigint"
PART = "source bigint, shift int, row bigint, at int, n int, copies bigint, key bigint, whole bigint"


def refine(buckets: np.ndarray, later: int) -> np.ndarray:
    """Identifiers of longer strings from those of their first part and of the part ``later`` bytes on."""
    return mix(buckets[:-later] * MANY + buckets[later:]) if len(buckets) > later else buckets[:0]


def bucket_ids(data: np.ndarray) -> dict[int, np.ndarray]:
    """For some string lengths the bucket identifier of the string at every position."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8) if len(data) >= 8 else np.empty((0, 8), np.uint8)
    ids = {8: mix(np.ascontiguousarray(eight).view(np.uint64).ravel() + np.uint64(1))}
    for length in (16, 32, 64, 128):
        ids[length] = refine(ids[length // 2], length // 2)
    ids[CORE] = refine(ids[128], CORE - 128)
    ids[LENGTH] = refine(ids[128], LENGTH - 128)
    return ids


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    reach = 1
    while reach < width and len(values):
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _stretch_ids(strings: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Identifier of all bytes of the strings from ``start`` to ``end``, which overlap."""
    return mix(mix(strings[start] * MANY + strings[end]) + (end - start).astype(np.uint64))


def runs_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of the documents between ``offsets``: first and last string, bucket key and whole identifier."""
    ids = bucket_ids(data)
    strings, samples = ids[LENGTH], ids[SAMPLE]
    key = _smallest(samples, LENGTH - SAMPLE + 1)[: len(strings)]
    inside = np.zeros(len(strings) + 1, np.int32)  # whether a string lies within one document
    long = np.diff(offsets) >= LENGTH
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - LENGTH + 1] -= 1
    inside = np.cumsum(inside)[:-1] > 0
    begins = inside.copy()
    # A run ends where the key changes, or where its place falls behind and an equal one follows.
    begins[1:] &= (key[1:] != key[:-1]) | (samples[: len(key) - 1] == key[:-1]) | ~inside[:-1]
    begins[offsets[:-1][long]] = True
    start = np.flatnonzero(begins)
    end = np.flatnonzero(inside & np.append(begins[1:] | ~inside[1:], True)) if len(key) else start
    return start, end, key[start], _stretch_ids(strings, start, end)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column(0).to_numpy()
        data, offsets = text_bytes(batch.column(1))
        for first, last in slices(offsets):
            bounds = offsets[first : last + 1] - offsets[first]
            start, end, key, whole = runs_of(data[offsets[first] : offsets[last]], bounds)
            document = np.searchsorted(bounds, start, side="right") - 1
            columns = [
                rows[first:last][document],
                (start - bounds[document]).astype(np.int32),
                (end - start + 1).astype(np.int32),
                key.view(np.int64),
                whole.view(np.int64),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "at", "n", "key", "whole"])


def _cut(text: np.ndarray, at: np.ndarray, n: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Parts of up to ``width`` strings of a text's runs: run, first and last string, key, whole."""
    ids = bucket_ids(text)
    strings = ids[LENGTH]
    run = np.repeat(np.arange(len(at)), n)
    string = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n) + at[run]
    if width == 1:
        return run, string, string, strings[string], strings[string]
    # Parts are aligned to the place that files the run, which equal strings share.
    place = np.array([p + m - 1 + int(np.argmin(ids[SAMPLE][p + m - 1 : p + LENGTH - SAMPLE + 1])) for p, m in zip(at, n)])
    part = (place[run] - string) // width
    begins = np.ones(len(run), bool)
    begins[1:] = (run[1:] != run[:-1]) | (part[1:] != part[:-1])
    first = np.flatnonzero(begins)
    start, end = string[first], string[np.append(first[1:], len(run)) - 1]
    owner = run[first]
    distance = (place[owner] - start).astype(np.uint64)
    return owner, start, end, ids[CORE][place[owner] - part[first] * width], mix(_stretch_ids(strings, start, end) + distance)


def _cutter(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (text, row, runs) to the parts of those runs."""
        for batch in batches:
            for text, row, runs in zip(*batch.columns):
                source, shift, at, n, copies = (
                    runs.values.field(name).to_numpy() for name in ("source", "shift", "at", "n", "copies")
                )
                owner, start, end, key, whole = _cut(np.frombuffer(text.as_buffer(), np.uint8), at, n, width)
                columns = [
                    source[owner],
                    (shift[owner] + start - at[owner]).astype(np.int32),
                    np.full(len(owner), row.as_py()),
                    start.astype(np.int32),
                    (end - start + 1).astype(np.int32),
                    copies[owner],
                    key.view(np.int64),
                    whole.view(np.int64),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], ["source", "shift", "row", "at", "n", "copies", "key", "whole"]
                )

    return cut


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (row, text, repeats) to the kept bytes; ``repeats`` lists first strings and their counts."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            start, n = (found.values.field(name).to_numpy() for name in ("at", "n"))
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + n + LENGTH - 1, -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept.append(data[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
        readable = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string())
        counts = [pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), readable, *counts],
            ["row", "kept", "readable", "n_removed", "n_spans"],
        )


def _saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared work folder and read back."""
    location = work_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _sorted_out(rows: DataFrame, copies: str) -> DataFrame:
    """``rows`` whose bucket holds more than one, with ``equal``: whether all in it are equal."""
    buckets = rows.groupBy("key").agg(
        F.expr(f"sum({copies})").alias("held"), F.min("whole").alias("low"), F.max("whole").alias("high")
    )
    shared = buckets.filter("held > 1").select("key", (F.col("low") == F.col("high")).alias("equal"))
    return rows.join(shared, "key")


def repeated_strings(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``row``, ``at``, ``n``: n neighbouring strings from byte ``at`` that occur elsewhere too.

    ``texts`` has a ``row`` key and its ``text`` as bytes. Also returns the texts that share any
    bucket, the only ones that can hold a repeat.
    """
    runs = texts.filter(F.octet_length("text") >= LENGTH).mapInArrow(_find_runs, RUN)
    shared = _saved(_sorted_out(runs, "1").select("row", "at", "n", "whole", "equal"), "shared-runs")
    candidates = _saved(texts.join(shared.select("row").distinct(), "row", "left_semi"), "repeat-candidates")
    mixed = shared.filter("not equal")
    # One run of each kind is refined for all of them.
    opened = mixed.groupBy("whole").agg(F.min(F.struct("row", "at", "n")).alias("run"), F.count("*").alias("copies"))
    opened = opened.select(F.col("whole").alias("source"), F.lit(0).alias("shift"), "run.*", "copies")
    found = []
    for width in (STRETCH, 1):
        each = opened.groupBy("row").agg(F.collect_list(F.struct("source", "shift", "at", "n", "copies")).alias("runs"))
        parts = candidates.join(each, "row").select("text", "row", "runs").mapInArrow(_cutter(width), PART)
        parts = _saved(_sorted_out(parts, "copies").drop("key", "whole", "copies") if width == 1 else _sorted_out(parts, "copies"), "repeat-parts")
        found.append(parts.filter("equal").select("source", "shift", F.col("n").alias("m")))
        opened = parts.filter("not equal")
    inner = found[0].unionByName(found[1]).distinct()
    of_mixed = mixed.join(inner, F.col("whole") == F.col("source")).select(
        "row", (F.col("at") + F.col("shift")).alias("at"), F.col("m").alias("n")
    )
    return shared.filter("equal").select("row", "at", "n").unionByName(of_mixed), candidates


def _rows(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), text.alias("text"))


def cut_texts(texts: DataFrame) -> DataFrame:
    """The texts (``row``, ``text``) that lose bytes: ``kept`` bytes, also as ``readable`` text, and counts."""
    repeats, candidates = repeated_strings(texts)
    spans = repeats.groupBy("row").agg(F.collect_set(F.struct("at", "n")).alias("repeats"))
    cut = candidates.dropDuplicates(["row"]).join(spans, "row").select("row", "text", "repeats")
    return cut.mapInArrow(_remove, "row bigint, kept binary, readable string, n_removed bigint, n_spans bigint")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; every other column stays.

    Texts are UTF-8 bytes and strings never cross documents; overlapping repeats inside one
    document count. All copies go, the first one included, and repeats are judged on the
    input. NULL texts and texts under 200 bytes stay as they are; repeated rows are copies of
    each other. A cut inside a character drops that character's remaining bytes.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    cut = cut_texts(_rows(docs).select("row", "text")).select(F.col("row").alias("_cut"), "readable")
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.col("readable"))
    joined = keyed.join(cut, F.col("_row") == F.col("_cut"), "left")
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns])


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document the bytes, removed bytes and spans, and the SHA-256 digest of the kept bytes.

    NULL counts as empty; texts are digested before they are joined, so only digests move.
    """
    rows = _rows(docs)
    cut = cut_texts(rows.select("row", "text")).select("row", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    whole = rows.select("doc_id", "row", F.octet_length("text").cast("bigint").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    return whole.join(cut, "row", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0).cast("bigint")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("bigint")).alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"),
    )
