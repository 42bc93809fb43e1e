"""Phrases whose words belong together, by Toivonen's sampling method for frequent patterns.

A phrase is a run of two or three words inside one piece of text (between punctuation marks or
line ends). It can only be frequent if its shorter parts are. A sample of the documents proposes
frequent words and pairs. One pass over all documents then counts, exactly, every word, every
pair of proposed words and every triple of proposed pairs: the proposals and their negative
border, that is all phrases just beyond them. Where the exact counts show frequent parts that the
sample missed, further passes count the phrases that these parts open up, until none is left.
The sample decides only how much each pass counts, never the result.

Proposals travel to the tasks as bit tables of a fixed size. A false hit counts a phrase in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.words import BYTE_VALUES, INVERSE, MULTIPLIER, mix, powers, text_bytes
from reelmart.session import work_location

NO_LANGUAGE = "und"
SAMPLE_SHARE = 0.1
#: Times that the sample must show a word or pair. Any value gives the same result; this one counts few rare triples.
SAMPLE_MINIMUM = 2
SLICE = 1 << 20
#: 2**22 bits a table; once they are all set, every phrase is counted.
TABLE_WORDS = 1 << 16

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
IN_WORD = ~ENDS_PIECE
IN_WORD[list(b" \t")] = False

COUNTS = "lang string, phrase string, size int, n long"


@dataclass
class Known:
    """Bit tables of the words and the pairs taken for frequent."""

    words: np.ndarray
    pairs: np.ndarray

    @classmethod
    def all_words(cls) -> Known:
        """Every word and no pair."""
        return cls(np.full(TABLE_WORDS, ~np.uint64(0)), np.zeros(TABLE_WORDS, np.uint64))


def _place(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(6)) & np.uint64(TABLE_WORDS - 1), hashes & np.uint64(63)


def _has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    row, bit = _place(hashes)
    return (table[row] >> bit & np.uint64(1)).astype(bool)


def _hash_texts(texts: pa.Array) -> np.ndarray:
    """A polynomial hash of the bytes of each text."""
    data, offsets = text_bytes(texts)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    summed = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(MULTIPLIER, len(data)), out=summed[1:])
    return mix((summed[offsets[1:]] - summed[offsets[:-1]]) * powers(INVERSE, len(data) + 1)[offsets[:-1]])


def _hash_words(words: pa.Array, languages: pa.Array) -> np.ndarray:
    coded = languages.dictionary_encode()
    return mix(_hash_texts(words) ^ mix(_hash_texts(coded.dictionary))[coded.indices.to_numpy()])


def _hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(MULTIPLIER) + second)


def _cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``SLICE`` bytes that end where a document or a piece ends."""
    first = 0
    while first < len(data):
        last = min(first + SLICE, len(data))
        edge = int(offsets[np.searchsorted(offsets, last)])
        while last < edge and not ENDS_PIECE[data[last - 1]]:
            found = np.flatnonzero(ENDS_PIECE[data[last : min(last + 4096, edge)]])
            last = last + int(found[0]) + 1 if len(found) else min(last + 4096, edge)
        yield first, last
        first = last


class _Slice:
    """The words of a slice as numbers, with what follows what inside a piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, names: np.ndarray):
        inside, edges = IN_WORD[data], offsets[(offsets > 0) & (offsets < len(data))]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        ends[:-1] &= ~inside[1:]
        ends[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(begins)
        bounds = np.concatenate([[0], np.cumsum(np.flatnonzero(ends) + 1 - starts)])
        texts = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside]))
        coded = texts.dictionary_encode()
        document = np.searchsorted(offsets, starts, side="right") - 1
        # A word of two languages is two words.
        key = coded.indices.to_numpy().astype(np.int64) * len(names) + languages[document]
        distinct, self.word, self.count = np.unique(key, return_inverse=True, return_counts=True)
        self.text = coded.dictionary.take(pa.array(distinct // len(names)))
        self.language = names[distinct % len(names)]
        self.hash = _hash_words(self.text, pa.array(self.language, pa.string()))
        piece = np.cumsum(ENDS_PIECE[data])[starts] + document
        self.joined = piece[1:] == piece[:-1]

    def counts(self, first: np.ndarray, *following: np.ndarray) -> pa.RecordBatch:
        """Each distinct phrase among runs of words, given as one array of words per position."""
        key = first
        for words in following:
            # Runs so far are numbered, so the keys of longer ones stay below 2**63.
            key = np.unique(key, return_inverse=True)[1] * len(self.text) + words
        _, at, n = np.unique(key, return_index=True, return_counts=True)
        parts = [self.text.take(pa.array(words[at])) for words in (first, *following)]
        return self._batch(pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())), first[at], len(parts), n)

    def _batch(self, phrases: pa.Array, words: np.ndarray, size: int, n: np.ndarray) -> pa.RecordBatch:
        columns = [
            pa.array(self.language[words], pa.string()),
            phrases.cast(pa.string()),
            pa.array(np.full(len(n), size, np.int32)),
            pa.array(n.astype(np.int64)),
        ]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])

    def phrases(self, known: Known, counted: list[Known]) -> Iterator[pa.RecordBatch]:
        """Counts of the phrases that ``known`` opens up and none of ``counted`` did."""
        if not counted:
            yield self._batch(self.text, np.arange(len(self.text)), 1, self.count)
            _, at, language = np.unique(self.language, return_index=True, return_inverse=True)
            words = np.bincount(language, weights=self.count)
            yield self._batch(pa.array([""] * len(at)), at, 0, words)
        pairs, triples = self._opened(known)
        for earlier in counted:
            old_pairs, old_triples = self._opened(earlier)
            pairs, triples = pairs & ~old_pairs, triples & ~old_triples
        word, at = self.word, np.flatnonzero(pairs)
        yield self.counts(word[at], word[at + 1])
        at = np.flatnonzero(triples)
        yield self.counts(word[at], word[at + 1], word[at + 2])

    def _opened(self, known: Known) -> tuple[np.ndarray, np.ndarray]:
        """Where a pair of known words starts, and where two known pairs start one after the other."""
        likely, hashes = _has(known.words, self.hash)[self.word], self.hash[self.word]
        pairs = self.joined & likely[1:] & likely[:-1]
        firm = pairs.copy()
        firm[pairs] = _has(known.pairs, _hash_pairs(hashes[:-1][pairs], hashes[1:][pairs]))
        return pairs, firm[1:] & firm[:-1]


def _count(docs: DataFrame, known: Known, counted: list[Known]) -> DataFrame:
    """Exact counts over ``docs`` of the phrases that ``known`` opens up and none of ``counted`` did.

    The first count also covers every word, and all words of a language together (size 0).
    """
    tables = docs.sparkSession.sparkContext.broadcast((known, counted))  # a few tables of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_memory_pool(pa.system_memory_pool())  # gives freed memory back at once
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
            coded = batch.column("lang").dictionary_encode()
            languages, names = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False)
            for first, last in _cuts(data, offsets):
                part = _Slice(LOWER[data[first:last]], np.clip(offsets, first, last) - first, languages, names)
                if len(part.word):
                    yield from part.phrases(*tables.value)

    rows = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(run, COUNTS)
    return rows.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _known(frequent: DataFrame) -> Known:
    """The bit tables of the words and pairs in ``frequent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            parts = pc.split_pattern(batch.column("phrase"), " ")
            language, size = batch.column("lang"), batch.column("size").to_numpy()
            hashes = _hash_words(pc.list_element(parts, 0), language)
            last = pc.list_flatten(parts).take(pa.array(np.cumsum(size) - 1))
            second = _hash_words(last, language)
            row, bit = _place(np.where(size == 1, hashes, _hash_pairs(hashes, second)))
            bits = (np.uint64(1) << bit).view(np.int64)
            columns = [pa.array(size), pa.array(row.astype(np.int32)), pa.array(bits)]
            yield pa.RecordBatch.from_arrays(columns, ["size", "row", "bits"])

    parts = frequent.where("size in (1, 2)").select("lang", "phrase", "size")
    hashed = parts.mapInArrow(run, "size int, row int, bits long")
    # At most two tables of TABLE_WORDS rows reach the driver.
    found = hashed.groupBy("size", "row").agg(F.bit_or("bits").alias("bits")).toArrow()
    tables = np.zeros((2, TABLE_WORDS), np.uint64)
    tables[found["size"].to_numpy() - 1, found["row"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return Known(*tables)


def frequent_phrases(docs: DataFrame, minimum: int = 10) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (1 to 3 words) and ``n`` of all phrases that occur ``minimum`` times.

    Every count is exact and covers all ``docs`` (columns ``lang`` and ``text``). The rows of size
    0 hold the number of all words of a language.
    """
    spark = docs.sparkSession
    sample = _count(docs.sample(SAMPLE_SHARE, seed=13), Known.all_words(), [])
    known = _known(sample.where(F.col("n") >= SAMPLE_MINIMUM))
    counted: list[Known] = []
    folders: list[str] = []
    while True:
        folders.append(work_location(spark, "phrases"))
        _count(docs, known, counted).where((F.col("n") >= minimum) | (F.col("size") == 0)).write.parquet(folders[-1])
        frequent = spark.read.schema(COUNTS).parquet(*folders)
        found = _known(frequent)
        if not ((found.words & ~known.words).any() or (found.pairs & ~known.pairs).any()):
            return frequent
        counted.append(known)
        known = found


def collocations(docs: DataFrame, minimum: int = 10, top: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together far more often than apart.

    A phrase of 2 or 3 words that occurs ``a`` times is cut in two parts that occur ``l`` and ``r``
    times; its score is ``floor(1000000 * a * a / (l * r))`` at the cut where that is lowest (the
    first of equal ones). A phrase inside a longer one that has at least ``absorbed`` percent of its
    occurrences is left out. Order: score, then ``a``, both descending, then the phrase by its bytes.

    Words are runs of characters other than space and tab, with A-Z in lower case; phrases do not
    cross ``.,;:!?`` or line ends. A NULL text is empty, a NULL language is ``und``, repeated rows
    count each time, and a language without such phrases has no row. Other columns are ignored.
    """
    counts = frequent_phrases(docs, minimum)
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    # One row per cut; both parts are at least as frequent as the phrase, so they are in the table.
    cuts = phrases.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"),
    ).select(
        "*",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left_part"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right_part"),
    )
    parts = counts.where("size in (1, 2)")
    for side, name in (("left_part", "l"), ("right_part", "r")):
        found = parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cuts = cuts.join(found, ["lang", side])
    exact = [f"cast({name} as decimal(19, 0))" for name in ("a", "l", "r")]
    score = F.expr("cast((1000000 * {0} * {0}) div ({1} * {2}) as long)".format(*exact))
    lowest = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut")
    )
    inside = phrases.where("size = 3").select(
        "lang",
        F.explode(
            F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
        ).alias("phrase"),
        "a",
    )
    longest = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(longest, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < absorbed * F.col("cut.a"), F.lit(True))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    totals = counts.where("size = 0").select("lang", "n")
    ranked = kept.select("lang", "phrase", "cut.*").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    )
    best = ranked.where(F.col("rank") <= top).join(totals, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
