"""BPE encoding through a table of distinct words, and decoding through a table of pieces.

Text splits at ASCII white space, which no token crosses, so the tokens of a text are the
tokens of its words in order. Each slice of documents numbers its distinct words and keeps its
texts as word numbers, by position. Words are hashed into groups; the words of all slices meet
in their group, where the tokenizers library encodes each distinct word once, and the ids
return to the slices to take the place of the numbers. Texts themselves are never shuffled, only their word numbers.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmart.session import work_location

#: Documents handled at once inside a task, to bound its memory.
TOGETHER = 500
#: Text of a slice, unless one Arrow batch has more: larger slices repeat fewer words, smaller ones take less memory.
SLICE_BYTES = 64 << 20
#: Groups of words per shuffle partition: a task holds the distinct words of one group.
GROUPS = 4
#: Packed words and numbers are written and shuffled, so disk matters more than the time to pack them.
LEVEL = 9


def read_tokenizer(path: str) -> str:
    """The JSON of a tokenizer file, checked for what splitting into words relies on."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    if Tokenizer.from_str(content).decoder is not None:
        raise ValueError("the tokenizer has a decoder; only plain joined pieces are supported")
    return content


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> Tokenizer:
    """The tokenizer of a worker process, shared by its tasks: each new one would hold more memory."""
    # Spark gives every core a task of its own; threads inside a task would only add memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Tokenizer.from_str(tokenizer)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


def _packed(numbers: np.ndarray | list[int]) -> bytes:
    """Numbers as four planes of bytes, compressed: the upper planes are mostly zero."""
    return zstandard.compress(np.array(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), LEVEL)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return planes.reshape(4, -1).T.copy().view("<u4").ravel()


def _grown(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with room for ``size`` entries, at least doubling when they don't fit."""
    if size <= len(values):
        return values
    return np.concatenate([values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of up to ``SLICE_BYTES``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(b.nbytes for b in held) + batch.nbytes > SLICE_BYTES:
            yield pa.concat_batches(held)
            held = []
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def _word_numberer(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (key, text) to (slice, keys, sizes, numbers, single, words), each of up to ``TOGETHER`` documents.

    ``sizes`` has the number of words of each document, ``numbers`` those words, counted from 1. Words that
    occur once in the slice come last and in order, so 0 stands for each of them and ``single`` is
    the first. The first row of a slice also has its distinct words: for each group their numbers,
    as differences, and the words.
    """
    kind = pa.list_(pa.struct([("group", pa.int32()), ("steps", pa.binary()), ("words", pa.binary())]))

    def grouped(words: list[bytes]) -> list[dict]:
        members: dict[int, list[int]] = defaultdict(list)
        for number, word in enumerate(words):
            members[zlib.crc32(word) % groups].append(number)
        return [
            {
                "group": g,
                "steps": _packed(np.diff(m, prepend=0)),
                "words": zstandard.compress(b" ".join([words[n] for n in m]), LEVEL),
            }
            for g, m in members.items()
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _joined(batches):
            counts: Counter[bytes] = Counter()
            for text in batch.column(1):
                counts.update(text.as_py().split())
            # Frequent words get small numbers. Among those of like frequency the words of a group
            # follow each other by spelling, which packs best.
            again = [word for word, count in counts.items() if count > 1]
            again.sort(key=lambda word: (-counts[word].bit_length(), zlib.crc32(word) % groups, word))
            words = again + [word for word, count in counts.items() if count == 1]
            number = {word: n for n, word in enumerate(words)}
            single = len(again)
            name = uuid.uuid4().int >> 65
            for first in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(first, TOGETHER)
                texts = [text.as_py().split() for text in part.column(1)]
                numbers = np.array([number[word] for text in texts for word in text], np.int64)
                once = numbers >= len(again)
                columns = [
                    pa.array([name], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0)),
                    pa.array([_packed(list(map(len, texts)))], pa.binary()),
                    pa.array([_packed(np.where(once, 0, numbers + 1))], pa.binary()),
                    pa.array([single], pa.int64()),
                    pa.array([None if first else grouped(words)], kind),
                ]
                single += int(once.sum())
                yield pa.RecordBatch.from_arrays(columns, ["slice", "keys", "sizes", "numbers", "single", "words"])

    return run


def word_ids(words: DataFrame, tokenizer: str) -> DataFrame:
    """Rows (slice, group, steps, words) with the words replaced by their ``counts`` of ids and ``ids``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        current, table = None, {}
        for batch in batches:
            counts, ids = [], []
            for group, joined in zip(batch.column(1).to_pylist(), batch.column(3)):
                if group != current:
                    current, table = group, {}
                found = zstandard.decompress(joined.as_py()).split()
                new = [word for word in found if word not in table]
                coded = encoder.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)
                table.update(zip(new, [c.ids for c in coded]))
                each = [table[word] for word in found]
                counts.append(_packed(list(map(len, each))))
                ids.append(_packed([number for numbers in each for number in numbers]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.binary()), pa.array(ids, pa.binary())],
                ["slice", "steps", "counts", "ids"],
            )

    by_group = words.select("slice", "group", "steps", "words").repartition("group").sortWithinPartitions("group")
    return by_group.mapInArrow(encode, "slice bigint, steps binary, counts binary, ids binary")


def _slices(docs: DataFrame, tokenizer_path: str, key: str) -> DataFrame:
    """Each slice's words with their ids, followed by its texts as word numbers, in one partition."""
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    groups = GROUPS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # Both uses below must see the same numbers, so the numbered texts are written once.
    location = work_location(spark, "numbered-words")
    parts = "`group`: int, steps: binary, words: binary"
    schema = f"slice bigint, keys array<{kind}>, sizes binary, numbers binary, single bigint, words array<struct<{parts}>>"
    numbered = docs.select(F.col(key).alias("key"), text.alias("text")).mapInArrow(_word_numberer(groups), schema)
    numbered.write.parquet(location)
    numbered = spark.read.schema(schema).parquet(location)
    table = word_ids(numbered.select("slice", F.inline("words")), read_tokenizer(tokenizer_path))
    words = table.select("slice", F.lit(None).cast(f"array<{kind}>").alias("keys"), "counts", "steps", F.lit(None), "ids")
    texts = numbered.select("slice", "keys", "sizes", "numbers", "single", F.lit(None).cast("binary"))
    return words.union(texts).repartition("slice").sortWithinPartitions("slice", F.col("keys").isNotNull())


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of :func:`_slices` to (key, ids)."""
    # The words of a slice come before its texts: where the ids of each number start, and how many.
    current = None
    for batch in batches:
        for name, keys, sizes, numbers, single, ids in zip(*batch.columns):
            if name.as_py() != current:
                current, fill = name.as_py(), 0
                start, count, known = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")
            sizes, numbers = _unpacked(sizes.as_py()).astype(np.int64), _unpacked(numbers.as_py())
            if not keys.is_valid:
                numbers, ids = np.cumsum(numbers), _unpacked(ids.as_py())
                start, count = (_grown(values, int(numbers[-1]) + 1) for values in (start, count))
                start[numbers], count[numbers] = fill + np.cumsum(sizes) - sizes, sizes
                known = _grown(known, fill + len(ids))
                known[fill : fill + len(ids)] = ids
                fill += len(ids)
                continue
            once = numbers == 0
            numbers = numbers.astype(np.int64) - 1
            numbers[once] = single.as_py() + np.arange(once.sum())
            ends = np.cumsum(count[numbers])
            at = np.repeat(start[numbers] - ends + count[numbers], count[numbers]) + np.arange(ends[-1] if len(ends) else 0)
            edges = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])] * 4
            content = known[at].tobytes()
            found = pa.array([content[a:b] for a, b in zip(edges, edges[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([keys.values, found], ["key", "ids"])


def encode(docs: DataFrame, tokenizer_path: str, key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids``: the token ids of each whole text as little-endian 32-bit integers.

    The ids equal those of the tokenizers library without added special tokens, truncation or
    padding. A NULL or empty text has no ids. Takes ``key`` and ``text``; other columns are
    ignored, repeated rows are encoded one by one, and an empty table gives no rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    encoded = _slices(docs, tokenizer_path, key).mapInArrow(_look_up, f"key {kind}, ids binary")
    return encoded.withColumnRenamed("key", key)


def _piece_joiner(tokenizer_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (key, ids) to (key, ids, decoded), by each id's entry in the piece table."""
    vocabulary = Tokenizer.from_str(read_tokenizer(tokenizer_path)).get_vocab(with_added_tokens=True)
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = piece

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(first, TOGETHER)
                texts = [
                    " ".join(map(pieces.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist()))
                    for ids in batch.column(1)
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["key", "ids", "decoded"])

    return join


def decode(encoded: DataFrame, tokenizer_path: str, key: str = "doc_id") -> DataFrame:
    """The rows of :func:`encode` with ``decoded``: the pieces of their ids, joined by blanks.

    The piece table has one entry per id of the vocabulary, so its size is fixed and each task
    joins against its own copy. Special tokens are kept.
    """
    kind = encoded.schema[key].dataType.simpleString()
    rows = encoded.select(F.col(key).alias("key"), "ids")
    return rows.mapInArrow(_piece_joiner(tokenizer_path), f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)


def encoding_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token count and SHA-256 digests of each document's ids and of the text decoded from them."""
    join = _piece_joiner(tokenizer_path)
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Decoding in the task that looks the ids up saves a second Python worker per task.
    both = _slices(docs, tokenizer_path, "doc_id").mapInArrow(
        lambda batches: join(_look_up(batches)), f"key {kind}, ids binary, decoded string"
    )
    return both.select(
        F.col("key").alias("doc_id"),
        F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
