"""Near-duplicate documents through DartMinHash signatures, banded joins and exact checks.

A text is the weighted set of its five-word shingles, weighted by how often each occurs. Hashed
darts fall on (shingle, weight, rank) at an even rate and each dart names one signature
coordinate; a coordinate keeps the dart of the lowest rank that hit the text's own weight.
Two texts keep the same dart with a probability equal to their weighted similarity, and a text
costs about as many darts as coordinates (times a logarithm) plus one look at each shingle,
instead of one look at each shingle per coordinate.

Texts that agree on a whole band of coordinates meet in a bucket, and texts linked by chains of
buckets form a group. Each grouped text is sent once, to the task of its group, which compares the
texts exactly through an index of their shingles and puts out only links that join two classes:
fewer links than texts, however many pairs are alike. Classes are the connected components of
these links.

A group too large for one task is cut into parts. A few of its texts visit all parts, which joins
most of a true class. Then the texts of each of its buckets meet, where only those outside the
bucket's largest class visit the other parts, so that no pair that shares a bucket is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.words import MULTIPLIER, Words, mix, slices, text_bytes
from reelmart.operators.components import connected_components
from reelmart.operators.joins import SPREAD, join_spread
from reelmart.session import checkpoint_dir

SIMILARITY = 0.8
SHINGLE = 5
#: 24 bands of 4 coordinates: two texts of similarity 0.8 share no band once in 300,000 pairs.
BANDS, ROWS = 24, 4
COORDINATES = BANDS * ROWS
#: Darts expected per text; all coordinates are then hit for 98 texts of 100, the rest throw again.
DARTS = COORDINATES * (np.log(COORDINATES) + 4)
#: Bytes of text that one task compares with each other, and what a text counts beside its own bytes.
PART_BYTES, TEXT_BYTES = 8 << 20, 256
#: Texts of a group in parts that visit every part, about.
VISITORS = 16
#: Texts of a part that are compared with all others before those of the largest class are skipped.
PROBES = 8

RANK_BITS = np.uint64(46)
UNHIT = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Probability of at most 0, 1, 2, ... darts on a region that gets one on average.
DART_COUNTS = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 18)]))


def _repeated(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each i, ``counts[i]`` times i, and 0 .. counts[i] - 1 beside it."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)


def weight_units(shingles: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per unit of weight: the n-th occurrence of a shingle in its document is its n-th unit."""
    order = np.argsort(shingles + documents.astype(np.uint64) * np.uint64(MULTIPLIER), kind="stable")
    shingles, documents = shingles[order], documents[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (documents[1:] != documents[:-1])
    starts = np.flatnonzero(new)
    occurrence = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return mix(shingles + occurrence.astype(np.uint64) * np.uint64(MULTIPLIER)), documents


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The signature of each document of a slice; ``UNHIT`` throughout for one without words."""
    sizes = np.diff(first)
    kept = np.full((len(sizes), COORDINATES), UNHIT)
    units, documents = weight_units(shingles, np.repeat(np.arange(len(sizes)), sizes))
    reach = DARTS / np.maximum(sizes, 1)  # highest rank looked at; a unit of rank holds one dart
    while len(units):
        unit, level = _repeated(np.ceil(reach).astype(np.int64)[documents])
        region = mix(units[unit] + (level + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        hits = np.searchsorted(DART_COUNTS, (region >> np.uint64(11)) * 2.0**-53)
        at, number = _repeated(hits)
        dart = mix(region[at] + (number + 1).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
        rank = (level[at].astype(np.uint64) << RANK_BITS) | (dart >> np.uint64(18))
        document = documents[unit[at]]
        near = rank < (reach[document] * 2.0**46).astype(np.uint64)
        rank, document, dart = rank[near], document[near], dart[near]
        coordinate = (dart & np.uint64(0x3FFFF)) % np.uint64(COORDINATES)
        np.minimum.at(kept.reshape(-1), document * COORDINATES + coordinate.astype(np.int64), rank)
        again = (kept == UNHIT).any(axis=1)[documents]
        units, documents = units[again], documents[again]
        reach = reach * 2
    return kept


def bucket_keys(signature: np.ndarray) -> np.ndarray:
    """The hash of each band of each signature, with the band's number in its lowest five bits."""
    bands = np.zeros((len(signature), BANDS), np.uint64)
    for row in range(ROWS):
        bands = mix(bands * np.uint64(MULTIPLIER) + signature[:, row::ROWS])
    number = np.arange(BANDS, dtype=np.uint64)
    return (mix(bands + number) >> np.uint64(5) << np.uint64(5) | number).view(np.int64)


def _keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(2))
        for first, last in slices(offsets):
            shingles, starts = Words.of(data, offsets[first : last + 1]).shingles(SHINGLE)
            keys = bucket_keys(signatures(shingles, starts))
            filled = np.diff(starts) > 0
            ends = np.concatenate([[0], np.cumsum(filled * keys.shape[1])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[filled].ravel()))
            sizes = pa.array(np.diff(offsets[first : last + 1]) + TEXT_BYTES)
            kept = [column.slice(first, last - first) for column in batch.columns[:2]]
            yield pa.RecordBatch.from_arrays([*kept, lists, sizes], ["doc_id", "text_key", "buckets", "size"])


def joining_links(units: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar texts that join all texts linked by similarity, fewer than there are texts.

    Text i has the weight units ``units[first[i]:first[i + 1]]``, at least one. Every pair of
    texts that end up in different classes has been compared.
    """
    sizes = np.diff(first)
    _, unit, holding = np.unique(units, return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(unit, kind="stable")]
    begins = np.cumsum(holding) - holding
    # The text whose units most others hold comes first: it is the likely original of many copies.
    common_first = np.argsort(-np.add.reduceat(holding[unit], first[:-1]) / sizes, kind="stable")
    classes, largest, links = np.arange(len(sizes)), -1, []
    for turn, text in enumerate(common_first.tolist()):
        if turn == PROBES:
            largest = int(np.bincount(classes).argmax())
        if classes[text] == largest:
            continue  # texts outside this class look for their links to it themselves
        own = unit[first[text] : first[text + 1]]
        which, step = _repeated(holding[own])
        common = np.bincount(holders[begins[own][which] + step], minlength=len(sizes))
        alike = np.flatnonzero(common / (sizes[text] + sizes - common) >= SIMILARITY)
        joined, member = np.unique(classes[alike], return_index=True)
        if len(joined) > 1:
            links += [(text, other) for other in alike[member[joined != classes[text]]].tolist()]
            classes[np.isin(classes, joined)] = largest if largest in joined else joined[0]
    return links


def _links_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (cell, text_key, text) in order of cells: the links that join the texts of each cell."""
    cell, keys, held = None, [], []

    def links() -> pa.RecordBatch:
        first = np.cumsum([0, *map(len, held)])
        pairs = joining_links(np.concatenate(held), first) if len(held) > 1 else []
        ends = [pa.array([keys[pair[end]] for pair in pairs], pa.int64()) for end in (0, 1)]
        return pa.RecordBatch.from_arrays(ends, ["node", "other"])

    for batch in batches:
        cells, text_keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        data, offsets = text_bytes(batch.column(2))
        for begin, end in slices(offsets):
            shingles, starts = Words.of(data, offsets[begin : end + 1]).shingles(SHINGLE)
            units, texts = weight_units(shingles, np.repeat(np.arange(end - begin), np.diff(starts)))
            units = units[np.argsort(texts, kind="stable")]
            for row in range(begin, end):
                if cells[row] != cell:
                    if len(keys) > 1:
                        yield links()
                    cell, keys, held = cells[row], [], []
                keys.append(text_keys[row])
                held.append(units[starts[row - begin] : starts[row - begin + 1]].copy())
    if len(keys) > 1:
        yield links()


def _links(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``node``, ``other`` between the texts placed in one ``cell`` (``cell``, ``text_key``, ``first_id``)."""
    source = texts.select(F.col("text_key").alias("key"), "doc_id", "text")
    same = (F.col("text_key") == F.col("key")) & F.col("first_id").eqNullSafe(F.col("doc_id"))
    compared = placed.join(source, same).select("cell", "text_key", "text")
    ordered = compared.repartition("cell").sortWithinPartitions("cell")
    return ordered.mapInArrow(_links_in_cells, "node bigint, other bigint")


def _with_roots(components: DataFrame) -> DataFrame:
    """``text_key`` and ``component`` of all texts of the components, their smallest ones included."""
    roots = components.select(F.col("component").alias("text_key"), "component").distinct()
    return components.select(F.col("node").alias("text_key"), "component").unionByName(roots)


def _groups(distinct: DataFrame) -> DataFrame:
    """The texts that share a bucket with others, with their ``component`` and the ``parts`` it is cut into."""
    members = distinct.select("text_key", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("text_key").alias("other"), F.max("text_key").alias("most"))
    met = join_spread(members, shared.filter("other < most").drop("most"), "bucket")
    groups = _with_roots(connected_components(met.select(F.col("text_key").alias("node"), "other")))
    grouped = distinct.join(groups, "text_key")
    parts = F.ceil(F.sum("size") / PART_BYTES).alias("parts")
    return join_spread(grouped, grouped.groupBy("component").agg(parts, F.count("*").alias("texts")), "component")


def _numbers(count: str) -> str:
    return f"explode(sequence(0L, {count} - 1))"


def _in_groups(groups: DataFrame) -> DataFrame:
    """Every text in its part of its group; about ``VISITORS`` texts of a group in parts are in all of them."""
    visits = f"parts > 1 and pmod(xxhash64(text_key, 1), greatest(texts div {VISITORS}, 1)) = 0"
    own = "array(pmod(xxhash64(text_key), parts))"
    part = F.expr(f"explode(if({visits}, sequence(0L, parts - 1), {own}))").alias("part")
    placed = groups.select("component", "text_key", "first_id", part)
    return placed.select(F.xxhash64("component", "part").alias("cell"), "text_key", "first_id")


def _in_buckets(large: DataFrame, components: DataFrame) -> DataFrame:
    """The texts of ``large`` groups in the buckets that still hold several classes.

    A bucket is cut into parts. Its texts outside its largest class, in turn cut into crowds,
    visit all parts, so that each pair of different classes meets.
    """
    known = components.select(F.col("node").alias("text_key"), F.col("component").alias("linked"))
    members = large.join(known, "text_key", "left").select(
        "text_key", "first_id", "size", F.coalesce("linked", "text_key").alias("class"), F.explode("buckets").alias("bucket")
    )
    sizes = members.groupBy("bucket", "class").agg(F.sum("size").alias("size"))
    several = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("size", "class")).alias("largest"), F.sum("size").alias("all"), F.count("*").alias("classes"))
        .filter("classes > 1")
        .selectExpr(
            "bucket", "largest.class as largest", f"ceil(all / {PART_BYTES}) as parts",
            f"ceil((all - largest.size) / {PART_BYTES}) as crowds",
        )
    )
    dealt = join_spread(members, several, "bucket").withColumn("own", F.expr("pmod(xxhash64(text_key), parts)"))
    stays = dealt.select("*", F.col("own").alias("part"), F.expr(_numbers("crowds")).alias("crowd"))
    visits = dealt.filter("class != largest").select(
        "*", F.expr(_numbers("parts")).alias("part"), F.expr("pmod(xxhash64(text_key, 1), crowds)").alias("crowd")
    )
    placed = stays.unionByName(visits.filter("part != own"))
    return placed.select(F.xxhash64("bucket", "part", "crowd").alias("cell"), "text_key", "first_id")


def similar_components(distinct: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the texts linked by chains of similarity 0.8 or more.

    ``distinct`` has each ``text_key`` once with its ``buckets``, its ``size`` and ``first_id``, the
    document of ``texts`` (``doc_id``, ``text_key``, ``text``) that its text is read from.
    """
    groups = _groups(distinct).checkpoint()
    components = connected_components(_links(_in_groups(groups), texts))
    large = groups.filter("parts > 1")
    if large.isEmpty():
        return components
    links = _links(_in_buckets(large, components), texts)
    return connected_components(components.select("node", F.col("component").alias("other")).unionByName(links))


def _classed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_key`` of every document with its class and the text, ``kept_key``, that stands for it."""
    checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    signed = keyed.mapInArrow(_keys_of, f"doc_id {kind}, text_key bigint, buckets array<bigint>, size bigint").checkpoint()
    distinct = (
        signed.filter(F.size("buckets") > 0)
        .groupBy("text_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.any_value("buckets").alias("buckets"),
            F.any_value("size").alias("size"),
        )
    )
    linked = distinct.drop("buckets", "size").join(_with_roots(similar_components(distinct, keyed)), "text_key")
    # A text without an id stands for its class only if no text has one.
    least = F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_key")).alias("least")
    classes = linked.groupBy("component").agg(least, F.sum("copies").alias("class_size"))
    named = join_spread(linked.select("text_key", "component"), classes, "component").selectExpr(
        "text_key", "least.first_id as class_id", "class_size", "least.text_key as kept_key"
    )
    copied = distinct.filter("copies > 1").selectExpr("text_key", "first_id as class_id", "copies as class_size", "text_key as kept_key")
    several = named.unionByName(copied.join(named, "text_key", "left_anti"))
    # One text may have a third of all documents, so they are dealt over several tasks.
    part = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part")
    dealt = signed.select("doc_id", "text_key", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("part"))
    alone = F.col("kept_key").isNull()
    return dealt.join(several.select("*", part), ["text_key", "part"], "left").select(
        "doc_id",
        "text_key",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("bigint").alias("class_size"),
        F.coalesce("kept_key", "text_key").alias("kept_key"),
    )


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``class_size`` of every document.

    Documents with the same text, or linked by a chain of texts that are 0.8 similar or more,
    share a class, named by its smallest ``doc_id``. ASCII case and white space don't count.
    A NULL, empty or white-space text has no shingle and is a class of its own; a text of
    fewer than five words is one shingle. Repeated rows of one id are in one class, and a class
    whose ids are all NULL has a NULL name. Other columns are ignored.
    """
    return _classed(docs).select("doc_id", "class_id", "class_size")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class, that of the smallest id; every column stays.

    An id with several texts keeps those that stand for their class. Of rows that repeat both id
    and text, one stays. Documents without words are no copies of each other, but for such repeats.
    """
    rows = _classed(docs).withColumn("stands", F.expr("doc_id <=> class_id and text_key = kept_key"))
    rows = rows.groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"), F.any_value("stands").alias("stands"))
    marked = rows.filter("rows > 1 or not stands").selectExpr("doc_id as _id", "text_key as _key", "stands").checkpoint()
    same = docs["doc_id"].eqNullSafe(marked["_id"]) & (F.xxhash64(docs["text"]) == marked["_key"])
    single = docs.join(marked, same, "left_anti")
    repeated = docs.join(marked.filter("stands"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated)
