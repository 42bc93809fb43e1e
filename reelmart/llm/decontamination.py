"""Find benchmark items inside documents, also when a copy was lightly edited.

Every run of as many words as an item has is a window, and its similarity to the item is that
of their five-word shingles, weighted by how often each occurs. A window of similarity 0.8 holds
at least that share of the item's shingles, so it has one of any fifth of them: the fifth that
the fewest items share is looked up in every document. For each document and item that meet
there, the similarity of all windows comes from one pass over the shingles they have in common,
so no window is missed, however a copy was edited.

Documents are scanned once for each block of items, so what a task holds is bounded however
many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from reelmart.llm.words import Words, slices, text_bytes

SHINGLE = 5
SIMILARITY = 0.8
ITEMS_PER_SCAN = 4096
#: Lowest bits of a shingle by which most of the others are told apart without a search.
MARKED_BITS = np.uint64((1 << 20) - 1)


def best_window(document: np.ndarray, shingles: np.ndarray, counts: np.ndarray) -> tuple[float, int]:
    """The highest similarity of a window of the document to an item, and the window's first word.

    ``document`` has the document's shingles in order, ``shingles`` the item's distinct ones in
    ascending order and ``counts`` how often it has each. Windows may reach over either end of
    the document; of equally similar ones the first counts.
    """
    size = int(counts.sum())
    which = np.minimum(np.searchsorted(shingles, document), len(shingles) - 1)
    at = np.flatnonzero(shingles[which] == document)
    if len(at) < SIMILARITY * size:
        return 0.0, 0
    # The n-th occurrence counts in windows that begin after the one as many before it as the item has.
    order = np.argsort(which[at], kind="stable")
    at, which = at[order], which[at][order]
    earlier = np.arange(len(at)) - counts[which]
    same = (earlier >= 0) & (which[earlier] == which)
    after = np.where(same, at[earlier] + 1, at - size + 1)
    # Window w begins at shingle w - size + 1, so that the first holds one shingle of the document.
    steps = np.zeros(len(document) + size, np.int64)
    np.add.at(steps, np.maximum(after, at - size + 1) + size - 1, 1)
    np.add.at(steps, at + size, -1)
    common = np.cumsum(steps)[:-1]
    begins = np.arange(len(common)) - size + 1
    held = np.minimum(begins + size, len(document)) - np.maximum(begins, 0)
    similarity = common / (size + held - common)
    best = int(similarity.argmax())
    return float(similarity[best]), max(int(begins[best]), 0)


@dataclass
class Items:
    """A bounded block of benchmark items, with the shingles by which each is looked up."""

    ids: list
    shingles: list[tuple[np.ndarray, np.ndarray]]  # distinct ones in ascending order, and their counts
    telling: np.ndarray  # in ascending order, once for each item
    telling_item: np.ndarray
    marked: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Items:
        words = Words.of(*text_bytes(pa.array(texts, pa.string())))
        hashes, first = words.shingles(SHINGLE)
        long = np.diff(words.first) >= SHINGLE
        each = [np.unique(hashes[a:b] if kept else hashes[:0], return_counts=True) for a, b, kept in zip(first, first[1:], long)]
        held = np.concatenate([np.empty(0, np.uint64), *(shingles for shingles, _ in each)])
        _, which, sharing = np.unique(held, return_inverse=True, return_counts=True)
        sharing = np.split(sharing[which], np.cumsum([len(shingles) for shingles, _ in each]))
        telling, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for item, ((shingles, counts), shared) in enumerate(zip(each, sharing)):
            order = np.argsort(shared, kind="stable")
            before = np.cumsum(counts[order]) - counts[order]
            # Without all of these, less than the needed share is left.
            telling.append(shingles[order][before <= (1 - SIMILARITY) * counts.sum() + 1e-6])
            owners.append(np.full(len(telling[-1]), item))
        keys, items = np.concatenate(telling), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        marked = np.zeros(int(MARKED_BITS) + 1, bool)
        marked[keys & MARKED_BITS] = True
        return cls(ids, each, keys[order], items[order], marked)

    def matches(self, words: Words) -> Iterator[tuple[int, int, float, int]]:
        """(document, item, similarity, first word) of the best window for each document and item."""
        shingles, first = words.shingles(SHINGLE)
        at = np.flatnonzero(self.marked[shingles & MARKED_BITS])
        start, end = (np.searchsorted(self.telling, shingles[at], side=side) for side in ("left", "right"))
        documents = np.searchsorted(first, at, side="right") - 1
        met = {(d, a, b) for d, a, b in zip(documents.tolist(), start.tolist(), end.tolist()) if a < b}
        for document, item in sorted({(d, item) for d, a, b in met for item in self.telling_item[a:b].tolist()}):
            if words.first[document + 1] - words.first[document] >= SHINGLE:
                score, begin = best_window(shingles[first[document] : first[document + 1]], *self.shingles[item])
                if score >= SIMILARITY:
                    yield document, item, score, begin


def item_blocks(items: DataFrame) -> Iterator[Items]:
    """The distinct items in blocks of about ``ITEMS_PER_SCAN``, read to the driver one block at a time."""
    items = items.select("item_id", "text").distinct()
    blocks = -(-items.count() // ITEMS_PER_SCAN)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks or 1))
    for number in range(blocks):
        rows = items.filter(block == number).orderBy("item_id", "text").collect()
        yield Items.of([r.item_id for r in rows], [r.text for r in rows])


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds at a similarity of 0.8 or more.

    Returns ``doc_id``, ``item_id``, ``similarity`` and ``first_word``, the position of the best
    window in the whole text. Clean documents have no row. Items of fewer than five words have
    no shingle to compare and match nothing; NULL texts count as empty; a repeated document is
    reported for each of its rows, a repeated item once. Other columns are ignored.
    """
    kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {kind}, item_id {item_kind}, similarity double, first_word bigint"
    item_type = to_arrow_type(items.schema["item_id"].dataType)
    found = docs.sparkSession.createDataFrame([], schema)

    def scan(block: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item_ids = pa.array(block.ids, item_type)
            for batch in batches:
                data, offsets = text_bytes(batch.column(1))
                rows = []
                for first, last in slices(offsets):
                    words = Words.of(data, offsets[first : last + 1])
                    rows += [(first + document, *match) for document, *match in block.matches(words)]
                at, which, scores, starts = map(list, zip(*rows)) if rows else ([], [], [], [])
                columns = [
                    batch.column(0).take(pa.array(at, pa.int64())),
                    item_ids.take(pa.array(which, pa.int64())),
                    pa.array(scores, pa.float64()),
                    pa.array(starts, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "similarity", "first_word"])

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    for block in item_blocks(items):
        found = found.unionByName(scan(block))
    return found


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; every column stays."""
    held = find_items(docs, items).select("doc_id").distinct()
    return docs.join(held, docs["doc_id"].eqNullSafe(held["doc_id"]), "left_anti")
