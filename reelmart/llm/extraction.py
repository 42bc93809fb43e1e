"""Main text of web pages: the article without menus, notices, adverts, forms or comments."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.block_labeller import Labeller, fitted, vectors
from reelmart.llm.html_blocks import leaf_blocks

PAGES_TOGETHER = 200


def main_texts(pages: list[str], labeller: Labeller) -> list[str]:
    """The main text of each page: its labelled blocks in order, joined by one space."""
    blocks = [leaf_blocks(html) for html in pages]
    labels = labeller.label([vectors(found) for found in blocks])
    return [" ".join(b.text for b, is_main in zip(found, kept) if is_main) for found, kept in zip(blocks, labels)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (characters of the text) for every page.

    Reads the whole ``html``; character references are decoded and white space inside a block
    becomes one space. A NULL, empty or text-free page has an empty text. Other columns are
    ignored, repeated rows are read one by one, and an empty table gives no rows.
    """
    labeller = fitted()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, PAGES_TOGETHER):
                batch = whole.slice(first, PAGES_TOGETHER)
                texts = main_texts(batch.column(2).to_pylist(), labeller)
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    html = F.coalesce("html", F.lit("")).alias("html")
    texts = pages.select("page_id", "url", html).mapInArrow(run, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
