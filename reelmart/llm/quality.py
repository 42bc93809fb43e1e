"""Document quality rules, kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit
per failed rule, so a policy (a named set of rules) is a bit mask: applying another version,
or asking what a single rule costs, reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

#: Each rule with the condition under which a document fails it. The order fixes the bits:
#: append new rules, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

BASE_RULES = ("few_words", "repeated_phrases")

#: Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "v1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def measure_text(text: str) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text.

    Words are runs of characters other than ASCII white space. A repeated word lies in a
    three-word window that the text holds at least twice; a duplicate line has a word and
    equals an earlier line; ``n_lines`` counts the lines with a word.
    """
    encoded = text.encode("utf-8", "surrogatepass")
    words = encoded.split()  # bytes split on ASCII white space alone
    spaces = sum(map(encoded.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    lines = [line for line in encoded.split(b"\n") if line and not line.isspace()]
    repeated, reached = 0, 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        for start, window in enumerate(windows):
            if counts[window] > 1:
                repeated += start + 3 - max(start, reached)
                reached = start + 3
    return (
        len(words),
        len(text) - spaces,
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
    )


def measured(rows: DataFrame) -> DataFrame:
    """Rows (``document``, ``text``) with the text replaced by its measurements; NULL has no words."""
    rows = rows.select("document", F.coalesce("text", F.lit("")).alias("text"))
    counts = [T.StructField(name, T.LongType()) for name in MEASURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure_text(text.as_py()) for text in batch.column(1)]
            columns = [pa.array(values, pa.int64()) for values in zip(*found)] or [pa.array([], pa.int64())] * len(MEASURES)
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["document", *MEASURES])

    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    measurements = rows.mapInArrow(run, T.StructType([rows.schema["document"], *counts]))
    return measurements.withColumn("failed", sum(bits[1:], bits[0]).cast("bigint"))


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the measurements and ``failed``, one bit per failed rule.

    Takes ``doc_id`` and ``text``; other columns are ignored. Repeated rows each get a row and an
    empty table gives none. A text without words fails ``few_words`` and no other rule.
    """
    return measured(docs.select(F.col("doc_id").alias("document"), "text")).withColumnRenamed("document", "doc_id")


def fails(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails any of ``rules``."""
    return F.col("failed").bitwiseAND(F.lit(mask(rules))) != 0


def ablations(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy: documents failing it, and those that it alone rejects."""
    rules = POLICIES[policy]
    failed = F.col("failed").bitwiseAND(F.lit(mask(rules)))
    counts = []
    for rule in rules:
        bit = mask((rule,))
        counts += [
            F.count_if(failed.bitwiseAND(F.lit(bit)) != 0).alias(f"{rule}_all"),
            F.count_if(failed == bit).alias(f"{rule}_only"),
        ]
    totals = entries.agg(*counts)
    each = [
        F.struct(F.lit(r).alias("rule"), F.col(f"{r}_all").alias("failed"), F.col(f"{r}_only").alias("only_this_rule"))
        for r in rules
    ]
    return totals.select(F.inline(F.array(*each)))


def verdicts(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept`` under ``policy`` (which adds to the base rules)."""
    return ledger(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails(BASE_RULES).alias("base_failed"),
        (~fails(BASE_RULES + POLICIES[policy])).alias("kept"),
        "failed",
    )


def accepted(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that pass ``policy`` and the base rules, with all their columns."""
    rows = measured(docs.select(F.struct("*").alias("document"), "text"))
    return rows.filter(~fails(BASE_RULES + POLICIES[policy])).select("document.*")
