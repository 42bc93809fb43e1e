"""Chat formatting: one training string per conversation, with the spans that carry loss.

Turns are collected per conversation, sorted, merged where one role speaks several times in
a row, and concatenated with control strings around them. All steps are Spark expressions.

Format: ``<|turn|>role<|text|>first text<|more|>second text<|end|>`` for each run of turns of
one role. Every control string starts with ``<|``; inside roles and texts a backslash is
doubled and ``<|`` becomes ``<\\|``, so a text can never act as a control string and
:func:`read_conversations` restores every turn exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"
OPENER, ESCAPED_OPENER = "<|", "<\\|"


def _replace(value: Column, old: str, new: str) -> Column:
    return F.replace(value, F.lit(old), F.lit(new))


def escape(value: Column) -> Column:
    return _replace(_replace(value, "\\", "\\\\"), OPENER, ESCAPED_OPENER)


def unescape(value: Column) -> Column:
    return _replace(_replace(value, ESCAPED_OPENER, OPENER), "\\\\", "\\")


def _split(value: Column, control: str) -> Column:
    return F.split(value, control.replace("|", "\\|"))


def format_conversations(turns: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: the ``formatted`` string and its ``loss_spans``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored. Rows are
    ordered by turn, then role and text; repeated rows stay separate turns. A NULL role or
    text counts as empty, NULL turns come first, and a NULL ``conv_id`` is one conversation.
    ``loss_spans`` lists (start, length) in characters of the escaped texts of ``loss_role``.
    A conversation is one training string, so its turns meet in one row.
    """
    turn = F.struct(
        F.col("turn"),
        escape(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text"),
    )
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Where each run of one role starts (from 0), with the end of the last run appended.
    starts = F.expr(
        "filter(sequence(0, size(turns)), i -> i = 0 or i = size(turns) or turns[i].role != turns[i - 1].role)"
    )
    merged = F.expr(
        "transform(slice(starts, 1, size(starts) - 1), (s, k) -> struct(turns[s].role as role, "
        "transform(slice(turns, s + 1, starts[k + 1] - s), t -> t.text) as texts))"
    )
    runs = collected.withColumn("starts", starts).select("conv_id", merged.alias("runs"))

    def pieces(run: Column) -> Column:
        head = F.struct(F.concat(F.lit(TURN), run["role"], F.lit(TEXT)).alias("text"), F.lit(False).alias("loss"))
        texts = F.transform(
            run["texts"],
            lambda text, i: F.array(
                F.struct(F.when(i > 0, MORE).otherwise("").alias("text"), F.lit(False).alias("loss")),
                F.struct(text.alias("text"), (run["role"] == escape(F.lit(loss_role))).alias("loss")),
            ),
        )
        tail = F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))
        return F.concat(F.array(head), F.flatten(texts), F.array(tail))

    laid = runs.select("conv_id", F.flatten(F.transform("runs", pieces)).alias("pieces"))
    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def advance(state: Column, piece: Column) -> Column:
        length = F.char_length(piece["text"])
        span = F.struct(state["at"].alias("start"), length.alias("length"))
        return F.struct(
            (state["at"] + length).alias("at"),
            F.when(piece["loss"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return laid.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
        F.aggregate("pieces", nothing, advance, lambda state: state["spans"]).alias("loss_spans"),
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The turns (role, text) and the unescaped text under the loss spans, read from the strings."""

    def turns_of(run: Column) -> Column:
        parts = _split(run, TEXT)
        body = F.substring(parts[1], F.lit(1), F.char_length(parts[1]) - len(END))
        return F.transform(
            _split(body, MORE), lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text"))
        )

    runs = _split(F.col("formatted"), TURN)
    turns = F.flatten(F.transform(F.slice(runs, F.lit(2), F.size(runs) - 1), turns_of))
    learned = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))
    )
    return formatted.select("*", turns.alias("turns"), F.array_join(learned, "").alias("loss_text"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what the formatted strings hold, for comparing two runs."""
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(formatted).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )
