"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form. A word can reveal
such a value without being one: the name that always stands next to the same number. How much a
word tells about a value is measured over the whole corpus as in information theory: the value
carries ``-log p(value)`` of information, the word discloses their pointwise mutual information of
it. Words that disclose most of it are removed, words that disclose much are generalised, wherever
they occur. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.session import work_location

# Possessive quantifiers and the look-behinds only keep the search linear; they match the same.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
WORD = r"\p{L}+"

#: Words on each side of a value that count as standing next to it.
NEIGHBOURS = 8
#: Documents that must show a word next to the same value before it can disclose it.
SUPPORT = 3
#: Shares of a value's information from which a word is generalised or removed.
GENERALISE, REMOVE = 0.75, 0.9
#: Hash values of the tables that are sent to every task: never more than 2**20 numbers.
SLOTS = 1 << 20

ACTIONS = {"generalised": 5, "removed": 6}
ORDER = {kind: place for place, kind in enumerate(PATTERNS, 1)} | ACTIONS
DOCUMENT = ["id", "text_key"]


def _documents(docs: DataFrame, id_column: str) -> DataFrame:
    """Ids with their texts; a hash of the text tells the rows of a repeated id apart."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def _slot(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(SLOTS))


def _maybe_in(rows: DataFrame, value: str, keys: DataFrame) -> DataFrame:
    """``rows`` whose ``value`` may be among ``keys``: all that are, and a few others."""
    slots = keys.select(_slot(F.col(value)).alias("slot")).distinct()
    return rows.join(F.broadcast(slots), _slot(F.col(value)) == F.col("slot"), "left_semi")


def _place(rows: DataFrame) -> DataFrame:
    """One row per match of ``pattern`` in ``text``, with its place, value and the text around it.

    ``rows`` has ``id``, ``text_key``, ``text``, ``kind``, ``pattern`` and ``values`` (all matches).
    Places are in code points, the end exclusive. Repeated rows give one set of matches.
    """
    between = F.split("text", F.col("pattern"), -1)
    parts = rows.where(F.size("values") > 0).select(*DOCUMENT, "kind", "values", between.alias("between"))
    following = F.slice("between", 2, F.size("between"))
    matches = parts.select(
        *DOCUMENT, "kind", F.posexplode(F.arrays_zip("values", "between", following.alias("following")))
    ).where("col.values is not null")
    lengths = F.char_length("col.between") + F.char_length("col.values")
    matches = matches.select(
        *DOCUMENT,
        "kind",
        F.col("pos"),
        F.col("col.values").alias("value"),
        lengths.cast("long").alias("length"),
        F.concat_ws(
            " ",
            F.substring_index("col.between", " ", -NEIGHBOURS - 1),
            F.substring_index("col.following", " ", NEIGHBOURS + 1),
        ).alias("around"),
    )
    keys = [*DOCUMENT, "kind"]
    single = matches.repartition(*keys).dropDuplicates([*keys, "pos"])
    so_far = Window.partitionBy(*keys).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = single.withColumn("end", F.sum("length").over(so_far))
    return placed.select(*keys, (F.col("end") - F.char_length("value")).alias("start"), "end", "value", "around")


def base_values(documents: DataFrame) -> DataFrame:
    """Every e-mail address, IP address, card and phone number, leftmost first and without overlaps."""
    kinds = [
        F.struct(F.lit(kind).alias("kind"), F.lit(p).alias("pattern"), F.regexp_extract_all("text", F.lit(p), 0).alias("values"))
        for kind, p in PATTERNS.items()
    ]
    found = _place(documents.select("*", F.inline(F.array(*kinds))))
    digits = F.regexp_replace("value", "[^0-9]", "")
    count = F.length(digits)
    valid = (
        F.when(F.col("kind") == "ip", F.col("value").rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"))
        .when(F.col("kind") == "card", F.when(count.between(14, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .when(F.col("kind") == "phone", count.between(10, 15))
        .otherwise(True)
    )
    return found.where(valid)


def _disclosure() -> Column:
    """The share of a value's information that a word next to it tells; NULL where every document has the value."""
    information = F.log(F.col("total") / F.col("of_value"))
    told = F.log(F.col("total") * F.col("together") / (F.col("of_word") * F.col("of_value")))
    return F.when(information > 0, told / information)


def disclosing_words(documents: DataFrame, values: DataFrame) -> DataFrame:
    """Words that tell at least ``GENERALISE`` of the information in some value: ``word``, ``disclosure``, ``action``.

    A word next to a value in n of the N documents, that occurs in w and whose value occurs in v,
    discloses ``log(N * n / (w * v)) / log(N / v)`` of it: all of it if the word occurs nowhere else.
    """
    around = F.regexp_replace("around", PATTERNS["email"], " ")
    words = F.explode(F.array_distinct(F.regexp_extract_all(around, F.lit(WORD), 0)))
    nearby = values.select(*DOCUMENT, "kind", "value", words.alias("word")).where(F.length("word") > 2).distinct()
    pairs = nearby.groupBy("kind", "value", "word").agg(F.count("*").alias("together")).where(F.col("together") >= SUPPORT)
    of_value = values.select(*DOCUMENT, "kind", "value").distinct().groupBy("kind", "value").agg(F.count("*").alias("of_value"))
    # A word occurs at least as often as it stands near values, which rules common words out early.
    near_any = nearby.select(*DOCUMENT, "word").distinct().groupBy("word").agg(F.count("*").alias("of_word"))
    total = F.broadcast(documents.agg(F.count("*").alias("total")))  # one row
    possible = pairs.join(of_value, ["kind", "value"]).join(near_any, "word").join(total)
    location = work_location(documents.sparkSession, "words-near-values")
    possible.where(_disclosure() >= GENERALISE).drop("of_word").write.parquet(location)
    pairs = documents.sparkSession.read.parquet(location)
    of_word = _maybe_in(_words(documents), "word", pairs).groupBy("word").agg(F.count("*").alias("of_word"))
    strongest = pairs.join(of_word, "word").groupBy("word").agg(F.max(_disclosure()).alias("disclosure"))
    action = F.when(F.col("disclosure") >= REMOVE, "removed").otherwise("generalised")
    return strongest.where(F.col("disclosure") >= GENERALISE).withColumn("action", action)


def _words(documents: DataFrame) -> DataFrame:
    """Each distinct word of each document."""
    return documents.select(*DOCUMENT, F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), 0))).alias("word"))


def _place_words(documents: DataFrame, words: DataFrame) -> DataFrame:
    """Every occurrence of the disclosing ``words`` in any document."""
    spark = documents.sparkSession
    holding = _maybe_in(_words(documents), "word", words).join(words, "word")
    location = work_location(spark, "documents-with-disclosing-words")
    holding.groupBy(*DOCUMENT, F.col("action").alias("kind")).agg(F.collect_set("word").alias("words")).write.parquet(location)
    holding = spark.read.parquet(location)
    # Only texts that hold such a word are passed on; words are letters only and need no escapes.
    texts = _maybe_in(documents, "text_key", holding).withColumnsRenamed({"id": "_id", "text_key": "_key"})
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    rows = holding.join(texts, same).withColumn("pattern", pattern)
    return _place(rows.withColumn("values", F.regexp_extract_all("text", F.col("pattern"), 0)))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``id``, ``text_key``, ``kind``, ``start``, ``end`` and ``value`` of everything to protect in ``docs``.

    Kinds are those of ``PATTERNS``, and ``generalised`` or ``removed`` for words that disclose such
    values. These words don't overlap the values themselves.
    """
    spark = docs.sparkSession
    documents = _documents(docs, id_column)
    location = work_location(spark, "personal-values")
    base_values(documents).write.parquet(location)
    values = spark.read.parquet(location)
    location = work_location(spark, "disclosing-words")
    disclosing_words(documents, values).write.parquet(location)
    words = _place_words(documents, spark.read.parquet(location))
    spans = values.drop("around").unionByName(words.drop("around"))
    is_value = F.col("kind").isin(*PATTERNS)
    # Frames that only grow: each takes one step a row.
    document, so_far = Window.partitionBy(*DOCUMENT), (Window.unboundedPreceding, -1)
    forward = document.orderBy("start", F.when(is_value, 0).otherwise(1)).rowsBetween(*so_far)
    backward = document.orderBy(F.desc("start"), F.when(is_value, 1).otherwise(0)).rowsBetween(*so_far)
    before = F.max(F.when(is_value, F.col("end"))).over(forward)
    after = F.min(F.when(is_value, F.col("start"))).over(backward)
    covered = (F.coalesce(before, F.lit(0)) > F.col("start")) | F.coalesce(after < F.col("end"), F.lit(False))
    return spans.withColumn("covered", covered & ~is_value).where("not covered").drop("covered")


def _by_document(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Every row of ``documents`` with the columns that ``found`` has for it, if any."""
    found = found.withColumnsRenamed({"id": "_id", "text_key": "_key"})
    same = documents["id"].eqNullSafe(found["_id"]) & (documents["text_key"] == found["_key"])
    return documents.join(found, same, "left").drop("_id", "_key", "text_key")


def personal_data_report(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document: how many values of each kind it holds, and where they stand.

    ``spans`` lists ``kind:start:end`` in code points (end exclusive) by start, then in the order of
    the kinds; ``base_sha256`` is the digest of the same list without disclosing words.

    A NULL text is empty and an empty text has no spans. Repeated rows each get a row, ids may be
    NULL or stand for several texts, and other columns are ignored.
    """
    order = F.create_map(*[F.lit(value) for pair in ORDER.items() for value in pair])[F.col("kind")]
    span = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("text"))
    is_value = F.col("kind").isin(*PATTERNS)
    listed = find_personal_data(docs, id_column).groupBy(*DOCUMENT).agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in ORDER],
        F.array_sort(F.collect_list(F.when(is_value, span))).alias("base"),
        F.array_sort(F.collect_list(span)).alias("all"),
    )
    counts = [F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in ORDER]
    joined = {name: F.coalesce(F.array_join(f"{name}.text", ","), F.lit("")) for name in ("base", "all")}
    return _by_document(_documents(docs, id_column).drop("text"), listed).select(
        F.col("id").alias(id_column),
        *counts[: len(PATTERNS)],
        F.sha2(joined["base"], 256).alias("base_sha256"),
        joined["all"].alias("spans"),
        *counts[len(PATTERNS) :],
    )


def sanitise(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``id_column`` and ``text`` with everything found by :func:`find_personal_data` taken out.

    Values become ``[EMAIL]``, ``[IP]``, ``[CARD]`` and ``[PHONE]``, generalised words ``[NAME]`` (with a
    capital) or ``[WORD]``, removed words nothing. A value is replaced wherever the document has it.
    """
    kind = F.when(F.col("kind") != "generalised", F.upper("kind")).when(F.col("value").rlike(r"^\p{Lu}"), "NAME").otherwise("WORD")
    # Longer values go first, so that none is cut by a shorter one inside it.
    value = F.struct((-F.char_length("value")).alias("order"), "value")
    found = find_personal_data(docs, id_column).withColumn("label", kind)
    labels = [*[name.upper() for name in PATTERNS], "NAME", "WORD", "REMOVED"]
    sorted_values = [F.array_sort(F.collect_set(F.when(F.col("label") == label, value)))["value"].alias(label) for label in labels]
    rows = _by_document(_documents(docs, id_column), found.groupBy(*DOCUMENT).agg(*sorted_values))
    text = F.col("text")
    for label in labels:
        choices = F.array_join(F.transform(label, lambda v: F.concat(F.lit(r"\Q"), v, F.lit(r"\E"))), "|")
        whole = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), choices, F.lit(r")(?![\p{L}\p{N}])"))
        mark = "" if label == "REMOVED" else f"[{label}]"
        text = F.when(F.size(label) > 0, F.regexp_replace(text, whole, F.lit(mark))).otherwise(text)
    return rows.select(F.col("id").alias(id_column), text.alias("text"))
