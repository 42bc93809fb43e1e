"""Licence scans: which licence covers each file, by its own text or by its directory.

Lines, header blocks and whole texts are compared with licence templates by the cosine of their
TF-IDF vectors. A header block is a run of lines with words in them, or of comment lines, so a
notice of several lines counts by itself however much code follows it; so does each sentence. Terms are weighted by how many files hold them, counted over all files. A vector can
only reach the threshold if it shares one of the heaviest terms of a template, so only parts
with such a term are scored. SPDX tags, licence titles and reserved
rights have a fixed form and are read by patterns. Files without a licence of their own take that of the nearest
directory above them that has a licence file. Everything is DataFrame expressions and joins.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 0.7
#: File names that state the licence of their directory.
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)(\.\w+)?$"

#: The words by which public licences are stated, by SPDX identifier.
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
        "(at your option) any later version.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

#: The licence of a file that reserves all rights and states no other; it is inherited like any other.
RESERVED = "LicenseRef-All-Rights-Reserved"
#: Licences that yield to any other stated in the same file, the last first: BSD-3-Clause holds the words of BSD-2-Clause.
YIELDING = ["BSD-2-Clause", RESERVED]
#: Statements of a fixed form, by SPDX identifier.
_TITLE = r"(?im)^[^a-z0-9\n]*(?:the )?"
STATEMENTS: list[tuple[str, str]] = [
    ("Apache-2.0", _TITLE + r"apache license,?\W+version 2\.0\b"),
    ("GPL-2.0", _TITLE + r"gnu general public license,?\W+version 2\b"),
    ("GPL-3.0", _TITLE + r"gnu general public license,?\W+version 3\b"),
    ("LGPL-3.0", _TITLE + r"gnu lesser general public license,?\W+version 3\b"),
    ("MIT", _TITLE + r"mit license(?: \(mit\))?[^a-z0-9\n]*$"),
    ("MPL-2.0", _TITLE + r"mozilla public license,?\W+version 2\.0\b"),
    (RESERVED, r"(?i)\ball\s+rights\s+(?:are\s+)?reserved\b"),
]
SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t]*(\(?[\w.+-]+(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(?[\w.+-]+\)?)*\)?)"

SPLIT = "[^a-z0-9]+"
SENTENCE_END = r"(?<=[.;])"
#: Between two blocks: a line without words, also one that holds only comment marks.
BETWEEN_BLOCKS = r"\n[^A-Za-z0-9\n]*\n"
#: Neighbouring comment lines; possessive, so that long runs need no stack.
COMMENT_LINES = r"(?m)(?:^[ \t]*(?:#|//|/?\*|--|;|%)[^\n]*+\n?)++"


def _terms(text: str) -> Counter[str]:
    return Counter(t for t in re.split(SPLIT, text.lower()) if t)


def _split_terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), SPLIT), lambda t: t != "")


def _parts(text: Column) -> Column:
    """The lines, sentences and header blocks of a text, each once."""
    comments = F.regexp_extract_all(text, F.lit(COMMENT_LINES), F.lit(0))
    comment_blocks = F.flatten(F.transform(comments, lambda run: F.split(run, BETWEEN_BLOCKS)))
    sentences = F.concat(F.split(text, SENTENCE_END + r"\s+"), F.split(text, SENTENCE_END + r"[ \t]+|\n"))
    return F.array_distinct(F.concat(F.split(text, "\n"), sentences, F.split(text, BETWEEN_BLOCKS), comments, comment_blocks))


def _template_weights(files: DataFrame) -> tuple[list[tuple[int, str, str, float]], int]:
    """(number, licence, term, unit weight) of all templates, and the number of files."""
    vocabulary = sorted(set().union(*(_terms(text) for _, text in TEMPLATES)))
    known = F.array(*map(F.lit, vocabulary))
    held = files.select(F.explode(F.array_intersect(_split_terms(F.col("text")), known)).alias("term"))
    # At most one row per term of the templates.
    counts = {r.term: r["count"] for r in held.groupBy("term").count().collect()}
    total = files.count()
    weight = {t: math.log((total + 2) / (counts.get(t, 0) + 1)) for t in vocabulary}
    rows = []
    for number, (license_id, text) in enumerate(TEMPLATES):
        vector = {t: n * weight[t] for t, n in _terms(text).items()}
        norm = math.sqrt(sum(w * w for w in vector.values()))
        rows += [(number, license_id, t, w / norm) for t, w in vector.items() if norm]
    return rows, total


def _telling_terms(rows: list[tuple[int, str, str, float]]) -> list[str]:
    """Terms of which a text must hold one to reach the threshold with any template."""
    needed = set()
    for number in {row[0] for row in rows}:
        rest = 1.0
        for weight, term in sorted(((w, t) for n, _, t, w in rows if n == number), reverse=True):
            if rest < THRESHOLD**2:
                break
            needed.add(term)
            rest -= weight * weight
    return sorted(needed)


def _fixed_statements(files: DataFrame) -> DataFrame:
    """``file``, ``license`` and ``similarity`` (1) for each statement of a fixed form."""
    text = F.col("text")
    tag = F.nullif(F.regexp_extract(text, SPDX_TAG, 1), F.lit(""))
    stated = F.array(tag, *(F.when(text.rlike(pattern), F.lit(name)) for name, pattern in STATEMENTS))
    found = files.filter(text.rlike("(?i)license|reserved")).select("file", F.explode(F.array_compact(stated)).alias("license"))
    return found.withColumn("similarity", F.lit(1.0))


def own_licenses(files: DataFrame) -> DataFrame:
    """``file``, ``license`` and ``similarity`` for each text (``file``, ``text``) that states one."""
    rows, total = _template_weights(files)
    spark = files.sparkSession
    if not rows:
        return spark.createDataFrame([], f"file {files.schema['file'].dataType.simpleString()}, license string, similarity double")
    telling = r"(?i)(^|[^a-z0-9])(" + "|".join(_telling_terms(rows)) + r")([^a-z0-9]|$)"
    parts = F.filter(_parts(F.col("text")), lambda part: part.rlike(telling))
    units = files.filter(F.col("text").rlike(telling)).select(
        "file", F.posexplode(F.array_union(F.array("text"), parts)).alias("unit", "words")
    )
    terms = units.select("file", "unit", F.explode(_split_terms(F.col("words"))).alias("term"))
    counts = terms.groupBy("file", "unit", "term").agg(F.count("*").alias("n"))
    holders = files.select(F.explode(F.array_distinct(_split_terms(F.col("text")))).alias("term")).groupBy("term").agg(
        F.count("*").alias("holders")
    )
    weight = F.log(F.lit(total + 2.0) / (F.col("holders") + 1))
    vectors = counts.join(holders, "term").withColumn("value", F.col("n") * weight)
    norms = vectors.groupBy("file", "unit").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    templates = F.broadcast(spark.createDataFrame(rows, "template int, license string, term string, share double"))
    products = vectors.join(templates, "term").groupBy("file", "unit", "template", "license").agg(
        F.sum(F.col("value") * F.col("share")).alias("product")
    )
    similarity = F.round(F.col("product") / F.col("norm"), 6)
    scored = products.join(norms, ["file", "unit"]).withColumn("similarity", similarity).filter(F.col("similarity") >= THRESHOLD)
    stated = scored.select("file", "license", "similarity").unionByName(_fixed_statements(files))
    yields = F.array_position(F.array(*map(F.lit, YIELDING)), F.col("license")).alias("yields")
    order = F.struct(yields, (-F.col("similarity")).alias("rank"), F.col("license"))
    best = stated.groupBy("file").agg(F.min(order).alias("best"))
    return best.select("file", "best.license", (-F.col("best.rank")).alias("similarity"))


def inherited_licenses(licensed: DataFrame) -> DataFrame:
    """``directory`` and ``inherited``: the licence of the nearest licence file at or above it.

    ``licensed`` has each file's ``directory``, ``name``, ``license`` and ``similarity``.
    """
    stated = licensed.filter(F.col("license").isNotNull() & F.col("name").rlike(LICENSE_FILE))
    best = F.min(F.struct((-F.col("similarity")).alias("rank"), F.col("license"))).alias("best")
    stated = stated.groupBy(F.col("directory").alias("ancestor")).agg(best)
    parts = F.split("directory", "/")
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, F.lit(1), depth), "/").alias("ancestor")),
    )
    directories = licensed.select("directory").filter("directory is not null").distinct()
    above = directories.select("directory", F.inline(ancestors))
    return above.join(stated, "ancestor").groupBy("directory").agg(F.max_by("best.license", "depth").alias("inherited"))


def scan_licenses(files: DataFrame) -> DataFrame:
    """One row per file: ``doc_id``, ``path``, ``license``, ``found`` and ``similarity``.

    ``found`` is ``text`` for a licence stated in the file, ``directory`` for an inherited one
    and NULL for none. Takes ``doc_id``, ``path`` (parts joined by ``/``) and ``text``; other
    columns are ignored. A NULL text states nothing, a NULL path inherits nothing, and of
    equally similar templates the first licence in name order counts. Repeated rows each get
    the same result; an empty table gives no rows.
    """
    keyed = files.select("doc_id", "path", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("file"))
    own = own_licenses(keyed.select("file", "text"))
    named = keyed.select(
        "doc_id",
        "path",
        "file",
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.regexp_replace("path", "/?[^/]*$", "").alias("directory"),
    )
    licensed = named.join(own, "file", "left")
    with_directory = licensed.join(inherited_licenses(licensed), "directory", "left")
    found = F.when(F.col("license").isNotNull(), "text").when(F.col("inherited").isNotNull(), "directory")
    return with_directory.select(
        "doc_id", "path", F.coalesce("license", "inherited").alias("license"), found.alias("found"), "similarity"
    )
