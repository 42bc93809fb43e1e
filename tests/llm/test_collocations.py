"""Phrases that belong together, against plain counting in Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from reelmart.llm import collocations
from reelmart.llm.jobs import read
from tests.conftest import data_dir

UPPER_TO_LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def counted_plainly(rows, minimum=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(UPPER_TO_LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(zip(*[words[i:] for i in range(size)]))
    result = []
    for lang, of in counts.items():
        longer = Counter()
        for phrase, a in of.items():
            if len(phrase) == 3 and a >= minimum:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], a)
        found = []
        for phrase, a in of.items():
            if len(phrase) > 1 and a >= minimum and not (longer[phrase] and 100 * longer[phrase] >= 50 * a):
                cuts = [(phrase[:k], phrase[k:]) for k in range(1, len(phrase))]
                score, k = min((10**6 * a * a // (of[one] * of[rest]), k) for k, (one, rest) in enumerate(cuts))
                found.append((-score, -a, " ".join(phrase).encode(), of[cuts[k][0]], of[cuts[k][1]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equals_plain_counting(spark, name):
    docs = read(spark, data_dir(name), "documents")
    expected = counted_plainly([(row.lang, row.text) for row in docs.select("lang", "text").collect()])
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == expected


def test_phrases_that_the_sample_misses_are_still_found(spark, monkeypatch):
    chance = random.Random(5)
    words = ["Ab", "b", "ç", "d", "e f", "g"]
    rows = [(chance.choice(["en", "und", None]), chance.choice([" ", "\t", ", ", "  "]).join(chance.choices(words, k=9))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("en", " \t,;"), (None, "b b b b b b b b b b b b b\rb b")]
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, text string, phrase int, n int")
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", 0.0)
    monkeypatch.setattr(collocations, "SLICE", 64)
    assert sorted(map(tuple, collocations.collocations(docs, top=7).collect())) == counted_plainly(rows, top=7)


def test_nothing_to_count(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
