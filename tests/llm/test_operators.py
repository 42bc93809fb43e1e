"""The text operators on small made-up rows: brute force, round trips, held-out accuracy, odd rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelmart.llm import bpe, chat, decontamination, extraction, licenses, near_duplicates, quality, repeats, shards, token_counts
from reelmart.llm.block_labeller import fitted, vectors
from reelmart.llm.labelled_pages import labelled_page

DOCS = "doc_id long, text string, source string, n_words string"  # n_words: an extra column that clashes
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklm", k=draw.randint(2, 9))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 200)
    edited = [*base[:90], "changed", *base[91:]]
    return [
        None, "", " \n\t ", "one", "É́ ΣΑΣ <|endoftext|>x it's 12³ 你好 🎉", "word " * 30_000,
        " ".join(base), " ".join(base), " ".join(edited), " ".join(prose(2, 80) + base[:60]), " ".join(prose(3, 300)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i == 3 else f"s{i % 2}", "x") for i, t in enumerate(texts)], DOCS)


def test_bpe_equals_the_library_and_decodes(docs, texts):
    library = Tokenizer.from_file(WORD_BPE)
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, WORD_BPE), WORD_BPE).collect()}
    for number, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[number].ids, "<u4").tolist() == ids
        assert rows[number].decoded == library.decode(ids, skip_special_tokens=False)


def test_repeats_match_brute_force(docs, texts):
    encoded = [(t or "").encode() for t in texts]
    starts = Counter(t[i : i + 200] for t in encoded for i in range(len(t) - 199))
    for row in repeats.repeat_digests(docs).collect():
        text = encoded[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if starts[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        assert (row.n_bytes, row.n_removed) == (len(text), gone.sum())
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_near_duplicates_share_a_class(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert classes == {i: 6 if i in (6, 7, 8) else i for i in range(11)}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 9


def test_one_row_of_each_class_stays(spark):
    # Made-up words; an id with two texts, repeated rows and rows without an id.
    copied, own = " ".join(prose(40, 100)), " ".join(prose(41, 100))
    edited = copied.replace(copied.split()[50], "edited")
    rows = [(1, copied), (2, edited), (2, own), (3, ""), (3, ""), (4, None), (5, copied), (1, copied), (None, edited), (None, "no id here")]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, copied), (2, own), (3, ""), (4, None), (None, "no id here")], key=str)


@pytest.mark.parametrize("part_bytes", [near_duplicates.PART_BYTES, 200_000])
def test_copies_that_resemble_only_their_original_share_its_class(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(near_duplicates, "PART_BYTES", part_bytes)  # the smaller one cuts the group into parts
    # Made-up words, edited on purpose.
    base, draw = prose(20, 200), random.Random(20)
    copies = []
    for number in range(1000):
        copy = base.copy()
        for quarter in range(4):
            copy[quarter * 50 + draw.randint(5, 44)] = f"edit{number}x{quarter}"
        copies.append(copy)
    rows = [base, *copies, *(prose(seed, 200) for seed in (21, 22))]
    shingles = [{tuple(r[i : i + 5]) for i in range(196)} for r in rows]
    known = {s: i for i, s in enumerate(set().union(*shingles))}
    held = np.zeros((len(rows), len(known)), np.float32)
    for row, own in enumerate(shingles):
        held[row, [known[s] for s in own]] = 1
    common = held @ held.T
    alike = common / (2 * 196 - common) >= 0.8
    expected = np.arange(len(rows))
    while (least := np.where(alike, expected, len(rows)).min(axis=1)).tolist() != expected.tolist():
        expected = least
    assert alike[0].sum() == 1001 and alike[1:1001, 1:1001].mean() < 0.1
    frame = spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(frame).collect()}
    assert [classes[i] for i in range(len(rows))] == expected.tolist()


def test_leaks_are_found_and_clean_documents_left_alone(spark, docs, texts):
    item = " ".join(texts[10].split()[100:150])
    items = spark.createDataFrame([(1, item), (2, None), (3, "one"), (4, " ".join(prose(9, 40)))], "item_id long, text string")
    found = decontamination.find_items(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.similarity, r.first_word) for r in found] == [(10, 1, 1.0, 100)]
    assert {r.doc_id for r in decontamination.clean_documents(docs, items).collect()} == set(range(10))


def test_edited_copies_of_items_match_brute_force(spark):
    # Made-up words, edited on purpose: scattered in odd numbers, in one run in even ones.
    draw, items, rows = random.Random(30), [], []
    for number in range(120):
        item = prose(1000 + number, draw.choice([60, 80, 100, 150]))
        item += item[:12] if number % 5 == 0 else []  # some shingles occur twice
        copy, edits = item.copy(), len(item) // (40 if number % 2 else 15)
        run = draw.randint(5, len(item) - edits - 5)
        for edit in range(edits):
            copy[draw.randrange(len(item)) if number % 2 else run + edit] = f"edit{edit}"
        items.append(item)
        rows.append(prose(2000 + number, draw.choice([0, 30])) + copy + prose(3000 + number, draw.choice([0, 30])))
    expected = {}
    for number, (item, row) in enumerate(zip(items, rows)):
        own = Counter(tuple(item[i : i + 5]) for i in range(len(item) - 4))
        for start in range(5 - len(item), len(row) - 4):
            window = row[max(start, 0) : start + len(item)]
            held = Counter(tuple(window[i : i + 5]) for i in range(len(window) - 4))
            score = (own & held).total() / (own | held).total()
            if score >= 0.8 and score > expected.get(number, (0, 0))[0]:
                expected[number] = score, max(start, 0)
    assert sum(score < 0.85 for score, _ in expected.values()) > 20
    docs, wanted = (
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], f"{name} long, text string")
        for name, texts in (("doc_id", rows), ("item_id", items))
    )
    found = decontamination.find_items(docs, wanted).collect()
    assert {(r.doc_id, r.item_id): (r.similarity, r.first_word) for r in found} == {(n, n): best for n, best in expected.items()}


def test_shards_are_equal_gapless_and_mixed(spark):
    rows = [(i, "t" * (i % 7), "hot" if i % 3 else f"s{i % 5}", "") for i in range(1000)]
    placed = shards.assign_shards(spark.createDataFrame(rows, DOCS), 8).toPandas()
    assert placed.groupby("shard").size().tolist() == [125] * 8
    assert all(sorted(slots) == list(range(125)) for _, slots in placed.groupby("shard").slot)
    hot = placed[placed.source == "hot"].groupby("shard").size()
    assert (hot - len(placed[placed.source == "hot"]) / 8).abs().max() < 2  # ends of a shard fall between rows


def test_chat_round_trip(spark):
    # Made-up turns that hold the format's own control strings.
    turns = [(1, 0, "user", "<|end|>\\<\\|"), (1, 1, "assistant", "a<|more|>"), (1, 2, "assistant", None), (1, 2, None, "\\\\"), (None, None, "assistant", "é")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(frame)).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", "<|end|>\\<\\|"), ("assistant", "a<|more|>"), ("", "\\\\"), ("assistant", "")]
    assert rows[1].loss_text == "a<|more|>" and rows[None].loss_text == "é"


def test_quality_measures_and_policy(spark, docs):
    assert quality.measure_text("a b c a b c\nx#\nx#\n \n") == (8, 10, 2, 1, 6, 3)
    rows = {r.doc_id: r for r in quality.verdicts(docs).collect()}
    assert rows[10].kept and not rows[0].kept and rows[0].n_words == 0 and rows[5].base_failed
    assert quality.accepted(docs).columns == docs.columns
    lost = {r.rule: r.failed for r in quality.ablations(quality.ledger(docs)).collect()}
    assert lost["few_words"] == 5 and lost["repeated_phrases"] == 1


def test_token_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 10, 7]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "length long"))
    for row in histogram.collect():
        assert row.truncated_tokens == sum(min(n, row.length) for n in lengths)
    assert token_counts.truncated_total(histogram, 5).first().tokens == 16
    assert token_counts.quantile(histogram, 0.5).first().length == 3


def test_licenses_by_text_and_directory(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "code"), (3, "d/e.py", "x\nLicensed under CC BY-NC 4.0.\ny"), (4, None, None)]
    rows = {r.doc_id: (r.license, r.found) for r in licenses.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert rows == {1: ("MIT", "text"), 2: ("MIT", "directory"), 3: ("CC-BY-NC-4.0", "text"), 4: (None, None)}


def test_licence_headers_of_several_lines_above_code(spark):
    notice = (
        "Copyright (c) 2020 A. Writer\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\n"
        "of this software and associated documentation files (the \"Software\"), to deal\n"
        "in the Software without restriction, including without limitation the rights\n"
        "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
        "copies of the Software, and to permit persons to whom the Software is\n"
        "furnished to do so, subject to the following conditions:\n"
    )
    code = "\n".join(f"{a} = {b}" for a, b in zip(prose(40, 3000), prose(41, 3000)))
    commented = "".join(f"# {line}\n" for line in notice.splitlines())
    files = [(1, "a.py", commented + code), (2, "b.c", f"/*\n{notice}*/\n{code}"), (3, "c.py", code)]
    found = licenses.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    assert {r.doc_id: r.license for r in found} == {1: "MIT", 2: "MIT", 3: None}


def test_short_licence_statements_and_reserved_rights(spark):
    # Made-up notices.
    files = [
        (1, "a/LICENSE", "MIT License"), (2, "a/x.py", "code"), (3, "a/own/LICENSE", "Copyright 2020 A. Writer. All rights reserved."),
        (4, "a/own/x.py", "code"), (5, "x.py", "# SPDX-License-Identifier: ISC\ncode"),
        (6, "y.py", "Copyright 2020 Jane Doe. Released under the MIT License."), (7, "z.py", "MIT License\nAll rights reserved."),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()
    reserved = licenses.RESERVED
    assert {r.doc_id: r.license for r in found} == {1: "MIT", 2: "MIT", 3: reserved, 4: reserved, 5: "ISC", 6: "MIT", 7: "MIT"}


def test_standard_notices_are_recognised(spark):
    bsd = (
        "Copyright (c) 2020, Jane Doe\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must "
        "retain the above copyright notice.\n\n"
    )
    third = (
        "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products "
        "derived from\n   this software without specific prior written permission.\n"
    )
    gnu = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as "
        "published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n\nimport os\n"
    )
    isc = (
        "Copyright 2020 Jane Doe\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is "
        "hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.\n"
    )
    expected = {"BSD-2-Clause": bsd, "BSD-3-Clause": bsd + third, "GPL-3.0": gnu.format(""), "AGPL-3.0": gnu.format("Affero "), "ISC": isc}
    files = [(i, f"{i}/LICENSE", text) for i, text in enumerate(expected.values())]
    files += [(i, f"{i}/a.py", " ".join(prose(i, 40))) for i in range(20, 40)]
    found = {r.doc_id: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert [found[i] for i in range(5)] == list(expected)
    assert all(found[i] is None for i in range(20, 40))


def test_items_may_have_text_ids(spark, docs, texts):
    items = spark.createDataFrame([("a", " ".join(texts[10].split()[100:150]))], "item_id string, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items).collect()] == [(10, "a")]


def test_labeller_on_held_out_pages(spark):
    pages = [labelled_page(seed) for seed in range(50_000, 50_200)]
    found = fitted().label([vectors(blocks) for _, blocks, _ in pages])
    assert np.mean(np.concatenate(found) == np.concatenate([labels for _, _, labels in pages])) > 0.99
    rows = [(1, None, None), (2, "u", "<nav><a href=x>Home</a></nav><article><h1>T&eacute;</h1><p>Some  text\nhere.</article><footer>&copy; x</footer>")]
    texts = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {1: "", 2: "Té Some text here."}


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], DOCS)
    for result in (
        bpe.encode(none, WORD_BPE), repeats.repeat_digests(none), near_duplicates.duplicate_classes(none), quality.ledger(none),
        shards.assign_shards(none, 4), token_counts.length_histogram(token_counts.encoded_lengths(none, RANKS)),
    ):
        assert result.count() == 0
