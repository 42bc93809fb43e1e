"""Personal data spans against plain regular expressions, and words that disclose values. All values are made up."""

from __future__ import annotations

import hashlib
import random
import re

from reelmart.llm.jobs import read
from reelmart.llm.personal_data import personal_data_report, sanitise
from tests.conftest import data_dir

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return True


def found_plainly(text: str | None) -> list[str]:
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text or ""):
            if _valid(kind, match.group()):
                found.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return [span for *_, span in sorted(found)]


def check(frame):
    texts = sorted((row.doc_id is None, row.doc_id, found_plainly(row.text)) for row in frame.select("doc_id", "text").collect())
    got = sorted((row.doc_id is None, row.doc_id, row) for row in personal_data_report(frame).collect())
    assert [row.base_sha256 for *_, row in got] == [hashlib.sha256(",".join(spans).encode()).hexdigest() for *_, spans in texts]
    for (*_, row), (*_, spans) in zip(got, texts):
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(kind) for s in spans) for kind in PLAIN]


def test_tables(spark):
    check(read(spark, data_dir("sf0.001"), "documents"))
    check(read(spark, data_dir("odd"), "documents").dropDuplicates(["doc_id"]))


def test_random_texts(spark):
    chance = random.Random(8)
    pieces = ["a", "b_c", "@", ".", "..", "-", " ", "1", "4111 1111-1111 1111", "255", "0256", "+4", "(0)", "é", "😀", "12", "\n", "+", "x@y.z"]
    rows = [(i, "".join(chance.choices(pieces, k=chance.randrange(30)))) for i in range(4000)]
    rows += [(5000, None), (5001, ""), (None, "me@a.b 1.2.3.4")]
    check(spark.createDataFrame([(*row, "x", 3) for row in rows], "doc_id int, text string, kind string, start int"))


def test_long_runs_take_linear_time(spark):
    run = 300_000
    texts = ["1" * run, "a" * run, "1.1" * run, "+1" + "-" * run, "a@b.c " * 20_000, "1 " * run, "@a" * run, "\N{GRINNING FACE}" * 1000 + "+1 234 567 8901"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {row.doc_id: row for row in personal_data_report(frame).collect()}
    assert found[4].n_email == 20_000 and found[4].spans.endswith("email:119994:119999")
    assert found[7].spans == "phone:1000:1015"


def _letters(chance: random.Random) -> str:
    return " ".join("".join(chance.choices("abcdefghij", k=3)) for _ in range(20))


def test_a_name_that_always_stands_by_a_number_is_protected_everywhere(spark):
    chance = random.Random(2)
    rows = [(i, f"{_letters(chance)} Zora +1 234 567 8901 {_letters(chance)}") for i in range(20)]
    rows += [(i, f"{_letters(chance)} Quill +1 234 567 8901 {_letters(chance)}") for i in range(20, 30)]
    rows += [(i, f"{_letters(chance)} Quill {_letters(chance)}") for i in range(30, 50)]
    rows += [(50, "Ask Zora, not Zorane."), (50, "Ask Zora, not Zorane."), (50, "zora")]
    rows += [(i, _letters(chance)) for i in range(51, 4000)]
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    report = personal_data_report(frame)
    assert report.count() == len(rows)
    assert sorted(row.spans for row in report.where("doc_id = 50").collect()) == ["", "removed:4:8", "removed:4:8"]
    assert {row.spans for row in report.where("doc_id between 30 and 49").collect()} == {"generalised:80:85"}
    assert report.where("doc_id > 50 and spans != ''").count() == 0
    clean = {row.doc_id: row.text for row in sanitise(frame.where("doc_id != 50 or text like 'Ask%'")).collect()}
    assert clean[50] == "Ask , not Zorane." and "[PHONE]" in clean[0] and "8901" not in clean[0]
    assert "[NAME]" in clean[30] and "Quill" not in clean[30]


def test_no_documents(spark):
    assert personal_data_report(spark.createDataFrame([], "doc_id int, text string")).count() == 0
