"""Spans of personal data equal those of plain Python; context decides about weak ones. All values are made up."""

from __future__ import annotations

import random
import re

from pulso.llm import pii

PARTS = ["a.b@c.de", "@", "x@y", "é", "😀", " ", " ", "\n", "-", ".", "+", "4111 1111 1111 1111", "4111-1111", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8",
         "+49 (30) 123-456", "+1", "555", "0", "007.8.9.10", "5500000000000004", "mail", "card", "(", ")", "%", "_"]


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple]:
    def number(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(number(v)) <= 19 and luhn(number(v))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(number(v)) <= 15)]
    return sorted((m.start(), rank, m.end()) for rank, (pattern, good) in enumerate(rules) for m in re.finditer(pattern, text) if good(m[0]))


def test_spans_equal_plain_python(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(400)]
    rows = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), kinds=pii.KINDS[:4]).collect()
    assert sum(len(r["spans"]) for r in rows) > 200
    for row in rows:
        assert [(s["start"], s["rank"], s["end"]) for s in row["spans"]] == plain_spans(row["text"]), row["text"]


def test_context_decides_about_weak_spans(spark):
    texts = ["Her SSN is 123-45-6789.", "Order part 123-45-6789.", "SSN 900-45-6789, 123-00-6789, 1123-45-6789", "SSN " + "x" * 50 + " 123-45-6789",
             "write to a@b.cd", "see a@b.cd", "", None]
    rows = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(s["kind"], round(s["score"], 2)) for s in row["spans"]] for row in rows] == [
        [("ssn", 0.55)], [], [], [], [("email", 0.95)], [("email", 0.7)], [], []]
    assert pii.personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
