"""Corpus operators on small tables built here, compared with plain Python or an exact round trip.

Texts, addresses, card and account numbers and chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulso.llm import bpe, chat, exact_dedup, licences, mixing, pii, quality, simhash, substring_dedup, url_filter

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs(spark, texts, ids=None):
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, None, "s" if i % 2 else None, None) for i, t in zip(ids, texts)], DOCS)


def words(seed: int, count: int) -> str:
    return " ".join(f"w{n}" for n in np.random.default_rng(seed).integers(0, 10**6, count))


ODD = [None, "", " \n\t", "one", "a b c d", "x" * 5000, "Ç é ́ 中文 😀 it's a,b. <|endoftext|>", words(1, 4000)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = docs(spark, ODD)
    return rows.union(rows.filter("doc_id = 4"))


@pytest.fixture(scope="module")
def none(spark):
    return docs(spark, [])


def test_exact_dedup_keeps_the_largest_id_and_reruns_agree(spark):
    batch = docs(spark, ["A b", "a B", None, "", "É", "é"])
    index = exact_dedup.new_index(spark, batch)
    first = {r["doc_id"]: r for r in index.dedupe(batch).collect()}
    assert [first[i]["keep_id"] for i in range(6)] == [1, 1, 3, 3, 4, 5] and first[0]["group_size"] == 2
    assert first[0]["text_sha256"] == hashlib.sha256(b"a b").hexdigest()
    assert {r["doc_id"]: r for r in index.dedupe(batch).collect()} == first
    later = {r["doc_id"]: r["kept"] for r in index.dedupe(docs(spark, ["a b", "new"], [90, 91])).collect()}
    assert later == {90: False, 91: True}


def test_stages_keep_columns_and_one_row_of_each(spark, odd, none):
    kept = exact_dedup.drop_copies(odd, exact_dedup.new_index(spark, odd))
    assert kept.columns == odd.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 7]
    for empty in (exact_dedup.drop_copies(none, exact_dedup.new_index(spark, none)), simhash.drop_near_copies(spark, none),
                  mixing.take_mix(spark, none), quality.good_documents(none, [])):
        assert empty.columns == none.columns and empty.count() == 0


def test_personal_data(spark):
    text = "É mail a.b@c.de-f_g@h.io ip 1.2.3.255 1.2.3.256 card 4111 1111 1111 1111 or 4111111111111112, +1 (212) 555-0100; GB82 WEST 1234 5698 7654 32"
    spans = pii.personal_data(docs(spark, [text, None])).orderBy("doc_id").collect()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in spans[0]["spans"]] == [
        ("email", "a.b@c.de-f"), ("email", "_g@h.io"), ("ip", "1.2.3.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0100"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert spans[1]["spans"] == []
    assert pii.personal_data(docs(spark, ["7" * 200000 + "@" * 9])).select(F.size("spans")).first()[0] == 0


def test_account_numbers_end_where_their_country_says(spark):
    numbers = ["BE68539007547034", "ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "NO93 8601 1117 947", "MT84MALT011000012345MTLCAST001S"]
    texts = [f"IBAN {n} BIC GKCCBEBB" for n in numbers] + [" ".join(numbers), f"REF 12 AB12 CDEF 3456 {numbers[0]}", "BE68539007547035 BIC", "BE685390075470341"]
    rows = pii.personal_data(docs(spark, texts)).orderBy("doc_id").collect()
    found = [[r["text"][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "iban"] for r in rows]
    assert found == [[n] for n in numbers] + [numbers, [numbers[0]], [], []]


def test_bpe_equals_the_tokenizer(spark, odd, none):
    known = bpe.tokenizer(None)
    texts = dict(enumerate(ODD))
    rows = bpe.encode_documents(odd).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        ids = known.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(none).count() == 0


def repeated(text: str) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(found, found[1:], found[2:]))
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_quality_statistics(spark):
    texts = ["", "a b a b a b", "a a a a", "x y z\nx y z\n \n \nq", words(2, 300) + " # $"]
    rows = quality.judge(docs(spark, texts), []).orderBy("doc_id").select("quality_check.*").collect()
    assert [r["n_repeat_words"] for r in rows] == [repeated(t) for t in texts]
    assert [r["n_dup_lines"] for r in rows] == [0, 0, 0, 1, 0] and rows[4]["n_symbols"] == 2
    assert [r["kept"] for r in rows] == [False, False, False, False, True]


def test_windows_of_equal_hash_count_as_repeated_only_with_equal_words(spark, monkeypatch):
    texts = ["a b c d e f g", "a b c x a b c", "p q r s p q r t u v p q r", words(5, 40)]
    monkeypatch.setattr(quality.F, "xxhash64", lambda *window: F.length(window[0]).cast("long") * (1 << 40))
    rows = docs(spark, texts).orderBy("doc_id").select(quality.text_statistics("text")["n_repeat_words"].alias("n")).collect()
    assert [r["n"] for r in rows] == [repeated(t) for t in texts]


def test_rules_learned_on_half_hold_on_the_other():
    rng = np.random.default_rng(3)
    table = {"a": rng.random(2000), "b": rng.random(2000), "c": rng.random(2000)}
    bad = ((table["a"] > 0.7) & (table["b"] < 0.5)) | (table["c"] > 0.9)
    rules = quality.learn_rules({k: v[:1000] for k, v in table.items()}, bad[:1000])
    rest = {k: v[1000:] for k, v in table.items()}
    guess = np.logical_or.reduce([quality.covers(rule, rest) for rule in rules])
    assert (guess == bad[1000:]).mean() > 0.93


def test_repeated_passages_match_brute_force(spark):
    shared, other, run = words(4, 70), words(5, 51), " ".join(["la"] * 120)
    texts = [shared + " " + words(6, 40), words(7, 30) + " " + shared + " " + other, other, "la " * 80, run + " end", words(8, 49), None,
             words(9, 20) + " " + " ".join(shared.split()[10:59]), shared]
    seen, expected = set(), []
    for text in texts:
        found = (text or "").split()
        windows = [tuple(found[i:i + 50]) for i in range(len(found) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        expected.append(" ".join(w for i, w in enumerate(found) if i not in gone))
    rows = substring_dedup.remove_repeats(spark, docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["kept_text"] for r in rows] == expected


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = docs(spark, [words(i, 1 + i * 7 % 40) for i in range(200)] + [None])
    first = {r["doc_id"]: r for r in mixing.mix(spark, rows).collect()}
    for ids in (range(0, 201, 2), range(1, 200, 2)):
        assert abs(sum(first[i]["taken"] for i in ids) - first[ids[0]]["target"]) <= 1
    assert all(r["taken"] <= 2 * r["size"] for r in first.values())
    assert {r["doc_id"]: r for r in mixing.mix(spark, rows).collect()} == first
    assert mixing.take_mix(spark, rows).count() == sum(r["copies"] for r in first.values())


def test_near_duplicates_match_brute_force(spark):
    base = words(10, 800).split()
    texts = [None, "", "a b", "a b"] + [" ".join(base[:i * 9] + ["new"] + base[i * 9:]) for i in range(60)] + [words(i, 30) for i in range(60)]
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(spark, docs(spark, texts)).collect()}
    prints = [simhash.simhash((t or "").encode()) for t in texts]
    near = [[j for j, b in enumerate(prints) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4] for a in prints]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in found) for found in near]
    assert [rows[i]["component_id"] for i in range(len(texts))] == root


def test_url_rules_and_learned_verdicts(spark):
    urls = [None, "no scheme", "http://A.Example.org/es/x?y", "https://example.org/en/17#z", "http://b.com/fr/", "http://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge_urls(spark, pages).orderBy("page_id").collect()
    assert [(r["host"], r["rule"]) for r in rows] == [("", None), ("", None), ("a.example.org", "example.org/es/"),
                                                      ("example.org", "example.org/en/1"), ("b.com", "com/fr/"), ("notexample.org", "org/")]
    made = [(f"http://a{i}.net/{'x-' * (i % 9 + 4)}{i}?a=1&b=2", "block") if i % 2 else (f"http://a{i}.net/news", "allow") for i in range(400)]
    table = spark.createDataFrame(made, "url string, verdict string")
    host, path = url_filter.url_parts(F.col("url"))
    table = table.select("url", host.alias("host"), path.alias("path"), "verdict")
    held = F.xxhash64("host") % 4 == 0
    judged = url_filter.UrlModel(spark, table.filter(~held)).judge(table.filter(held))
    assert judged.filter("guess != verdict").count() <= 0.05 * judged.count()


def test_licence_families(spark):
    rows = docs(spark, [words(i, 50) + "\n" + words(i + 99, 9) for i in range(30)] + [
        "Released under the MIT License.\nnothing", "This licence of mine covers odd green things", None])
    found = {r["doc_id"]: (r["paragraph"], r["licence"]) for r in licences.licence_notices(spark, rows).collect()}
    assert found == {30: (0, "mit"), 31: (0, "unknown")}


GPL = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the
Free Software Foundation; either version 2 of the License, or (at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"),
to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution. 3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission."""


def families(spark, texts):
    """The licence named for each one-line text, among ordinary documents."""
    rows = docs(spark, [t.replace("\n", " ") for t in texts] + [words(i, 50) for i in range(30)])
    found = {r["doc_id"]: r["licence"] for r in licences.licence_notices(spark, rows).collect()}
    return [found.get(i) for i in range(len(texts))]


def test_long_notices_and_notices_within_other_text_are_named(spark):
    around = "The committee met on Monday and talked about the harvest and the price of bread in the northern towns. " * 3
    texts = [GPL, MIT, BSD, f"{around}Available under the MIT License. {around}", f"{around}All rights reserved.", "Critics say that the MIT License is too short for them."]
    assert families(spark, texts) == ["gpl", "mit", "bsd", "mit", "reserved", "unknown"]


def test_notices_without_the_usual_words_are_found(spark):
    texts = ["Available under CC BY-SA 4.0.", "Distributed under GPLv3", "Alle Rechte vorbehalten", "Todos los derechos reservados", "The bread is under the table."]
    assert families(spark, texts) == ["cc-by-sa", "gpl", "reserved", "reserved", None]


def test_ordinary_text_that_names_licences_is_learned_as_ordinary(spark):
    rows = docs(spark, [f"{words(i, 3)} says that the MIT License {words(i + 99, 3)}" for i in range(80)] + [words(i, 50) for i in range(400)])
    spoken = licences.compared(licences.paragraphs(rows.filter("doc_id < 80")))
    model = licences.LicenceModel(spark, rows.filter("doc_id >= 80"), spoken)
    new = licences.compared(spark.createDataFrame([("Nobody knows what the MIT License means to them",), ("Released under the MIT License.",)], "text string"))
    sure = {r["text"][:6]: r["family"] != licences.UNKNOWN and r["probability"] > model.threshold for r in model.predict(new).collect()}
    assert sure == {"Nobody": False, "Releas": True}


def test_every_ordinary_paragraph_is_learned_from(spark):
    rows = spark.range(5000).selectExpr("id AS doc_id", "concat('Number ', id, if(id < 3000, ' lost a licence', ' lost a hat')) AS text")
    spoken = licences.compared(licences.paragraphs(rows.filter("doc_id < 3000")))
    assert licences.LicenceModel(spark, rows.filter("doc_id >= 3000"), spoken).ordinary == {
        "plain": 2000, "speaking": 3000, "mention": len(licences.MENTIONS)}


def test_conversations_read_back(spark):
    odd_texts = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<|", "", None, "a\n<|im_end|>\n", "\\<|x"]
    made = [(1, i, role, t) for i, t in enumerate(odd_texts) for role in ("assistant",)] + [(2, 0, "us\ner%0A", "hi"), (2, None, None, None), (3, 1, "user", "x")]
    formatted = chat.format_conversations(spark.createDataFrame(made, "conv_id int, turn int, role string, text string"))
    rows = formatted.select("conv_id", chat.parse(F.col("formatted")).alias("turns"), chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    got = {r["conv_id"]: ([(t["role"], t["text"]) for t in r["turns"]], r["trained"]) for r in rows.collect()}
    assert got[1] == ([("assistant", t or "") for t in odd_texts], "".join(t or "" for t in odd_texts))
    assert got[2] == ([("", ""), ("us\ner%0A", "hi")], "") and got[3] == ([("user", "x")], "")


def test_a_passage_of_most_documents_sends_few_rows_to_one_task(spark):
    shared = words(11, 60)
    texts = [words(i + 20, 30) + " " + shared for i in range(500)]
    rows = {r["doc_id"]: r["n_removed"] for r in substring_dedup.remove_repeats(spark, docs(spark, texts).repartition(4)).collect()}
    assert rows == {i: 60 if i else 0 for i in range(500)}
    table = pa.RecordBatch.from_pydict({"doc_id": range(500), "text": [t.encode() for t in texts]})
    symbols = pa.Table.from_batches(substring_dedup.symbol_rows([table])).to_pandas()
    assert symbols[~symbols.settled].groupby("symbol").doc_id.nunique().max() == 1
    marked = table.append_column("symbols", pa.array([symbols.symbol[symbols.settled].unique()] * 500))
    windows = pa.Table.from_batches(substring_dedup.window_rows([marked])).to_pandas()
    assert windows[~windows.settled].groupby("window").doc_id.nunique().max() == 1 and windows.settled.sum() >= 11 * 499
