"""Columns whose names clash with those the operators use, and licence notices wrapped at a line width."""

from __future__ import annotations

import textwrap

import pytest

from pulso.llm import common, licences, mixing, quality
from test_corpus import BSD, GPL, MIT, docs, words


def test_stages_keep_columns_with_clashing_names(spark):
    rows = spark.createDataFrame([(i, words(i, 60), "s", 7, 8, 9) for i in range(6)], "doc_id long, text string, source string, quality_check int, copies int, copy int")
    for kept in (quality.good_documents(rows, []), mixing.take_mix(spark, rows)):
        assert kept.columns == rows.columns and {tuple(r)[3:] for r in kept.collect()} == {(7, 8, 9)}


@pytest.mark.parametrize("width", [72, 50])
def test_wrapped_notices_are_named_once(spark, width):
    share = "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."
    texts = ["\n".join(textwrap.wrap(" ".join(t.split()), width)) for t in (GPL, MIT, BSD, share)]
    rows = docs(spark, [f"{words(i, 9)}\n\n{t}\n\n{words(i, 9)}" for i, t in enumerate(texts)] + [words(i, 50) for i in range(30)])
    found = [(r["doc_id"], r["licence"]) for r in licences.licence_notices(spark, rows).collect()]
    assert {(0, "gpl"), (1, "mit"), (2, "bsd"), (3, "cc-by-sa")} == set(found) and len(found) < 9


def test_samples_take_a_share_of_every_part(spark):
    rows = spark.range(40000).select("id")
    assert 800 < common.about(rows, 1000, "id").count() < 1200 and common.about(rows, 10**6, "id").count() == 40000
