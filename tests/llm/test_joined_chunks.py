"""Chunks joined with a vocabulary that keeps white space equal the encoding of the whole text. Texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from pulso.llm import bpe

PARTS = [" ", "  ", "\n", "\n\n", "\t", "a", "don't", "'ll", "É", "😀", "1234567", " x", "<|endoftext|>", "...", "word", "Straße", "日本語", "　"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", bpe.VOCABULARY])
def test_windows_repair_every_join(name):
    file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    known, encoder, rng = bpe.tokenizer(file), bpe.WindowEncoder(file), random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=size)) for size in [0, 1, 5, *range(500, 6000, 150)]] + ["a" * 40000, " " * 30000, "x " * 20000, "1" * 5000]
    for text in texts:
        assert encoder.ids(text) == known.encode(text, add_special_tokens=False).ids


def test_documents_with_a_byte_level_vocabulary(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Two  words\n", "", None, "é 😀 " * 3000]
    rows = bpe.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file).collect()
    known = bpe.tokenizer(file)
    assert len(rows) == len(texts)
    for row in rows:
        ids = known.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert (np.frombuffer(row["ids"], "<u4").tolist(), row["n_tokens"], row["decoded"]) == (ids, len(ids), known.decode(ids, skip_special_tokens=False))
