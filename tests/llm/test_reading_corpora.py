"""Languages, collocations and shared openings on small tables built here, compared with plain Python.

Texts and chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pulso.llm import collocations, language_id
from pulso.llm.prefix_trie import prefix_trie

DOCS = "doc_id long, text string, lang string, score string, phrase string, n long"


def docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "x", "y", 1) for i, (text, lang) in enumerate(rows)], DOCS)


# ---- collocations ----

def counted(rows) -> dict[str, Counter]:
    """Occurrences of phrases of up to three words per language; the empty phrase counts all words."""
    found = defaultdict(Counter)
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            found[lang or "und"][()] += len(words)
            found[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return found


def best_phrases(rows, least=10, covered=50, best=2000):
    out = []
    for lang, count in counted(rows).items():
        long = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {part for p, f in long.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * f >= covered * count[part]}
        ranked = []
        for p, a in long.items():
            if p not in inner:
                score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, count[()], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(out)


def prose(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    names = np.array(["the", "of", "New", "york", "city", "é", "ÀB", "x y", "a.", "b,", "c\n", "d\t"])
    return " ".join(rng.choice(names, words, p=np.arange(12, 0, -1) / 78))


MIXED = [(prose(i, 300), ("en", "de", None)[i % 3]) for i in range(12)] + [(None, "en"), ("", "fr"), (" .,\n", "und"), (prose(99, 20000), "en"), ("é" * 9000, "de")]


@pytest.mark.parametrize("shard", [1 << 23, 5000])
def test_collocations_match_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(collocations, "SHARD_BYTES", shard)
    monkeypatch.setattr(collocations.shards, "__defaults__", (shard,))
    rows = MIXED + MIXED[:3]
    assert sorted(map(tuple, collocations.collocations(spark, docs(spark, rows)).collect())) == best_phrases(rows)
    top = collocations.collocations(spark, docs(spark, rows), least=3, covered_percent=90, best=5).collect()
    assert sorted(map(tuple, top)) == best_phrases(rows, 3, 90, 5)


def test_no_documents_have_no_collocations(spark):
    assert collocations.collocations(spark, docs(spark, [])).count() == 0


def test_long_texts_are_cut_only_between_pieces():
    text = (b"one two\nthree four. " * 40) + b"w " * 300
    parts = list(collocations.shards(text, 100))
    assert b"".join(parts) == text and len(parts) > 5 and all(part[-1:] in b".\n" for part in parts[:-1])


def test_large_counts_are_scored_exactly(spark):
    big = 9 * 10**12 + 7
    counts = spark.createDataFrame([("en", 1, "a", big + 5), ("en", 1, "b", big + 11), ("en", 2, "a b", big)], "lang string, words int, phrase string, n long")
    assert collocations.scored(counts).first()["score"] == 1000000 * big * big // ((big + 5) * (big + 11))


# ---- languages ----

SYLLABLES = {"xa": "ka lo mi nu te".split(), "xb": "sch ück ber lei ung".split(), "xc": "ño ción llé que aja".split()}


def spoken(lang: str, seed: int, words: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(words))


def test_languages_of_unseen_documents(spark):
    known = docs(spark, [(spoken(lang, i), lang) for i in range(60) for lang in SYLLABLES] + [(None, "xa"), ("", "xb"), ("kalomi", None)])
    model = language_id.train(known)
    new = [(spoken(lang, 1000 + i), lang) for i in range(20) for lang in SYLLABLES]
    odd = [(None, "und"), ("", "und"), ("12 34 \u0000 !?", "und"), (spoken("xb", 7, 40000), "xb")]
    rows = language_id.identify(docs(spark, new + odd), model).orderBy("doc_id").collect()
    right = [r["language"]["lang_pred"] == lang for r, (_, lang) in zip(rows, new + odd)]
    assert np.mean(right[:len(new)]) >= 0.95 and all(right[len(new):])
    assert all(0 <= r["language"]["score"] <= 1 for r in rows) and rows[0]["score"] == "x"


def test_without_labels_every_language_is_unknown(spark):
    rows = docs(spark, [("some words", None), (None, None)])
    assert language_id.train(rows) is None
    assert {r["language"]["lang_pred"] for r in language_id.identify(rows, None).collect()} == {"und"}
    assert language_id.identify(rows.limit(0), None).count() == 0


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(0)
    model = language_id.LanguageModel(["a", "b", "c"], units=3)
    model.out = [rng.normal(size=o.shape) for o in model.out]
    codes, labels = rng.integers(1, 256, (7, 4)).astype(np.uint8), np.array([0, 1, 2, 1])
    codes[5:, 2] = 0

    def loss() -> float:
        p = model.positions(codes)[:, labels, np.arange(4)]
        return -(np.log(p) * (codes != 0)).sum() / np.count_nonzero(codes)

    weights = [w for reader in model.readers for w in (reader.inputs, reader.state)] + [*model.out, model.bias]
    for weight, gradient in zip(weights, model.gradients(codes, labels)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 0.01
        above = loss()
        weight[at] -= 0.02
        assert (above - loss()) / 0.02 == pytest.approx(gradient[at], rel=0.05)
        weight[at] += 0.01


# ---- shared openings ----

TURNS = "conv_id long, turn int, role string, text string, depth string, node string"


def trie_of(turns, ids):
    """Every node of the trie in plain Python."""
    talks = {c: [said[2:] for said in sorted((t is not None, t or 0, r or "", x or "") for i, t, r, x in turns if i == c)] for c in ids}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(talks):
        said = tuple(talks[c])
        ends[said].append(str(c))
        for depth in range(len(said) + 1):
            members[said[:depth]].append(c)
    rows = []
    for top, own in members.items():
        below = [p for p in members if p[:len(top)] == top]
        children = [p for p in below if len(p) == len(top) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(re.findall("[^ \t-\r]+", p[-1][1])) for p in below if p)
        rows.append((own[0], len(top), members[top[:-1]][0] if top else None, len(own), len(children), len(leaves), saved,
                     hashlib.sha256(",".join(ends.get(top, [])).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    turns = [(c, t, ("user", "assistant")[t % 2], f"say {rng.integers(0, 2)} \t{'x ' * (t % 3)}") for c in range(40) for t in range(c % 9)]
    turns += [(50, t, "user", "on and on") for t in range(70)] + [(51, t, "user", "on and on") for t in range(64)]
    turns += [(60, None, None, None), (60, 1, "a", "b"), (60, 1, "a", "b"), (61, None, "", ""), (61, 5, "a:b", "c"), (62, None, "", ""), (62, 5, "a", "b:c")]
    ids = sorted({*range(40), 50, 51, 60, 61, 62, 70})
    rows = spark.createDataFrame([(*turn, "x", "y") for turn in turns], TURNS)
    got = prefix_trie(spark, rows, spark.createDataFrame([(c,) for c in ids], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == trie_of(turns, ids)


def test_long_conversations_are_summed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("pulso.llm.prefix_trie.BLOCK_TURNS", 4)
    turns = [(c, t, "user", str(t if t < 13 else c)) for c in range(3) for t in range(17)]
    got = prefix_trie(spark, spark.createDataFrame([(*turn, "x", "y") for turn in turns], TURNS))
    assert sorted(map(tuple, got.collect()), key=str) == trie_of(turns, range(3))


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie(spark, spark.createDataFrame([], TURNS)).count() == 0
