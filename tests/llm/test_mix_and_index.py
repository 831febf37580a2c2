"""Target weights against a plain reshare, fair lengths, and digest indexes that are closed and opened again."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pulso.llm import mixing
from pulso.llm.exact_dedup import DigestIndex

DOCS = "doc_id long, text string"


def reshared(sizes: dict[str, int], weights=(3, 1, 2)) -> dict[str, float]:
    """Targets in plain Python: what a full source cannot take is shared again until no target is above its limit."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes))}
    full: dict[str, float] = {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(full.values())
        rest = sum(w for s, w in weight.items() if s not in full)
        target = full | {s: left * w / rest for s, w in weight.items() if s not in full}
        over = {s: 2.0 * sizes[s] for s in sizes if s not in full and target[s] > 2.0 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("seed", range(6))
def test_targets_equal_a_plain_reshare_with_ties(spark, seed):
    rng = np.random.default_rng(seed)
    sizes = {name: int(rng.choice([10, 500, 1000, 1500, 3000])) for name in "abcdefgh"[:rng.integers(3, 9)]}
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r["source"]: r["target"] for r in found} == pytest.approx(reshared(sizes))


def test_no_length_is_favoured_in_a_large_source():
    lengths = np.arange(1, 3001)
    total = int(5 * lengths.sum())
    plan = mixing.fit_lengths(pd.DataFrame({"source": "s", "size": lengths, "n": 5, "source_size": total, "target": total / 2}))
    assert abs((plan["size"] * plan["more"]).sum() - total / 2) <= 1 and plan["more"].between(0, 5).all()
    parts = plan.sort_values("size")["more"].to_numpy().reshape(10, 300).mean(axis=1) / 5
    assert parts.min() > 0.45 and parts.max() < 0.55


def test_an_index_opened_again_knows_its_texts(spark, scratch):
    texts = [(i, f"text {i}") for i in range(40)]
    batch = spark.createDataFrame(texts, DOCS)
    index = DigestIndex(spark, f"{scratch}/a/index", buckets=8)
    assert index.dedupe(batch).filter("kept").count() == 40
    spark.sql(f"DROP TABLE {index.table}")  # as in a new session, whose catalog is empty
    again = DigestIndex(spark, f"{scratch}/a/index", buckets=20)
    later = spark.createDataFrame([(i + 100, text) for i, text in texts], DOCS)
    assert again.buckets == 8 and again.dedupe(later).filter("kept").count() == 0
    other = DigestIndex(spark, f"{scratch}/b/index")
    assert other.dedupe(later).filter("kept").count() == 40
