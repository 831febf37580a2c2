"""Near copies in long lists of fingerprints: none is lost, and pairs per fingerprint stay level."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulso.llm.simhash import SEGMENTS, link, pairs_between_groups


def signed(values):
    return [int(v) for v in np.array(values, np.uint64).view(np.int64)]


def crowded(rng, size, first, width):
    """Random fingerprints that all have the same bits in one segment, so that they share its lists."""
    segment = np.uint64(((1 << width) - 1) << first)
    return rng.integers(0, 1 << 64, size, np.uint64, endpoint=False) & ~segment


def groups_by_brute_force(values, max_bits):
    values, root = np.array(values, np.int64).view(np.uint64), {}
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= max_bits) for v in values]
    for start in range(len(values)):
        waiting = [start]
        while waiting:
            at = waiting.pop()
            if at not in root:
                root[at] = start
                waiting.extend(near[at])
    return {frozenset(signed([values[i] for i in root if root[i] == r])) for r in set(root.values())}


@pytest.mark.parametrize("long_lists", [(), (2,), (2, 8, 32, 100), (0, 0, 0, 0)])
def test_divided_lists_lose_no_link(spark, long_lists):
    rng, values = np.random.default_rng(5), []
    for first, width in SEGMENTS:
        base = crowded(rng, 60, first, width)
        values += list(base)
        for bits in (1, 2, 3, 4, 4, 5):  # copies that differ in so many bits, anywhere
            for v in base[:12]:
                values.append(v ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, bits, replace=False))))
    values = sorted(set(signed(values)))
    rows = link(spark, spark.createDataFrame([(v,) for v in values], "value long"), long_lists=long_lists).collect()
    found = {}
    for r in rows:
        found.setdefault(r.root, set()).add(r.value)
    assert {frozenset(g) for g in found.values()} == groups_by_brute_force(values, 4)


def test_pairs_per_fingerprint_stay_level(spark):
    def per_row(size):
        values = signed(crowded(np.random.default_rng(size), size, *SEGMENTS[0]))
        rows = spark.createDataFrame([(v,) for v in values], "value long").withColumn("root", F.col("value"))
        return pairs_between_groups(rows, long_lists=(64, 512)).count() / size

    assert per_row(2000) < 1.5 * per_row(500)
