"""Mixing the sources of a corpus to target weights by choosing how often each document is taken.

Targets: sources share a budget of words by weight; no target exceeds a fixed multiple of its source's
size, and what that cuts off is shared among the others by weight. Each source is then fitted to its
target: whole passes first; for the rest, documents are counted by exact length and the same share of every
length is taken, with what rounding leaves carried on to the next length. A small part of the budget is held back
for a bounded-knapsack program over the remaining counts, which fills it to the word where lengths allow. Which documents of a length are taken follows from seeded
hashes, so reruns agree.

Defined results: a NULL text has size 0; documents of size 0 are never taken; NULL is a source of its
own, ordered last; an empty source has target 0; rows that share an id are taken equally often in
``take_mix``; an empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulso.llm.common import SPACES, land, unused, whole_text

WEIGHTS, BUDGET_SHARE, MOST_PASSES, SEED = (3.0, 1.0, 2.0), 1.5, 2.0, 17

#: The knapsack program fills a sixteenth of what is left after whole passes, but no more than about this many words.
KNAPSACK_WORDS = 1 << 12

#: A length's documents are ranked within this many slices of their hash range, so that no length lands in one task.
SLICES = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """(source, source_size, target) from ``sizes`` (source, size). ``weights`` repeat over the sources by code point.

    Sources reach their limit in the order of limit over weight, so running sums in that order give
    the level of words per weight at which the budget is spent.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = totals.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))
    limited = weighed.withColumn("limit", most_passes * F.col("source_size"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (budget_share * F.sum("source_size").over(everything) - spent) / F.sum("weight").over(
        filling.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumns({"level": level, "turn": F.row_number().over(filling)})
    final = F.min(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.struct("turn", "level"))).over(everything)
    return levels.select("source", "source_size", F.coalesce(F.least("limit", final["level"] * F.col("weight")), "limit").alias("target"))


def knapsack(lengths: list[tuple[int, int]], budget: int) -> dict[int, int]:
    """How many documents of each length to take, of (length, documents), so that their sum is nearest to ``budget``.

    Bit s of ``reached`` says that a sum of s words can be made. Counts are split into powers of two.
    """
    room = (1 << (2 * budget + 1)) - 1
    reached, steps = 1, []
    for length, count in lengths:
        part = 1
        while count and not reached >> budget & 1:
            part = min(part, count)
            steps.append((length, part, reached))
            reached |= reached << length * part & room
            count -= part
            part *= 2
    below = (reached & ((1 << budget + 1) - 1)).bit_length() - 1
    over = reached >> budget
    above = budget + (over & -over).bit_length() - 1 if over else 2 * budget + 1
    total, taken = (below if budget - below <= above - budget else above), {}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + part
            total -= length * part
    return taken


def fit_lengths(counts: pd.DataFrame) -> pd.DataFrame:
    """For one source's counts by length: how many documents of each length are taken once more than ``passes``."""
    counts = counts.sort_values("size", ascending=False).reset_index(drop=True)
    size, target = int(counts["source_size"][0]), float(counts["target"][0])
    passes = int(target // size) if size else 0
    rest = round(target - passes * size)
    spread, carried, more = rest - min(rest // 16, KNAPSACK_WORDS), 0, []
    for length, n in zip(counts["size"].tolist(), counts["n"].tolist()):
        carried += length * n * spread  # in parts of a word: 1 / size
        more.append(min(n, carried // (length * size)) if length else 0)
        carried -= length * size * more[-1]
        rest -= length * more[-1]
    free = [(int(length), int(n - m)) for length, n, m in zip(counts["size"], counts["n"], more) if length and n > m]
    free.sort(key=lambda kind: kind[0] * 2654435761 % 2**32)  # short and long documents in turn, so that neither are favoured
    last = knapsack(free, int(rest)) if rest > 0 else {}
    return counts.assign(passes=passes, more=[m + last.get(int(length), 0) for length, m in zip(counts["size"], more)])[
        ["source", "size", "source_size", "target", "passes", "more"]]


def same(a: DataFrame, b: DataFrame, columns: list[str]):
    """Equality of the columns, NULL equal to NULL."""
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in columns])


def mix(spark: SparkSession, docs: DataFrame, seed: int = SEED, **targets) -> DataFrame:
    """Every row's doc_id, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` words."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = land(spark, docs.select("doc_id", "source", F.size(F.regexp_extract_all(
        whole_text("text"), F.lit(f"[^{SPACES}]+"), F.lit(0))).cast("long").alias("size")).withColumns(
        {"order": order, "slice": F.pmod(order, F.lit(SLICES))}), "sizes")
    slices = land(spark, sized.groupBy("source", "size", "slice").agg(F.count("*").alias("n")), "size-slices")
    goals = source_targets(slices.select("source", (F.col("size") * F.col("n")).alias("size")), **targets)
    counts = slices.groupBy("source", "size").agg(F.sum("n").alias("n"))
    plan = counts.join(goals, counts.source.eqNullSafe(goals.source)).drop(goals.source).groupBy("source").applyInPandas(
        fit_lengths, "source string, size long, source_size long, target double, passes int, more long")
    plan = land(spark, plan, "size-plan")
    before = F.sum("n").over(Window.partitionBy("source", "size").orderBy("slice")) - F.col("n")
    placed = slices.withColumn("before", before)
    shares = placed.join(plan, same(placed, plan, ["source", "size"])).select(
        placed.source, placed.size, "slice", "source_size", "target", "passes", (F.col("more") - F.col("before")).alias("left"))
    rank = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("order", "doc_id"))
    ranked = sized.withColumn("rank", rank)
    copies = F.when(ranked["size"] == 0, 0).otherwise(F.col("passes") + (F.col("rank") <= F.col("left")).cast("int"))
    return ranked.join(shares, same(ranked, shares, ["source", "size", "slice"])).select(
        "doc_id", ranked["size"], "source_size", "target", copies.alias("copies"), (copies * ranked["size"]).alias("taken"))


def take_mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their columns unchanged."""
    taken = mix(spark, docs).filter("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    repeated = docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_id"]))
    copy = unused("copy", docs.columns)
    return repeated.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), taken["copies"])).alias(copy)).drop(copy)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    return mix(spark, spark.read.parquet(f"{base_dir}/documents.parquet"))
