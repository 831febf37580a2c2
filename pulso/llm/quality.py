"""Quality rules for documents: text statistics, a fixed base rule and a learned decision list.

Every statistic is a DataFrame expression. The decision list is learned by sequential covering from
labelled documents: each round grows a conjunction of thresholds on one half of the examples, prunes it
on the other half, and keeps it if it is precise enough; the examples it covers are then set aside. The
finished list is an ordered conditional expression that Spark evaluates for every document.

Defined results: a word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return; NULL text has no words; documents without words fail the base rule; without labelled
documents of both classes the list is empty and the base rule alone decides; repeated rows get equal
verdicts; an empty table gives no rows; other columns stay as they are.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.llm.common import SPACES, about, let, unused, whole_text

#: Labelled documents to learn from: all of them up to this many, then those with the smallest id hashes.
SAMPLE_ROWS = 4000

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50


def repeated_words(words: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice or more.

    Each window becomes one number: its hash with the low bits replaced by its position. After
    sorting, equal windows stand side by side. ``room`` is the power of two that positions fit in.
    Where hashes agree, the words decide; if neighbours differ in them, all windows of that hash are compared.
    """
    def covered(words: Column, keys: Column, room: Column) -> Column:
        def alike(a: Column, b: Column) -> Column:
            return F.coalesce(a.bitwiseXOR(b).between(0, room - 1), F.lit(False))

        def same(a: Column, b: Column) -> Column:
            i, j = (key.bitwiseAND(room - 1).cast("int") for key in (a, b))
            return alike(a, b) & (F.get(words, i) == F.get(words, j)) & (F.get(words, i + 1) == F.get(words, j + 1)) & (
                F.get(words, i + 2) == F.get(words, j + 2))

        def repeated(key: Column, before: Column, after: Column) -> Column:
            return (alike(key, before) | alike(key, after)) & (
                same(key, before) | same(key, after) | F.exists(keys, lambda other: (other != key) & same(key, other)))

        marked = F.transform(keys, lambda k, i: F.when(repeated(k, F.get(keys, i - 1), F.get(keys, i + 1)), k.bitwiseAND(room - 1)))
        return let(F.filter(marked, lambda at: at.isNotNull()), lambda starts: F.size(F.array_distinct(F.concat(
            starts, F.transform(starts, lambda at: at + 1), F.transform(starts, lambda at: at + 2)))))

    def count(words: Column, room: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
            F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(-room).bitwiseOR(i.cast("long")))
        return let(F.sort_array(windows), lambda keys: covered(words, keys, room))

    def measured(words: Column) -> Column:
        room = F.pow(F.lit(2), F.length(F.bin(F.size(words)))).cast("long")
        return F.when(F.size(words) < 4, 0).otherwise(let(room, lambda r: count(words, r)))

    return let(words, measured)


def text_statistics(text: str | Column) -> Column:
    """One struct with the statistics that rules are made of."""
    text = whole_text(text)
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)

    def without(chars: str) -> Column:
        return F.length(F.translate(text, chars, ""))

    def measured(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            without(SPACES).cast("long").alias("word_chars"),
            (F.length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct_words"),
            (F.length(text) - without(string.ascii_uppercase)).cast("long").alias("n_capitals"))

    return let(F.regexp_extract_all(text, F.lit(f"[^{SPACES}]+"), F.lit(0)), measured)


def features(stats: Column) -> dict[str, Column]:
    """The ratios that learned conditions compare with thresholds."""
    words, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["word_chars"], F.lit(1))
    return {
        "symbol_share": stats["n_symbols"] / chars,
        "capital_share": stats["n_capitals"] / chars,
        "mean_word_chars": stats["word_chars"] / words,
        "distinct_share": stats["n_distinct_words"] / words,
        "repeat_share": stats["n_repeat_words"] / words,
        "dup_lines_per_word": stats["n_dup_lines"] / words,
    }


@dataclass(frozen=True)
class Condition:
    """``feature >= bound`` if ``above``, else ``feature <= bound``."""

    feature: str
    above: bool
    bound: float

    def holds(self, values):
        return values[self.feature] >= self.bound if self.above else values[self.feature] <= self.bound


Rule = list[Condition]


def covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    """Which examples meet every condition of the rule."""
    return np.logical_and.reduce([condition.holds(table) for condition in rule])


def grow(table: dict[str, np.ndarray], bad: np.ndarray, bounds: int = 32) -> Rule:
    """Add the condition with the best information gain until only bad examples are covered."""
    rule: Rule = []
    inside = np.ones(len(bad), bool)
    while bad[inside].any() and not bad[inside].all() and len(rule) < 4:
        before = np.log2(bad[inside].mean())
        best, best_gain, best_inside = None, 0.0, inside
        for feature, values in table.items():
            for bound in np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, bounds))):
                for above in (True, False):
                    condition = Condition(feature, above, float(bound))
                    still = inside & condition.holds(table)
                    hits = (still & bad).sum()
                    gain = hits * (np.log2(hits / still.sum()) - before) if hits else 0.0
                    if gain > best_gain:
                        best, best_gain, best_inside = condition, gain, still
        if best is None:
            break
        rule.append(best)
        inside = best_inside
    return rule


def prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The shortest beginning of the rule that separates held-out examples best."""
    def worth(length: int) -> float:
        inside = covers(rule[:length], table)
        return (2 * bad[inside].sum() - inside.sum()) / max(inside.sum(), 1)

    return rule[:max(range(1, len(rule) + 1), key=lambda length: (worth(length), -length))]


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.98, most: int = 12) -> list[Rule]:
    """Sequential covering: rules for bad examples, best first, each at least ``precision`` right on what it covers.

    Even examples grow rules, odd ones prune them. Learning ends when a rule is not precise enough.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    odd = np.arange(len(bad)) % 2 == 1
    while len(rules) < most:
        def part(rows):
            return {name: values[rows] for name, values in table.items()}, bad[rows]

        rule = grow(*part(left & ~odd))
        if not rule:
            break
        rule = prune(rule, *part(left & odd)) if (left & odd).any() else rule
        inside = left & covers(rule, table)
        if inside.sum() < 3 or bad[inside].mean() < precision:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def rule_number(rules: list[Rule], stats: Column) -> Column:
    """The first rule that a document meets, from 1, or NULL: an ordered conditional expression."""
    value = features(stats)
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for c in rule:
            met = met & (value[c.feature] >= c.bound if c.above else value[c.feature] <= c.bound)
        chosen = F.when(met, number).otherwise(chosen)
    return chosen


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn the decision list from ``labels`` (doc_id, quality 0 or 1) of about ``sample_rows`` documents."""
    sample = about(labels.filter("quality is not null").select("doc_id", "quality"), sample_rows, "doc_id")
    known = docs.select("doc_id", "text").join(sample, "doc_id").select("doc_id", "quality", text_statistics("text").alias("stats"))
    rows = known.select("doc_id", "quality", *[v.alias(k) for k, v in features(F.col("stats")).items()]).collect()
    rows.sort(key=lambda row: (row["doc_id"], row["quality"]))
    bad = np.array([row["quality"] == 0 for row in rows], bool)
    return learn_rules({name: np.array([row[name] for row in rows]) for name in rows[0].asDict() if name not in ("doc_id", "quality")},
                       bad) if bad.any() and not bad.all() else []


def judge(docs: DataFrame, rules: list[Rule], text_col: str = "text", into: str = "quality_check") -> DataFrame:
    """``docs`` with a struct column named ``into``: the statistics, ``base_failed``, ``rule`` and ``kept``."""
    stats = F.col(into)
    failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])
    judged = docs.withColumn(into, text_statistics(text_col))
    rule = rule_number(rules, stats)
    return judged.withColumn(into, F.struct(
        f"{into}.*", failed.alias("base_failed"), rule.alias("rule"), (~failed & rule.isNull()).alias("kept")))


def good_documents(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    check = unused("quality_check", docs.columns)
    return judge(docs, rules, text_col, check).filter(f"{check}.kept").select(*docs.columns)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, the base rule's and the final verdict."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    rules = fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return judge(docs, rules).select("doc_id", "quality_check.*")
