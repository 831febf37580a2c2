"""Allowing or blocking URLs by host and path rules, and by boosted trees where no rule fits.

A rule fits its host and all subdomains if the path starts with the rule's; the longest fitting rule
wins. URLs that rules decide are the labelled examples for gradient-boosted trees over lexical features:
lengths, depth, digit share, character entropy, numbers of parameters and hyphens, and how often a host
suffix was blocked among the examples. The trees judge all other URLs.

Defined results: a NULL URL or one without ``://`` has an empty host and path and is judged by its features
like any other; if the examples hold one verdict only, that verdict holds for all others (allow without
examples); repeated rows get equal verdicts; an empty table gives no rows; other columns stay as they are.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.llm.common import about, land, let


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]

#: Labelled URLs to learn from: all up to this many, then those with the smallest hashes.
SAMPLE_ROWS = 20000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[Rule], value) -> Column:
    """``value`` of the longest rule that fits the columns ``host`` and ``path``, or NULL."""
    ordered = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(*[F.when(rule.fits(F.col("host"), F.col("path")), value(rule)) for rule in ordered], F.lit(None).cast("string"))


def count(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.greatest(F.length(text), F.lit(1))
    share = F.transform(F.array_distinct(F.split(text, "")), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.aggregate(share, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def lexical_features(url: Column) -> dict[str, Column]:
    """Numbers that describe a URL's form; ``host`` and ``path`` are columns."""
    text, host, path = F.coalesce(url, F.lit("")), F.col("host"), F.col("path")
    return {
        "url_length": F.length(text), "host_length": F.length(host), "path_length": F.length(path),
        "depth": count(path, "/"), "host_labels": count(host, "."), "hyphens": count(host, "-"),
        "digit_share": count(text, string.digits) / F.greatest(F.length(text), F.lit(1)),
        "parameters": count(text, "=&"), "host_entropy": let(host, entropy),
    }


def suffix(labels: int) -> Column:
    """The host's last labels."""
    return F.substring_index("host", ".", -labels)


class UrlModel:
    """Boosted trees and suffix statistics learned from labelled URLs."""

    def __init__(self, spark: SparkSession, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS):
        """``labelled``: url, host, path and verdict."""
        sample = land(spark, about(labelled.select("url", "host", "path", "verdict"), sample_rows, "url"), "url-sample")
        blocked = F.avg((F.col("verdict") == "block").cast("double"))
        self.usual, rows = sample.agg(blocked, F.count("*")).first()
        rates = sample.groupBy(suffix(1).alias("suffix")).agg((blocked * F.count("*") + self.usual_rate()) / (F.count("*") + 1))
        self.rates = dict(map(tuple, rates.collect())) if rows else {}
        self.trees = None
        if self.usual not in (None, 0.0, 1.0):
            features = self.features(sample.withColumn("label", (F.col("verdict") == "block").cast("double")))
            assembler = VectorAssembler(inputCols=self.names, outputCol="_features")
            trees = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_blocked",
                                  maxIter=15, maxDepth=4, seed=5)
            self.trees = PipelineModel([assembler, trees.fit(assembler.transform(features))])

    def usual_rate(self) -> float:
        return self.usual or 0.0

    def features(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path) with one column per feature."""
        known = F.create_map(*[F.lit(x) for pair in self.rates.items() for x in pair]) if self.rates else None
        rate = F.coalesce(F.try_element_at(known, suffix(1)), F.lit(self.usual_rate())) if self.rates else F.lit(0.0)
        columns = lexical_features(F.col("url")) | {"suffix_blocked": rate}
        self.names = [f"_{name}" for name in columns]
        return urls.withColumns({f"_{name}": value.cast("double") for name, value in columns.items()})

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path and others) with a column ``guess``: allow or block."""
        if self.trees is None:
            return urls.withColumn("guess", F.lit("block" if self.usual else "allow"))
        guess = F.when(F.col("_blocked") == 1.0, "block").otherwise("allow")
        return self.trees.transform(self.features(urls)).withColumn("guess", guess).select(*urls.columns, "guess")


def judge_urls(spark: SparkSession, pages: DataFrame, rules: list[Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``pages`` (page_id, url) as page_id, ``host``, ``path``, ``rule`` and ``verdict``."""
    host, path = url_parts(F.col("url"))
    parted = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = parted.withColumns({"rule": longest_rule(rules, lambda r: r.host + r.path), "verdict": longest_rule(rules, lambda r: r.verdict)})
    model = UrlModel(spark, ruled.filter("verdict is not null"), sample_rows)
    return model.judge(ruled).select("page_id", "host", "path", "rule", F.coalesce("verdict", "guess").alias("verdict"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: the host and path of its URL, the rule that fits, and whether to allow or block it."""
    return judge_urls(spark, spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url"))
