"""The corpus pipeline: from landed documents to token ids.

Each stage takes (spark, docs, sf_dir) and works on all rows that the stage before kept. All but the last
return the columns of ``documents``. ``run`` writes every stage's result to the shared folder before the
next one reads it, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulso.llm.bpe import encode_documents
from pulso.llm.common import land
from pulso.llm.exact_dedup import drop_copies, new_index
from pulso.llm.mixing import take_mix
from pulso.llm.quality import fit, good_documents
from pulso.llm.simhash import drop_near_copies


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule or meet a rule learned from the labelled documents."""
    known = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return good_documents(docs, fit(known, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each text."""
    return drop_copies(docs, new_index(spark, docs))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_copies(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents none, one or two times, so that sources meet their target weights."""
    return take_mix(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document: doc_id, n_tokens and ids, packed as little-endian unsigned 32-bit integers."""
    return encode_documents(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_similar),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = land(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
