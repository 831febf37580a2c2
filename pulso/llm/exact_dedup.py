"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by the text's SHA-256. A
batch is reduced to one row per digest, its digests that the index lacks are found by a sort-merge
anti-join that does not shuffle the index, and those are appended. Every row is then labelled from
the index. Running a batch again appends nothing and gives the same labels, so a job that lost
executors or its driver can simply be repeated.

Defined results: NULL text counts as the empty text; texts are equal when identical after
lower-casing A-Z; of equal texts the row with the largest id stays, NULL ids ranking lowest; rows
that repeat both id and text share one label; an empty batch gives no rows.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.llm.common import land, whole_text
from pulso.session import new_store_dir
from pulso.sources.store import path_exists

DIGEST = "text_sha256"


def text_digest(text: str | Column) -> Column:
    """Lowercase hex SHA-256 of the text in UTF-8 after lower-casing A-Z."""
    folded = F.translate(whole_text(text), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(folded.cast("binary"), 256)


class DigestIndex:
    """A stored set of text digests, each with the id of the row that stays.

    ``path`` is a folder on the shared file system; opening an existing one continues it. ``buckets``
    is fixed and noted in the folder when that is new. It defaults to the session's shuffle partitions, so
    that a batch grouped by digest meets the index without another shuffle. One batch writes at a time.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None):
        self.spark, self.path = spark, path
        self.table = "digest_index_" + hashlib.md5(path.rstrip("/").encode()).hexdigest()
        noted = f"{path}/_buckets"
        if not path_exists(spark, noted):
            spark.range(buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))).agg(F.count("*").alias("buckets")).write.parquet(noted)
        self.buckets = spark.read.schema("buckets long").parquet(noted).first()["buckets"]
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{self.table}` ({DIGEST} STRING, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY ({DIGEST}) SORTED BY ({DIGEST}) INTO {self.buckets} BUCKETS LOCATION '{path}/digests'")

    def append_new(self, groups: DataFrame) -> None:
        """Append the digests of ``groups`` (one row per digest) that the index lacks."""
        known = self.spark.table(self.table).select(DIGEST).hint("merge")
        new = groups.join(known, DIGEST, "left_anti").select(DIGEST, "keep_id")
        new.repartition(self.buckets, DIGEST).write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def dedupe(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Label every row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

        ``keep_id`` is the row that stays for the text, from this batch or an earlier one;
        ``group_size`` counts this batch's rows with the text.
        """
        keys = land(self.spark, docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias(DIGEST)), "digests")
        groups = keys.groupBy(DIGEST).agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        self.append_new(groups)
        index = self.spark.table(self.table).hint("merge")
        verdicts = land(self.spark, groups.drop("keep_id").join(index, DIGEST), "digest-verdicts")
        return keys.join(verdicts, DIGEST).select(
            F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), DIGEST)


def drop_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged; repeated rows stay once."""
    kept = index.dedupe(docs, id_col, text_col).filter("kept").select(
        F.col(DIGEST).alias("_kept_digest"), F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("_kept_id")).distinct()
    keyed = docs.withColumns({"_kept_digest": text_digest(text_col),
                              "_kept_id": F.coalesce(F.col(id_col).cast("string"), F.lit(""))})
    keys = ["_kept_digest", "_kept_id"]
    return keyed.join(kept, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)


def new_index(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id") -> DigestIndex:
    """An empty index in a fresh shared folder, for deduplicating one table within itself."""
    return DigestIndex(spark, new_store_dir(spark, "llm/digest-index"), docs.schema[id_col].dataType.simpleString())


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the row that stays for its text, the number of equal texts and its digest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return new_index(spark, docs).dedupe(docs)
