"""Table sinks: keyed upsert, publish-once outbox, append-only ledger, CSV export.

Plain Parquet has no MERGE, so an upsert rewrites only the partitions the
batch touches: the merged rows of those partitions are staged in the shared
checkpoint folder first (a table cannot be overwritten while it is read),
then swapped in with dynamic partition overwrite. One writer at a time.

The outbox and the ledger are two writes. The outbox is written first and
only gains keys it does not hold yet; ledger rows are then derived from the
outbox rows of the run that the ledger still lacks. A crash between the two
writes therefore heals on the next run, and a rerun writes nothing new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.session import checkpoint_root

OUTBOX_KEY = ["source", "indicator_id", "reference_period"]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, asked of the cluster's file system."""
    hpath, fs = _hadoop_path(spark, path)
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table at ``path``, or an empty one with ``schema`` if nothing was written yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def staging_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/pulso/staging/{name}-{uuid.uuid4().hex}"


def balanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write, letting adaptive execution split
    a skewed partition and merge small ones (the ``rebalance`` hint), so each folder gets a few
    well-sized files instead of one file per task."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def upsert_by_key(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], partition_by: list[str]) -> None:
    """Merge ``batch`` into the table at ``path``: a matched key takes the batch row, even with NULLs.

    ``batch`` must already hold one row per key. It is written once to a staging folder and read from there. Only
    partitions in which a row really changes are rewritten, so a repeated batch rewrites nothing.
    """
    if not path_exists(spark, path):
        balanced(batch, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return
    arrived, stage = staging_path(spark, "batch"), staging_path(spark, "upsert")
    balanced(batch, partition_by).write.partitionBy(*partition_by).parquet(arrived)
    staged, target = (spark.read.schema(batch.schema).parquet(folder) for folder in (arrived, path))
    every = [*partition_by, *[key for key in keys if key not in partition_by]]
    values = F.struct(*[c for c in batch.columns if c not in every] or [F.lit(True)])
    stored = target.join(staged.select(*partition_by).distinct(), partition_by, "left_semi").select(*every, values.alias("_stored"))
    changed = staged.select(*every, values.alias("_new")).join(stored, every, "left").where(~F.col("_new").eqNullSafe(F.col("_stored")))
    touched = changed.select(*partition_by).distinct().checkpoint(eager=True)
    if not touched.isEmpty():
        kept = target.join(touched, partition_by, "left_semi").join(staged.select(*keys), keys, "left_anti")
        merged = kept.unionByName(staged.join(touched, partition_by, "left_semi"))
        balanced(merged, partition_by).write.partitionBy(*partition_by).parquet(stage)
        (spark.read.schema(batch.schema).parquet(stage).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
        remove_own_folder(spark, stage)
    remove_own_folder(spark, arrived)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows to a folder of its own, so that a repeated batch replaces only itself."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created itself (never a caller's path)."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def keyed_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``keys`` where NULL keys match each other (a key may hold a NULL period)."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how)


def append_new_keys(spark: SparkSession, path: str, rows: DataFrame, keys: list[str],
                    partition_by: list[str], among: Column | None = None) -> DataFrame:
    """Append the rows whose key the table at ``path`` does not hold yet; returns what was appended.

    ``among`` says which stored rows can hold these keys; the filter reaches the scan.

    The new rows are materialised before the append, because their plan reads the same table.
    """
    fresh = rows.dropDuplicates(keys)
    if path_exists(spark, path):
        stored = spark.read.schema(rows.schema).parquet(path)
        fresh = keyed_join(fresh, stored if among is None else stored.where(among), keys, "left_anti")
    checkpoint_root(spark)
    fresh = fresh.checkpoint(eager=True)
    balanced(fresh, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    return fresh


def write_outbox(spark: SparkSession, path: str, outbox: DataFrame) -> DataFrame:
    """Publish once: add outbox rows for keys not yet in the outbox (partitioned by source)."""
    first, last = outbox.agg(F.min("reference_period"), F.max("reference_period")).first()
    return append_new_keys(spark, path, outbox, OUTBOX_KEY, ["source"], F.col("reference_period").between(first, last) if first else None)


LEDGER_KEY = ["source", "indicator_id", "reference_period", "run_date"]


def append_ledger(spark: SparkSession, path: str, outbox_path: str, published_keys: DataFrame,
                  outbox_schema, run_date) -> DataFrame:
    """Add posted ledger rows of ``run_date`` for this run's published keys, derived from what the outbox holds."""
    outbox = keyed_join(spark.read.schema(outbox_schema).parquet(outbox_path), published_keys, OUTBOX_KEY,
                        "left_semi")
    rows = outbox.select("source", "indicator_id", F.col("indicator_name"), "reference_period",
                         F.lit(True).alias("posted"), F.lit(run_date).cast("date").alias("run_date"))
    return append_new_keys(spark, path, rows, LEDGER_KEY, ["run_date"], F.col("run_date") == F.lit(run_date).cast("date"))


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header row."""
    df.write.mode("overwrite").option("header", True).csv(path)
