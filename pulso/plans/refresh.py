"""Stored metrics of every series, kept up to date by recomputing only what new fetches touch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.operators import windows as W
from pulso.operators.points import clean_points, latest_fetch
from pulso.plans.common import table
from pulso.plans.history import DEFAULT_CUT
from pulso.session import new_store_dir
from pulso.sources import store as ST

#: Rows that a metric looks back on, its own included: twelve and the twelve before.
LOOKBACK = 24

KEY = ["series_id", "period"]
SERIES = ["bucket", "series_id"]
STORED = ("series_id string, period date, value double, fetched_at timestamp_ntz, pct_change double, acc_12 double, "
          "refreshed_by string, bucket int")

#: The stored metrics are divided into so many folders by series, so that points are shuffled once for metrics and files.
BUCKETS = 64

#: Hashes of up to so many series are sent to every task.
FEW_SERIES = 2_000_000


def with_metrics(points: DataFrame, run: str) -> DataFrame:
    """Points with their metrics. ``refreshed_by`` is ``run`` if a point, or a row that it looks back on, differs from
    ``known``, its row stored before; ``changed`` tells whether anything to be stored may differ."""
    known = F.col("known")
    different = points.withColumn("different", known.isNull() | ~F.col("value").eqNullSafe(known["value"]))
    refreshed = F.max("different").over(W.series_window(SERIES).rowsBetween(1 - LOOKBACK, 0))
    return different.select(
        *KEY, "value", "fetched_at", W.pct_change("value", 1, SERIES).alias("pct_change"), W.accumulated_growth("value", 12, SERIES).alias("acc_12"),
        F.when(refreshed, F.lit(run)).otherwise(known["refreshed_by"]).alias("refreshed_by"), "bucket",
        (refreshed | (F.col("fetched_at") != known["fetched_at"])).alias("changed"))


def apply_fetches(spark: SparkSession, fetches: DataFrame, path: str, run: str) -> None:
    """Merge ``fetches`` into the metrics stored at ``path``; refreshed rows are marked with ``run``.

    Only series with a fetch are computed again. Of a point's stored and new fetches the latest wins, so batches can be
    applied twice or in parts. A point is refreshed if it or one of the rows that it looks back on is new or has another
    value. Only folders in which something changes are written again.
    """
    known = F.when(F.col("refreshed_by").isNotNull(), F.struct("refreshed_by", "value", "fetched_at"))
    batch = clean_points(fetches).withColumn("bucket", F.pmod(F.hash("series_id"), F.lit(BUCKETS)))
    batch = batch.withColumn("refreshed_by", F.lit(None).cast("string"))
    if not ST.path_exists(spark, path):
        with_metrics(batch.repartition("bucket").withColumn("known", known), run).drop("changed").write.partitionBy("bucket").parquet(path)
        return
    folder = new_store_dir(spark, "refreshed")
    batch.write.parquet(f"{folder}/batch")
    batch = spark.read.schema(batch.schema).parquet(f"{folder}/batch")
    # Series with equal hashes are computed again together, which changes nothing.
    touched = batch.select(F.xxhash64("series_id").alias("series")).distinct()
    touched = F.broadcast(touched) if touched.count() <= FEW_SERIES else touched
    stored = spark.read.schema(STORED).parquet(path)
    same = F.xxhash64("series_id") == F.col("series")
    both = stored.join(touched, same, "left_semi").select(batch.columns).unionByName(batch).repartition("bucket")
    points = latest_fetch(both.withColumn("known", known), [*SERIES, "period"], known=["known"])
    metrics = with_metrics(points, run)
    metrics.write.partitionBy("bucket").parquet(f"{folder}/metrics")
    metrics = spark.read.schema(metrics.schema).parquet(f"{folder}/metrics")
    changed = [r["bucket"] for r in metrics.where("changed").select("bucket").distinct().collect()]
    if changed:
        others = stored.where(F.col("bucket").isin(changed)).join(touched, same, "left_anti").repartition("bucket")
        # Folders are replaced only after all rows were read and written.
        (metrics.where(F.col("bucket").isin(changed)).drop("changed").unionByName(others).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def refresh_metrics(spark: SparkSession, base_dir: str, cut=DEFAULT_CUT, store: str | None = None) -> DataFrame:
    """Value, monthly change and accumulated growth of every point after the fetches from ``cut`` on were applied.

    ``refreshed`` marks the points that are new or whose latest 24 rows changed with these fetches.
    """
    path, run = f"{store or new_store_dir(spark, 'metrics')}/metrics", uuid.uuid4().hex
    observations, moment = table(spark, base_dir, "observations"), F.lit(str(cut)).cast("timestamp_ntz")
    if not ST.path_exists(spark, path):
        apply_fetches(spark, observations.where(F.col("fetched_at") < moment), path, "")
    apply_fetches(spark, observations.where(F.col("fetched_at") >= moment), path, run)
    return spark.read.schema(STORED).parquet(path).select(*KEY, "value", "pct_change", "acc_12", F.col("refreshed_by").eqNullSafe(F.lit(run)).alias("refreshed"))
