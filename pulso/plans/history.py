"""History jobs: land raw fetches as a clean history, merge new fetches into it, overlay pages.

The stored observation history holds one row per ``(series_id, period)``,
partitioned by the period's ``year``: a batch of new fetches (recent points
plus a few late ones) only rewrites the years it touches, and a key stays in
its partition even when its source changes. Landing is idempotent: the winner of a key is decided by the same
rule on old and new rows together, so landing the same input twice leaves
the history unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.operators import publish as PB
from pulso.operators.points import clean_points, latest_fetch
from pulso.plans.common import DEFAULT_AS_OF, table
from pulso.session import new_store_dir
from pulso.sources import store as ST
from pulso.sources.tables import SCHEMAS, nan_to_null

HISTORY_COLUMNS = ["series_id", "period", "value", "fetched_at", "source"]
HISTORY_PARTITIONS = ["year"]


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("period"))


def quarantine_reason():
    """Why a landed row cannot enter the history (NULL when it can)."""
    c = F.col
    return (F.when(c("series_id").isNull() | (F.trim(c("series_id")) == ""), "missing series_id")
            .when(c("period").isNull(), "missing period")
            .when(c("fetched_at").isNull(), "missing fetched_at")
            .when(c("source").isNull() | (F.trim(c("source")) == ""), "missing source"))


def land_observations(spark: SparkSession, raw: DataFrame, history_path: str, quarantine_path: str) -> DataFrame:
    """Land raw fetches into the history at ``history_path``; bad rows go to ``quarantine_path``.

    Only the years present in the batch are rewritten.
    Returns the stored history.
    """
    checked = raw.withColumn("reason", quarantine_reason())
    bad = checked.where(F.col("reason").isNotNull())
    good = checked.where(F.col("reason").isNull()).select(
        "series_id", "period", nan_to_null("value").alias("value"), "fetched_at", "source")
    ST.append_new_keys(spark, quarantine_path, bad, bad.columns, [])  # a repeated batch adds nothing
    batch = with_year(latest_fetch(good, ["series_id", "period"], ["source"]).select(*HISTORY_COLUMNS))
    schema = batch.schema
    if ST.path_exists(spark, history_path):
        stored = spark.read.schema(schema).parquet(history_path)
        touched = batch.select(*HISTORY_PARTITIONS).distinct()
        both = stored.join(touched, HISTORY_PARTITIONS, "left_semi").unionByName(batch)
        batch = with_year(latest_fetch(both, ["series_id", "period"], ["source"]).select(*HISTORY_COLUMNS))
    ST.upsert_by_key(spark, history_path, batch, ["series_id", "period"], HISTORY_PARTITIONS)
    return ST.read_or_empty(spark, history_path, schema).select(*HISTORY_COLUMNS)


def ingest_observations(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Land the raw observation fetches as a clean history of one value per series and period."""
    store = store or new_store_dir(spark, "history")
    raw = spark.read.schema(SCHEMAS["observations"]).parquet(f"{base_dir.rstrip('/')}/observations.parquet")
    return land_observations(spark, raw, f"{store}/observations", f"{store}/quarantine").select(*HISTORY_COLUMNS)


DEFAULT_CUT = dt.datetime(2026, 1, 1)


def upsert_history(spark: SparkSession, base_dir: str, cut=DEFAULT_CUT, store: str | None = None) -> DataFrame:
    """Merge the fetches made from ``cut`` on into the history stored before it (new value wins, even NULL)."""
    store = store or new_store_dir(spark, "upsert")
    obs = table(spark, base_dir, "observations")
    cut_ts = F.lit(str(cut)).cast("timestamp_ntz")
    stored = with_year(clean_points(obs.where(F.col("fetched_at") < cut_ts), with_source=True))
    batch = with_year(clean_points(obs.where(F.col("fetched_at") >= cut_ts), with_source=True))
    path = f"{store}/observations"
    ST.upsert_by_key(spark, path, stored, ["series_id", "period"], HISTORY_PARTITIONS)
    ST.upsert_by_key(spark, path, batch, ["series_id", "period"], HISTORY_PARTITIONS)
    return ST.read_or_empty(spark, path, stored.schema).select("series_id", "period", "value", "fetched_at")


def overlay_history(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recent gap pages laid over the stored gap history cell by cell; rows still missing a value dropped."""
    recent = PB.recent_gap_rows(table(spark, base_dir, "payloads"), as_of)
    return PB.overlay_history(table(spark, base_dir, "gap_history"), recent)
