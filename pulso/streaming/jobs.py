"""Structured Streaming jobs: landed files are read as they arrive, state is checkpointed.

Every stream uses ``trigger(availableNow=True)`` so one call processes what
has landed and stops (a scheduler calls it again later), and a checkpoint
under the shared folder so a restart neither repeats nor loses input. Each
micro-batch is merged into a stored table with an idempotent rule (a
replayed batch yields the same table), and the job returns that table.

Row-offset windows (``lag``, row frames) are not allowed on streams, and
revisions change old rows, so the streams keep their results in tables and
recompute only the keys a batch touches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulso.operators import catalog as C
from pulso.plans.common import DEFAULT_AS_OF, table
from pulso.session import local_path, new_store_dir
from pulso.sources import payloads as P
from pulso.sources import store as ST
from pulso.sources.tables import SCHEMAS, nan_to_null


def stream_path(base_dir: str, name: str) -> str:
    """A streamable path for a landed table: its folder of files, or a glob matching its single file."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    local = local_path(path)
    if os.path.isdir(local):
        return path
    return path[:-1] + "[t]"


def read_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(base_dir, name))


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything that has landed, batch by batch through ``handler``, then stop."""
    q = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# ---- releases picked up once their reference period has data ----

RELEASE_SCHEMA = T.StructType([T.StructField("indicator_id", T.StringType()),
                               T.StructField("reference_period", T.DateType()),
                               T.StructField("first_seen", T.TimestampNTZType())])

#: Results as stored: one folder per micro-batch.
BATCHED_RELEASES = T.StructType([*RELEASE_SCHEMA, T.StructField("batch_id", T.LongType())])


def release_keys(calendar: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(series_id, indicator_id, reference_period)`` for every announced release of a catalog indicator."""
    rel = (calendar.where(F.col("reference_period").isNotNull()).select("source", "event", "reference_period")
           .distinct().join(catalog.select("indicator_id", "source", "event"), ["source", "event"])
           .select("indicator_id", "reference_period").distinct())
    measures = C.bind_measures(catalog, extra=()).select("indicator_id", "series_id").distinct()
    return rel.join(measures, "indicator_id")


def first_seen(rows: DataFrame) -> DataFrame:
    return rows.groupBy("indicator_id", "reference_period").agg(F.min("first_seen").alias("first_seen"))


def stream_releases_from(spark: SparkSession, base_dir: str, store: str, as_of=DEFAULT_AS_OF,
                         publish: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Watch observations land; record when each release's reference period first has data; publish.

    A release stays open until its data arrives. Each micro-batch writes the releases that it fulfils, or fulfils
    earlier than known, to a folder of its own, so no result is ever rewritten and a run stopped at any point goes
    on without loss. The batch is also landed into the stored history, and with ``publish`` the day's publishing
    run is repeated over that history, so a release that was stale earlier is published once its data arrives.
    """
    from pulso.plans.history import land_observations
    from pulso.plans.publish import load_tables, publish_all_tables

    keys = release_keys(table(spark, base_dir, "calendar"), table(spark, base_dir, "catalog"))
    keys = keys.withColumnRenamed("reference_period", "period").checkpoint(eager=True)
    out = f"{store}/releases"

    def handle(batch: DataFrame, batch_id: int) -> None:
        valued = batch.where(nan_to_null("value").isNotNull()).groupBy("series_id", "period").agg(F.min("fetched_at").alias("first_seen"))
        hits = first_seen(valued.join(keys, ["series_id", "period"]).withColumnRenamed("period", "reference_period"))
        earlier = ST.read_or_empty(spark, out, BATCHED_RELEASES).where(F.col("batch_id") < batch_id)
        known = first_seen(earlier).withColumnRenamed("first_seen", "known")
        new = hits.join(known, ["indicator_id", "reference_period"], "left").where("known IS NULL OR first_seen < known").drop("known")
        ST.write_batch(new, out, batch_id)
        history = land_observations(spark, batch, f"{store}/observations", f"{store}/quarantine")
        if publish:
            publish_all_tables(spark, load_tables(spark, base_dir) | {"observations": history}, as_of, f"{store}/publish")

    run_available(read_stream(spark, base_dir, "observations", files_per_batch), handle, f"{store}/_checkpoints/releases")
    return first_seen(ST.read_or_empty(spark, out, BATCHED_RELEASES))


def stream_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Releases with the time their reference period first had data, from the observation stream."""
    return stream_releases_from(spark, base_dir, new_store_dir(spark, "stream_releases"))


# ---- one publication per indicator per day and per month ----

ATTEMPTS = "source string, indicator_id string, run_date date, attempts long"


def publish_once_from(spark: SparkSession, base_dir: str, store: str, files_per_batch: int | None = None) -> DataFrame:
    """Count posted attempts per ``(source, indicator_id, run_date)`` as the ledger grows.

    The stream keeps no state: each micro-batch writes its own counts once, and reading adds them up and marks each
    indicator's first run date in a month. Late ledger rows of any age count.
    """
    out = f"{store}/publish_once"

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = batch.where(F.col("posted") & F.col("indicator_id").isNotNull())
        ST.write_batch(counted.groupBy("source", "indicator_id", "run_date").agg(F.count(F.lit(1)).alias("attempts")), out, batch_id)

    run_available(read_stream(spark, base_dir, "ledger", files_per_batch), handle, f"{store}/_checkpoints/publish_once")
    counts = ST.read_or_empty(spark, out, ATTEMPTS).groupBy("source", "indicator_id", "run_date").agg(F.sum("attempts").alias("attempts"))
    month = Window.partitionBy("source", "indicator_id", F.trunc("run_date", "month"))
    return counts.withColumn("first_of_month", F.col("run_date") == F.min("run_date").over(month))


def stream_publish_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posted attempts per indicator and day, with the first posting of each month marked."""
    return publish_once_from(spark, base_dir, new_store_dir(spark, "stream_publish_once"))


# ---- late and revised daily values within five days ----

REVISION_DAYS = 5

REVISION_SCHEMA = T.StructType([T.StructField("series_id", T.StringType()), T.StructField("period", T.DateType()),
                                T.StructField("value", T.DoubleType()), T.StructField("value_at", T.TimestampNTZType()),
                                T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("year", T.IntegerType())])


def revision_merge(rows: DataFrame) -> DataFrame:
    """Per ``(series_id, period)``: latest counted fetch, and the value of the latest fetch that has one.

    ``rows`` carry ``value, value_at, fetched_at``; the rule is associative,
    so stored rows and new rows can be merged in any grouping.
    """
    has = F.col("value").isNotNull()
    return (rows.groupBy("series_id", "period")
            .agg(F.max("fetched_at").alias("fetched_at"),
                 F.max(F.when(has, F.struct(F.col("value_at"), F.col("value")))).alias("v"))
            .select("series_id", "period", F.col("v.value").alias("value"), F.col("v.value_at").alias("value_at"),
                    "fetched_at", F.year("period").alias("year")))


def revisions_from(spark: SparkSession, base_dir: str, store: str, lookback_days: int = REVISION_DAYS,
                   files_per_batch: int | None = None) -> DataFrame:
    """Upsert late or revised daily values (fetched at most ``lookback_days`` after their date)."""
    cat = table(spark, base_dir, "catalog")
    daily = (cat.where(F.col("freq") == "daily").select(F.explode("measures.series_id").alias("series_id"))
             .distinct().checkpoint(eager=True))
    out = f"{store}/revisions"
    obs = read_stream(spark, base_dir, "observations", files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counted = (batch.join(daily, "series_id", "left_semi")
                   .where(F.to_date("fetched_at") <= F.date_add("period", lookback_days))
                   .select("series_id", "period", nan_to_null("value").alias("value"),
                           F.col("fetched_at").alias("value_at"), "fetched_at"))
        new = revision_merge(counted)
        if ST.path_exists(spark, out):
            stored = spark.read.schema(REVISION_SCHEMA).parquet(out)
            touched = new.select("year").distinct()
            both = stored.join(touched, "year", "left_semi").drop("year").unionByName(new.drop("year"))
            new = revision_merge(both)
        ST.upsert_by_key(spark, out, new, ["series_id", "period"], ["year"])

    run_available(obs, handle, f"{store}/_checkpoints/revisions")
    return ST.read_or_empty(spark, out, REVISION_SCHEMA).select("series_id", "period", "value", "fetched_at")


def stream_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored daily values after applying arrivals within five days of their date."""
    return revisions_from(spark, base_dir, new_store_dir(spark, "stream_revisions"))


# ---- landed payloads decoded as they arrive ----

DECODED_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("target", T.StringType()),
    T.StructField("series_key", T.StringType()), T.StructField("period", T.DateType()),
    T.StructField("value", T.DoubleType()), T.StructField("event", T.StringType()),
    T.StructField("release_date", T.DateType()), T.StructField("release_time", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


#: Every kind of payload that holds observations or calendar rows.
DECODED_KINDS = ["agenda_json", "long_json", "month_matrix_json", *[kind for kind in P.PAGE_READERS if kind != "headings_html"]]


def decode_any(payloads: DataFrame) -> DataFrame:
    """Decode every known kind of payload, raw or read before, into observation-like or calendar rows."""
    fields = [f for f in DECODED_SCHEMA.fields if f.name not in ("payload_id", "kind", "source", "target", "batch_id")]

    def shape(df: DataFrame, kind: str, target: str, **cols) -> DataFrame:
        return df.select("payload_id", F.lit(kind).alias("kind"), F.lit(target).alias("target"),
                         *[cols.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])

    parts = [
        shape(P.decode_agenda_json(payloads), "agenda_json", "calendar", event=F.col("event"),
              release_date=F.col("release_date"), period=F.col("reference_period")),
        shape(P.decode_calendar_list(payloads), "calendar_list_html", "calendar",
              event=P.split_reference_suffix("title"),
              release_date=F.col("release_date"), period=F.col("reference_period")),
        shape(P.decode_calendar_grid(payloads), "calendar_grid_html", "calendar", event=F.col("event"),
              release_date=F.col("release_date"), release_time=F.col("release_time"),
              period=F.col("reference_period")),
        shape(P.decode_long_json(payloads), "long_json", "observations", series_key=F.col("variable"),
              period=F.col("period"), value=F.col("value")),
        shape(P.decode_result_table(payloads), "result_html", "observations", series_key=F.col("label"),
              period=F.col("period"), value=F.col("value")),
        shape(P.decode_month_matrix(payloads), "month_matrix_json", "observations", series_key=F.col("offence"),
              period=F.col("period"), value=F.col("count")),
        shape(P.decode_workbook(payloads), "workbook", "observations", series_key=F.col("label"),
              period=F.col("period"), value=F.col("value")),
        shape(P.extract_gap_pages(payloads).select(
            "payload_id", "date", F.explode(F.array(
                F.struct(F.lit("diesel_pct").alias("k"), F.col("diesel_pct").alias("v")),
                F.struct(F.lit("diesel_brl").alias("k"), F.col("diesel_brl").alias("v")),
                F.struct(F.lit("gasolina_pct").alias("k"), F.col("gasolina_pct").alias("v")),
                F.struct(F.lit("gasolina_brl").alias("k"), F.col("gasolina_brl").alias("v")))).alias("kv")),
            "prose_html", "observations", series_key=F.col("kv.k"), period=F.col("date"), value=F.col("kv.v")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.join(payloads.select("payload_id", "kind", "source"), ["payload_id", "kind"])
    return out.select([name for name in DECODED_SCHEMA.names if name != "batch_id"])


def landed_payloads_from(spark: SparkSession, base_dir: str, store: str, files_per_batch: int | None = None) -> DataFrame:
    """Decode payloads batch by batch; each batch's rows have a folder of their own, so a repeated batch replaces only itself.

    A batch is scanned once: the texts of its pages are written by kind, and each decoder reads those of its own kind.
    """
    out = f"{store}/decoded"

    def handle(batch: DataFrame, batch_id: int) -> None:
        read, stage = P.read_pages(batch, DECODED_KINDS), ST.staging_path(spark, "pages")
        read.write.partitionBy("kind").parquet(stage)
        ST.write_batch(decode_any(spark.read.schema(read.schema).parquet(stage)), out, batch_id)
        ST.remove_own_folder(spark, stage)

    run_available(read_stream(spark, base_dir, "payloads", files_per_batch), handle, f"{store}/_checkpoints/payloads")
    return ST.read_or_empty(spark, out, DECODED_SCHEMA).drop("batch_id")


def stream_landed_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads decoded as they land into observation and calendar rows."""
    return landed_payloads_from(spark, base_dir, new_store_dir(spark, "stream_payloads"))
