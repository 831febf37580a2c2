"""Jobs that turn fetched pages into the tables other jobs read: the release calendar and observations.

Pages are decoded by ``pulso.sources.payloads``; here their rows are mapped to catalog events and series.
What cannot be mapped or read is listed by a job of its own, with the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.functions.dates import month_before, stripped
from pulso.operators.catalog import bind_measures
from pulso.operators.points import end_of_day, latest_fetch
from pulso.plans.common import table
from pulso.plans.history import land_observations
from pulso.session import new_store_dir
from pulso.sources import payloads as P
from pulso.sources.tables import SCHEMAS, nan_to_null, table_path

CALENDAR_KINDS = ["agenda_json", "calendar_list_html", "calendar_grid_html", "headings_html"]
VALUE_KINDS = ["long_json", "result_html", "workbook"]
RELEASE = ["source", "event", "release_date", "reference_period"]

#: From here on, a listed title speaks of its reference period.
PERIOD_NOTE = "(?s)Período de referência.*"


def fetched_by(rows: DataFrame, as_of) -> DataFrame:
    """The fetches made by the end of ``as_of``; all of them if it is None."""
    return rows if as_of is None else rows.where(F.col("fetched_at") < end_of_day(as_of))


def fetched_calendar_pages(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """All fetches of calendar pages by the end of ``as_of``, from both tables that hold them."""
    columns = ["payload_id", "source", "kind", "url", "fetched_at", "status", "body"]
    pages = spark.read.schema(SCHEMAS["payloads"]).parquet(table_path(base_dir, "calendar_pages"))
    both = table(spark, base_dir, "payloads").select(columns).unionByName(pages.select(columns))
    return fetched_by(both.where(F.col("kind").isin(CALENDAR_KINDS)), as_of)


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest successful fetch of every url; only ids are grouped, not bodies."""
    good = pages.where((F.col("status") == 200) & F.col("body").isNotNull())
    last = good.groupBy("url").agg(F.max(F.struct("fetched_at", "payload_id"))["payload_id"].alias("payload_id"))
    return good.join(last.select("payload_id"), "payload_id", "left_semi")


def read_once(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Calendar pages with their texts, read in one pass and written by kind, so that no decoder reads a page again."""
    read, path = P.read_pages(pages, CALENDAR_KINDS), new_store_dir(spark, "calendar-pages")
    read.write.partitionBy("kind").parquet(path)
    return spark.read.schema(read.schema).parquet(path)


def decoded_releases(pages: DataFrame) -> DataFrame:
    """Every release that the pages announce: payload_id, event, release_date, reference_period."""
    items = P.agenda_items(pages).withColumn("event", stripped(P.decode_entities(F.col("event"))))
    listed = P.decode_calendar_list(pages).withColumn("event", stripped(F.regexp_replace("title", PERIOD_NOTE, "")))
    headings = (P.heading_release_dates(pages).withColumn("event", F.lit(None).cast("string"))
                .withColumn("reference_period", month_before("release_date")))
    found = [P.with_follow_ups(items), listed, P.decode_calendar_grid(pages), headings]
    return reduce(DataFrame.union, [d.select("payload_id", *RELEASE[1:]) for d in found])


def announced(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Dated releases of the latest pages with their publisher and fetch time; headings name no event."""
    pages = read_once(spark, latest_pages(fetched_calendar_pages(spark, base_dir, as_of)))
    rows = decoded_releases(pages).join(pages.select("payload_id", "source", "kind", "fetched_at"), "payload_id")
    return rows.where(F.col("release_date").isNotNull() & (F.col("event").isNotNull() | (F.col("kind") == "headings_html")))


def catalog_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "catalog").select("source", "event").distinct()


def page_releases(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """The releases that pages fetched by the end of ``as_of`` announce, with the time of the latest page.

    An event counts if the catalog names it for that publisher. Pages that only give dates name no event.
    """
    rows = announced(spark, base_dir, as_of)
    named = rows.join(catalog_events(spark, base_dir), ["source", "event"], "left_semi")
    dated = rows.where(F.col("event").isNull())
    found = named.select(*RELEASE, "fetched_at").union(dated.select(*RELEASE, "fetched_at"))
    return found.groupBy(*RELEASE).agg(F.max("fetched_at").alias("fetched_at"))


def calendar_from_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The release calendar as fetched pages announce it, and whether the landed calendar has each release.

    An event counts if the catalog names it for that publisher. Pages that only give dates stand for the
    month before, without an event. The columns of the landed calendar come first, so publishing jobs can read it.
    """
    found = page_releases(spark, base_dir)
    calendar = table(spark, base_dir, "calendar").select(RELEASE)
    days = calendar.select("source", F.lit(None).cast("string").alias("event"), "release_date", F.lit(None).cast("date").alias("reference_period"))
    known = calendar.where(F.col("event").isNotNull()).union(days).distinct().withColumn("landed", F.lit(True)).alias("k")
    period = F.when(F.col("f.event").isNotNull(), F.col("f.reference_period"))
    same = ((F.col("f.source") == F.col("k.source")) & (F.col("f.release_date") == F.col("k.release_date"))
            & F.col("f.event").eqNullSafe(F.col("k.event")) & period.eqNullSafe(F.col("k.reference_period")))
    return found.alias("f").join(known, same, "left").select("f.*", F.coalesce("k.landed", F.lit(False)).alias("landed"))


def unknown_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announced events that no catalog row of their publisher names, with the number of their releases."""
    rows = announced(spark, base_dir).where(F.col("event").isNotNull())
    return (rows.join(catalog_events(spark, base_dir), ["source", "event"], "left_anti")
            .groupBy("source", "event").agg(F.count_distinct("release_date").alias("releases")))


def without_rows(pages: DataFrame, decoded: DataFrame, body: str) -> DataFrame:
    """Fetches that gave no rows: payload_id, source, kind, url and the ``reason``."""
    reason = (F.when(F.col("status").isNull() | (F.col("status") != 200), F.concat(F.lit("status "), F.coalesce(F.col("status").cast("string"), F.lit("unknown"))))
              .when(F.expr(body).isNull(), "no body").otherwise("nothing readable in the body"))
    return (pages.withColumn("reason", reason).select("payload_id", "source", "kind", "url", "reason")
            .join(decoded.select("payload_id"), "payload_id", "left_anti"))


def unreadable_calendar_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar pages that announce nothing, with the reason."""
    pages = fetched_calendar_pages(spark, base_dir)
    releases = decoded_releases(read_once(spark, pages))
    return without_rows(pages, releases.where("release_date IS NOT NULL OR event IS NOT NULL"), "body")


def decoded_values(payloads: DataFrame) -> DataFrame:
    """Every value in series payloads: payload_id, label, period, value."""
    found = [P.decode_long_json(payloads).withColumnRenamed("variable", "label"), P.decode_result_table(payloads), P.decode_workbook(payloads)]
    return reduce(DataFrame.union, [d.select("payload_id", "label", "period", nan_to_null("value").alias("value")) for d in found])


def labelled_values(spark: SparkSession, base_dir: str, as_of=None, due: DataFrame | None = None) -> DataFrame:
    """Decoded values with their payload's source, url and fetch time, and the series of each measure they belong to.

    ``as_of`` leaves out later fetches; ``due`` (indicator_id) keeps only payloads of these indicators.
    """
    payloads = fetched_by(table(spark, base_dir, "payloads").where(F.col("kind").isin(VALUE_KINDS)), as_of)
    indicators = spark.read.schema("url string, indicator_id string").parquet(table_path(base_dir, "payload_indicators"))
    measures = bind_measures(table(spark, base_dir, "catalog"), extra=()).select("indicator_id", "label", "series_id")
    if due is not None:
        siblings = measures.join(due.select("indicator_id").distinct(), "indicator_id", "left_semi").select("series_id").distinct()
        indicators = indicators.join(measures.join(siblings, "series_id", "left_semi").select("indicator_id").distinct(), "indicator_id", "left_semi")
        payloads = payloads.join(indicators.select("url").distinct(), "url", "left_semi")
    series = indicators.join(measures, "indicator_id").select("url", "label", "series_id").distinct()
    values = decoded_values(payloads).where(F.col("period").isNotNull())
    return values.join(payloads.select("payload_id", "source", "url", "fetched_at"), "payload_id").join(series, ["url", "label"], "left")


def payload_observations(spark: SparkSession, base_dir: str, as_of=None, due: DataFrame | None = None) -> DataFrame:
    """One observation per series and period from fetched payloads: the latest fetch wins, even without a value."""
    values = labelled_values(spark, base_dir, as_of, due).where(F.col("series_id").isNotNull())
    return latest_fetch(values, ["series_id", "period"], ["source"]).select("series_id", "period", "value", "fetched_at", "source")


def land_payload_values(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Merge the values of fetched payloads into the history under ``store`` (a new one if not given); returns it.

    Decoded values are written once, so that merging them doesn't read the pages again.
    """
    run = new_store_dir(spark, "payload-values")
    found = payload_observations(spark, base_dir)
    found.write.parquet(f"{run}/decoded")
    decoded, store = spark.read.schema(found.schema).parquet(f"{run}/decoded"), store or run
    history = land_observations(spark, decoded, f"{store}/history", f"{store}/quarantine")
    return history.select("series_id", "period", "value", "fetched_at", "source")


def values_without_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded values that belong to no measure of the catalog."""
    return labelled_values(spark, base_dir).where(F.col("series_id").isNull()).select("payload_id", "source", "url", "label", "period", "value")


def unreadable_value_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series payloads without a dated value, with the reason."""
    payloads = table(spark, base_dir, "payloads").where(F.col("kind").isin(VALUE_KINDS))
    return without_rows(payloads, decoded_values(payloads).where(F.col("period").isNotNull()), "coalesce(body, string(content))")
