"""Release jobs: due indicators, ledger checks, freshness and data checks for one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.operators import releases as R
from pulso.operators.catalog import bind_measures
from pulso.operators.offences import REGIONS
from pulso.operators.points import clean_points, points_of_series
from pulso.plans.common import DEFAULT_AS_OF, table
from pulso.sources.tables import SCHEMAS, nan_to_null, table_path


def due(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return R.due_releases(table(spark, base_dir, "calendar"), table(spark, base_dir, "catalog"), as_of)


def due_releases(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Indicators due for release on ``as_of``, with reference period and release time."""
    return due(spark, base_dir, as_of).select("source", "indicator_id", "event", "reference_period", "release_time")


def unpublished_today(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Due indicators split into still to publish and already posted on ``as_of``."""
    d = R.mark_already(due(spark, base_dir, as_of), table(spark, base_dir, "ledger"), as_of)
    return d.select("source", "indicator_id", "reference_period", "already")


def unpublished_this_month(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each catalog indicator was already posted in ``as_of``'s month."""
    cat = table(spark, base_dir, "catalog").select("indicator_id", "source")
    runs = R.posted_in_month(table(spark, base_dir, "ledger"), as_of)
    return (cat.join(runs, ["source", "indicator_id"], "left")
            .select("indicator_id", F.col("last_run").isNotNull().alias("posted_this_month"), "last_run"))


def group_complete(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per source: whether every indicator due on ``as_of`` is already posted."""
    d = R.mark_already(due(spark, base_dir, as_of), table(spark, base_dir, "ledger"), as_of)
    g = d.groupBy("source").agg(F.count_distinct("indicator_id").alias("due"),
                                F.count_distinct(F.when(F.col("already"), F.col("indicator_id"))).alias("done"))
    return g.withColumn("complete", F.col("due") == F.col("done"))


def due_measure_points(spark: SparkSession, base_dir: str, due_df: DataFrame, as_of) -> DataFrame:
    """Points (as of the end of ``as_of``) of the due indicators' measures only.

    The observations are semi-joined to the due series before the point
    reduction, so the heavy aggregate only sees the series a run needs.
    """
    cat = table(spark, base_dir, "catalog")
    pts = points_of_series(table(spark, base_dir, "observations"), R.due_series(due_df, cat), as_of)
    m = bind_measures(cat.join(due_df.select("indicator_id").distinct(), "indicator_id", "left_semi"),
                      extra=("multiplier",))
    return m.join(pts, "series_id").withColumn("value", F.col("value") * F.col("multiplier"))


def fresh_exact(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per due release: is the latest data exactly for the announced reference period?"""
    d = due(spark, base_dir, as_of)
    latest = R.latest_nonnull_period(due_measure_points(spark, base_dir, d, as_of))
    return (d.join(latest, "indicator_id", "left")
            .select("indicator_id", "reference_period", "latest_period",
                    R.fresh_exact("latest_period", "reference_period").alias("fresh")))


def fresh_previous_month(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per catalog indicator: is its latest data for the month before ``as_of``'s month?"""
    cat = table(spark, base_dir, "catalog")
    pts = clean_points(table(spark, base_dir, "observations"), as_of=as_of)
    m = bind_measures(cat, extra=()).join(pts, "series_id")
    latest = R.latest_nonnull_period(m)
    return (cat.select("indicator_id").join(latest, "indicator_id", "left")
            .select("indicator_id", "latest_period", R.fresh_previous_month("latest_period", as_of).alias("fresh")))


def has_data(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per due indicator: the number of non-null points and whether there is any."""
    d = due(spark, base_dir, as_of).select("indicator_id").distinct()
    latest = R.latest_nonnull_period(due_measure_points(spark, base_dir, d, as_of))
    return (d.join(latest, "indicator_id", "left")
            .select("indicator_id", F.coalesce("points", F.lit(0)).cast("long").alias("points"))
            .withColumn("has_data", F.col("points") > 0))


GAP_KINDS = ["listing_html", "prose_html"]
GAP_SOURCE = "fuel_importers"


def request_manifest(spark: SparkSession, base_dir: str, start="2026-12-08", end="2026-12-15") -> DataFrame:
    """The fuel-gap payloads a run needs (one per weekday and kind) and whether each has landed."""
    wanted = (spark.range(1).select(F.explode(R.business_day_manifest(start, end, GAP_KINDS)).alias("w"))
              .select("w.day", "w.kind"))
    s, e = R._d(start), R._d(end)
    landed = (table(spark, base_dir, "payloads")
              .where((F.col("source") == GAP_SOURCE) & (F.col("status") == 200) & F.col("kind").isin(*GAP_KINDS)
                     & (F.col("fetched_at") >= s.cast("timestamp_ntz"))
                     & (F.col("fetched_at") < F.date_add(e, 1).cast("timestamp_ntz")))
              .groupBy(F.to_date("fetched_at").alias("day"), "kind")
              .agg(F.max("payload_id").alias("payload_id")))
    return (wanted.join(landed, ["day", "kind"], "left")
            .select("day", "kind", F.col("payload_id").isNotNull().alias("landed"), "payload_id"))


REQUESTED_SOURCES = ["central_bank", "stats_office", "survey_institute", "auto_makers"]
CODED_SOURCE, OFFENCE_SOURCE, FIRST_OFFENCE_YEAR = "central_bank", "public_safety", 2022


def series_requests(spark: SparkSession, base_dir: str, start, end) -> DataFrame:
    """What releases from ``start`` to ``end`` need: each coded series, or the payload that holds an indicator.

    A request has landed if its latest successful fetch was made on the release day or later.
    """
    calendar = table(spark, base_dir, "calendar").where(F.col("source").isin(REQUESTED_SOURCES) & F.col("release_date").between(R._d(start), R._d(end)))
    catalog = table(spark, base_dir, "catalog")
    due = calendar.join(catalog.select("source", "event", "indicator_id", "measures"), ["source", "event"])
    coded = F.col("source") == CODED_SOURCE
    items = F.explode(F.when(coded, F.array_compact("measures.series_id")).otherwise(F.array("indicator_id"))).alias("item")
    wanted = due.select("source", coded.alias("coded"), items, F.col("release_date").alias("day")).distinct()
    series = table(spark, base_dir, "observations").groupBy(F.col("series_id").alias("item")).agg(F.max("fetched_at").alias("fetched"))
    pages = table(spark, base_dir, "payloads").where("status = 200").groupBy("url").agg(F.max("fetched_at").alias("fetched"))
    held = spark.read.schema("url string, indicator_id string").parquet(table_path(base_dir, "payload_indicators"))
    payloads = held.join(pages, "url").groupBy(F.col("indicator_id").alias("item")).agg(F.max("fetched").alias("fetched"))
    latest = series.withColumn("coded", F.lit(True)).unionByName(payloads.withColumn("coded", F.lit(False)))
    return wanted.join(latest, ["item", "coded"], "left").select(
        "source", F.lit("series").alias("kind"), "item", "day", F.coalesce(F.to_date("fetched") >= F.col("day"), F.lit(False)).alias("landed"))


def fetch_plan(spark: SparkSession, base_dir: str, start="2026-01-01", end="2026-12-31") -> DataFrame:
    """Every request that the feeds need from ``start`` to ``end`` and whether its answer has landed.

    Calendar pages are asked for once a month and publisher, offence counts once a year and region, gap pages every
    weekday, and series for each release.
    """
    def each(values: list[str], name: str):
        return F.explode(F.array(*map(F.lit, values))).alias(name)

    first, last = R._d(start), R._d(end)
    pages = spark.read.schema(SCHEMAS["payloads"]).parquet(table_path(base_dir, "calendar_pages")).where("status = 200")
    fetched = pages.select("source", F.to_date(F.trunc("fetched_at", "month")).alias("day"), F.lit(True).alias("got")).distinct()
    months = spark.range(1).select(F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))).alias("day"))
    calendars = months.select("day", each(REQUESTED_SOURCES, "source")).join(fetched, ["source", "day"], "left").select(
        "source", F.lit("calendar").alias("kind"), F.col("source").alias("item"), "day", F.col("got").isNotNull().alias("landed"))
    gaps = request_manifest(spark, base_dir, start, end).select(F.lit(GAP_SOURCE).alias("source"), F.lit("gap").alias("kind"), F.col("kind").alias("item"), "day", "landed")
    counted = table(spark, base_dir, "offence_months").select("year", F.col("region").alias("item"), F.lit(True).alias("got")).distinct()
    years = spark.range(FIRST_OFFENCE_YEAR, int(str(end)[:4]) + 1).select(F.col("id").cast("int").alias("year"))
    offences = years.select("year", each(list(REGIONS), "item")).join(counted, ["year", "item"], "left").select(
        F.lit(OFFENCE_SOURCE).alias("source"), F.lit("offence").alias("kind"), "item", F.make_date("year", F.lit(1), F.lit(1)).alias("day"),
        F.col("got").isNotNull().alias("landed"))
    return calendars.unionByName(series_requests(spark, base_dir, start, end)).unionByName(gaps).unionByName(offences)


def release_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per announced release: when its reference period first had a value, and how many days after the release date.

    Negative lags mean the data was fetched before the announced date; NULL
    means it never arrived. Operators use it to see which publishers run late
    and when a stale release is likely to be picked up.
    """
    cal = table(spark, base_dir, "calendar").where(F.col("reference_period").isNotNull())
    cat = table(spark, base_dir, "catalog")
    rel = (cal.select("source", "event", "release_date", "reference_period").distinct()
           .join(cat.select("indicator_id", "source", "event"), ["source", "event"])
           .select("indicator_id", "release_date", "reference_period").distinct())
    measures = bind_measures(cat, extra=()).select("indicator_id", "series_id").distinct()
    wanted = rel.select("indicator_id", "reference_period").distinct().join(measures, "indicator_id")
    obs = (table(spark, base_dir, "observations").where(nan_to_null("value").isNotNull())
           .select("series_id", F.col("period").alias("reference_period"), "fetched_at"))
    first = (wanted.join(obs, ["series_id", "reference_period"])
             .groupBy("indicator_id", "reference_period").agg(F.min("fetched_at").alias("first_seen")))
    return (rel.join(first, ["indicator_id", "reference_period"], "left")
            .select("indicator_id", "reference_period", "release_date", "first_seen",
                    F.datediff(F.to_date("first_seen"), F.col("release_date")).alias("lag_days")))
