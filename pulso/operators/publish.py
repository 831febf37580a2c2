"""Publishing runs: which due indicators to publish today, with report text and chart rows.

A run takes the landed tables as DataFrames and one ``as_of`` day and
returns one status row per due indicator:

``already_published`` → ``no_data`` → ``stale`` → ``error`` → ``published``

(the first rule that applies wins). Everything is one lazy plan per feed;
the only per-indicator work is the report and chart builders, which see just
the due indicators' measure points. Those points are checkpointed once
(they feed the freshness check, ten report builders and eight chart
builders), so the observations are scanned once per run and a lost
executor never replays the whole lineage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulso.functions.dates import month_before
from pulso.operators import charts as CH
from pulso.operators import gap as G
from pulso.operators import offences as O
from pulso.operators import releases as R
from pulso.operators import reports as RP
from pulso.operators.catalog import REPORT_KINDS, bind_measures
from pulso.operators.points import points_of_series
from pulso.sources.payloads import extract_gap_pages

log = logging.getLogger(__name__)

DISPLAY = ("source", "multiplier", "report_kind", "chart_kind", "freq", "unit", "transform", "event",
           "name", "subtitle", "icon")

STATUS_COLUMNS = ["source", "indicator_id", "reference_period", "status", "text"]

CHART_ROW = T.StructType([
    T.StructField("panel", T.StringType()), T.StructField("measure", T.StringType()),
    T.StructField("period", T.DateType()), T.StructField("x_label", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("base", T.DoubleType()),
    T.StructField("label_pos", T.DoubleType()), T.StructField("sign_class", T.StringType()),
    T.StructField("is_last", T.BooleanType()),
])


def _d(x) -> Column:
    return R._d(x)


def status_rule(already: Column, points: Column, fresh: Column, builder_known: Column) -> Column:
    return (F.when(already, "already_published")
            .when(F.coalesce(points, F.lit(0)) == 0, "no_data")
            .when(~F.coalesce(fresh, F.lit(False)), "stale")
            .when(~builder_known, "error")
            .otherwise("published"))


def due_points(observations: DataFrame, catalog: DataFrame, due: DataFrame, as_of) -> DataFrame:
    """Scaled measure points of the due indicators, as of the end of ``as_of``.

    Observations are semi-joined to the due series before the point
    reduction, so only the needed series are aggregated.
    """
    cat = catalog.join(due.select("indicator_id").distinct(), "indicator_id", "left_semi")
    measures = bind_measures(cat, extra=DISPLAY)
    series = measures.select("series_id").distinct()
    pts = points_of_series(observations, series, as_of)
    return measures.join(pts, "series_id").withColumn("value", F.col("value") * F.col("multiplier"))


#: What builds the texts or charts of one kind: the rows of its indicators, and the function from rows to results.
Builder = tuple[DataFrame, Callable[[DataFrame], DataFrame]]

#: Indicators are told apart by hashes of their ids below this number, which halves down to a single one.
ID_HASHES = 1 << 30

#: After so many single failures the indicators of a failing part are given up together.
MOST_SEARCHED = 20


def built_by_kind(builders: dict[str, Builder], empty: DataFrame) -> tuple[DataFrame, list[str]]:
    """The results of all ``builders``, and the ids of the indicators whose build failed.

    All kinds are built in one job. Only if that fails is each kind built by itself, and a kind that fails is
    halved until the failing indicators stand alone, so that no other indicator loses its result.
    """
    try:
        return reduce(DataFrame.unionByName, [build(rows) for rows, build in builders.values()], empty).checkpoint(eager=True), []
    except Exception as error:
        log.warning("building kind by kind after a failure: %s", error)
    built, failed = empty, []
    for kind, (rows, build) in builders.items():
        parts, lost = [(0, ID_HASHES)], []
        while parts:
            low, high = parts.pop()
            part = rows.where(F.pmod(F.xxhash64("indicator_id"), F.lit(ID_HASHES)).between(low, high - 1))
            try:
                built = built.unionByName(build(part).checkpoint(eager=True))
                continue
            except Exception as error:
                log.warning("part of kind %s failed: %s", kind, error)
            ids = part.select("indicator_id").distinct()
            if len(lost) >= MOST_SEARCHED or high - low == 1 or ids.limit(2).count() < 2:
                lost += [row["indicator_id"] for row in ids.collect()]
            else:
                parts += [(low, (low + high) // 2), ((low + high) // 2, high)]
        failed += lost
    return built, failed


def no_texts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "indicator_id string, text string")


def no_charts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], T.StructType([T.StructField("indicator_id", T.StringType()),
                                                   T.StructField("chart", T.ArrayType(CHART_ROW))]))


def chart_builders(scaled: DataFrame) -> dict[str, Builder]:
    """Per chart kind, the builder of ``indicator_id, chart`` with every chart row of its indicators."""
    def builder(kind: str, period: str | Column = "period", **columns) -> Builder:
        def build(points: DataFrame) -> DataFrame:
            rows = getattr(CH, f"chart_{kind}")(points)
            rows = rows.withColumn("period", F.col(period) if isinstance(period, str) else period).withColumns(columns)
            row = F.struct(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in CHART_ROW.fields])
            return (rows.groupBy("indicator_id").agg(F.array_sort(F.collect_list(F.struct("period", row.alias("row")))).alias("_rows"))
                    .select("indicator_id", F.transform("_rows", lambda s: s["row"]).alias("chart")))
        return scaled.where(F.col("chart_kind") == kind), build

    return {
        "lines": builder("lines", panel=F.lit("lines")),
        "stack": builder("stack"),
        "signed_stack": builder("signed_stack"),
        "signed_bars": builder("signed_bars"),
        "paired_rates": builder("paired_rates"),
        "monthly_flow": builder("monthly_flow", "month_end", panel=F.lit("flow")),
        "year_end": builder("year_end", F.make_date("year", F.lit(12), F.lit(31)), panel=F.lit("year_end")),
        "overlay": builder("overlay", panel=F.lit("overlay"), label_pos=F.col("label_value")),
    }


def with_charts(statuses: DataFrame, scaled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``statuses`` and the published indicators' charts; where a chart cannot be built, the status is ``error``."""
    published = statuses.where(F.col("status") == "published").select("indicator_id")
    charts, failed = built_by_kind(chart_builders(scaled.join(published, "indicator_id", "left_semi")), no_charts(scaled.sparkSession))
    if failed:
        lost = (F.col("status") == "published") & F.col("indicator_id").isin(failed)
        statuses = statuses.withColumns({"status": F.when(lost, "error").otherwise(F.col("status")),
                                         "text": F.when(~F.coalesce(lost, F.lit(False)), F.col("text"))})
    return statuses, charts


def catalog_feed(calendar: DataFrame, catalog: DataFrame, observations: DataFrame, ledger: DataFrame, as_of,
                 sources: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Feeds of catalogued series for one day, all in one plan.

    ``sources`` maps each source to its freshness rule: ``exact`` (latest
    period equals the reference period) or ``previous_month`` (latest period
    lies in the month before ``as_of``). All sources share one due set, so
    the observations are scanned and reduced once per run, not once per feed.
    Returns ``(statuses, scaled)``: the status rows (plus ``indicator_name``
    and ``chart_kind``) and the due indicators' scaled points for charts.
    """
    names = list(sources)
    cal = calendar.where(F.col("source").isin(*names))
    cat = catalog.where(F.col("source").isin(*names))
    due = R.mark_already(R.due_releases(cal, cat, as_of), ledger, as_of)
    scaled = due_points(observations, cat, due, as_of)
    scaled = scaled.checkpoint(eager=True)
    latest = R.latest_nonnull_period(scaled)
    info = cat.select("indicator_id", F.col("name").alias("indicator_name"), "report_kind", "chart_kind")
    d = due.join(latest, "indicator_id", "left").join(info, "indicator_id", "left")
    monthly = [s for s, rule in sources.items() if rule == "previous_month"]
    fresh = F.when(F.col("source").isin(*monthly), R.fresh_previous_month("latest_period", as_of)) \
        .otherwise(R.fresh_exact("latest_period", "reference_period")) if monthly \
        else R.fresh_exact("latest_period", "reference_period")
    d = d.withColumn("status", status_rule(F.col("already"), F.col("points"), fresh,
                                           F.col("report_kind").isin(*REPORT_KINDS)))
    publishable = d.where(F.col("status") == "published").select("indicator_id").distinct()
    to_build = scaled.join(publishable, "indicator_id", "left_semi")
    latest = RP.measure_metrics(to_build.where(F.col("report_kind").isin(*RP.FROM_LATEST))).checkpoint(eager=True)
    texts, _ = built_by_kind(RP.text_builders(to_build, latest), no_texts(scaled.sparkSession))
    d = d.join(texts, "indicator_id", "left")
    status = F.when((F.col("status") == "published") & F.col("text").isNull(), F.lit("error")).otherwise(
        F.col("status"))
    d = d.withColumn("status", status).withColumn(
        "text", F.when(F.col("status") == "published", F.col("text")))
    return d.select(*STATUS_COLUMNS, "indicator_name", "chart_kind"), scaled


# ---- offences ----

OFFENCE_SOURCE = "public_safety"


def offence_feed(offence_months: DataFrame, ledger: DataFrame, as_of,
                 offence: str = O.DEFAULT_OFFENCE) -> tuple[DataFrame, DataFrame]:
    """State and capital counts of one offence, published at most once a month for the previous month."""
    counts = O.monthly_counts(offence_months.where(O.offence_match(offence)).withColumn("offence", F.lit(offence)))
    counts = counts.where(F.col("region").isin(*O.REGIONS))
    kept = O.drop_all_zero_periods(counts, group=())
    per_region = kept.groupBy("region").agg(F.max("period").alias("reference_period"),
                                            F.count("count").alias("points"))
    regions = offence_months.sparkSession.createDataFrame([(r,) for r in O.REGIONS], "region string")
    month_start = F.trunc(_d(as_of), "month")
    done = (ledger.where((F.col("source") == OFFENCE_SOURCE) & F.col("posted")
                         & (F.trunc("run_date", "month") == month_start))
            .groupBy(F.col("indicator_id").alias("region")).agg(F.lit(True).alias("already")))
    d = (regions.join(per_region, "region", "left").join(done, "region", "left")
         .withColumn("already", F.coalesce("already", F.lit(False))))
    fresh = F.coalesce(F.col("reference_period") == month_before(_d(as_of)), F.lit(False))
    d = d.withColumn("status", status_rule(F.col("already"), F.col("points"), fresh, F.lit(True)))
    series = kept.select("region", "period", F.col("count").cast("double").alias("value"))
    w_rows = (series.withColumn("indicator_id", F.col("region")).withColumn("pos", F.lit(1))
              .withColumn("label", F.col("region")).withColumn("name", F.lit(offence))
              .withColumn("subtitle", F.lit(None).cast("string")).withColumn("icon", F.lit(None).cast("string")))
    report = RP.report_counts(w_rows).select(F.col("indicator_id").alias("region"), "text")
    d = d.join(report, "region", "left").withColumn("text", F.when(F.col("status") == "published", F.col("text")))
    out = d.select(F.lit(OFFENCE_SOURCE).alias("source"), F.col("region").alias("indicator_id"),
                   "reference_period", "status", "text", F.col("region").alias("indicator_name"),
                   F.lit("overlay").alias("chart_kind"))
    scaled = w_rows.withColumn("report_kind", F.lit("counts")).withColumn("chart_kind", F.lit("overlay"))
    return out, scaled


# ---- fuel gap ----

GAP_SOURCE = "fuel_importers"
LOOKBACK_DAYS = 5


def recent_gap_rows(payloads: DataFrame, as_of, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Gap pages fetched on a weekday from ``as_of - lookback`` to ``as_of``, one row per fetch day (latest fetch wins)."""
    d = _d(as_of)
    recent = payloads.where((F.col("kind") == "prose_html")
                            & (F.col("fetched_at") >= F.date_sub(d, lookback_days).cast("timestamp_ntz"))
                            & (F.col("fetched_at") < F.date_add(d, 1).cast("timestamp_ntz"))
                            & (F.weekday("fetched_at") < 5))
    return gap_rows(recent)


def gap_rows(pages: DataFrame) -> DataFrame:
    """One row of gap values per fetch day of ``pages``; of several pages on a day the latest fetched one counts."""
    rows = extract_gap_pages(pages).join(pages.select("payload_id", "fetched_at"), "payload_id")
    latest = F.max(F.struct("fetched_at", "payload_id", *G.GAP_COLUMNS[1:])).alias("l")
    return rows.groupBy("date").agg(latest).select("date", *[F.col(f"l.{c}").alias(c) for c in G.GAP_COLUMNS[1:]])


def overlay_history(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Union of dates; per cell the new value wins unless NULL; rows still missing a value are dropped."""
    n = new_rows.select("date", *[F.col(c).alias(f"_n_{c}") for c in G.GAP_COLUMNS[1:]])
    j = stored.join(n, "date", "full_outer")
    merged = j.select("date", *[F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c) for c in G.GAP_COLUMNS[1:]])
    return merged.na.drop(subset=G.GAP_COLUMNS[1:])


def gap_feed(payloads: DataFrame, history: DataFrame, ledger: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Diesel and gasoline gap reports for ``as_of`` from the history overlaid with recent pages.

    Returns ``(statuses, merged_history)``.
    """
    merged = overlay_history(history, recent_gap_rows(payloads, as_of)).checkpoint(eager=True)
    report = G.gap_report(merged.where(F.col("date") <= _d(as_of)))
    long = G.by_fuel(merged)
    today = long.where(F.col("date") == _d(as_of)).select("fuel", F.lit(True).alias("today"))
    fuels = merged.sparkSession.createDataFrame([(f,) for f in G.FUELS], "fuel string")
    done = R.posted_on(ledger, as_of).where(F.col("source") == GAP_SOURCE).select(
        F.col("indicator_id").alias("fuel"), F.lit(True).alias("already"))
    d = (fuels.join(done, "fuel", "left").join(today, "fuel", "left").join(report, "fuel", "left")
         .withColumn("today", F.coalesce("today", F.lit(False))))
    status = (F.when(F.coalesce("already", F.lit(False)), "already_published")
              .when(~F.col("today"), "stale").otherwise("published"))
    d = d.withColumn("status", status)
    pub = F.col("status") == "published"
    out = d.select(F.lit(GAP_SOURCE).alias("source"), "fuel", F.lit(None).cast("date").alias("reference_period"),
                   "status",
                   F.when(pub, F.col("gap_pct")).alias("gap_pct"), F.when(pub, F.col("mean_252")).alias("mean_252"),
                   F.when(pub, F.col("text")).alias("text"))
    return out, merged


def gap_chart_rows(merged: DataFrame) -> DataFrame:
    c = G.gap_chart(merged)
    row = F.struct(F.lit("gap").alias("panel"), F.col("fuel").alias("measure"), F.col("date").alias("period"),
                   F.lit(None).cast("string").alias("x_label"), F.col("value"), F.col("axis_low").alias("base"),
                   F.col("axis_high").alias("label_pos"), F.col("sign_class"), F.col("is_last"))
    return (c.groupBy(F.col("fuel").alias("indicator_id"))
            .agg(F.array_sort(F.collect_list(F.struct("date", row.alias("row")))).alias("_r"))
            .select("indicator_id", F.transform("_r", lambda s: s["row"]).alias("chart")))


def outbox_rows(statuses: DataFrame, charts: DataFrame, as_of) -> DataFrame:
    """Outbox rows for the published statuses: text plus the indicator's chart rows.

    A feed without a reference period (the daily gap) is keyed by the run day,
    so it is published once per day.
    """
    pub = statuses.where(F.col("status") == "published")
    return (pub.join(charts, "indicator_id", "left")
            .select("source", "indicator_id", "indicator_name",
                    F.coalesce(F.col("reference_period"), F.lit(_d(as_of))).alias("reference_period"),
                    F.lit(_d(as_of)).alias("run_date"), "text", "chart"))


def run_summary(statuses: DataFrame) -> DataFrame:
    """Per source: counts per status and the sorted ids of stale or data-less indicators."""
    s = F.col("status")
    return statuses.groupBy("source").agg(
        F.count_if(s == "published").alias("published"),
        F.count_if(s == "already_published").alias("already_published"),
        F.count_if(s == "no_data").alias("no_data"),
        F.count_if(s == "stale").alias("stale"),
        F.count_if(s == "error").alias("error"),
        F.array_sort(F.collect_list(F.when(s.isin("stale", "no_data"), F.col("indicator_id")))).alias("stale_ids"))


def summary_text(summary: DataFrame) -> DataFrame:
    """One line per source, e.g. ``central_bank: 3 published, 1 failed, 2 already published, 1 stale, 0 no data``."""
    return summary.select("source", F.concat_ws(
        ", ", F.concat(F.col("source"), F.lit(": "), F.col("published").cast("string"), F.lit(" published")),
        F.concat(F.col("error").cast("string"), F.lit(" failed")),
        F.concat(F.col("already_published").cast("string"), F.lit(" already published")),
        F.concat(F.col("stale").cast("string"), F.lit(" stale")),
        F.concat(F.col("no_data").cast("string"), F.lit(" no data"))).alias("line"))
