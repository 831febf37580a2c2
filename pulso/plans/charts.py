"""Chart data jobs: one per chart kind, over every indicator whose report kind draws it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.functions.dates import MONTHS_PT
from pulso.operators import charts as CH
from pulso.operators import windows as W
from pulso.plans.reports import DISPLAY
from pulso.operators.catalog import REPORT_KINDS, indicator_points
from pulso.operators.drawing import draw_charts, write_pictures
from pulso.plans.common import points, table
from pulso.session import new_store_dir


def kinds_points(spark: SparkSession, base_dir: str, *kinds: str) -> DataFrame:
    return indicator_points(table(spark, base_dir, "catalog"), points(spark, base_dir),
                            F.col("report_kind").isin(*kinds), extra=DISPLAY)


def chart_signed_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fiscal chart rows: thirteen periods of signed stacked bars in two panels."""
    return CH.chart_signed_stack(kinds_points(spark, base_dir, "fiscal"))


def chart_paired_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published-rate chart rows: thirteen periods of monthly and twelve-month rates."""
    return CH.chart_paired_rates(kinds_points(spark, base_dir, "percent"))


def chart_monthly_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow chart rows: thirteen monthly net totals."""
    return CH.chart_monthly_flow(kinds_points(spark, base_dir, "flow"))


def chart_signed_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance chart rows: twenty-four periods of signed bars."""
    return CH.chart_signed_bars(kinds_points(spark, base_dir, "balance"))


def chart_stack(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit chart rows: two stacked components and the total."""
    return CH.chart_stack(kinds_points(spark, base_dir, "components"))


def chart_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line chart rows for rate and index indicators."""
    return CH.chart_lines(kinds_points(spark, base_dir, "rates", "index"))


def chart_year_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock chart rows: year-end levels since 2019."""
    return CH.chart_year_end(kinds_points(spark, base_dir, "stock"))


def chart_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlay chart rows for vehicle and offence indicators."""
    return CH.chart_overlay(kinds_points(spark, base_dir, "grouped", "counts"))


def rates_for_levels(scaled: DataFrame) -> DataFrame:
    """Points of indicators marked ``index_to_rates`` as rates: measure 1 monthly, measure 2 over twelve months."""
    keys, marked = ("indicator_id", "pos"), F.col("transform") == "index_to_rates"
    rated = scaled.withColumns({"_mom": W.pct_change("value", 1, keys), "_acc": W.accumulated_growth("value", 12, keys)})
    value = (F.when(marked & (F.col("pos") == 1), F.col("_mom")).when(marked & (F.col("pos") == 2), F.col("_acc"))
             .otherwise(F.col("value")))
    return rated.withColumn("value", value).drop("_mom", "_acc")


def chart_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chart rows of every indicator with their labels, where a bar starts (``base``) and how it is drawn (``form``).

    All charts read the same reduced points. Charts of one measure carry its label; year-end bars are dated
    31 December and keep their own axis label.
    """
    scaled = kinds_points(spark, base_dir, *REPORT_KINDS)

    def of(*kinds: str) -> DataFrame:
        return scaled.where(F.col("report_kind").isin(*kinds))

    month = F.get(F.array(*[F.lit(m[:3]) for m in MONTHS_PT]), F.month("period") - 1)
    axis = F.concat(month, F.lit("/"), F.date_format("period", "yy"))
    first = table(spark, base_dir, "catalog").select("indicator_id", F.get("measures", F.lit(0))["label"].alias("measure"))
    flows = CH.chart_monthly_flow(of("flow")).withColumnRenamed("month_end", "period").join(first, "indicator_id")
    years = CH.chart_year_end(of("stock")).withColumn("period", F.make_date("year", F.lit(12), F.lit(31))).join(first, "indicator_id")
    charts = [("bar", CH.chart_signed_stack(of("fiscal"))), ("beside", CH.chart_paired_rates(rates_for_levels(of("percent")))),
              ("bar", CH.chart_signed_bars(of("balance"))), ("bar", CH.chart_stack(of("components"))), ("bar", flows),
              ("line", CH.chart_lines(of("rates", "index"))), ("within", CH.chart_overlay(of("grouped", "counts"))), ("bar", years)]

    def alike(form: str, chart: DataFrame) -> DataFrame:
        missing = {"panel": F.lit(None).cast("string"), "x_label": axis, "base": F.lit(0.0)}
        chart = chart.withColumns({name: value for name, value in missing.items() if name not in chart.columns})
        return chart.select("indicator_id", "panel", "measure", "period", "value", "x_label", "base", F.lit(form).alias("form"))

    return reduce(DataFrame.union, [alike(*chart) for chart in charts]).withColumn("value_label", F.format_number("value", 2))


def chart_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chart rows of every indicator in one table, with axis and value labels ready to draw."""
    return chart_rows(spark, base_dir).select("indicator_id", "panel", "measure", "period", "value", "x_label", "value_label")


def render_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chart of every indicator as an SVG picture, also written as one file per indicator beside the stored table."""
    folder = new_store_dir(spark, "charts")
    draw_charts(chart_rows(spark, base_dir), table(spark, base_dir, "catalog")).write.parquet(f"{folder}/table")
    charts = spark.read.parquet(f"{folder}/table")
    write_pictures(charts, f"{folder}/pictures")
    return charts
