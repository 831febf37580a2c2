"""Report jobs: one per catalog report kind, over every indicator of that kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.operators import reports as RP
from pulso.operators.catalog import indicator_points
from pulso.plans.common import points, table

DISPLAY = ("source", "multiplier", "report_kind", "chart_kind", "freq", "unit", "transform", "event",
           "name", "subtitle", "icon")


def kind_points(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    """Scaled measure points of the indicators whose report kind is ``kind``, with display columns."""
    return indicator_points(table(spark, base_dir, "catalog"), points(spark, base_dir),
                            F.col("report_kind") == kind, extra=DISPLAY)


def report_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate report: level and basis-point changes per measure."""
    return RP.report_rates(kind_points(spark, base_dir, "rates"))


def report_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credit report: total level and the two components' changes."""
    return RP.report_components(kind_points(spark, base_dir, "components"))


def report_fiscal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fiscal report: latest primary result and interest as signed amounts."""
    return RP.report_fiscal(kind_points(spark, base_dir, "fiscal"))


def report_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """External balance report in the catalog's unit."""
    return RP.report_balance(kind_points(spark, base_dir, "balance"))


def report_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published-rate report with direction words."""
    return RP.report_percent(kind_points(spark, base_dir, "percent"))


def report_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Currency flow report: month and twelve-month net flows."""
    return RP.report_flow(kind_points(spark, base_dir, "flow"))


def report_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money stock report: level in millions and its changes."""
    return RP.report_stock(kind_points(spark, base_dir, "stock"))


def report_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey index report: monthly change and accumulated growth."""
    return RP.report_index(kind_points(spark, base_dir, "index"))


def report_grouped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle report grouped under section headings."""
    return RP.report_grouped(kind_points(spark, base_dir, "grouped"))


def report_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offence count report per region."""
    return RP.report_counts(kind_points(spark, base_dir, "counts"))
