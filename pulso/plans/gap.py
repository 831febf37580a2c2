"""Fuel gap jobs over the stored daily gap history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulso.operators import gap as G
from pulso.plans.common import table


def gap_zone_days(spark: SparkSession, base_dir: str, threshold: float = G.ZONE_THRESHOLD) -> DataFrame:
    """Per fuel and year: days in the price-adjustment zone below ``threshold`` percent."""
    return G.zone_days(table(spark, base_dir, "gap_history"), threshold).select(
        "fuel", "year", "days", "zone_days", "share")


def report_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest gap per fuel, truncated to a whole percent, and its 252-day mean."""
    return G.gap_report(table(spark, base_dir, "gap_history"))


def chart_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows behind the daily gap chart, per fuel."""
    return G.gap_chart(table(spark, base_dir, "gap_history"))
