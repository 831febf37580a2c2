"""Offence count jobs over the wide ``offence_months`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulso.operators import offences as O
from pulso.plans.common import table


def unpivot_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dated row per region, offence and month (repeats kept)."""
    return O.unpivot_months(table(spark, base_dir, "offence_months"))


def drop_all_zero_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly counts without the months in which every offence of a region is 0."""
    counts = O.monthly_counts(table(spark, base_dir, "offence_months"))
    return O.drop_all_zero_periods(counts).select("region", "offence", "period", "count")


def join_series(spark: SparkSession, base_dir: str, offence: str = O.DEFAULT_OFFENCE) -> DataFrame:
    """State and capital counts of one offence on the months both have."""
    return O.region_pairs(O.monthly_counts(table(spark, base_dir, "offence_months")), offence)
