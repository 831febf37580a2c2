"""Shared inputs of the jobs: landed tables and the cleaned point table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pulso.operators.points import clean_points
from pulso.sources.tables import read_table

# the day a run is for when none is given
DEFAULT_AS_OF = dt.date(2026, 12, 15)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def points(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """One point per ``(series_id, period)`` from the landed observations."""
    return clean_points(table(spark, base_dir, "observations"), as_of=as_of)
