"""Per-series metric jobs over the landed observations.

Each function takes a session and the folder holding the landed tables and
returns a lazy DataFrame. All of them start from the same point reduction
and then evaluate window expressions over one ``partitionBy(series_id)
.orderBy(period)`` spec, so one shuffle of the (already reduced) points
feeds every metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.operators import series as S
from pulso.operators import windows as W
from pulso.plans.common import points, table

POINT_COLS = ["series_id", "period", "value"]


def value_n_back(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    """Each point with the value ``n`` rows earlier in its series."""
    return points(spark, base_dir).select(*POINT_COLS, W.value_n_back("value", n).alias("prev_value"))


def pct_change_1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change of each point on the previous row of its series."""
    return points(spark, base_dir).select(*POINT_COLS, W.pct_change("value", 1).alias("pct_change"))


def pct_change_12(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change of each point on the row twelve rows earlier."""
    return points(spark, base_dir).select(*POINT_COLS, W.pct_change("value", 12).alias("pct_change_12"))


def pct_change_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change on the previous row after carrying the last non-null value forward."""
    return W.pct_change_filled(points(spark, base_dir).select(*POINT_COLS), out="pct_change")


def rolling_sum_12(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of the last twelve rows, NULL unless all twelve exist and have values."""
    return points(spark, base_dir).select(*POINT_COLS, W.rolling_sum("value", 12).alias("sum_12"))


def accumulated_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve-row accumulated growth: last 12 rows over the 12 before, minus one, in percent."""
    return points(spark, base_dir).select(*POINT_COLS, W.accumulated_growth("value", 12).alias("acc_12"))


def rolling_mean_252(spark: SparkSession, base_dir: str, n: int = 252) -> DataFrame:
    """Mean of the last ``n`` non-null values (NULL on a NULL row or with fewer values)."""
    return W.rolling_mean_nonnull(points(spark, base_dir).select(*POINT_COLS), n, out="mean_252")


def diff_bps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes in basis points on the previous row and on twelve rows back."""
    return points(spark, base_dir).select(*POINT_COLS, W.diff_bps("value", 1).alias("bps_1"),
                                          W.diff_bps("value", 12).alias("bps_12"))


def pct_change_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly and yearly change aligned on calendar months, for monthly and quarterly series."""
    cat = table(spark, base_dir, "catalog")
    daily_ids = (cat.where(F.col("freq") == "daily")
                 .select(F.explode("measures.series_id").alias("series_id")).distinct())
    pts = points(spark, base_dir).select(*POINT_COLS).join(daily_ids, "series_id", "left_anti")
    return S.pct_change_calendar(pts).select(*POINT_COLS, "mom", "yoy")


def latest_metrics_all_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest point of every series with its monthly change and accumulated growth."""
    pts = points(spark, base_dir).select(
        *POINT_COLS, W.pct_change("value", 1).alias("pct_change"),
        W.accumulated_growth("value", 12).alias("acc_12"))
    return S.latest_snapshot(pts, cols=("value", "pct_change", "acc_12"))


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest point of every series, even when its value is NULL."""
    return S.latest_snapshot(points(spark, base_dir))


def series_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date span and value range of every series, with chart axis bounds."""
    return S.series_extent(points(spark, base_dir))


def tail_n(spark: SparkSession, base_dir: str, n: int = 13) -> DataFrame:
    """The ``n`` latest points of every series."""
    return S.tail_n(points(spark, base_dir).select(*POINT_COLS), n).withColumn(
        "from_end", F.col("from_end").cast("int"))


def nth_from_last(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """The ``k``-th point from the end of every series."""
    return S.nth_from_last(points(spark, base_dir).select(*POINT_COLS), k)


def change_vs_year_ago(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest point against the point dated exactly one year earlier."""
    return S.change_vs_year_ago(points(spark, base_dir).select(*POINT_COLS))


def resample_year_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-end level (last non-null value of each year) of every series."""
    return S.resample_year_last(points(spark, base_dir).select(*POINT_COLS))


def _daily_points(spark: SparkSession, base_dir: str) -> DataFrame:
    cat = table(spark, base_dir, "catalog")
    daily_ids = (cat.where(F.col("freq") == "daily")
                 .select(F.explode("measures.series_id").alias("series_id")).distinct())
    return points(spark, base_dir).select(*POINT_COLS).join(daily_ids, "series_id", "left_semi")


def resample_month_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals of the catalog's daily series, empty months inside the range as 0."""
    return S.resample_month_sum(_daily_points(spark, base_dir))


def trailing_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest month's and twelve months' net totals of the catalog's daily series."""
    return S.trailing_total(_daily_points(spark, base_dir))
