"""Per-series summaries: latest points, tails, extents, calendar resampling.

All operators take a point table (one row per ``keys + period``, see
:mod:`pulso.operators.points`) and never collect a series into one value:
gaps are filled by exploding the range between a row and the next one, and
lookups "exactly one month or year back" use range frames over a month
number instead of self-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulso.functions.text import fixed
from pulso.operators.windows import safe_ratio_pct


def latest_snapshot(points: DataFrame, keys=("series_id",), order="period", cols=("value",)) -> DataFrame:
    """Latest point per series, even when its value is NULL."""
    latest = F.max(F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in cols])).alias("l")
    return points.groupBy(*keys).agg(latest).select(*keys, f"l.{order}", *[f"l.{c}" for c in cols])


def rank_from_end(keys=("series_id",), order="period") -> Column:
    """1 for the latest point of a series, 2 for the one before, and so on."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(order).desc()))


def tail_n(points: DataFrame, n: int = 13, keys=("series_id",), order="period") -> DataFrame:
    """The ``n`` latest points per series with ``from_end`` (1 = latest).

    A filter on a row number becomes a ``WindowGroupLimit``, so each task
    keeps at most ``n`` rows per series before the final window.
    """
    return points.withColumn("from_end", rank_from_end(keys, order)).where(F.col("from_end") <= n)


def nth_from_last(points: DataFrame, k: int = 2, keys=("series_id",), order="period", cols=("value",)) -> DataFrame:
    """Period and value of the ``k``-th point from the end; both NULL when the series is shorter."""
    ranked = tail_n(points, k, keys, order)
    pick = F.max(F.when(F.col("from_end") == k,
                        F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in cols]))).alias("p")
    return ranked.groupBy(*keys).agg(pick).select(*keys, f"p.{order}", *[f"p.{c}" for c in cols])


def axis_floor(x, step: float = 5.0) -> Column:
    return F.floor(x / step) * step


def axis_ceil(x, step: float = 5.0) -> Column:
    return F.ceil(x / step) * step


def series_extent(points: DataFrame, keys=("series_id",), step: float = 5.0) -> DataFrame:
    """Date span, value range and the value range widened to multiples of ``step``."""
    return (points.groupBy(*keys).agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("points"), F.count("value").alias("non_null"))
        .withColumn("axis_low", axis_floor(F.col("min_value"), step).cast("double"))
        .withColumn("axis_high", axis_ceil(F.col("max_value"), step).cast("double"))
        .select(*keys, "first_period", "last_period", "min_value", "max_value", "axis_low", "axis_high",
                "points", "non_null"))


def fill_spine(df: DataFrame, keys, at: str, unit_months: int, fill: dict[str, Column]) -> DataFrame:
    """Insert the missing steps between consecutive rows of a series.

    ``at`` is a date on a month (``unit_months=1``) or year (``12``) start.
    Each row is exploded into itself plus the empty steps up to the next
    row, whose columns take ``fill`` values. One window, no join.
    """
    w = Window.partitionBy(*keys).orderBy(at)
    nxt = F.lead(at).over(w)
    step = F.expr(f"make_interval(0, {unit_months})")
    upto = F.coalesce(F.add_months(F.col("_next"), -unit_months), F.col(at))
    out = df.withColumn("_next", nxt).withColumn("_step", F.explode(F.sequence(F.col(at), upto, step)))
    cols = []
    for c in df.columns:
        if c == at:
            cols.append(F.col("_step").alias(at))
        elif c in fill:
            cols.append(F.when(F.col("_step") == F.col(at), F.col(c)).otherwise(fill[c]).alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def resample_month_sum(points: DataFrame, keys=("series_id",)) -> DataFrame:
    """Monthly totals labelled by month end; an empty month inside the range is 0."""
    monthly = (points.groupBy(*keys, F.trunc("period", "month").alias("month"))
               .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total")))
    filled = fill_spine(monthly, keys, "month", 1, {"total": F.lit(0.0)})
    return filled.select(*keys, F.last_day("month").alias("month_end"), "total")


def direction_flow(x) -> Column:
    """'inflow' above zero, else 'outflow' (zero is an outflow)."""
    return F.when(x.isNull(), F.lit(None)).when(x > 0, "inflow").otherwise("outflow")


def trailing_total(points: DataFrame, keys=("series_id",)) -> DataFrame:
    """Latest (possibly partial) month total and the sum of the last 12 monthly totals."""
    monthly = resample_month_sum(points, keys)
    last = points.groupBy(*keys).agg(F.max("period").alias("last_period"))
    j = monthly.join(last, list(keys))
    last_month = F.last_day("last_period")
    first_month = F.add_months(F.trunc("last_period", "month"), -11)
    agg = (j.where(F.col("month_end") >= first_month)
           .groupBy(*keys, "last_period")
           .agg(F.sum(F.when(F.col("month_end") == last_month, F.col("total"))).alias("month_total"),
                F.sum("total").alias("total_12")))
    return agg.select(*keys, "last_period", "month_total", "total_12",
                      direction_flow(F.col("month_total")).alias("month_direction"),
                      direction_flow(F.col("total_12")).alias("direction_12"))


def resample_year_last(points: DataFrame, keys=("series_id",)) -> DataFrame:
    """Last non-null value of each calendar year, labelled 31 December; an empty year is NULL."""
    last_nn = F.max(F.when(F.col("value").isNotNull(), F.struct("period", "value"))).alias("l")
    yearly = (points.groupBy(*keys, F.trunc("period", "year").alias("year_start")).agg(last_nn)
              .select(*keys, "year_start", F.col("l.value").alias("value")))
    filled = fill_spine(yearly, keys, "year_start", 12, {"value": F.lit(None).cast("double")})
    return filled.select(*keys, F.make_date(F.year("year_start"), F.lit(12), F.lit(31)).alias("year_end"), "value")


def month_number(period="period") -> Column:
    """Months since year 0: consecutive months differ by exactly 1."""
    p = F.col(period) if isinstance(period, str) else period
    return F.year(p) * 12 + F.month(p) - 1


def value_months_back(months: int, keys=("series_id",), period="period", value="value") -> Column:
    """Value of the point dated exactly ``months`` calendar months earlier (range frame, no join)."""
    w = (Window.partitionBy(*keys).orderBy(month_number(period))
         .rangeBetween(-months, -months))
    return F.max(value).over(w)


def pct_change_calendar(points: DataFrame, keys=("series_id",)) -> DataFrame:
    """Month-on-month and year-on-year change against the points exactly 1 and 12 months back.

    Only for series whose periods are all month starts; others give no rows.
    """
    whole = Window.partitionBy(*keys)
    return (points
            .withColumn("_daily", F.max((F.dayofmonth("period") != 1).cast("int")).over(whole))
            .where(F.col("_daily") == 0)
            .withColumn("mom", safe_ratio_pct(F.col("value"), value_months_back(1, keys)))
            .withColumn("yoy", safe_ratio_pct(F.col("value"), value_months_back(12, keys)))
            .drop("_daily"))


def change_vs_year_ago(points: DataFrame, keys=("series_id",)) -> DataFrame:
    """Latest point against the point dated exactly one year earlier (29 February goes to the 28th)."""
    latest = latest_snapshot(points, keys).withColumn("base_period", F.add_months("period", -12))
    base = points.select(*keys, F.col("period").alias("base_period"), F.col("value").alias("base_value"))
    j = latest.join(base, [*keys, "base_period"], "left")
    pct = safe_ratio_pct(F.col("value"), F.col("base_value"))
    return j.select(*keys, "period", "value", "base_period", "base_value", pct.alias("pct")).withColumn(
        "shown", F.coalesce(fixed(F.col("pct"), 2), F.lit("N/A")))
