"""Chart datasets: the rows behind each chart, not the drawing.

Each builder takes scaled measure points (``indicator_id, pos, label,
period, value, ...``) for the indicators of its kind and returns plot-ready
rows: panel, measure, period, value plus the positions and classes a
renderer needs (stack bases, label positions, sign classes, last-point
marks). "The last n periods of an indicator" are the ``n`` greatest periods
at which any of its measures has a point: a ``dense_rank`` over the
indicator, so every measure shares the same x axis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulso.functions import text as T
from pulso.operators import series as S
from pulso.operators import windows as W


def last_periods(scaled: DataFrame, n) -> DataFrame:
    """Rows within the ``n`` greatest periods of their indicator (``n`` may be a column)."""
    w = Window.partitionBy("indicator_id").orderBy(F.col("period").desc())
    n = F.lit(n) if isinstance(n, int) else n
    return scaled.withColumn("_prk", F.dense_rank().over(w)).where(F.col("_prk") <= n).drop("_prk")


def chart_signed_stack(scaled: DataFrame, n: int = 13, label_min: float = 10.0) -> DataFrame:
    """Fiscal chart: two panels of signed stacked bars (1 over 3 monthly, 2 over 4 over twelve months)."""
    pos = F.col("pos")
    panel = F.when(pos.isin(1, 3), F.lit("monthly")).when(pos.isin(2, 4), F.lit("twelve_months"))
    part = F.when(pos <= 2, F.lit(1)).otherwise(F.lit(2))
    rows = last_periods(scaled, n).withColumn("panel", panel).withColumn("part", part).where(
        F.col("panel").isNotNull())
    rows = rows.withColumn("base", W.stack_base("value", True, ("indicator_id", "panel", "period"), "part"))
    label_pos = F.when(F.abs("value") > label_min, F.col("base") + F.col("value")).otherwise(F.lit(0.0))
    return rows.select("indicator_id", "panel", F.col("label").alias("measure"), "period", "value", "base",
                       label_pos.alias("label_pos"), T.sign_class("value").alias("sign_class"))


def chart_paired_rates(scaled: DataFrame, n: int = 13) -> DataFrame:
    """Rate chart: recent periods of every measure, each bar classed by sign, last period marked."""
    rows = last_periods(scaled, n)
    w = Window.partitionBy("indicator_id")
    return rows.select("indicator_id", F.lit("rates").alias("panel"), F.col("label").alias("measure"), "period",
                       "value", T.sign_class("value").alias("sign_class"),
                       (F.col("period") == F.max("period").over(w)).alias("is_last"))


def chart_monthly_flow(scaled: DataFrame, n: int = 13) -> DataFrame:
    """Flow chart: the latest ``n`` monthly net totals, with the date of the last daily point."""
    m1 = scaled.where(F.col("pos") == 1).select("indicator_id", "period", "value")
    monthly = S.resample_month_sum(m1, keys=("indicator_id",))
    last = m1.groupBy("indicator_id").agg(F.max("period").alias("last_point"))
    ranked = S.tail_n(monthly, n, keys=("indicator_id",), order="month_end")
    return (ranked.join(last, "indicator_id")
            .select("indicator_id", "month_end", F.col("total").alias("value"),
                    T.sign_class("total").alias("sign_class"), "last_point"))


def chart_signed_bars(scaled: DataFrame, n: int = 24, tol: float = 0.01) -> DataFrame:
    """Balance chart: ``n`` periods of signed bars per measure, near-zero values flagged."""
    rows = last_periods(scaled, n)
    return rows.select("indicator_id", F.col("label").alias("panel"), F.col("label").alias("measure"), "period",
                       "value", T.sign_class("value").alias("sign_class"),
                       T.snap_to_zero("value", tol).alias("near_zero"))


def chart_stack(scaled: DataFrame, n: int = 13) -> DataFrame:
    """Credit chart: measures 2 and 3 stacked, mid-bar label positions and the total (measure 1)."""
    rows = last_periods(scaled, n)
    w = Window.partitionBy("indicator_id", "period")
    total = F.max(F.when(F.col("pos") == 1, F.col("value"))).over(w)
    parts = rows.withColumn("total", total).where(F.col("pos").isin(2, 3))
    parts = parts.withColumn("base", W.stack_base("value", False, ("indicator_id", "period"), "pos"))
    return parts.select("indicator_id", F.lit("stack").alias("panel"), F.col("label").alias("measure"), "period",
                        "value", "base", (F.col("base") + F.col("value") / 2).alias("label_pos"), "total")


LINE_POINTS = {"rates": 61, "index": 60}


def chart_lines(scaled: DataFrame) -> DataFrame:
    """Line chart: each measure's 61 (rates) or 60 (index) latest points, the last one marked."""
    n = F.when(F.col("report_kind") == "rates", F.lit(LINE_POINTS["rates"])).otherwise(F.lit(LINE_POINTS["index"]))
    ranked = scaled.withColumn("_rk", S.rank_from_end(("indicator_id", "pos"))).where(F.col("_rk") <= n)
    return ranked.select("indicator_id", F.col("label").alias("measure"), "period", "value",
                         (F.col("_rk") == 1).alias("is_last"))


def chart_year_end(scaled: DataFrame, first_year: int = 2019, divisor: float = 1e6) -> DataFrame:
    """Stock chart: year-end levels since ``first_year`` in millions; the last bar shows its real month."""
    m1 = scaled.where(F.col("pos") == 1).select("indicator_id", "period", (F.col("value") / divisor).alias("value"))
    info = m1.groupBy("indicator_id").agg(
        F.max("period").alias("_last"),
        F.max(F.when(F.col("value").isNotNull(), F.col("period"))).alias("_last_nn"))
    yearly = (m1.where(F.year("period") >= first_year)
              .groupBy("indicator_id", F.year("period").alias("year"))
              .agg(F.max(F.when(F.col("value").isNotNull(), F.struct("period", "value"))).alias("l")))
    years = info.where(F.year("_last") >= first_year).select(
        "indicator_id", "_last", "_last_nn",
        F.explode(F.sequence(F.lit(first_year), F.year("_last"))).alias("year"))
    out = years.join(yearly, ["indicator_id", "year"], "left")
    label = F.when(F.col("year") == F.year("_last"), F.date_format("_last_nn", "MM/yyyy")) \
        .otherwise(F.col("year").cast("string"))
    return out.select("indicator_id", F.col("year").cast("int").alias("year"), F.col("l.value").alias("value"),
                      label.alias("x_label"))


def chart_overlay(scaled: DataFrame) -> DataFrame:
    """Overlay chart: recent periods of paired measures; labels in thousands (grouped) or counts."""
    n = F.when(F.col("report_kind") == "grouped", F.lit(12)).otherwise(F.lit(13))
    rows = last_periods(scaled, n)
    label_value = (F.when(F.col("report_kind") == "grouped",
                          F.when(F.col("value") > 0, F.col("value") / 1000))
                   .otherwise(F.col("value")))
    return rows.select("indicator_id", F.col("label").alias("measure"), "period", "value",
                       label_value.alias("label_value"))
