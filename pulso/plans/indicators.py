"""Catalog-driven jobs: measures of each indicator, aligned, scaled and checked.

An indicator's measures are ``catalog.measures`` in array order; a measure's
values are its series' points times the catalog multiplier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulso.operators import catalog as C
from pulso.operators import series as S
from pulso.operators import windows as W
from pulso.plans.common import points, table


def scaled_points(spark: SparkSession, base_dir: str, where: Column | None = None, as_of=None) -> DataFrame:
    """Measure points of (optionally filtered) catalog indicators, times the multiplier."""
    cat = table(spark, base_dir, "catalog")
    return C.indicator_points(cat, points(spark, base_dir, as_of), where)


def select_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full history of every indicator's measures under their catalog labels."""
    return scaled_points(spark, base_dir).select("indicator_id", "pos", "label", "series_id", "period", "value")


def align_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures 1 to 5 of each indicator side by side on one date axis."""
    return C.align_series(scaled_points(spark, base_dir))


def canonical_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measure labels mapped to canonical 'monthly' and 'twelve_month' names."""
    m = C.bind_measures(table(spark, base_dir, "catalog"), extra=())
    return m.select("indicator_id", "pos", "label", C.canonical_label("label").alias("canonical"))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods at which every measure of an indicator has a value."""
    cat = table(spark, base_dir, "catalog")
    return C.drop_incomplete(C.indicator_points(cat, points(spark, base_dir)), cat)


def index_to_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rate from measure 1 and accumulated twelve-month rate from measure 2."""
    sp = scaled_points(spark, base_dir, (F.col("transform") == "index_to_rates")).where(F.col("pos") <= 2)
    keys = ("indicator_id", "pos")
    rated = sp.select("indicator_id", "pos", "period",
                      W.pct_change("value", 1, keys).alias("mom"),
                      W.accumulated_growth("value", 12, keys).alias("acc_12"))
    return (rated.groupBy("indicator_id", "period")
            .agg(F.max(F.when(F.col("pos") == 1, F.col("mom"))).alias("mom"),
                 F.max(F.when(F.col("pos") == 2, F.col("acc_12"))).alias("acc_12")))


def stack_parts(scaled: DataFrame) -> DataFrame:
    """Assign stacked-bar panel and part: credit components stack measures 2 and 3;
    fiscal results stack 1 over 3 (monthly) and 2 over 4 (twelve months)."""
    rk, pos = F.col("report_kind"), F.col("pos")
    panel = (F.when(rk == "components", F.when(pos.isin(2, 3), F.lit("level")))
             .when(rk == "fiscal", F.when(pos.isin(1, 3), F.lit("monthly"))
                   .when(pos.isin(2, 4), F.lit("twelve_months"))))
    part = (F.when(rk == "components", pos - 1)
            .otherwise(F.when(pos <= 2, F.lit(1)).otherwise(F.lit(2))))
    return scaled.withColumn("panel", panel).withColumn("part", part).where(F.col("panel").isNotNull())


def stack_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base of each stacked bar part per period (plain for credit, signed for fiscal)."""
    sp = stack_parts(scaled_points(spark, base_dir, F.col("report_kind").isin("components", "fiscal")))
    keys = ("indicator_id", "panel", "period")
    base = (F.when(F.col("report_kind") == "fiscal", W.stack_base("value", True, keys, "part"))
            .otherwise(W.stack_base("value", False, keys, "part")))
    return sp.select("indicator_id", "panel", "label", "period", "value", base.alias("base"))


BASE_DATES = {"vs_2022_12": "2022-12-01", "vs_2019_12": "2019-12-01"}


def change_vs_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest stock level against fixed base dates, in one aggregate (no join)."""
    sp = scaled_points(spark, base_dir, F.col("report_kind") == "stock").where(F.col("pos") == 1)
    aggs = [F.max(F.struct("period", "value")).alias("l")]
    aggs += [F.max(F.when(F.col("period") == F.lit(d).cast("date"), F.col("value"))).alias(f"_{k}")
             for k, d in BASE_DATES.items()]
    g = sp.groupBy("indicator_id").agg(*aggs)
    return g.select("indicator_id", "l.period", "l.value",
                    *[W.safe_ratio_pct(F.col("l.value"), F.col(f"_{k}")).alias(k) for k in BASE_DATES])


def dispatch_by_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route each indicator to its report builder; an unknown kind fails that indicator only."""
    cat = table(spark, base_dir, "catalog")
    with_values = (points(spark, base_dir).where(F.col("value").isNotNull())
                   .select("series_id").distinct().withColumn("_hit", F.lit(1)))
    m = C.bind_measures(cat, extra=()).join(with_values, "series_id", "left")
    has = m.groupBy("indicator_id").agg((F.count("_hit") > 0).alias("has_points"))
    out = (cat.select("indicator_id", C.known_builder("report_kind").alias("builder"), "chart_kind")
           .join(has, "indicator_id", "left")
           .withColumn("has_points", F.coalesce("has_points", F.lit(False))))
    status = (F.when(F.col("builder").isNull(), "error")
              .when(~F.col("has_points"), "no_data").otherwise("ok"))
    return out.select("indicator_id", "builder", "chart_kind", "has_points", status.alias("status"))


LINE_POINTS = {"rates": 61, "index": 60}


def charted_points(scaled: DataFrame) -> DataFrame:
    """Each measure's 61 (rates) or 60 (index) latest points."""
    n = F.when(F.col("report_kind") == "rates", F.lit(LINE_POINTS["rates"])).otherwise(F.lit(LINE_POINTS["index"]))
    return (scaled.withColumn("_rk", S.rank_from_end(("indicator_id", "pos")))
            .where(F.col("_rk") <= n))


def period_grid(spark: SparkSession, base_dir: str, every_months: int = 4) -> DataFrame:
    """Tick dates per line chart: range ends plus every fourth month start inside the range."""
    sp = scaled_points(spark, base_dir, F.col("report_kind").isin(*LINE_POINTS))
    rng = charted_points(sp).groupBy("indicator_id").agg(F.min("period").alias("a"), F.max("period").alias("b"))
    inner = F.filter(F.sequence(F.trunc("a", "month"), F.col("b"), F.expr(f"make_interval(0, {every_months})")),
                     lambda d: d >= F.col("a"))
    ticks = F.array_sort(F.array_distinct(F.concat(F.array("a"), inner, F.array("b"))))
    return rng.select("indicator_id", ticks.alias("ticks"))
