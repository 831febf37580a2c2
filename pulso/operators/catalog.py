"""Catalog-driven reshaping: which series make an indicator and in which order.

The catalog holds one row per indicator with an ordered ``measures`` array.
``posexplode`` turns it into one row per measure (its 1-based ``pos`` is the
display order). Joining measures to points is an equi-join on ``series_id``;
Spark broadcasts the measure table only when its measured size is under the
broadcast threshold and falls back to a shuffle join otherwise, so a large
catalog still works.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_KINDS = ["rates", "components", "fiscal", "balance", "percent", "flow", "stock", "index", "grouped",
                "counts"]

MAX_MEASURES = 5


def bind_measures(catalog: DataFrame, extra: tuple[str, ...] = ("source", "multiplier", "report_kind",
                                                                  "chart_kind", "freq", "unit", "transform",
                                                                  "event")) -> DataFrame:
    """One row per catalog indicator and measure: ``indicator_id, pos, label, series_id, ...``."""
    return (catalog.select("indicator_id", *extra, F.posexplode("measures").alias("_pos", "_m"))
            .select("indicator_id", (F.col("_pos") + 1).cast("int").alias("pos"),
                    F.col("_m.label").alias("label"), F.col("_m.series_id").alias("series_id"), *extra))


def select_series(measures: DataFrame, points: DataFrame) -> DataFrame:
    """Each measure's points under its indicator, scaled by the catalog multiplier."""
    return (measures.join(points, "series_id")
            .withColumn("value", F.col("value") * F.col("multiplier")))


def indicator_points(catalog: DataFrame, points: DataFrame, where: Column | None = None,
                     extra: tuple[str, ...] = ("source", "multiplier", "report_kind", "chart_kind", "freq",
                                               "unit", "transform", "event")) -> DataFrame:
    """Catalog rows (optionally filtered) joined to their measure points."""
    cat = catalog if where is None else catalog.where(where)
    return select_series(bind_measures(cat, extra), points)


def align_series(scaled: DataFrame, width: int = MAX_MEASURES) -> DataFrame:
    """Measures side by side on one date axis: ``indicator_id, period, m1 … m{width}``.

    Conditional aggregation with a fixed list of positions (a pivot whose
    values are known), so no extra pass to find the pivot values.
    """
    return (scaled.groupBy("indicator_id", "period")
            .agg(*[F.max(F.when(F.col("pos") == i, F.col("value"))).alias(f"m{i}")
                   for i in range(1, width + 1)]))


def drop_incomplete(scaled: DataFrame, catalog: DataFrame) -> DataFrame:
    """Periods at which every measure of an indicator has a non-null value, with values in measure order."""
    sizes = catalog.select("indicator_id", F.size("measures").alias("measures"))
    per_period = (scaled.where(F.col("value").isNotNull())
                  .groupBy("indicator_id", "period")
                  .agg(F.count(F.lit(1)).alias("_n"),
                       F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("_vals")))
    return (per_period.join(sizes, "indicator_id")
            .where(F.col("_n") == F.col("measures"))
            .select("indicator_id", "period", F.col("measures").cast("int").alias("measures"),
                    F.transform("_vals", lambda s: s["value"]).alias("values")))


def canonical_label(label) -> Column:
    """Case-blind rules in order: '12 meses' or 'ano anterior' → twelve_month; 'mês' or 'mensal' → monthly."""
    label = F.col(label) if isinstance(label, str) else label
    low = F.lower(label)
    return (F.when(F.contains(low, F.lit("12 meses")) | F.contains(low, F.lit("ano anterior")), "twelve_month")
            .when(F.contains(low, F.lit("mês")) | F.contains(low, F.lit("mensal")), "monthly")
            .otherwise(label))


def known_builder(report_kind) -> Column:
    rk = F.col(report_kind) if isinstance(report_kind, str) else report_kind
    return F.when(rk.isin(*REPORT_KINDS), rk)
