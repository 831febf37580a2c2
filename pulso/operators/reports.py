"""Report builders: one row per indicator (or measure) with typed metrics and a text.

Each builder takes *scaled measure points* — rows of
``indicator_id, pos, label, period, value`` plus the catalog's display
columns — for the indicators of its report kind, and returns its typed
metrics plus one ``text`` per indicator, repeated on the indicator's rows.

Row-offset metrics look back at most 24 rows, so every builder first keeps
the 24 latest points of each measure (a row-number filter that Spark turns
into a per-task top-k before the shuffle) and only then evaluates the lag
and frame expressions. Lines of a multi-measure text are gathered with a
window over the indicator (a handful of measures), not a join.

Wording is free to change; the numbers and sign rules are fixed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulso.functions import text as T
from pulso.operators import series as S
from pulso.operators import windows as W

MEASURE = ("indicator_id", "pos")
LOOKBACK = 24


def trimmed(scaled: DataFrame, n: int = LOOKBACK, keys=MEASURE) -> DataFrame:
    """The ``n`` latest points of each measure (enough for every row-offset metric at the last row)."""
    return S.tail_n(scaled, n, keys).drop("from_end")


def latest_rows(df: DataFrame, keys=MEASURE) -> DataFrame:
    """The latest row of each measure, even when its value is NULL."""
    w = Window.partitionBy(*keys).orderBy(F.col("period").desc())
    return df.withColumn("_last", F.row_number().over(w)).where(F.col("_last") == 1).drop("_last")


def header() -> Column:
    """Indicator heading: icon, name and subtitle, skipping missing parts."""
    return F.concat_ws(" ", F.col("icon"), F.coalesce(F.col("name"), F.col("indicator_id")),
                       F.when(F.col("subtitle").isNotNull(), F.concat(F.lit("("), F.col("subtitle"), F.lit(")"))))


def month_label(period="period") -> Column:
    return F.date_format(F.col(period), "MM/yyyy")


def with_text(rows: DataFrame, line: Column, keys=("indicator_id",), order="pos") -> DataFrame:
    """Join each indicator's per-row lines, in ``order``, under its header, onto every row."""
    w = Window.partitionBy(*keys)
    lines = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), line.alias("line"))).over(w))
    body = F.array_join(F.transform(lines, lambda s: s["line"]), "\n")
    return rows.withColumn("text", F.concat_ws("\n", header(), body))


def measure_metrics(scaled: DataFrame) -> DataFrame:
    """Latest row of each measure with every row-offset metric the reports use.

    One window spec over ``(indicator_id, pos)`` ordered by period, after
    trimming each measure to its 24 latest points: a single shuffle and sort
    serve the rate, credit, published-rate, index, vehicle and count reports.
    """
    t = trimmed(scaled)
    m = t.select("*",
                 W.pct_change("value", 1, MEASURE).alias("pct_1"),
                 W.pct_change("value", 12, MEASURE).alias("pct_12"),
                 W.accumulated_growth("value", 12, MEASURE).alias("acc_12"),
                 W.diff_bps("value", 1, MEASURE).alias("bps_1"),
                 W.diff_bps("value", 12, MEASURE).alias("bps_12"))
    return latest_rows(m)


def rates_from(last: DataFrame) -> DataFrame:
    last = last.withColumn("level", F.col("value")).withColumn("direction", T.direction("bps_1", zero="flat"))
    line = F.concat_ws(" ", F.concat(F.col("label"), F.lit(":")), T.or_na(T.fixed("level", 2)),
                       F.concat(F.lit("| month "), T.or_na(T.signed("bps_1", 0)), F.lit(" bps")),
                       F.concat(F.lit("| 12 rows "), T.or_na(T.signed("bps_12", 0)), F.lit(" bps")),
                       F.concat(F.lit("["), T.or_na(F.col("direction")), F.lit("]")))
    return with_text(last, line).select("indicator_id", "pos", "label", "period", "level", "bps_1", "bps_12",
                                        "direction", "text")


def report_rates(scaled: DataFrame) -> DataFrame:
    """Per measure: level and its change in basis points on 1 and 12 rows back (zero is flat)."""
    return rates_from(measure_metrics(scaled))


def components_from(last: DataFrame) -> DataFrame:
    part = F.col("pos") > 1
    last = (last.withColumn("level", F.col("value"))
            .withColumn("pct_1", F.when(part, F.col("pct_1")))
            .withColumn("pct_12", F.when(part, F.col("pct_12")))
            .withColumn("direction", T.direction("pct_1", zero="down")))
    line = F.when(~part, F.concat_ws(" ", F.concat(F.col("label"), F.lit(":")), T.or_na(T.fixed("level", 2)))) \
        .otherwise(F.concat_ws(" ", F.concat(F.col("label"), F.lit(":")), T.or_na(T.fixed("level", 2)),
                               F.concat(F.lit("| month "), T.pct_text("pct_1")),
                               F.concat(F.lit("| 12 rows "), T.pct_text("pct_12")),
                               F.concat(F.lit("["), T.or_na(F.col("direction")), F.lit("]"))))
    return with_text(last, line).select("indicator_id", "pos", "label", "period", "level", "pct_1", "pct_12",
                                        "direction", "text")


def report_components(scaled: DataFrame) -> DataFrame:
    """Total level; for measures 2 and 3, level and change on 1 and 12 rows back (zero is down)."""
    return components_from(measure_metrics(scaled))


def values_at_latest(scaled: DataFrame, names: list[str], extra=("unit",)) -> DataFrame:
    """One row per indicator: its greatest period over all measures and measures 1..k at that period."""
    w = Window.partitionBy("indicator_id")
    at = scaled.withColumn("_max", F.max("period").over(w)).where(F.col("period") == F.col("_max"))
    cols = [F.max(F.when(F.col("pos") == i + 1, F.col("value"))).alias(n) for i, n in enumerate(names)]
    keep = ("name", "subtitle", "icon", *extra)
    return at.groupBy("indicator_id", "period").agg(*cols, *[F.first(c).alias(c) for c in keep])


def report_fiscal(scaled: DataFrame) -> DataFrame:
    """Latest primary result and interest, monthly and twelve-month, as signed amounts."""
    names = ["mom_prim", "yoy_prim", "mom_int", "yoy_int"]
    r = values_at_latest(scaled, names)
    r = r.withColumn("sign_mom_prim", T.sign_class("mom_prim", zero="negative"))
    unit = F.coalesce(F.col("unit"), F.lit(""))
    text = F.concat_ws("\n", header(), F.concat(F.lit("Reference "), month_label()),
                       *[F.concat(F.lit(f"{n}: "), T.or_na(T.money(n, unit))) for n in names])
    return r.withColumn("text", text).select("indicator_id", "period", *names, "sign_mom_prim", "text")


def report_balance(scaled: DataFrame) -> DataFrame:
    """Latest monthly and twelve-month balance as signed amounts in the catalog's unit."""
    r = values_at_latest(scaled, ["mom", "yoy"])
    unit = F.coalesce(F.col("unit"), F.lit(""))
    text = F.concat_ws("\n", header(), F.concat(F.lit("Reference "), month_label()),
                       F.concat(F.lit("month: "), T.or_na(T.money("mom", unit))),
                       F.concat(F.lit("12 months: "), T.or_na(T.money("yoy", unit))))
    return r.withColumn("text", text).select("indicator_id", "period", "mom", "yoy", "unit", "text")


def percent_from(last: DataFrame) -> DataFrame:
    last = last.withColumn("rate", W.shown_rate(F.col("pct_1"), F.col("acc_12")))
    last = last.withColumn("direction", T.direction("rate", zero="down"))
    line = F.concat_ws(" ", F.concat(F.col("label"), F.lit(":")), T.pct_text("rate"),
                       F.concat(F.lit("["), T.or_na(F.col("direction")), F.lit("]")))
    return with_text(last, line).select("indicator_id", "pos", "label", "period", "rate", "direction", "text")


def report_percent(scaled: DataFrame) -> DataFrame:
    """Per measure: latest rate (sign kept) with a direction word (zero is down)."""
    return percent_from(measure_metrics(scaled))


def report_flow(scaled: DataFrame) -> DataFrame:
    """This month's (partial) and the twelve-month net flow as inflow or outflow."""
    m1 = scaled.where(F.col("pos") == 1)
    tt = S.trailing_total(m1.select("indicator_id", "period", "value"), keys=("indicator_id",))
    info = m1.groupBy("indicator_id").agg(*[F.first(c).alias(c) for c in ("name", "subtitle", "icon", "unit")])
    r = tt.join(info, "indicator_id").withColumnRenamed("last_period", "period")
    unit = F.coalesce(F.col("unit"), F.lit(""))
    text = F.concat_ws("\n", header(), F.concat(F.lit("Up to "), F.date_format("period", "dd/MM/yyyy")),
                       F.concat(F.lit("month: "), F.col("month_direction"), F.lit(" "),
                                T.fixed(F.abs(F.col("month_total")), 2), F.lit(" "), unit),
                       F.concat(F.lit("12 months: "), F.col("direction_12"), F.lit(" "),
                                T.fixed(F.abs(F.col("total_12")), 2), F.lit(" "), unit))
    return r.withColumn("text", text).select("indicator_id", "period", "month_total", "total_12",
                                             "month_direction", "direction_12", "text")


STOCK_BASES = {"vs_2022_12": "2022-12-01", "vs_2019_12": "2019-12-01"}


def report_stock(scaled: DataFrame) -> DataFrame:
    """Level in millions and its change on the previous row, a year ago and two fixed base dates."""
    m1 = scaled.where(F.col("pos") == 1)
    prev = W.value_n_back("value", 1, ("indicator_id",))
    ranked = m1.select("*", prev.alias("_prev"),
                       F.row_number().over(Window.partitionBy("indicator_id").orderBy(F.col("period").desc()))
                       .alias("_rk"))
    g = ranked.groupBy("indicator_id").agg(
        F.max(F.when(F.col("_rk") == 1, F.struct("period", "value", "_prev"))).alias("l"),
        *[F.max(F.when(F.col("period") == F.lit(d).cast("date"), F.col("value"))).alias(f"_{k}")
          for k, d in STOCK_BASES.items()],
        *[F.first(c).alias(c) for c in ("name", "subtitle", "icon", "unit")])
    base_yoy = (m1.select("indicator_id", F.col("period").alias("_yoy_period"), F.col("value").alias("_yoy")))
    r = (g.withColumn("_yoy_period", F.add_months("l.period", -12))
         .join(base_yoy, ["indicator_id", "_yoy_period"], "left"))
    v = F.col("l.value")
    r = r.select("indicator_id", "name", "subtitle", "icon", "unit", F.col("l.period").alias("period"),
                 (v / 1e6).alias("level"), W.safe_ratio_pct(v, F.col("l._prev")).alias("pct_1"),
                 W.safe_ratio_pct(v, F.col("_yoy")).alias("pct_yoy"),
                 *[W.safe_ratio_pct(v, F.col(f"_{k}")).alias(k) for k in STOCK_BASES])
    text = F.concat_ws("\n", header(), F.concat(F.lit("Reference "), month_label()),
                       F.concat(F.lit("level: "), T.or_na(T.fixed("level", 2)), F.lit(" million")),
                       F.concat(F.lit("on previous: "), T.pct_text("pct_1")),
                       F.concat(F.lit("on a year ago: "), T.pct_text("pct_yoy")),
                       F.concat(F.lit("since 12/2022: "), T.pct_text("vs_2022_12")),
                       F.concat(F.lit("since 12/2019: "), T.pct_text("vs_2019_12")))
    return r.withColumn("text", text).select("indicator_id", "period", "level", "pct_1", "pct_yoy",
                                             "vs_2022_12", "vs_2019_12", "text")


def _growth_line(lead: Column) -> Column:
    return F.concat_ws(" ", lead, F.concat(F.lit("| month "), T.pct_text("pct_1", 1)),
                       F.concat(F.lit("| 12 months "), T.pct_text("acc_12", 1)),
                       F.concat(F.lit("["), T.or_na(F.col("direction")), F.lit("]")))


def index_from(last: DataFrame) -> DataFrame:
    last = last.withColumn("direction", T.direction("pct_1", zero="flat"))
    line = _growth_line(F.concat(F.col("label"), F.lit(":")))
    return with_text(last, line).select("indicator_id", "pos", "label", "period", "pct_1", "acc_12",
                                        "direction", "text")


def report_index(scaled: DataFrame) -> DataFrame:
    """Per measure: change on the previous row and twelve-row accumulated growth (zero is flat)."""
    return index_from(measure_metrics(scaled))


def grouped_from(last: DataFrame) -> DataFrame:
    section, item = T.derive_label("label")
    last = (last.withColumn("section", section).withColumn("item", item)
            .withColumn("direction", T.direction("pct_1", zero="up")))
    line = _growth_line(F.concat(F.col("section"), F.lit(" / "), F.col("item"), F.lit(":")))
    return with_text(last, line).select("indicator_id", "pos", "label", "period", "section", "item",
                                        "pct_1", "acc_12", "direction", "text")


def report_grouped(scaled: DataFrame) -> DataFrame:
    """Per measure, under section headings: change and accumulated growth (zero is up)."""
    return grouped_from(measure_metrics(scaled))


def counts_from(last: DataFrame) -> DataFrame:
    last = last.withColumn("count", F.col("value")).withColumn("direction", T.direction("pct_1", zero="down"))
    line = _growth_line(F.concat(F.col("label"), F.lit(": "), T.or_na(T.fixed("count", 0))))
    return with_text(last, line).select("indicator_id", "pos", "label", "period", "count", "pct_1", "acc_12",
                                        "direction", "text")


def report_counts(scaled: DataFrame) -> DataFrame:
    """Per region: latest count, change on the previous row and accumulated growth (zero is down)."""
    return counts_from(measure_metrics(scaled))


BUILDERS = {
    "rates": report_rates,
    "components": report_components,
    "fiscal": report_fiscal,
    "balance": report_balance,
    "percent": report_percent,
    "flow": report_flow,
    "stock": report_stock,
    "index": report_index,
    "grouped": report_grouped,
    "counts": report_counts,
}


# per-measure reports, built from the shared latest-row metrics
FROM_LATEST = {
    "rates": rates_from,
    "components": components_from,
    "percent": percent_from,
    "index": index_from,
    "grouped": grouped_from,
    "counts": counts_from,
}


def text_builders(scaled: DataFrame, latest: DataFrame) -> dict[str, tuple[DataFrame, Callable[[DataFrame], DataFrame]]]:
    """Per report kind, its indicators' rows and the function from them to ``(indicator_id, text)``.

    The per-measure kinds read ``latest``, one shared :func:`measure_metrics` pass; fiscal, balance, flow
    and stock reports read the scaled points. An indicator whose kind has no builder gets no text (its
    status is ``error`` upstream).
    """
    def builder(kind: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        build, rows = (FROM_LATEST[kind], latest) if kind in FROM_LATEST else (BUILDERS[kind], scaled)
        return rows.where(F.col("report_kind") == kind), lambda own: build(own).select("indicator_id", "text").distinct()

    return {kind: builder(kind) for kind in BUILDERS}
