"""Offence counts published wide (one column per month name) turned into series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# month columns of the offence table, January to December ("marco" is March)
MONTH_COLUMNS = ["janeiro", "fevereiro", "marco", "abril", "maio", "junho",
                 "julho", "agosto", "setembro", "outubro", "novembro", "dezembro"]

DEFAULT_OFFENCE = "Roubo - outros"
REGIONS = ("estado", "capital")


def unpivot_months(wide: DataFrame) -> DataFrame:
    """Twelve dated rows per input row: ``region, offence, period, count`` (repeats kept)."""
    long = wide.unpivot(["year", "region", "offence"], MONTH_COLUMNS, "month_name", "count")
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_COLUMNS]), F.col("month_name")).cast("int")
    return long.select("region", "offence", F.make_date("year", month_no, F.lit(1)).alias("period"),
                       F.col("count").cast("long").alias("count"))


def monthly_counts(wide: DataFrame) -> DataFrame:
    """One count per ``(region, offence, period)``: repeated rows count once, else the greatest count wins."""
    return (unpivot_months(wide).groupBy("region", "offence", "period")
            .agg(F.max("count").alias("count")))


def all_zero(count: Column) -> Column:
    """Aggregate: every count is exactly 0 (a NULL count is not 0)."""
    return F.min(F.coalesce(count == 0, F.lit(False)).cast("int")) == 1


def drop_all_zero_periods(counts: DataFrame, group=("region",)) -> DataFrame:
    """Drop the periods of a group in which every count is exactly 0 (not yet reported)."""
    w = Window.partitionBy(*group, "period")
    return (counts.withColumn("_zero", F.min(F.coalesce(F.col("count") == 0, F.lit(False)).cast("int")).over(w))
            .where(F.col("_zero") == 0).drop("_zero"))


def offence_match(offence: str = DEFAULT_OFFENCE) -> Column:
    """The offence column equals ``offence`` after trimming spaces, case ignored."""
    return F.lower(F.trim(F.col("offence"))) == F.lit(offence.strip().lower())


def region_pairs(counts: DataFrame, offence: str = DEFAULT_OFFENCE, regions=REGIONS) -> DataFrame:
    """State and capital counts of one offence side by side on the periods both have."""
    sel = counts.where(offence_match(offence) & F.col("region").isin(*regions))
    aggs = []
    for r in regions:
        aggs += [F.max(F.when(F.col("region") == r, F.col("count"))).alias(r),
                 F.count(F.when(F.col("region") == r, F.lit(1))).alias(f"_has_{r}")]
    g = sel.groupBy("period").agg(*aggs)
    cond = None
    for r in regions:
        c = F.col(f"_has_{r}") > 0
        cond = c if cond is None else cond & c
    return g.where(cond).select("period", *regions)
