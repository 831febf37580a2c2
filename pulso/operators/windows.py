"""Row-ordered series metrics as window expressions.

Every metric counts *rows* of a series ordered by period (a missing month is
not filled), and a result is NULL whenever a value it needs is missing or
NULL, or its divisor is 0. Spark returns partial frames at the start of a
series, so frame aggregates carry a count guard.

All expressions share one window spec ``partitionBy(keys).orderBy(order)``,
so Spark evaluates them after a single shuffle and sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys=("series_id",), order="period"):
    return Window.partitionBy(*keys).orderBy(order)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_n_back(value="value", n: int = 1, keys=("series_id",), order="period") -> Column:
    """Value ``n`` rows earlier in the series; NULL for the first ``n`` rows."""
    return F.lag(_col(value), n).over(series_window(keys, order))


def safe_ratio_pct(x: Column, base: Column) -> Column:
    """``(x / base - 1) * 100``; NULL when either is NULL or the base is 0."""
    return (F.try_divide(x, F.nullif(base, F.lit(0.0))) - 1) * 100


def pct_change(value="value", n: int = 1, keys=("series_id",), order="period") -> Column:
    """Percent change on the row ``n`` rows earlier, no filling of NULLs."""
    return safe_ratio_pct(_col(value), value_n_back(value, n, keys, order))


def pct_change_filled(df: DataFrame, value="value", n: int = 1, keys=("series_id",), order="period",
                      out="pct_change") -> DataFrame:
    """Percent change after carrying the last non-null value forward (the ``fill='forward'`` option)."""
    w = series_window(keys, order)
    filled = F.last(_col(value), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (df.withColumn("_filled", filled)
            .withColumn(out, safe_ratio_pct(F.col("_filled"), F.lag("_filled", n).over(w)))
            .drop("_filled"))


def rolling_sum(value="value", n: int = 12, keys=("series_id",), order="period", offset: int = 0) -> Column:
    """Sum of rows ``t-offset-n+1 .. t-offset``; NULL unless all ``n`` rows exist and are non-null."""
    w = series_window(keys, order).rowsBetween(-(offset + n - 1), -offset)
    v = _col(value)
    return F.when(F.count(v).over(w) == n, F.sum(v).over(w))


def accumulated_growth(value="value", n: int = 12, keys=("series_id",), order="period") -> Column:
    """``(sum of the last n rows / sum of the n before - 1) * 100``; needs ``2n`` non-null rows."""
    return safe_ratio_pct(rolling_sum(value, n, keys, order), rolling_sum(value, n, keys, order, offset=n))


def shown_rate(monthly: Column, accumulated: Column) -> Column:
    """The rate a measure shows: its value, or, where the values are index levels, the monthly change of
    measure 1 and the accumulated growth of measure 2."""
    levels = F.col("transform") == "index_to_rates"
    return (F.when(levels & (F.col("pos") == 1), monthly).when(levels & (F.col("pos") == 2), accumulated)
            .otherwise(F.col("value")))


def diff_bps(value="value", n: int = 1, keys=("series_id",), order="period") -> Column:
    """``(x[t] - x[t-n]) * 100``: a change of a rate in basis points."""
    return (_col(value) - value_n_back(value, n, keys, order)) * 100


def rolling_mean_nonnull(df: DataFrame, n: int = 252, value="value", keys=("series_id",), order="period",
                         out="mean_n") -> DataFrame:
    """Mean of this value and the ``n-1`` non-null values before it.

    NULL rows are skipped (they get NULL themselves), so the window is
    partitioned by whether the value is NULL: within the non-null part, a
    row frame of ``n`` rows is exactly the last ``n`` non-null values.
    """
    v = _col(value)
    w = Window.partitionBy(*keys, v.isNull()).orderBy(order).rowsBetween(-(n - 1), 0)
    return df.withColumn(out, F.when(v.isNotNull() & (F.count(v).over(w) == n), F.avg(v).over(w)))


def stack_base(value="value", signed: bool = False, keys=("indicator_id", "panel", "period"),
               order="pos") -> Column:
    """Base of each stacked bar part: the sum of the earlier parts of the same bar.

    Signed stacking only stacks on negative earlier parts (a positive part
    starts from 0). A NULL part counts as 0; the first part's base is 0.
    """
    v = F.coalesce(_col(value), F.lit(0.0))
    if signed:
        v = F.least(v, F.lit(0.0))
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(v).over(w), F.lit(0.0))
