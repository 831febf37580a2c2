"""Release bookkeeping: what is due today, what the ledger already holds, what is fresh.

The release calendar is joined to the catalog on ``(source, event)``
exactly (case and spaces count). One event can announce several indicators.
A day's due set is tiny compared with the observations, so it is used to
semi-join the observations *before* the point reduction: only the series of
due indicators are read past the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulso.functions.dates import month_before
from pulso.operators.catalog import bind_measures


def _d(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, (dt.date, dt.datetime)):
        return F.lit(x.isoformat()[:10]).cast("date")
    return F.lit(str(x)).cast("date")


def due_releases(calendar: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """One row per ``(indicator_id, reference_period)`` released on ``as_of``.

    Repeated calendar rows give one row; ``release_time`` is the least known time.
    """
    cal = calendar.where(F.col("release_date") == _d(as_of))
    cat = catalog.select("indicator_id", "source", "event")
    return (cal.join(cat, ["source", "event"])
            .groupBy("source", "indicator_id", "event", "reference_period")
            .agg(F.min("release_time").alias("release_time")))


def calendar_catalog_outer(calendar: DataFrame, catalog: DataFrame, how: str = "left",
                           required=("indicator_id", "release_date")) -> DataFrame:
    """Calendar joined to the catalog on ``(source, event)`` with an outer join, keeping complete rows only.

    Dropping rows that miss a required column makes the outer join act as an
    inner join on complete rows (calendar events no catalog row names, and
    catalog rows never announced, fall out).
    """
    cat = catalog.select("indicator_id", "source", "event")
    return calendar.join(cat, ["source", "event"], how).na.drop(subset=list(required))


def posted_on(ledger: DataFrame, day) -> DataFrame:
    """Distinct ``(source, indicator_id)`` with a posted ledger row on ``day``.

    The date filter reaches the scan (and prunes ``run_date`` partitions).
    Rows without an indicator id or not posted never count, so two
    indicators sharing a display name are judged apart.
    """
    return (ledger.where((F.col("run_date") == _d(day)) & F.col("posted") & F.col("indicator_id").isNotNull())
            .select("source", "indicator_id").distinct())


def mark_already(due: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """Add ``already``: the ledger shows the indicator posted on ``as_of``."""
    done = posted_on(ledger, as_of).withColumn("already", F.lit(True))
    return (due.join(done, ["source", "indicator_id"], "left")
            .withColumn("already", F.coalesce("already", F.lit(False))))


def posted_in_month(ledger: DataFrame, as_of) -> DataFrame:
    """Latest posted ``run_date`` per ``(source, indicator_id)`` in ``as_of``'s month up to ``as_of``."""
    d = _d(as_of)
    rows = ledger.where(F.col("posted") & F.col("indicator_id").isNotNull()
                        & (F.col("run_date") >= F.trunc(d, "month")) & (F.col("run_date") <= d))
    return rows.groupBy("source", "indicator_id").agg(F.max("run_date").alias("last_run"))


def due_series(due: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct series ids behind the due indicators (to prune observations early)."""
    m = bind_measures(catalog.join(due.select("indicator_id").distinct(), "indicator_id", "left_semi"), extra=())
    return m.select("series_id").distinct()


def latest_nonnull_period(measure_points: DataFrame, keys=("indicator_id",)) -> DataFrame:
    """Greatest period with a non-null point over an indicator's measures, and the non-null count."""
    return (measure_points.groupBy(*keys)
            .agg(F.max(F.when(F.col("value").isNotNull(), F.col("period"))).alias("latest_period"),
                 F.count("value").alias("points")))


def fresh_previous_month(latest_period, as_of) -> Column:
    """True when the latest period lies in the calendar month before ``as_of``'s month."""
    lp = F.col(latest_period) if isinstance(latest_period, str) else latest_period
    return F.coalesce(F.trunc(lp, "month") == month_before(_d(as_of)), F.lit(False))


def fresh_exact(latest_period, reference_period) -> Column:
    """True when the latest period equals the announced reference period; NULL on either side is False."""
    lp = F.col(latest_period) if isinstance(latest_period, str) else latest_period
    rp = F.col(reference_period) if isinstance(reference_period, str) else reference_period
    return F.coalesce(lp == rp, F.lit(False))


def business_day_manifest(start, end, kinds: list[str]) -> Column:
    """Array of ``(day, kind)`` for each weekday from ``start`` to ``end`` and each kind."""
    days = F.filter(F.sequence(_d(start), _d(end)), lambda x: F.weekday(x) < 5)
    return F.flatten(F.transform(days, lambda d: F.array(*[F.struct(d.alias("day"), F.lit(k).alias("kind"))
                                                          for k in kinds])))
