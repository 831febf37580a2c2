"""Reduce raw observation fetches to one point per series and period.

The landed ``observations`` table holds one row per fetch of one point:
repeats, revisions, late fetches and NaN. Every metric works on *points*:
one row per ``(series_id, period)`` where the latest fetch wins even when it
carries no value, and a tie on ``fetched_at`` prefers a value, then the
greatest value. Exact repeated rows therefore change nothing and the result
does not depend on row order.

Scale: raw rows are skewed (one daily series can hold a large share of all
fetches, with many fetches per day), so the reduction groups on the full key
``(series_id, period)``. That key spreads a hot series over many shuffle
partitions, and the partial aggregate before the shuffle collapses repeated
fetches of a point on the map side. Windows then partition the much smaller
point table by ``series_id`` only; a series has at most one point per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulso.sources.tables import nan_to_null


def end_of_day(as_of) -> Column:
    """Exclusive upper bound for "fetched by the end of ``as_of``"."""
    return F.date_add(F.lit(as_date(as_of)), 1).cast("timestamp_ntz")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def latest_fetch(df: DataFrame, keys: list[str], carry: list[str] | None = None, known: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the latest ``fetched_at`` wins even if its value is null.

    On a ``fetched_at`` tie a non-null value wins, then the greatest value.
    ``carry`` columns are taken from the winning row, ``known`` ones from
    the only row of the key that has them. Expects ``value`` with
    NaN already turned into NULL.
    """
    carry, known = carry or [], known or []
    winner = F.max(F.struct(
        F.col("fetched_at").alias("fetched_at"),
        F.col("value").isNotNull().alias("has_value"),
        F.col("value").alias("value"),
        *[F.col(c).alias(c) for c in carry],
    )).alias("w")
    return (df.groupBy(*keys).agg(winner, *[F.max(c).alias(c) for c in known])
            .select(*keys, "w.value", "w.fetched_at", *[f"w.{c}" for c in carry], *known))


def clean_points(observations: DataFrame, as_of=None, with_source: bool = False) -> DataFrame:
    """Points of every series: ``series_id, period, value, fetched_at[, source]``.

    ``as_of`` keeps only fetches made by the end of that day (what a run on
    that day could have seen); the filter reaches the Parquet scan.
    """
    obs = observations
    if as_of is not None:
        obs = obs.where(F.col("fetched_at") < end_of_day(as_of))
    obs = obs.select("series_id", "period", nan_to_null("value").alias("value"), "fetched_at",
                     *(["source"] if with_source else []))
    return latest_fetch(obs, ["series_id", "period"], ["source"] if with_source else None)


#: Up to so many series ids (about 30 MB) are sent to every task.
FEW_SERIES = 500_000


def points_of_series(observations: DataFrame, series: DataFrame, as_of=None) -> DataFrame:
    """Points of the series in ``series`` (column ``series_id``) only.

    A day's due series are few: they are counted, then sent to every task, so that fetches are reduced where they
    are read and only points are shuffled. Beyond ``FEW_SERIES`` the kept fetches are dealt by series and period
    first; otherwise the join would leave all fetches of one series to one task.
    """
    if series.limit(FEW_SERIES + 1).count() <= FEW_SERIES:
        return clean_points(observations.join(F.broadcast(series), "series_id", "left_semi"), as_of=as_of)
    kept = observations.join(series, "series_id", "left_semi").repartition("series_id", "period")
    return clean_points(kept, as_of=as_of)
