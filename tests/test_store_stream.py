"""Writes and streams: reruns add nothing, a crash between writes heals, restarts equal batch results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from compare import assert_same, data_dir
from pulso.operators import charts
from pulso.operators import publish as PB
from pulso.plans import history
from pulso.plans import sql as reference_sql
from pulso.sources import store as ST
from pulso.sources.tables import read_table
from pulso.streaming import jobs as streams

AS_OF = dt.date(2026, 10, 20)


def _count(spark, path):
    return spark.read.parquet(path).count() if ST.path_exists(spark, path) else 0


def test_two_indicators_sharing_a_name_are_judged_apart(spark):
    cat = spark.createDataFrame([("a:1", "a", "e", "Same"), ("a:2", "a", "e", "Same")],
                                "indicator_id string, source string, event string, name string")
    cal = spark.createDataFrame([("a", "e", AS_OF, None, dt.date(2026, 9, 1))],
                                "source string, event string, release_date date, release_time string, "
                                "reference_period date")
    ledger = spark.createDataFrame([("a", "a:1", "Same", dt.date(2026, 9, 1), True, AS_OF)],
                                   "source string, indicator_id string, indicator_name string, "
                                   "reference_period date, posted boolean, run_date date")
    from pulso.operators import releases as R
    got = {r.indicator_id: r.already for r in R.mark_already(R.due_releases(cal, cat, AS_OF), ledger, AS_OF).collect()}
    assert got == {"a:1": True, "a:2": False}


def test_ingest_rerun_leaves_history_unchanged(spark, scratch):
    raw = read_table(spark, data_dir("odd"), "observations")
    store = os.path.join(scratch, "h")
    a = sorted(tuple(r) for r in history.land_observations(spark, raw, f"{store}/o", f"{store}/q").collect())
    b = sorted(tuple(r) for r in history.land_observations(spark, raw, f"{store}/o", f"{store}/q").collect())
    assert a == b and len(a) > 0


def test_upsert_twice_is_the_same_table(spark, scratch):
    path = os.path.join(scratch, "t")
    rows = spark.createDataFrame([(1, "x", 1.0), (2, "x", 2.0), (3, "y", 3.0)], "k long, p string, v double")
    ST.upsert_by_key(spark, path, rows, ["k"], ["p"])
    batch = spark.createDataFrame([(2, "x", None), (4, "y", 4.0)], "k long, p string, v double")
    ST.upsert_by_key(spark, path, batch, ["k"], ["p"])
    once = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "p", "v").collect())
    ST.upsert_by_key(spark, path, batch, ["k"], ["p"])
    twice = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "p", "v").collect())
    assert once == twice == [(1, "x", 1.0), (2, "x", None), (3, "y", 3.0), (4, "y", 4.0)]


def _landing(spark, scratch, names=("catalog", "calendar", "ledger", "payloads", "gap_history", "offence_months")):
    """A landing folder: small tables copied as they are, observations written in two arrivals."""
    src = data_dir("sf0.01")
    land = os.path.join(scratch, "landing")
    for n in names:
        read_table(spark, src, n).write.mode("overwrite").parquet(f"{land}/{n}.parquet")
    return src, land


def test_revision_stream_restart_equals_batch(spark, scratch):
    src, land = _landing(spark, scratch)
    obs = read_table(spark, src, "observations")
    cut = F.lit("2015-01-01 00:00:00").cast("timestamp_ntz")
    store = os.path.join(scratch, "rev")
    obs.where(F.col("fetched_at") < cut).write.mode("append").parquet(f"{land}/observations.parquet")
    streams.revisions_from(spark, land, store).count()
    obs.where(F.col("fetched_at") >= cut).write.mode("append").parquet(f"{land}/observations.parquet")
    result = streams.revisions_from(spark, land, store)
    assert_same(result, reference_sql.load("stream_revisions"), src)


def test_release_stream_restart_equals_batch(spark, scratch):
    src, land = _landing(spark, scratch)
    obs = read_table(spark, src, "observations")
    cut = F.lit("2020-01-01 00:00:00").cast("timestamp_ntz")
    store = os.path.join(scratch, "rel")
    obs.where(F.col("fetched_at") < cut).write.mode("append").parquet(f"{land}/observations.parquet")
    streams.stream_releases_from(spark, land, store, publish=False).count()
    obs.where(F.col("fetched_at") >= cut).write.mode("append").parquet(f"{land}/observations.parquet")
    result = streams.stream_releases_from(spark, land, store, publish=False)
    assert_same(result, reference_sql.load("stream_releases"), src)


def test_payload_stream_rerun_repeats_nothing(spark, scratch):
    src, land = _landing(spark, scratch, names=())
    pay = read_table(spark, src, "payloads")
    cut = F.lit("2022-01-01 00:00:00").cast("timestamp_ntz")
    store = os.path.join(scratch, "pay")
    pay.where(F.col("fetched_at") < cut).write.mode("append").parquet(f"{land}/payloads.parquet")
    first = streams.landed_payloads_from(spark, land, store).count()
    again = streams.landed_payloads_from(spark, land, store).count()
    assert first == again > 0
    pay.where(F.col("fetched_at") >= cut).write.mode("append").parquet(f"{land}/payloads.parquet")
    streams.landed_payloads_from(spark, land, store)
    rows = streams.landed_payloads_from(spark, land, store)
    whole = streams.decode_any(pay)
    assert rows.count() == whole.count()
    assert rows.select("payload_id").distinct().count() == whole.select("payload_id").distinct().count()


def test_a_failing_chart_builder_costs_only_its_kind(spark, monkeypatch):
    """The builder fails while its rows are computed, not while it is planned."""
    day = dt.date(2026, 9, 1)
    scaled = spark.createDataFrame([("a", 1, "x", day, 1.0, "rates", "lines"), ("b", 1, "y", day, 2.0, "balance", "signed_bars")],
                                   "indicator_id string, pos int, label string, period date, value double, report_kind string, chart_kind string")
    statuses = scaled.select("indicator_id", "chart_kind", F.lit("published").alias("status"), F.lit("text").alias("text"))
    build = charts.chart_lines
    broken = F.when(F.col("value") > 0, F.raise_error(F.lit("broken")).cast("double"))
    monkeypatch.setattr(charts, "chart_lines", lambda rows: build(rows).withColumn("value", broken))
    got, drawn = PB.with_charts(statuses, scaled)
    assert {(r.indicator_id, r.status, r.text) for r in got.collect()} == {("a", "error", None), ("b", "published", "text")}
    assert [(r.indicator_id, len(r.chart)) for r in drawn.collect()] == [("b", 1)]


def test_a_key_that_changes_its_source_is_stored_once(spark, scratch):
    rows = "series_id string, period date, value double, fetched_at timestamp_ntz, source string"
    for day, source in ((1, "old"), (2, "new")):
        raw = spark.createDataFrame([("s", dt.date(2025, 1, 1), float(day), dt.datetime(2025, 2, day), source)], rows)
        stored = history.land_observations(spark, raw, f"{scratch}/history", f"{scratch}/quarantine")
    assert [(r.value, r.source) for r in stored.collect()] == [(2.0, "new")]
