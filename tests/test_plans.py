"""Plan checks: filters reach the scan, only needed columns are read, no Python outside the page readers,
and every window is partitioned."""

from __future__ import annotations

import re

import pytest

from compare import data_dir
from pulso.plans import charts, indicators, metrics, releases, reports
from pulso.sources import payloads as P
from pulso.sources.tables import read_table
from pulso.streaming import jobs as streams


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(text: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan parquet" in line]


def test_day_filter_reaches_calendar_scan(spark):
    p = plan(releases.due_releases(spark, data_dir("sf0.01")))
    cal = [s for s in scans(p) if "calendar.parquet" in s]
    assert cal and all("PushedFilters: [IsNotNull(release_date), EqualTo(release_date" in s for s in cal)


def test_fetch_time_filter_reaches_observation_scan(spark):
    p = plan(releases.fresh_exact(spark, data_dir("sf0.01")))
    obs = [s for s in scans(p) if "observations.parquet" in s]
    assert obs and all("LessThan(fetched_at" in s for s in obs)


def test_metric_scan_reads_only_needed_columns(spark):
    p = plan(metrics.accumulated_growth(spark, data_dir("sf0.01")))
    obs = [s for s in scans(p) if "observations.parquet" in s]
    assert obs and all("source" not in s.split("ReadSchema:")[1] for s in obs)


@pytest.mark.parametrize("job", [metrics.latest_metrics_all_series, metrics.rolling_mean_252, metrics.resample_month_sum,
                                 indicators.align_series, reports.report_index, charts.chart_lines])
def test_no_python_and_partitioned_windows(spark, job):
    p = plan(job(spark, data_dir("sf0.01")))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p
    for line in p.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "], [], [" not in line and not line.rstrip().endswith("], []"), line


def test_a_frequent_series_is_split_by_period_before_it_is_reduced(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(releases.has_data(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"Exchange hashpartitioning\(series_id#\d+, period#\d+", p)


def test_landed_pages_of_all_kinds_are_read_in_one_step(spark, scratch):
    payloads = read_table(spark, data_dir("sf0.001"), "payloads")
    read = P.read_pages(payloads, streams.DECODED_KINDS)
    p = plan(read)
    assert p.count("ArrowEvalPython") == 1 and len(scans(p)) == 1
    read.write.partitionBy("kind").parquet(f"{scratch}/pages")
    decoded = streams.decode_any(spark.read.schema(read.schema).parquet(f"{scratch}/pages"))
    assert "ArrowEvalPython" not in plan(decoded)
    assert sorted(map(repr, decoded.collect())) == sorted(map(repr, streams.decode_any(payloads).collect()))
