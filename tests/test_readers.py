"""Readers of stored and hand-kept tables: ledgers by day and month, catalogs as JSON and CSV, history."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from compare import data_dir
from pulso.sources import readers as RD
from pulso.sources.tables import read_table


def test_ledger_day_and_month_reads(spark, scratch):
    ledger = read_table(spark, data_dir("sf0.01"), "ledger")
    path = os.path.join(scratch, "ledger")
    ledger.write.partitionBy("run_date").parquet(path)
    day = dt.date(2026, 12, 11)
    assert RD.read_ledger_day(spark, path, day).count() == ledger.where(F.col("run_date") == day).count()
    month = ledger.where((F.col("run_date") >= dt.date(2026, 12, 1)) & (F.col("run_date") <= day)).count()
    assert RD.read_ledger_month(spark, path, day).count() == month
    plan = RD.read_ledger_day(spark, path, day)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan
    missing = RD.read_ledger_day(spark, os.path.join(scratch, "none"), day)
    assert missing.count() == 0 and missing.columns == ledger.columns


def test_catalog_json_and_csv(spark, scratch):
    cat = read_table(spark, data_dir("sf0.001"), "catalog")
    records = [json.loads(r) for r in cat.toJSON().collect()]
    jpath = os.path.join(scratch, "catalog.json")
    with open(jpath, "w", encoding="utf-8") as f:
        json.dump(records, f, ensure_ascii=False, indent=1)
    back = RD.read_catalog_json(spark, jpath)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in cat.collect())
    cpath = os.path.join(scratch, "catalog_csv")
    (cat.withColumn("measures", F.to_json("measures")).coalesce(1).write.option("header", True)
     .option("escape", "\"").csv(cpath))
    back = RD.read_catalog_csv(spark, cpath)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in cat.collect())


def test_history_scan_drops_incomplete_rows(spark, scratch):
    hist = read_table(spark, data_dir("sf0.01"), "gap_history")
    path = os.path.join(scratch, "gap")
    hist.write.parquet(path)
    got = RD.scan_history(spark, path, start="2020-01-01", end="2020-12-31")
    want = hist.na.drop().where(F.year("date") == 2020)
    assert got.count() == want.count() > 0
    assert RD.scan_history(spark, os.path.join(scratch, "none")).count() == 0


def test_parse_list_and_union(spark):
    df = spark.createDataFrame([('["a", "b"]',), ("not a list",)], "s string")
    assert [r.l for r in df.select(RD.parse_list("s").alias("l")).collect()] == [["a", "b"], None]
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 3.0)], "k int, b double")
    assert sorted(tuple(r) for r in RD.union_batches(a, b).collect()) == [(1, "x", None), (2, None, 3.0)]
