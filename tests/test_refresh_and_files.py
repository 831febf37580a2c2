"""Metrics refreshed by batches equal a full run; catalog files come back unchanged. Values and files are made up here."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from pulso.plans import metrics, refresh
from pulso.sources.readers import read_catalog_files
from pulso.sources.tables import SCHEMAS


def fetches(seed: int) -> list[tuple]:
    """Invented fetches of two years of months: late, repeated, revised and taken back."""
    rng = random.Random(seed)
    months = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(40)]
    first = [(s, p, float(rng.randint(1, 9)), dt.datetime(p.year, p.month, 20), "x") for s in "abc" for p in months if rng.random() < 0.95]
    again = [(s, p, rng.choice([v, None, 5.0, float("nan")]), at + dt.timedelta(rng.randint(1, 900)), "x") for s, p, v, at, _ in rng.sample(first, 25)]
    return first + again + again[:5]


def last_rows(rows, key) -> list:
    """A point's latest 24 rows up to and including it, from (series, period, value) rows."""
    return sorted((p, v is not None, v) for s, p, v in rows if s == key[0] and p <= key[1])[-24:]


@pytest.mark.parametrize("seed", range(2))
def test_refreshed_metrics_equal_a_full_run(spark, scratch, seed):
    rows = fetches(seed)
    spark.createDataFrame(rows, SCHEMAS["observations"]).write.parquet(f"{scratch}/observations.parquet")
    cut = dt.datetime(2024, 6, 1)
    got = {(r["series_id"], r["period"]): r for r in refresh.refresh_metrics(spark, scratch, cut, f"{scratch}/store").collect()}
    pct = {(r[0], r[1]): r for r in metrics.pct_change_1(spark, scratch).collect()}
    acc = {(r[0], r[1]): r["acc_12"] for r in metrics.accumulated_growth(spark, scratch).collect()}
    assert got.keys() == pct.keys()
    assert all((r["value"], r["pct_change"], r["acc_12"]) == (pct[k]["value"], pct[k]["pct_change"], acc[k]) for k, r in got.items())
    spark.createDataFrame([r for r in rows if r[3] < cut], SCHEMAS["observations"]).write.parquet(f"{scratch}/before/observations.parquet")
    old = [tuple(r)[:3] for r in metrics.pct_change_1(spark, f"{scratch}/before").collect()]
    new = [tuple(r)[:3] for r in pct.values()]
    known = {r[:2] for r in old}
    assert {k for k, r in got.items() if r["refreshed"]} == {k for k in got if k not in known or last_rows(old, k) != last_rows(new, k)}
    files = set(spark.read.parquet(f"{scratch}/store/metrics").inputFiles())
    again = refresh.refresh_metrics(spark, scratch, cut, f"{scratch}/store").where("refreshed").count()
    assert again == 0 and set(spark.read.parquet(f"{scratch}/store/metrics").inputFiles()) == files


def test_fetches_of_one_series_rewrite_its_folder_alone(spark, scratch):
    cut, day = dt.datetime(2024, 6, 1), dt.date(2024, 1, 1)
    rows = [(s, day, 1.0, dt.datetime(2024, 2, 1), "x") for s in "abcdefgh"] + [("a", day, 2.0, cut, "x")]
    spark.createDataFrame(rows[:-1], SCHEMAS["observations"]).write.parquet(f"{scratch}/before/observations.parquet")
    spark.createDataFrame(rows, SCHEMAS["observations"]).write.parquet(f"{scratch}/observations.parquet")
    refresh.refresh_metrics(spark, f"{scratch}/before", cut, f"{scratch}/store")
    files = set(spark.read.parquet(f"{scratch}/store/metrics").inputFiles())
    got = refresh.refresh_metrics(spark, scratch, cut, f"{scratch}/store")
    assert {(r["series_id"], r["value"], r["refreshed"]) for r in got.collect()} == {("a", 2.0, True)} | {(s, 1.0, False) for s in "bcdefgh"}
    kept = files & set(spark.read.parquet(f"{scratch}/store/metrics").inputFiles())
    assert len(files) > 1 and len({f.rsplit("/", 1)[0] for f in files - kept}) == 1 and kept


def test_catalog_files_with_rejects(spark, scratch):
    record = {"indicator_id": "b:1", "source": "b", "event": "É \"x\"\n😀", "multiplier": 0.001, "series": ["s1", "s2"], "labels": ["A", "B, C"]}
    with open(f"{scratch}/catalog.json", "w", encoding="utf-8") as file:
        json.dump([record, record | {"indicator_id": "b:2", "labels": ["A"]}, record | {"indicator_id": None}], file, ensure_ascii=False)
    names = ["indicator_id", "source", "event", "name", "subtitle", "icon", "unit", "freq", "multiplier", "transform", "report_kind", "chart_kind", "series", "labels"]

    def line(**cells) -> str:
        return ",".join('"' + cells.get(n, "").replace('"', '""') + '"' for n in names) + "\n"

    lists = {"series": '["s3"]', "labels": '["line\\nbreak"]'}
    with open(f"{scratch}/catalog.csv", "w", encoding="utf-8", newline="") as file:
        file.write(",".join(names) + "\n" + line(indicator_id="o:1", name='Two\n"lines"', subtitle=" x ", multiplier="1.0", **lists)
                   + line(indicator_id="o:2", name="n", **lists) + line(indicator_id="o:3", name="n", subtitle="s", multiplier="one", **lists))
    catalog, rejects = read_catalog_files(spark, f"{scratch}/catalog.json", f"{scratch}/catalog.csv")
    assert catalog.schema.simpleString() == SCHEMAS["catalog"].simpleString()
    rows = {r["indicator_id"]: r for r in catalog.collect()}
    assert rows.keys() == {"b:1", "o:1"} and [tuple(m) for m in rows["b:1"]["measures"]] == [("s1", "A"), ("s2", "B, C")]
    assert (rows["b:1"]["event"], rows["b:1"]["name"], rows["b:1"]["multiplier"]) == (record["event"], None, 0.001)
    assert (rows["o:1"]["name"], rows["o:1"]["subtitle"], rows["o:1"]["icon"], tuple(rows["o:1"]["measures"][0])) == ('Two\n"lines"', " x ", None, ("s3", "line\nbreak"))
    assert {(r["indicator_id"], r["reason"]) for r in rejects.collect()} == {
        ("b:2", "lists of different length"), (None, "no indicator_id"), ("o:2", "no name or subtitle"), ("o:3", "multiplier is not a number")}
