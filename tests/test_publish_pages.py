"""Publishing from fetched pages, and builds that fail for one indicator. All pages and values are made up here."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pulso.operators import charts
from pulso.operators import publish as PB
from pulso.operators.points import points_of_series
from pulso.sources.tables import SCHEMAS

DAY = dt.date(2025, 5, 20)
BEFORE, AFTER = dt.datetime(2025, 5, 20, 9), dt.datetime(2025, 5, 21, 9)
LIST = """<ul class="agenda--lista"><li><div class="agenda--lista__data">20/05/2025</div><div class="agenda--lista__evento">Emprego
 <p class="metadados metadados--agenda">Período de referência: 4/2025</p></div></li></ul>"""


def records(last: str, value: float = 7.5) -> str:
    months = [f"{2023 + m // 12}{m % 12 + 1:02}" for m in range(36)]
    kept = months[:months.index(last) + 1]
    return json.dumps([{"V": "Valor", "D3C": "Mês", "D2N": "Variável"}] + [{"V": str(value), "D3C": m, "D2N": "A"} for m in kept])


@pytest.fixture()
def landed(spark, scratch):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    pages = [("stats_office", "v1", BEFORE, records("202504")), ("stats_office", "v1", AFTER, records("202504", 99.0)),
             ("stats_office", "v2", BEFORE, records("202503")), ("stats_office", "v2", AFTER, records("202504")),
             ("stats_office", "v3", BEFORE, "{broken"), ("auto_makers", "v4", BEFORE, records("202504")), ("auto_makers", "v5", BEFORE, records("202504"))]
    write("payloads", [(i, s, "long_json", u, at, 200, body, None) for i, (s, u, at, body) in enumerate(pages)], SCHEMAS["payloads"])
    write("calendar_pages", [
        (11, "stats_office", "calendar_list_html", "c1", BEFORE, 200, LIST, None), (12, "stats_office", "calendar_list_html", "c1", AFTER, 200, LIST.replace("20/05", "30/05"), None),
        (13, "stats_office", "calendar_list_html", "c2", BEFORE, 200, "<ul", None), (14, "auto_makers", "headings_html", "h", BEFORE, 200, "<h4>20/05/2025</h4>", None)],
        SCHEMAS["payloads"])
    rows = [("o1", "stats_office", "Emprego", "v1", "percent"), ("o2", "stats_office", "Emprego", "v2", "percent"), ("o3", "stats_office", "Emprego", "v3", "percent"),
            ("m1", "auto_makers", "Carros", "v4", "grouped"), ("m2", "auto_makers", "Motos", "v5", "odd"), ("m3", "auto_makers", "Motos", None, "grouped")]
    write("catalog", [(i, s, e, i, None, None, "%", "monthly", 1.0, "none", kind, "lines", [(f"s-{i}", "A")]) for i, s, e, _, kind in rows], SCHEMAS["catalog"])
    write("payload_indicators", [(u, i) for i, _, _, u, _ in rows if u], "url string, indicator_id string")
    write("ledger", [("auto_makers", "m3", "m3", None, True, DAY)], SCHEMAS["ledger"])
    return scratch


def test_a_failing_indicator_costs_no_other_its_chart(spark, monkeypatch):
    """The builder fails on one indicator's values, while its rows are computed."""
    scaled = spark.createDataFrame([(f"i{n}", 1, "x", DAY, float(n), "rates", "lines") for n in range(6)],
                                   "indicator_id string, pos int, label string, period date, value double, report_kind string, chart_kind string")
    statuses = scaled.select("indicator_id", "chart_kind", F.lit("published").alias("status"), F.lit("text").alias("text"))
    build = charts.chart_lines
    broken = F.when(F.col("value") == 3, F.raise_error(F.lit("broken")).cast("double")).otherwise(F.col("value"))
    monkeypatch.setattr(charts, "chart_lines", lambda rows: build(rows).withColumn("value", broken))
    got, drawn = PB.with_charts(statuses, scaled)
    assert {r["indicator_id"] for r in got.collect() if r["status"] == "error"} == {"i3"}
    assert {r["indicator_id"] for r in drawn.collect()} == {"i0", "i1", "i2", "i4", "i5"}


def test_due_fetches_are_reduced_before_they_are_shuffled(spark, scratch):
    spark.createDataFrame([], SCHEMAS["observations"]).write.parquet(f"{scratch}/o")
    points = points_of_series(spark.read.schema(SCHEMAS["observations"]).parquet(f"{scratch}/o"), spark.range(3).select(F.col("id").cast("string").alias("series_id")))
    plan = points._jdf.queryExecution().sparkPlan().toString()
    whole = points._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in whole[whole.index("Exchange hashpartitioning(series_id"):] and "REPARTITION" not in plan
