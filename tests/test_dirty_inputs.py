"""Dirty pages and edge months: each case is built here and its result worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pulso.operators.publish import offence_feed
from pulso.operators.series import trailing_total
from pulso.sources import payloads as P
from pulso.sources.tables import SCHEMAS

NOW = dt.datetime(2025, 3, 1)


def page(spark, kind: str, body: str, url: str = "https://example.org/a"):
    return spark.createDataFrame([(1, "s", kind, url, NOW, 200, body, None)], SCHEMAS["payloads"])


def test_twelve_months_after_a_leap_year(spark):
    months = [(y, m) for y in (2023, 2024, 2025) for m in range(1, 13) if (y, m) <= (2025, 2)]
    points = spark.createDataFrame([("a", dt.date(y, m, 1), 1.0) for y, m in months], "series_id string, period date, value double")
    assert trailing_total(points).first()["total_12"] == 12.0


def test_entities_in_month_names(spark):
    for month in ("mar&ccedil;o", "mar&#231;o", "mar&#xE7;o"):
        event = {"evento": "e", "dataEvento": "2025-04-10T00:00:00", "descricao": f"<p>{month} de 2025</p>"}
        rows = P.decode_agenda_json(page(spark, "agenda_json", json.dumps({"conteudo": [event]}))).collect()
        assert [r["reference_period"] for r in rows] == [dt.date(2025, 3, 1)]


def test_unknown_entities_and_plain_ampersands_stay(spark):
    row = spark.range(1).select(P.decode_entities(F.lit("a & b &nope; &amp;c;")).alias("t")).first()
    assert row["t"] == "a & b &nope; &c;"


def test_indented_release_list(spark):
    body = """<ul class="agenda--lista"><li><div class="agenda--lista__evento">
        Pesquisa
      </div><div class="agenda--lista__data">
        10/04/2025
      </div><p class="metadados metadados--agenda">Ref:
        03/2025
      </p></li></ul>"""
    row = P.decode_calendar_list(page(spark, "calendar_list_html", body)).first()
    assert (row["title"], row["release_date"], row["reference_period"]) == ("Pesquisa", dt.date(2025, 4, 10), dt.date(2025, 3, 1))


def test_empty_table_row_and_one_parse(spark):
    body = """<table id="grdResultados"><tr><td>Data</td><td>A</td></tr><tr></tr><tr><td>
        03/2025</td><td> 1.5
        </td></tr></table>"""
    found = P.decode_result_table(page(spark, "result_html", body))
    assert [(r["period"], r["value"]) for r in found.collect() if r["value"] is not None] == [(dt.date(2025, 3, 1), 1.5)]
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_invalid_url_gives_no_link(spark):
    body = '<iframe id="frmResultados" src="/x"></iframe>'
    assert P.frame_link(page(spark, "frame_html", body, "http://[bad")).first()["link"] is None


def test_offence_feed_counts_the_whole_month_and_empty_tables(spark):
    ledger = spark.createDataFrame([("public_safety", "estado", "estado", None, True, dt.date(2026, 12, 20))], SCHEMAS["ledger"])
    empty = spark.createDataFrame([], SCHEMAS["offence_months"])
    rows = offence_feed(empty, ledger, "2026-12-15")[0].collect()
    assert {(r["indicator_id"], r["status"]) for r in rows} == {("estado", "already_published"), ("capital", "no_data")}
    assert {r["status"] for r in offence_feed(empty, ledger, "2026-11-15")[0].collect()} == {"no_data"}
