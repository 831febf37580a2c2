"""Release calendar, observations and chart book on small pages and tables made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import data_dir
from pulso.plans import charts, pages
from pulso.sources.tables import SCHEMAS

D, NOON = dt.date, dt.datetime(2025, 5, 1, 12)
LATER = NOON + dt.timedelta(days=20)

AGENDA = """{"conteudo": [{"evento": " Pre&ccedil;os ", "dataEvento": "2025-06-03T08:30:00", "descricao": "<p>maio de 2025</p>"},
 {"evento": "Estatísticas do setor externo", "dataEvento": "2025-06-06T08:30:00", "descricao": ""},
 {"evento": "Outro", "dataEvento": "2025-06-07T08:30:00", "descricao": ""}]}"""
LIST = """<ul class="agenda--lista"><li><div class="agenda--lista__data">
 %s </div><div class="agenda--lista__evento">
 Emprego <p class="metadados metadados--agenda">Período de referência: 4/2025</p></div></li></ul>"""


@pytest.fixture()
def landed(spark, scratch):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")

    table = "[" + ",".join(f'{{"V": "{v}", "D3C": "{c}", "D2N": "{n}"}}' for v, c, n in [
        ("Valor", "Mês", "Variável"), ("1.5", "202501", "A"), ("...", "202502", "A"), ("7", "202501", "B"), ("3", "x", "A")]) + "]"
    write("payloads", [
        (1, "bank", "agenda_json", "u1", NOON, 200, AGENDA, None), (2, "bank", "agenda_json", "u2", NOON, 200, "{broken", None),
        (3, "office", "long_json", "v1", NOON, 200, table, None), (4, "office", "long_json", "v1", LATER, 200, table.replace("1.5", "2.5"), None),
        (5, "office", "long_json", "v2", NOON, 503, None, None), (6, "office", "long_json", "v3", LATER, 200, table, None)], SCHEMAS["payloads"])
    write("calendar_pages", [
        (11, "office", "calendar_list_html", "c1", NOON, 200, LIST % "10/06/2025", None), (12, "office", "calendar_list_html", "c1", LATER, 200, LIST % "11/06/2025", None),
        (13, "office", "calendar_list_html", "c1", LATER + dt.timedelta(1), 500, None, None),
        (14, "makers", "headings_html", "h1", NOON, 200, "<h4>\n Em 05/01/2026 </h4><h4>05/02/2026</h4>", None)], SCHEMAS["payloads"])
    write("calendar", [("office", "Emprego", D(2025, 6, 11), None, D(2025, 4, 1)), ("makers", "Carros", D(2026, 1, 5), None, None),
                       ("bank", "Preços", D(2025, 6, 3), None, None)], SCHEMAS["calendar"])
    named = [("i1", "bank", "Preços"), ("i2", "bank", "Fluxo Cambial"), ("i3", "office", "Emprego")]
    write("catalog", [(i, s, e, *[None] * 5, 1.0, None, None, None, [("s1", "A"), ("s2", "A"), ("s3", "C")]) for i, s, e in named], SCHEMAS["catalog"])
    write("payload_indicators", [("v1", "i3"), ("v3", "gone")], "url string, indicator_id string")
    return scratch


def test_calendar_from_pages(spark, landed):
    got = {tuple(r) for r in pages.calendar_from_payloads(spark, landed).collect()}
    assert got == {("bank", "Preços", D(2025, 6, 3), D(2025, 5, 1), NOON, False), ("bank", "Fluxo Cambial", D(2025, 6, 11), D(2025, 6, 6), NOON, False),
                   ("office", "Emprego", D(2025, 6, 11), D(2025, 4, 1), LATER, True), ("makers", None, D(2026, 1, 5), D(2025, 12, 1), NOON, True)}
    assert {r["event"] for r in pages.unknown_events(spark, landed).collect()} == {"Estatísticas do setor externo", "Outro"}
    assert {(r["payload_id"], r["reason"]) for r in pages.unreadable_calendar_pages(spark, landed).collect()} == {
        (2, "nothing readable in the body"), (13, "status 500")}


def test_values_from_payloads(spark, landed, scratch):
    expected = {(s, p, v, LATER, "office") for s in ("s1", "s2") for p, v in ((D(2025, 1, 1), 2.5), (D(2025, 2, 1), None))}
    for _ in range(2):
        rows = pages.land_payload_values(spark, landed, store=f"{scratch}/store").collect()
        assert len(rows) == 4 and {tuple(r) for r in rows} == expected
    left = {(r["payload_id"], r["label"]) for r in pages.values_without_series(spark, landed).collect()}
    assert left == {(3, "B"), (4, "B"), (6, "A"), (6, "B")}
    assert [tuple(r)[::4] for r in pages.unreadable_value_payloads(spark, landed).collect()] == [(5, "status 503")]


def test_chart_book_holds_every_chart(spark):
    base = data_dir("sf0.01")
    book = charts.chart_book(spark, base).collect()
    single = [charts.chart_signed_stack, charts.chart_paired_rates, charts.chart_monthly_flow, charts.chart_signed_bars, charts.chart_stack,
              charts.chart_lines, charts.chart_year_end, charts.chart_overlay]
    assert len(book) == sum(chart(spark, base).count() for chart in single)
    assert all(r["measure"] is not None and r["period"] is not None for r in book)
    day = next(r for r in book if r["period"] == D(2026, 11, 1))
    assert day["x_label"] == "nov/26"


def test_chart_book_shows_rates_of_index_levels(spark):
    levels = [("i", pos, D(2020 + m // 12, m % 12 + 1, 1), 100.0 + m * pos, "index_to_rates") for m in range(30) for pos in (1, 2, 3)]
    rows = charts.rates_for_levels(spark.createDataFrame(levels, "indicator_id string, pos int, period date, value double, transform string"))
    last = {r["pos"]: r["value"] for r in rows.where("period = '2022-06-01'").collect()}
    second = [100.0 + 2 * m for m in range(30)]
    assert last == {1: pytest.approx((129 / 128 - 1) * 100), 2: pytest.approx((sum(second[18:]) / sum(second[6:18]) - 1) * 100), 3: 187.0}
