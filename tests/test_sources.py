"""Readers of landed payloads: forgiving HTML, XLSX without a library, JSON round trips."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile

import pyarrow as pa
from pyspark.sql import functions as F

from compare import data_dir
from pulso.sources import html as H
from pulso.sources import payloads as P
from pulso.sources.tables import read_table


def test_page_reader_tolerates_broken_markup():
    # made-up markup for the test
    page = H.Page('<ul class="a b"><li>one<li>two</ul><script>var x = "<li>no</li>";</script><p>tail')
    items = [page.text(e) for e in page.select("li", page.first("ul.a.b"))]
    assert items == ["one", "two"]
    assert "no" not in "".join(page.texts)
    assert page.text(page.first("p")) == "tail"


def test_selectors_by_id_and_classes():
    html = '<div id="x" class="c1 c2"><a href="/f">F</a></div><div class="c1">other</div>'
    assert H.attribute(html, "#x", "class") == "c1 c2"
    assert H.first_text(html, "div.c1.c2") == "F"
    assert H.anchors(html, "div.c2") == [{"text": "F", "href": "/f"}]


def _payloads(spark, rows):
    return spark.createDataFrame(
        rows, "payload_id long, source string, kind string, url string, fetched_at timestamp_ntz, status int, "
              "body string, content binary")


def test_long_json_round_trip(spark):
    """Render long-record bodies from known values with Spark, decode them, get the values back."""
    src = spark.createDataFrame([(7, 1, "Variação mensal", "202401", 0.5), (7, 2, "Variação mensal", "202402", None),
                                 (7, 3, "Acumulado em 12 meses", "202402", -1.25)],
                                "payload_id long, pos int, variable string, code string, value double")
    header = F.struct(F.lit("Valor").alias("V"), F.lit("Mês").alias("D3C"), F.lit("Variável").alias("D2N"))
    recs = src.groupBy("payload_id").agg(F.sort_array(F.collect_list(F.struct(
        "pos", F.struct(F.coalesce(F.col("value").cast("string"), F.lit("...")).alias("V"), F.col("code").alias("D3C"),
                        F.col("variable").alias("D2N")).alias("r")))).alias("l"))
    bodies = recs.select("payload_id", F.to_json(F.concat(F.array(header), F.transform("l", lambda x: x["r"])))
                         .alias("body"))
    payloads = bodies.select("payload_id", F.lit("stats_office").alias("source"), F.lit("long_json").alias("kind"),
                             F.lit("u").alias("url"), F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
                             .alias("fetched_at"), F.lit(200).alias("status"), "body",
                             F.lit(None).cast("binary").alias("content"))
    got = sorted((r.pos, r.variable, r.period, r.value) for r in P.decode_long_json(payloads).collect())
    assert got == [(1, "Variação mensal", dt.date(2024, 1, 1), 0.5), (2, "Variação mensal", dt.date(2024, 2, 1), None),
                   (3, "Acumulado em 12 meses", dt.date(2024, 2, 1), -1.25)]


def _xlsx(rows: list[list]) -> bytes:
    """A minimal workbook built for the test: inline strings and numbers on the first sheet."""
    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'
    body = "".join(f'<row r="{i}">' + "".join(cell(f"{'ABCDEF'[j]}{i}", v) for j, v in enumerate(r)) + "</row>"
                   for i, r in enumerate(rows, start=1))
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{ns}" xmlns:r="http://schemas.openxmlformats.org/'
                   'officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets>'
                   '</workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   '2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_round_trip_and_broken_file(spark):
    good = _xlsx([["title"], [], [], [], ["Mês", "a", "b", "c", "d", "e"],
                  [45292, 1, 2, "x", None, 5], ["note"], [45323, 6, 7, 8, 9, 10]])
    rows = [(1, "auto_makers", "workbook", "u", dt.datetime(2024, 3, 1), 200, None, bytearray(good)),
            (2, "auto_makers", "workbook", "u", dt.datetime(2024, 3, 1), 200, None, bytearray(b"not a zip"))]
    out = P.decode_workbook(_payloads(spark, rows)).collect()
    good_rows = sorted((r.period, r.label, r.value) for r in out if r.payload_id == 1)
    assert len(good_rows) == 10
    assert (dt.date(2024, 1, 1), "c", None) in good_rows and (dt.date(2024, 2, 1), "e", 10.0) in good_rows
    assert [(r.period, r.label, r.value) for r in out if r.payload_id == 2] == [(None, None, None)]


def test_failed_fetches_give_no_rows(spark):
    # made-up fetches for the test
    rows = [(1, "s", "listing_html", "u", dt.datetime(2024, 3, 1), 503, "<h5 class='card-title'>x - 01/02/2024</h5>",
             None),
            (2, "s", "listing_html", "u", dt.datetime(2024, 3, 1), 200, None, None),
            (3, "s", "listing_html", "u", dt.datetime(2024, 3, 1), 200,
             "<h5 class='card-title'>Boletim - 31/02/2024</h5>", None)]
    got = {r.payload_id: r.listing_date for r in P.listing_date(_payloads(spark, rows)).collect()}
    assert got == {3: None}


def test_every_decoder_runs_on_the_landed_payloads(spark):
    payloads = read_table(spark, data_dir("odd"), "payloads")
    for fn in (P.decode_agenda_json, P.decode_calendar_list, P.decode_calendar_grid, P.decode_result_table,
               P.frame_link, P.listing_date, P.find_workbook_link, P.heading_release_dates, P.extract_gap_pages,
               P.decode_workbook):
        assert fn(payloads).count() >= 0


def test_pages_of_a_batch_are_not_all_held_as_python_objects():
    row = "<tr>" + "".join(f"<td>{i}</td>" for i in range(100)) + "</tr>"  # a page made up for the test
    page = f"<table id='grdResultados'>{row * 5}</table>".encode()
    pages = pa.array([page] * 1000)
    tracemalloc.start()
    parts = list(P.page_texts_udf.func(iter([(pa.array(["result_html"] * 1000), pages)])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    texts = pa.concat_arrays(parts)
    assert len(texts) == 1000 and max(map(len, parts)) <= 100  # parts leave the worker one by one
    assert texts[999].as_py() == [[str(i) for i in range(100)]] * 5 and peak < 10e6
