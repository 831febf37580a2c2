"""HTML and JSON decoders against plain-Python versions written independently (regular expressions
and the json module over the raw bodies), on the regular and the odd landed payloads."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from urllib.parse import urlparse

import pandas as pd
import pytest

from compare import data_dir
from pulso.sources import payloads as P
from pulso.sources.tables import read_table

SCALES = ["sf0.01", "odd"]

MONTHS = {"janeiro": 1, "fevereiro": 2, "março": 3, "marco": 3, "abril": 4, "maio": 5, "junho": 6, "julho": 7,
          "agosto": 8, "setembro": 9, "outubro": 10, "novembro": 11, "dezembro": 12}


def landed(scale: str, kind: str) -> pd.DataFrame:
    p = pd.read_parquet(f"{data_dir(scale)}/payloads.parquet")
    return p[(p.kind == kind) & (p.status == 200) & p.body.notna()]


def spark_rows(spark, scale, fn):
    return fn(read_table(spark, data_dir(scale), "payloads")).toPandas()


def strip_tags(s: str) -> str:
    s = re.sub(r"(?is)<script.*?</script>", "", s)
    return re.sub(r"<[^>]*>", "", s)


def day_first(s):
    m = re.fullmatch(r"\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*", s or "")
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("scale", SCALES)
def test_listing_date(spark, scale):
    got = {r.payload_id: r.listing_date for r in spark_rows(spark, scale, P.listing_date).itertuples()}
    for r in landed(scale, "listing_html").itertuples():
        m = re.search(r'<h5 class="card-title">(.*?)</h5>', r.body, re.S)
        want = None
        if m and " - " in strip_tags(m.group(1)):
            want = day_first(strip_tags(m.group(1)).rsplit(" - ", 1)[1])
        assert same(got[r.payload_id] if not pd.isna(got[r.payload_id]) else None, want), r.payload_id


@pytest.mark.parametrize("scale", SCALES)
def test_frame_link(spark, scale):
    got = {r.payload_id: r.link for r in spark_rows(spark, scale, P.frame_link).itertuples()}
    for r in landed(scale, "frame_html").itertuples():
        m = re.search(r'<[^>]*id="frmResultados"[^>]*>', r.body)
        src = re.search(r'src="([^"]*)"', m.group(0)) if m else None
        want = f"https://{urlparse(r.url).hostname}{src.group(1)}" if src else None
        assert got[r.payload_id] == want


@pytest.mark.parametrize("scale", SCALES)
def test_heading_release_dates(spark, scale):
    got = {r.payload_id: r for r in spark_rows(spark, scale, P.heading_release_dates).itertuples()}
    for r in landed(scale, "headings_html").itertuples():
        dates = []
        for h in re.findall(r"<h4[^>]*>(.*?)</h4>", r.body, re.S):
            for tok in re.findall(r"(?<!\d)(\d{2}/\d{2}/\d{4})(?!\d)", strip_tags(h)):
                d = day_first(tok)
                if d:
                    dates.append(d)
        g = got[r.payload_id]
        assert list(g.dates) == dates
        assert same(g.release_date if not pd.isna(g.release_date) else None, dates[0] if dates else None)


@pytest.mark.parametrize("scale", SCALES)
def test_find_workbook_link(spark, scale):
    got = {r.payload_id: r.href for r in spark_rows(spark, scale, P.find_workbook_link).itertuples()}
    for r in landed(scale, "links_html").itertuples():
        box = re.search(r'<div class="et_pb_tab_content">(.*?)</div>', r.body, re.S)
        anchors = re.findall(r'<a href="([^"]*)">(.*?)</a>', box.group(1), re.S) if box else []
        anchors = [(h, strip_tags(t).strip()) for h, t in anchors]
        first = next((t for h, t in anchors if "Séries temporais" in t), None)
        want = [h for h, t in anchors if t == first][-1] if first is not None else None
        assert got[r.payload_id] == want


@pytest.mark.parametrize("scale", SCALES)
def test_extract_gap_pages(spark, scale):
    got = {r.payload_id: r for r in spark_rows(spark, scale, P.extract_gap_pages).itertuples()}
    want_ids = set()
    for r in landed(scale, "prose_html").itertuples():
        box = re.search(r'<div class="page-content blog-content">(.*?)</div>', r.body, re.S)
        inner = re.sub(r"(?is)<script.*?</script>", "", box.group(1)) if box else ""
        nodes = [n.strip() for n in re.split(r"<[^>]*>", inner)]
        nodes = [n for n in nodes if n]
        pcts = [float(x.replace("–", "-").replace(",", ".")) for n in nodes if n.startswith("Defasagem média de")
                for x in re.findall(r"([+\-–]?\d+(?:,\d+)?)%", n)]
        amts = [float(re.sub(r"[R$\s]", "", x).replace("–", "-").replace(",", "."))
                for x in re.findall(r"média de:? ?([+\-–]?R\$ ?[+\-–]?\d+(?:,\d+)?)", "".join(nodes))]
        if len(amts) < 2:
            assert r.payload_id not in got
            continue
        want_ids.add(r.payload_id)
        g = got[r.payload_id]
        assert same(g.diesel_brl, amts[0]) and same(g.gasolina_brl, amts[1])
        assert same(g.diesel_pct, pcts[0] if pcts else None) and same(g.gasolina_pct, pcts[-1] if pcts else None)
        assert g.date == r.fetched_at.date()
    assert set(got) == want_ids


@pytest.mark.parametrize("scale", SCALES)
def test_decode_agenda_json(spark, scale):
    got = spark_rows(spark, scale, P.decode_agenda_json)
    want = []
    phrase = re.compile(r"(?<![^\W\d_])(" + "|".join(sorted(MONTHS, key=len, reverse=True)) + r")\s+de\s+(\d{4})",
                        re.I)
    for r in landed(scale, "agenda_json").itertuples():
        try:
            items = json.loads(r.body).get("conteudo") or []
        except (ValueError, AttributeError):
            continue
        for e in items:
            text = " ".join(re.sub(r"<[^>]*>", " ", e.get("descricao") or "").split())
            m = phrase.search(text)
            ref = dt.date(int(m.group(2)), MONTHS[m.group(1).lower()], 1) if m else None
            try:
                rd = dt.date.fromisoformat((e.get("dataEvento") or "")[:10])
            except ValueError:
                rd = None
            want.append((r.payload_id, e.get("evento"), rd, ref, False))
            if e.get("evento") == "Estatísticas do setor externo" and rd is not None:
                d, left = rd, 3
                if d.weekday() >= 5:
                    d -= dt.timedelta(days=d.weekday() - 4)
                while left:
                    d += dt.timedelta(days=1)
                    if d.weekday() < 5:
                        left -= 1
                want.append((r.payload_id, "Fluxo Cambial", d, rd, True))

    def norm(x):
        return None if x is None or (not isinstance(x, str) and pd.isna(x)) else x
    g = sorted((tuple(norm(v) for v in t) for t in got[["payload_id", "event", "release_date", "reference_period",
                                                         "derived"]].itertuples(index=False)), key=repr)
    assert g == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_calendar_list(spark, scale):
    got = {(r.payload_id, r.pos): r for r in spark_rows(spark, scale, P.decode_calendar_list).itertuples()}
    n = 0
    for r in landed(scale, "calendar_list_html").itertuples():
        box = re.search(r'<ul class="agenda--lista">(.*?)</ul>', r.body, re.S)
        inner = box.group(1) if box else ""
        ev = [strip_tags(x) for x in re.findall(r'<div class="agenda--lista__evento">(.*?)</div>', inner, re.S)]
        da = [strip_tags(x) for x in re.findall(r'<div class="agenda--lista__data">(.*?)</div>', inner, re.S)]
        me = [strip_tags(x) for x in re.findall(r'<p class="metadados metadados--agenda">(.*?)</p>', inner, re.S)]
        for i, (e, d, m) in enumerate(zip(ev, da, me), start=1):
            g = got[(r.payload_id, i)]
            mm = re.fullmatch(r"\s*(\d{1,2})/(\d{4})\s*", m.rsplit(":", 1)[1]) if ":" in m else None
            ref = dt.date(int(mm.group(2)), int(mm.group(1)), 1) if mm and 1 <= int(mm.group(1)) <= 12 else None
            assert g.title == e.strip()
            assert same(g.release_date if not pd.isna(g.release_date) else None, day_first(d))
            assert same(g.reference_period if not pd.isna(g.reference_period) else None, ref)
            n += 1
    assert n == len(got)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_result_table(spark, scale):
    got = spark_rows(spark, scale, P.decode_result_table)
    want = []
    for r in landed(scale, "result_html").itertuples():
        t = re.search(r'<table id="grdResultados">(.*?)</table>', r.body, re.S)
        if not t:
            continue
        rows = [[strip_tags(c) for c in re.findall(r"<t[dh][^>]*>(.*?)</t[dh]>", tr, re.S)]
                for tr in re.findall(r"<tr[^>]*>(.*?)</tr>", t.group(1), re.S)]
        if len(rows) < 2:
            continue
        daily = max(len(x[0].split("/")) if x else 1 for x in rows[1:]) == 3
        for i, cells in enumerate(rows[1:], start=1):
            data = cells[0] if cells else ""
            if daily:
                period = day_first(data)
            else:
                m = re.fullmatch(r"\s*(\d{1,2})/(\d{4})\s*", data)
                period = dt.date(int(m.group(2)), int(m.group(1)), 1) if m and 1 <= int(m.group(1)) <= 12 else None
            for j, label in enumerate(rows[0][1:], start=1):
                cell = cells[j].strip() if j < len(cells) else ""
                value = float(cell) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", cell) else None
                want.append((r.payload_id, i, label, period, value))

    def norm(x):
        return None if x is None or (not isinstance(x, str) and pd.isna(x)) else x
    g = sorted((tuple(norm(v) for v in t) for t in got[["payload_id", "row", "label", "period", "value"]]
                .itertuples(index=False)), key=repr)
    assert g == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_calendar_grid(spark, scale):
    got = spark_rows(spark, scale, P.decode_calendar_grid)
    names = "|".join(sorted(MONTHS, key=len, reverse=True))
    want = []
    for r in landed(scale, "calendar_grid_html").itertuples():
        box = re.search(r'<ul class="calendario">(.*?)</ul>', r.body, re.S)
        inner = box.group(1) if box else ""
        ti = [strip_tags(x) for x in re.findall(r'<div class="views-field-title">(.*?)</div>', inner, re.S)]
        da = [strip_tags(x) for x in re.findall(r'<div class="views-field-field-divulgacao-data">(.*?)</div>',
                                                 inner, re.S)]
        ho = [strip_tags(x) for x in re.findall(r'<div class="views-field-field-divulgacao-horario">(.*?)</div>',
                                                 inner, re.S)]
        for i, (t, d, h) in enumerate(zip(ti, da, ho), start=1):
            m = re.search(r"(?<![^\W\d_])(" + names + r")/(\d{4})", t, re.I)
            if not m:
                continue
            ref = dt.date(int(m.group(2)), MONTHS[m.group(1).lower()], 1)
            event = t.replace(m.group(0), "").strip(" -\t\n")
            rd = day_first(d)
            time_ = h.strip() or None
            if rd is None or time_ is None:
                continue
            want.append((r.payload_id, i, event, rd, time_, ref))

    def norm(x):
        return None if x is None or (not isinstance(x, str) and pd.isna(x)) else x
    g = sorted((tuple(norm(v) for v in t) for t in got[["payload_id", "pos", "event", "release_date", "release_time",
                                                         "reference_period"]].itertuples(index=False)), key=repr)
    assert g == sorted(want, key=repr)


def gap_values(body: str):
    """Plain-Python reading of one gap page: (diesel_pct, diesel_brl, gasolina_pct, gasolina_brl) or None."""
    box = re.search(r'<div class="page-content blog-content">(.*?)</div>', body, re.S)
    inner = re.sub(r"(?is)<script.*?</script>", "", box.group(1)) if box else ""
    nodes = [n for n in (x.strip() for x in re.split(r"<[^>]*>", inner)) if n]
    pcts = [float(x.replace("–", "-").replace(",", ".")) for n in nodes if n.startswith("Defasagem média de")
            for x in re.findall(r"([+\-–]?\d+(?:,\d+)?)%", n)]
    amts = [float(re.sub(r"[R$\s]", "", x).replace("–", "-").replace(",", "."))
            for x in re.findall(r"média de:? ?([+\-–]?R\$ ?[+\-–]?\d+(?:,\d+)?)", "".join(nodes))]
    if len(amts) < 2:
        return None
    return (pcts[0] if pcts else None, amts[0], pcts[-1] if pcts else None, amts[1])


def merged_gap_history(scale: str, as_of: dt.date) -> pd.DataFrame:
    p = landed(scale, "prose_html")
    p = p[(p.fetched_at.dt.date >= as_of - dt.timedelta(days=5)) & (p.fetched_at.dt.date <= as_of)
          & (p.fetched_at.dt.weekday < 5)]
    new = {}
    for r in p.sort_values(["fetched_at", "payload_id"]).itertuples():
        v = gap_values(r.body)
        if v is not None:
            new[r.fetched_at.date()] = v
    cols = ["diesel_pct", "diesel_brl", "gasolina_pct", "gasolina_brl"]
    hist = pd.read_parquet(f"{data_dir(scale)}/gap_history.parquet").set_index("date")
    for d, v in new.items():
        old = hist.loc[d].tolist() if d in hist.index else [None] * 4
        hist.loc[d] = [n if n is not None and not pd.isna(n) else o for n, o in zip(v, old)]
    return hist[cols].dropna().sort_index()


@pytest.mark.parametrize("scale", SCALES)
def test_decode_workbook(spark, scale):
    import io
    import zipfile
    got = spark_rows(spark, scale, P.decode_workbook)
    p = pd.read_parquet(f"{data_dir(scale)}/payloads.parquet")
    p = p[(p.kind == "workbook") & (p.status == 200) & p.content.notna()]
    want = []
    for r in p.itertuples():
        try:
            xml = zipfile.ZipFile(io.BytesIO(r.content)).read("xl/worksheets/sheet1.xml").decode("utf-8")
        except (zipfile.BadZipFile, KeyError):
            want.append((r.payload_id, None, None, None))
            continue
        cells = {}
        for ref, attrs, inner in re.findall(r'<c r="([A-Z]+\d+)"([^>]*)>(.*?)</c>', xml, re.S):
            text = re.search(r"<t[^>]*>(.*?)</t>", inner, re.S)
            num = re.search(r"<v>(.*?)</v>", inner, re.S)
            if 't="inlineStr"' in attrs or 't="s"' in attrs or 't="str"' in attrs:
                cells[ref] = ("s", text.group(1) if text else (num.group(1) if num else None))
            elif num:
                cells[ref] = ("n", float(num.group(1)))
        rows = sorted({int(re.sub(r"[A-Z]+", "", k)) for k in cells})
        for row in rows:
            if row <= 5:
                continue
            a = cells.get(f"A{row}")
            if not a or a[0] != "n":
                continue
            day = dt.date(1899, 12, 30) + dt.timedelta(days=math.floor(a[1]))
            for col in "BCDEF":
                label = cells.get(f"{col}5", (None, None))[1]
                v = cells.get(f"{col}{row}")
                want.append((r.payload_id, day, label, v[1] if v and v[0] == "n" else None))

    def norm(x):
        return None if x is None or (not isinstance(x, str) and pd.isna(x)) else x
    g = sorted((tuple(norm(v) for v in t) for t in got[["payload_id", "period", "label", "value"]]
                .itertuples(index=False)), key=repr)
    assert g == sorted(want, key=repr)
