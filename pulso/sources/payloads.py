"""Decoders for landed payloads: JSON, HTML and XLSX bodies into rows.

Every decoder first keeps only its own kind of successful fetch (``status``
200 and a body) — a filter Parquet pushes into the scan — and passes only
``payload_id`` and the body onward, so the Python readers never see the
other columns. JSON is decoded by Spark itself (``from_json`` with a
declared schema); HTML and XLSX go through Arrow UDFs that return raw
strings, and dates, numbers and patterns are then read by Spark
expressions. One reader chooses what to take from a page by its kind, so
payloads of many kinds can be read in one pass (``read_pages``); the
decoders accept payloads read before as well as raw ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.entities import name2codepoint

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulso.functions.dates import (MONTH_NAME_RE, add_business_days, month_from_name, month_start, stripped,
                                   parse_day_first, parse_month_year, parse_year_month_code)
from pulso.operators.offences import MONTH_COLUMNS
from pulso.sources import html as H
from pulso.sources.workbook import decode_workbook_udf, series_rows


def landed(payloads: DataFrame, kind: str, binary: bool = False) -> DataFrame:
    """Successful fetches of one kind: ``payload_id, url, fetched_at`` and the body (or content)."""
    col = "content" if binary else "body"
    return (payloads.where((F.col("kind") == kind) & (F.col("status") == 200) & F.col(col).isNotNull())
            .select("payload_id", "url", "fetched_at", col))


GAP_TEXT = "div.page-content.blog-content"


def workbook_cells(content: bytes) -> list[list[str | None]]:
    """A workbook's cells as text: serial day, label and value."""
    return [[None if x is None else str(x) for x in (cell["serial"], cell["label"], cell["value"])] for cell in series_rows(content)]


#: What is taken from a page of each kind: lists of texts.
PAGE_READERS = {
    "calendar_list_html": lambda page: H.texts_in_container(page.decode(), "ul.agenda--lista", [
        "div.agenda--lista__evento", "div.agenda--lista__data", "p.metadados.metadados--agenda"]),
    "calendar_grid_html": lambda page: H.texts_in_container(page.decode(), "ul.calendario", [
        "div.views-field-title", "div.views-field-field-divulgacao-data", "div.views-field-field-divulgacao-horario"]),
    "headings_html": lambda page: H.texts_in_container(page.decode(), None, ["h4"]),
    "result_html": lambda page: H.table_rows(page.decode(), "table#grdResultados"),
    "prose_html": lambda page: [H.stripped_nodes(page.decode(), GAP_TEXT) or []],
    "workbook": workbook_cells,
}


def page_texts(kind: str | None, page: bytes | None) -> list[list[str | None]] | None:
    """The texts of one page; NULL if it can't be read, so that a broken page costs only its own rows."""
    if page is None or kind not in PAGE_READERS:
        return None
    try:
        return PAGE_READERS[kind](bytes(page))
    except MemoryError:  # the task is to be tried again, not the page given up
        raise
    except Exception:  # whatever a broken file does to the reader
        return None


#: Texts of so many pages are held at a time, then they leave the Python worker.
PAGES_AT_ONCE = 100
TEXTS = pa.list_(pa.list_(pa.string()))


@F.arrow_udf(T.ArrayType(H.STRINGS))
def page_texts_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for kinds, pages in batches:
        for i in range(0, len(pages), PAGES_AT_ONCE):
            part = zip(kinds[i:i + PAGES_AT_ONCE], pages[i:i + PAGES_AT_ONCE])
            yield pa.array([page_texts(kind.as_py(), page.as_py()) for kind, page in part], TEXTS)


def read_pages(payloads: DataFrame, kinds: list[str]) -> DataFrame:
    """Successful fetches of ``kinds`` with the ``texts`` of their pages, all in one pass; only JSON keeps its body.

    Written to files, the result can be decoded kind by kind without reading a page again.
    """
    body = F.col("body").cast("binary")
    if "workbook" in kinds:
        body = F.col("content") if kinds == ["workbook"] else F.when(F.col("kind") == "workbook", F.col("content")).otherwise(body)
    good = payloads.where(F.col("kind").isin(kinds) & (F.col("status") == 200) & body.isNotNull())
    is_json = F.col("kind").isin([kind for kind in kinds if kind not in PAGE_READERS])
    kept = [F.when(is_json, F.col("body")).alias("body")] if set(kinds) - PAGE_READERS.keys() else []
    texts = page_texts_udf.asNondeterministic()("kind", F.when(~is_json, body) if kept else body)
    return good.select("payload_id", "source", "kind", "url", "fetched_at", "status", *kept, texts.alias("texts"))


def with_texts(payloads: DataFrame, kind: str) -> DataFrame:
    """Pages of one kind with their ``texts``, which are read now unless they were before."""
    return payloads.where(F.col("kind") == kind) if "texts" in payloads.columns else read_pages(payloads, [kind])


def decimal_point_number(text) -> Column:
    """A number written with an optional decimal point (``-0.55``), else NULL (``...``, ``-``)."""
    t = stripped(F.col(text) if isinstance(text, str) else text)
    return F.when(F.regexp_like(t, F.lit(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")), t.cast("double"))


def comma_number(text) -> Column:
    """A signed number with a decimal comma; the en dash counts as a minus sign."""
    t = F.translate(F.regexp_replace(F.col(text) if isinstance(text, str) else text, r"[R$\s]", ""), "–,", "-.")
    return F.when(F.regexp_like(t, F.lit(r"^[+-]?\d+(\.\d+)?$")), t.cast("double"))


# ---- JSON ----

AGENDA = T.StructType([T.StructField("conteudo", T.ArrayType(T.StructType([
    T.StructField("evento", T.StringType()), T.StructField("dataEvento", T.StringType()),
    T.StructField("fimEvento", T.StringType()), T.StructField("descricao", T.StringType()),
    T.StructField("local", T.StringType()), T.StructField("diaInteiro", T.StringType())])))])

DERIVED_FROM = "Estatísticas do setor externo"
DERIVED_EVENT = "Fluxo Cambial"
DERIVED_LAG_BUSINESS_DAYS = 3

# "<month> de <yyyy>", any white space around "de", month names in any case, with or without accents
MONTH_PHRASE = r"(?iU)(?<!\p{L})(" + MONTH_NAME_RE + r")\s+de\s+(\d{4})"


def decode_entities(text) -> Column:
    """Text with HTML entities (``&ccedil;``, ``&#231;``, ``&#xE7;``) as characters; unknown ones stay as they are."""
    named = F.create_map(*[F.lit(x) for name, code in name2codepoint.items() for x in (name, chr(code))])

    def decoded(part: Column) -> Column:
        name = F.substring_index(part, ";", 1)
        code = F.coalesce(F.when(name.rlike("^#[0-9]{1,7}$"), F.substr(name, F.lit(2)).try_cast("int")),
                          F.when(name.rlike("^#[xX][0-9a-fA-F]{1,6}$"), F.conv(F.substr(name, F.lit(3)), 16, 10).try_cast("int")))
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        char = F.coalesce(F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")), F.try_element_at(named, name))
        return F.when(F.contains(part, F.lit(";")) & char.isNotNull(),
                      F.concat(char, F.substr(part, F.length(name) + 2))).otherwise(F.concat(F.lit("&"), part))

    parts = F.split(text, "&")
    return F.when(F.contains(text, F.lit("&")), F.concat(F.get(parts, F.lit(0)), F.array_join(
        F.transform(F.slice(parts, F.lit(2), F.size(parts)), decoded), ""))).otherwise(text)


def markup_text(html_text) -> Column:
    """Text of an HTML fragment: tags removed, text nodes separated by one space."""
    t = F.col(html_text) if isinstance(html_text, str) else html_text
    t = F.regexp_replace(t, r"(?s)<[^>]*>", " ")
    return stripped(F.regexp_replace(decode_entities(t), r"(?U)\s+", " "))


def month_phrase(text) -> Column:
    """First day of the month named by the first '<month> de <yyyy>' in ``text``; NULL if none."""
    name = F.regexp_extract(text, MONTH_PHRASE, 1)
    year = F.regexp_extract(text, MONTH_PHRASE, 2)
    return F.when(name != "", month_start(F.when(year != "", year), month_from_name(name)))


def agenda_items(payloads: DataFrame) -> DataFrame:
    """Agenda responses → one calendar row per listed event."""
    p = landed(payloads, "agenda_json")
    return (p.select("payload_id", F.explode(F.from_json("body", AGENDA)["conteudo"]).alias("e"))
            .select("payload_id", F.col("e.evento").alias("event"),
                    F.try_to_date(F.substring("e.dataEvento", 1, 10), "yyyy-MM-dd").alias("release_date"),
                    month_phrase(markup_text("e.descricao")).alias("reference_period"),
                    F.lit(False).alias("derived")))


def with_follow_ups(items: DataFrame) -> DataFrame:
    """Agenda rows plus the follow-up event three business days after each of its parents."""
    follow = (items.where(F.col("event") == DERIVED_FROM)
              .select("payload_id", F.lit(DERIVED_EVENT).alias("event"),
                      add_business_days("release_date", DERIVED_LAG_BUSINESS_DAYS).alias("release_date"),
                      F.col("release_date").alias("reference_period"), F.lit(True).alias("derived")))
    return items.unionByName(follow)


def decode_agenda_json(payloads: DataFrame) -> DataFrame:
    """Agenda responses → calendar rows, plus a derived follow-up event three business days later."""
    return with_follow_ups(agenda_items(payloads))


LONG_RECORDS = T.ArrayType(T.StructType([T.StructField("V", T.StringType()), T.StructField("D3C", T.StringType()),
                                         T.StructField("D2N", T.StringType())]))


def decode_long_json(payloads: DataFrame) -> DataFrame:
    """Long-record arrays → ``payload_id, pos, variable, period, value``; element 0 (the header) skipped."""
    p = landed(payloads, "long_json")
    recs = p.select("payload_id", F.posexplode(F.from_json("body", LONG_RECORDS)).alias("pos", "r"))
    return recs.where(F.col("pos") > 0).select(
        "payload_id", F.col("pos").cast("int").alias("pos"), F.col("r.D2N").alias("variable"),
        parse_year_month_code("r.D3C").alias("period"), decimal_point_number("r.V").alias("value"))


MONTH_MATRIX = T.StructType([T.StructField("data", T.ArrayType(T.StructType([
    T.StructField("listaDados", T.ArrayType(T.StructType(
        [T.StructField("delito", T.StructType([T.StructField("delito", T.StringType())]))]
        + [T.StructField(m, T.LongType()) for m in MONTH_COLUMNS])))])))])


def decode_month_matrix(payloads: DataFrame) -> DataFrame:
    """Offence matrices → one row per record and month; the year is the fetch year."""
    p = landed(payloads, "month_matrix_json")
    recs = p.select("payload_id", F.year("fetched_at").alias("year"),
                    F.explode(F.try_element_at(F.from_json("body", MONTH_MATRIX)["data"], F.lit(1))["listaDados"])
                    .alias("r"))
    months = F.explode(F.arrays_zip(F.sequence(F.lit(1), F.lit(12)).alias("m"),
                                    F.array(*[F.col(f"r.{m}") for m in MONTH_COLUMNS]).alias("c")))
    return (recs.select("payload_id", "year", F.col("r.delito.delito").alias("offence"), months.alias("mc"))
            .select("payload_id", "offence", F.make_date("year", F.col("mc.m"), F.lit(1)).alias("period"),
                    F.col("mc.c").alias("count")))


# ---- HTML ----

def _paired(lists: Column, n: int) -> Column:
    """Zip ``n`` parallel lists by position, cut to the shortest."""
    size = F.least(*[F.size(lists[i]) for i in range(n)])
    return F.arrays_zip(*[F.slice(lists[i], 1, size).alias(f"f{i}") for i in range(n)])


def decode_calendar_list(payloads: DataFrame) -> DataFrame:
    """Release-list pages → ``payload_id, pos, title, release_date, reference_period``."""
    p = with_texts(payloads, "calendar_list_html")
    rows = p.select("payload_id", F.posexplode(_paired(F.col("texts"), 3)).alias("i", "t"))
    meta = F.col("t.f2")
    ref = F.when(F.contains(meta, F.lit(":")), parse_month_year(F.substring_index(meta, ":", -1)))
    return rows.select("payload_id", (F.col("i") + 1).cast("int").alias("pos"), stripped("t.f0").alias("title"),
                       parse_day_first("t.f1").alias("release_date"), ref.alias("reference_period"))


# a trailing "- <month name> <yyyy>" (or "<month name>/<yyyy>") reference suffix on a release title
TITLE_SUFFIX = r"(?iU)[\s\-–]*(?<!\p{L})" + MONTH_NAME_RE + r"\s*/?\s*\d{4}\s*$"


def split_reference_suffix(title) -> Column:
    """A release title without its trailing reference-month suffix, trimmed ("Survey 3 - Março 2025" → "Survey 3")."""
    t = F.col(title) if isinstance(title, str) else title
    return stripped(F.regexp_replace(t, TITLE_SUFFIX, ""))


# "<month name>/<yyyy>" with no spaces around the slash
TITLE_PERIOD = r"(?iU)(?<!\p{L})(" + MONTH_NAME_RE + r")/(\d{4})"


def decode_calendar_grid(payloads: DataFrame) -> DataFrame:
    """Survey calendar pages → event, release date and time, and the reference month from the title."""
    p = with_texts(payloads, "calendar_grid_html")
    rows = p.select("payload_id", F.posexplode(_paired(F.col("texts"), 3)).alias("i", "t"))
    title = F.col("t.f0")
    found = F.regexp_extract(title, TITLE_PERIOD, 0)
    ref = F.when(found != "", month_start(F.regexp_extract(title, TITLE_PERIOD, 2),
                                          month_from_name(F.regexp_extract(title, TITLE_PERIOD, 1))))
    event = F.when(found != "", F.regexp_replace(F.btrim(F.replace(title, found, F.lit("")), F.lit(" -")),
                                                 r"^[\s-]+|[\s-]+$", ""))
    out = rows.select("payload_id", (F.col("i") + 1).cast("int").alias("pos"), event.alias("event"),
                      parse_day_first("t.f1").alias("release_date"),
                      F.nullif(stripped("t.f2"), F.lit("")).alias("release_time"), ref.alias("reference_period"))
    return out.na.drop(subset=["event", "release_date", "release_time", "reference_period"])


def decode_result_table(payloads: DataFrame) -> DataFrame:
    """Result-table pages → one value per data row and series column, dates read per table."""
    t = with_texts(payloads, "result_html").select("payload_id", F.col("texts").alias("rows"))
    t = t.where(F.size("rows") > 1)
    parts = F.aggregate(F.slice("rows", 2, F.size("rows")), F.lit(0),
                        lambda acc, r: F.greatest(acc, F.size(F.split(F.coalesce(F.get(r, F.lit(0)), F.lit("")), "/"))))
    t = t.withColumn("_daily", parts == 3)
    cells = t.select("payload_id", "_daily", F.col("rows")[0].alias("header"),
                     F.posexplode(F.slice("rows", 2, F.size("rows"))).alias("i", "r"))
    per_col = cells.select("payload_id", "_daily", (F.col("i") + 1).cast("int").alias("row"),
                           F.get("r", F.lit(0)).alias("data"),
                           F.posexplode(F.slice("header", 2, F.size("header"))).alias("j", "label"),
                           F.col("r").alias("r"))
    period = F.when(F.col("_daily"), parse_day_first("data")).otherwise(parse_month_year("data"))
    period = F.when(F.size(F.split(stripped("data"), "/")) == F.when(F.col("_daily"), 3).otherwise(2), period)
    return per_col.select("payload_id", "row", "label", period.alias("period"),
                          decimal_point_number(F.try_element_at("r", F.col("j") + 2)).alias("value"))


def frame_link(payloads: DataFrame) -> DataFrame:
    """Survey pages → full link of the embedded result frame (``https://`` + host + ``src``)."""
    p = landed(payloads, "frame_html")
    src = H.attribute_udf("#frmResultados", "src")("body")
    return p.select("payload_id", F.concat(F.lit("https://"), F.try_parse_url("url", F.lit("HOST")), src).alias("link"))


def listing_date(payloads: DataFrame) -> DataFrame:
    """Listing pages → the day-first date after the last ' - ' of the first card title."""
    p = landed(payloads, "listing_html")
    title = H.first_text_udf("h5.card-title")("body")
    part = F.when(F.contains(title, F.lit(" - ")), F.substring_index(title, " - ", -1))
    return p.select("payload_id", F.try_to_date(stripped(part), "dd/MM/yyyy").alias("listing_date"))


WORKBOOK_LINK_TEXT = "Séries temporais"


def find_workbook_link(payloads: DataFrame, phrase: str = WORKBOOK_LINK_TEXT) -> DataFrame:
    """Link pages → href of the workbook anchor (the last anchor with the first matching text)."""
    p = landed(payloads, "links_html")
    a = p.select("payload_id", H.anchors_udf("div.et_pb_tab_content")("body").alias("a"))
    a = a.withColumn("a", F.transform("a", lambda x: F.struct(stripped(x["text"]).alias("text"), x["href"].alias("href"))))
    first = F.try_element_at(F.filter("a", lambda x: F.contains(x["text"], F.lit(phrase))), F.lit(1))["text"]
    same = F.filter("a", lambda x: x["text"] == first)
    return a.select("payload_id", F.try_element_at(same, F.lit(-1))["href"].alias("href"))


DAY_TOKEN = r"(?<!\d)(\d{2}/\d{2}/\d{4})(?!\d)"


def heading_release_dates(payloads: DataFrame) -> DataFrame:
    """Heading pages → every valid dd/MM/yyyy date in h4 texts; the first is the release date."""
    p = with_texts(payloads, "headings_html")
    tokens = F.flatten(F.transform(F.get("texts", F.lit(0)), lambda t: F.regexp_extract_all(t, F.lit(DAY_TOKEN), 1)))
    dates = F.filter(F.transform(tokens, lambda s: F.try_to_date(s, "dd/MM/yyyy")), lambda d: d.isNotNull())
    out = p.select("payload_id", dates.alias("dates"))
    return out.select("payload_id", F.try_element_at("dates", F.lit(1)).alias("release_date"), "dates")


GAP_MARKER = "Defasagem média de"
PERCENT = r"([+\-–]?\d+(?:,\d+)?)%"
AMOUNT = r"média de:? ?([+\-–]?R\$ ?[+\-–]?\d+(?:,\d+)?)"


def extract_gap_pages(payloads: DataFrame) -> DataFrame:
    """Daily gap pages → diesel and gasoline gap in percent and in R$ per litre, dated by fetch day."""
    p = with_texts(payloads, "prose_html")
    t = p.select("payload_id", F.to_date("fetched_at").alias("date"), F.coalesce(F.get("texts", F.lit(0)), F.array()).alias("n"))
    marked = F.filter("n", lambda s: F.startswith(s, F.lit(GAP_MARKER)))
    pcts = F.transform(F.flatten(F.transform(marked, lambda s: F.regexp_extract_all(s, F.lit(PERCENT), 1))),
                       lambda s: comma_number(s))
    amounts = F.transform(F.regexp_extract_all(F.array_join("n", ""), F.lit(AMOUNT), 1), lambda s: comma_number(s))
    t = t.select("payload_id", "date", pcts.alias("pcts"), amounts.alias("amts"))
    return (t.where(F.size("amts") >= 2)
            .select("payload_id", "date",
                    F.try_element_at("pcts", F.lit(1)).alias("diesel_pct"),
                    F.col("amts")[0].alias("diesel_brl"),
                    F.try_element_at("pcts", F.lit(-1)).alias("gasolina_pct"),
                    F.col("amts")[1].alias("gasolina_brl")))


# ---- XLSX ----

SERIAL_EPOCH = "1899-12-30"

#: Serial days from year 1 to year 9999; a number beyond them in the date column is no date.
SERIAL_DAYS = (-693593, 2958465)


def decode_workbook(payloads: DataFrame) -> DataFrame:
    """Workbooks → ``payload_id, period, label, value``; an unreadable file gives one row of NULLs."""
    p = with_texts(payloads, "workbook")
    nothing = F.array(F.array(*[F.lit(None).cast("string")] * 3))
    cell = p.select("payload_id", F.explode(F.coalesce("texts", nothing)).alias("cell"))
    serial, label, value = (F.get("cell", F.lit(i)) for i in range(3))
    day = F.floor(serial.try_cast("double"))
    period = F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.when(day.between(*SERIAL_DAYS), day).cast("int"))
    return cell.select("payload_id", period.alias("period"), label.alias("label"), value.try_cast("double").alias("value"))


def decode_workbook_errors(payloads: DataFrame) -> DataFrame:
    """Workbooks that could not be read, with the reason (the quarantine of :func:`decode_workbook`)."""
    p = landed(payloads, "workbook", binary=True)
    d = p.select("payload_id", decode_workbook_udf("content").alias("d"))
    return d.where(F.col("d.error").isNotNull()).select("payload_id", F.col("d.error").alias("error"))
