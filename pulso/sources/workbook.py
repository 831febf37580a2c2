"""Read landed XLSX workbooks (binary payloads) without a spreadsheet library.

An XLSX file is a zip of XML parts. The first sheet is found through the
workbook part and its relationships; shared strings and inline strings are
resolved; every cell comes back as ``(row, column letter, number, text)``.
Workbooks are decoded in Arrow batches on the executors; a file that cannot
be read yields an ``error`` instead of failing the job.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}

_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    try:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", NS)
        rid = sheet.get(f"{{{NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("rel:Relationship", NS):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
                if path in names:
                    return path
    except (KeyError, AttributeError, ET.ParseError):
        pass
    sheets = sorted(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml"))
    if not sheets:
        raise ValueError("no worksheet")
    return sheets[0]


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{NS['m']}}}t")) for si in root.findall("m:si", NS)]


def sheet_cells(content: bytes) -> list[tuple[int, str, float | None, str | None]]:
    """Cells of the first sheet as ``(row, column, number, text)``; one of number/text is set."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(z)
    root = ET.fromstring(z.read(_first_sheet_path(z)))
    cells = []
    for c in root.iter(f"{{{NS['m']}}}c"):
        m = _REF.match(c.get("r", ""))
        if not m:
            continue
        col, row = m.group(1), int(m.group(2))
        kind = c.get("t", "n")
        v = c.find("m:v", NS)
        if kind == "s" and v is not None:
            cells.append((row, col, None, shared[int(v.text)]))
        elif kind == "inlineStr":
            cells.append((row, col, None, "".join(t.text or "" for t in c.iter(f"{{{NS['m']}}}t"))))
        elif kind in ("str", "e") and v is not None:
            cells.append((row, col, None, v.text))
        elif kind == "b" and v is not None:
            cells.append((row, col, None, v.text))
        elif v is not None and v.text is not None:
            try:
                cells.append((row, col, float(v.text), None))
            except ValueError:
                cells.append((row, col, None, v.text))
    return cells


def series_rows(content: bytes, header_row: int = 5, date_col: str = "A",
                value_cols: tuple[str, ...] = ("B", "C", "D", "E", "F")) -> list[dict]:
    """Data rows below the header: serial day in ``date_col``, one entry per value column."""
    cells = sheet_cells(content)
    header = {col: text for row, col, num, text in cells if row == header_row}
    by_row: dict[int, dict[str, tuple]] = {}
    for row, col, num, text in cells:
        if row > header_row:
            by_row.setdefault(row, {})[col] = (num, text)
    out = []
    for row in sorted(by_row):
        a = by_row[row].get(date_col)
        if a is None or a[0] is None:
            continue
        for col in value_cols:
            num = by_row[row].get(col, (None, None))[0]
            out.append({"serial": a[0], "label": header.get(col), "value": num})
    return out


DECODED = T.StructType([
    T.StructField("error", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("serial", T.DoubleType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]))),
])


def _decode_one(content) -> dict:
    if content is None:
        return {"error": "empty content", "rows": None}
    try:
        return {"error": None, "rows": series_rows(bytes(content))}
    except Exception as exc:  # a broken file must not fail the job
        return {"error": f"{type(exc).__name__}: {exc}", "rows": None}


@F.pandas_udf(DECODED)
def decode_workbook_udf(content: pd.Series) -> pd.DataFrame:
    """Arrow UDF: workbook bytes → ``struct<error, rows: array<struct<serial, label, value>>>``."""
    decoded = [_decode_one(c) for c in content]
    return pd.DataFrame({"error": [d["error"] for d in decoded], "rows": [d["rows"] for d in decoded]})
