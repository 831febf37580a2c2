"""Publication logs of single days become a ledger. Names and logs are made up here."""

from __future__ import annotations

import datetime as dt
import os

from pulso.operators.releases import posted_on
from pulso.sources.logs import as_ledger, keyed_by_indicator, names_to_settle, read_publication_logs
from pulso.sources.tables import SCHEMAS

ODD_NAME = ' Índice "A", \r\nparte 2 '


def catalog_row(number: str, name: str | None) -> tuple:
    return tuple({"indicator_id": number, "source": "b", "name": name}.get(field) for field in SCHEMAS["catalog"].names)


def write(folder: str, name: str, content: bytes) -> None:
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "wb") as file:
        file.write(content)


def test_logs_become_a_ledger_and_broken_files_are_listed(spark, scratch):
    head, quoted = b"source,indicator,posted\n", '"' + ODD_NAME.replace('"', '""') + '"'
    write(scratch, "2024-05/2024-05-30.csv", head + f"b,{quoted},false\nb,{quoted},True\nb,Twin,true\nb,,true\n".encode() + b'b,"",\n')
    write(scratch, "2024-05/2024-05-31.csv", b"posted,source,indicator\ntrue,b,Gone\n")
    write(scratch, "2024-06/2024-06-01.csv", head)
    write(scratch, "2024-06/2024-06-02.csv", "source,indicator,posted\nb,Índice,true\n".encode("latin-1"))
    write(scratch, "2024-06/2024-06-03.csv", b"")
    write(scratch, "2024-06/2024-06-04.csv", b"some,other\ntable,1\n")
    write(scratch, "2024-06/2024-06-31.csv", head + b"b,Twin,true\n")
    write(scratch, "2024-06/notes.csv", head + b"b,Twin,true\n")
    catalog = spark.createDataFrame([catalog_row("b:1", ODD_NAME), catalog_row("b:2", "Twin"), catalog_row("b:3", "Twin"),
                                     catalog_row("b:4", None), catalog_row("b:5", "")], SCHEMAS["catalog"])
    lines, unread = read_publication_logs(spark, scratch)
    logged = keyed_by_indicator(lines, catalog)
    day, next_day = dt.date(2024, 5, 30), dt.date(2024, 5, 31)
    assert {tuple(row) for row in logged.collect()} == {
        ("b", "b:1", ODD_NAME, day, True, 2, 1), ("b", None, "Twin", day, True, 1, 2), ("b", None, None, day, True, 1, 0),
        ("b", "b:5", "", day, False, 1, 1), ("b", None, "Gone", next_day, True, 1, 0)}
    assert {os.path.basename(row["file"]) for row in unread.collect()} == {
        "2024-06-02.csv", "2024-06-04.csv", "2024-06-31.csv", "notes.csv"}
    assert {(row["indicator_name"], row["matches"]) for row in names_to_settle(logged).collect()} == {("Twin", 2), (None, 0), ("Gone", 0)}
    ledger = as_ledger(logged)
    assert ledger.columns == SCHEMAS["ledger"].names
    assert [tuple(row) for row in posted_on(ledger, day).collect()] == [("b", "b:1")]
