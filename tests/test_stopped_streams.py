"""A stream stopped between any two of its writes and started again gives the batch result, and writes no result twice."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException

from pulso.sources import store as ST
from pulso.sources.tables import SCHEMAS
from pulso.streaming import jobs as streams


def day(month: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, month, 10, hour)


#: Made up for this test: two arrivals, the second with an earlier fetch of a point that the first holds already.
ARRIVALS = [[("s1", dt.date(2025, 1, 1), 1.0, day(3), "bank"), ("s1", dt.date(2025, 2, 1), None, day(3), "bank")],
            [("s1", dt.date(2025, 1, 1), 1.0, day(2), "bank"), ("s1", dt.date(2025, 2, 1), 2.0, day(4), "bank"), ("s1", dt.date(2025, 1, 1), 3.0, day(5), "bank")]]
RELEASES = {("i1", dt.date(2025, 1, 1), day(2)), ("i1", dt.date(2025, 2, 1), day(4))}


@pytest.fixture()
def landed(spark, scratch):
    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")

    write("catalog", [("i1", "bank", "e", *[None] * 4, "monthly", 1.0, "none", "rates", "lines", [("s1", "A")])])
    write("calendar", [("bank", "e", dt.date(2025, m + 1, 20), None, dt.date(2025, m, 1)) for m in (1, 2, 3)])
    for rows in ARRIVALS:
        write("observations", rows)
    for rows in ([("bank", "i1", "n", None, True, dt.date(2025, 3, 9))] * 2, [("bank", "i1", "n", None, True, dt.date(2025, 3, d)) for d in (5, 9)]):
        write("ledger", rows)
    return scratch


@pytest.mark.parametrize("stopped_before", ["write_batch", "land"])
@pytest.mark.parametrize("batch", [0, 1])
def test_releases_after_a_stop_at_any_write(spark, landed, monkeypatch, stopped_before, batch):
    store, calls = f"{landed}/store", []
    module, name = (ST, "write_batch") if stopped_before == "write_batch" else (__import__("pulso.plans.history", fromlist=["x"]), "land_observations")
    whole = getattr(module, name)

    def stopping(*args, **kwargs):
        calls.append(name)
        if len(calls) == batch + 1:
            raise RuntimeError("stopped")
        return whole(*args, **kwargs)

    monkeypatch.setattr(module, name, stopping)
    with pytest.raises(StreamingQueryException):
        streams.stream_releases_from(spark, landed, store, publish=False, files_per_batch=1)
    rows = streams.stream_releases_from(spark, landed, store, publish=False, files_per_batch=1)
    assert {tuple(r) for r in rows.collect()} == RELEASES
    files = {f: os.path.getmtime(f.removeprefix("file:")) for f in spark.read.parquet(f"{store}/releases").inputFiles()}
    again = streams.stream_releases_from(spark, landed, store, publish=False)
    assert {tuple(r) for r in again.collect()} == RELEASES
    assert files == {f: os.path.getmtime(f.removeprefix("file:")) for f in spark.read.parquet(f"{store}/releases").inputFiles()}


def test_publications_are_counted_across_batches(spark, landed):
    rows = streams.publish_once_from(spark, landed, f"{landed}/once", files_per_batch=1).collect()
    assert {tuple(r) for r in rows} == {("bank", "i1", dt.date(2025, 3, 5), 1, True), ("bank", "i1", dt.date(2025, 3, 9), 3, False)}
