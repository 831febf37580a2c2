"""Pictures of charts: every row is a mark in proportion to its value, and any text survives."""

from __future__ import annotations

import datetime as dt
import glob
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from pulso.operators.drawing import draw_charts, write_pictures
from pulso.plans.charts import chart_rows, render_charts

ROWS = ("indicator_id string, panel string, measure string, period date, value double, x_label string, base double, "
        "form string, value_label string")
SVG = "{http://www.w3.org/2000/svg}"


def marks(svg):
    """(label, left edge or centre, foot or None, tip) of each mark; y grows downwards."""
    for e in ET.fromstring(svg).iter():
        title = e.find(f"{SVG}title")
        if title is not None:
            at = {k: float(v) for k, v in e.attrib.items() if k != "fill"}
            yield title.text, at.get("x", at.get("cx")), at.get("y", at.get("cy")), at.get("height")


def row(i, panel, measure, month, value, base=0.0, form="bar", label="v"):
    return i, panel, measure, dt.date(2024, month, 1), value, f"m{month}", base, form, label


def drawn(spark, rows, names=(("a", "A", None), ("b", None, "B"))):
    catalog = spark.createDataFrame(list(names), "indicator_id string, name string, subtitle string")
    return {r.indicator_id: r for r in draw_charts(spark.createDataFrame(rows, ROWS), catalog).collect()}


def test_bars_are_proportional_and_negative_ones_point_down(spark):
    found = drawn(spark, [row("a", None, "x", 1, 10.0), row("a", None, "x", 2, -5.0), row("a", None, "x", 3, None),
                          row("a", None, "x", 4, 2.5, base=-5.0)])
    assert list(found) == ["a"] and found["a"].marks == 3
    (_, x1, y1, h1), (_, x2, y2, h2), (_, x3, y3, h3) = sorted(marks(found["a"].svg), key=lambda m: m[1])
    assert x1 < x2 < x3
    assert h1 == pytest.approx(2 * h2) and h1 == pytest.approx(4 * h3)
    assert y2 == pytest.approx(y1 + h1)  # the negative bar hangs from the line on which the positive one stands
    assert y3 + h3 == pytest.approx(y2 + h2)  # the stacked part starts where the negative one ends


def test_points_share_an_axis_and_panels_stand_apart(spark):
    found = drawn(spark, [row("a", "p", "x", m, v, form="line", label=str(v)) for m, v in [(1, 100.0), (2, 103.0), (3, 109.0)]]
                  + [row("a", "q", "x", 1, 1e9, form="line", label="big")])
    at = {text.split(" | ")[2]: y for text, _, y, _ in marks(found["a"].svg)}
    assert (at["100.0"] - at["109.0"]) == pytest.approx(3 * (at["100.0"] - at["103.0"]))
    assert at["big"] > max(y for label, y in at.items() if label != "big")


def test_odd_texts_and_values_do_not_stop_a_picture(spark, scratch):
    # texts made up for the test: markup, control characters and emoji
    odd = 'Preço <b>&amp; "1"</b>\\ 🚗\x00\x0b\n\tfim'
    clean = odd.replace("\x00", "").replace("\x0b", "")
    found = drawn(spark, [row("a", None, odd, 1, float("nan")), row("a", None, odd, 2, float("inf")), row("a", None, odd, 3, 1.7e308),
                          row("a", None, odd, 4, -1.7e308), row("b", None, None, 1, 0.0, label=None)],
                  [("a", odd, None), ("b", None, odd), ("c", "no values", None)])
    assert set(found) == {"a", "b"}
    assert [text for text, *_ in marks(found["a"].svg)] == [f"{clean} | m{m} | v" for m in (1, 2, 3, 4)]
    assert [text for text, *_ in marks(found["b"].svg)] == [" | m1 | "]
    assert clean in [e.text for e in ET.fromstring(found["b"].svg).iter(f"{SVG}text")]
    assert "NaN" not in found["a"].svg and "Infinity" not in found["a"].svg
    write_pictures(spark.createDataFrame(list(found.values())), f"{scratch}/pictures")
    files = glob.glob(f"{scratch}/pictures/indicator_id=*/*.svg")
    assert sorted(open(f, encoding="utf-8").read().strip() for f in files) == sorted(r.svg for r in found.values())


def test_mounted_folders_get_one_file_per_picture_in_few_processes(spark, scratch):
    def started():
        with open("/proc/stat") as stat:
            return int(next(line for line in stat if line.startswith("processes")).split()[1])

    ids = ["bank:1", "a/b", "50%", *[f"é{n}" for n in range(397)]]
    charts = spark.createDataFrame([(i, f"<svg>{i}</svg>") for i in ids], "indicator_id string, svg string")
    before = started()
    write_pictures(charts, f"file:{scratch}/pictures")
    assert started() - before < len(ids)
    assert len(glob.glob(f"{scratch}/pictures/*/*")) == len(ids)
    found = spark.read.option("pathGlobFilter", "*.svg").text(f"{scratch}/pictures", wholetext=True)
    assert {(r.indicator_id, r.value) for r in found.collect()} == {(i, f"<svg>{i}</svg>") for i in ids}


def test_every_chart_row_with_a_value_is_a_mark(spark, data_root):
    base_dir = f"{data_root}/sf0.01"
    expected = defaultdict(Counter)
    for r in chart_rows(spark, base_dir).where("value IS NOT NULL").collect():
        expected[r.indicator_id][" | ".join(t or "" for t in (r.measure, r.x_label, r.value_label))] += 1
    found = {r.indicator_id: r for r in render_charts(spark, base_dir).collect()}
    assert found.keys() == expected.keys()
    for i, r in found.items():
        assert Counter(text for text, *_ in marks(r.svg)) == expected[i] and r.marks == expected[i].total()
