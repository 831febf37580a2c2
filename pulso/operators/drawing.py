"""Chart rows drawn as pictures: one SVG document per indicator, built from column expressions alone.

A panel's marks share one value axis that always holds zero, so a bar's length and a point's height are
proportional to the value. Periods share the width evenly, from left to right. An indicator has at most some
sixty periods per measure, so its marks fit one row; indicators are drawn independently of each other.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pulso.session import local_path

WIDTH, LEFT, PLOT_WIDTH, PLOT_HEIGHT = 900, 30, 840, 220
HEADER, LINE, GAP = 76, 18, 62

#: Fill of the first, second, ... measure of an indicator; further ones are grey and told apart by the legend.
FILLS = ["#2a78d6", "#eb6834", "#1baf7a", "#eda100", "#e87ba4", "#008300", "#4a3aa7", "#e34948"]
OTHER_FILL, INK, QUIET, PAPER = "#7a7a75", "#1a1a19", "#5f5e58", "#fcfcfb"

#: At most about this many periods are named under a panel.
NAMED_PERIODS = 13

FORBIDDEN_IN_XML = r"[^\t\n\r\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
LARGEST = 1.7976931348623157e308

#: Characters that Spark writes as ``%XX`` in the name of a partition's folder.
ESCAPED_IN_PATHS = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


def xml_text(value: Column) -> Column:
    """Any text as XML character data; NULL is empty, characters that XML forbids are left out."""
    text = F.regexp_replace(F.coalesce(value, F.lit("")), FORBIDDEN_IN_XML, "")
    for plain, written in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"),
                           ("\t", "&#9;"), ("\n", "&#10;"), ("\r", "&#13;")]:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def written(template: str, **values: Column) -> Column:
    """``template`` with each ``{name}`` replaced by the column of that name; numbers keep six decimals."""
    parts, rest = [], template
    while "{" in rest:
        before, rest = rest.split("{", 1)
        name, rest = rest.split("}", 1)
        parts += [F.lit(before), values[name].cast("string")]
    return F.concat(*parts, F.lit(rest))


def px(value: Column) -> Column:
    return F.round(value, 6)


def finite(value: Column) -> Column:
    """The value, or 0 where it is infinite or not a number: such a mark lies on the axis, with its label."""
    return F.when(F.abs(value) <= LARGEST, value).otherwise(0.0)


def placed(rows: DataFrame) -> DataFrame:
    """Rows with a value, with their panel's number, their period's place and their height on the panel's axis."""
    chart = Window.partitionBy("indicator_id")
    panel = Window.partitionBy("indicator_id", "panel_no")
    rows = rows.where(F.col("value").isNotNull()).withColumns({
        "panel_no": F.dense_rank().over(chart.orderBy("panel")), "tone": F.dense_rank().over(chart.orderBy("measure")),
        "foot": finite(F.col("base")), "tip": finite(F.col("base") + finite(F.col("value")))})
    rows = rows.withColumns({
        "slot": F.dense_rank().over(panel.orderBy("period")), "key": F.dense_rank().over(panel.orderBy("measure")),
        "high": F.max(F.greatest("foot", "tip", F.lit(0.0))).over(panel),
        "low": F.min(F.least("foot", "tip", F.lit(0.0))).over(panel),
        "first": F.row_number().over(Window.partitionBy("indicator_id", "panel_no", "period").orderBy("measure")) == 1})
    rows = rows.withColumns({
        "slots": F.max("slot").over(panel), "keys": F.max("key").over(panel), "legend": F.max("key").over(chart),
        "size": F.greatest("high", -F.col("low"))})
    size = F.when(F.col("size") > 0, F.col("size")).otherwise(1.0)
    high, low = F.col("high") / size, F.col("low") / size
    span = F.when(high > low, high - low).otherwise(1.0)
    top = HEADER + (F.col("panel_no") - 1) * (PLOT_HEIGHT + GAP + F.col("legend") * LINE) + 20 + F.col("legend") * LINE

    def height(value: Column) -> Column:
        return top + (high - value / size) / span * PLOT_HEIGHT

    return rows.withColumns({"top": top, "zero": height(F.lit(0.0)), "foot_y": height(F.col("foot")), "tip_y": height(F.col("tip")),
                             "step": PLOT_WIDTH / F.col("slots"),
                             "middle": LEFT + (F.col("slot") - 0.5) * PLOT_WIDTH / F.col("slots")})


def draw_charts(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """``indicator_id, svg, marks``: the picture of every indicator with a value to show.

    ``rows`` are chart rows with ``base`` (where a bar starts) and ``form``: ``line``; ``bar``, with a period's bars
    in one place; ``beside``, with them next to each other; or ``within``, each narrower than the one before.
    """
    rows, form = placed(rows), F.col("form")
    fill = F.coalesce(F.get(F.array(*map(F.lit, FILLS)), F.col("tone") - 1), F.lit(OTHER_FILL))
    label = F.concat_ws(" | ", *[xml_text(F.col(name)) for name in ("measure", "x_label", "value_label")])
    room = F.col("step") * 0.7
    width = F.when(form == "beside", room / F.col("keys")).when(form == "within", room / F.col("key")).otherwise(room)
    left = F.when(form == "beside", F.col("middle") - room / 2 + (F.col("key") - 1) * width).otherwise(F.col("middle") - width / 2)
    bar = written('<rect x="{x}" y="{y}" width="{w}" height="{h}" fill="{fill}"><title>{label}</title></rect>',
                  x=px(left), y=px(F.least("foot_y", "tip_y")), w=px(width), h=px(F.abs(F.col("foot_y") - F.col("tip_y"))),
                  fill=fill, label=label)
    point = written('<circle cx="{x}" cy="{y}" r="3" fill="{fill}"><title>{label}</title></circle>',
                    x=px(F.col("middle")), y=px(F.col("tip_y")), fill=fill, label=label)
    every = F.ceil(F.col("slots") / NAMED_PERIODS)
    tick = written(f'<text x="{{x}}" y="{{y}}" text-anchor="middle" fill="{QUIET}">{{label}}</text>',
                   x=px(F.col("middle")), y=F.col("top") + PLOT_HEIGHT + 18, label=xml_text(F.col("x_label")))
    drawn = rows.select(
        "indicator_id", "panel_no", "panel", "key", "measure", "top", "zero", "legend", "period", "x_label", "value_label",
        fill.alias("fill"), F.when(form == "line", written("{x},{y}", x=px(F.col("middle")), y=px(F.col("tip_y")))).alias("corner"),
        F.concat(F.when(form == "line", point).otherwise(bar),
                 F.when(F.col("first") & ((F.col("slots") - F.col("slot")) % every == 0), tick).otherwise("")).alias("mark"))

    in_order = F.sort_array(F.collect_list(F.struct("period", "mark", "corner")))
    measures = drawn.groupBy("indicator_id", "panel_no", "panel", "key", "measure", "top", "zero", "legend", "fill").agg(
        in_order.alias("drawn"), F.max(F.struct("period", "x_label", "value_label")).alias("latest"))
    line = F.when(F.get("drawn", F.lit(0))["corner"].isNotNull(), written(
        '<polyline points="{points}" fill="none" stroke="{fill}" stroke-width="2"/>',
        points=F.array_join("drawn.corner", " "), fill=F.col("fill"))).otherwise("")
    row_y = F.col("top") - 12 - (F.col("legend") - F.col("key")) * LINE
    legend = written(f'<rect x="{LEFT}" y="{{y}}" width="10" height="10" fill="{{fill}}"/>'
                     f'<text x="{LEFT + 16}" y="{{text_y}}" fill="{INK}">{{measure}} · {{x}}: {{value}}</text>',
                     y=row_y - 9, text_y=row_y, fill=F.col("fill"), measure=xml_text(F.col("measure")),
                     x=xml_text(F.col("latest.x_label")), value=xml_text(F.col("latest.value_label")))
    axis = F.when(F.col("key") == 1, written(
        f'<line x1="{LEFT}" x2="{LEFT + PLOT_WIDTH}" y1="{{y}}" y2="{{y}}" stroke="{QUIET}"/>', y=px(F.col("zero")))).otherwise("")
    pieces = measures.select("indicator_id", "panel_no", "key", "legend", F.size("drawn").alias("marks"), F.concat(
        axis, legend, line, F.array_join("drawn.mark", "")).alias("piece"))
    charts = pieces.groupBy("indicator_id").agg(
        F.sort_array(F.collect_list(F.struct("panel_no", "key", "piece"))).alias("pieces"), F.sum("marks").alias("marks"),
        (HEADER + F.max("panel_no") * (PLOT_HEIGHT + GAP + F.max("legend") * LINE)).alias("height"))
    svg = written(
        f'<svg xmlns="http://www.w3.org/2000/svg" xml:space="preserve" width="{WIDTH}" height="{{height}}" viewBox="0 0 {WIDTH} {{height}}" '
        f'font-family="sans-serif" font-size="12"><rect width="100%" height="100%" fill="{PAPER}"/>'
        f'<text x="{LEFT}" y="34" font-size="20" fill="{INK}">{{name}}</text>'
        f'<text x="{LEFT}" y="56" font-size="14" fill="{QUIET}">{{subtitle}}</text>{{pieces}}</svg>',
        height=F.col("height"), name=xml_text(F.col("name")), subtitle=xml_text(F.col("subtitle")),
        pieces=F.array_join("pieces.piece", ""))
    return charts.join(catalog.select("indicator_id", "name", "subtitle"), "indicator_id").select("indicator_id", svg.alias("svg"), "marks")


def save_pictures(rows: Iterable[Row], folder: str) -> None:
    """Write each row's picture under a mounted folder. Names follow from the content, so a repeated task changes nothing."""
    for indicator_id, svg in rows:
        picture = (svg or "").encode()
        name = re.sub(ESCAPED_IN_PATHS, lambda c: f"%{ord(c[0]):02X}", indicator_id or "__HIVE_DEFAULT_PARTITION__")
        home = f"{folder}/indicator_id={name}"
        os.makedirs(home, exist_ok=True)
        part = f"{home}/.{uuid.uuid4().hex}"
        with open(part, "wb") as file:
            file.write(picture)
        os.replace(part, f"{home}/{hashlib.sha256(picture).hexdigest()[:16]}.svg")


def write_pictures(charts: DataFrame, path: str) -> None:
    """One ``.svg`` file per indicator, in a folder ``indicator_id=...`` under ``path``.

    Many small files take longer to create than to fill, so all cores share them. In a mounted folder (``file:``) tasks
    create them directly: Spark's writer may start several processes per file there, to set its permissions. Elsewhere
    the CSV writer names the files; the separator and the missing quote are characters no picture holds.
    """
    cores = charts.sparkSession.sparkContext.defaultParallelism
    pictures = charts.select("indicator_id", "svg").repartition(cores, "indicator_id")
    folder = local_path(path)
    if folder != path:
        pictures.foreachPartition(lambda rows: save_pictures(rows, folder))
    else:
        pictures.write.partitionBy("indicator_id").options(extension="svg", sep="\x01", quote="", escape="\x02").csv(path)
