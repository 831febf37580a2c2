"""Small hand-built cases for the metric, date, text and extraction rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulso.functions import dates as D
from pulso.functions import text as TX
from pulso.operators import offences as O
from pulso.operators import publish as PB
from pulso.operators import releases as R
from pulso.operators import series as S
from pulso.operators import windows as W
from pulso.sources import payloads as P


def series(spark, values, start=dt.date(2020, 1, 1), sid="s"):
    rows = [(sid, dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1),
             None if v is None else float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, period date, value double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("period").collect()]


def close(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-9)
               for x, y in zip(a, b)) and len(a) == len(b)


def test_pct_change_without_filling(spark):
    df = series(spark, [100, None, 110, 0, 5]).withColumn("p", W.pct_change("value", 1))
    assert close(ordered(df, "p"), [None, None, None, -100.0, None])


def test_pct_change_with_forward_fill(spark):
    df = W.pct_change_filled(series(spark, [100, None, 110, 0, 5]), out="p")
    assert close(ordered(df, "p"), [None, 0.0, 10.0, -100.0, None])


def test_twelve_row_metrics_on_1_to_24(spark):
    df = series(spark, list(range(1, 25))).select(
        "period", W.pct_change("value", 12).alias("p12"), W.accumulated_growth("value", 12).alias("acc"),
        W.diff_bps("value", 1).alias("b1"), W.diff_bps("value", 12).alias("b12"))
    last = df.orderBy(F.col("period").desc()).first()
    assert last.p12 == pytest.approx(100.0)
    assert last.acc == pytest.approx((222 / 78 - 1) * 100)
    assert last.b1 == pytest.approx(100.0) and last.b12 == pytest.approx(1200.0)


def test_accumulated_growth_needs_24_rows(spark):
    df = series(spark, list(range(1, 24))).withColumn("acc", W.accumulated_growth("value", 12))
    assert all(v is None for v in ordered(df, "acc"))


def test_rolling_mean_skips_nulls(spark):
    df = W.rolling_mean_nonnull(series(spark, [1, 2, None, 3, 4]), n=3, out="m")
    assert close(ordered(df, "m"), [None, None, None, 2.0, 3.0])


def test_month_sum_fills_empty_months(spark):
    pts = spark.createDataFrame([("s", dt.date(2024, 1, 5), 1.0), ("s", dt.date(2024, 1, 20), 2.0),
                                 ("s", dt.date(2024, 3, 2), 4.0)], "series_id string, period date, value double")
    got = [(r.month_end, r.total) for r in S.resample_month_sum(pts).orderBy("month_end").collect()]
    assert got == [(dt.date(2024, 1, 31), 3.0), (dt.date(2024, 2, 29), 0.0), (dt.date(2024, 3, 31), 4.0)]


def test_year_last_keeps_empty_years(spark):
    pts = spark.createDataFrame([("s", dt.date(2022, 11, 1), 5.0), ("s", dt.date(2022, 12, 1), None),
                                 ("s", dt.date(2024, 3, 1), 7.0)], "series_id string, period date, value double")
    got = [(r.year_end.year, r.value) for r in S.resample_year_last(pts).orderBy("year_end").collect()]
    assert got == [(2022, 5.0), (2023, None), (2024, 7.0)]


def test_overlay_versus_upsert_semantics(spark):
    stored = spark.createDataFrame([(dt.date(2025, 1, 2), 1.0, 2.0, 1.0, 2.0)],
                                   "date date, diesel_pct double, diesel_brl double, gasolina_pct double, "
                                   "gasolina_brl double")
    new = spark.createDataFrame([(dt.date(2025, 1, 2), None, 9.0, None, 9.0)], stored.schema)
    row = PB.overlay_history(stored, new).first()
    assert (row.diesel_pct, row.diesel_brl) == (1.0, 9.0)


def test_year_ago_missing_base_shows_na(spark):
    pts = series(spark, [1.0, 2.0], start=dt.date(2025, 2, 1))
    row = S.change_vs_year_ago(pts).first()
    assert row.base_value is None and row.pct is None and row.shown == "N/A"


def test_add_business_days(spark):
    days = [dt.date(2025, 5, 7), dt.date(2025, 5, 9), dt.date(2025, 5, 10), dt.date(2025, 5, 11)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select(D.add_business_days("d", 3).alias("r"))
    assert [r.r for r in df.collect()] == [dt.date(2025, 5, 12), dt.date(2025, 5, 14), dt.date(2025, 5, 14),
                                           dt.date(2025, 5, 14)]


def test_business_day_range(spark):
    r = spark.range(1).select(D.business_days(F.lit("2025-05-07").cast("date"),
                                              F.lit("2025-05-12").cast("date")).alias("d")).first().d
    assert r == [dt.date(2025, 5, 7), dt.date(2025, 5, 8), dt.date(2025, 5, 9), dt.date(2025, 5, 12)]


def test_fixed_places_round_like_python(spark):
    df = spark.createDataFrame([(2.675, 0.125, 2.5)], "a double, b double, c double")
    r = df.select(TX.fixed("a", 2).alias("a"), TX.fixed("b", 2).alias("b"), TX.fixed("c", 0).alias("c")).first()
    assert (r.a, r.b, r.c) == (f"{2.675:.2f}", f"{0.125:.2f}", f"{2.5:.0f}")


def test_signed_stack_bases(spark):
    rows = [("i", "monthly", dt.date(2025, 1, 1), 1, 5.0), ("i", "monthly", dt.date(2025, 1, 1), 2, -3.0),
            ("i", "monthly", dt.date(2025, 2, 1), 1, -5.0), ("i", "monthly", dt.date(2025, 2, 1), 2, -3.0)]
    df = spark.createDataFrame(rows, "indicator_id string, panel string, period date, part int, value double")
    got = df.withColumn("b", W.stack_base("value", True, ("indicator_id", "panel", "period"), "part"))
    second = [r.b for r in got.where("part = 2").orderBy("period").collect()]
    assert second == [0.0, -5.0]


def _page(spark, html, kind="prose_html", fetched="2025-05-07 10:00:00"):
    return spark.createDataFrame(
        [(1, "fuel_importers", kind, "https://example.test/p", dt.datetime.fromisoformat(fetched), 200, html, None)],
        "payload_id long, source string, kind string, url string, fetched_at timestamp_ntz, status int, "
        "body string, content binary")


def test_gap_percent_and_amounts(spark):
    # a made-up page for the test
    html = ('<div class="page-content blog-content"><p>Defasagem média de -7% no diesel e 2% ou +4% na gasolina.</p>'
            '<p>Diesel: média de –R$0,25/L</p><p>Gasolina: média de: R$0,10/L</p></div>')
    r = P.extract_gap_pages(_page(spark, html)).first()
    assert (r.diesel_pct, r.gasolina_pct) == (-7.0, 4.0)
    assert (r.diesel_brl, r.gasolina_brl) == (-0.25, 0.10)


def test_gap_page_with_one_amount_gives_no_row(spark):
    # a made-up page for the test
    html = '<div class="page-content blog-content"><p>Diesel: média de R$0,25/L</p></div>'
    assert P.extract_gap_pages(_page(spark, html)).count() == 0


def test_month_phrase_across_markup(spark):
    df = spark.createDataFrame([("<p>Dados de <b>Março</b> de 2025</p>",)], "d string")
    assert df.select(P.month_phrase(P.markup_text("d")).alias("m")).first().m == dt.date(2025, 3, 1)


def test_title_period_with_accented_march(spark):
    # a made-up page for the test
    html = ('<ul class="calendario"><li><div class="views-field-title">Pesquisa X - Março/2025</div>'
            '<div class="views-field-field-divulgacao-data">07/04/2025</div>'
            '<div class="views-field-field-divulgacao-horario">08:00</div></li></ul>')
    r = P.decode_calendar_grid(_page(spark, html, kind="calendar_grid_html")).first()
    assert (r.event, r.reference_period) == ("Pesquisa X", dt.date(2025, 3, 1))


def test_all_zero_months_dropped(spark):
    rows = [("estado", "A", dt.date(2025, 1, 1), 0), ("estado", "B", dt.date(2025, 1, 1), 3),
            ("estado", "A", dt.date(2025, 2, 1), 0), ("estado", "B", dt.date(2025, 2, 1), 0)]
    df = spark.createDataFrame(rows, "region string, offence string, period date, count long")
    kept = O.drop_all_zero_periods(df).collect()
    assert sorted((r.offence, r.period.month, r["count"]) for r in kept) == [("A", 1, 0), ("B", 1, 3)]


def test_previous_month_freshness_compares_years(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 1),), (dt.date(2023, 12, 1),)], "p date")
    got = [r.f for r in df.select(R.fresh_previous_month("p", "2025-01-15").alias("f")).collect()]
    assert got == [True, False]


def test_direction_zero_rules(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (-1.0,), (None,)], "x double")
    r = df.select(TX.direction("x", zero="flat").alias("f"), TX.direction("x", zero="up").alias("u"),
                  TX.direction("x", zero="down").alias("d")).collect()
    assert [x.f for x in r] == ["flat", "up", "down", None]
    assert [x.u for x in r][0] == "up" and [x.d for x in r][0] == "down"


def test_percent_with_decimal_comma_and_en_dash(spark):
    # a made-up page for the test
    html = ('<div class="page-content blog-content"><p>Defasagem média de –1,5% no diesel e +2,25% na gasolina.</p>'
            '<p>Diesel: média de R$0,25/L</p><p>Gasolina: média de R$0,10/L</p></div>')
    r = P.extract_gap_pages(_page(spark, html)).first()
    assert (r.diesel_pct, r.gasolina_pct) == (-1.5, 2.25)


def test_reference_suffix_cut_from_titles(spark):
    df = spark.createDataFrame([("Pesquisa mensal 29 - Outubro 2020",), ("Sondagem X - Março/2025",),
                                ("Sem sufixo",)], "t string")
    got = [r.e for r in df.select(P.split_reference_suffix("t").alias("e")).collect()]
    assert got == ["Pesquisa mensal 29", "Sondagem X", "Sem sufixo"]


def test_outer_calendar_join_keeps_complete_rows(spark):
    cal = spark.createDataFrame([("a", "e1", dt.date(2025, 1, 2)), ("a", "nope", dt.date(2025, 1, 3))],
                                "source string, event string, release_date date")
    cat = spark.createDataFrame([("a:1", "a", "e1"), ("a:2", "a", "e2")], "indicator_id string, source string, "
                                                                           "event string")
    for how in ("left", "right", "full_outer"):
        got = sorted(r.indicator_id for r in R.calendar_catalog_outer(cal, cat, how).collect())
        assert got == ["a:1"]
