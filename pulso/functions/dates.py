"""Date column functions: Portuguese month names, period codes, business days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month names, January to December, lower case with accents.
MONTHS_PT = ["janeiro", "fevereiro", "março", "abril", "maio", "junho",
             "julho", "agosto", "setembro", "outubro", "novembro", "dezembro"]

# Accented letters and their plain forms, so "março" and "marco" read alike.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
_PLAIN = "aaaaaeeeeiiiiooooouuuuc"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def fold(text) -> Column:
    """Lower case without accents."""
    return F.translate(F.lower(_c(text)), _ACCENTED, _PLAIN)


def _month_map() -> Column:
    pairs = []
    for i, name in enumerate(MONTHS_PT, start=1):
        plain = name.translate(str.maketrans(_ACCENTED, _PLAIN))
        pairs += [F.lit(plain), F.lit(i)]
    return F.create_map(*pairs)


def stripped(text) -> Column:
    """Text without white space of any kind at either end (``trim`` removes spaces only)."""
    return F.regexp_replace(_c(text), r"(?U)^\s+|\s+$", "")


def month_from_name(name) -> Column:
    """Month number of a Portuguese month name in any case, with or without accents; else NULL."""
    return F.try_element_at(_month_map(), fold(stripped((name))))


# a pattern matching one Portuguese month name (accented or not), for use inside regular expressions
MONTH_NAME_RE = "(?:" + "|".join(
    sorted({n for m in MONTHS_PT for n in (m, m.translate(str.maketrans(_ACCENTED, _PLAIN)))}, key=len, reverse=True)
) + ")"


def month_start(year, month) -> Column:
    """First day of a month; NULL for an invalid year or month."""
    y, m = _c(year).cast("int"), _c(month).cast("int")
    return F.when(y.between(1, 9999) & m.between(1, 12), F.make_date(y, m, F.lit(1)))


def parse_day_first(text) -> Column:
    """``dd/MM/yyyy`` (one- or two-digit day and month) to a date; NULL when not a valid date."""
    return F.try_to_date(stripped((text)), "d/M/yyyy")


def parse_month_year(text, sep: str = "/") -> Column:
    """``M/yyyy`` or ``MM/yyyy`` to the first day of that month; NULL when invalid."""
    return F.try_to_date(F.concat(F.lit("1" + sep), stripped((text))), f"d{sep}M{sep}yyyy")


def parse_year_month_code(text) -> Column:
    """``yyyyMM`` to the first day of that month; NULL when invalid."""
    t = stripped((text))
    return F.when(F.regexp_like(t, F.lit(r"^\d{6}$")), F.try_to_date(t, "yyyyMM"))


def weekday(d) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(_c(d))


def add_business_days(d, n: int) -> Column:
    """``d`` plus ``n`` (> 0) business days, Monday to Friday, no holidays.

    A weekend start counts from the Friday before it.
    """
    d = _c(d)
    wd = weekday(d)
    k = F.least(wd, F.lit(4)) + F.lit(n)
    return F.date_add(d, (F.floor(k / 5) * 7 + k % 5 - wd).cast("int"))


def business_days(start, end) -> Column:
    """Array of weekdays from ``start`` to ``end`` inclusive."""
    return F.filter(F.sequence(_c(start), _c(end)), lambda x: F.weekday(x) < 5)


def month_before(d) -> Column:
    """First day of the calendar month before ``d``'s month (January gives December of the year before)."""
    return F.add_months(F.trunc(_c(d), "month"), -1)
