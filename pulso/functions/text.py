"""Column functions for report wording: numbers, signs and direction words.

Numbers are printed with ``format_number`` and a ``0.00``-style pattern:
unlike ``format_string`` it rounds like Python's ``f"{x:.2f}"`` and never
prints a NULL as text, and the pattern omits thousands separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def fixed(x, places: int = 2) -> Column:
    """``x`` with exactly ``places`` decimals (no grouping); NULL stays NULL."""
    pattern = "0" if places == 0 else "0." + "0" * places
    return F.call_function("format_number", _c(x), F.lit(pattern))


def signed(x, places: int = 2) -> Column:
    """Like :func:`fixed` with a forced ``+`` on non-negative numbers."""
    x = _c(x)
    body = fixed(x, places)
    return F.when(x.isNull(), None).when(F.startswith(body, F.lit("-")), body).otherwise(F.concat(F.lit("+"), body))


def direction(x, zero: str = "flat", up: str = "up", down: str = "down", flat: str = "flat") -> Column:
    """Direction word of a change. ``zero`` says where an exact 0 goes: 'up', 'down' or 'flat'.

    NULL gives NULL (shown as N/A, with no direction).
    """
    x = _c(x)
    zero_word = {"up": up, "down": down, "flat": flat}[zero]
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x > 0, up).when(x < 0, down).otherwise(zero_word))


def sign_class(x, zero: str = "zero") -> Column:
    """'positive', 'negative' or ``zero`` for 0 (pass 'positive'/'negative' to fold it); NULL stays NULL."""
    x = _c(x)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x > 0, "positive").when(x < 0, "negative").otherwise(zero))


def or_na(text, na: str = "N/A") -> Column:
    """Show a missing figure as ``N/A`` for that field only."""
    return F.coalesce(_c(text), F.lit(na))


def money(x, unit, places: int = 2) -> Column:
    """Signed amount with its unit, e.g. ``-R$ 1.50`` or ``+US$ 2.00``; zero gets a minus sign."""
    x = _c(x)
    unit = F.lit(unit) if isinstance(unit, str) else unit
    sign = F.when(x > 0, F.lit("+")).otherwise(F.lit("-"))
    return F.when(x.isNotNull(), F.concat(sign, unit, F.lit(" "), fixed(F.abs(x), places)))


def pct_text(x, places: int = 2) -> Column:
    """Signed percentage text, ``N/A`` when missing."""
    return or_na(F.concat(signed(x, places), F.lit("%")))


def derive_label(label, sep: str = "_") -> tuple[Column, Column]:
    """Split a grouped label into (section before the first ``sep``, the rest)."""
    label = _c(label)
    has = F.contains(label, F.lit(sep))
    section = F.when(has, F.substring_index(label, sep, 1)).otherwise(label)
    item = F.when(has, F.regexp_extract(label, r"(?s)^[^" + sep + r"]*" + sep + r"(.*)$", 1)).otherwise(label)
    return section, item


def threshold_zone(x, threshold: float = -20.0) -> Column:
    """True when a value lies below ``threshold`` (the price-adjustment zone)."""
    return _c(x) < F.lit(float(threshold))


def snap_to_zero(x, tol: float = 0.01) -> Column:
    """True when the magnitude is under ``tol``, so the label reads 0.00."""
    return F.abs(_c(x)) < F.lit(tol)
