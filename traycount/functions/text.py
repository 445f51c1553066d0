"""Text expressions: school keys, blank tests, HTML escaping, number printing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def school_key(campus: Column | str, site: Column | str) -> Column:
    """``campus + ' ' + site``; null when either part is null (``concat``, not ``concat_ws``)."""
    return F.concat(_c(campus), F.lit(" "), _c(site))


def is_blank(col: Column | str) -> Column:
    """True for null or white-space-only text."""
    c = _c(col)
    return c.isNull() | F.regexp_like(c, F.lit(r"^\s*$"))


def html_escape(col: Column | str) -> Column:
    """Escape the five HTML special characters (``&`` first)."""
    c = _c(col)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def number_text(col: Column | str) -> Column:
    """Print a number; whole values lose their ``.0`` (``301.0`` prints ``301``)."""
    c = _c(col).cast("double")
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e18))
    return F.when(whole, c.cast("long").cast("string")).otherwise(F.regexp_replace(F.format_string("%.6f", c), "0+$", ""))
