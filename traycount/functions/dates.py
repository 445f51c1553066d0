"""Lenient date parsing: try several text layouts per row, bad text becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts the attendance feeds send, tried in this order.
FEED_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy", "M/d/yyyy H:mm", "M/d/yyyy H:mm:ss")
# Layouts the claims export sends, tried in this order.
CLAIM_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yyyy")


def parse_date(col: Column | str, formats: tuple[str, ...] = FEED_DATE_FORMATS) -> Column:
    """First layout that parses wins; junk, empty text and null give null.

    ``try_to_date`` keeps ANSI mode from failing the job on bad rows.  The time
    part of ``M/d/yyyy H:mm`` style values is dropped.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def iso_date_text(col: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def week_start(col: Column | str) -> Column:
    """The Monday on or before a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("week", c).cast("date")
