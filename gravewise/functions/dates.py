"""Date parsing and date-precision handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Register date layouts, tried in this order: yyyy-MM-dd, dd.MM.yyyy,
# MM/dd/yyyy, yyyy/MM/dd.  Each needs two-digit day and month fields.
_DATE_LAYOUTS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}\.\d{2}\.\d{4}$", "dd.MM.yyyy"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
)


def parse_register_date(x) -> Column:
    """First layout that reads the whole text as a real calendar date, else null.

    The shape is checked with a regex first so that padding, trailing text and
    one-digit fields never parse; ``try_to_date`` then rejects impossible days
    such as 30 February.
    """
    s = F.col(x) if isinstance(x, str) else x
    return F.coalesce(*[
        F.when(s.rlike(rx), F.try_to_date(s, fmt)) for rx, fmt in _DATE_LAYOUTS])


def precision_bounds(d, precision) -> tuple[Column, Column]:
    """[lo, hi] interval a date of the given precision stands for.

    exact: the day itself; year: its calendar year; decade: ten years from the
    stored year; anything else or a null date: null bounds.
    """
    d = F.col(d) if isinstance(d, str) else d
    p = F.col(precision) if isinstance(precision, str) else precision
    y = F.year(d)
    lo = (F.when(d.isNull(), None)
          .when(p == "exact", d)
          .when(p.isin("year", "decade"), F.make_date(y, F.lit(1), F.lit(1))))
    hi = (F.when(d.isNull(), None)
          .when(p == "exact", d)
          .when(p == "year", F.make_date(y, F.lit(12), F.lit(31)))
          .when(p == "decade", F.make_date(y + 9, F.lit(12), F.lit(31))))
    return lo, hi


def utc_stamp(as_of) -> Column:
    """ISO-8601 UTC text of a timestamp, e.g. 2026-05-01T12:00:00Z (session in UTC)."""
    c = F.col(as_of) if isinstance(as_of, str) else as_of
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'")
