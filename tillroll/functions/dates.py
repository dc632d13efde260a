"""Date expressions: day-first parsing and the calendar labels of an order date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day and month with one or two digits and a four-digit year, e.g. 4/1/2021.
DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day_first(c: Column, what: str = "date", parsed: Column | None = None) -> Column:
    """Parse ``d/M/yyyy`` text to a date. Null stays null; any other text, or a
    day that does not exist such as 31/02/2024, fails the query. ``parsed`` may
    carry ``try_to_date(c, 'd/M/yyyy')`` already computed."""
    parsed = F.try_to_date(c, "d/M/yyyy") if parsed is None else parsed
    return (
        F.when(c.isNull(), F.lit(None).cast("date"))
        .when(c.rlike(DAY_FIRST) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"not a day-first {what}: '"), c, F.lit("'"))))
    )


def parse_iso_date(c: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text; null for any other text or an impossible day."""
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def month_label(d: Column) -> Column:
    """English three-letter month, 'Jan' to 'Dec'."""
    return F.date_format(d, "MMM")


def weekday_label(d: Column) -> Column:
    """Full English weekday, 'Monday' to 'Sunday'."""
    return F.date_format(d, "EEEE")


def month_year_label(d: Column) -> Column:
    """Month label and four-digit year, e.g. 'Jan 2024'."""
    return F.date_format(d, "MMM yyyy")


def quarter_label(d: Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(d) >= 5


def month_key(d: Column) -> Column:
    """Year-month text, e.g. '2024-07'."""
    return F.date_format(d, "yyyy-MM")
