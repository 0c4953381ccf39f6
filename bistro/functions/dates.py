"""Date and time column expressions.

Spark runs in ANSI mode, where ``to_date`` throws on bad text; every parse here goes through the
``try_*`` forms so a bad value becomes null and the next format in a list can be tried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bistro.functions.text import strip

# Order-date formats of the marketplace export, tried in this order.
MARKET_DATE_FORMATS = ("MM-dd-yy", "M/d/yyyy", "MM/dd/yyyy")
# Order-date formats of the e-commerce export once it has been opened and re-saved.
STORE_DATE_FORMATS = ("MM/dd/yyyy", "M/d/yyyy", "yyyy-MM-dd")
# Catalogue 'date added': full English month name, day, comma, four-digit year.
CATALOGUE_DATE_FORMAT = "MMMM d, yyyy"
# Sales lines' order timestamp.
ORDER_LINE_TS_FORMAT = "M/d/yyyy H:mm"

# Three-letter English month and weekday names, in calendar order.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
WEEKDAY_ABBREVIATIONS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, formats: Sequence[str], strip_first: bool = False) -> Column:
    """The date read by the first format that reads the whole text and names a real date."""
    text = strip(c) if strip_first else _col(c)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def parse_timestamp(c: str | Column, fmt: str, strip_first: bool = False) -> Column:
    """Text to a timestamp without time zone, null when the text does not read as ``fmt``.

    ``try_to_timestamp`` only serves as the validity guard: it yields a zoned value, while the
    wall-clock value comes from ``to_timestamp_ntz`` so no zone shift can happen.
    """
    text = strip(c) if strip_first else _col(c)
    return F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))


def parse_timestamp_any(c: str | Column, formats: Sequence[str]) -> Column:
    """Timestamp from the first matching format; a date-only format gives midnight."""
    return F.coalesce(*[parse_timestamp(c, fmt) for fmt in formats])


def weekday_monday0(c: str | Column) -> Column:
    """Day of the week with Monday 0 .. Sunday 6."""
    return F.weekday(_col(c))


def date_parts(prefix: str, c: str | Column) -> dict[str, Column]:
    """Year, month, day, weekday (Monday 0) and quarter, keyed ``{prefix}_YEAR`` and so on."""
    col = _col(c)
    return {
        f"{prefix}_YEAR": F.year(col),
        f"{prefix}_MONTH": F.month(col),
        f"{prefix}_DAY": F.dayofmonth(col),
        f"{prefix}_DAYOFWEEK": weekday_monday0(col),
        f"{prefix}_QUARTER": F.quarter(col),
    }


def partition_keys(c: str | Column) -> dict[str, Column]:
    """Integer year ``anio`` and two-digit text month ``mes`` ('01'..'12') of a date."""
    col = _col(c)
    return {"anio": F.year(col), "mes": F.date_format(col, "MM")}


def month_name(month_number: str | Column) -> Column:
    """Three-letter English month name of a month number 1..12."""
    names = F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS])
    return F.try_element_at(names, _col(month_number).cast("int"))


def weekday_name(weekday_number: str | Column) -> Column:
    """Three-letter English weekday name of a Monday-0 weekday number."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_ABBREVIATIONS])
    return F.try_element_at(names, _col(weekday_number).cast("int") + 1)


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (floor), not midnights crossed, whatever
    the session's time zone."""
    return F.date_part(F.lit("DAY"), _col(end).cast("timestamp_ntz") - _col(start).cast("timestamp_ntz")).cast("int")
