"""Calendar expressions: month buckets, bounds and English month labels.

All arithmetic stays in DATE and TIMESTAMP_NTZ, so no result depends on the
session time zone. Bounds are computed once on the driver as literals, which
lets Catalyst push them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(day) -> dt.date:
    d = as_date(day)
    return d.replace(day=1)


def add_months(day, months: int) -> dt.date:
    """Shift a date by whole calendar months, clamping to the month's last day."""
    d = as_date(day)
    year, month0 = divmod(d.year * 12 + d.month - 1 + months, 12)
    first_next = dt.date(year + (month0 == 11), (month0 + 1) % 12 + 1, 1)
    last_day = (first_next - dt.timedelta(days=1)).day
    return dt.date(year, month0 + 1, min(d.day, last_day))


def year_start(day) -> dt.date:
    return as_date(day).replace(month=1, day=1)


def midnight(day) -> dt.datetime:
    """Start of a day as a zone-less timestamp literal value."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day)


def ts_lit(day) -> Column:
    """A TIMESTAMP_NTZ literal at midnight of ``day``."""
    return F.lit(midnight(day)).cast("timestamp_ntz")


def date_lit(day) -> Column:
    return F.lit(as_date(day))


def month_of(col) -> Column:
    """First day of the calendar month of a date or timestamp, as DATE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def day_of(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date")


def month_year_label(col) -> Column:
    """'June 2025' style label of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMMM yyyy")


def month_name(col) -> Column:
    """'June' style label of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMMM")


def month_index(col) -> Column:
    """Months since year 0 of a date: consecutive calendar months differ by 1."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c) - 1
