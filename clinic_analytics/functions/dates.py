"""Calendar expressions used by the reports.

All of them work on ``date`` and ``timestamp_ntz`` values, so results do not
depend on the session time zone.  A report date ``as_of`` is passed in as a
Python date and becomes a literal, which Catalyst folds into constants before
the scan, so the filters below reach the Parquet reader.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date the hospital extract was taken; reports default to it.
REPORT_DATE = dt.date(2026, 7, 1)


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return REPORT_DATE
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, months: int) -> dt.date:
    """Shift by calendar months, clamping to the last day of the month."""
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def previous_month(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The previous calendar month as a half-open range [start, end)."""
    end = month_start(as_of)
    return month_start(end - dt.timedelta(days=1)), end


def ts_literal(d: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal (midnight for a date).

    Built from text: a Python datetime would become a zoned timestamp and
    shift with the session time zone when compared with wall-clock values.
    """
    if not isinstance(d, dt.datetime):
        d = dt.datetime(d.year, d.month, d.day)
    return F.lit(d.isoformat(sep=" ")).cast("timestamp_ntz")


def month_of(ts: Column) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")


def week_of_month(ts: Column) -> Column:
    """(day of month - 1) div 7 + 1, in 1..5."""
    return (F.floor((F.dayofmonth(ts) - 1) / 7) + 1).cast("int")


def completed_years(birth: Column, on: Column) -> Column:
    """Whole years from ``birth`` to ``on``, as a birthday count.

    Someone born on 29 February turns one year older on 1 March in common
    years.  Null when either side is null.
    """
    on_d = F.to_date(on)
    birth_d = F.to_date(birth)
    before_birthday = (F.month(on_d) < F.month(birth_d)) | (
        (F.month(on_d) == F.month(birth_d)) & (F.dayofmonth(on_d) < F.dayofmonth(birth_d))
    )
    return (F.year(on_d) - F.year(birth_d) - F.when(before_birthday, 1).otherwise(0)).cast("int")
