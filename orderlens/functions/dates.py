"""Calendar helpers on Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_text(date_col: Column | str) -> Column:
    """yyyy-MM text of a date; null for a null date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def month_start(month: Column | str) -> Column:
    """First day of a yyyy-MM month as a date."""
    c = F.col(month) if isinstance(month, str) else month
    return F.to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd")


def shift_month(month: Column | str, months: Column | int) -> Column:
    """A yyyy-MM month moved by a number of calendar months, as yyyy-MM."""
    m = months if isinstance(months, Column) else F.lit(months)
    return month_text(F.add_months(month_start(month), m))


def months_between_labels(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from one yyyy-MM month to another."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (
        (F.substring(a, 1, 4).cast("int") - F.substring(b, 1, 4).cast("int")) * 12
        + F.substring(a, 6, 2).cast("int")
        - F.substring(b, 6, 2).cast("int")
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_midnight(date_col: Column | str, plus_days: int = 0) -> Column:
    """The instant of UTC midnight starting a date (optionally some days later)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.timestamp_seconds((F.unix_date(c) + plus_days).cast("long") * 86400)
