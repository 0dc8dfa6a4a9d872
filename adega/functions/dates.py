"""Date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def date_parts(date: Column | str, names: tuple[str, str, str] = ("year", "month", "day")) -> list[Column]:
    """Year, month and day of month of a date, as ints (NULL for a NULL date)."""
    col = F.col(date) if isinstance(date, str) else date
    return [
        F.year(col).alias(names[0]),
        F.month(col).alias(names[1]),
        F.dayofmonth(col).alias(names[2]),
    ]


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int"))


def lag_days(extracted_at: Column | str, sale_date: Column | str) -> Column:
    """Whole days from the sale date to the UTC date of its extraction."""
    sale = F.col(sale_date) if isinstance(sale_date, str) else sale_date
    return F.datediff(utc_date(extracted_at), sale)


def month_index(date: Column | str) -> Column:
    """Months since year 0, so differences count calendar months."""
    col = F.col(date) if isinstance(date, str) else date
    return F.year(col) * 12 + F.month(col) - 1
