"""Calendar columns derived from a sale date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The eight fixed holiday dates of the curated fact, as (month, day):
# New Year's Day, Valentine's Day, Independence Day, Halloween, Nov 28
# (fixed, not Thanksgiving's moving date), Christmas Eve, Christmas Day, New Year's Eve.
FIXED_HOLIDAYS = [(1, 1), (2, 14), (7, 4), (10, 31), (11, 28), (12, 24), (12, 25), (12, 31)]

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def days_since_midnight_utc(ts: Column, day: Column) -> Column:
    """Whole days from midnight UTC of `day` to `ts`, rounded down."""
    micros = F.unix_micros(ts) - F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def is_fixed_holiday(date_col: Column) -> Column:
    """True on the eight fixed holiday dates of every year, else False (never NULL for a date)."""
    md = F.month(date_col) * 100 + F.dayofmonth(date_col)
    return F.coalesce(md.isin([m * 100 + d for m, d in FIXED_HOLIDAYS]), F.lit(False))


def week_start(date_col: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(F.next_day(date_col, "Mon"), 7)


def month_start(date_col: Column) -> Column:
    return F.trunc(date_col, "month")


def add_calendar(df: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Adds sale_year, sale_month, day_of_week (1 = Sunday), day_of_year, is_weekend, is_holiday.

    Columns that are there already stay, so that rows sorted by month count as sorted.
    """
    d = F.col(date_col)
    parts = {"sale_year": F.year(d).cast("long"), "sale_month": F.month(d).cast("long"),
             "day_of_week": F.dayofweek(d).cast("long"), "day_of_year": F.dayofyear(d).cast("long"),
             "is_weekend": F.dayofweek(d).isin(1, 7), "is_holiday": is_fixed_holiday(d)}
    return df.withColumns({name: part for name, part in parts.items() if name not in df.columns})


def date_range_filter(date_col: str, start, end) -> Column:
    """Inclusive date range predicate; either bound may be None."""
    c = F.col(date_col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (c <= F.lit(end).cast("date"))
    return cond
