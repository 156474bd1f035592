"""Helpers for ``yyyyMMdd`` date strings, local timestamps, ages and month indices."""

from calendar import monthrange
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dayofmonth,
    floor,
    format_string,
    length,
    lit,
    make_date,
    monthname,
    replace,
    substring,
    trim,
    when,
)

from careloom.functions.codes import is_blank

MIN_DATE = date(1900, 1, 1)
MAX_DATE = date(9999, 12, 31)


def parse_date(date_col: Column | str, blank: date | None = None) -> Column:
    """Parse a ``yyyyMMdd`` string, returning null if it is invalid or earlier than 1900.

    The source compares dates as strings, so blank sorts before every date and null matches none.
    Where that matters, pass ``blank`` as the date to substitute for blank strings.
    """
    digits = trim(date_col)
    # An eight-character string that casts to an eight-digit integer must be all digits. A plain
    # cast is much cheaper than parsing with a date pattern.
    is_well_formed = (length(digits) == 8) & (digits.try_cast("int") >= 19000101)
    parts = (substring(digits, 1, 4), substring(digits, 5, 2), substring(digits, 7, 2))
    parsed = when(is_well_formed, concat_ws("-", *parts).try_cast("date"))
    return parsed if blank is None else parsed.when(digits == "", day_literal(blank))


def format_date(day: Column) -> Column:
    """Format a date as a ``yyyyMMdd`` string."""
    return replace(day.cast("string"), lit("-"), lit(""))


def may_be_date_between(
    date_col: str, start_date: date | None, end_date: date | None
) -> Column:
    """Prefilter date strings to an inclusive range, keeping all valid matches and few other values.

    Valid date strings sort chronologically. The first predicate uses the raw column to allow
    partition pruning and row group skipping, so only rows in the range need to be parsed.
    """
    lower = f"{start_date or MIN_DATE:%Y%m%d}"
    upper = f"{end_date or MAX_DATE:%Y%m%d}"
    raw = col(date_col)
    may_be_in_range = ((raw >= lower) & (raw < f"{upper}~")) | raw.startswith(" ")
    return may_be_in_range & trim(raw).between(lower, upper)


def parse_date_bound(date_col: Column | str, default: date) -> Column:
    """Parse a date range bound, using ``default`` as the open bound if it is missing or invalid."""
    return coalesce(parse_date(date_col), day_literal(default))


def parse_date_or_entry_date(
    date_col: str, created_at_col: str = "create_timestamp"
) -> Column:
    """Parse a date string, falling back to the row's creation date if it is blank or null."""
    is_missing = col(date_col).isNull() | is_blank(date_col)
    return when(is_missing, timestamp_to_date(created_at_col)).otherwise(
        parse_date(date_col)
    )


def timestamp_to_date(timestamp_col: str) -> Column:
    """Cast a local timestamp to a date."""
    return col(timestamp_col).cast("date")


def day_literal(day: date) -> Column:
    """Return a date literal."""
    return lit(day.isoformat()).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, which is unaffected by time zone settings."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def get_year_bounds(year: int) -> tuple[date, date]:
    """Return the first and last day of a year."""
    return date(year, 1, 1), date(year, 12, 31)


def subtract_months(day: date, months: int) -> date:
    """Subtract months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


def is_in_date_range(timestamp_col: str, start_date: date, end_date: date) -> Column:
    """Return true if a timestamp is in an inclusive date range, comparing the raw column."""
    start = timestamp_literal(datetime.combine(start_date, time.min))
    end = timestamp_literal(datetime.combine(end_date + timedelta(days=1), time.min))
    return (col(timestamp_col) >= start) & (col(timestamp_col) < end)


def age_on(birth_date: Column, day: Column) -> Column:
    """Return age in whole years on a date. A 29 February birthday is 1 March in non-leap years."""

    def to_yyyymmdd(value: Column) -> Column:
        return F.year(value) * 10000 + F.month(value) * 100 + dayofmonth(value)

    return floor((to_yyyymmdd(day) - to_yyyymmdd(birth_date)) / 10000).cast("int")


def month_index(day: Column) -> Column:
    """Convert a date to a month index, in which consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(index: Column) -> Column:
    """Convert a month index to the first day of that month."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))


def format_month(day: Column) -> Column:
    """Format a date as a ``yyyy-MM`` string."""
    return substring(day.cast("string"), 1, 7)


def format_display_time(day: Column, time_col: Column) -> Column:
    """A day and ``HHmm`` text shown like ``Jan  5 2018  9:30AM``; null if the time is not valid."""
    hour = substring(time_col, 1, 2).try_cast("int")
    formatted = format_string(
        "%s %2d %d %2d:%s%s",
        monthname(day),
        dayofmonth(day),
        F.year(day),
        (hour + 11) % 12 + 1,
        substring(time_col, 3, 2),
        when(hour < 12, "AM").otherwise("PM"),
    )
    return when(
        day.isNotNull() & time_col.rlike(r"\A([01][0-9]|2[0-3])[0-5][0-9]\z"), formatted
    )
