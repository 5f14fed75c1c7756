"""Helpers for dates, weeks and file name dates. Weeks run Monday to Sunday and are identified by their end date."""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_make_timestamp_ntz,
    try_to_date,
    weekday,
    when,
)

from cityvane.functions.columns import as_column
from cityvane.functions.text import INTEGER_PATTERN, all_match_patterns, matches_pattern

# Date format used in daily and weekly file names.
FILE_DATE_FORMAT = "yyyy_MM_dd"
_LAST_FILE_DATE = r"^.*([0-9]{4}_[0-9]{2}_[0-9]{2})"

_YEAR_FROM_1900 = r" *+0{0,5}+(?:19|[2-9][0-9])[0-9]{2} *+"


def _try_make_date(
    year: Column | str, month: Column | str, day: Column | str
) -> Column:
    zero = lit(0)
    return try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def date_from_parts(
    year: Column | str, month: Column | str, day: Column | str
) -> Column:
    """Build a date from integer columns; return null if it is invalid or outside the years 1900 to 9999."""
    return when(as_column(year).between(1900, 9999), _try_make_date(year, month, day))


def date_from_string_parts(year: str, month: str, day: str) -> Column:
    """Build a date from string columns, with the same validation as `date_from_parts`."""
    parts = [year, month, day]
    parsed_date = _try_make_date(*(col(part).try_cast("int") for part in parts))
    return when(
        all_match_patterns(parts, [_YEAR_FROM_1900, INTEGER_PATTERN, INTEGER_PATTERN]),
        parsed_date,
    )


def parse_date_strict(text: Column | str, date_format: str) -> Column:
    """Parse a valid date that exactly matches a numeric ``date_format`` such as ``dd/MM/yyyy``, else return null."""
    pattern = re.sub("[yMd]", "[0-9]", date_format.replace("yyyy", "(?!0000)yyyy"))
    return when(matches_pattern(text, pattern), try_to_date(text, date_format))


def week_end(day: Column | str) -> Column:
    """Return the Sunday ending the week that contains ``day``."""
    return date_add(day, 6 - weekday(day))


def is_weekend(day: Column | str) -> Column:
    """Return whether ``day`` is a Saturday or a Sunday."""
    return weekday(day) >= 5


def trailing_dates(day: Column | str, num_days: int = 7) -> Column:
    """Return an array of the ``num_days`` dates up to and including ``day``, oldest first."""
    return array(*(date_sub(day, offset) for offset in reversed(range(num_days))))


def file_stamp(day: Column | str) -> Column:
    """Format ``day`` as ``yyyy_MM_dd`` for use in file names."""
    return replace(as_column(day).cast("string"), lit("-"), lit("_"))


def extract_date_from_path(path: Column | str) -> Column:
    """Extract the date from a file name, falling back to the parent directory name."""
    date_str = regexp_extract(substring_index(path, "/", -2), _LAST_FILE_DATE, 1)
    return try_to_date(date_str, FILE_DATE_FORMAT)


def format_file_date(day: date) -> str:
    """Format a Python date for use in file names, like `file_stamp`."""
    return day.isoformat().replace("-", "_")


def extract_date_from_name(name: str) -> date | None:
    """Extract the date from one file or directory name. Python counterpart of `extract_date_from_path`."""
    match = re.match(_LAST_FILE_DATE, name)
    try:
        return date.fromisoformat(match[1].replace("_", "-")) if match else None
    except ValueError:
        return None


def last_sunday(day: date) -> date:
    """Return the latest Sunday on or before ``day``, which identifies the batch for that run date."""
    return day - timedelta(days=day.isoweekday() % 7)


def get_weekly_load_date(day: date) -> date:
    """Return the load date (the following Monday) for the week containing ``day``."""
    return day + timedelta(days=7 - day.weekday())


def get_previous_week_dates(run_date: date) -> list[date]:
    """Return the seven dates before ``run_date``, oldest first."""
    return [run_date + timedelta(days=offset) for offset in range(-7, 0)]
