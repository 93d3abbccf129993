"""Strict date and timestamp parsing, and date arithmetic independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    replace,
    substring,
    substring_index,
    trunc,
    when,
)

from orderflow.functions.basic import as_column

_YEAR = r"(?!0000)[0-9]{4}"
# Supported order date formats: M/d/yyyy H:mm and yyyy-MM-dd.
MONTH_FIRST_DATE = (
    rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR} (?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"
)
ISO_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_LOOSE_DATE = r"\A([0-9]{1,2})[/.]([0-9]{1,2})[/.]([0-9]{4}|[0-9]{2})(?: |\z)"

# Timestamp format used by the console and audit logs.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_LOG_TIME = (
    rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def parse_order_date(text: Column | str) -> Column:
    """Parse an order date, returning null unless the entire string is a valid date in a supported format."""
    text = as_column(text)
    year = substring(substring_index(text, "/", -1), 1, 4)
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_first = when(text.rlike(MONTH_FIRST_DATE), concat_ws("-", year, month_and_day))
    return year_first.when(text.rlike(ISO_DATE), text).try_cast("date")


def infer_order_date(
    text: Column | str, year: Column | str, month: Column | str
) -> Column:
    """Parse an ambiguous date using the expected year and month, returning null if no valid date matches.

    Day and month may appear in either order, separated by slashes or dots, followed by a two- or four-digit year.
    """
    first, second, parsed_year = (
        regexp_extract(text, _LOOSE_DATE, group).try_cast("int") for group in (1, 2, 3)
    )
    year, month = as_column(year), as_column(month)
    day = when(first == month, second).when(second == month, first)
    year_matches = year.between(1000, 9999) & parsed_year.isin(year, year % 100)
    return when(
        year_matches, format_string("%d-%d-%d", year, month, day).try_cast("date")
    )


def parse_log_time(text: Column | str) -> Column:
    """Parse a ``timestamp_ntz``, returning null unless the entire string is a valid ``yyyy-MM-dd HH:mm:ss``."""
    text = as_column(text)
    return when(text.rlike(_LOG_TIME), text.try_cast("timestamp_ntz"))


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds elapsed between two ``timestamp_ntz`` values as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
