"""Strict parsers for integer, date and duration strings.

Spark's casts tolerate whitespace, fractional values and partial dates. These parsers reject them,
returning null instead of raising an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    last_day,
    least,
    lit,
    regexp_extract,
    substring,
    when,
)

from reelrank.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR

_SIGNED_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
_DURATION_PATTERN = (
    r"P(?=[0-9T])([0-9]{1,9}D)?(T(?=[0-9])([0-9]{1,9}H)?([0-9]{1,9}M)?([0-9]{1,9}S)?)?"
)
_SECONDS_PER_UNIT = {"D": SECONDS_PER_DAY, "H": SECONDS_PER_HOUR, "M": 60, "S": 1}


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(
    text: Column, data_type: str = "bigint", pattern: str = _SIGNED_INTEGER_PATTERN
) -> Column:
    """Parse an integer, returning null unless the text fully matches ``pattern`` and the value fits ``data_type``."""
    return when(_is_full_match(text, pattern), text.try_cast(data_type))


def parse_date_strict(text: Column) -> Column:
    """Parse a valid date in exactly ``yyyy-MM-dd`` format, returning null otherwise."""
    return when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_date_prefix(text: Column) -> Column:
    """Parse the date prefix of a timestamp string, returning null if the date is invalid."""
    return parse_date_strict(substring(text, 1, 10))


def parse_date_clamped(text: Column) -> Column:
    """Parse like :func:`parse_date_prefix`, but clamp a day past the end of the month to the month's last day."""
    month_start = substring(text, 1, 7).try_cast("date")
    unclamped_date = date_add(month_start, substring(text, 9, 2).try_cast("int") - 1)
    return when(
        _is_full_match(substring(text, 1, 10), _DATE_PATTERN),
        least(unclamped_date, last_day(month_start)),
    )


def duration_seconds(text: Column) -> Column:
    """Convert an ISO 8601 duration with integer day, hour, minute and second components to seconds."""
    component_seconds = (
        concat(lit("0"), regexp_extract(text, f"([0-9]{{1,9}}){unit}", 1)).cast(
            "bigint"
        )
        * seconds
        for unit, seconds in _SECONDS_PER_UNIT.items()
    )
    return when(_is_full_match(text, _DURATION_PATTERN), sum(component_seconds))
