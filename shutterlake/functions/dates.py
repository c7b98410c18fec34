"""UTC date and time helpers, and parsers for blog post and EXIF timestamps."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    floor,
    format_string,
    get,
    lit,
    lpad,
    make_date,
    pmod,
    regexp_extract,
    split,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from shutterlake.functions.text import WHITE_SPACE

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Russian month names, January to December, in the genitive case used in long-form dates.
RUSSIAN_MONTHS = (
    "января",
    "февраля",
    "марта",
    "апреля",
    "мая",
    "июня",
    "июля",
    "августа",
    "сентября",
    "октября",
    "ноября",
    "декабря",
)

_YEAR = r"(?!0000)\d{4}"
_FIELD = r"\d{1,2}"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def floor_timestamp(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length ``seconds``."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded down."""
    micros = unix_micros(end) - unix_micros(start)
    return call_function(
        "div", micros - pmod(micros, MICROS_PER_SECOND), lit(MICROS_PER_SECOND)
    )


def year_start(year: Column | str) -> Column:
    """Return the timestamp of midnight UTC on January 1 of ``year``."""
    epoch_days = unix_date(make_date(year, lit(1), lit(1)))
    return timestamp_seconds(epoch_days.cast("long") * SECONDS_PER_DAY)


def format_year(year: Column) -> Column:
    """Zero-pad a year to four digits, preserving nulls."""
    return when(year.isNotNull(), format_string("%04d", year))


def parse_capture_time(text: Column) -> Column:
    """Parse an EXIF capture time as UTC. Return null unless the entire string is a valid time in a supported format.

    The supported formats are ``Y-M-D`` or ``Y:M:D`` followed by `` H:M:S``, ``TH:M:S`` or ``TH:M:SZ``, and
    ``Y-M-D`` followed by ``TH:MZ``.
    """
    time_pattern = f"{_FIELD}:{_FIELD}:{_FIELD}"
    second_precision = rf"{_YEAR}([-:]){_FIELD}\1{_FIELD}(?:{WHITE_SPACE}+{time_pattern}|[Tt]{time_pattern}[Zz]?)"
    minute_precision = rf"{_YEAR}-{_FIELD}-{_FIELD}[Tt]{_FIELD}:{_FIELD}[Zz]"
    fields = split(text, r"\D+")
    year, month, day, hour, minute, second = (get(fields, index) for index in range(6))
    return when(
        text.rlike(rf"\A(?:{second_precision}|{minute_precision})\z"),
        _make_utc_timestamp(year, month, day, hour, minute, second),
    )


def parse_post_date(text: Column, months: Sequence[str] = RUSSIAN_MONTHS) -> Column:
    """Read ``2015-03-05T14:30:09Z`` or ``5 марта 2015, 14:30[:09]`` as UTC; anything else is null.

    In the written form, words after the year and anything after a second comma are ignored.
    """
    iso_pattern = rf"\A{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
    long_pattern = (
        rf"\A0*({_FIELD}) ({'|'.join(map(re.escape, months))}) ({_YEAR})(?: [^,]*)?,"
        rf"{WHITE_SPACE}*({_FIELD}):({_FIELD})(?::({_FIELD}))?{WHITE_SPACE}*(?:,|\z)"
    )
    day, month_name, year, hour, minute, second = (
        regexp_extract(text, long_pattern, group) for group in range(1, 7)
    )
    month = find_in_set(month_name, lit(",".join(months)))
    return when(text.rlike(iso_pattern), text.try_cast("timestamp_ltz")).when(
        text.rlike(long_pattern),
        _make_utc_timestamp(year, month, day, hour, minute, second),
    )


def _make_utc_timestamp(
    year: Column,
    month: Column,
    day: Column,
    hour: Column,
    minute: Column,
    second: Column,
) -> Column:
    """Build a UTC timestamp from its fields, or null if they are invalid. ``second`` may be an empty string."""
    text = concat(
        concat_ws("-", year, month.cast("string"), day),
        lit("T"),
        concat_ws(":", hour, minute, lpad(second, 2, "0")),
        lit("Z"),
    )
    return text.try_cast("timestamp_ltz")
