"""Wall-clock arithmetic on `timestamp_ntz` columns.

`date_trunc` and `timestampdiff` convert through the session time zone and shift timestamps that
fall in its daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    convert_timezone,
    lit,
    replace,
    substring,
    when,
    year,
)

# Candle files use a fixed UTC offset all year; stored candles use New York local time.
FILE_ZONE = "-05:00"
MARKET_ZONE = "America/New_York"

# year.month.day hour:minute, with or without zero padding.
_FILE_TIME_PATTERN = r"^(?!0000)\d{4}\.\d\d?\.\d\d? \d\d?:\d\d?\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_of(time: Column | str) -> Column:
    """Return the wall-clock date of a timestamp."""
    return _to_column(time).cast("date")


def minute_of_day(time: Column | str) -> Column:
    """Return the minutes since midnight, from 0 to 1439."""
    return F.hour(time) * 60 + F.minute(time)


def is_at_minute(
    time: Column | str, hour: Column | int, minute: Column | int
) -> Column:
    """Check whether `time` has the given hour and minute. Out-of-range values never match."""
    return (F.minute(time) == minute) & (F.hour(time) == hour)


def minute_interval(minutes: Column | int) -> Column:
    """Convert a number of minutes to an interval."""
    return lit(minutes).cast("interval minute")


def period_start(time: Column | str, period_minutes: int = 1) -> Column:
    """Truncate `time` to the start of its `period_minutes` period, aligned to midnight."""
    minute = minute_of_day(time)
    return date_of(time).cast("timestamp_ntz") + minute_interval(
        minute - minute % period_minutes
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole wall-clock minutes from `start` to `end`."""
    return (_to_column(end) - _to_column(start)).cast("interval minute").cast("long")


def minute_number(time: Column | str) -> Column:
    """Return an increasing minute index: the wall-clock minutes since `datetime.min`."""
    return minutes_between(timestamp_ntz_literal(datetime.min), time)


def month_number(time: Column | str) -> Column:
    """Return the wall-clock month as a YYYYMM integer, such as 202307."""
    return year(time) * 100 + F.month(time)


def month_of_minute(minute_index: int) -> int:
    """Convert a `minute_number` to its `month_number`, for any year."""
    time = np.datetime64(datetime.min, "m") + minute_index
    years, month = divmod(int(time.astype("datetime64[M]").astype(int)), 12)
    return (1970 + years) * 100 + month + 1


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole wall-clock seconds from `start` to `end`, including non-trading hours."""
    return (_to_column(end) - _to_column(start)).cast("long")


def parse_file_time(date_text: Column | str, hour_text: Column | str) -> Column:
    """Parse date and hour fields as a timestamp in the file time zone, or null if invalid."""
    text = concat(date_text, lit(" "), hour_text)
    parsed = replace(text, lit("."), lit("-")).try_cast("timestamp_ntz")
    return when(text.rlike(_FILE_TIME_PATTERN), parsed)


def is_valid_file_time(date_text: Column | str, hour_text: Column | str) -> Column:
    """Check whether a file's date and hour fields parse as a valid timestamp."""
    return parse_file_time(date_text, hour_text).isNotNull()


def parse_market_time(
    date_text: Column | str,
    hour_text: Column | str,
    file_zone: str = FILE_ZONE,
    market_zone: str = MARKET_ZONE,
) -> Column:
    """Parse the fields with `parse_file_time` and convert to the market time zone."""
    return convert_timezone(
        lit(file_zone), lit(market_zone), parse_file_time(date_text, hour_text)
    )


def format_file_time_fields(
    time: Column | str, file_zone: str = FILE_ZONE, market_zone: str = MARKET_ZONE
) -> tuple[Column, Column]:
    """Format `time` as zero-padded date and hour fields in the file time zone.

    This is the inverse of `parse_market_time`, at minute precision.
    """
    text = convert_timezone(lit(market_zone), lit(file_zone), time).cast("string")
    date_text = replace(substring(text, 1, 10), lit("-"), lit("."))
    return date_text.alias("date_text"), substring(text, 12, 5).alias("hour_text")
