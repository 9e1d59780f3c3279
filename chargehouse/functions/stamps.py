"""Capture timestamp parsing (`yyyyMMdd-HHmmss`) and time arithmetic, always in UTC.

Every status row has a timestamp, so parsing it is the hottest expression in the library. The
string is cast to a single integer and its fields are extracted arithmetically. This is much
cheaper than a date formatter and independent of the session's time zone and parser policy.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    instr,
    last_day,
    lit,
    make_date,
    octet_length,
    pmod,
    replace,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def parse_timestamp_digits(timestamp_str: Column) -> Column:
    """Parse the timestamp's 14 digits as an integer. Malformed input gives null or a negative."""
    is_well_formed = (octet_length(timestamp_str) == 15) & (
        instr(timestamp_str, "-") == 9
    )
    # Prefix a 1 so that the cast rejects a leading sign or whitespace.
    prefixed = concat(lit("1"), replace(timestamp_str, lit("-"))).try_cast("bigint")
    return when(is_well_formed, prefixed - 10**14)


class TimestampParts:
    """Date and time of a `parse_timestamp_digits` result. `date` and `time` require `is_valid`."""

    def __init__(self, number: Column):
        year = _int_div(number, 10**10).cast("int")
        month, day, hour, minute, second = (
            (_int_div(number, 10**exponent) % 100).cast("int")
            for exponent in (8, 6, 4, 2, 0)
        )
        days_in_month = dayofmonth(last_day(make_date(year, month, lit(1))))
        in_range = (
            (year >= 1)
            & month.between(1, 12)
            & (day >= 1)
            & (hour < 24)
            & (minute < 60)
            & (second < 60)
        )
        self.is_valid = when(in_range & (day <= 28), True).when(
            in_range, day <= days_in_month
        )
        self.date = make_date(year, month, day)
        midnight = unix_date(self.date).cast("bigint") * SECONDS_PER_DAY
        self.time = timestamp_seconds(
            midnight + hour * SECONDS_PER_HOUR + minute * 60 + second
        )


def time_bucket(time: Column, seconds: int) -> Column:
    """Return the index of the `seconds`-long bucket containing `time`, from the Unix epoch."""
    return floor(unix_seconds(time) / seconds)


def date_of(time: Column) -> Column:
    return date_from_unix_date(time_bucket(time, SECONDS_PER_DAY).cast("int"))


def hour_start(time: Column) -> Column:
    return timestamp_seconds(time_bucket(time, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def hour_of_day(time: Column) -> Column:
    return pmod(time_bucket(time, SECONDS_PER_HOUR), 24).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    return unix_seconds(end) - unix_seconds(start)


def _int_div(number: Column, divisor: int) -> Column:
    return call_function("div", number, lit(divisor))
