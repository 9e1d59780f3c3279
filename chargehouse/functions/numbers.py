"""Strict number parsing, null and NaN handling, and rounding rules for reports."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, isnan, lit, when

PADDED_DIGITS_PATTERN = " *[0-9]+ *"
PADDED_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type`. Return null unless it fully matches `pattern` and fits."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def finite(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return when(F.abs(value) < math.inf, value)


def without_nan(value: Column) -> Column:
    """Replace NaN with null so that it does not propagate through sums."""
    return when(~isnan(value), value)


def round_float_noise(value: Column, decimals: int = 6) -> Column:
    """Round off floating-point error, which varies with summation order."""
    return F.round(value, decimals)


def whole(value: Column) -> Column:
    """Round to the nearest integer, ties away from zero. Used for minutes and car counts."""
    return F.round(round_float_noise(value))


def whole_even(value: Column) -> Column:
    """Round to the nearest integer, ties to even. Used for kW and kWh."""
    return bround(round_float_noise(value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
