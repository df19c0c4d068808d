"""Arithmetic on counts and times. Times stay in integer microseconds until display, so differences are exact."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

MICROS_PER_SECOND = 1_000_000

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def to_micros(seconds: float) -> int:
    return round(seconds * MICROS_PER_SECOND)


def to_seconds(micros: Column) -> Column:
    return micros / MICROS_PER_SECOND


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(value) < math.inf, value)


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double, or return null. Stricter than a cast, which accepts ``1f`` or `` 1``."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))
