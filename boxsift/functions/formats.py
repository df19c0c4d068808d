"""Format counts, durations, rates and metrics as compact strings using native Spark expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    call_function,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    isnan,
    length,
    lit,
    lpad,
    map_keys,
    pmod,
    regexp_replace,
    replace,
    rint,
    substring_index,
    transform,
    try_divide,
    when,
)

SI_PREFIXES = ("", "k", "M", "G", "T", "P", "E", "Z", "Y")

# Thresholds for keeping three digits (two, one or no decimals). Each is the value at which rounding would add a digit.
TWO_DECIMALS_BELOW = 9.995
ONE_DECIMAL_BELOW = 99.95
NEXT_PREFIX_FROM = 999.5


def format_decimal(value: Column, pattern: Column | str) -> Column:
    """Format ``value`` with a pattern such as ``0.00``. Unlike ``format_string``, this rounds half to even."""
    return call_function("format_number", value, lit(pattern))


def pad_left(text: Column, width: int) -> Column:
    """Left-pad ``text`` with spaces to at least ``width`` characters, without truncating."""
    return lpad(text, greatest(length(text), lit(width)), " ")


def si_text(value: Column, divisor: int = 1000) -> Column:
    """Format ``value`` with three digits and an SI prefix, e.g. ``9.99k``, ``10.0k``, ``100k``, ``1.00M``."""
    quotients = [value.cast("double")]
    for _ in SI_PREFIXES[1:]:
        quotients.append(quotients[-1] / divisor)
    prefix_index = sum(
        (F.abs(quotient) >= NEXT_PREFIX_FROM).cast("int") for quotient in quotients[:-1]
    )
    scaled = get(array(*quotients), prefix_index)
    pattern = (
        when(prefix_index == len(SI_PREFIXES) - 1, "0.0")
        .when(F.abs(scaled) < TWO_DECIMALS_BELOW, "0.00")
        .when(F.abs(scaled) < ONE_DECIMAL_BELOW, "0.0")
        .otherwise("0")
    )
    return concat(
        format_decimal(scaled, pattern), get(lit(list(SI_PREFIXES)), prefix_index)
    )


def clock_text(seconds: Column) -> Column:
    """Format a duration in whole seconds as ``MM:SS``, or as ``H:MM:SS`` if it is an hour or longer."""
    total_secs = seconds.try_cast("bigint")
    hours = when(total_secs.between(0, 3599), "").otherwise(
        concat(floor(total_secs / 3600), lit(":"))
    )
    minutes, secs = (
        lpad(part.cast("string"), 2, "0")
        for part in (floor(pmod(total_secs, 3600) / 60), pmod(total_secs, 60))
    )
    return concat(hours, minutes, lit(":"), secs)


def rate_text(rate: Column, unit: str, si: bool = True) -> Column:
    """Format a rate as ``<unit>/s``, or as ``s/<unit>`` if below one per second. Null and 0 are shown as ``?``."""
    is_slow = (rate > 0) & (rate < 1)
    display_rate = when(is_slow, try_divide(lit(1), rate)).when(rate != 0, rate)
    formatted = (
        si_text(display_rate)
        if si
        else pad_left(format_decimal(display_rate, "0.00"), 5)
    )
    return concat(
        coalesce(formatted, lit("?")), when(is_slow, f"s/{unit}").otherwise(f"{unit}/s")
    )


def count_text(value: Column) -> Column:
    """Format a count, omitting the decimals for integer values, e.g. ``231``, ``2.25``."""
    is_integer = (value == rint(value)) & (F.abs(value) < 2**53)
    return when(is_integer, value.try_cast("bigint").cast("string")).otherwise(
        value.cast("string")
    )


def metric_text(value: Column) -> Column:
    """Format a double with three significant digits, or at full precision if rounding would not shorten it."""
    # Java rounds ties half up for integer-valued doubles, but half to even for integer types.
    int_value = value.try_cast("bigint")
    scientific = when(
        (int_value == value) & (int_value != 0), format_decimal(int_value, "0.##E0")
    ).otherwise(format_decimal(value, "0.##E0"))
    exponent = substring_index(scientific, "E", -1).try_cast("int")
    fixed_point = regexp_replace(
        format_decimal(scientific.try_cast("double"), "0.######"), "^-0", "-"
    )
    with_exponent = replace(
        scientific, lit("E"), when(exponent > 0, "e+").otherwise("e")
    )
    compact = when(exponent.between(-4, 2), fixed_point).otherwise(with_exponent)
    # The cast only uses scientific notation for values whose full decimal form could not be the shorter one.
    full_precision = value.cast("string")
    return (
        when(value.isNull(), "None")
        .when(isnan(value), "nan")
        .when(value == math.inf, "inf")
        .when(value == -math.inf, "-inf")
        .when(
            full_precision.contains("E") | (length(compact) < length(full_precision)),
            compact,
        )
        .otherwise(full_precision)
    )


def metrics_text(metrics: Column) -> Column:
    """Format a map of doubles as ``key=value, ...``, sorted by key."""
    entries = transform(
        array_sort(map_keys(metrics)),
        lambda key: concat(key, lit("="), metric_text(metrics[key])),
    )
    return array_join(entries, ", ")
