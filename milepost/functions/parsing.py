"""Parse trimmed strings into typed values. All parsers return null for invalid input instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    length,
    lit,
    regexp_replace,
    replace,
    when,
)

from milepost.functions.binding import let

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_DAY_FIRST_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
_TIME_PATTERN = r"\A(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"
# Stricter than Spark's casts, which also accept "1d", "NaN" and "Infinity".
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` or ``d/M/yyyy`` format."""
    iso_date = when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(_DAY_FIRST_DATE_PATTERN),
        regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1"),
    )
    return iso_date.try_cast("date")


def parse_time(text: Column) -> Column:
    """Normalize an ``H:m:s`` time of day to an ``HH:mm:ss`` string, without time zone conversion."""
    padded = when(length(text) == 8, text).otherwise(
        regexp_replace(text, r"\b(\d)\b", "0$1")
    )
    return when(text.rlike(_TIME_PATTERN), padded)


def parse_count(text: Column) -> Column:
    """Parse a number as an int, truncating toward zero. Return null on overflow or for a decimal comma."""
    # Casts round, which would carry a long run of nines up to the next integer. An int has only ten
    # digits, so a twelfth nine is always part of the fraction and can safely be replaced with zero.
    without_carry = replace(text, lit("9" * 12), lit("9" * 11 + "0"))
    truncated = call_function(
        "div", _parse_number(without_carry, "decimal(38,28)"), lit(1)
    ).try_cast("int")
    return when(text.rlike(r"\A\d{1,9}\z"), text.try_cast("int")).otherwise(truncated)


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse a number with a decimal comma or point, rounding half away from zero. Return null on overflow."""
    return _parse_number(replace(text, lit(","), lit(".")), decimal_type)


def _parse_number(text: Column, decimal_type: str) -> Column:
    # The let binding also stops codegen from putting all of a record's cleaning logic in one method,
    # which would be too large for the JVM to JIT-compile and would run at half the speed.
    return let(text, _sanitize_number).try_cast(decimal_type)


def _sanitize_number(text: Column) -> Column:
    # Check the magnitude as a double first, because rescaling "1e-999999999" as a decimal hangs.
    magnitude = F.abs(text.try_cast("double"))
    no_exponent = ~text.contains("e") & ~text.contains("E")
    return when(
        text.rlike(_NUMBER_PATTERN),
        when(no_exponent, text)
        .when(magnitude < 1e-30, "0")
        .when(magnitude < 1e30, text),
    )
