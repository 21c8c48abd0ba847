"""Parse typed values from dirty text.

Invalid input becomes null. These functions never raise errors and don't depend on the session time
zone or ANSI mode.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Accepted formats: dd/MM/yyyy HH:mm, ISO 8601 and plain decimal numbers. Spark's casts are more
# lenient, so input is validated against these patterns before casting.
FEED_TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d\z"
ISO_TIME_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?)? *\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# A number with this many digits cannot overflow even a 32-bit float.
FLOAT_DIGITS = 38

# Accepted boolean strings, in lower case.
TRUE_STRINGS = ("t", "true", "y", "yes", "1")
FALSE_STRINGS = ("f", "false", "n", "no", "0")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null so they don't propagate into sums."""
    return F.when(F.abs(number) <= sys.float_info.max, as_column(number))


def digits_only(text: Column | str, precision: str = "double") -> Column:
    """Parse only the ASCII digits of ``text`` as one number, rounded to ``precision`` (``double`` or ``float``).

    This handles ``1,250 MW`` but also turns ``12.5`` into 125 and ``-7`` into 7. Returns null on
    overflow.
    """
    digits = F.regexp_replace(text, "[^0-9]+", "")
    number = F.when(
        as_column(text).rlike("[0-9]"), digits.try_cast(precision).cast("double")
    )
    return F.when(F.octet_length(text) <= FLOAT_DIGITS, number).otherwise(
        finite(number)
    )


def decimal_number(text: Column | str) -> Column:
    """Parse a decimal string as a double. Values such as ``NaN``, ``1,250`` and ``12 MW`` become null."""
    text = as_column(text)
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_fixed_point(text: Column | str, decimal_type: DecimalType) -> Column:
    """Parse a decimal string as an exact decimal, rounding half away from zero."""
    text = as_column(text)
    magnitude = F.abs(decimal_number(text))
    # Skip the decimal cast for extreme exponents, because it would expand all their digits.
    return F.when(
        magnitude < 10.0 ** -(decimal_type.scale + 1), F.lit(0).cast(decimal_type)
    ).when(
        magnitude <= 10.0 ** (decimal_type.precision - decimal_type.scale),
        text.try_cast(decimal_type),
    )


def truncate_to_int(number: Column | str) -> Column:
    """Truncate a number toward zero, returning null on 32-bit overflow."""
    return as_column(number).try_cast("int")


def whole_number(text: Column | str) -> Column:
    """Parse a decimal string and truncate it toward zero, returning null on 32-bit overflow."""
    text = as_column(text)
    # A double would round a long fraction such as .99999999999999999999 up to the next integer.
    truncated = F.when(
        F.octet_length(text) > 15, F.regexp_replace(text, r"\.\d++ *+\z", ".0")
    ).otherwise(text)
    return F.when(
        text.rlike(DECIMAL_PATTERN), truncate_to_int(truncated.try_cast("double"))
    )


def flag(text: Column | str) -> Column:
    """Parse a boolean, ignoring case and surrounding spaces."""
    text = as_column(text)
    true_pattern, false_pattern = (
        rf"(?i)\A *(?:{'|'.join(words)}) *\z" for words in (TRUE_STRINGS, FALSE_STRINGS)
    )
    return F.when(text.rlike(true_pattern), True).when(text.rlike(false_pattern), False)


def feed_time(text: Column | str) -> Column:
    """Parse a timestamp in strict ``dd/MM/yyyy HH:mm`` format."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(
        text.rlike(FEED_TIME_PATTERN),
        F.concat(iso_date, text.substr(11, 6)).try_cast("timestamp_ntz"),
    )


def iso_time(text: Column | str) -> Column:
    """Parse an ISO 8601 date or timestamp and convert it to UTC. Values without an offset are treated as UTC."""
    trimmed = F.trim(text)
    local_time = trimmed.try_cast("timestamp_ntz")
    offset = F.substring(trimmed, -6, 6)
    has_offset = (F.octet_length(trimmed) > len("yyyy-MM-ddTHH:mm:ss")) & F.substring(
        trimmed, -6, 1
    ).isin("+", "-")
    utc_time = F.when(
        has_offset, F.convert_timezone(offset, F.lit("UTC"), local_time)
    ).otherwise(local_time)
    return F.when(as_column(text).rlike(ISO_TIME_PATTERN), utc_time)
