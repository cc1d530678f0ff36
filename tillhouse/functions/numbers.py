"""Exact parsing of numbers from text.

``validate_number_text`` and ``validate_amount_text`` check the syntax; the conversion functions expect their output.
Monetary amounts are rounded directly from the text, never from a double, so that ``1.005`` becomes ``1.01``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def validate_integer_text(text: Column) -> Column:
    """Return the text if it consists of ASCII digits with an optional sign, otherwise null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text)


def validate_number_text(text: Column) -> Column:
    """Return the text if it is a finite ASCII decimal with an optional sign and exponent, otherwise null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text)


def validate_amount_text(text: Column) -> Column:
    """Strip comma thousands separators, then apply ``validate_number_text``."""
    return validate_number_text(F.replace(text, F.lit(",")))


def to_decimal(number: Column, decimal_type: DecimalType) -> Column:
    """Cast numeric text to ``decimal_type``, rounding half away from zero. Return null on overflow."""
    # The decimal cast fails on extreme exponents even when the result would be zero, as in 0e99 or 1e-9999999999.
    return (
        F.when(number.try_cast("double") == 0, "0")
        .otherwise(number)
        .try_cast(decimal_type)
    )


def to_double(number: Column) -> Column:
    """Cast numeric text to the nearest double. Return null on overflow."""
    value = number.try_cast("double")
    return F.when(F.abs(value) < math.inf, value)


def is_fractional(number: Column) -> Column:
    """Check whether numeric text has a nonzero fractional part after applying its exponent."""
    mantissa = F.substring_index(F.lower(number), "e", 1)
    exponent = F.when(mantissa == number, 0).otherwise(
        F.substring_index(F.lower(number), "e", -1).try_cast("double")
    )
    decimal_point_pos = F.length(F.substring_index(mantissa, ".", 1)) + exponent
    last_nonzero_pos = F.length(F.rtrim(F.replace(mantissa, F.lit(".")), F.lit("0+-")))
    return last_nonzero_pos > F.greatest(decimal_point_pos, F.lit(0))


def to_bigint(number: Column) -> Column:
    """Cast numeric text to bigint (``007`` and ``7.0`` become 7). Return null if it is fractional or overflows."""
    return F.when(~number.rlike("[.eE]"), number.try_cast("bigint")).when(
        ~is_fractional(number),
        to_decimal(number, DecimalType(19, 0)).try_cast("bigint"),
    )
