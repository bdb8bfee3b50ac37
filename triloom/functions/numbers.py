"""Column functions for strict numeric parsing, non-finite value handling and safe arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an ASCII decimal such as 5, 5., .5 or -1.25e+01. Possessive quantifiers reject invalid input in linear time.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal as a double, allowing surrounding spaces. Return null for any other input.

    A plain cast would also accept ``NaN``, ``Infinity``, ``12d`` and hexadecimal floats.
    """
    return F.when(
        text.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z"),
        finite_or_null(text.try_cast("double")),
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Unlike ``floor(a / b)``, this is exact beyond 2**53."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - (value % divisor < 0).cast("int")
