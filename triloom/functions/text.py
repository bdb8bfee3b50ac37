"""Helpers for cleaning string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
ASCII_WHITE_SPACE = " \t\n\x0b\f\r"


def trim_white_space(text: Column | str) -> Column:
    """Trim ASCII whitespace from both ends; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing CR left by a CRLF line ending."""
    # Slice as binary to avoid the cost of counting characters.
    stripped = F.substr(line.cast("binary"), F.lit(1), F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove one leading byte order mark."""
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def full_name(
    first_name: Column | str = "first_name", last_name: Column | str = "last_name"
) -> Column:
    """Concatenate the first and last name with a space. Return null if either is null."""
    return F.concat(first_name, F.lit(" "), last_name)
