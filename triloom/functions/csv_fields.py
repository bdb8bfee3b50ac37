"""Column functions for parsing single-line CSV records in the two supported input dialects.

*Plain* lines are split on every comma and quotes are treated as literal text. In *quoted* lines a field either
contains no quotes or is fully enclosed in double quotes, with commas allowed and inner quotes escaped by doubling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from triloom.functions.numbers import parse_decimal
from triloom.functions.text import strip_byte_order_mark, empty_as_null

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def as_declared(text: Column, field: StructField) -> Column:
    """Cast text to the field's type and name. Doubles are parsed strictly; empty or invalid text becomes null."""
    value = (
        parse_decimal(text)
        if isinstance(field.dataType, DoubleType)
        else empty_as_null(text)
    )
    return value.try_cast(field.dataType).alias(field.name)


def fields_by_position(fields: Column, schema: StructType) -> list[Column]:
    """Map a string array to the schema's columns by position. Missing fields are null; extra fields are ignored."""
    return [
        as_declared(F.get(fields, index), field) for index, field in enumerate(schema)
    ]


def count_unquoted_fields(line: Column) -> Column:
    """Count the fields in a line, treating every comma as a delimiter, even inside quotes."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def split_quoted_fields(line: Column) -> Column:
    """Split a quoted line into fields, preserving their quotes. Return null for an empty or malformed line."""
    line = strip_byte_order_mark(line)
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(
            is_well_formed,
            F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")),
        )
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a `split_quoted_fields` element and unescape its inner quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
