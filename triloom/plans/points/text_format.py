"""Parsers for the text formats of training points (``f0,...,f5,label``) and queries (``K,f0,...,f5``).

Tokens may be padded with ASCII whitespace, and extra tokens are ignored. An empty token is treated as an
error, since skipping it would shift the label into the features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.text import trim_white_space
from triloom.functions.vectors import is_valid_vector
from triloom.operators.filters import filter_without_pushdown
from triloom.plans.points.common import DIMENSIONS

HEADER_PREFIX = "feature_0"

# Within this character set, only decimal numbers cast successfully. Listing each digit matches faster than a range.
_NUMBER_PATTERN = r"[0123456789.eE+\- \t\n\x0b\f\r]++"


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _tokenize(lines: DataFrame, offset: int, dimensions: int) -> DataFrame:
    """Add ``tokens`` and parse the features starting at ``offset`` into ``numbers``. Nulls mark malformed values."""
    is_well_formed = F.col("line").rlike(
        r"\A"
        + "[^,]*+," * offset
        + ",".join([_NUMBER_PATTERN] * dimensions)
        + r"(?:,|\z)"
    )
    numbers = F.slice("tokens", offset + 1, dimensions).try_cast("array<double>")
    tokenized = lines.withColumn("tokens", F.split("line", ",", dimensions + 2))
    return tokenized.withColumn("numbers", F.when(is_well_formed, numbers))


def parse_training_lines(lines: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Add ``status``, plus ``features`` and ``label`` for valid lines. Blank lines and headers are dropped."""
    data_lines = lines.filter(
        _is_non_blank(lines.line) & ~lines.line.startswith(HEADER_PREFIX)
    )
    label = trim_white_space(F.get("tokens", dimensions))
    status = (
        F.when(F.size("tokens") <= dimensions, "short")
        .when(~is_valid_vector("numbers"), "bad_number")
        .when(F.col("label") == "", "no_label")
        .otherwise("ok")
    )
    parsed = (
        _tokenize(data_lines, 0, dimensions)
        .withColumn("label", label)
        .withColumn("status", status)
    )
    return parsed.select(
        *lines.columns,
        "status",
        _null_unless_ok("numbers", "features"),
        _null_unless_ok("label", "label")
    )


def parse_query_lines(lines: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Add ``status``, plus ``k`` and ``features`` for valid lines."""
    k = F.regexp_extract("line", r"\A\s*+([+-]?[0-9]++)\s*+,", 1).try_cast("int")
    status = (
        F.when(F.size("tokens") <= dimensions, "short")
        .when(F.col("k").isNull() | (F.col("k") < 1), "bad_k")
        .when(~is_valid_vector("numbers"), "bad_number")
        .otherwise("ok")
    )
    parsed = (
        _tokenize(lines, 1, dimensions).withColumn("k", k).withColumn("status", status)
    )
    return parsed.select(
        *lines.columns,
        "status",
        _null_unless_ok("k", "k"),
        _null_unless_ok("numbers", "features")
    )


def _null_unless_ok(column: str, alias: str) -> Column:
    return F.when(F.col("status") == "ok", F.col(column)).alias(alias)


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines whose status is ``ok``."""
    return filter_without_pushdown(parsed, parsed.status == "ok")


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation, with their text and status."""
    return filter_without_pushdown(parsed, parsed.status != "ok").drop(
        "k", "features", "label"
    )


def find_invalid_training_lines(
    lines: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the invalid training lines. A regex pre-filter proves most lines valid, so they are not parsed."""
    is_known_valid = lines.line.rlike(
        r"\A" + r"-?+\d{1,99}+(?:\.\d*+)?+," * dimensions + r"[^\s,]"
    )
    return filter_invalid_lines(
        parse_training_lines(lines.filter(~is_known_valid), dimensions)
    )


def parse_first_line_queries(
    parameter_files: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Parse the first line of each file's ``content`` as that file's query."""
    first_lines = parameter_files.withColumn(
        "line", F.substring_index("content", "\n", 1)
    ).drop("content")
    return parse_query_lines(first_lines, dimensions)


def parse_all_line_queries(
    parameter_files: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Parse every non-blank line of each file's ``content`` as a separate query, with its ``line_no``."""
    exploded = parameter_files.select(
        "file_id", F.posexplode(F.split("content", "\n")).alias("index", "line")
    )
    lines = exploded.filter(_is_non_blank(exploded.line)).selectExpr(
        "file_id", "index + 1 AS line_no", "line"
    )
    return parse_query_lines(lines, dimensions).drop("line")
