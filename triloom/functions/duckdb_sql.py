"""DuckDB SQL equivalents of the column functions, used in the reference queries that jobs are tested against."""

WHITE_SPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def finite_or_null(value: str) -> str:
    """Build SQL that returns the value if it is finite, otherwise null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def parse_decimal(text: str) -> str:
    """Build SQL that parses a finite ASCII decimal as a double, returning null for invalid input."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    number = finite_or_null(f"try_cast(trim({text}) AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {number} END)"


def normalize_timestamp(text: str) -> str:
    """Build SQL that replaces ``T`` with a space and removes ``Z`` in a timestamp string."""
    return f"replace(replace({text}, 'T', ' '), 'Z', '')"


def time(text: str) -> str:
    """Build SQL that parses a timestamp string, returning null for invalid input."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?"
    normalized = normalize_timestamp(text)
    return f"(CASE WHEN regexp_full_match({normalized}, '{pattern}') THEN try_cast({normalized} AS TIMESTAMP) END)"


def squared_distance(left: str, right: str) -> str:
    """Build SQL for the squared Euclidean distance between two lists, summed in index order."""
    squared_diffs = f"list_transform(list_zip({left}, {right}), lambda x: (x[1] - x[2]) * (x[1] - x[2]))"
    return f"list_reduce({squared_diffs}, lambda total, square: total + square)"
