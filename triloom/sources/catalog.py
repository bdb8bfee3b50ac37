"""Register folders of CSV files as catalog tables and run SQL scripts against them."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from triloom.functions.numbers import DECIMAL_PATTERN
from triloom.sources import storage
from triloom.sources.delimited import BODY_LINE_OPTIONS

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
    )


def _column_sql(position: int, field: StructField) -> str:
    raw_sql = f"get(fields, {position})"
    if isinstance(field.dataType, DoubleType):
        cast_sql = f"try_cast({raw_sql} AS double)"
        pattern = _quote_literal(rf"\A *+{DECIMAL_PATTERN} *+\z")
        value_sql = f"if({raw_sql} RLIKE {pattern} AND abs({cast_sql}) < double('Infinity'), {cast_sql}, NULL)"
    else:
        value_sql = f"nullif({raw_sql}, '')"
    return f"{value_sql} AS {_quote_identifier(field.name)}"


def create_external_tables(
    spark: SparkSession,
    database: str,
    location: str,
    tables: Mapping[str, tuple[str, StructType]],
    file_format: str,
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Create a database of external tables, set it as the current database, and return the tables by name.

    ``tables`` maps each table name to its folder and schema. Existing external tables only have their location
    updated. Dropping a table does not delete its files. Raises ValueError if a name belongs to another table type.
    """
    table_options = {**(options or {}), "recursiveFileLookup": "true"}
    options_sql = ", ".join(
        f"{name} {_quote_literal(value)}" for name, value in table_options.items()
    )
    database_location = _quote_literal(storage.qualify_path(spark, location))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {database_location}"
    )
    for name, (folder, schema) in tables.items():
        storage.require_path(spark, folder, f"folder of table {name}")
        table = _qualified_name(database, name)
        path = _quote_literal(storage.qualify_path(spark, folder))
        if _exists_as(spark, table, "EXTERNAL"):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {path}")
        else:
            spark.sql(
                f"CREATE TABLE {table} ({schema.toDDL()}) USING {file_format} OPTIONS ({options_sql}) LOCATION {path}"
            )
    spark.sql(f"USE {_quote_identifier(database)}")
    return {name: spark.table(_qualified_name(database, name)) for name in tables}


def create_csv_database(
    spark: SparkSession,
    database: str,
    location: str,
    tables: Mapping[str, tuple[str, StructType]],
) -> None:
    """Make folders of dirty CSV files queryable in place and set the current database.

    ``<name>_lines`` is an external table over the raw lines. ``<name>`` is a view that parses them into the
    declared schema exactly as `read_by_position` does.
    """
    missing_views = [
        name
        for name in tables
        if not _exists_as(spark, _qualified_name(database, name), "VIEW")
    ]
    raw_tables = {
        f"{name}_lines": (folder, StructType.fromDDL("line string"))
        for name, (folder, _) in tables.items()
    }
    create_external_tables(
        spark, database, location, raw_tables, "csv", BODY_LINE_OPTIONS
    )
    for name in missing_views:
        columns_sql = ", ".join(
            _column_sql(position, field)
            for position, field in enumerate(tables[name][1])
        )
        spark.sql(rf"""
            CREATE VIEW {_qualified_name(database, name)} AS
            SELECT {columns_sql}
            FROM (
                SELECT split(if(endswith(line, '\r'), left(line, length(line) - 1), line), ',') AS fields
                FROM {_qualified_name(database, name + "_lines")}
            )
            """)


def _qualified_name(database: str, name: str) -> str:
    return f"{_quote_identifier(database)}.{_quote_identifier(name)}"


def _exists_as(spark: SparkSession, table: str, expected_type: str) -> bool:
    if not spark.catalog.tableExists(table):
        return False
    if (actual_type := spark.catalog.getTable(table).tableType) != expected_type:
        raise ValueError(
            f"{table} exists as {actual_type}, not as {expected_type}; choose another database"
        )
    return True


def split_statements(script: str) -> list[str]:
    """Split a SQL script into statements, ignoring semicolons inside quotes and comments."""
    fragments = re.findall(
        rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", script, flags=re.DOTALL
    )
    return [
        sql.strip()
        for sql in fragments
        if re.sub(_COMMENT_PATTERN, "", sql, flags=re.DOTALL).strip()
    ]


def run_script(spark: SparkSession, script: str) -> DataFrame:
    """Execute the statements in order, stopping at the first failure, and return the last result.

    Spark runs commands eagerly but evaluates queries lazily, so intermediate queries are written to the
    ``noop`` sink to force execution and surface any errors.
    """
    statements = split_statements(script)
    if not statements:
        raise ValueError("The script holds no SQL statement")
    for statement_no, statement in enumerate(statements, start=1):
        try:
            result = spark.sql(statement)
            if statement_no < len(statements) and result.columns:
                result.write.format("noop").mode("append").save()
        except Exception as error:
            error.add_note(
                f"In statement {statement_no} of {len(statements)}:\n{statement}"
            )
            raise
    return result
