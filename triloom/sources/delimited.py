"""Readers for folders of CSV files with a header and one record per line.

Large files are split across tasks. LF and CRLF line endings are supported. Malformed lines never fail a read.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from triloom.functions.csv_fields import (
    as_declared,
    fields_by_position,
    split_quoted_fields,
    unquote,
)
from triloom.functions.text import strip_carriage_return
from triloom.operators.filters import filter_without_pushdown
from triloom.operators.joins import lookup_join
from triloom.sources import storage
from triloom.sources.landing import LANDED_FILE, read_manifest

# Spark's CSV source skips headers correctly even when a file is split. Setting the separator and quote to LF,
# which can't occur within a line, disables field parsing so that data lines are returned intact.
BODY_LINE_OPTIONS = {"header": "true", "sep": "\n", "quote": "\n", "lineSep": "\n"}


def _file_key(files: DataFrame) -> Column:
    return F.col(
        LANDED_FILE if LANDED_FILE in files.columns else "_metadata.file_path"
    ).alias("file_key")


def _open(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame | None]:
    """Return the data lines and landing manifest. Other folders have no manifest, so lines include ``file_name``."""
    storage.require_path(spark, folder, "input folder")
    raw_lines = (
        spark.read.schema("line string").options(**BODY_LINE_OPTIONS).csv(folder)
    )
    columns = _file_key(raw_lines), strip_carriage_return(raw_lines.line).alias("line")
    if LANDED_FILE in raw_lines.columns:
        return raw_lines.select(*columns), read_manifest(
            spark, folder
        ).withColumnRenamed(LANDED_FILE, "file_key")
    return raw_lines.select(*columns, "_metadata.file_name"), None


def _header_lines(spark: SparkSession, folder: str) -> DataFrame:
    raw_lines = spark.read.text(folder, lineSep="\n")
    first_splits = raw_lines.filter(
        (F.col("_metadata.file_block_start") == 0)
        & raw_lines.value.rlike(r"[^\x00-\x20]")
    )
    indexed_lines = first_splits.select(
        _file_key(raw_lines), "value", F.monotonically_increasing_id().alias("position")
    )
    return indexed_lines.groupBy("file_key").agg(
        F.min_by("value", "position").alias("header")
    )


def read_by_position(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read ``file_name`` and the schema's columns by position, splitting on every comma and ignoring header names."""
    lines, manifest = _open(spark, folder)
    if manifest is not None:
        lines = lookup_join(lines, manifest.drop("header"), "file_key")
    records = lines.select("file_name", F.split("line", ",").alias("fields"))
    return records.select("file_name", *fields_by_position(records.fields, schema))


def read_by_name(
    spark: SparkSession, folder: str, columns: Mapping[str, StructField]
) -> DataFrame:
    """Read ``file_name`` and the requested columns from quoted CSV files, resolving names against each file's header.

    Spark's built-in reader would apply one file's column order to all files. ``columns`` maps header names to
    output fields. If a header lacks a column, that column is null and ``has_all_columns`` is false for the file.
    Malformed lines and files with a malformed header are skipped.
    """
    lines, manifest = _open(spark, folder)
    headers = (
        storage.checkpoint(_header_lines(spark, folder))
        if manifest is None
        else manifest
    )
    headers = headers.withColumn(
        "fields", split_quoted_fields(strip_carriage_return(F.col("header")))
    )
    valid_headers = headers.filter(F.col("fields").isNotNull()).withColumn(
        "names", F.transform("fields", unquote)
    )
    positions = F.array(
        *[F.array_position("names", name).cast("int") - 1 for name in columns]
    )
    layouts = valid_headers.withColumn("positions", positions).drop(
        "header", "fields", "names"
    )

    records = lookup_join(lines, layouts, "file_key", "inner").withColumn(
        "fields", split_quoted_fields(lines.line)
    )
    raw_values = filter_without_pushdown(records, records.fields.isNotNull()).select(
        "file_name",
        (F.array_min("positions") >= 0).alias("has_all_columns"),
        *[
            unquote(F.get("fields", F.col("positions")[index])).alias(field.name)
            for index, field in enumerate(columns.values())
        ],
    )
    typed_columns = [
        as_declared(raw_values[field.name], field) for field in columns.values()
    ]
    return raw_values.select("file_name", *typed_columns, "has_all_columns")


def text_column(name: str) -> StructField:
    """Return a string field for use with `read_by_name`."""
    return StructField(name, StringType())
