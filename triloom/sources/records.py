"""Splittable reader for third-party CSV files whose quoted fields may contain line breaks.

Spark's multiline CSV reader assigns each file to a single task, regardless of size. This reader splits files like
plain text. A line with an odd number of quotes starts or ends a multiline record, so counting those lines per split
tells each task whether it starts inside one. Only the lines of multiline records are shuffled for reassembly.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from triloom.functions.csv_fields import as_declared, split_quoted_fields, unquote
from triloom.functions.text import strip_carriage_return
from triloom.sources import storage


def read_records(
    spark: SparkSession, path: str, columns: Mapping[str, StructField]
) -> DataFrame:
    """Read the selected columns from a CSV file or directory, matching names exactly against each file's header.

    ``columns`` maps header names to output fields. Empty fields and unparseable values become null, and
    empty lines are skipped. A missing path, a missing column or malformed quoting raises an error.
    """
    storage.require_path(spark, path, "CSV input")
    file = F.col("_metadata.file_path").alias("file")
    start = F.col("_metadata.file_block_start").alias("start")
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        file,
        start,
        F.xxhash64(file, start).alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
        (quote_count % 2).alias("odd"),
    )
    splits = _build_split_metadata(lines, list(columns), path)
    # Safe to broadcast: one small row per split, less than Spark's scheduler already holds for each.
    enriched = lines.drop("file").join(F.broadcast(splits), "split", "left")
    counted = enriched.mapInArrow(
        _make_odd_line_counter(),
        enriched.schema.toNullable().add("opens_split", "boolean"),
    )

    is_single_line = (F.col("odd") == 0) & (F.col("odd_before") % 2 == 0)
    data_lines = counted.filter(
        ~(F.col("opens_split") & (F.col("start") == 0))
        & ~(is_single_line & F.col("line").isin("", "\r"))
    )
    fragment = F.struct(
        "start",
        "row",
        "line",
        "positions",
        "file_id",
        F.shiftright("odd_before", 1).alias("record"),
    )
    classified = storage.checkpoint(
        data_lines.select(
            F.when(is_single_line, _extract_selected_fields(F.col("line"))).alias(
                "texts"
            ),
            F.when(~is_single_line, fragment).alias("piece"),
        )
    )
    reassembled = (
        classified.filter("piece IS NOT NULL")
        .select("piece.*")
        .groupBy("file_id", "record", "positions")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("start", "row", "line")))["line"],
                "\n",
            ).alias("line")
        )
    )
    records = (
        classified.filter("piece IS NULL")
        .select("texts")
        .union(reassembled.select(_extract_selected_fields(F.col("line"))))
    )
    return records.select(
        *[
            as_declared(records.texts[i], field)
            for i, field in enumerate(columns.values())
        ]
    )


def _build_split_metadata(
    lines: DataFrame, required_columns: list[str], path: str
) -> DataFrame:
    """Return each split's file ID, required column ``positions`` and count of preceding odd-quote lines."""
    file_window = Window.partitionBy("file").orderBy("start")
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_line = F.min_by("line", F.when(F.col("start") == 0, F.col("row")))
    header_names = F.transform(
        split_quoted_fields(strip_carriage_return(F.first("header").over(file_window))),
        unquote,
    )
    splits = storage.checkpoint(
        lines.groupBy("split", "file", "start")
        .agg(F.sum("odd").alias("odd"), first_line.alias("header"))
        .withColumns(
            {
                "odd_before": F.sum("odd").over(file_window) - F.col("odd"),
                "names": header_names,
            }
        )
        .withColumn("is_unclosed", F.sum("odd").over(full_file_window) % 2 == 1)
    )

    missing_expr = F.coalesce(
        F.array_except(F.lit(required_columns), "names"), F.lit(required_columns)
    ).alias("missing")
    worst_split = (
        splits.select("file", missing_expr, "is_unclosed")
        .orderBy(-F.size("missing"), F.desc("is_unclosed"))
        .first()
    )
    file, missing_columns, is_unclosed = worst_split or (path, required_columns, False)
    if missing_columns:
        raise ValueError(f"{file} lacks the columns {', '.join(missing_columns)}")
    if is_unclosed:
        raise ValueError(f"{file} ends inside a quoted field")
    positions = F.array(
        *[F.array_position("names", name).cast("int") - 1 for name in required_columns]
    )
    return splits.select(
        "split",
        F.xxhash64("file").alias("file_id"),
        "odd_before",
        positions.alias("positions"),
    )


def _make_odd_line_counter():
    """Build a ``mapInArrow`` function that turns the per-split ``odd_before`` into a per-line running count."""

    def count_odd_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split, running_count = None, 0
        for batch in filter(len, batches):
            split_ids = batch["split"].to_numpy()
            has_odd_quotes = batch["odd"].to_numpy()
            is_split_start = np.append(
                split_ids[0] != last_split, split_ids[1:] != split_ids[:-1]
            )
            prefix_counts = running_count + np.cumsum(has_odd_quotes) - has_odd_quotes
            prefix_counts -= np.maximum.accumulate(prefix_counts * is_split_start)
            last_split = split_ids[-1]
            running_count = prefix_counts[-1] + has_odd_quotes[-1]
            odd_before = pa.array(batch["odd_before"].to_numpy() + prefix_counts)
            batch = batch.set_column(
                batch.schema.get_field_index("odd_before"), "odd_before", odd_before
            )
            yield batch.append_column("opens_split", pa.array(is_split_start))

    return count_odd_lines


def _extract_selected_fields(record: Column) -> Column:
    error_message = F.concat(
        F.lit("Malformed CSV record: "), F.left(record, F.lit(200))
    )
    fields = F.coalesce(
        split_quoted_fields(strip_carriage_return(record)), F.raise_error(error_message)
    )
    # Wrap the fields in a one-element array so the record is parsed once, not once per selected column.
    return F.transform(
        F.array(fields),
        lambda values: F.transform("positions", lambda i: unquote(F.get(values, i))),
    )[0]
