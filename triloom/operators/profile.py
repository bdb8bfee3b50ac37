"""Column-level data profiling across multiple tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from triloom.functions.numbers import sum_or_zero
from triloom.sources.tables import create_literal_table


def _cast_to_string(field: StructField) -> Column:
    # Adding 0 normalizes -0.0 to 0.0; they are numerically equal but cast to different strings.
    value = (
        F.col(field.name) + 0.0
        if isinstance(field.dataType, DoubleType)
        else F.col(field.name)
    )
    return value.cast("string")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, type, row count, non-null count and exact distinct count of each table's columns.

    All columns are unpivoted into one aggregation by value, so each table is scanned once regardless of its width.
    """
    column_keys = ["table_name", "column_position"]
    unpivoted = [
        table.select(
            F.lit(name).alias("table_name"),
            F.posexplode(F.array(*map(_cast_to_string, table.schema))),
        )
        for name, table in tables.items()
    ]
    counts = (
        reduce(DataFrame.union, unpivoted)
        .groupBy("table_name", (F.col("pos") + 1).alias("column_position"), "col")
        .count()
        .groupBy(*column_keys)
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero(F.when(F.col("col").isNotNull(), F.col("count"))).alias(
                "filled_count"
            ),
            F.count("col").alias("distinct_count"),
        )
    )
    metadata = create_literal_table(
        counts.sparkSession,
        [
            (name, field.name, position, field.dataType.simpleString())
            for name, table in tables.items()
            for position, field in enumerate(table.schema, start=1)
        ],
        "table_name string, column_name string, column_position int, data_type string",
    )
    return (
        metadata.join(counts, column_keys, "left")
        .select(*metadata.columns, *counts.columns[2:])
        .fillna(0)
    )
