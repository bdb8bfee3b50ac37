"""Filters on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Apply ``df.where(condition)`` without predicate pushdown, for conditions on newly parsed columns.

    The optimizer pushes a filter below a projection by inlining the projected expressions, which re-parses
    every row for each column reference. It doesn't push the filter through a generator.
    """
    return (
        df.withColumn("_keep", F.explode(F.array(condition)))
        .filter("_keep")
        .drop("_keep")
    )
