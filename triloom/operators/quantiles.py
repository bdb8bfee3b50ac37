"""Exact quantiles of groups of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.operators.joins import lookup_join
from triloom.operators.ordering import SlicedWindow
from triloom.sources.storage import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def exact_quantiles(
    df: DataFrame, key: str, value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's ``value_count`` and a linearly interpolated quantile per probability, ignoring null values.

    Spark's ``percentile`` holds a group's distinct values in one task's memory. This aggregates to value
    counts first and ranks them in slices, so neither duplicate values nor hot keys overload a single task.
    """
    return _quantiles_from_counts(
        value_counts(df, key, value_col), key, value_col, probabilities
    )


def value_counts(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Count the rows per key and non-null value as ``copies``, and checkpoint the result."""
    return checkpoint(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(F.count("*").alias("copies"))
    )


def _quantiles_from_counts(
    counts: DataFrame, key: str, value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    window = SlicedWindow([key], [value_col])
    ranked = window.with_sums(
        window.slice(counts), {"_through": "copies"}, totals={"value_count": "copies"}
    )

    def interpolate_quantile(probability: float) -> Column:
        position = (F.col("value_count") - 1) * probability
        lower = F.min(F.when(F.col("_through") > F.floor(position), F.col(value_col)))
        upper = F.min(F.when(F.col("_through") > F.ceil(position), F.col(value_col)))
        return lower + (position - F.floor(position)) * (upper - lower)

    quantiles = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.groupBy(key, "value_count").agg(*quantiles)


def mark_outliers(
    df: DataFrame,
    key: str,
    value_col: str,
    tolerance: float,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Add each key's `QUARTILES` and an outlier flag, ``side``. Rows with a null key are dropped.

    ``side`` is ``low`` or ``high`` for a value more than ``tolerance`` beyond an IQR fence, otherwise null.
    Pass ``counts`` to derive the quartiles from precomputed `value_counts`.
    """
    counts = value_counts(df, key, value_col) if counts is None else counts
    quartiles = checkpoint(
        _quantiles_from_counts(counts, key, value_col, QUARTILES).drop("value_count")
    )
    q1, q3 = F.col("q1"), F.col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    is_low = F.col(value_col) < q1 - margin - tolerance
    is_high = F.col(value_col) > q3 + margin + tolerance
    return lookup_join(df, quartiles, key, "inner").withColumn(
        "side", F.when(is_low, "low").when(is_high, "high")
    )
