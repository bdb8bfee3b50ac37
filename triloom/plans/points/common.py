"""Shared helpers that validate and prepare points and queries for k-NN search."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.vectors import is_valid_vector

DIMENSIONS = 6
DEFAULT_K = 3


def filter_valid_points(
    points: DataFrame, dimensions: int | None = DIMENSIONS
) -> DataFrame:
    """Keep points, labelled or not, whose feature vector is finite and has length ``dimensions`` (if set)."""
    return points.filter(is_valid_vector("features", dimensions)).select(
        "point_id", "features", "label"
    )


def filter_labelled(points: DataFrame) -> DataFrame:
    """Keep points with a non-null label."""
    return points.filter(F.col("label").isNotNull())


def is_valid_query(dimensions: int | None = DIMENSIONS) -> Column:
    """Return a predicate that is true when the feature vector is valid and ``k`` is null or at least 1."""
    return is_valid_vector("features", dimensions) & (
        F.coalesce("k", F.lit(DEFAULT_K)) >= 1
    )


def filter_valid_queries(
    queries: DataFrame, dimensions: int | None = DIMENSIONS
) -> DataFrame:
    """Keep valid queries, filling a null ``k`` with `DEFAULT_K`."""
    valid_queries = queries.filter(is_valid_query(dimensions))
    return valid_queries.select("query_id", "k", "features").fillna(DEFAULT_K, "k")


def as_queries(points: DataFrame, k: int, *columns: Column | str) -> DataFrame:
    """Convert each point to a query for ``k`` neighbours, including any extra ``columns``."""
    return points.select(
        F.col("point_id").alias("query_id"), F.lit(k).alias("k"), "features", *columns
    )
