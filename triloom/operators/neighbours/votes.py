"""Unweighted majority voting over labelled neighbours."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def majority_label(votes_col: str = "votes", label_col: str = "label") -> Column:
    """Return an aggregate that selects the most-voted label, or the smallest on a tie. Expects one row per label."""
    return F.min(F.struct(-F.col(votes_col), label_col))[label_col]


def tally_votes(neighbours: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``votes`` per group and ``label``, with their ``nearest_distance`` and ``radius`` (maximum distance)."""
    return neighbours.groupBy(*keys, "label").agg(
        F.count("*").cast("int").alias("votes"),
        F.min("distance").alias("nearest_distance"),
        F.max("distance").alias("radius"),
    )


def majority_vote(neighbours: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``predicted_label``, its ``votes``, total ``voters``, ``nearest_distance`` and ``radius``.

    Search results are already partitioned by query, so no shuffle is needed when ``keys`` includes ``query_id``.
    """
    return (
        tally_votes(neighbours, keys)
        .groupBy(*keys)
        .agg(
            majority_label().alias("predicted_label"),
            F.max("votes").alias("votes"),
            F.sum("votes").cast("int").alias("voters"),
            F.min("nearest_distance").alias("nearest_distance"),
            F.max("radius").alias("radius"),
        )
    )
