"""Entry points for nearest-neighbour search. They give the same result but are optimised for different inputs.

If a side is expected to be small, its size is checked first. If it is too large, the general join is used instead.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.vectors import is_float32_exact
from triloom.operators.neighbours import blocked, copies, partitioned, scans
from triloom.operators.neighbours.rule import Rule
from triloom.operators.neighbours.selection import select_nearest
from triloom.operators.neighbours.tasks import ASIDE
from triloom.sources.storage import checkpoint


def search(queries: DataFrame, points: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Find each query's nearest neighbours, for any number of queries and points."""
    query_count, max_k = queries.agg(
        F.count("*"), F.coalesce(F.max("k"), F.lit(1))
    ).first()
    points = checkpoint(copies.drop_redundant_points(points, rule, max_k))
    queries, duplicate_queries = copies.split_duplicate_queries(
        queries, query_count, points, rule
    )
    candidates = partitioned.find_candidates(queries, query_count, points, rule)
    if duplicate_queries is not None:
        candidates = candidates.unionByName(
            copies.search_duplicate_queries(duplicate_queries, points, rule)
        )
    return select_nearest(candidates, rule, max_k)


def search_in_blocks(
    queries: DataFrame, points: DataFrame, rule: Rule = Rule()
) -> DataFrame:
    """Like `search`, but for high-dimensional vectors where spatial partitioning would prune nothing.

    Vectors are shuffled as floats if the cast is lossless. Distances are always computed in double precision.
    """
    features = F.col("features")
    all_fit_float32 = F.bool_and(is_float32_exact(features))
    max_k, queries_fit_float32 = queries.agg(
        F.coalesce(F.max("k"), F.lit(1)), all_fit_float32
    ).first()
    if queries_fit_float32 and points.agg(all_fit_float32).first()[0]:
        queries, points = (
            df.withColumn("features", features.cast("array<float>"))
            for df in (queries, points)
        )
    points = checkpoint(copies.drop_redundant_points(points, rule, max_k))
    return select_nearest(blocked.find_candidates(queries, points, rule), rule, max_k)


def search_few_queries(
    queries: DataFrame, points: DataFrame, rule: Rule = Rule(), per: str | None = None
) -> DataFrame:
    """Find the neighbours of a small set of queries in a single pass over any number of points.

    If ``per`` is given, ``points`` is grouped by that column and every query is searched in each group.
    """
    query_table = scans.collect_if_broadcastable(queries)
    if query_table is not None:
        return scans.scan_points(query_table, queries, points, rule, per)
    if per is None:
        return search(queries, points, rule)
    # Every query must be searched in every group, so partitioning cannot help. Scan once per query chunk.
    results = (
        checkpoint(scans.scan_points(chunk, queries, points, rule, per))
        for chunk in scans.collect_in_chunks(queries)
    )
    return reduce(DataFrame.union, results)


def search_parsed(
    queries: DataFrame,
    parsed_df: DataFrame,
    aside: Column,
    columns: Sequence[str],
    per: str | None = None,
) -> scans.Scan:
    """Like `search_few_queries`, but over the ``columns`` of parsed rows that are too expensive to read twice.

    Rows with null ``features`` are not points. The same pass keeps their ``aside`` values and counts the points.
    """
    parsed_df = parsed_df.select(
        *columns, F.when(F.col("features").isNull(), aside).alias(ASIDE)
    )
    query_table = scans.collect_if_broadcastable(queries)
    if query_table is not None:
        return scans.scan_parsed_rows(query_table, queries, parsed_df, Rule(), per)
    parsed_df = checkpoint(parsed_df)
    points = parsed_df.filter(F.col("features").isNotNull()).drop(ASIDE)
    return scans.Scan(
        search_few_queries(queries, points, per=per),
        parsed_df.select(F.col(ASIDE).alias("aside")).dropna(),
        points.groupBy(*[per] if per else []).agg(F.count("*").alias("point_count")),
    )


def search_few_points(
    queries: DataFrame, points: DataFrame, rule: Rule = Rule()
) -> DataFrame:
    """Find the neighbours of any number of queries in a small set of points, without a shuffle."""
    point_table = scans.collect_if_broadcastable(points)
    return (
        search(queries, points, rule)
        if point_table is None
        else scans.scan_queries(point_table, queries, points, rule)
    )
