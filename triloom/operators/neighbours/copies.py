"""Deduplicate vectors before the k-NN join, since spatial partitioning cannot fix the skew that duplicates cause."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.operators import hot_keys
from triloom.operators.joins import lookup_join
from triloom.operators.neighbours import scans
from triloom.operators.neighbours.rule import Rule, passthrough_columns
from triloom.operators.neighbours.selection import LARGE_K_THRESHOLD
from triloom.operators.ranking import top_k_per_group
from triloom.sources.storage import checkpoint


def _dedup_columns(rule: Rule) -> list[str]:
    return ["features", "fold"] if rule.exclude == "fold" else ["features"]


def _fingerprint(columns: list[str]) -> dict[str, Column]:
    """Build a 128-bit hash key from the columns, since arrays of doubles are slow to sort and join on."""
    return {f"_fingerprint{seed}": F.xxhash64(F.lit(seed), *columns) for seed in (0, 1)}


def drop_redundant_points(points: DataFrame, rule: Rule, max_k: int) -> DataFrame:
    """Drop duplicates of a vector that can never be selected as a neighbour under the rule's tie-breaking."""
    collapse_ties = rule.ties == "collapse"
    max_copies = (1 if collapse_ties else max_k) + (rule.exclude == "self")
    if max_copies > LARGE_K_THRESHOLD:
        return points
    hash_columns = _fingerprint(_dedup_columns(rule))
    order = F.desc("point_id") if collapse_ties else F.asc("point_id")
    return top_k_per_group(
        points.withColumns(hash_columns), list(hash_columns), [order], max_copies
    ).select(*points.columns)


def split_duplicate_queries(
    queries: DataFrame, query_count: int, points: DataFrame, rule: Rule
) -> tuple[DataFrame, DataFrame | None]:
    """Split queries into those to search individually and hot-key duplicates (None if there are no hot keys)."""
    key_columns = [*_dedup_columns(rule), "k"]
    hot_hashes = query_count > hot_keys.ROWS_PER_TASK and hot_keys.find_hot_keys(
        queries, key_columns
    )
    if not hot_hashes:
        return queries, None
    flagged = queries.withColumn(
        "_repeated", hot_keys.key_hash(key_columns).isin(list(hot_hashes))
    )
    if rule.exclude == "self":
        # The few duplicates that remain in the points must each exclude themselves, so their results differ.
        duplicate_ids = flagged.filter("_repeated").select(
            "query_id", F.lit(True).alias("_is_point")
        )
        matched_ids = checkpoint(
            duplicate_ids.join(
                points.selectExpr("point_id AS query_id"), "query_id", "left_semi"
            )
        )
        flagged = lookup_join(flagged, matched_ids, "query_id").withColumn(
            "_repeated", F.expr("_repeated AND _is_point IS NULL")
        )
    return flagged.filter("NOT _repeated").select(*queries.columns), flagged.filter(
        "_repeated"
    ).select(*queries.columns)


def search_duplicate_queries(
    duplicate_queries: DataFrame, points: DataFrame, rule: Rule
) -> DataFrame:
    """Search once per distinct query and join the neighbours back to all of its duplicates.

    Assumes that none of the queries is itself in ``points``. The number of distinct queries is at most the
    number of hot keys, which bounds the broadcast size.
    """
    key_columns = [*_dedup_columns(rule), "k"]
    join_key = F.struct(
        *[column.alias(name) for name, column in _fingerprint(key_columns).items()]
    )
    distinct_queries = duplicate_queries.select(
        join_key.alias("query_id"), *key_columns
    ).distinct()
    if rule.exclude == "self":
        rule = replace(rule, exclude=None)
    neighbours = scans.scan_points(
        distinct_queries.toArrow(), distinct_queries, points, rule
    )
    keyed_neighbours = checkpoint(
        neighbours.drop("k").withColumnRenamed("query_id", "_question")
    )
    keyed_queries = duplicate_queries.select(
        *passthrough_columns(duplicate_queries.columns), join_key.alias("_question")
    )
    return lookup_join(keyed_queries, keyed_neighbours, "_question", "inner").drop(
        "_question"
    )
