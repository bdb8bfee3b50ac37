"""k-NN graph construction, outlier detection, clustering and label propagation."""

import itertools
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.operators.components import connected_components
from triloom.operators.joins import lookup_join, salted_join
from triloom.operators.neighbours import Rule, search
from triloom.operators.ranking import top_k
from triloom.plans.points.common import DEFAULT_K, as_queries, filter_labelled
from triloom.sources.storage import checkpoint, checkpoint_to_parquet

RANKING_SIZE = 20
APPROXIMATE_K = 10
# Half the search radius, as distances are squared. Little of a ball's volume lies beyond a hyperplane that far
# from its centre, so few edges are missed.
APPROXIMATE_REACH = 0.25

_LAYERS_PER_UNION = 32


def _build_knn_edges(
    source_points: DataFrame, points: DataFrame, k: int, reach: float = 1.0
) -> DataFrame:
    rule = Rule(ties="rows", exclude="self", reach=reach)
    nearest = search(
        as_queries(source_points, k), points.select("point_id", "features"), rule
    )
    return nearest.selectExpr(
        "query_id AS point_id", "place", "point_id AS neighbour_id", "distance"
    )


def neighbour_graph(points: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Build the exact k-NN graph without self-loops. Duplicate vectors count as neighbours at distance 0."""
    return _build_knn_edges(points, points, k)


def approximate_neighbour_graph(
    points: DataFrame, k: int = APPROXIMATE_K, reach: float = APPROXIMATE_REACH
) -> DataFrame:
    """Approximate `neighbour_graph` by pruning the outer search regions, which cost most and yield the fewest edges."""
    return _build_knn_edges(points, points, k, reach)


def most_isolated_points(
    points: DataFrame, k: int = DEFAULT_K, size: int = RANKING_SIZE
) -> DataFrame:
    """Return the top outliers, ranked by distance to their ``k``-th nearest neighbour."""
    kth_distances = (
        neighbour_graph(points, k)
        .filter(F.col("place") == k)
        .selectExpr("point_id", "distance AS radius")
    )
    return top_k(kth_distances, [F.desc("radius"), "point_id"], size)


def mutual_clusters(points: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Cluster points by connected component of the mutual k-NN graph. A cluster's id is its smallest point id."""
    endpoints = F.least("point_id", "neighbour_id").alias("a"), F.greatest(
        "point_id", "neighbour_id"
    ).alias("b")
    mutual_edges = (
        neighbour_graph(points, k)
        .groupBy(*endpoints)
        .count()
        .filter(F.col("count") == 2)
        .drop("count")
    )
    components = connected_components(checkpoint(mutual_edges)).withColumnRenamed(
        "node", "point_id"
    )
    members = points.select("point_id").join(components, "point_id", "left")
    members = checkpoint(
        members.withColumn("component", F.coalesce("component", "point_id"))
    )
    clusters = members.groupBy("component").agg(
        F.min("point_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return salted_join(members, clusters, "component", "inner").drop("component")


def propagate_labels(points: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Propagate labels to unlabelled points by majority vote of their labelled neighbours, until convergence.

    A point is labelled one iteration after its first neighbour is, so only the frontier (the most recently
    labelled points) votes. Edges are checkpointed once, and each iteration checkpoints only the points adjacent
    to the frontier. While these are small enough to broadcast, only their votes are shuffled.
    """
    unlabelled = points.filter(F.col("label").isNull())
    edges = checkpoint(
        _build_knn_edges(unlabelled, points, k).select("point_id", "neighbour_id")
    )
    frontier = filter_labelled(points).select("point_id", "label")
    layers = []
    for iteration in itertools.count(1):
        new_labels = (
            ballots(edges, frontier)
            .groupBy("point_id")
            .agg(F.mode("label", deterministic=True).alias("label"))
        )
        if layers:
            new_labels = checkpoint(new_labels)
            visited = reduce(DataFrame.union, layers).select("point_id")
            new_labels = new_labels.join(
                lookup_join(
                    visited, new_labels.select("point_id"), "point_id", "inner"
                ),
                "point_id",
                "left_anti",
            )
        frontier = checkpoint_to_parquet(new_labels, "labels")
        layers.append(frontier.withColumn("round_no", F.lit(iteration)))
        if frontier.isEmpty():
            break
        if len(layers) == _LAYERS_PER_UNION:
            layers = [
                checkpoint_to_parquet(
                    reduce(DataFrame.union, layers).hint("rebalance"), "labels"
                )
            ]
    propagated_labels = reduce(DataFrame.union, layers).withColumnRenamed(
        "label", "spread_label"
    )
    return unlabelled.select("point_id").join(propagated_labels, "point_id", "left")


def ballots(links: DataFrame, voters: DataFrame) -> DataFrame:
    """Return the edges whose destination is in ``voters``, with that point's label.

    The join key can be skewed, since all duplicates of a vector link to the same few points.
    """
    return lookup_join(
        links,
        voters.withColumnRenamed("point_id", "neighbour_id"),
        "neighbour_id",
        "inner",
    )
