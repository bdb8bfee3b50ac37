"""Connected components by iterative graph contraction.

In each iteration, every node merges into the node with the lowest hash in its neighbourhood. This removes a
constant fraction of the nodes regardless of graph shape, so even long chains take logarithmically many
iterations, each on a smaller graph (Boegeholz, Brand and Todor, "In-database connected component analysis").
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.sources.storage import checkpoint, checkpoint_iteration

# Once the contracted graph has at most this many edges, its components are computed in a single task.
FINISH_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the edges ``a``, ``b`` with its ``component``, identified by a representative node."""
    mappings = []
    for iteration in itertools.count(1):
        mapping = checkpoint(_choose_representatives(edges, seed=iteration))
        mappings.append(mapping)
        edges = checkpoint_iteration(_contract_edges(edges, mapping), iteration)
        if edges.count() <= FINISH_EDGES:
            break

    components = _label_components_locally(edges)
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "final")
        components = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node):
        return F.xxhash64(node, F.lit(seed))

    min_hash_node = F.when(hash_node(edges.a) <= hash_node(edges.b), edges.a).otherwise(
        edges.b
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", hash_node("offer")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    without_self_loops = relabelled.filter(F.col("new_a") != F.col("new_b"))
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return without_self_loops.select(*endpoints).distinct()


def _label_components_locally(edges: DataFrame) -> DataFrame:
    def label_components(table: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [table["a"].to_numpy(), table["b"].to_numpy()], return_inverse=True
        )
        parent = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        return pa.table({"node": nodes, "component": nodes[parent]})

    single_group = edges.withColumn("graph", F.lit(0)).groupBy("graph")
    return single_group.applyInArrow(label_components, "node long, component long")
