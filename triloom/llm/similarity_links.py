"""Exact Jaccard verification within candidate neighbourhoods, without materializing candidate pairs.

A *tile* is a group of shingle sets that fits in one task. The task computes all pairwise intersection sizes with a
matrix product and emits only a spanning forest of the matches. Nearly every neighbourhood is a single tile. An
oversized one is first reduced by two exact steps, and the rest is split into blocks that are paired into tiles:

- A set with too many unique shingles can't reach the threshold and is pruned. This removes documents that only
  share boilerplate.
- Sets that match the most central set (the anchor) are marked *settled*. They are already connected, so settled
  blocks are never compared with each other, and a tight cluster of near-duplicates takes linear time at any size.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.llm.batches import lengths_to_offsets, parent_indices, run_starts
from triloom.llm.staging import broadcast_if_small
from triloom.operators.joins import lookup_join
from triloom.session import shuffle_partitions
from triloom.sources.storage import checkpoint_to_parquet

BLOCK_SHINGLES = 2**19
BLOCK_SETS = 2**10
# Lower bound on the block size, which is reduced when a tile would exceed the average number of sets per task.
SMALLEST_BLOCK_SETS = 2**6

_MATRIX_CELLS = 2**22


def find_spanning_edges(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all matches within neighbourhoods.

    ``shingle_sets`` is a materialized table of ``node``, ``shingles``, ``n_shingles``, ``centrality`` and an array
    of ``neighbourhoods``. Two sets match if their Jaccard similarity, as a percentage, is at least ``percent``.
    """
    members = _explode_neighbourhoods(shingle_sets)
    sets_per_task = members.count() // shuffle_partitions(shingle_sets.sparkSession)
    sets_per_block = min(BLOCK_SETS, max(SMALLEST_BLOCK_SETS, sets_per_task // 2))
    block_counts = members.groupBy("neighbourhood").agg(
        _count_blocks(F.lit(True), sets_per_block).alias("blocks")
    )
    oversized = checkpoint_to_parquet(block_counts.filter("blocks > 1"), "crowded")
    if oversized.isEmpty():
        return _verify(_assign_single_tiles(members), percent)

    oversized = broadcast_if_small(oversized)
    settled = _settle(_prune_isolated_sets(shingle_sets, oversized, percent), percent)
    single_tile_members = members.join(oversized, "neighbourhood", "anti")
    tiles = _assign_single_tiles(single_tile_members).unionByName(
        _assign_block_tiles(settled, sets_per_block)
    )
    anchor_edges = settled.filter(
        F.col("settled") & (F.col("node") != F.col("anchor"))
    ).select("anchor", "node")
    return _verify(tiles, percent).union(anchor_edges)


def _meets_jaccard_threshold(intersection_size, size, other_size, percent: int):
    return 100 * intersection_size >= percent * (size + other_size - intersection_size)


def _explode_neighbourhoods(shingle_sets: DataFrame) -> DataFrame:
    return shingle_sets.withColumn("neighbourhood", F.explode("neighbourhoods")).drop(
        "neighbourhoods"
    )


def _count_blocks(condition: Column, sets_per_block: int) -> Column:
    """Count the blocks needed for the sets in a group that satisfy ``condition``."""
    block_fraction = F.greatest(
        F.least(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1.0)),
        F.lit(1 / sets_per_block),
    )
    return F.ceil(F.sum(F.when(condition, block_fraction).otherwise(0.0)))


def _prune_isolated_sets(
    shingle_sets: DataFrame, oversized: DataFrame, percent: int
) -> DataFrame:
    """Keep the members of oversized neighbourhoods that have enough shared shingles to possibly match."""
    nodes = (
        _explode_neighbourhoods(shingle_sets)
        .join(oversized, "neighbourhood", "semi")
        .select("node")
        .distinct()
    )
    member_sets = shingle_sets.join(
        broadcast_if_small(checkpoint_to_parquet(nodes, "crowded-nodes")),
        "node",
        "semi",
    )
    by_shingle = member_sets.select(
        "node", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("sets")
    ).filter("sets = 1")
    with_counts = member_sets.join(
        unshared.groupBy("node").agg(F.count("*").alias("unshared")), "node", "left"
    )
    candidates = with_counts.filter(
        100 * (F.col("n_shingles") - F.zeroifnull("unshared"))
        >= percent * F.col("n_shingles")
    )
    return checkpoint_to_parquet(
        _explode_neighbourhoods(candidates.drop("unshared")).join(
            oversized, "neighbourhood", "semi"
        ),
        "hopeful",
    )


def _settle(members: DataFrame, percent: int) -> DataFrame:
    candidate = F.struct("centrality", "node", "n_shingles", "shingles")
    anchors = checkpoint_to_parquet(
        members.groupBy("neighbourhood").agg(F.max(candidate).alias("centre")),
        "anchors",
    )
    intersection_size = F.size(F.array_intersect("shingles", "centre.shingles")).cast(
        "long"
    )
    is_match = _meets_jaccard_threshold(
        intersection_size, F.col("n_shingles"), F.col("centre.n_shingles"), percent
    )
    flagged = lookup_join(members, anchors, "neighbourhood").withColumns(
        {"anchor": F.col("centre.node"), "settled": is_match}
    )
    return checkpoint_to_parquet(flagged.drop("centre"), "settled")


def _assign_single_tiles(members: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("long")
    return members.select(
        "neighbourhood", zero.alias("block"), zero.alias("partner"), "node", "shingles"
    )


def _assign_block_tiles(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Replicate each set to its block's tiles. Open blocks pair with all blocks; settled ones only with open ones."""
    is_settled = F.col("settled")
    n_open = F.col("open_blocks")
    n_settled = F.col("settled_blocks")
    block_counts = members.groupBy("neighbourhood").agg(
        _count_blocks(~is_settled, sets_per_block).alias("open_blocks"),
        _count_blocks(is_settled, sets_per_block).alias("settled_blocks"),
    )
    node_hash = F.xxhash64("node")
    block = F.when(is_settled, n_open + F.pmod(node_hash, n_settled)).otherwise(
        F.pmod(node_hash, n_open)
    )
    partners = F.sequence(
        F.lit(0).cast("long"),
        F.when(is_settled, n_open).otherwise(n_open + n_settled) - 1,
    )
    return lookup_join(
        members,
        checkpoint_to_parquet(block_counts.filter(n_open > 0), "blocks"),
        "neighbourhood",
        "inner",
    ).select(
        "neighbourhood",
        block.alias("block"),
        F.explode(partners).alias("partner"),
        "node",
        "shingles",
    )


def _verify(tiles: DataFrame, percent: int) -> DataFrame:
    tile_key = ["neighbourhood", "low", "high"]
    keyed = tiles.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    partitioned = keyed.repartition(
        shuffle_partitions(tiles.sparkSession), *tile_key
    ).sortWithinPartitions(*tile_key)
    return partitioned.mapInArrow(
        partial(_find_edges_in_tiles, percent=percent), "a long, b long"
    )


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            tile_keys = zip(
                *(batch[name].to_pylist() for name in ("neighbourhood", "low", "high")),
                strict=True,
            )
            shingle_sets = (
                shingles.values.to_numpy() for shingles in batch["shingles"]
            )
            yield from zip(
                tile_keys,
                batch["block"].to_pylist(),
                batch["node"].to_pylist(),
                shingle_sets,
                strict=True,
            )

    def iter_edges() -> Iterator[dict]:
        for (_, low, high), members in itertools.groupby(
            iter_rows(), key=lambda row: row[0]
        ):
            _, blocks, nodes, shingle_sets = zip(*members, strict=True)
            left, right = (
                np.flatnonzero(np.equal(blocks, block)) for block in (low, high)
            )
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            left_matches, right_matches = np.nonzero(
                _meets_jaccard_threshold(
                    intersection_sizes(shingle_sets, left, right),
                    sizes[left, None],
                    sizes[right],
                    percent,
                )
            )
            roots = _find_component_roots(
                len(nodes), left[left_matches], right[right_matches]
            )
            yield from (
                {"a": nodes[root], "b": nodes[index]}
                for index, root in enumerate(roots)
                if root != index
            )

    edges = iter_edges()
    while chunk := list(itertools.islice(edges, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk)


def intersection_sizes(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets at indices ``left`` and those at ``right``."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    frequencies = np.diff(run_starts(shingles[order]), append=len(order))
    set_indices = parent_indices(lengths_to_offsets([len(s) for s in shingle_sets]))[
        order[np.repeat(frequencies > 1, frequencies)]
    ]
    offsets = lengths_to_offsets(frequencies[frequencies > 1])
    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, _MATRIX_CELLS // len(shingle_sets))
    for start in range(0, len(offsets) - 1, chunk_size):
        chunk_offsets = offsets[start : start + chunk_size + 1]
        incidence = np.zeros((len(shingle_sets), len(chunk_offsets) - 1), np.float32)
        incidence[
            set_indices[chunk_offsets[0] : chunk_offsets[-1]],
            parent_indices(chunk_offsets),
        ] = 1
        counts += (incidence[left] @ incidence[right].T).astype(np.int32)
    return counts


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    parent = np.arange(n_nodes)
    while (src != dst).any():
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return parent
