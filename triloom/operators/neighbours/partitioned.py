"""Exact k-NN join of two large tables using spatial partitioning.

1. A k-d tree fitted to a sample partitions the points into cells of equal, bounded size.
2. Each query is shuffled to the cell that contains it (its home cell). Searching it bounds the k-th distance.
3. The query is then sent only to the cells within that distance.

In low dimensions a query visits only a few cells, regardless of the total. Queries that cannot prune enough
cells, as is common in high dimensions, fall back to the block nested loop join against all points.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from triloom.operators.neighbours import blocked, split_tree, tasks
from triloom.operators.neighbours.rule import Rule
from triloom.operators.neighbours.selection import result_schema
from triloom.operators.neighbours.tasks import CELL, ONWARD, RADIUS, SHARD, SLOT, TIE
from triloom.session import shuffle_partitions
from triloom.sources.storage import checkpoint

# Approximate limits on points and feature values per cell. Cells are smaller if that gives every core a cell.
CELL_POINTS = 2**16
CELL_VALUES = 2**23
SMALLEST_CELL_VALUES = 2**11
SAMPLE_PER_CELL = 64
# The top of the tree is fitted on the driver and the subtrees on executors. At maximum depth the tree takes 84 MB,
# which bounds the broadcast size. That is enough for 270 billion points; beyond that the cells grow.
TRUNK_DEPTH = 10
MAX_DEPTH = 22
# A cell is sharded across tasks if its queries exceed both this per-point ratio and the minimum shard size.
QUERIES_PER_POINT = 2
SMALLEST_SHARD = 20_000
# Caps the list of cells to visit that a task builds per query, regardless of the total number of cells.
MOST_VISITS = 127


def find_candidates(
    queries: DataFrame, query_count: int, points: DataFrame, rule: Rule
) -> DataFrame:
    """Return up to k candidates per query and visited cell, a superset of the query's k nearest neighbours."""
    schema = result_schema(queries, points)
    queries, points = queries.withColumn(TIE, F.hash("query_id")), points.withColumn(
        TIE, F.hash("point_id")
    )
    cells = _Cells.fit(points, rule, query_count)

    extra_query_fields = [
        field for field in queries.schema.toNullable() if field.name not in schema.names
    ]
    home_schema = StructType(schema.fields + extra_query_fields)
    home_schema.add(RADIUS, "double").add(ONWARD, ArrayType(IntegerType()))
    search_home_cell = partial(
        tasks.search_home, tree=cells.tree, rule=rule, most_visits=MOST_VISITS
    )
    home_results = checkpoint(
        cells.meet(_assign_cells(queries, cells.tree), search_home_cell, home_schema)
    )

    visits = home_results.select(
        *queries.columns, RADIUS, F.explode(ONWARD).alias(CELL)
    )
    other_cell_candidates = cells.meet(
        visits, partial(tasks.search_away, rule=rule), schema
    )
    candidates = (
        home_results.filter(F.col(ONWARD).isNull())
        .select(*schema.names)
        .union(other_cell_candidates)
    )
    fallback_queries = home_results.filter(F.array_size(ONWARD) == 0).select(
        *queries.columns, RADIUS
    )
    if len(cells.tree.value) > MOST_VISITS and not fallback_queries.isEmpty():
        return candidates.union(blocked.find_candidates(fallback_queries, points, rule))
    return candidates


def _assign_cells(rows: DataFrame, tree: Broadcast) -> DataFrame:
    schema = rows.schema.toNullable().add(CELL, "integer")
    return rows.mapInArrow(partial(tasks.assign_cells, tree=tree), schema)


def _fit_tree(
    points: DataFrame, point_count: int, depth: int, rule: Rule
) -> np.ndarray:
    def sample_points(levels: int) -> DataFrame:
        fraction = min(1.0, SAMPLE_PER_CELL * 2**levels / max(point_count, 1))
        return points.select("features", TIE).sample(fraction, seed=levels)

    top_depth = min(depth, TRUNK_DEPTH)
    top_tree = tasks.fit_tree(sample_points(top_depth).toArrow(), top_depth, rule)
    if depth == top_depth:
        return top_tree
    assigned_sample = _assign_cells(
        sample_points(depth), points.sparkSession.sparkContext.broadcast(top_tree)
    )
    subtrees_df = assigned_sample.groupBy(CELL).applyInArrow(
        lambda cell_points: tasks.fit_subtree(cell_points, depth - top_depth, rule),
        f"{CELL} int, splits binary",
    )
    subtrees = np.zeros(
        (2**top_depth, 2 ** (depth - top_depth) - 1), split_tree.SPLIT_DTYPE
    )
    for cell, splits in subtrees_df.collect():
        subtrees[cell] = np.frombuffer(splits, split_tree.SPLIT_DTYPE)
    return split_tree.attach_subtrees(top_tree, subtrees)


@dataclass(frozen=True)
class _Cells:
    """Checkpointed points with their cell ids. ``shard_size`` is None if there are too few queries to cause skew."""

    points: DataFrame
    tree: Broadcast
    partitions: int
    shard_size: int | None

    @classmethod
    def fit(cls, points: DataFrame, rule: Rule, query_count: int) -> "_Cells":
        spark = points.sparkSession
        num_cores = spark.sparkContext.defaultParallelism
        point_count, value_count = points.agg(
            F.count("*"), F.coalesce(F.sum(F.size("features")), F.lit(0))
        ).first()
        target_cells = max(
            1,
            point_count / CELL_POINTS,
            value_count / CELL_VALUES,
            min(num_cores, value_count / SMALLEST_CELL_VALUES),
        )
        depth = min(MAX_DEPTH, math.ceil(math.log2(target_cells)))
        tree = spark.sparkContext.broadcast(_fit_tree(points, point_count, depth, rule))
        num_partitions = min(2**depth, max(4 * num_cores, shuffle_partitions(spark)))
        shard_size = max(SMALLEST_SHARD, QUERIES_PER_POINT * point_count // 2**depth)
        assigned_points = checkpoint(_assign_cells(points, tree))
        return cls(
            assigned_points,
            tree,
            num_partitions,
            shard_size if query_count > shard_size else None,
        )

    def meet(
        self,
        visits: DataFrame,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup visits and points by cell and apply ``search_fn``, replicating points across a hot cell's shards."""
        points, num_shards, num_partitions = self.points, F.lit(1), self.partitions
        if self.shard_size:
            shard_counts = visits.groupBy(CELL).agg(
                F.ceil(F.count("*") / self.shard_size).alias("_shards")
            )
            # At most one row per cell, so MAX_DEPTH bounds the broadcast size.
            hot_cells = F.broadcast(
                checkpoint(shard_counts.filter(F.col("_shards") > 1))
            )
            visits, points = (
                df.join(hot_cells, CELL, "left") for df in (visits, points)
            )
            num_shards, num_partitions = (
                F.coalesce("_shards", num_shards),
                2 * num_partitions + 1,
            )
        visits = visits.withColumn(SHARD, F.pmod(TIE, num_shards))
        points = points.withColumn(
            SHARD, F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        # Assigning cells round-robin avoids hash collisions among so few keys, and stops Spark from
        # coalescing partitions that are small in bytes but expensive to compute.
        partition_id = F.pmod(
            F.col(CELL) + F.col(SHARD).cast("long") * (self.partitions + 1),
            num_partitions,
        ).cast("int")
        left, right = (
            df.drop("_shards")
            .withColumn(SLOT, partition_id)
            .repartitionById(num_partitions, SLOT)
            .groupBy(SLOT, CELL, SHARD)
            for df in (visits, points)
        )
        return left.cogroup(right).applyInArrow(search_fn, schema)
