"""Exact k-NN block nested loop join, for when spatial pruning is ineffective (e.g. high-dimensional vectors).

Every query is compared with every point, so the compute cost is quadratic. However, each side is shuffled as
serialised blocks of bounded size, a task holds one block per side, and each block pair emits only k candidates per
query. With Q query blocks and P point blocks, 2 * Q * P blocks are shuffled. A block is serialised map-side in
chunks and is only assembled in the tasks that search it.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.operators.neighbours import tasks
from triloom.operators.neighbours.rule import Rule
from triloom.operators.neighbours.selection import result_schema
from triloom.session import shuffle_partitions

BLOCK_ROWS = 2**15
BLOCK_VALUES = 2**21


def find_candidates(queries: DataFrame, points: DataFrame, rule: Rule) -> DataFrame:
    """Return up to k candidates per query and point block, a superset of the query's k nearest neighbours."""
    num_query_blocks = _count_blocks(queries)
    num_point_blocks = _count_blocks(points)
    block, partner = F.col("block"), F.col("partner")
    left = _pack_blocks(
        queries, "query_id", num_query_blocks, num_point_blocks
    ).withColumn("pair", block * num_point_blocks + partner)
    right = _pack_blocks(
        points, "point_id", num_point_blocks, num_query_blocks
    ).withColumn("pair", partner * num_point_blocks + block)
    num_partitions = min(
        num_query_blocks * num_point_blocks, shuffle_partitions(points.sparkSession)
    )
    left, right = (
        df.select("pair", "rows").repartition(num_partitions, "pair")
        for df in (left, right)
    )
    block_pairs = left.groupBy("pair").cogroup(right.groupBy("pair"))
    return block_pairs.applyInArrow(
        partial(tasks.search_packed, rule=rule), result_schema(queries, points)
    )


def _count_blocks(rows: DataFrame) -> int:
    row_count, value_count = rows.agg(
        F.count("*"), F.coalesce(F.sum(F.size("features")), F.lit(0))
    ).first()
    return math.ceil(max(1, row_count / BLOCK_ROWS, value_count / BLOCK_VALUES))


def _pack_blocks(
    rows: DataFrame, id_column: str, num_blocks: int, num_partner_blocks: int
) -> DataFrame:
    """Hash rows into blocks and serialise them, returning one row per chunk and block of the other join side."""
    bucketed = rows.withColumn(
        tasks.BLOCK, F.pmod(F.xxhash64(id_column), F.lit(num_blocks))
    )
    packed = bucketed.mapInArrow(tasks.pack_pieces, "block long, rows binary")
    return packed.withColumn(
        "partner",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partner_blocks - 1))),
    )
