"""Nearest-neighbour searches that broadcast the small side and scan the large side without shuffling it."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from triloom.operators.neighbours import tasks
from triloom.operators.neighbours.rule import Rule
from triloom.operators.neighbours.selection import result_schema, select_nearest
from triloom.operators.neighbours.tasks import ASIDE, SCANNED
from triloom.sources.storage import checkpoint

FEW_ROWS = 4_096
FEW_BYTES = 64 * 2**20
# Every scan task emits k candidates per query, so this bounds the number of candidates merged per query.
MOST_SCAN_TASKS = 16_384

_EARLY_WORKERS = 4


class Scan(NamedTuple):
    """Scan result: ``neighbours``, the side output of non-point rows (``aside``) and ``point_count`` per group."""

    neighbours: DataFrame
    aside: DataFrame
    sizes: DataFrame


def warm_up_workers(spark: SparkSession) -> None:
    """Start a few Python workers and load Arrow, so that the seconds of startup time can overlap with other steps."""
    df = spark.range(0, _EARLY_WORKERS, numPartitions=_EARLY_WORKERS)
    df.mapInArrow(
        lambda batches: (pa.record_batch(batch.to_pydict()) for batch in batches),
        df.schema,
    ).count()


def collect_if_broadcastable(rows: DataFrame) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return None if they exceed the broadcast limits."""
    table = rows.limit(FEW_ROWS + 1).toArrow()
    return (
        table.combine_chunks()
        if len(table) <= FEW_ROWS and table.nbytes <= FEW_BYTES
        else None
    )


def collect_in_chunks(queries: DataFrame) -> Iterator[pa.Table]:
    """Yield all queries in the fewest chunks that each roughly fit the broadcast limits."""
    table = collect_if_broadcastable(queries)
    if table is not None:
        yield table
        return
    row_count, value_count = queries.agg(
        F.count("*"), F.sum(F.size("features"))
    ).first()
    num_chunks = math.ceil(max(row_count / FEW_ROWS, 8 * value_count / FEW_BYTES))
    for chunk_id in range(num_chunks):
        yield queries.where(
            F.pmod(F.hash("query_id"), num_chunks) == chunk_id
        ).toArrow()


def scan_points(
    query_table: pa.Table,
    queries: DataFrame,
    points: DataFrame,
    rule: Rule,
    per: str | None = None,
) -> DataFrame:
    """Broadcast the collected ``query_table``, scan the points and merge each task's top k per query."""
    broadcast_queries = points.sparkSession.sparkContext.broadcast(query_table)
    scan_fn = partial(tasks.scan_points, queries=broadcast_queries, rule=rule, per=per)
    candidates = points.coalesce(MOST_SCAN_TASKS).mapInArrow(
        scan_fn, result_schema(queries, points)
    )
    keys = ["query_id", per] if per else ["query_id"]
    return select_nearest(candidates, rule, pc.max(query_table["k"]).as_py() or 1, keys)


def scan_parsed_rows(
    query_table: pa.Table,
    queries: DataFrame,
    rows: DataFrame,
    rule: Rule,
    per: str | None,
) -> Scan:
    """Like `scan_points`, but the same pass counts points and keeps the `ASIDE` values of rows without ``features``."""
    result_columns = result_schema(queries, rows).names
    group_columns = [per] if per else []
    schema = (
        result_schema(queries, rows)
        .add(rows.schema[ASIDE])
        .add(SCANNED, "long")
        .toNullable()
    )
    broadcast_queries = rows.sparkSession.sparkContext.broadcast(query_table)
    scan_fn = partial(
        tasks.scan_parsed,
        queries=broadcast_queries,
        rule=rule,
        per=per,
        schema=to_arrow_schema(schema),
    )
    scan_output = checkpoint(rows.coalesce(MOST_SCAN_TASKS).mapInArrow(scan_fn, schema))
    candidates = scan_output.where(F.col("distance").isNotNull()).select(
        *result_columns
    )
    return Scan(
        select_nearest(
            candidates,
            rule,
            pc.max(query_table["k"]).as_py() or 1,
            ["query_id", *group_columns],
        ),
        scan_output.where(F.col(ASIDE).isNotNull()).select(F.col(ASIDE).alias("aside")),
        scan_output.where(F.col(SCANNED) > 0)
        .groupBy(*group_columns)
        .agg(F.sum(SCANNED).alias("point_count")),
    )


def scan_queries(
    point_table: pa.Table, queries: DataFrame, points: DataFrame, rule: Rule
) -> DataFrame:
    """Broadcast the collected ``point_table`` and scan the queries to find their neighbours."""
    broadcast_points = queries.sparkSession.sparkContext.broadcast(point_table)
    scan_fn = partial(tasks.scan_queries, points=broadcast_points, rule=rule)
    return queries.mapInArrow(scan_fn, result_schema(queries, points))
