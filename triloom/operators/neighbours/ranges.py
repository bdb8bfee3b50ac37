"""Count the points within a given distance of each query without materialising the matches."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triloom.operators.neighbours import scans, tasks


def count_in_range(queries: DataFrame, points: DataFrame, limit: float) -> DataFrame:
    """Return the non-zero ``point_count`` per ``query_id`` and ``label`` at a squared distance of at most ``limit``.

    The points are scanned once per broadcast-sized chunk of queries, and only counts are shuffled.
    """
    schema = (
        StructType([queries.schema["query_id"], points.schema["label"]])
        .add("point_count", "long")
        .toNullable()
    )
    broadcast_chunks = map(
        points.sparkSession.sparkContext.broadcast,
        scans.collect_in_chunks(queries.select("query_id", "features")),
    )
    labelled_points = points.select("features", "label")
    counts = (
        labelled_points.mapInArrow(
            partial(tasks.count_near, queries=chunk, limit=limit), schema
        )
        for chunk in broadcast_chunks
    )
    return (
        reduce(DataFrame.union, counts)
        .groupBy("query_id", "label")
        .agg(F.sum("point_count").alias("point_count"))
    )
