"""Merge per-task candidates into each query's k nearest neighbours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triloom.operators.neighbours.rule import Rule, passthrough_columns
from triloom.operators.ordering import SlicedWindow
from triloom.operators.ranking import top_k_per_group
from triloom.sources.storage import checkpoint

# Above this k, a single query may have too many candidates for one task.
LARGE_K_THRESHOLD = 1_000


def result_schema(queries: DataFrame, points: DataFrame) -> StructType:
    """Return the schema of a search result."""
    fields = [
        df.schema[name]
        for df in (queries, points)
        for name in passthrough_columns(df.columns)
    ]
    return (
        StructType(fields)
        .add("distance", "double")
        .add("place", "integer")
        .toNullable()
    )


def select_nearest(
    candidates: DataFrame, rule: Rule, max_k: int, keys: Sequence[str] = ("query_id",)
) -> DataFrame:
    """Keep each query's top ``k`` candidates under the rule and recompute their rank in ``place``."""
    columns = candidates.columns
    if max_k > LARGE_K_THRESHOLD:
        if rule.ties == "collapse":
            candidates = top_k_per_group(
                candidates, [*keys, "distance"], [F.desc("point_id")], 1
            )
        window = SlicedWindow(keys, ["distance", "point_id"])
        sliced = window.slice(checkpoint(candidates))
        ranked = window.with_sums(sliced.withColumn("one", F.lit(1)), {"place": "one"})
    elif rule.ties == "collapse":
        window = Window.partitionBy(*keys).orderBy("distance", F.desc("point_id"))
        is_duplicate = F.lag("distance").over(window).eqNullSafe(F.col("distance"))
        deduplicated = candidates.withColumn("repeats", is_duplicate).filter(
            ~F.col("repeats")
        )
        ranked = deduplicated.withColumn("place", F.row_number().over(window))
    else:
        window = Window.partitionBy(*keys).orderBy("distance", "point_id")
        ranked = candidates.withColumn("place", F.row_number().over(window))
    nearest = ranked.filter(F.col("place") <= F.col("k")).select(*columns)
    return nearest.withColumn("place", F.col("place").cast("int"))
