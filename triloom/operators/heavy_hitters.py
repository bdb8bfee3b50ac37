"""Heavy hitter (frequent value) detection in a single scan, without shuffling the values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_GROUPS = 256

# A frequent-items sketch that tracks m values has a count error below _SKETCH_ERROR / m of the total rows.
_SKETCH_ERROR = 3.0


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return ``key_name``, ``key_value``, ``row_estimate`` and the column's exact non-null ``total_rows``.

    The estimation error is at most ``min_share / 10``, so every value that makes up at least ``min_share`` of a
    string column is returned, and no value below ``0.8 * min_share`` is.
    """
    max_error = min_share / 10
    sketch_size = math.ceil(_SKETCH_ERROR / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    values = df.unpivot([], list(columns), "key_name", "key_value").filter(
        F.col("key_value").isNotNull()
    )
    # Sketches are merged in two steps, so that no task receives one from every input partition.
    sketches = values.withColumn(
        "merger", F.spark_partition_id() % MERGE_GROUPS
    ).groupBy("key_name", "merger")
    sketches = sketches.agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(key_value, {sketch_size}) AS sketch"),
    )
    merged = sketches.groupBy("key_name").agg(
        F.sum("rows").alias("total_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {top_k}) AS leaders"
        ),
    )
    top_values = merged.select(
        "key_name", F.inline("leaders").alias("key_value", "row_estimate"), "total_rows"
    )
    return top_values.filter(
        top_values.row_estimate >= (min_share - max_error) * top_values.total_rows
    )
