"""Shared helpers for corpus operators: per-worker model caching, row identifiers and prefix scans."""

import operator
from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triloom.operators.joins import fits_broadcast
from triloom.sources.storage import checkpoint

T = TypeVar("T")


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter that caches the result of ``factory``, such as a loaded model, once per Python worker."""
    cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        if "made" not in cache.value:
            cache.value["made"] = cloudpickle.loads(cache.value["recipe"])()
        return cache.value["made"]

    return get_or_create


def segment_id(batch_index: int) -> int:
    """Return an id for a batch of the current task, unique within the stage and ordered by partition, then batch."""
    return TaskContext.get().partitionId() << 32 | batch_index


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def document_key() -> Column:
    """Build a key from ``doc_id`` and a hash of ``text``, to identify documents even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def exclusive_scan(
    df: DataFrame,
    order: Sequence[str],
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima of non-negative columns over all preceding rows; 0 for the first row.

    Both mappings go from output column name to input column name. Rows are scanned within range
    partitions, and only one total per partition is shuffled to a single task.
    """
    scans = {name: (F.sum, operator.add, column) for name, column in sums.items()}
    scans |= {
        name: (F.max, F.greatest, column) for name, column in (maxima or {}).items()
    }
    partitioned = checkpoint(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )
    local_window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    global_window = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)

    totals = partitioned.groupBy("_slice").agg(
        *[agg(column).alias(name) for name, (agg, _, column) in scans.items()]
    )
    prefix_totals = totals.select(
        "_slice",
        F.struct(
            *[
                agg(name).over(global_window).alias(name)
                for name, (agg, _, _) in scans.items()
            ]
        ).alias("_in"),
    )
    scan_columns = {
        name: combine(
            F.zeroifnull(F.col("_in")[name]),
            F.zeroifnull(agg(column).over(local_window)),
        )
        for name, (agg, combine, column) in scans.items()
    }
    return (
        partitioned.join(F.broadcast(prefix_totals), "_slice")
        .withColumns(scan_columns)
        .drop("_slice", "_in")
    )
