"""Row numbers, lag/lead and running sums over window partitions too large for one task.

A regular window sends each group to one task. Here large groups are split into *slices* by Spark's range
partitioner. Window functions run within each slice, and values needed from other slices come from a summary of
one or two rows per slice. That summary is always small enough to broadcast, since there are no more slices than
shuffle partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from triloom.operators import hot_keys
from triloom.operators.ranking import Order
from triloom.sources.storage import checkpoint

SLICE_COLUMN = "_slice"
# Sentinel slice id for groups small enough not to need splitting.
_UNSLICED = -1


def _partition_by_range(df: DataFrame, order: Order) -> DataFrame:
    # Break ties by source partition, so that heavily repeated sort keys are also spread across slices.
    tagged = df.withColumn("_source", F.spark_partition_id())
    return tagged.repartitionByRange(*order, "_source").drop("_source")


def number_rows(df: DataFrame, order: Order) -> DataFrame:
    """Sort the rows and prepend a ``place`` column of consecutive row numbers starting at 1."""
    sorted_df = _partition_by_range(df, order).sortWithinPartitions(*order)
    # Range bounds are resampled on every evaluation, so checkpoint to keep them stable.
    sliced = checkpoint(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    sizes = sliced.groupBy(SLICE_COLUMN).agg(
        F.count("*").alias("rows"), F.max("_position").alias("last")
    )
    offsets = sizes.select(
        SLICE_COLUMN,
        (F.sum("rows").over(Window.orderBy(SLICE_COLUMN)) - F.col("last")).alias(
            "_shift"
        ),
    )
    row_number = F.col("_position") + F.col("_shift")
    return sliced.join(F.broadcast(offsets), SLICE_COLUMN).select(
        row_number.alias("place"), *df.columns
    )


def _lag(value: Column, window: WindowSpec) -> Column:
    return F.lag(value).over(window)


def _lead(value: Column, window: WindowSpec) -> Column:
    return F.lead(value).over(window)


def _preceding_max(value: Column, window: WindowSpec) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant ``PARTITION BY keys ORDER BY order`` window, ascending, for groups of any size.

    Call `slice` once and pass its result to the other methods. Rows may be filtered and columns added
    in between.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame, keys_from: DataFrame | None = None) -> DataFrame:
        """Range-partition groups with hot keys into slices, identified by `SLICE_COLUMN`. Others use a regular window.

        ``df`` is read several times, so it should be a scan or a checkpoint. Pass ``keys_from`` to sample a
        cheaper table with roughly the same keys instead.
        """
        hot_hashes = hot_keys.find_hot_keys(
            df if keys_from is None else keys_from, self.keys
        )
        if not hot_hashes:
            return df.withColumn(SLICE_COLUMN, F.lit(_UNSLICED))
        limit_reached = len(hot_hashes) == hot_keys.MOST_HOT_KEYS
        is_hot = (
            F.lit(True)
            if limit_reached
            else hot_keys.key_hash(self.keys).isin(list(hot_hashes))
        )
        partitioned = _partition_by_range(df.filter(is_hot), [*self.keys, *self.order])
        hot_df = checkpoint(
            partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id())
        )
        return (
            df.filter(~is_hot).withColumn(SLICE_COLUMN, F.lit(_UNSLICED)).union(hot_df)
        )

    def with_previous(
        self, sliced: DataFrame, name: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct of ``columns`` from the previous row in the group, or null for the first row."""
        return self._with_adjacent(sliced, name, columns, _lag, F.max, self.order)

    def with_next(
        self, sliced: DataFrame, name: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct of ``columns`` from the next row in the group, or null for the last row."""
        return self._with_adjacent(sliced, name, columns, _lead, F.min, self.order)

    def with_greatest_earlier(
        self, sliced: DataFrame, name: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add the maximum struct of ``columns`` over the preceding rows in the group, or null for the first row."""
        return self._with_adjacent(
            sliced, name, columns, _preceding_max, F.max, columns, F.greatest
        )

    def with_sums(
        self,
        sliced: DataFrame,
        running: Mapping[str, str],
        totals: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add sums of non-null columns. Both mappings go from output column name to input column name.

        ``running`` sums are cumulative and include the current row; ``totals`` cover the whole group.
        """
        sums = {**running, **(totals or {})}
        hot_df = sliced.filter(F.col(SLICE_COLUMN) != _UNSLICED)
        subtotals = hot_df.groupBy(SLICE_COLUMN, *self.keys).agg(
            *[F.sum(sums[name]).alias(name) for name in sums]
        )
        subtotal = F.struct(F.struct(*self.keys).alias("_group"), *sums)
        # Only the first and last groups of a slice can span multiple slices.
        bounds = subtotals.groupBy(SLICE_COLUMN).agg(
            F.array_distinct(F.array(F.min(subtotal), F.max(subtotal))).alias("ends")
        )
        boundary_sums = bounds.select(
            SLICE_COLUMN, F.explode("ends").alias("end")
        ).select(SLICE_COLUMN, "end.*")

        def sum_over_window(name: str, input_col: str, window: WindowSpec) -> Column:
            frame_end = (
                Window.currentRow if name in running else Window.unboundedFollowing
            )
            return F.sum(input_col).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        cross_slice_window = Window.partitionBy("_group").orderBy(SLICE_COLUMN)
        offsets = boundary_sums.select(
            F.col(SLICE_COLUMN).alias("_into"),
            "_group",
            *[
                (sum_over_window(name, name, cross_slice_window) - F.col(name)).alias(
                    f"_outside_{name}"
                )
                for name in sums
            ],
        )
        join_condition = (F.col(SLICE_COLUMN) == F.col("_into")) & (
            F.struct(*self.keys) == F.col("_group")
        )
        return (
            sliced.withColumns(
                {
                    name: sum_over_window(name, sums[name], self._in_slice())
                    for name in sums
                }
            )
            .join(F.broadcast(offsets), join_condition, "left")
            .withColumns(
                {
                    name: F.col(name) + F.coalesce(f"_outside_{name}", F.lit(0))
                    for name in sums
                }
            )
            .drop(*offsets.columns)
        )

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def _with_adjacent(
        self,
        sliced: DataFrame,
        name: str,
        columns: Sequence[str],
        window_fn: Callable[[Column, WindowSpec], Column],
        boundary_agg: Callable[..., Column],
        order_by: Sequence[str],
        merge_fn: Callable[..., Column] = F.coalesce,
    ) -> DataFrame:
        group = F.struct(*self.keys)
        value = F.struct(*columns)
        row = F.struct(
            group.alias("group"),
            F.struct(*order_by).alias("rank"),
            value.alias("value"),
        )
        boundaries = (
            sliced.filter(F.col(SLICE_COLUMN) != _UNSLICED)
            .groupBy(SLICE_COLUMN)
            .agg(boundary_agg(row).alias("edge"))
        )
        carryover = boundaries.select(
            SLICE_COLUMN,
            window_fn(F.col("edge"), Window.orderBy(SLICE_COLUMN)).alias("_carried"),
        )
        carryover_value = F.when(
            F.col("_carried.group") == group, F.col("_carried.value")
        )
        return (
            sliced.withColumn(name, window_fn(value, self._in_slice()))
            .join(F.broadcast(carryover), SLICE_COLUMN, "left")
            .withColumn(name, merge_fn(name, carryover_value))
            .drop("_carried")
        )
