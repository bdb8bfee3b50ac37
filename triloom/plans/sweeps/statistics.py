"""Execution time statistics by sweep factor."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triloom.functions.numbers import percent, sum_or_zero
from triloom.operators.quantiles import QUARTILES, mark_outliers, value_counts
from triloom.plans.sweeps.common import (
    FACTORS,
    TIME_COLUMN,
    outcome_counts,
    filter_timed_runs,
)

# Mapper and reducer counts that get a dedicated pivot column.
GRID = (2, 4, 8)
OUTLIER_TOLERANCE = 1e-9
# Grouping keys for each timing report.
TIMING_REPORTS = {
    "overall": (),
    **{factor: (factor,) for factor in FACTORS},
    "mappers_reducers": ("num_mappers", "num_reducers"),
    "size_reducers": ("data_size", "num_reducers"),
    "detail": FACTORS,
}

_MEASURES = {
    "avg_time": F.avg,
    "min_time": F.min,
    "max_time": F.max,
    "std_time": F.stddev_samp,
}


def status_counts(runs: DataFrame) -> DataFrame:
    """Count total, successful and failed runs per data size, plus a grand total row with a null ``data_size``."""
    counts_by_size = runs.groupBy("data_size").agg(*outcome_counts("runs"))
    # A rollup would omit the grand total row for empty input.
    grand_total = counts_by_size.agg(
        *[sum_or_zero(name).alias(name) for name in counts_by_size.columns[1:]]
    )
    return counts_by_size.unionByName(grand_total, allowMissingColumns=True)


def aggregate_by_factor_level(runs: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate by each level of each factor in a single scan, keyed by ``factor`` and ``factor_level``.

    The `FACTORS` columns are retained. Each is null except in the rows grouped by that factor.
    """
    factor_col = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in FACTORS]
    ).alias("factor")
    level_stats = runs.groupingSets([[name] for name in FACTORS], *FACTORS).agg(
        factor_col, *agg_exprs
    )
    return level_stats.withColumn(
        "factor_level", F.coalesce(*[F.col(name).cast("string") for name in FACTORS])
    )


def factor_stats(runs: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and sample standard deviation of execution time per factor level."""
    rounded_aggs = [
        F.bround(agg_func(TIME_COLUMN), 2).alias(name)
        for name, agg_func in _MEASURES.items()
    ]
    level_stats = aggregate_by_factor_level(
        filter_timed_runs(runs), F.count("*").alias("runs"), *rounded_aggs
    )
    return level_stats.select("factor", "factor_level", "runs", *_MEASURES)


def timing_reports(runs: DataFrame) -> DataFrame:
    """Compute all `TIMING_REPORTS` in a single scan, with unrounded statistics and each group's best and worst test.

    A run is excluded from any report for which it has a null grouping key. Ties go to the lowest ``test_id``.
    """

    def matches_grouping_set(keys: Sequence[str]) -> Column:
        grouping_mask = sum(
            1 << bit
            for bit, factor in enumerate(reversed(FACTORS))
            if factor not in keys
        )
        return reduce(
            operator.and_,
            [F.col(key).isNotNull() for key in keys],
            F.grouping_id() == grouping_mask,
        )

    grouped = filter_timed_runs(runs).groupingSets(
        [list(keys) for keys in TIMING_REPORTS.values()], *FACTORS
    )
    reports = grouped.agg(
        F.coalesce(
            *[
                F.when(matches_grouping_set(keys), name)
                for name, keys in TIMING_REPORTS.items()
            ]
        ).alias("report"),
        F.count("*").alias("runs"),
        *[agg_func(TIME_COLUMN).alias(name) for name, agg_func in _MEASURES.items()],
        F.min(F.struct(F.col(TIME_COLUMN), "test_id")).test_id.alias("best_test_id"),
        F.min(F.struct(-F.col(TIME_COLUMN), "test_id")).test_id.alias("worst_test_id"),
    )
    return reports.dropna(subset="report").select(
        "report", *reports.drop("report").columns
    )


def tested_levels(runs: DataFrame) -> DataFrame:
    """Return each factor's distinct levels among successful runs, ranked by value in the factor's original type."""
    level_rank = F.row_number().over(Window.partitionBy("factor").orderBy(*FACTORS))
    return aggregate_by_factor_level(runs.filter("success")).select(
        "factor", level_rank.alias("place"), "factor_level"
    )


def factor_impact(runs: DataFrame) -> DataFrame:
    """Compute the range of each factor's level means and its percentage of the sum of all four ranges."""
    ranges = (
        aggregate_by_factor_level(
            filter_timed_runs(runs), F.avg(TIME_COLUMN).alias("mean")
        )
        .groupBy("factor")
        .agg(
            F.count("*").alias("levels"),
            (F.max("mean") - F.min("mean")).alias("range_sec"),
        )
    )
    total_range = F.sum("range_sec").over(Window.partitionBy())
    return ranges.withColumn("share_pct", percent(ranges.range_sec, total_range))


def means_by_reducers(
    runs: DataFrame, factors: Sequence[str] = ("num_mappers", "data_size")
) -> DataFrame:
    """Compute mean execution time by reducer count for each level of the given numeric factors, in long format."""
    return (
        filter_timed_runs(runs)
        .unpivot(["num_reducers", TIME_COLUMN], list(factors), "factor", "factor_level")
        .groupBy("factor", "factor_level", "num_reducers")
        .agg(F.count("*").alias("runs"), F.avg(TIME_COLUMN).alias("avg_time"))
    )


def _pivot(
    runs: DataFrame, keys: list[str], conditions: Mapping[str, Column], fallback: str
) -> DataFrame:
    # Explicit pivot values keep the schema stable and avoid an extra job to collect the distinct values.
    label = F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()],
        F.lit(fallback),
    )
    pivoted = (
        filter_timed_runs(runs)
        .withColumn("cell", label)
        .groupBy(*keys)
        .pivot("cell", [*conditions, fallback])
    )
    return pivoted.agg(F.bround(F.avg(TIME_COLUMN), 2))


def mappers_by_reducers(runs: DataFrame, grid: Sequence[int] = GRID) -> DataFrame:
    """Pivot mean execution time with one row per mapper count and one column per reducer count."""
    conditions = {f"reducers_{count}": F.col("num_reducers") == count for count in grid}
    return _pivot(runs, ["num_mappers"], conditions, "reducers_other")


def sizes_by_task_counts(runs: DataFrame, grid: Sequence[int] = GRID) -> DataFrame:
    """Pivot mean execution time with one row per data size and block size and one column per mapper/reducer pair."""
    mappers = F.col("num_mappers")
    reducers = F.col("num_reducers")
    conditions = {
        f"m{m}_r{r}": (mappers == m) & (reducers == r) for m in grid for r in grid
    }
    return _pivot(runs, ["data_size", "block_size"], conditions, "other_pairs")


def box_plot(runs: DataFrame, factor: str = "num_reducers") -> DataFrame:
    """Compute box plot statistics of execution time per level: exact quartiles, whiskers and outlier counts."""
    counts = value_counts(filter_timed_runs(runs), factor, TIME_COLUMN)
    flagged = mark_outliers(counts, factor, TIME_COLUMN, OUTLIER_TOLERANCE, counts)
    inlier_time = F.when(flagged.side.isNull(), flagged[TIME_COLUMN])
    return flagged.groupBy(factor).agg(
        F.sum("copies").alias("runs"),
        *[F.any_value(name).alias(name) for name in QUARTILES],
        F.min(inlier_time).alias("whisker_low"),
        F.max(inlier_time).alias("whisker_high"),
        sum_or_zero(F.when(flagged.side == "low", F.col("copies"))).alias(
            "low_outliers"
        ),
        sum_or_zero(F.when(flagged.side == "high", F.col("copies"))).alias(
            "high_outliers"
        ),
    )


def outlier_runs(runs: DataFrame, factor: str = "num_reducers") -> DataFrame:
    """Return the runs whose execution time falls outside the `box_plot` whiskers."""
    flagged = mark_outliers(
        filter_timed_runs(runs), factor, TIME_COLUMN, OUTLIER_TOLERANCE
    )
    return flagged.filter(flagged.side.isNotNull()).select(
        "test_id", *FACTORS, TIME_COLUMN, "median", "side"
    )
