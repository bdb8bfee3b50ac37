"""Rankings of sweep runs by execution time. Ties between runs are broken by the lowest ``test_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triloom.operators.ranking import top_k, top_k_per_group
from triloom.plans.sweeps.common import FACTORS, TIME_COLUMN, filter_timed_runs
from triloom.plans.sweeps.statistics import aggregate_by_factor_level

RANKING_SIZE = 10


def fastest_and_slowest(runs: DataFrame, size: int = RANKING_SIZE) -> DataFrame:
    """Return the ``size`` fastest and ``size`` slowest successful runs, labelled by ``ranking``."""
    timed_runs = filter_timed_runs(runs).select("test_id", *FACTORS, TIME_COLUMN)
    fastest, slowest = (
        top_k(timed_runs, [time_order, "test_id"], size).select(
            F.lit(name).alias("ranking"), "*"
        )
        for name, time_order in (
            ("fastest", F.asc(TIME_COLUMN)),
            ("slowest", F.desc(TIME_COLUMN)),
        )
    )
    return fastest.union(slowest)


def best_per_data_size(runs: DataFrame) -> DataFrame:
    """Return the fastest run for each data size."""
    return top_k_per_group(
        filter_timed_runs(runs), ["data_size"], [TIME_COLUMN, "test_id"], 1
    ).select(
        "data_size",
        "test_id",
        "block_size",
        "num_mappers",
        "num_reducers",
        F.col(TIME_COLUMN).alias("best_time_sec"),
    )


def rank_settings(runs: DataFrame) -> DataFrame:
    """Rank configurations within each data size by mean time, which is less noisy than the single best run.

    ``std_error`` is the standard error of the mean. ``slowdown`` is the ratio to the best mean for that data size.
    """
    config_stats = filter_timed_runs(runs).groupBy(*FACTORS)
    config_stats = config_stats.agg(
        F.count("*").alias("runs"),
        F.avg(TIME_COLUMN).alias("avg_time"),
        (F.stddev_samp(TIME_COLUMN) / F.sqrt(F.count("*"))).alias("std_error"),
    )
    rank_window = Window.partitionBy("data_size").orderBy(
        F.round("avg_time", 6), *FACTORS
    )
    slowdown = F.try_divide("avg_time", F.first("avg_time").over(rank_window))
    return config_stats.withColumns(
        {"slowdown": slowdown, "place": F.row_number().over(rank_window)}
    )


def findings(runs: DataFrame) -> DataFrame:
    """Return the best and worst runs, the speedup between them and the factor that affects mean time most.

    The input is scanned once. Each factor's levels cover all runs, so the best and worst runs can be rolled up
    from configurations to levels to factors, leaving the overall results in the top factor's row.
    """
    run_struct = F.struct("test_id", *FACTORS, TIME_COLUMN).alias("run")
    config_stats = (
        filter_timed_runs(runs)
        .groupBy(*FACTORS)
        .agg(
            F.count("*").alias("runs"),
            F.sum(TIME_COLUMN).alias("seconds"),
            F.min(F.struct(F.col(TIME_COLUMN), run_struct)).alias("best"),
            F.min(F.struct(-F.col(TIME_COLUMN), run_struct)).alias("worst"),
        )
    )
    rollup_aggs = [
        F.sum("runs").alias("runs"),
        F.min("best").alias("best"),
        F.min("worst").alias("worst"),
    ]
    top_factor = (
        aggregate_by_factor_level(
            config_stats, (F.sum("seconds") / F.sum("runs")).alias("mean"), *rollup_aggs
        )
        .groupBy("factor")
        .agg((F.max("mean") - F.min("mean")).alias("range_sec"), *rollup_aggs)
        # Round so that floating-point summation order can't affect tie-breaking.
        .orderBy(F.round("range_sec", 9).desc(), "factor")
        .limit(1)
    )
    finding_structs = [
        F.struct(F.lit(name).alias("finding"), f"{name}.run.*")
        for name in ("best", "worst")
    ]
    speedup = F.try_divide(f"worst.run.{TIME_COLUMN}", f"best.run.{TIME_COLUMN}").alias(
        "speedup"
    )
    return top_factor.select(
        F.inline(F.array(*finding_structs)),
        "runs",
        speedup,
        F.col("factor").alias("top_factor"),
    )
