"""Timing reports for results CSV files, including those written by other tools."""

from pyspark.sql import DataFrame, SparkSession

from triloom.plans.sweeps import rankings, statistics
from triloom.plans.sweeps.common import FACTORS, TIME_COLUMN
from triloom.sources.records import read_records
from triloom.sources.schemas import SWEEP_RUNS

# Each report function takes the DataFrame returned by `read_results`.
REPORTS = {
    "timings": statistics.timing_reports,
    "findings": rankings.findings,
    "status_counts": statistics.status_counts,
    "factor_stats": statistics.factor_stats,
    "factor_impact": statistics.factor_impact,
    "levels": statistics.tested_levels,
    "mappers_by_reducers": statistics.mappers_by_reducers,
    "sizes_by_task_counts": statistics.sizes_by_task_counts,
    "box_plot": statistics.box_plot,
    "outliers": statistics.outlier_runs,
    "fastest_and_slowest": rankings.fastest_and_slowest,
    "best_per_data_size": rankings.best_per_data_size,
    "setting_rankings": rankings.rank_settings,
}


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """Read each run's ID, factors, outcome and execution time from a file or folder. Fail if a column is missing."""
    return read_records(
        spark,
        path,
        {
            name: SWEEP_RUNS[name]
            for name in ("test_id", *FACTORS, "success", TIME_COLUMN)
        },
    )


def analyse_results(
    spark: SparkSession, path: str, report_name: str = "timings"
) -> DataFrame:
    """Run one of the `REPORTS`. The default summarizes execution time by factor and common factor combinations."""
    return REPORTS[report_name](read_results(spark, path))
