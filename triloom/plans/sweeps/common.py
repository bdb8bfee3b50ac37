"""Shared success criteria and outcome counts for runs and launches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.numbers import is_finite

# The settings that a sweep varies.
FACTORS = ("data_size", "block_size", "num_mappers", "num_reducers")
TIME_COLUMN = "execution_time_sec"


def filter_timed_runs(runs: DataFrame) -> DataFrame:
    """Return successful runs with a finite execution time. A failed run's time does not reflect its settings."""
    return runs.filter(F.col("success") & is_finite(TIME_COLUMN))


def launch_succeeded() -> Column:
    """Return true if a launch exited with code 0 and wrote its completion marker, otherwise false."""
    return (F.col("exit_code") == 0) & F.col("marker_found").eqNullSafe(True)


def outcome_counts(suffix: str) -> list[Column]:
    """Return aggregates counting total, successful and failed runs. Null outcomes count only towards the total."""
    return [
        F.count("*").alias(f"total_{suffix}"),
        F.count_if("success").alias(f"successful_{suffix}"),
        F.count_if(~F.col("success")).alias(f"failed_{suffix}"),
    ]
