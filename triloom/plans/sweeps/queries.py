"""Parameter sweep jobs that run on the Parquet tables in ``data_dir``.

Jobs that write output take a ``work_dir``. Rerunning a job with the same directory adds a snapshot and replaces
the latest copy. If ``work_dir`` is omitted, the job uses a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from triloom.plans.sweeps import launches, publishing, rankings, statistics, time_model
from triloom.sources.outputs import VersionedOutput
from triloom.sources.schemas import SWEEP_RUNS
from triloom.sources.snapshots import SnapshotStore, read_csv, write_csv
from triloom.sources.storage import generate_temp_path
from triloom.sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sweep_runs")


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_logs")


def _make_snapshots(
    spark: SparkSession, work_dir: str | None, name: str
) -> SnapshotStore:
    return SnapshotStore(spark, work_dir or generate_temp_path(spark, "results"), name)


def run_results_publish(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse launch logs into run records and publish them as a CSV snapshot and a latest copy."""
    return publishing.publish_run_records(
        _read_logs(spark, data_dir), _make_snapshots(spark, work_dir, "run_records")
    )


def run_throughput_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the throughput of each launch and publish it as JSON and CSV."""
    return publishing.publish_throughput(
        _read_logs(spark, data_dir), _make_snapshots(spark, work_dir, "throughput")
    )


def run_report_json(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish all runs as a JSON report with parameter lists and outcomes, and summarize the stored report."""
    snapshots = _make_snapshots(spark, work_dir, "run_report")
    publishing.publish_report(_runs(spark, data_dir), snapshots)
    return publishing.describe_report(spark, snapshots.latest("json").path())


def run_findings_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the latest results CSV, read it back, and report the best run, worst run and top factor."""
    latest_output = _make_snapshots(spark, work_dir, "runs").latest("csv")
    with latest_output.replacing() as folder:
        write_csv(_runs(spark, data_dir), folder)
    return rankings.findings(read_csv(spark, latest_output.path(), SWEEP_RUNS))


def run_history_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the latest launch of each test into the run history."""
    target = VersionedOutput(
        spark, work_dir or generate_temp_path(spark, "run-history")
    )
    merged = launches.merge_into_history(
        _runs(spark, data_dir), _read_logs(spark, data_dir), target
    )
    return merged.drop(
        "data_file", "block_size", "map_time_ms", "reduce_time_ms", "error"
    )


def run_regression_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare newer launches with the run history to find regressions and improvements per configuration."""
    return launches.compare_with_history(
        _runs(spark, data_dir), _read_logs(spark, data_dir)
    )


def run_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's display labels for result tables and charts."""
    return publishing.display_labels(_runs(spark, data_dir))


def job_log_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract six task, byte and time counters from each job log."""
    return launches.parse_counters(_read_logs(spark, data_dir))


def run_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed launches by the cause found in their logs and report the time lost."""
    return launches.failure_causes(_read_logs(spark, data_dir))


def run_settings_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the launched mapper and reducer counts in the logs match the requested counts."""
    return launches.check_task_counts(_read_logs(spark, data_dir))


def run_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, successful and failed runs, per data size and overall."""
    return statistics.status_counts(_runs(spark, data_dir))


def factor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize execution time for each level of data size, block size, mappers and reducers."""
    return statistics.factor_stats(_runs(spark, data_dir))


def two_factor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean execution time by reducer count for each mapper count and for each data size."""
    return statistics.means_by_reducers(_runs(spark, data_dir))


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean execution time by mapper count and reducer count."""
    return statistics.mappers_by_reducers(_runs(spark, data_dir))


def pivot_multilevel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean execution time by mapper/reducer pair for each data size and block size."""
    return statistics.sizes_by_task_counts(_runs(spark, data_dir))


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct levels of each factor among successful runs, with their sort order."""
    return statistics.tested_levels(_runs(spark, data_dir))


def factor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each factor's effect on mean execution time and its share of the total effect."""
    return statistics.factor_impact(_runs(spark, data_dir))


def box_plot_stats(
    spark: SparkSession, data_dir: str, factor: str = "num_reducers"
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of execution time for each level of a factor."""
    return statistics.box_plot(_runs(spark, data_dir), factor)


def run_time_outliers(
    spark: SparkSession, data_dir: str, factor: str = "num_reducers"
) -> DataFrame:
    """List unusually slow or fast runs that fall outside the box plot whiskers."""
    return statistics.outlier_runs(_runs(spark, data_dir), factor)


def fastest_slowest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten fastest and the ten slowest successful runs."""
    return rankings.fastest_and_slowest(_runs(spark, data_dir))


def best_run_per_data_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest configuration for each data size."""
    return rankings.best_per_data_size(_runs(spark, data_dir))


def setting_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tested configurations for each data size by mean execution time, with standard errors."""
    return rankings.rank_settings(_runs(spark, data_dir))


def run_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress execution time on all four factors to estimate the cost per unit of each."""
    return time_model.fit_run_time(_runs(spark, data_dir))
