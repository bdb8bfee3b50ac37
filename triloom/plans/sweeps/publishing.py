"""Publish sweep results as CSV and JSON, and format their display labels."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.functions.labels import (
    duration_label,
    standard_block_label,
    thousands_label,
)
from triloom.plans.sweeps import launches
from triloom.plans.sweeps.common import TIME_COLUMN, outcome_counts
from triloom.sources.schemas import SWEEP_RUNS
from triloom.sources.snapshots import SnapshotStore, read_csv, write_csv
from triloom.sources.storage import checkpoint

REPORT_SCHEMA = """
    timestamp string,
    test_parameters struct<
        mappers: array<int>, reducers: array<int>, block_sizes: array<string>, data_sizes: array<bigint>
    >,
    summary struct<total_tests: bigint, successful_tests: bigint, failed_tests: bigint>
"""


def display_labels(runs: DataFrame) -> DataFrame:
    """Format each run's size, settings and execution time as labels for tables and charts."""
    return runs.select(
        "test_id",
        thousands_label(runs.data_size).alias("size_short"),
        F.format_string("%,d", "data_size").alias("size_grouped"),
        standard_block_label(runs.block_size_bytes).alias("block_label"),
        F.concat(F.lit("M:"), "num_mappers", F.lit(", R:"), "num_reducers").alias(
            "config_label"
        ),
        duration_label(runs[TIME_COLUMN]).alias("time_label"),
    )


def publish_csv(df: DataFrame, snapshots: SnapshotStore) -> DataFrame:
    """Publish ``df`` as CSV and return the rows read back from the latest snapshot."""
    snapshots.publish({"csv": partial(write_csv, df)})
    return read_csv(df.sparkSession, snapshots.latest("csv").path(), df.schema)


def publish_run_records(logs: DataFrame, snapshots: SnapshotStore) -> DataFrame:
    """Publish the launches as run records in CSV. Checkpointing ensures the logs are parsed once for both copies."""
    return publish_csv(checkpoint(launches.run_records(logs)), snapshots)


def publish_throughput(logs: DataFrame, snapshots: SnapshotStore) -> DataFrame:
    """Publish launch throughput as JSON and CSV with the same timestamp."""
    report = checkpoint(launches.throughput(logs))
    write_json = partial(report.write.json, ignoreNullFields=False)
    snapshots.publish({"json": write_json, "csv": partial(write_csv, report)})
    return report


def publish_report(runs: DataFrame, snapshots: SnapshotStore) -> None:
    """Publish a JSON report: one ``header`` document, and the ``results`` as one line per run.

    The runs are not nested in the header because a single task would have to build the whole document.
    """
    timestamp = snapshots.next_timestamp()

    def collect_sorted_set(column):
        return F.sort_array(F.collect_set(column))

    block_sizes = collect_sorted_set(F.struct("block_size_bytes", "block_size"))
    parameters = F.struct(
        collect_sorted_set("num_mappers").alias("mappers"),
        collect_sorted_set("num_reducers").alias("reducers"),
        F.array_distinct(block_sizes["block_size"]).alias("block_sizes"),
        collect_sorted_set("data_size").alias("data_sizes"),
    )
    summary = F.struct(*outcome_counts("tests")).alias("summary")
    header = checkpoint(
        runs.agg(
            F.lit(timestamp).alias("timestamp"),
            parameters.alias("test_parameters"),
            summary,
        )
    )

    def write_report(report_dir: str) -> None:
        runs.write.json(f"{report_dir}/results", ignoreNullFields=False)
        header.write.json(f"{report_dir}/header")

    snapshots.publish({"json": write_report}, timestamp)


def describe_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Return one row with a published report's header and the actual number of stored results."""
    result_count = (
        spark.read.schema(SWEEP_RUNS)
        .json(f"{report_dir}/results")
        .agg(F.count("*"))
        .scalar()
    )
    return (
        spark.read.schema(REPORT_SCHEMA)
        .json(f"{report_dir}/header")
        .selectExpr("timestamp AS report_timestamp", "test_parameters.*", "summary.*")
        .withColumn("stored_results", result_count)
    )
