"""Build run records and diagnostics from raw launch logs and exit codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.job_logs import (
    COUNTERS,
    counter,
    first_exception,
    extract_counter,
)
from triloom.functions.labels import (
    MIB,
    byte_size_label,
    duration_label,
    standard_block_label,
    whole_mib_label,
)
from triloom.functions.numbers import finite_or_null, sum_or_zero
from triloom.functions.text import empty_as_null, trim_white_space
from triloom.operators.merge import latest_per_key, upsert, with_merge_status
from triloom.plans.sweeps.common import TIME_COLUMN, launch_succeeded, filter_timed_runs
from triloom.sources.outputs import VersionedOutput
from triloom.sources.schemas import SWEEP_RUNS
from triloom.sources.storage import checkpoint

# A run record keeps this many characters from the end of a failed launch's log.
MAX_ERROR_LENGTH = 500
# A change in mean execution time is significant if it exceeds this many standard errors.
T_STATISTIC_THRESHOLD = 2


def parse_counters(logs: DataFrame) -> DataFrame:
    """Extract the task, byte and time counters from each log. Missing counters default to 0."""
    return logs.select("log_id", *map(counter, COUNTERS))


def run_records(logs: DataFrame) -> DataFrame:
    """Convert each launch log to the run record schema, keeping ``log_id``."""
    succeeded = launch_succeeded()
    return logs.select(
        "log_id",
        "test_id",
        "data_file",
        "data_size",
        standard_block_label(logs.block_size_bytes).alias("block_size"),
        "block_size_bytes",
        "num_mappers",
        "num_reducers",
        succeeded.alias("success"),
        F.bround(finite_or_null("elapsed_sec"), 2).alias(TIME_COLUMN),
        counter("map_time_ms"),
        counter("reduce_time_ms"),
        F.when(
            ~succeeded, F.right(empty_as_null(logs.stderr), F.lit(MAX_ERROR_LENGTH))
        ).alias("error"),
    )


def _parse_record_count(file_name: Column) -> Column:
    """Extract the record count from a file name like ``pts_6_1000.csv``."""
    token = F.replace(F.split_part(file_name, F.lit("_"), F.lit(3)), F.lit(".csv"))
    return F.when(token.rlike(r"\A[0-9]{1,18}\z"), token.cast("long"))


def throughput(logs: DataFrame) -> DataFrame:
    """Compute records and MiB per second for every launch, including failures, with formatted sizes and times."""
    record_count = _parse_record_count(logs.data_file)
    size_bytes = F.coalesce("file_size", F.lit(0))
    seconds = F.coalesce(finite_or_null("elapsed_sec"), F.lit(0.0))
    exited_cleanly = logs.exit_code == 0

    def compute_rate(amount: Column, decimals: int) -> Column:
        return F.when(seconds > 0, F.bround(amount / seconds, decimals)).otherwise(0.0)

    return logs.select(
        "log_id",
        "data_file",
        record_count.alias("records"),
        size_bytes.alias("file_size"),
        byte_size_label(size_bytes).alias("file_size_str"),
        whole_mib_label(logs.block_size_bytes).alias("block_size"),
        "num_reducers",
        counter("map_tasks").alias("num_mappers"),
        F.bround(seconds, 2).alias("execution_time"),
        duration_label(seconds).alias("execution_time_str"),
        exited_cleanly.alias("success"),
        F.when(exited_cleanly, trim_white_space("output_text")).alias("result"),
        counter("bytes_read"),
        counter("bytes_written"),
        compute_rate(record_count, 2).alias("throughput_records_per_sec"),
        compute_rate(size_bytes / MIB, 4).alias("throughput_mb_per_sec"),
    )


def failure_causes(logs: DataFrame) -> DataFrame:
    """Aggregate failed launches by cause: a timeout, a missing completion marker or the first logged exception."""
    cause = (
        F.when(logs.exit_code == -1, "timeout")
        .when(logs.exit_code == 0, "no_marker")
        .otherwise(F.coalesce(first_exception(), F.lit("unknown")))
    )
    return (
        logs.filter(~launch_succeeded())
        .groupBy(cause.alias("cause"))
        .agg(
            F.count("*").alias("launches"),
            F.count_distinct("test_id").alias("tests"),
            sum_or_zero(finite_or_null("elapsed_sec")).alias("wasted_sec"),
            F.min("log_id").alias("first_log_id"),
        )
    )


def check_task_counts(logs: DataFrame) -> DataFrame:
    """For each mapper/reducer setting, count how often launches with exit code 0 ran the requested task counts."""
    task_counts = logs.filter(logs.exit_code == 0).withColumns(
        {name: extract_counter(name) for name in ("map_tasks", "reduce_tasks")}
    )
    map_tasks = task_counts.map_tasks
    reduce_tasks = task_counts.reduce_tasks
    has_counters = map_tasks.isNotNull() & reduce_tasks.isNotNull()
    return task_counts.groupBy("num_mappers", "num_reducers").agg(
        F.count("*").alias("launches"),
        F.count_if(has_counters).alias("measured"),
        F.count_if(has_counters & (map_tasks == task_counts.num_mappers)).alias(
            "mappers_matched"
        ),
        F.count_if(has_counters & (reduce_tasks == task_counts.num_reducers)).alias(
            "reducers_matched"
        ),
        F.avg(F.when(has_counters, map_tasks)).alias("avg_map_tasks"),
        F.avg(F.when(has_counters, reduce_tasks)).alias("avg_reduce_tasks"),
    )


def compare_with_history(history: DataFrame, logs: DataFrame) -> DataFrame:
    """Use Welch's t-test to flag settings whose new launches are ``slower`` or ``faster`` than historical runs.

    The verdict is ``undecided`` unless both samples have at least two valid times and either has nonzero variance.
    """
    setting_cols = ["data_size", "block_size_bytes", "num_mappers", "num_reducers"]
    old = filter_timed_runs(history).select(
        *setting_cols, F.col(TIME_COLUMN).alias("old")
    )
    new = (
        logs.filter(launch_succeeded())
        .select(*setting_cols, finite_or_null("elapsed_sec").alias("new"))
        .dropna(subset="new")
    )
    samples = ("old", "new")
    squared_std_error = sum(
        F.try_divide(F.var_samp(sample), F.count(sample)) for sample in samples
    )
    has_variance = (F.min("old") < F.max("old")) | (F.min("new") < F.max("new"))
    grouped = old.unionByName(new, allowMissingColumns=True).groupBy(*setting_cols)
    stats = grouped.agg(
        *[F.count(sample).alias(f"{sample}_runs") for sample in samples],
        *[F.avg(sample).alias(f"{sample}_avg") for sample in samples],
        F.when(
            has_variance,
            F.try_divide(F.avg("new") - F.avg("old"), F.sqrt(squared_std_error)),
        ).alias("t_score"),
    )
    verdict = (
        F.when(stats.t_score.isNull(), "undecided")
        .when(stats.t_score > T_STATISTIC_THRESHOLD, "slower")
        .when(stats.t_score < -T_STATISTIC_THRESHOLD, "faster")
        .otherwise("no_clear_change")
    )
    return stats.withColumn("verdict", verdict)


def merge_into_history(
    history: DataFrame, logs: DataFrame, target: VersionedOutput
) -> DataFrame:
    """Upsert each test's latest launch into ``target``, initializing it from ``history`` if it does not exist.

    Both writes are atomic and idempotent, so a restart produces the same table. Return the merged table
    with each test's ``origin`` and number of ``launches``.
    """
    if not target.exists():
        target.replace(history.withColumn(TIME_COLUMN, finite_or_null(TIME_COLUMN)))
    latest = checkpoint(
        latest_per_key(
            run_records(logs), "test_id", "log_id", [F.count("*").alias("launches")]
        )
    )
    merged = target.replace(upsert(target.read(SWEEP_RUNS), latest, "test_id"))
    return with_merge_status(
        merged, history, latest.select("test_id", "launches"), "test_id"
    ).fillna(0, "launches")
