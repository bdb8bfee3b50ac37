"""Monitor a test sweep as its launches complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.functions.numbers import finite_or_null
from triloom.functions.text import empty_as_null, trim_white_space
from triloom.plans.sweeps.common import launch_succeeded
from triloom.streaming.runner import StreamJob


def monitor_launches(logs: DataFrame, job: StreamJob) -> DataFrame:
    """Maintain success counts, timing statistics, the fastest launch and the distinct output count per data size.

    Streaming aggregations don't support distinct counts. Instead, each output gets its own group, alongside a
    null-output group containing all launches for that size. The non-null groups are counted when the summary
    is written.
    """
    succeeded = launch_succeeded()
    elapsed_sec = F.when(succeeded, finite_or_null("elapsed_sec"))
    output = F.when(succeeded, empty_as_null(trim_white_space("output_text")))
    rollup_group = F.array(F.lit(None).cast("string"))
    groups = F.when(output.isNull(), rollup_group).otherwise(
        F.array_append(rollup_group, output)
    )
    metrics = {
        "launches": F.count("*"),
        "successes": F.count_if(succeeded),
        "avg_time": F.avg(elapsed_sec),
        "std_time": F.stddev_samp(elapsed_sec),
        "best_log_id": F.min(
            F.when(elapsed_sec.isNotNull(), F.struct(elapsed_sec, "log_id"))
        )["log_id"],
    }
    totals = (
        logs.withColumn("output", F.explode(groups))
        .groupBy("data_size", "output")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )

    def summarize_by_size(df: DataFrame) -> DataFrame:
        rollup_metrics = [
            F.max(F.when(F.col("output").isNull(), F.col(name))).alias(name)
            for name in metrics
        ]
        return df.groupBy("data_size").agg(
            *rollup_metrics, F.count("output").alias("different_outputs")
        )

    return job.keep_current("summary", totals, summarize_by_size)
