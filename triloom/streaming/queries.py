"""Entry points for the streaming jobs over the Parquet tables in ``data_dir``.

Each job processes the available files, returns its current result and stops. Rerunning with the same
``work_dir`` processes only new files; without a ``work_dir``, the job starts from scratch under
``spark.checkpoint.dir``. With a trigger ``interval``, it runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from triloom.sources.storage import generate_temp_path
from triloom.sources.tables import read_table, stream_table
from triloom.streaming import hospital, points, sweeps
from triloom.streaming.runner import StreamJob


def _create_job(
    spark: SparkSession, work_dir: str | None, interval: str | None
) -> StreamJob:
    return StreamJob(spark, work_dir or generate_temp_path(spark, "stream"), interval)


def stream_encounter_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest exported encounter lines into a typed table and a quarantine table, exactly once."""
    export_lines = stream_table(spark, data_dir, "export_lines")
    return hospital.ingest_encounters(
        export_lines, _create_job(spark, work_dir, interval)
    )


def stream_class_summary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the count and average claim cost per encounter class as encounters arrive."""
    encounters = stream_table(spark, data_dir, "encounters")
    return hospital.summarize_encounter_classes(
        encounters, _create_job(spark, work_dir, interval)
    )


def stream_payer_monthly_claims(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain monthly claim totals per payer, handling duplicate and late-arriving encounters."""
    encounters = stream_table(spark, data_dir, "encounters")
    payers = read_table(spark, data_dir, "payers")
    return hospital.aggregate_monthly_claims(
        encounters, payers, _create_job(spark, work_dir, interval)
    )


def stream_procedure_payer_costs(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Join the procedure and encounter streams and maintain procedure costs per payer."""
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("patient_procedures", "encounters")
    ]
    payers = read_table(spark, data_dir, "payers")
    return hospital.aggregate_procedure_costs(
        *streams, payers, _create_job(spark, work_dir, interval)
    )


def stream_readmission_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track 30-day readmissions, revising them when late-arriving encounters change a patient's history."""
    encounters = stream_table(spark, data_dir, "encounters")
    return hospital.track_readmissions(
        encounters, _create_job(spark, work_dir, interval)
    )


def stream_knn_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Classify query points as they arrive against a fixed training set."""
    queries = stream_table(spark, data_dir, "query_points")
    training = read_table(spark, data_dir, "training_points")
    return points.score_streaming_queries(
        queries, training, _create_job(spark, work_dir, interval)
    )


def stream_knn_refresh(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update predictions for a fixed set of queries as training points arrive."""
    queries = read_table(spark, data_dir, "query_points")
    training = stream_table(spark, data_dir, "training_points")
    return points.refresh_standing_query_predictions(
        queries, training, _create_job(spark, work_dir, interval)
    )


def stream_run_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor a running sweep: success counts, timing, fastest launch and distinct output count per data size."""
    return sweeps.monitor_launches(
        stream_table(spark, data_dir, "job_logs"),
        _create_job(spark, work_dir, interval),
    )
