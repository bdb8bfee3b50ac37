"""Nearest-neighbour classification over streaming queries or streaming training points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triloom.operators.neighbours import (
    Rule,
    majority_vote,
    search_few_queries,
    select_nearest,
)
from triloom.plans.points.common import (
    is_valid_query,
    filter_labelled,
    filter_valid_points,
    filter_valid_queries,
)
from triloom.sources.ledger import AppendOnlyTable
from triloom.streaming.runner import (
    StreamJob,
    make_idempotent_batch_appender,
    make_idempotent_batch_writer,
)

_ANSWER_SCHEMA = "query_id bigint, status string, predicted_label string"
_PREDICTION_SCHEMA = "query_id bigint, predicted_label string, votes int, radius double"


def score_streaming_queries(
    queries: DataFrame, points: DataFrame, job: StreamJob
) -> DataFrame:
    """Append one result per incoming query, marking invalid queries ``rejected``, and return all results."""
    training = filter_labelled(filter_valid_points(points))
    results = AppendOnlyTable(
        job.spark, f"{job.work_dir}/answers", StructType.fromDDL(_ANSWER_SCHEMA)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        votes = majority_vote(
            search_few_queries(filter_valid_queries(batch_df), training), ["query_id"]
        )
        statuses = batch_df.select(
            "query_id",
            F.when(is_valid_query(), "ok").otherwise("rejected").alias("status"),
        )
        return statuses.join(
            votes.select("query_id", "predicted_label"), "query_id", "left"
        )

    job.run(
        answers=queries.writeStream.foreachBatch(
            make_idempotent_batch_appender(results, score_batch)
        )
    )
    return results.read()


def refresh_standing_query_predictions(
    queries: DataFrame, points: DataFrame, job: StreamJob
) -> DataFrame:
    """Update and return predictions for a fixed set of queries as training points arrive.

    A point outside a query's k nearest neighbours can never re-enter them, so only those neighbours are
    stored and each micro-batch searches only its own points.
    """
    valid_queries = filter_valid_queries(queries)
    max_k = valid_queries.agg(F.coalesce(F.max("k"), F.lit(1))).first()[0]
    state = job.output("state")
    schema = StructType.fromDDL(_PREDICTION_SCHEMA)

    def refresh_predictions(batch_df: DataFrame, output_dir: str) -> None:
        nearest = search_few_queries(valid_queries, batch_df)
        if state.exists():
            nearest = select_nearest(
                nearest.union(state.read(nearest.schema, "neighbours")), Rule(), max_k
            )
        nearest.write.parquet(f"{output_dir}/neighbours")
        stored_neighbours = job.spark.read.schema(nearest.schema).parquet(
            f"{output_dir}/neighbours"
        )
        majority_vote(stored_neighbours, ["query_id"]).select(
            *schema.names
        ).write.parquet(f"{output_dir}/predictions")

    job.run(
        state=filter_labelled(filter_valid_points(points)).writeStream.foreachBatch(
            make_idempotent_batch_writer(state, refresh_predictions)
        )
    )
    return state.read_or_empty(schema, "predictions")
