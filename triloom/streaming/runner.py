"""Run streaming queries from checkpoints and write each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from triloom.session import is_local, session_settings, shuffle_partitions
from triloom.sources.ledger import AppendOnlyTable
from triloom.sources.outputs import VersionedOutput
from triloom.sources.storage import exists

# Late rows are never dropped, so state grows with the data and must be disk-backed on a cluster.
# These cluster defaults apply unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoints and outputs under ``work_dir``.

    Without an ``interval``, a run processes the available data and returns; the next run resumes from the
    checkpoint. With a trigger interval such as ``"5 minutes"``, it runs until stopped.
    """

    spark: SparkSession
    work_dir: str
    interval: str | None = None

    def output(self, name: str) -> VersionedOutput:
        """Return the named output, versioned by micro-batch ID."""
        return VersionedOutput(self.spark, f"{self.work_dir}/{name}")

    def has_progress(self) -> bool:
        """Return whether a streaming query has ever been started in the work directory."""
        return exists(self.spark, f"{self.work_dir}/progress")

    def run(self, **writers: DataStreamWriter) -> None:
        """Run the named streaming queries concurrently. If one fails, stop them all and raise its error."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        queries = []
        try:
            # A query copies the session config when it starts, so the settings can be restored right after.
            with session_settings(self.spark, self._state_settings()):
                for name, writer in writers.items():
                    checkpoint_dir = f"{self.work_dir}/progress/{name}"
                    queries.append(
                        writer.option("checkpointLocation", checkpoint_dir)
                        .trigger(**trigger)
                        .start()
                    )
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()

    def keep_current(
        self,
        name: str,
        totals: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply ``transform`` to a streaming aggregation and write it every micro-batch; return the latest version."""
        output = self.output(name)
        write_batch = make_idempotent_batch_writer(
            output, lambda df, path: transform(df).write.parquet(path)
        )
        self.run(
            **{
                name: totals.writeStream.outputMode("complete").foreachBatch(
                    write_batch
                )
            }
        )
        return output.read_or_empty(transform(totals).schema)

    def _state_settings(self) -> dict[str, str]:
        if not is_local(self.spark):
            return {
                name: self.spark.conf.get(name, value)
                for name, value in STATE_SETTINGS.items()
            }
        # Each partition opens and commits its own state stores; local mode needs only one partition per core.
        cores = self.spark.sparkContext.defaultParallelism
        return {
            "spark.sql.shuffle.partitions": str(
                min(cores, shuffle_partitions(self.spark))
            )
        }


def make_idempotent_batch_writer(
    output: VersionedOutput, write: Callable[[DataFrame, str], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that calls ``write`` to create one output version per micro-batch.

    While ``write`` runs, the output still exposes the previous batch's version. Spark replays a batch that was
    not committed to the checkpoint; if its version already exists, the replay only rebuilds the streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = output.version()
        if latest_version is None or latest_version < batch_id:
            with output.replacing(batch_id) as output_dir:
                write(batch_df, output_dir)
        elif latest_version == batch_id:
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{output.root} is ahead of the stream's saved progress; use a new folder"
            )

    return process_batch


def make_idempotent_batch_appender(
    table: AppendOnlyTable,
    transform: Callable[[DataFrame, int], DataFrame],
    has_state: bool = False,
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that transforms each micro-batch and appends the result exactly once.

    If ``has_state`` is true, a replayed batch is still consumed to rebuild the streaming state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_count = table.appends()
        if append_count == batch_id:
            table.append(transform(batch_df, batch_id))
        elif append_count != batch_id + 1:
            raise RuntimeError(
                f"{table.root} doesn't match the stream's saved progress; use a new folder"
            )
        elif has_state:
            batch_df.write.format("noop").mode("append").save()

    return process_batch
