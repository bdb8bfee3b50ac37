"""Test that streaming jobs match the batch result after restarts, out-of-order data and crashes."""

import itertools
import math
import os
import random
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.hostile_tables import generate_adversarial_tables
from tests.support import make_arrow_table, assert_matches_sql, collect_sorted_rows
from triloom.registry import JOBS
from triloom.session import session_settings
from triloom.sources import ledger, storage
from triloom.sources.tables import stream_table
from triloom.streaming import duckdb_sql, hospital, runner
from triloom.streaming.runner import STATE_SETTINGS, StreamJob

# Maps each job to its streaming source tables.
STREAMED_TABLES_BY_JOB = {
    "stream_encounter_ingest": ["export_lines"],
    "stream_class_summary": ["encounters"],
    "stream_payer_monthly_claims": ["encounters"],
    "stream_procedure_payer_costs": ["encounters", "patient_procedures"],
    "stream_readmission_alerts": ["encounters"],
    "stream_knn_scoring": ["query_points"],
    "stream_knn_refresh": ["training_points"],
    "stream_run_monitor": ["job_logs"],
}
NUM_BATCHES = 3


@pytest.fixture(autouse=True)
def few_state_files(spark):
    """Reduce the number of state files, which are created per partition and dominate the test runtime."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


class IncrementalSource:
    """A data directory whose streaming tables receive their rows in random order, one batch at a time."""

    def __init__(self, folder, streamed_tables):
        self.data_dir = str(folder / "data")
        self.work_dir = str(folder / "work")
        self._tables = generate_adversarial_tables(seed=2)
        self._streamed = streamed_tables
        for table_name, rows in self._tables.items():
            random.Random(0).shuffle(rows)
            Path(self.data_dir, f"{table_name}.parquet").mkdir(parents=True)
            if table_name not in streamed_tables:
                self._write(table_name, rows, 0)

    def _write(self, table_name, rows, batch_index):
        pq.write_table(
            make_arrow_table(table_name, rows),
            f"{self.data_dir}/{table_name}.parquet/{batch_index}.parquet",
        )

    def deliver(self, batch_index):
        for table_name in self._streamed:
            self._write(
                table_name,
                self._tables[table_name][batch_index::NUM_BATCHES],
                batch_index,
            )

    def run_and_check(self, spark, job):
        result_df = JOBS[job](spark, self.data_dir, self.work_dir)
        assert_matches_sql(result_df, self.data_dir, getattr(duckdb_sql, job.upper()))


@pytest.mark.parametrize("job", STREAMED_TABLES_BY_JOB)
def test_stream_matches_batch_result_after_each_restart(spark, tmp_path, job):
    source = IncrementalSource(tmp_path, STREAMED_TABLES_BY_JOB[job])
    assert collect_sorted_rows(JOBS[job](spark, source.data_dir, source.work_dir)) == []
    for batch_index in range(NUM_BATCHES):
        source.deliver(batch_index)
        source.run_and_check(spark, job)
    source.run_and_check(spark, job)
    assert not spark.streams.active


def test_cluster_run_uses_rocksdb_state_store_and_restores_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "is_local", lambda session: False)
    source = IncrementalSource(
        tmp_path, STREAMED_TABLES_BY_JOB["stream_procedure_payer_costs"]
    )
    for batch_index in range(2):
        source.deliver(batch_index)
        source.run_and_check(spark, "stream_procedure_payer_costs")
    assert any(Path(source.work_dir).rglob("*.changelog"))
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


@pytest.mark.parametrize(
    "marked", [False, True], ids=["before the output is complete", "after it is"]
)
@pytest.mark.parametrize(
    "job", [job for job in STREAMED_TABLES_BY_JOB if job != "stream_encounter_ingest"]
)
def test_exactly_once_after_mid_batch_crash(spark, tmp_path, monkeypatch, job, marked):
    source = IncrementalSource(tmp_path, STREAMED_TABLES_BY_JOB[job])
    source.deliver(0)
    JOBS[job](spark, source.data_dir, source.work_dir)
    original_make_marker = storage.make_marker

    def crash_on_commit(session, path):
        if marked:
            original_make_marker(session, path)
        raise OSError("crash made up for the test")

    source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(storage, "make_marker", crash_on_commit)
        JOBS[job](spark, source.data_dir, source.work_dir)
    source.deliver(2)
    source.run_and_check(spark, job)


def has_join_state(work_dir):
    return any(Path(work_dir).rglob("*keyToNumValues"))


def test_procedure_batches_are_joined_without_join_state(as_if_large, tmp_path):
    source = IncrementalSource(
        tmp_path, STREAMED_TABLES_BY_JOB["stream_procedure_payer_costs"]
    )
    for batch_index in range(NUM_BATCHES):
        source.deliver(batch_index)
        source.run_and_check(as_if_large, "stream_procedure_payer_costs")
    assert not has_join_state(source.work_dir)


@pytest.mark.parametrize("first_interval", [None, "1 second"])
def test_edge_case_procedures_are_counted_once_in_any_arrival_order(
    spark, tmp_path, monkeypatch, first_interval
):
    original_run = StreamJob.run
    monkeypatch.setattr(
        StreamJob,
        "run",
        lambda job, **writers: original_run(replace(job, interval=None), **writers),
    )
    file_counter = itertools.count()

    def write_batch(table_name, columns, rows):
        (tmp_path / f"{table_name}.parquet").mkdir(exist_ok=True)
        table = make_arrow_table(
            table_name, [dict(zip(columns, row, strict=True)) for row in rows]
        )
        pq.write_table(
            table, tmp_path / f"{table_name}.parquet" / f"{next(file_counter)}.parquet"
        )

    def append_and_run(encounters, procedures, interval=None):
        write_batch("encounters", ["id", "payer"], encounters)
        write_batch("patient_procedures", ["encounter", "base_cost"], procedures)
        return set(
            collect_sorted_rows(
                JOBS["stream_procedure_payer_costs"](
                    spark, str(tmp_path), str(tmp_path / "work"), interval
                )
            )
        )

    write_batch("payers", ["id", "name"], [("p", "P")])
    procedures = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", math.nan),
        ("", 4.0),
        (None, 8.0),
        ("A", 16.0),
    ]
    totals = append_and_run(
        [("a", "p"), ("a", "p"), ("c", "q"), (None, "r")], procedures, first_interval
    )
    assert totals == {("p", "P", 2, 2.0, 1.0)}
    totals = append_and_run(
        [("a", "p"), ("b", None)],
        [("a", 2.0), ("b", None), (None, 8.0), ("", math.inf)],
    )
    assert totals == {("p", "P", 3, 4.0, 2.0), (None, None, 2, None, None)}
    assert append_and_run([], []) == totals
    assert append_and_run([("b", None), ("", "q")], [("c", -1.0)]) == totals | {
        ("q", None, 3, 3.0, 4.0)
    }
    assert has_join_state(tmp_path / "work") == bool(first_interval)


@pytest.mark.parametrize(
    "marked", [False, True], ids=["before the totals are complete", "after they are"]
)
def test_exactly_once_after_crash_with_input_already_stored(
    spark, tmp_path, monkeypatch, marked
):
    monkeypatch.setattr(runner, "is_local", lambda session: False)
    source = IncrementalSource(
        tmp_path, STREAMED_TABLES_BY_JOB["stream_procedure_payer_costs"]
    )
    source.deliver(0)
    source.run_and_check(spark, "stream_procedure_payer_costs")
    original_make_marker = storage.make_marker

    def crash_on_totals_commit(session, path):
        is_totals = path.startswith(f"{source.work_dir}/totals")
        if marked or not is_totals:
            original_make_marker(session, path)
        if is_totals:
            raise OSError("crash made up for the test")

    source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(storage, "make_marker", crash_on_totals_commit)
        source.run_and_check(spark, "stream_procedure_payer_costs")
    source.deliver(2)
    source.run_and_check(spark, "stream_procedure_payer_costs")


def test_ingest_writes_no_duplicates_when_last_commit_is_lost(spark, tmp_path):
    source = IncrementalSource(tmp_path, ["export_lines"])
    source.deliver(0)
    source.run_and_check(spark, "stream_encounter_ingest")
    for commit_file in Path(source.work_dir).glob("progress/encounters/commits/*"):
        commit_file.unlink()
    source.deliver(1)
    source.run_and_check(spark, "stream_encounter_ingest")


def test_single_run_handles_multiple_micro_batches_with_skewed_patient_key(
    as_if_large, tmp_path
):
    source = IncrementalSource(tmp_path, ["encounters"])
    for batch_index in range(NUM_BATCHES):
        source.deliver(batch_index)
    job = StreamJob(as_if_large, source.work_dir)
    single_file_batches = stream_table(
        as_if_large, source.data_dir, "encounters", bytes_per_batch=1
    )
    alerts_df = hospital.track_readmissions(single_file_batches, job)
    assert hospital.get_readmission_links_table(job).appends() == NUM_BATCHES
    assert_matches_sql(alerts_df, source.data_dir, duckdb_sql.STREAM_READMISSION_ALERTS)


def test_micro_batch_reads_and_file_listings_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    def make_encounter(patient, day):
        timestamp = f"{date(2015, 1, 1) + timedelta(day)}T00:00Z"
        return {
            "id": f"{patient}-{day}",
            "patient": patient,
            "start_time": timestamp,
            "stop_time": timestamp,
        }

    history = [make_encounter("hot", day) for day in range(0, 2000, 2)] + [
        make_encounter(f"p{n % 500}", n) for n in range(2000)
    ]
    (tmp_path / "encounters.parquet").mkdir()
    for batch_index, rows in enumerate(
        [
            history,
            *(
                [make_encounter("hot", 200 * n + 1), make_encounter(f"p{n}", 490)]
                for n in range(9)
            ),
        ]
    ):
        path = tmp_path / "encounters.parquet" / f"{batch_index}.parquet"
        pq.write_table(make_arrow_table("encounters", rows), path)
        os.utime(path, (batch_index, batch_index))

    read_stats, list_calls = [], []
    original_read_around = ledger.AppendOnlyTable.read_around
    original_list_names = storage.list_names

    def spy_read_around(self, probes):
        df = original_read_around(self, probes)
        read_stats.append((df.count(), len(list_calls)))
        return df

    monkeypatch.setattr(ledger, "ROWS_PER_FILE", 100)
    monkeypatch.setattr(ledger.AppendOnlyTable, "read_around", spy_read_around)
    monkeypatch.setattr(
        storage,
        "list_names",
        lambda *args: list_calls.append(args) or original_list_names(*args),
    )
    single_file_batches = stream_table(
        spark, str(tmp_path), "encounters", bytes_per_batch=1
    )
    alerts_df = hospital.track_readmissions(
        single_file_batches, StreamJob(spark, str(tmp_path / "work"))
    )
    row_counts, list_call_counts = zip(*read_stats, strict=True)
    assert len(row_counts) == 9 and max(row_counts) < len(history) / 7
    assert (
        len(
            {
                current - previous
                for previous, current in itertools.pairwise(list_call_counts)
            }
        )
        == 1
    )
    assert_matches_sql(alerts_df, str(tmp_path), duckdb_sql.STREAM_READMISSION_ALERTS)


def test_late_encounters_update_then_retract_alert(spark, tmp_path):
    (tmp_path / "encounters.parquet").mkdir()

    def append_and_run(encounter_id, start_day, stop_time):
        row = {
            "id": encounter_id,
            "patient": "p",
            "start_time": f"2022-01-{start_day}T00:00Z",
            "stop_time": stop_time,
        }
        pq.write_table(
            make_arrow_table("encounters", [row]),
            tmp_path / "encounters.parquet" / f"{encounter_id}.parquet",
        )
        alerts_df = JOBS["stream_readmission_alerts"](
            spark, str(tmp_path), str(tmp_path / "work")
        )
        return collect_sorted_rows(
            alerts_df.select("encounter_id", "previous_encounter_id")
        )

    assert append_and_run("a", "01", "2022-01-02T00:00Z") == []
    assert append_and_run("d", "20", "2022-01-21T00:00Z") == [("d", "a")]
    assert append_and_run("b", "10", "2022-01-11T00:00Z") == [("b", "a"), ("d", "b")]
    assert append_and_run("c", "15", None) == [("b", "a"), ("c", "b")]
