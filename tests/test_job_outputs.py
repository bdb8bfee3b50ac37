"""Tests for the outputs that jobs write, including reruns and recovery from interrupted runs."""

import json
import re
from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    assert_matches_sql,
    physical_plan,
    run_sql,
    collect_sorted_rows,
    write_tables,
)
from triloom.plans.hospital import database, reports
from triloom.plans.hospital import duckdb_sql as hospital_sql
from triloom.plans.points import file_job
from triloom.plans.points.file_job import (
    BadInputError,
    classify_files,
    classify_one_query,
    read_predictions,
)
from triloom.plans.sweeps import duckdb_sql as sweeps_sql
from triloom.registry import JOBS
from triloom.session import session_settings
from triloom.sources import storage
from triloom.sources.outputs import VersionedOutput
from triloom.sources.schemas import ENCOUNTERS, HOSPITAL_TABLES, SWEEP_RUNS


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def read_json_lines(folder):
    return [
        json.loads(line)
        for path in Path(folder).glob("*.json")
        for line in path.read_bytes().splitlines()
    ]


def test_database_setup_is_idempotent(spark, hostile_dir, tmp_path):
    first_result = collect_sorted_rows(
        JOBS["hospital_database_setup"](spark, hostile_dir, str(tmp_path))
    )
    files = read_folder_contents(tmp_path)
    assert (
        collect_sorted_rows(
            JOBS["hospital_database_setup"](spark, hostile_dir, str(tmp_path))
        )
        == first_result
    )
    assert read_folder_contents(tmp_path) == files and len(first_result) == 58
    for name, schema in HOSPITAL_TABLES.items():
        assert (
            spark.sql(f"SELECT * FROM {database.DELIVERY_DATABASE}.{name}").columns
            == schema.names
        )


def test_report_failure_aborts_batch_without_publishing(spark, hostile_dir, tmp_path):
    with mock.patch.object(
        reports, "claims_for_year", side_effect=OSError
    ), pytest.raises(OSError):
        JOBS["hospital_report_batch"](spark, hostile_dir, str(tmp_path))
    assert not VersionedOutput(spark, str(tmp_path / "reports")).exists()


def test_sql_script_resolves_tables_by_name(spark, hostile_dir):
    script = (
        "SELECT count(*) AS pairs FROM {} pr JOIN patients pa ON pr.patient = pa.id;"
    )
    result_df = JOBS["hospital_sql_entry"](
        spark, hostile_dir, script.format("procedures")
    )
    assert_matches_sql(result_df, hostile_dir, script.format("patient_procedures"))
    patients_df = JOBS["hospital_sql_entry"](
        spark, hostile_dir, "SELECT * FROM patients"
    )
    assert patients_df.columns == HOSPITAL_TABLES["patients"].names


@pytest.mark.parametrize(
    ("job", "sql", "stop_at"),
    [
        *[
            ("encounter_delivery_upsert", hospital_sql.ENCOUNTER_DELIVERY_UPSERT, step)
            for step in (1, 2, 3)
        ],
        *[
            ("hospital_report_batch", hospital_sql.HOSPITAL_REPORT_BATCH, step)
            for step in (2, 3)
        ],
        *[("run_history_merge", sweeps_sql.RUN_HISTORY_MERGE, step) for step in (1, 2)],
    ],
    ids=lambda value: "sql" if "SELECT" in str(value) else None,
)
def test_restart_after_interruption_produces_same_result(
    spark, hostile_dir, tmp_path, monkeypatch, job, sql, stop_at
):
    original_make_marker = storage.make_marker
    markers = []

    def make_marker_or_interrupt(session, path):
        markers.append(path)
        if len(markers) == stop_at:
            raise KeyboardInterrupt
        original_make_marker(session, path)

    monkeypatch.setattr(storage, "make_marker", make_marker_or_interrupt)
    with pytest.raises(KeyboardInterrupt):
        JOBS[job](spark, hostile_dir, str(tmp_path))
    assert_matches_sql(JOBS[job](spark, hostile_dir, str(tmp_path)), hostile_dir, sql)


@pytest.mark.parametrize(
    ("job", "table", "schema"),
    [
        ("encounter_delivery_upsert", "encounters", ENCOUNTERS),
        ("run_history_merge", "", SWEEP_RUNS),
    ],
)
def test_merge_is_idempotent_for_table_and_report(
    spark, hostile_dir, tmp_path, job, table, schema
):
    states = []
    for _ in range(2):
        result_df = JOBS[job](spark, hostile_dir, str(tmp_path))
        stored_df = VersionedOutput(spark, str(tmp_path / table)).read()
        assert stored_df.columns == schema.names
        states.append((collect_sorted_rows(result_df), collect_sorted_rows(stored_df)))
    assert states[0] == states[1]


def test_upsert_quarantines_rejected_lines(spark, hostile_dir, tmp_path):
    JOBS["encounter_delivery_upsert"](spark, hostile_dir, str(tmp_path))
    rejected_filter = f"folder = 'encounters' AND NOT {hospital_sql.ACCEPTED}"
    sql = f"SELECT line_id, file_name, line_no, line FROM {hospital_sql.PLAIN_LINES} WHERE {rejected_filter}"
    assert_matches_sql(
        VersionedOutput(spark, str(tmp_path / "quarantine")).read(), hostile_dir, sql
    )


def test_validation_routes_every_encounter_to_valid_or_quarantine(
    spark, sample_dir, hostile_dir, tmp_path
):
    JOBS["encounter_validation"](spark, sample_dir, str(tmp_path))
    JOBS["encounter_validation"](spark, hostile_dir, str(tmp_path))
    valid_df, quarantine_df = (
        VersionedOutput(spark, str(tmp_path)).read(part=f"outcome={name}")
        for name in ("valid", "quarantine")
    )
    assert dict(valid_df.dtypes)["started_at"] == "timestamp" and collect_sorted_rows(
        valid_df.select("status").distinct()
    ) == [("ok",)]
    assert (
        set(ENCOUNTERS.names) < set(quarantine_df.columns)
        and quarantine_df.filter("status = 'ok'").isEmpty()
    )
    all_ids_df = valid_df.select("id").union(quarantine_df.select("id"))
    assert_matches_sql(all_ids_df, hostile_dir, "SELECT DISTINCT id FROM encounters")


def test_detail_table_year_filter_prunes_partitions(
    spark, sample_dir, hostile_dir, tmp_path
):
    JOBS["procedure_detail_table"](spark, sample_dir, str(tmp_path))
    JOBS["procedure_detail_table"](spark, hostile_dir, str(tmp_path))
    year_df = VersionedOutput(spark, str(tmp_path)).read().filter("start_year = 2022")
    assert re.search(
        r"PartitionFilters: \[[^]]*start_year#\d+ = 2022", physical_plan(year_df)
    )
    sql = (
        f"SELECT * FROM ({hospital_sql.PROCEDURE_DETAIL_TABLE}) WHERE start_year = 2022"
    )
    assert_matches_sql(year_df, hostile_dir, sql)


def test_invalid_training_lines_are_quarantined_with_raw_text(
    spark, hostile_dir, tmp_path
):
    parsed_df = JOBS["labelled_vector_scan"](spark, hostile_dir, str(tmp_path))
    quarantine_df = VersionedOutput(spark, str(tmp_path)).read()
    assert quarantine_df.columns == ["line_id", "data_file", "line", "status"]
    assert collect_sorted_rows(quarantine_df.drop("line")) == collect_sorted_rows(
        parsed_df.filter("status <> 'ok'").drop("features", "label")
    )


def test_predictions_are_partitioned_by_training_file(spark, hostile_dir, tmp_path):
    predictions_df = JOBS["knn_classify_per_file"](spark, hostile_dir, str(tmp_path))
    partition_dirs = list(
        Path(VersionedOutput(spark, str(tmp_path)).path()).glob("training_set=*")
    )
    assert (
        len(partition_dirs)
        == predictions_df.select("data_file").distinct().count()
        == 4
    )


class TestFileJob:
    @pytest.fixture
    def paths(self, tmp_path):
        """Write a query and two training files of equidistant points, the last labelled ``late``."""
        (tmp_path / "in").mkdir()
        (tmp_path / "in" / "a.csv").write_text(
            "feature_0,target\r\n" + "1,0,0,0,0,0,early\r\n" * 900
        )
        (tmp_path / "in" / "b.csv").write_text(
            "1,0,0,0,0,0,early\n" * 400 + "\n-1, 0,0,0,0,0, late"
        )
        (tmp_path / "query,1.txt").write_text("1,0,0,0,0,0,0\nignored")
        return [str(tmp_path / name) for name in ("in", "out", "query,1.txt")]

    def test_distance_ties_resolve_to_last_line_for_any_split_size(self, spark, paths):
        for split_size in ("1500", "128m"):
            with session_settings(
                spark, {"spark.sql.files.maxPartitionBytes": split_size}
            ):
                result_df = classify_files(spark, *paths, strict=True)
            assert collect_sorted_rows(result_df.drop("parameter_file")) == [
                ("late", 1, 1)
            ]

    def test_invalid_line_is_quarantined_or_raises_in_strict_mode(self, spark, paths):
        Path(paths[0], "c.csv").write_text("1,,0,0,0,0,gap\n0,0,0,0,0,0,new\n")
        with pytest.raises(BadInputError, match="bad_number line in .*c.csv"):
            classify_files(spark, *paths, strict=True)
        with pytest.raises(FileNotFoundError):
            read_predictions(spark, paths[1])
        assert classify_files(spark, *paths).first().predicted_label == "new"
        (rejected_row,) = read_json_lines(
            f"{VersionedOutput(spark, paths[1]).path()}/quarantine"
        )
        assert (rejected_row["line"], rejected_row["status"]) == (
            "1,,0,0,0,0,gap",
            "bad_number",
        )

    def test_empty_parameter_file_is_quarantined_or_raises_in_strict_mode(
        self, spark, paths
    ):
        Path(paths[2]).write_text("")
        with pytest.raises(BadInputError, match="short line in .*query,1.txt"):
            classify_files(spark, *paths, strict=True)
        assert collect_sorted_rows(classify_files(spark, *paths)) == []
        (rejected_row,) = read_json_lines(
            f"{VersionedOutput(spark, paths[1]).path()}/quarantine"
        )
        assert (
            rejected_row["file"].endswith("query,1.txt")
            and rejected_row["status"] == "short"
        )

    def test_training_files_are_read_once(self, spark, paths, monkeypatch):
        lines_read = spark.sparkContext.accumulator(0)
        original_parse = file_job.parse_training_lines

        def count_rows(batches):
            for batch in batches:
                lines_read.add(len(batch))
                yield batch

        def count_and_parse(lines, dimensions):
            return original_parse(
                lines.mapInArrow(count_rows, lines.schema), dimensions
            )

        monkeypatch.setattr(file_job, "parse_training_lines", count_and_parse)
        classify_files(spark, *paths, strict=True).collect()
        assert lines_read.value == 901 + 402

    def test_single_query_writes_only_predicted_label(self, spark, paths):
        Path(paths[0], "z 100%.csv").write_text("1,0,0,0,0,0,last file\nbad line")
        assert collect_sorted_rows(classify_one_query(spark, *paths)) == [
            ("last file", 1, 1.0, 1.0, 1302)
        ]
        assert collect_sorted_rows(
            spark.read.text(VersionedOutput(spark, paths[1]).path())
        ) == [("last file",)]
        Path(paths[2]).write_text("0,0,0,0,0,0,0")
        with pytest.raises(BadInputError, match="bad_k"):
            classify_one_query(spark, *paths)

    @pytest.mark.parametrize("missing", range(3))
    def test_missing_path_is_rejected(self, spark, paths, missing):
        paths[missing] = "" if missing == 1 else paths[missing] + "-absent"
        with pytest.raises((FileNotFoundError, ValueError)):
            classify_files(spark, *paths)


@pytest.mark.parametrize(
    ("job", "name", "kinds"),
    [
        ("run_results_publish", "run_records", ["csv"]),
        ("run_throughput_report", "throughput", ["csv", "json"]),
        ("run_report_json", "run_report", ["json"]),
    ],
)
def test_publish_adds_snapshot_and_replaces_latest_copy(
    spark, sample_dir, hostile_dir, tmp_path, job, name, kinds
):
    def read_sorted_lines(folder):
        return sorted(
            line
            for path in Path(folder).rglob("part-*")
            for line in path.read_bytes().splitlines()
        )

    JOBS[job](spark, sample_dir, str(tmp_path))
    first_run_files = read_folder_contents(tmp_path)
    JOBS[job](spark, hostile_dir, str(tmp_path))
    assert first_run_files.items() <= read_folder_contents(tmp_path).items()
    assert len({path.stem for path in tmp_path.glob(f"{name}_????????_??????.*")}) == 2
    for file_format in kinds:
        old_snapshot, new_snapshot = sorted(
            tmp_path.glob(f"{name}_????????_??????.{file_format}")
        )
        assert (
            read_sorted_lines(
                VersionedOutput(spark, f"{tmp_path}/{name}_latest.{file_format}").path()
            )
            == read_sorted_lines(new_snapshot)
            != read_sorted_lines(old_snapshot)
        )


def test_json_report_lists_parameters_outcomes_and_all_runs(
    spark, hostile_dir, tmp_path
):
    ((timestamp, *summary),) = collect_sorted_rows(
        JOBS["run_report_json"](spark, hostile_dir, str(tmp_path))
    )
    _, [counts] = run_sql(
        hostile_dir,
        "SELECT count(*), count_if(success), count_if(NOT success) FROM sweep_runs",
    )
    parameters = [
        [2, 4, 8, 16],
        [1, 2, 4, 8],
        ["64mb", "64MB", "128MB", "256MB"],
        [999, 1000, 250_500, 10**12],
    ]
    assert summary == [*parameters, *counts, counts[0]]
    (header,) = read_json_lines(tmp_path / f"run_report_{timestamp}.json" / "header")
    assert list(header) == ["timestamp", "test_parameters", "summary"]
    results = read_json_lines(tmp_path / f"run_report_{timestamp}.json" / "results")
    assert len(results) == counts[0] and all(
        list(run) == SWEEP_RUNS.names for run in results
    )


def test_json_report_without_runs_has_empty_lists_and_zero_counts(spark, tmp_path):
    ((_, *summary),) = collect_sorted_rows(
        JOBS["run_report_json"](spark, write_tables(tmp_path))
    )
    assert summary == [[], [], [], [], 0, 0, 0, 0]
