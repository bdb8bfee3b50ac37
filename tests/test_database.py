"""Tests for the hospital databases and their landing layer. All delivery data is synthetic."""

from pathlib import Path

import pytest

from tests.support import assert_matches_sql, collect_sorted_rows, write_tables
from tests.test_jobs_match_sql import REFERENCE_QUERIES
from triloom.plans.hospital import refresh
from triloom.registry import JOBS
from triloom.sources import delimited, storage
from triloom.sources.outputs import VersionedOutput

LONG_NAME = "процедуры_" * 30 + ".csv"


def make_delivery_lines(file_name="f.csv", **files):
    lines = [
        (folder, line_no, line)
        for folder, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    return [
        {
            "line_id": line_id,
            "folder": folder,
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }
        for line_id, (folder, line_no, line) in enumerate(lines)
    ]


def test_new_delivery_replaces_tables_and_reports_in_same_work_dir(spark, tmp_path):
    work_dir = str(tmp_path / "work")
    for name in ("Mutual", "Union"):
        lines = make_delivery_lines(
            payers=["Id,NAME", f"y,{name}"],
            encounters=["Id", "e,2022,,,,y,,,,NaN, 7 ,12d"],
        )
        data_dir = write_tables(tmp_path / name, export_lines=lines)
        JOBS["hospital_sql_entry"](spark, data_dir)
        assert collect_sorted_rows(
            JOBS["hospital_report_batch"](spark, data_dir, work_dir)
        ) == [("claims", 1, "e", None, name, 7.0)]
        assert collect_sorted_rows(spark.sql("SELECT name FROM payers")) == [(name,)]
    assert collect_sorted_rows(
        spark.sql("SELECT base_encounter_cost, payer_coverage FROM encounters")
    ) == [(None, None)]

    files = spark.table("payers").inputFiles()
    spark.sql("DROP TABLE hospital_delivery.payers")
    assert files and all(storage.exists(spark, file) for file in files)


@pytest.mark.parametrize(
    "job",
    [
        "delimited_scan",
        "headered_csv_scan",
        "encounter_class_summary",
        "knn_classify_per_file",
    ]
    + ["hospital_database_setup", "hospital_report_batch"],
)
def test_supports_long_non_ascii_file_names(spark, tmp_path, monkeypatch, job):
    monkeypatch.delattr(delimited, "_header_lines")
    files = {
        "patients": ["Id", "p"],
        "encounters": ["ENCOUNTERCLASS,TOTAL_CLAIM_COST", "wellness,2022"],
    }
    data_dir = write_tables(
        tmp_path,
        export_lines=make_delivery_lines(
            LONG_NAME, patient_procedures=["START", "x"], **files
        ),
        training_lines=[
            {"line_id": 1, "data_file": LONG_NAME, "line": "0,0,0,0,0,0,a"}
        ],
        parameter_files=[{"file_id": 1, "content": "1,0,0,0,0,0,0"}],
    )
    result_df = JOBS[job](spark, data_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, data_dir, REFERENCE_QUERIES[job])


class TestRefresh:
    STORED = {
        "patients": [
            {"id": "p1", "first_name": "Ada", "last_name": ""},
            {"id": "p2", "first_name": "Bo"},
        ],
        "patient_procedures": [{"code": "stored"}],
    }
    FIRST = make_delivery_lines(
        patients=[
            "\ufefflast,Id,FIRST\r",
            '"Lee, ""B""",p2,old',
            "last,Id,FIRST",
            "Lee,p2,",
            "",
            "No,,Id",
            "short",
        ],
        patient_procedures=["START,CODE", "2022,twice", "2022,twice"],
    )
    SECOND = make_delivery_lines(
        patients=["Id,FIRST", "p3,Cy"], patient_procedures=["CODE", "later"]
    )

    def run(self, spark, folder, name, lines):
        data_dir = write_tables(folder / name, export_lines=lines, **self.STORED)
        JOBS["hospital_db_refresh"](spark, data_dir, f"{folder}/db")
        queries = (
            "SELECT id, first, last FROM patients",
            "SELECT code FROM hospital_db.procedures",
        )
        return [collect_sorted_rows(spark.sql(query)) for query in queries]

    def test_each_delivery_is_applied_exactly_once(self, spark, tmp_path):
        patients = [("p1", "Ada", ""), ("p2", None, "Lee")]
        procedure_codes = [("stored",), ("twice",), ("twice",)]
        assert self.run(spark, tmp_path, "a", self.FIRST) == [patients, procedure_codes]
        (delivery_dir,) = Path(tmp_path, "db", "deliveries").iterdir()
        quarantine_df = VersionedOutput(spark, str(delivery_dir)).read(
            part="outcome=quarantine"
        )
        assert collect_sorted_rows(quarantine_df.select("line")) == [
            ("No,,Id",),
            ("last,Id,FIRST",),
            ("short",),
        ]

        expected_merged = [
            [*patients, ("p3", "Cy", None)],
            [("later",), *procedure_codes],
        ]
        assert self.run(spark, tmp_path, "b", self.SECOND) == expected_merged
        assert self.run(spark, tmp_path, "c", self.FIRST[::-1]) == expected_merged

    @pytest.mark.parametrize("marker", ["/patients/", "_APPLIED"])
    def test_restart_does_not_duplicate_procedures(
        self, spark, tmp_path, monkeypatch, marker
    ):
        original_make_marker = storage.make_marker

        def fail_on_marker(session, path):
            if marker in path:
                raise OSError("crash made up for the test")
            original_make_marker(session, path)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
            patch.setattr(refresh.storage, "make_marker", fail_on_marker)
            self.run(spark, tmp_path, "a", self.SECOND)
        patients, procedure_codes = self.run(spark, tmp_path, "b", self.SECOND)
        assert len(patients) == 3 and procedure_codes == [("later",), ("stored",)]
