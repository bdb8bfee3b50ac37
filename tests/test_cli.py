"""Tests for the CLI. All patient and payer data is synthetic."""

import pytest
from pyspark.errors import NumberFormatException

from tests.support import assert_matches_sql, collect_sorted_rows, write_tables
from triloom.cli import main
from triloom.plans.hospital.duckdb_sql import PAYER_CLAIMS_FOR_YEAR
from triloom.plans.sweeps.results_file import REPORTS, read_results
from triloom.registry import JOBS
from triloom.sources.outputs import VersionedOutput


@pytest.fixture
def hospital_files(spark, tmp_path):
    lines_by_table = {
        "payers": "y1,Mutual",
        "patients": "p1,,,,Ada,Quill",
        "organizations": "o1,Clinic",
        "encounters": "e1,2022-03-01T08:00Z,,p1,o1,y1,inpatient,,,10,90.5,40",
        "procedures": "2022-03-01T08:00Z,2022-03-01T09:00:00Z,p1,e1,007,Scan,80",
    }
    for table, line in lines_by_table.items():
        (tmp_path / table).mkdir()
        (tmp_path / table / f"{table}.csv").write_text(f"HEADER\r\n{line}")
    spark.sql("DROP DATABASE IF EXISTS hospital_db CASCADE")
    yield str(tmp_path)
    spark.sql("USE default")
    spark.sql("DROP DATABASE IF EXISTS hospital_db CASCADE")


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS) and all(
        line.endswith(".") for line in lines
    )


def test_run_passes_options_to_job_and_saves_result(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "payer_claims_for_year",
            sample_dir,
            "--year",
            "2019",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(
        saved_df, sample_dir, PAYER_CLAIMS_FOR_YEAR.replace("2022", "2019")
    )


@pytest.mark.parametrize(
    "command", ["run pivot_mean data --strict", "run nothing data", "classify in"]
)
def test_invalid_arguments_exit_with_usage_error(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())


def test_sql_runs_on_csv_directories(hospital_files, capsys):
    script = "SELECT pa.last, code, int(description) FROM hospital_db.procedures JOIN patients pa ON patient = id;"
    with pytest.raises(NumberFormatException):
        main(["sql", "--files", hospital_files, "-e", script])
    main(["sql", "--files", hospital_files, "--lenient", "-e", script])
    assert "|Quill|007 |NULL " in capsys.readouterr().out


def test_reports_run_on_csv_directories(spark, hospital_files, tmp_path):
    main(["reports", hospital_files, str(tmp_path / "out")])
    assert collect_sorted_rows(
        VersionedOutput(spark, str(tmp_path / "out")).read()
    ) == [
        ("claims", 1, "e1", None, "Mutual", 90.5),
        ("costliest", 1, "e1", "Ada Quill", "Mutual", 80.0),
        ("longest", 1, "e1", "Ada Quill", None, 3600.0),
    ]


def test_classify_supports_custom_vector_dimensions(spark, tmp_path, capsys):
    (tmp_path / "train.csv").write_text("0,0,near\n1,0,near\n9,9,far\n")
    (tmp_path / "query.txt").write_text("3,0.2,0")
    main(
        [
            "classify",
            *(str(tmp_path / name) for name in ("train.csv", "out", "query.txt")),
            "--dimensions",
            "2",
        ]
    )
    assert "|near           |2    |3     |" in capsys.readouterr().out


def test_sql_opens_refreshed_database(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, patient_procedures=[{"code": "007"}])
    JOBS["hospital_db_refresh"](spark, data_dir, str(tmp_path / "db"))
    main(
        [
            "sql",
            "--work-dir",
            str(tmp_path / "db"),
            "--database",
            "reopened",
            "-e",
            "SELECT code FROM procedures",
        ]
    )
    assert "|007 |" in capsys.readouterr().out


def test_classes_summarizes_single_external_csv(spark, tmp_path):
    records = ['1,"a\r\n""b"", c",wellness', "n/a,,wellness", "9,,", '4,,"x\ny"']
    content = "\r\n".join(["TOTAL_CLAIM_COST,NOTE,ENCOUNTERCLASS", *records])
    (tmp_path / "encounters.csv").write_bytes(content.encode("utf-8-sig"))
    main(["classes", str(tmp_path / "encounters.csv"), "--save", str(tmp_path / "out")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("wellness", 2, 1.0, 1),
        ("x\ny", 1, 4.0, 2),
    ]


def test_results_builds_reports_from_handwritten_csv(spark, tmp_path):
    lines = [
        "error,success,execution_time_sec,test_id,data_size,block_size,num_mappers,num_reducers",
        ",True,10,1,1000,64MB,2,2",
        '"Failed:\n,True,1,9,1000,64MB,2,2",False,0.3,2,1000,64MB,2,4',
        ",True,30,3,1000,,2,4",
        ",True,20,4,1000,64MB,2,4",
    ]
    (tmp_path / "results.csv").write_text("\n".join(lines))
    main(["results", str(tmp_path / "results.csv"), "--save", str(tmp_path / "out")])
    report_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")))
    assert (
        "overall",
        None,
        None,
        None,
        None,
        3,
        20.0,
        10.0,
        30.0,
        10.0,
        1,
        3,
    ) in report_rows
    assert [row[2:7] for row in report_rows if row[0] == "block_size"] == [
        ("64MB", None, None, 2, 15.0)
    ]
    runs_df = read_results(spark, str(tmp_path / "results.csv"))
    assert all(
        build_report(runs_df).isEmpty() == (name == "outliers")
        for name, build_report in REPORTS.items()
    )
