"""Test the file readers and writers. All input data is synthetic."""

import csv
import random
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import make_input_df, sort_rows, collect_sorted_rows
from triloom.session import session_settings
from triloom.sources import ledger, storage
from triloom.sources.catalog import create_csv_database, run_script, split_statements
from triloom.sources.delimited import read_by_name, read_by_position, text_column
from triloom.sources.landing import land_delivery, get_table_folder
from triloom.sources.outputs import VersionedOutput
from triloom.sources.records import read_records
from triloom.sources.schemas import ORGANIZATIONS
from triloom.sources.snapshots import SnapshotStore, read_csv, write_csv

HEADER = "\ufeffId,NAME,ADDRESS,CITY,STATE,ZIP,LAT,LON"


@pytest.fixture
def files(tmp_path):
    """Create a long CSV with a BOM, CRLF endings and no trailing newline, and a short CSV with a different header."""
    folder = tmp_path / "it's here"
    folder.mkdir()
    lines = [
        HEADER,
        *(f"{n},Clinic,,Town,QV,02114,1.5,n/a" for n in range(500)),
        "",
        "short",
        HEADER[1:],
    ]
    (folder / "long.csv").write_bytes("\r\n".join(lines).encode())
    (folder / "other.csv").write_bytes(b'LAT,Id\n2.5,"a,b"\n')
    return str(folder)


@pytest.fixture
def small_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        yield spark


def test_read_by_position_skips_only_first_line_of_split_file(small_splits, files):
    df = read_by_position(small_splits, files, ORGANIZATIONS)
    assert df.rdd.getNumPartitions() > 5
    expected = [("long.csv", str(n), "02114", 1.5, None) for n in range(500)]
    expected += [
        ("long.csv", "short", None, None, None),
        ("long.csv", "Id", "ZIP", None, None),
    ]
    expected += [("other.csv", "2.5", None, None, None)]
    assert collect_sorted_rows(
        df.select("file_name", "id", "zip", "lat", "lon")
    ) == sort_rows(expected)


def test_read_by_name_uses_per_file_headers(small_splits, files):
    columns = {
        "Id": text_column("id"),
        "ZIP": text_column("zip"),
        "LAT": ORGANIZATIONS["lat"],
    }
    rows = collect_sorted_rows(read_by_name(small_splits, files, columns))
    assert len(rows) == 503
    assert ("long.csv", "499", "02114", 1.5, True) in rows
    assert ("other.csv", "a,b", None, 2.5, False) in rows


def test_multiline_records_are_read_across_splits(as_if_large, tmp_path):
    rng = random.Random(0)
    tokens = ['"', ",", "\n", "\r\n", "a", " "]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(3000)]
    records = list(enumerate([*texts[:1000], "line\n" * 3000, *texts[1000:]]))
    for file_name, step in {"a.csv": 1, "b.csv": -1}.items():
        with (tmp_path / file_name).open("w", newline="") as file:
            csv.writer(file).writerows(
                record[::step] for record in [("Id", "TEXT"), *records]
            )
    df = read_records(
        as_if_large,
        str(tmp_path),
        {"Id": text_column("id"), "TEXT": text_column("text")},
    )
    assert collect_sorted_rows(df) == sort_rows(
        [(str(record_id), text or None) for record_id, text in records] * 2
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("", "lacks"),
        ("id\n1", "lacks the columns Id"),
        ('Id\n"1', "inside a quoted"),
        ('Id\n1""', "Malformed"),
    ],
)
def test_read_records_rejects_invalid_csv(spark, tmp_path, content, complaint):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_records(
            spark, str(tmp_path / "a.csv"), {"Id": text_column("id")}
        ).collect()


def test_append_only_table_compacts_runs_and_prunes_reads_by_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "ROWS_PER_FILE", 50)
    table = ledger.AppendOnlyTable(
        spark,
        str(tmp_path),
        spark.range(0).schema,
        F.lpad(F.col("id").cast("string"), 9, "0"),
    )
    for batch_index in range(6):
        table.append(spark.range(batch_index, 3000, 10))
    assert list(table.runs()) == [4, 6] and table.read().count() == 1800
    for key in (0, 121, 1507, 9999):
        read_ids = {
            row.id for row in table.read_around(spark.range(key, key + 1)).collect()
        }
        stored_ids = [n for n in range(3000) if n % 10 < 6]
        assert read_ids >= {
            *[n for n in stored_ids if n <= key][-2:],
            *[n for n in stored_ids if n > key][:1],
        }
        assert len(read_ids) <= 300


def test_missing_folder_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="input folder does not exist.*nowhere"):
        read_by_name(spark, str(tmp_path / "nowhere"), {"Id": text_column("id")})


def test_land_delivery_splits_large_file_into_ordered_parts_with_headers(
    spark, tmp_path
):
    lines = ["Id,NAME", *(f"{n},x" for n in range(2, 26))]
    delivery = [
        {
            "line_id": -n,
            "folder": "payers",
            "file_name": "p.csv",
            "line_no": n,
            "line": line,
        }
        for n, line in enumerate(lines, start=1)
    ]
    root = str(tmp_path / "landed")
    land_delivery(
        make_input_df(spark, "export_lines", delivery[::-1]),
        root,
        ["payers", "patients"],
        lines_per_part=10,
    )
    parts = [
        path.read_text().splitlines()
        for path in sorted(Path(get_table_folder(root, "payers")).rglob("part-*"))
    ]
    assert [part[0] for part in parts] == ["Id,NAME"] * 3
    assert [line for part in parts for line in part[1:]] == lines[1:]
    assert Path(get_table_folder(root, "patients")).is_dir()


def test_create_csv_database_is_idempotent_and_drop_preserves_files(
    spark, tmp_path, files
):
    for _ in range(2):
        create_csv_database(
            spark, "scratch", str(tmp_path / "home"), {"sites": (files, ORGANIZATIONS)}
        )
        expected = collect_sorted_rows(
            read_by_position(spark, files, ORGANIZATIONS).drop("file_name")
        )
        assert collect_sorted_rows(spark.sql("SELECT * FROM scratch.sites")) == expected
    assert spark.table("scratch.sites").dtypes == [
        (f.name, f.dataType.typeName()) for f in ORGANIZATIONS
    ]
    spark.sql("DROP TABLE scratch.sites_lines")
    spark.sql("DROP DATABASE scratch CASCADE")
    assert sorted(path.name for path in Path(files).iterdir()) == [
        "long.csv",
        "other.csv",
    ]


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = "SELECT ';\\';', `a;b` -- no; it's not\n;; /* ; */ ; SELECT \"x;\" /* y; */; -- end"
    assert split_statements(script) == [
        "SELECT ';\\';', `a;b` -- no; it's not",
        'SELECT "x;" /* y; */',
    ]


@pytest.mark.parametrize(
    "failing", ["SELECT * FROM no_such_table", "SELECT raise_error('stop')"]
)
def test_run_script_stops_at_first_error(spark, failing):
    with pytest.raises(Exception, match="In statement 2 of 3"):
        run_script(
            spark, f"SELECT 1; {failing}; CREATE TEMPORARY VIEW never_made AS SELECT 1"
        )
    assert not spark.catalog.tableExists("never_made")


def test_versioned_output_is_replaced_atomically(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read()
    output.replace(spark.range(2))
    with pytest.raises(KeyboardInterrupt), output.replacing() as folder:
        spark.range(99).write.parquet(folder)
        raise KeyboardInterrupt
    assert collect_sorted_rows(output.read()) == [(0,), (1,)]
    output.replace(output.read().filter("id = 1"))
    assert collect_sorted_rows(output.read()) == [(1,)]
    assert len(output.superseded()) == 2 and all(
        Path(folder).exists() for folder in output.superseded()
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        ' a, "b" ',
        "one\r\ntwo\nthree\r",
        "\\",
        '\\"',
        "#",
        "\t",
        "später \U0001f600",
        "",
        None,
    ]
    df = spark.createDataFrame(
        [(n, n % 2 == 0, t) for n, t in enumerate(texts)],
        "n int, even boolean, t string",
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "out"), df.select("t", "even", "n").schema)
    ) == collect_sorted_rows(df.select("t", "even", "n"))
    with next((tmp_path / "out").glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        records = list(csv.DictReader(file))
    assert [record["t"] for record in records] == [text or "" for text in texts]
    assert {record["even"] for record in records} == {"True", "False"}


def test_read_csv_rejects_file_missing_required_column(spark, tmp_path):
    write_csv(spark.range(1), str(tmp_path / "out"))
    with pytest.raises(AnalysisException, match="name"):
        read_csv(spark, str(tmp_path / "out"), ORGANIZATIONS)


def test_snapshots_published_in_same_second_do_not_collide(spark, tmp_path):
    def write_snapshot(content, folder):
        Path(folder).mkdir(parents=True)
        Path(folder, "data").write_text(content)

    snapshots = SnapshotStore(spark, str(tmp_path), "runs")
    for content in "abc":
        snapshots.publish({"txt": partial(write_snapshot, content)})
    assert [
        path.read_text()
        for path in sorted(tmp_path.glob("runs_????????_??????.txt/data"))
    ] == list("abc")
    assert Path(snapshots.latest("txt").path(), "data").read_text() == "c"


def test_temp_path_is_under_configured_checkpoint_dir(spark):
    assert storage.generate_temp_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://cluster.invalid", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_root(session)
