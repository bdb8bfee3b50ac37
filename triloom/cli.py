"""The command line: list and run jobs, run SQL, and work directly on folders of text files."""

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from triloom.plans.hospital import database, refresh
from triloom.plans.hospital.deliveries import summarize_encounter_export
from triloom.plans.hospital.reports import CLAIMS_YEAR
from triloom.plans.points.common import DIMENSIONS
from triloom.plans.points.file_job import classify_files, classify_one_query
from triloom.plans.sweeps.results_file import REPORTS, analyse_results
from triloom.registry import JOBS
from triloom.session import build_session, session_settings
from triloom.sources.catalog import create_csv_database, run_script
from triloom.sources.delimited import read_by_position
from triloom.sources.schemas import DATABASE_TABLES, HOSPITAL_TABLES, STORED_TABLE_NAMES
from triloom.sources.snapshots import write_csv
from triloom.sources.storage import exists, generate_temp_path

# Options of the ``run`` subcommand, forwarded as keyword arguments to jobs that accept them.
_JOB_OPTIONS = {
    "work_dir": {
        "help": "folder for the job's outputs and progress; reuse it to resume or replace"
    },
    "interval": {
        "help": "keep a stream running with this trigger, such as '5 minutes'"
    },
    "year": {"type": int, "help": "the year of a claims list"},
    "factor": {"help": "the setting that a box plot is drawn by"},
    "limit": {
        "type": float,
        "help": "the squared distance within which points are counted",
    },
    "query": {"help": "K and the point to classify, with commas"},
    "strict": {
        "action": "store_true",
        "default": None,
        "help": "fail on a bad input line",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to this new folder"
    )
    output_parser.add_argument(
        "--format",
        choices=["parquet", "csv", "json"],
        default="parquet",
        help="for --save",
    )
    output_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --save",
    )
    files_help = "folder with one subfolder of CSV files per hospital table"

    parser = argparse.ArgumentParser(prog="triloom", description=__doc__)
    parser.set_defaults(lenient=False)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run a job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    for name, option_kwargs in _JOB_OPTIONS.items():
        run_parser.add_argument(f"--{name.replace('_', '-')}", **option_kwargs)

    sql_parser = subparsers.add_parser(
        "sql", parents=[output_parser], help="run SQL against the five hospital tables"
    )
    source_group = sql_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data-dir", help="folder of Parquet tables")
    source_group.add_argument(
        "--files", help=f"{files_help}, to be read in place as the database"
    )
    source_group.add_argument(
        "--work-dir",
        help="the work folder of hospital_db_refresh, to be opened as the database",
    )
    sql_parser.add_argument(
        "--database",
        default=refresh.HOSPITAL_DATABASE,
        help="the name of that database",
    )
    script_group = sql_parser.add_mutually_exclusive_group(required=True)
    script_group.add_argument("-e", dest="statements", help="the statements")
    script_group.add_argument(
        "-f", dest="script", type=Path, help="a local file of statements"
    )
    sql_parser.add_argument(
        "--lenient",
        action="store_true",
        help="let bad casts and times give null, not an error",
    )

    reports_parser = subparsers.add_parser(
        "reports", parents=[output_parser], help="run the standing reports on CSV files"
    )
    reports_parser.add_argument("files", help=files_help)
    reports_parser.add_argument("output")
    reports_parser.add_argument("--year", type=int, default=CLAIMS_YEAR)

    classes_parser = subparsers.add_parser(
        "classes", parents=[output_parser], help="summarize an encounters CSV by class"
    )
    classes_parser.add_argument("path", help="a CSV file, or a folder of them")

    results_parser = subparsers.add_parser(
        "results",
        parents=[output_parser],
        help="report on the results CSV of a test sweep",
    )
    results_parser.add_argument("path", help="a CSV file, or a folder of them")
    results_parser.add_argument("--report", choices=REPORTS, default="timings")

    classify_parser = subparsers.add_parser(
        "classify", parents=[output_parser], help="classify points from text files"
    )
    classify_parser.add_argument("input", help="a training file, or a folder of them")
    classify_parser.add_argument("output")
    classify_parser.add_argument(
        "parameters", help="a parameter file, or a folder of them"
    )
    mode_group = classify_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--strict", action="store_true", help="fail on a bad input line"
    )
    mode_group.add_argument(
        "--label-only",
        action="store_true",
        help="write just the label of one parameter file",
    )
    classify_parser.add_argument("--dimensions", type=int, default=DIMENSIONS)
    return parser


def _get_job_options(arguments: argparse.Namespace) -> dict:
    return {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }


def _resolve_table_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Map each table to its directory, using the stored name if that path exists and the declared name otherwise."""
    return {
        name: f"{root}/{stored_name if exists(spark, f'{root}/{stored_name}') else name}"
        for name, stored_name in STORED_TABLE_NAMES.items()
    }


def _run_reports(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    table_paths = _resolve_table_paths(spark, arguments.files)
    tables = {
        stored_name: read_by_position(
            spark, table_paths[name], HOSPITAL_TABLES[stored_name]
        ).drop("file_name")
        for name, stored_name in STORED_TABLE_NAMES.items()
    }
    return database.publish_reports(tables, arguments.output, arguments.year)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    script = (
        arguments.script.read_text(encoding="utf-8-sig")
        if arguments.script
        else arguments.statements
    )
    if arguments.data_dir:
        return JOBS["hospital_sql_entry"](spark, arguments.data_dir, script)
    if arguments.work_dir:
        refresh.open_database(spark, arguments.work_dir, arguments.database)
    else:
        table_paths = _resolve_table_paths(spark, arguments.files)
        tables = {
            name: (table_paths[name], schema)
            for name, schema in DATABASE_TABLES.items()
        }
        create_csv_database(
            spark, arguments.database, generate_temp_path(spark, "database"), tables
        )
    return run_script(spark, script)


def _run_classify(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    paths = arguments.input, arguments.output, arguments.parameters
    if arguments.label_only:
        return classify_one_query(spark, *paths, arguments.dimensions)
    return classify_files(spark, *paths, arguments.strict, arguments.dimensions)


def _run_command(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.command == "run":
        return JOBS[arguments.job](
            spark, arguments.data_dir, **_get_job_options(arguments)
        )
    if arguments.command == "classes":
        return summarize_encounter_export(spark, arguments.path)
    if arguments.command == "results":
        return analyse_results(spark, arguments.path, arguments.report)
    return {"reports": _run_reports, "sql": _run_sql, "classify": _run_classify}[
        arguments.command
    ](spark, arguments)


def _show_or_save(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if not arguments.save:
        result_df.show(arguments.show, truncate=False)
    elif arguments.format == "csv":
        write_csv(result_df, arguments.save)
    else:
        result_df.write.format(arguments.format).save(arguments.save)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The process exits with a non-zero status on any failure."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in JOBS.items():
            print(f"{name:34}{job.__doc__}")
        return
    if arguments.command == "run":
        for name in (
            _get_job_options(arguments).keys()
            - inspect.signature(JOBS[arguments.job]).parameters.keys()
        ):
            parser.error(f"{arguments.job} takes no --{name.replace('_', '-')}")

    spark = SparkSession.getActiveSession() or build_session()
    with session_settings(
        spark, {"spark.sql.ansi.enabled": "false"} if arguments.lenient else {}
    ):
        _show_or_save(_run_command(spark, arguments), arguments)
