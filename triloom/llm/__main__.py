"""Run a corpus job on a folder of Parquet tables or token files, and save its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from triloom.llm import queries
from triloom.llm.token_counts import count_tokens, read_flat_token_files
from triloom.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.page_main_texts,
        queries.line_frequency_verdicts,
        queries.quality_scores,
        queries.trusted_text_likeness,
        queries.near_copy_groups,
        queries.benchmark_overlap,
        queries.secret_spans,
        queries.sentence_piece_ids,
        queries.coded_token_files,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. The process exits with a non-zero status on any failure."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.job in JOBS:
        result_df = JOBS[args.job](spark, args.data_dir)
    else:
        files_df = read_flat_token_files(spark, args.folder, args.pattern)
        result_df = count_tokens(files_df, args.separator, f"<u{args.id_bytes}")
    result_df.write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m triloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__)
        subparser.add_argument(
            "data_dir", help="the folder of documents, pages, labels and benchmark"
        )
    count_parser = subparsers.add_parser(
        "count_tokens",
        help="The place and length of each document in flat token files.",
    )
    count_parser.add_argument("folder", help="the folder of the token files")
    count_parser.add_argument(
        "--separator", type=int, required=True, help="the id that ends a document"
    )
    count_parser.add_argument(
        "--id-bytes",
        type=int,
        choices=(1, 2, 4, 8),
        default=2,
        help="ids are little-endian",
    )
    count_parser.add_argument("--pattern", default="*", help="which file names to read")
    for subparser in subparsers.choices.values():
        subparser.add_argument("output", help="a new folder")
    return parser


if __name__ == "__main__":
    main()
