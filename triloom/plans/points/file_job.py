"""File-based k-NN job that reads training text and parameter files and writes predicted labels."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.functions.text import BYTE_ORDER_MARK
from triloom.operators.neighbours import majority_vote, search_parsed
from triloom.operators.neighbours.scans import Scan, warm_up_workers
from triloom.plans.points.common import DIMENSIONS
from triloom.plans.points.text_format import (
    filter_invalid_lines,
    parse_first_line_queries,
    filter_valid_lines,
    parse_training_lines,
)
from triloom.session import run_concurrently
from triloom.sources import storage
from triloom.sources.landing import hash_folder_name
from triloom.sources.outputs import VersionedOutput
from triloom.sources.tables import create_literal_table

# Output fields: parameter file path, label, vote count and total votes. Only the path may contain commas.
_PREDICTION_LINE = r"(?s)\A(.*),([^,]*),([0-9]+),([0-9]+)\z"


class BadInputError(ValueError):
    """Raised when input fails strict validation."""


def classify_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    parameter_path: str,
    strict: bool = False,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Classify each parameter file's query against all training files and return the written predictions.

    A successful run replaces the output atomically. Invalid training lines and parameter files are written to
    ``quarantine``, alongside ``predictions``; if ``strict``, they fail the run instead. Distance ties are broken
    in favour of the later line, with files ordered by path.
    """
    _require_paths(spark, input_path, output_path, parameter_path)

    def run_search() -> tuple[Scan, DataFrame]:
        queries = _read_queries(spark, parameter_path, dimensions)
        scan = _search_files(queries, input_path, dimensions)
        return scan, filter_invalid_lines(queries).union(scan.aside.select("aside.*"))

    (scan, rejects), _ = run_concurrently(
        spark, run_search, lambda: warm_up_workers(spark)
    )
    if strict:
        _raise_on_rejects(rejects)

    line = F.concat_ws(",", "query_id", "predicted_label", "votes", "voters")
    with VersionedOutput(spark, output_path).replacing() as folder:
        run_concurrently(
            spark,
            lambda: majority_vote(scan.neighbours, ["query_id"])
            .select(line)
            .write.text(f"{folder}/predictions"),
            lambda: rejects.write.json(f"{folder}/quarantine"),
        )
    return read_predictions(spark, output_path)


def classify_one_query(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    parameter_path: str,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Classify the query in a single parameter file and write its predicted label as the only output line.

    Returns the prediction and the number of valid training lines. If there are none, both the result and the
    output are empty. Invalid training lines are skipped, but an invalid parameter file fails the run.
    """
    _require_paths(spark, input_path, output_path, parameter_path)
    query = _read_queries(spark, parameter_path, dimensions)
    if len(query.inputFiles()) != 1:
        raise BadInputError(f"{parameter_path} must be exactly one parameter file")
    _raise_on_rejects(filter_invalid_lines(query))
    scan = _search_files(query, input_path, dimensions)
    prediction = majority_vote(scan.neighbours, ["query_id"]).drop("query_id", "voters")
    result = storage.checkpoint(
        prediction.withColumn("training_rows", scan.sizes.scalar())
    )
    with VersionedOutput(spark, output_path).replacing() as folder:
        result.select("predicted_label").write.text(folder)
    return result


def _require_paths(
    spark: SparkSession, input_path: str, output_path: str, parameter_path: str
) -> None:
    storage.require_path(spark, input_path, "training input")
    storage.require_path(spark, parameter_path, "parameter file")
    if not output_path:
        raise ValueError("An output path is required")


def _raise_on_rejects(rejects: DataFrame) -> None:
    if reject := rejects.first():
        raise BadInputError(f"{reject.status} line in {reject.file}: {reject.line!r}")


def _read_queries(spark: SparkSession, path: str, dimensions: int) -> DataFrame:
    """Parse the first line of each file as a query.

    Spark returns no rows for zero-byte files, so they are added from the file listing.
    """
    text = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    files = text.select(F.input_file_name().alias("file"), text.value.alias("content"))
    if empty_files := [
        (file, "")
        for file in text.inputFiles()
        if not storage.file_size(spark, unquote(file))
    ]:
        files = files.union(
            create_literal_table(spark, empty_files, "file string, content string")
        )
    return parse_first_line_queries(files, dimensions)


def _search_files(queries: DataFrame, path: str, dimensions: int) -> Scan:
    """Search the training files in a single pass, identifying each line by file rank, split offset and row id."""
    spark = queries.sparkSession
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    position_cols = "_metadata.file_block_start", F.monotonically_increasing_id().alias(
        "row"
    )
    lines = text.select(
        F.input_file_name().alias("file"), *position_cols, text.value.alias("line")
    )
    file_ranks = list(enumerate(sorted(text.inputFiles())))
    if len(file_ranks) > 1:
        # Safe to broadcast: the table is no larger than the file listing Spark already holds to plan the scan.
        lines = lines.join(
            F.broadcast(
                create_literal_table(spark, file_ranks, "rank int, file string")
            ),
            "file",
            "left",
        )
    point_id = F.struct(
        "rank" if len(file_ranks) > 1 else F.lit(0), "file_block_start", "row"
    )
    return search_parsed(
        filter_valid_lines(queries).select(
            F.col("file").alias("query_id"), "k", "features"
        ),
        parse_training_lines(lines.withColumn("point_id", point_id), dimensions),
        aside=F.struct("file", "line", "status"),
        columns=["point_id", "features", "label"],
    )


def read_predictions(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the predictions from the last successful run of `classify_files`."""
    lines = spark.read.text(
        f"{VersionedOutput(spark, output_path).path()}/predictions", lineSep="\n"
    )
    column_types = {
        "parameter_file": "string",
        "predicted_label": "string",
        "votes": "int",
        "voters": "int",
    }
    return lines.select(
        *[
            F.regexp_extract("value", _PREDICTION_LINE, group)
            .cast(data_type)
            .alias(name)
            for group, (name, data_type) in enumerate(column_types.items(), start=1)
        ]
    )


def land_training_lines(training_lines: DataFrame, folder: str) -> None:
    """Write training lines as text files, so that ordering by path and then offset matches ``line_id`` order."""
    # The reader strips a byte order mark at the start of a file. Prepend a space so such lines remain invalid.
    line = F.col("line")
    padded = F.when(
        line.startswith(BYTE_ORDER_MARK), F.concat(F.lit(" "), line)
    ).otherwise(line)
    (
        training_lines.select("line_id", padded.alias("line"))
        .repartitionByRange("line_id")
        .withColumn("part", F.lpad(F.spark_partition_id().cast("string"), 10, "0"))
        .sortWithinPartitions("part", "line_id")
        .drop("line_id")
        .write.partitionBy("part")
        .text(folder)
    )


def land_parameter_files(parameter_files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as a file in the partition directory ``file_id=<id>``."""
    content = F.regexp_replace("content", rf"\A(?={BYTE_ORDER_MARK})", " ")
    parameter_files.select("file_id", content.alias("content")).write.partitionBy(
        "file_id"
    ).text(folder)


def classify_per_file(
    training_lines: DataFrame,
    parameter_files: DataFrame,
    output: VersionedOutput,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Classify each parameter file's query against each ``data_file`` independently, in a single search.

    The output is partitioned by training file, with partition values from `hash_folder_name`.
    """
    queries = filter_valid_lines(
        parse_first_line_queries(parameter_files, dimensions)
    ).selectExpr("file_id AS query_id", "k", "features")
    parsed = parse_training_lines(
        training_lines.withColumnRenamed("line_id", "point_id"), dimensions
    )
    columns = ["point_id", "data_file", "features", "label"]
    scan = search_parsed(
        queries, parsed, F.lit(None).cast("string"), columns, per="data_file"
    )
    predictions = (
        majority_vote(scan.neighbours, ["data_file", "query_id"])
        .join(scan.sizes, "data_file")
        .selectExpr(
            "data_file",
            "query_id AS file_id",
            "predicted_label",
            "votes",
            "point_count AS training_rows",
        )
        .withColumn("training_set", hash_folder_name("data_file"))
        .hint("rebalance", "training_set")
    )
    return output.replace(predictions, ["training_set"]).drop("training_set")
