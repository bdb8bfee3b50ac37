"""Reconstruct folders of CSV files from a delivery stored as a table of raw lines."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.functions.text import strip_carriage_return
from triloom.sources import storage

LANDED_FILE = "landed_file"
LINES_PER_PART = 1_000_000

_MANIFEST = "_manifest/files"
_MANIFEST_SCHEMA = (
    f"{LANDED_FILE} string, file_name string, header string, parts array<long>"
)
# Placeholder for a missing or blank header. The unclosed quote makes it malformed, so it matches no column.
_NO_HEADER_SENTINEL = '"no header'


def hash_folder_name(name: Column | str) -> Column:
    """Hash a string into a portable, fixed-length folder name that Spark won't infer as numeric."""
    return F.concat(F.lit("n-"), F.sha2(name, 256))


def get_table_folder(root: str, table: str) -> str:
    """Return the folder where `land_delivery` writes a table's files."""
    return f"{root}/folder={table}"


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's `LANDED_FILE`, original ``file_name`` and ``header`` for a `get_table_folder` path."""
    root, table_partition = posixpath.split(folder.rstrip("/"))
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{root}/{_MANIFEST}/{table_partition}")
        .drop("parts")
    )


def extract_data_lines(delivery: DataFrame) -> DataFrame:
    """Return the non-empty lines after each file's header, with the trailing CR removed."""
    lines = delivery.filter(F.col("line_no") != 1).withColumn(
        "line", strip_carriage_return(F.col("line"))
    )
    return lines.filter(F.col("line") != "")


def compute_fingerprint(delivery: DataFrame) -> str:
    """Compute a content fingerprint for a delivery, independent of row order and storage layout."""
    row_hash = F.xxhash64("line_id", "folder", "file_name", "line_no", "line").cast(
        "decimal(28)"
    )
    line_count, hash_sum = delivery.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{line_count}-{int(hash_sum or 0) % 2**64:016x}"


def land_delivery(
    delivery: DataFrame,
    root: str,
    tables: Sequence[str],
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write the delivered lines for the given tables under the new folder ``root``, preserving line order.

    Each source file is split into parts so that large files are written in parallel. Every part repeats the
    header, making it a standalone CSV file. A file's folder is named by `hash_folder_name`. A manifest records
    the original file name and header so that readers can look them up without opening the files.
    """
    spark, line = delivery.sparkSession, F.col("line")
    is_header = F.col("line_no") == 1
    part_id = F.floor(F.col("line_no") / lines_per_part)
    delivery = delivery.filter(F.col("folder").isin(list(tables)))

    header = F.max(F.when(is_header & line.rlike("[^\\x00-\\x20\ufeff]"), line))
    file_metadata = delivery.groupBy("folder", "file_name").agg(
        F.coalesce(header, F.lit(_NO_HEADER_SENTINEL)).alias("header"),
        F.collect_set(F.when(~is_header, part_id)).alias("parts"),
    )
    file_metadata = file_metadata.withColumn(LANDED_FILE, hash_folder_name("file_name"))
    file_metadata.write.partitionBy("folder").parquet(f"{root}/{_MANIFEST}")
    manifest = spark.read.schema(file_metadata.schema).parquet(f"{root}/{_MANIFEST}")
    headers = manifest.select(
        "folder",
        LANDED_FILE,
        F.explode("parts").alias("part"),
        F.col("header").alias("line"),
    )

    # Spark's CSV source skips whitespace-only lines, so append an empty second field to preserve them.
    is_whitespace = line.rlike(r"\A[\x00-\x20]++\z") & (line != "\r")
    data_lines = delivery.filter(~is_header).select(
        "folder",
        hash_folder_name("file_name").alias(LANDED_FILE),
        part_id.alias("part"),
        "line_no",
        F.when(is_whitespace, F.concat(strip_carriage_return(line), F.lit(",")))
        .otherwise(line)
        .alias("line"),
    )

    # Header rows have a null line_no, so they sort first within each part.
    partition_cols = ["folder", LANDED_FILE, "part"]
    (
        data_lines.unionByName(headers, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_cols)
        .mode("append")
        .text(root)
    )
    for table in tables:
        for parent in (root, f"{root}/{_MANIFEST}"):
            storage.make_folder(spark, get_table_folder(parent, table))
