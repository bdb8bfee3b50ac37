"""Per-document token counts for flat token files, which delimit documents with a separator id and have no index.

File blocks are scanned for the separator independently. A document may span many blocks or files, so a prefix
scan gives each block the number of preceding ids and documents, and the end offset of the last of those
documents. Only separator positions are shuffled, never the token ids.
"""

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.llm.batches import to_list_array
from triloom.llm.staging import exclusive_scan
from triloom.session import shuffle_partitions
from triloom.sources.storage import checkpoint_to_parquet

BLOCK_IDS = 2**22
# Spark's reader loads a whole file in one task. Larger files are read block by block with PyArrow instead.
MAX_WHOLE_FILE_BYTES = 64 * 2**20

_BLOCK_SCHEMA = "path string, first long, n_ids long, ends array<long>"


def read_flat_token_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Return ``path``, ``length`` and ``content`` of the files matching ``pattern``; content is read lazily."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    id_type: str = "<u2",
    block_ids: int = BLOCK_IDS,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Count the tokens of each document in the output of `read_flat_token_files`.

    The files are treated as one stream, ordered by path length and then path, so that 9 precedes 10.

    Returns ``document`` (zero-based index), ``start`` (token offset), ``n_tokens`` (excluding the separator)
    and ``terminated``, which is false only for ids after the last separator. Consecutive separators produce
    an empty document. Empty files, rows with nulls and other columns are ignored, and files are deduplicated
    by path. A file that ends in the middle of an id raises `ValueError`.

    Files larger than ``whole_file_bytes`` are read in blocks in parallel. If only Spark can access the storage,
    each file is read whole by one task instead, subject to Spark's limit of 2 GB per file. The result is the same.
    """
    id_bytes = np.dtype(id_type).itemsize
    files = files.select("path", "length", "content").filter(
        F.col("path").isNotNull() & (F.col("length") > 0)
    )
    if (
        truncated := files.filter(F.col("length") % id_bytes != 0)
        .select("path")
        .first()
    ):
        raise ValueError(
            f"{truncated.path} does not hold a whole number of {id_bytes}-byte ids"
        )

    scan = partial(_scan_block, separator=separator, id_type=id_type)
    is_large = F.col("length") > whole_file_bytes
    large_file = files.filter(is_large).select("path").first()
    use_range_reads = large_file is not None and _can_open(large_file.path)
    whole_files = files.filter(~is_large) if use_range_reads else files
    blocks = whole_files.mapInArrow(
        partial(_scan_contents, scan=scan, size=block_ids * id_bytes), _BLOCK_SCHEMA
    )
    if use_range_reads:
        offsets = F.sequence(
            F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_ids * id_bytes)
        )
        ranges = files.filter(is_large).select(
            "path", F.explode(offsets).alias("offset")
        )
        partitioned = ranges.repartition(
            shuffle_partitions(files.sparkSession), "path", "offset"
        )
        blocks = blocks.union(
            partitioned.mapInArrow(
                partial(_scan_ranges, scan=scan, size=block_ids * id_bytes),
                _BLOCK_SCHEMA,
            )
        )
    return _blocks_to_documents(
        checkpoint_to_parquet(blocks.dropDuplicates(["path", "first"]), "separators")
    )


def _open(path: str) -> pa.NativeFile:
    """Open a path listed by Spark, mapping Hadoop's S3 schemes to the ``s3`` scheme that PyArrow expects."""
    file_system, location = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
    return file_system.open_input_file(location)


def _can_open(path: str) -> bool:
    try:
        _open(path).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _scan_block(
    path: str, offset: int, data: pa.Buffer, separator: int, id_type: str
) -> pa.RecordBatch:
    ids = np.frombuffer(data, id_type)
    ends = np.flatnonzero(ids == separator) + 1
    ends_array = to_list_array(ends, np.array([0, len(ends)]))
    return pa.record_batch(
        {
            "path": [path],
            "first": [offset // ids.itemsize],
            "n_ids": [len(ids)],
            "ends": ends_array,
        }
    )


def _scan_contents(
    batches: Iterator[pa.RecordBatch], scan: partial, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"].fill_null(b""), strict=True
        ):
            data = content.as_buffer()
            yield from (
                scan(path, offset, data[offset : offset + size])
                for offset in range(0, len(data), size)
            )


def _scan_ranges(
    batches: Iterator[pa.RecordBatch], scan: partial, size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, offset in zip(
            batch["path"].to_pylist(), batch["offset"].to_pylist(), strict=True
        ):
            with _open(path) as file:
                yield scan(path, offset, file.read_at(size, offset))


def _blocks_to_documents(blocks: DataFrame) -> DataFrame:
    order = ["path_length", "path", "first"]
    with_sizes = blocks.withColumns(
        {"path_length": F.length("path"), "n_ends": F.size("ends")}
    )
    with_offsets = exclusive_scan(
        with_sizes, order, sums={"ids_before": "n_ids", "documents_before": "n_ends"}
    )
    global_ends = F.transform("ends", lambda end: end + F.col("ids_before"))
    with_ends = with_offsets.withColumn("ends", global_ends).withColumn(
        "last_end", F.try_element_at("ends", F.lit(-1))
    )
    with_previous_end = exclusive_scan(
        with_ends, ["ids_before"], sums={}, maxima={"open_since": "last_end"}
    )

    def build_document(end: Column, index: Column) -> Column:
        start = F.coalesce(F.get("ends", index - 1), "open_since")
        document_index = F.col("documents_before") + index
        return F.struct(
            document_index.alias("document"),
            start.alias("start"),
            (end - start - 1).alias("n_tokens"),
        )

    terminated = with_previous_end.select(
        F.inline(F.transform("ends", build_document))
    ).withColumn("terminated", F.lit(True))
    last_end = F.zeroifnull(F.max("last_end"))
    unterminated = with_ends.agg(
        F.sum("n_ends"),
        last_end,
        (F.sum("n_ids") - last_end).alias("n_tokens"),
        F.lit(False),
    )
    return terminated.union(unterminated.filter(F.col("n_tokens") > 0))
