"""Write and read a corpus as compressed token ids, ordered by document id.

A folder contains *shards* of whole documents, one binary file each, and a Parquet ``_manifest`` that records each
shard's token offset in the corpus. The shard layout, with big-endian integers, is:

- the header: `MAGIC`, the shard's rank, its token and document counts, and the CRC-32 of its index (64 bits each);
- the index: each document's id, id validity flag and token count, followed by the size of each block;
- the `range_coder` blocks, followed by `TRAILER`.

Shards are written with Spark's text writer, one per file, using the trailer as the line separator. This supports
every file system that Spark does, and its commit protocol discards output from failed and duplicate task attempts.
It is also why the file names end in ``.txt``.
"""

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.llm import batches as arrays
from triloom.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from triloom.llm.staging import broadcast_if_small, exclusive_scan, segment_id
from triloom.llm.wordwise import BATCH_BYTES, Encode, make_encoder_factory
from triloom.session import shuffle_partitions

MAGIC = b"TOKENS\x00\x02"
TRAILER = "\x00END"
SHARD_IDS = 2**22

_HEADER = ">8sQQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_DOCUMENT = np.dtype([("doc_id", ">i8"), ("has_id", "?"), ("n_tokens", ">u4")])
_BLOCK_SIZE = np.dtype(">u4")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_ids: int = SHARD_IDS,
) -> None:
    """Tokenize each row's full ``text``, append ``end_id``, and write the ids to a new folder in ``doc_id`` order.

    Null or empty text produces only the end id, and an empty table produces a folder with no shards. Rows are
    not deduplicated. Null ids sort last, and ties are broken by a hash of the text. The end id may occur
    inside a text, since document boundaries come from the index. Other columns are ignored.
    """
    spark = docs.sparkSession
    order = [F.col("doc_id").asc_nulls_last(), F.col("tie_break")]
    # Include the source partition id so that many identical rows don't skew the range partitioning.
    tie_breakers = F.xxhash64("text").alias("tie_break"), F.spark_partition_id().alias(
        "source"
    )
    texts = docs.select(F.col("doc_id").cast("long"), *tie_breakers, "text")
    ordered = texts.repartitionByRange(
        shuffle_partitions(spark), *order, "source"
    ).sortWithinPartitions(*order)
    encode_partition = partial(
        _encode_shards,
        encoder=make_encoder_factory(spark, tokenizer_file),
        end_id=end_id,
        shard_ids=shard_ids,
    )
    shards = ordered.select("doc_id", "text").mapInArrow(
        encode_partition, "shard binary"
    )
    shards.select(F.col("shard").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(folder, "none", TRAILER)

    def parse_header_field(field_index: int) -> Column:
        return F.conv(
            F.hex(F.substring("content", 8 * field_index + 1, 8)), 16, 10
        ).cast("long")

    headers = _read_shard_files(spark, folder).select(
        "file",
        parse_header_field(1).alias("rank"),
        parse_header_field(2).alias("n_ids"),
    )
    exclusive_scan(headers, ["rank"], sums={"start": "n_ids"}).write.parquet(
        f"{folder}/_manifest/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids`` (little-endian 32-bit).

    A missing shard raises `FileNotFoundError`, and a corrupt one fails the task that reads it.
    """
    files = _read_shard_files(spark, folder)
    manifest = spark.read.parquet(f"{folder}/_manifest/shards")
    if missing := manifest.join(files.select("file"), "file", "anti").first():
        raise FileNotFoundError(f"The shard {missing.file} is missing from {folder}")
    with_offsets = files.join(
        broadcast_if_small(manifest.select("file", "start")), "file"
    )
    return with_offsets.mapInArrow(
        _decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(folder).filter(F.col("length") > 0)
    return files.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], Encode],
    end_id: int,
    shard_ids: int,
) -> Iterator[pa.RecordBatch]:
    def iter_shards() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        documents = np.empty(0, _DOCUMENT)
        ids = np.empty(0, np.int32)
        for batch in arrays.rebatch_by_bytes(batches, BATCH_BYTES):
            encoded, offsets = encoder()(batch["text"])
            new_documents = np.empty(len(batch), _DOCUMENT)
            new_documents["doc_id"], new_documents["has_id"] = (
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
            )
            new_documents["n_tokens"] = np.diff(offsets) + 1
            documents = np.concatenate([documents, new_documents], dtype=_DOCUMENT)
            ids = np.concatenate([ids, np.insert(encoded, offsets[1:], end_id)])
            while len(ids) >= shard_ids:
                ends = np.cumsum(documents["n_tokens"])
                n_documents = max(1, np.searchsorted(ends, shard_ids, "right"))
                yield documents[:n_documents], ids[: ends[n_documents - 1]]
                documents = documents[n_documents:]
                ids = ids[ends[n_documents - 1] :]
        if len(ids):
            yield documents, ids

    for shard_number, (documents, ids) in enumerate(iter_shards()):
        blocks = [
            encode_block(ids[start : start + BLOCK_IDS])
            for start in range(0, len(ids), BLOCK_IDS)
        ]
        index = (
            documents.tobytes()
            + np.array([len(block) for block in blocks], _BLOCK_SIZE).tobytes()
        )
        header = struct.pack(
            _HEADER,
            MAGIC,
            segment_id(shard_number),
            len(ids),
            len(documents),
            zlib.crc32(index),
        )
        yield pa.record_batch({"shard": [b"".join([header, index, *blocks])]})


def _decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content, start in zip(
            batch["file"], batch["content"], batch["start"], strict=True
        ):
            try:
                documents, ids = _decode_shard(content.as_py())
            except CorruptBlockError as error:
                raise CorruptBlockError(
                    f"The shard {name} is damaged: {error}"
                ) from error
            offsets = arrays.lengths_to_offsets(documents["n_tokens"].astype(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].astype(np.int64), mask=~documents["has_id"]
                    ),
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.to_binary_array(
                        ids.view(np.uint8), ids.itemsize * offsets
                    ),
                }
            )


def _decode_shard(shard: bytes) -> tuple[np.ndarray, np.ndarray]:
    if (
        len(shard) < _HEADER_BYTES
        or not shard.startswith(MAGIC)
        or not shard.endswith(TRAILER.encode())
    ):
        raise CorruptBlockError("It is cut off or no shard at all")
    _, _, n_ids, n_documents, checksum = struct.unpack_from(_HEADER, shard)
    sizes_offset = n_documents * _DOCUMENT.itemsize
    blocks_offset = (
        _HEADER_BYTES + sizes_offset + -(-n_ids // BLOCK_IDS) * _BLOCK_SIZE.itemsize
    )
    index = shard[_HEADER_BYTES:blocks_offset]
    if zlib.crc32(index) != checksum:
        raise CorruptBlockError("Its index doesn't match its checksum")
    offsets = blocks_offset + arrays.lengths_to_offsets(
        np.frombuffer(index[sizes_offset:], _BLOCK_SIZE).astype(np.int64)
    )
    blocks = [
        decode_block(shard[start:end])
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    return np.frombuffer(index[:sizes_offset], _DOCUMENT), np.concatenate(blocks)
