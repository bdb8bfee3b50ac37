import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import to_multiset
from triloom.llm.__main__ import main
from triloom.llm.token_counts import count_tokens, read_flat_token_files
from triloom.session import session_settings

SEPARATOR_ID = 256


def counts(ids):
    doc_index = start = 0
    for position, token_id in enumerate(ids):
        if token_id == SEPARATOR_ID:
            yield doc_index, start, position - start, True
            doc_index, start = doc_index + 1, position + 1
    if start < len(ids):
        yield doc_index, start, len(ids) - start, False


@pytest.mark.parametrize("id_type, ending", [("<u2", [SEPARATOR_ID]), ("<u4", [5, 5])])
def test_counts_documents_spanning_blocks_and_files(
    as_if_large, tmp_path, id_type, ending
):
    # Adjacent IDs 0 and 1 contain the separator's byte pattern, but not aligned to a token boundary.
    random_ids = np.random.default_rng(0).choice([0, 1, 7, SEPARATOR_ID], 400).tolist()
    ids = [SEPARATOR_ID, SEPARATOR_ID, *random_ids, *[9] * 900, *random_ids, *ending]
    shard_dir = tmp_path / "with space %20"
    shard_dir.mkdir()
    split_points = [0, 1, 16, 32, 33, 500, 510, 600, 1400, 1500, 1690]
    for shard_index, shard in enumerate(np.split(np.array(ids, id_type), split_points)):
        shard.tofile(shard_dir / f"shard{shard_index}.bin")
    (shard_dir / "notes.txt").write_text("odd")
    files_df = read_flat_token_files(as_if_large, str(shard_dir), "*.bin")
    assert to_multiset(
        count_tokens(
            files_df, SEPARATOR_ID, id_type, block_ids=16, whole_file_bytes=500
        )
    ) == to_multiset(counts(ids))


def test_counts_large_files_on_filesystem_only_spark_can_read(spark, tmp_path):
    ids = np.random.default_rng(1).choice([0, 1, 7, SEPARATOR_ID], 1000).tolist()
    np.array(ids, "<u2").tofile(tmp_path / "shard.bin")
    with session_settings(
        spark, {"fs.viewfs.mounttable.tokens.link./flat": tmp_path.as_uri()}
    ):
        files_df = read_flat_token_files(spark, "viewfs://tokens/flat")
        assert to_multiset(
            count_tokens(files_df, SEPARATOR_ID, block_ids=16, whole_file_bytes=500)
        ) == to_multiset(counts(ids))


def test_cli_counts_tokens_in_directory(spark, tmp_path):
    ids = [70_000, 5, SEPARATOR_ID, SEPARATOR_ID, 9]
    np.array(ids, "<u4").tofile(tmp_path / "shard.bin")
    (tmp_path / "notes.txt").write_text("odd")
    options = [
        "--separator",
        str(SEPARATOR_ID),
        "--id-bytes",
        "4",
        "--pattern",
        "*.bin",
    ]
    main(["count_tokens", str(tmp_path), str(tmp_path / "counts"), *options])
    assert to_multiset(spark.read.parquet(str(tmp_path / "counts"))) == to_multiset(
        counts(ids)
    )


def test_ignores_nulls_duplicates_and_extra_columns(spark):
    content = np.array([4, SEPARATOR_ID, 4, 4], "<u2").tobytes()
    rows = [
        ("a", 8, content),
        ("a", 8, content),
        ("b", 8, None),
        ("c", None, content),
        (None, 8, content),
    ]
    files_df = spark.createDataFrame(
        rows, "path string, length long, content binary"
    ).withColumn("ends", F.lit("extra"))
    assert to_multiset(count_tokens(files_df, SEPARATOR_ID)) == to_multiset(
        [(0, 0, 1, True), (1, 2, 2, False)]
    )


def test_empty_directory_returns_no_rows_and_truncated_file_raises(spark, tmp_path):
    assert (
        count_tokens(
            read_flat_token_files(spark, str(tmp_path)), SEPARATOR_ID
        ).collect()
        == []
    )
    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(ValueError, match="torn.bin"):
        count_tokens(read_flat_token_files(spark, str(tmp_path)), SEPARATOR_ID)
