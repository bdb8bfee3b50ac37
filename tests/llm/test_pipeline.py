"""End-to-end tests for the corpus pipeline. The low-quality documents and the credential are synthetic."""

import base64
import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, prose
from triloom.llm.queries import PIECE_MODEL
from triloom.llm.wordwise import tokenizer_path
from triloom.sources.storage import checkpoint_to_parquet

BENCHMARK_PASSAGE = prose("benchmark", 30)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def write_auxiliary_tables(data_dir, labels):
    pq.write_table(
        pa.table([list(labels), list(labels.values())], schema=LABELS_SCHEMA),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_PASSAGE]}),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    clean = [(doc_id, prose(doc_id, 4 * doc_id)) for doc_id in range(60)]
    low_quality = [
        (doc_id, prose(doc_id, doc_id).upper().replace(" ", "!! "))
        for doc_id in range(100, 130)
    ]
    duplicates = [(200, clean[50][1]), (201, clean[50][1] + " and more")]
    contaminated_row = (300, f"{prose(300, 90)} {BENCHMARK_PASSAGE}")
    secret_row = (
        400,
        f"{prose(400, 200)} {base64.b64encode(b'token = made-up-123').decode()}",
    )
    labels = {doc_id: 1 for doc_id, _ in clean + EDGE_CASE_ROWS} | {
        doc_id: 0 for doc_id, _ in low_quality
    }
    write_auxiliary_tables(tmp_path, labels)

    rows = [
        *clean,
        *low_quality,
        *duplicates,
        contaminated_row,
        secret_row,
        *EDGE_CASE_ROWS,
    ]
    stage_dfs = [
        documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            checkpoint_to_parquet(stage(spark, stage_dfs[-1], str(tmp_path)), name)
        )
    *document_dfs, encoded_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in document_dfs)

    stage_rows = [to_multiset(df.select("doc_id", "text")) for df in document_dfs]
    removed_rows = [before - after for before, after in itertools.pairwise(stage_rows)]
    assert removed_rows == [
        to_multiset(low_quality),
        to_multiset([*duplicates, (904, prose("repeated", 60))]),
        to_multiset([contaminated_row]),
        to_multiset([secret_row]),
    ]
    assert stage_rows[-1] - stage_rows[0] == to_multiset(
        [(400, f"{prose(400, 200)} [REDACTED]")]
    )
    assert document_dfs[-1].filter("n_chars != length(text)").isEmpty()
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL)
    )
    expected = (
        (doc_id, None if text is None else tokenizer.encode(text))
        for doc_id, text in stage_rows[-1].elements()
    )
    assert to_multiset(encoded_df.select("doc_id", "ids")) == to_multiset(expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_auxiliary_tables(tmp_path, {})
    documents(spark, []).withColumn("n_chars", F.lit(0)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
