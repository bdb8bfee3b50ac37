import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    prose,
    read_table_rows,
)
from triloom.llm import byte_network, queries
from triloom.llm.batches import to_ragged_bytes
from triloom.llm.byte_network import (
    ByteNetwork,
    TrainingConfig,
    chunk_counts,
    extract_chunks,
)
from triloom.llm.quality_classifier import classify_quality, fit_quality_network

FAST_TRAINING_CONFIG = TrainingConfig(steps=80)


def junk(seed, words):
    """Generate synthetic low-quality text by inserting symbols between words."""
    return prose(seed, words).replace(" ", "### ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.mark.parametrize("length", [0, 1, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_filter_window(length):
    data = np.random.default_rng(length).integers(0, 200, length).astype(np.uint8)
    chunk_indices = np.arange(chunk_counts(np.array([length]))[0])
    chunks = [
        chunk.tobytes()
        for chunk in extract_chunks(
            data, 0 * chunk_indices, length + 0 * chunk_indices, chunk_indices
        ).T
    ]
    windows = (
        data[offset : offset + byte_network.FILTER_BYTES].tobytes()
        for offset in range(length)
    )
    assert chunks and all(
        any(window in chunk for chunk in chunks) for window in windows
    )


def test_gradients_match_finite_differences():
    data, offsets = to_ragged_bytes(pa.array([prose(1, 80), junk(2, 10)]))
    lengths = np.diff(offsets)
    labels = np.array([1.0, 0.0])
    rng = np.random.default_rng(0)
    network = ByteNetwork()
    network.weights = {
        name: rng.normal(0, 0.1, values.shape)
        for name, values in network.weights.items()
    }
    text_indices = np.array([0, 0, 1])
    chunks = extract_chunks(
        data, offsets[text_indices], lengths[text_indices], np.array([0, 1, 0])
    )

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(data, offsets))).mean()

    for name, gradient in network.gradients(
        chunks, chunk_counts(lengths), lengths, labels
    ).items():
        perturbation = rng.normal(0, 1e-8, gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_scores_full_text_with_edge_case_rows_and_labels(spark):
    examples = [
        (doc_id, (prose if doc_id % 2 else junk)(doc_id, 20 + 3 * doc_id))
        for doc_id in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (1, 1),
        (None, 0),
        (904, None),
        (777, 0),
        (900, 1),
        (900, 0),
    ]
    junk_suffix_row = (100, prose(100, 300) + junk(100, 6000))
    docs_df = documents(spark, [*examples, junk_suffix_row, *EDGE_CASE_ROWS])
    scored_rows = classify_quality(
        docs_df,
        fit_quality_network(
            docs_df, make_labels_df(spark, labels), training=FAST_TRAINING_CONFIG
        ),
    ).collect()
    assert to_multiset((row.doc_id,) for row in scored_rows) == to_multiset(
        docs_df.select("doc_id")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert [rows_by_id[doc_id].predicted for doc_id in (*range(60), 100, 903, 904)] == [
        0,
        1,
    ] * 30 + [0, 1, 1]
    assert rows_by_id[900].score == pytest.approx(rows_by_id[901].score)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        ByteNetwork,
        "fit",
        lambda self, data, offsets, *args: sample_sizes.append(
            (len(offsets) - 1, len(data))
        ),
    )
    docs_df = documents(spark, [(doc_id, "x" * 10) for doc_id in range(50)])
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(99)])
    fit_quality_network(docs_df, labels_df, sample_rows=7)
    fit_quality_network(docs_df, labels_df, sample_bytes=35)
    assert sample_sizes == [(7, 70), (3, 30)]


def test_accepts_all_documents_without_training_labels(spark):
    empty_df = documents(spark, [])
    network = fit_quality_network(empty_df, make_labels_df(spark, []))
    assert classify_quality(empty_df, network).collect() == []
    assert to_multiset(
        classify_quality(documents(spark, [(1, None), (2, "")]), network).select(
            "predicted"
        )
    ) == {(1,): 2}


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    held_out_predictions = {
        row.doc_id: row.predicted for row in scored_rows if row.held_out
    }
    assert not held_out_predictions.keys() & {
        row.doc_id for row in queries.read_training_labels(spark, sample_dir).collect()
    }
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    held_out_predictions[doc_id] == quality
                    for doc_id in held_out_predictions
                    if labels.get(doc_id) == quality
                ]
            )
            >= 0.9
        )
