import math
import re
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, read_table_rows
from tests.support import assert_same_rows, collect_sorted_rows
from triloom.llm import cross_entropy, queries
from triloom.llm.cross_entropy import SmoothingConfig, cross_entropy_difference


def ngrams_by_token(text, order):
    tokens = [
        "",
        *re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode()),
        "",
    ]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def scores(rows, smoothing):
    doc_ngrams = [ngrams_by_token(text, smoothing.order) for _, text, _ in rows]
    doc_counts = [
        Counter(ngram for ngrams in token_ngrams for ngram in [(), *ngrams])
        for token_ngrams in doc_ngrams
    ]
    target, background = Counter(), Counter()
    for (_, _, source), counts in zip(rows, doc_counts, strict=True):
        background.update(counts)
        target.update(counts if source == "wanted" else {})
    vocab_size = sum(len(ngram) == 1 for ngram in background)

    def compute_loss(token_ngrams, model, held_out):
        total_bits = 0
        for ngrams in token_ngrams:
            probability = 1 / vocab_size
            for ngram in ngrams:
                ngram_count = model[ngram] - held_out[ngram]
                context_count = model[ngram[:-1]] - held_out[ngram[:-1]]
                weight = (
                    smoothing.trust * context_count / (context_count + smoothing.doubt)
                )
                probability = (
                    weight * ngram_count / max(context_count, 1)
                    + (1 - weight) * probability
                )
            total_bits -= math.log2(probability)
        return total_bits / len(token_ngrams)

    for (doc_id, _, source), token_ngrams, counts in zip(
        rows, doc_ngrams, doc_counts, strict=True
    ):
        losses = compute_loss(
            token_ngrams, target, counts if source == "wanted" else Counter()
        ), compute_loss(token_ngrams, background, counts)
        yield doc_id, source == "wanted", len(token_ngrams), *losses, losses[
            0
        ] - losses[1]


def assert_scores_match_reference(spark, rows, smoothing):
    scored = cross_entropy_difference(
        documents(spark, rows),
        F.col("source") == "wanted",
        smoothing,
        segment_bytes=900,
    )
    assert_same_rows(collect_sorted_rows(scored), list(scores(rows, smoothing)))


@pytest.mark.parametrize("order, fan_out", [(1, 100), (4, 100), (2, 2)])
def test_scores_match_brute_force_across_ngram_orders_and_fan_outs(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr(cross_entropy, "FAN_OUT", fan_out)
    sources = ["wanted", "other", None] * 30
    rows = [
        (doc_id, prose(doc_id, doc_id % 17, vocabulary=4 + doc_id % 9), source)
        for doc_id, source in enumerate(sources)
    ]
    assert_scores_match_reference(spark, rows, SmoothingConfig(order, doubt=2))


def test_edge_case_rows_match_brute_force(spark):
    assert_scores_match_reference(
        spark,
        [
            (doc_id, text, "wanted" if doc_id in (904, 900, None) else None)
            for doc_id, text in EDGE_CASE_ROWS
        ],
        SmoothingConfig(),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)], [(1, "a b", None), (2, "A b c", None)]]
)
def test_handles_empty_corpus_or_target(spark, rows):
    assert_scores_match_reference(spark, rows, SmoothingConfig())


def test_job_ranks_high_quality_before_low_quality_outside_target(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    scored = [
        row
        for row in queries.trusted_text_likeness(spark, sample_dir).collect()
        if not row.in_target
    ]
    low_quality_median, high_quality_median = (
        median(row.score for row in scored if labels.get(row.doc_id) == quality)
        for quality in (0, 1)
    )
    assert high_quality_median < low_quality_median
