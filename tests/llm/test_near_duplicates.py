import itertools
import random
import re
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_equals_sql,
    to_multiset,
    documents,
    prose,
)
from triloom.llm import duckdb_sql, queries, similarity_links
from triloom.llm.circulant_minhash import CirculantMinHash
from triloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def reference_groups(rows, size=5):
    def extract_shingles(text):
        words = re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode())
        return {
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
        } - {()}

    shingle_sets, labels = [extract_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels, strict=True):
        min_id = min(
            {row[0] for row, other in zip(rows, labels, strict=True) if other == label}
            - {None},
            default=None,
        )
        yield doc_id, len(shingles), min_id, doc_id == min_id


def make_near_duplicate(text, seed, n_changes):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"changed{rng.randrange(3)}"
    return " ".join(words)


def test_signature_uses_circular_shifts_of_one_permutation():
    hasher = CirculantMinHash(length=20, universe_bits=6)
    shingles = np.array([3, 17, 60, 63], np.uint64)
    permutation = hasher.shifted[:64]
    assert sorted(hasher.initial) == sorted(permutation) == list(range(64))
    expected = [
        np.roll(permutation, -shift)[hasher.initial[shingles]].min()
        for shift in range(20)
    ]
    assert hasher.signatures([shingles])[0].tolist() == expected


def test_signatures_estimate_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(0, 2**63, (50, 2500)).view(np.uint64)
    hasher = CirculantMinHash(length=128)
    matches = hasher.signatures(list(shingles[:, :2250])) == hasher.signatures(
        list(shingles[:, 250:])
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.02)


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = prose("chain", 140).split()
    rows = [
        (doc_id, " ".join(words[start : start + 94]))
        for doc_id, start in {7: 0, 3: 10, 5: 20, 1: 31}.items()
    ]
    rows += [
        (20, "Two Words"),
        (21, "two\twords"),
        (22, "two words more"),
        (23, "\u00c9"),
        (24, "\u00e9"),
    ]
    rows += [
        (25, LONG_TEXT[500:]),
        (990, prose("no id", 60)),
        (None, "nameless"),
        (None, "nameless"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    expected = list(reference_groups(rows))
    assert [row[2] for row in expected[:4]] == [3, 3, 3, 1]
    assert to_multiset(near_duplicate_groups(docs)) == to_multiset(expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    canonical_rows = {
        row for row, result in zip(rows, expected, strict=True) if result[3]
    }
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        canonical_rows
    )


def test_dense_neighbourhoods_match_brute_force(as_if_large, monkeypatch):
    monkeypatch.setattr(similarity_links, "BLOCK_SETS", 8)
    monkeypatch.setattr(similarity_links, "_MATRIX_CELLS", 500)
    original = prose("original", 150)
    boilerplate = prose("notice", 60)
    texts = [make_near_duplicate(original, seed, seed % 7) for seed in range(120)]
    texts += [make_near_duplicate(text, "again", 1) for text in texts[::3]]
    texts += [f"{boilerplate} {prose(seed, seed)}" for seed in range(40)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    as_if_large.conf.unset("spark.sql.files.maxPartitionBytes")
    assert to_multiset(
        near_duplicate_groups(documents(as_if_large, rows))
    ) == to_multiset(reference_groups(rows))


def test_tight_clusters_and_boilerplate_skip_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr(similarity_links, "BLOCK_SETS", 8)
    rows = [(node, [*range(50), 100 + node], 51, 1, [1]) for node in range(100)]
    rows += [
        (node, [*range(50), *range(20 * node, 20 * node + 20)], 70, 0, [1])
        for node in range(100, 200)
    ]
    schema = "node long, shingles array<long>, n_shingles long, centrality long, neighbourhoods array<long>"
    with mock.patch.object(
        similarity_links, "_verify", wraps=similarity_links._verify
    ) as verify_spy:
        edges = similarity_links.find_spanning_edges(
            spark.createDataFrame(rows, schema), 80
        )
    assert to_multiset(edges) == to_multiset((99, node) for node in range(99))
    assert verify_spy.call_args.args[0].isEmpty()


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_equals_sql(
        queries.near_copy_groups(spark, sample_dir),
        sample_dir,
        duckdb_sql.NEAR_COPY_GROUPS,
    )
