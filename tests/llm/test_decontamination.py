import hashlib
import random
import re
from collections import defaultdict

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    prose,
    read_table_rows,
)
from triloom.llm import positional_index, queries
from triloom.llm.decontamination import measure_contamination, drop_contaminated
from triloom.llm.positional_index import PositionalIndex


def tokenize_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def word_ngrams(text, size):
    words = tokenize_words(text)
    return {
        words[start : start + size] for start in range(max(1, len(words) - size + 1))
    } - {()}


def reference_contamination(rows, items, size=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(text, size):
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, "extra") for item in items], "item_id long, text string, block string"
    )


def test_phrase_and_proximity_search_matches_brute_force(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(positional_index, "_CANDIDATES_PER_STEP", 50)
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("aaabcd", k=rng.randrange(25))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcde", k=item_id % 8)))
        for item_id in range(24)
    ]

    def find_matches(words, ngram):
        for start in (i for i, word in enumerate(words) if word == ngram[0]):
            remaining = enumerate(words[start : start + len(ngram) + 2], start + 1)
            ends = [
                next((end for end, word in remaining if word == term), None)
                for term in ngram
            ]
            if ends[-1]:
                yield start, ends[-1], ends[-1] - start - len(ngram)

    expected = [
        (doc_id, str(item_id), *match)
        for doc_id, text in rows
        for item_id, phrase in items
        for ngram in word_ngrams(phrase, 4)
        for match in find_matches(tokenize_words(text), ngram)
    ]
    PositionalIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=500
    )
    matches_df = PositionalIndex.open(spark, str(tmp_path / "index")).find(
        make_benchmark_df(spark, items), 4, 2, block_bytes=100
    )
    assert to_multiset(
        matches_df.select("doc_id", "item_id", "start", "end", "gaps")
    ) == to_multiset(expected)


def test_edge_case_rows_and_items_match_brute_force(spark):
    passage = prose("passage", 14).split()
    items = [
        (10, " ".join(passage)),
        (9, " ".join(passage[2:])),
        (9, LONG_TEXT[-200:]),
        (4, None),
    ]
    items += [(3, "STRA\u00dfe\u00a0\u0130")]
    items += [
        (5, "?!"),
        (6, prose("repeated", 12)),
        (6, prose("repeated", 12)),
        (None, prose("one id", 10)),
    ]
    rows = [
        (1, "So: " + ", ".join(passage).upper()),
        (2, " ".join(passage[:7])),
        (3, " ".join(passage[7:])),
    ]
    rows += [(4, " ".join([*passage[:7], "inserted", *passage[7:]])), *EDGE_CASE_ROWS]
    docs = documents(spark, rows)
    expected = list(reference_contamination(rows, items))

    result = measure_contamination(
        PositionalIndex.build(docs), make_benchmark_df(spark, items)
    ).collect()
    assert to_multiset(row[:-1] for row in result) == to_multiset(expected)
    assert {row.doc_id: row.n_near for row in result if row.n_near} == {4: 15}
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, items))
    assert clean_df.columns == docs.columns
    uncontaminated_rows = [
        row
        for row, contamination in zip(rows, expected, strict=True)
        if not contamination[-1]
    ]
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        uncontaminated_rows
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        measure_contamination(
            PositionalIndex.build(documents(spark, [])),
            make_benchmark_df(spark, [(1, "a")]),
        ).collect()
        == []
    )
    result = measure_contamination(
        PositionalIndex.build(documents(spark, [(1, "a"), (2, None)])),
        make_benchmark_df(spark, []),
    )
    assert to_multiset(result) == to_multiset(
        [(1, 1, 0, [], False, 0), (2, 0, 0, [], False, 0)]
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_matched, item_ids, is_contaminated in reference_contamination(
            rows, read_table_rows(sample_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_overlap(spark, sample_dir).drop("n_near")
    ) == to_multiset(expected)
