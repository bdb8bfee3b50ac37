import random
import re
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_equals_sql,
    to_multiset,
    documents,
    prose,
)
from tests.support import physical_plan
from triloom.llm import duckdb_sql, queries
from triloom.llm.quality_rules import QualityThresholds, apply_quality_rules
from triloom.llm.text_statistics import STATISTIC_COLUMNS


def reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "\u00e9#", "\n", "\r\n", "<|>", "\u00a0"]
    rows = EDGE_CASE_ROWS + [
        (size, "".join(rng.choices(fragments, k=size))) for size in range(120)
    ]
    result_df = apply_quality_rules(documents(spark, rows))
    assert to_multiset(result_df.select("doc_id", *STATISTIC_COLUMNS)) == to_multiset(
        (doc_id, *reference_statistics(text or "")) for doc_id, text in rows
    )


def test_edge_case_rows_are_evaluated_with_text_unchanged(spark):
    result_df = apply_quality_rules(documents(spark, EDGE_CASE_ROWS)).select(
        "doc_id", "clean_text", "kept"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, text, len((text or "").split()) >= 50)
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_removes_boilerplate_lines_per_host(as_if_large):
    def make_page(doc_id, host):
        return (
            doc_id,
            f"{prose(doc_id, 60)}\n-----\nCopyright {2000 + doc_id}, ALL rights reserved!",
            host,
        )

    rows = [make_page(doc_id, "busy") for doc_id in range(90)] + [
        make_page(doc_id, None) for doc_id in range(100, 106)
    ]
    rows += [make_page(doc_id, "quiet") for doc_id in range(200, 205)] + [
        make_page(200, "quiet")
    ] * 3
    result_df = apply_quality_rules(documents(as_if_large, rows)).select(
        "doc_id", "clean_text", "n_removed_lines", "kept"
    )
    assert to_multiset(result_df) == to_multiset(
        (
            (doc_id, text, 0, True)
            if host == "quiet"
            else (doc_id, text.rpartition("\n")[0], 1, True)
        )
        for doc_id, text, host in rows
    )


def test_thresholds_are_exclusive_and_mostly_boilerplate_documents_are_rejected(spark):
    boilerplate = prose("notice", 60)
    bodies = {
        1: "x" * (len(boilerplate) - 1),
        2: "y" * (len(boilerplate) - 2),
        3: prose(3, 500) + "\ntwice",
        4: "twice",
    }
    rows = [(doc_id, f"{boilerplate}\n{body}") for doc_id, body in bodies.items()]
    result_df = apply_quality_rules(
        documents(spark, rows),
        limits=QualityThresholds(line_documents=2, line_percent=100),
    )
    assert to_multiset(
        result_df.select("doc_id", "removed_chars", "base_failed", "kept")
    ) == to_multiset(
        (doc_id, len(boilerplate), False, doc_id in (1, 3)) for doc_id in bodies
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.line_frequency_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    assert_equals_sql(result_df, sample_dir, duckdb_sql.LINE_FREQUENCY_VERDICTS)
