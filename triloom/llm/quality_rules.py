"""Per-host boilerplate line removal, and rejection of documents with too little other content.

Menus, licence notices and signatures are detected by their document frequency within a host, so no blocklist
is needed. Uses only built-in Spark functions, and shuffles line hashes rather than text to count the lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.llm.staging import document_key
from triloom.llm.text_statistics import STATISTIC_COLUMNS, with_text_statistics
from triloom.operators.joins import lookup_join
from triloom.sources.storage import checkpoint_to_parquet


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it occurs in more than ``line_documents`` of its host's documents. To cover small hosts,
    it is also removed if it occurs in more than ``line_percent`` percent and more than ``few_documents`` of them.
    """

    line_documents: int = 100
    line_percent: float = 1
    few_documents: int = 5
    removed_percent: float = 50
    least_words: int = 50
    repeat_percent: float = 50


def normalise_line(line: Column) -> Column:
    """Reduce a line to lowercase runs of letters, so that dates, counters and punctuation don't affect matching."""
    return F.trim(F.regexp_replace(F.lower(line), r"\P{L}+", " "))


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate and evaluate the quality rules for each row of ``doc_id`` and ``text``.

    Returns ``doc_id``, the `STATISTIC_COLUMNS` of the original text, ``clean_text`` without the frequent lines,
    ``n_removed_lines``, ``removed_chars`` and three flags: ``base_failed`` (too few words or too many repeated
    words), ``depleted`` (too many characters removed) and ``kept`` (neither).

    Null hosts are grouped as one host. Null text stays null and fails, as empty text does. Lines with no letters are
    never removed. Rows with the same id and text count as one document, but each is returned; a null id is treated
    like any other id. A count exactly at a threshold passes. Other columns are ignored.
    """
    keyed_docs = docs.select(
        document_key().alias("document"), F.xxhash64(host).alias("host"), "text"
    )
    lines = checkpoint_to_parquet(_hash_lines(keyed_docs), "lines")
    frequent_lines = checkpoint_to_parquet(
        _find_frequent_lines(lines, limits), "frequent-lines"
    )
    removed_lines = (
        lookup_join(lines, frequent_lines, "line", "inner")
        .groupBy("document", "host")
        .agg(F.collect_set(F.struct("number", "chars")).alias("removed"))
    )
    docs_with_stats = with_text_statistics(keyed_docs).withColumn(
        "chars", F.zeroifnull(F.length("text"))
    )

    removed_indices = F.coalesce("removed.number", F.array().cast("array<int>"))
    removed_chars = F.zeroifnull(
        F.aggregate("removed.chars", F.lit(0).cast("long"), lambda acc, x: acc + x)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < limits.least_words) | (
        100 * F.col("n_repeat_words") > limits.repeat_percent * n_words
    )
    exceeds_removal_limit = 100 * removed_chars > limits.removed_percent * F.col(
        "chars"
    ).cast("long")
    joined = docs_with_stats.join(
        removed_lines, ["document", "host"], "left"
    ).withColumn("lines", F.split("text", "\n"))
    return joined.select(
        "document.doc_id",
        *STATISTIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_removal_limit).alias("kept"),
        exceeds_removal_limit.alias("depleted"),
        F.size(removed_indices).cast("long").alias("n_removed_lines"),
        removed_chars.alias("removed_chars"),
        _concat_remaining_lines(F.col("lines"), removed_indices).alias("clean_text"),
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "document", "host", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    return lines.filter(F.col("line").rlike(r"\p{L}")).select(
        "document",
        "host",
        "number",
        F.length("line").alias("chars"),
        F.xxhash64("host", normalise_line(F.col("line"))).alias("line"),
    )


def _find_frequent_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the ``line`` hashes above the thresholds. Host totals count only documents that contain a letter."""
    doc_count = F.count_distinct(F.xxhash64("document"))
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    repeated_lines = line_counts.filter(
        F.col("documents") > min(limits.few_documents, limits.line_documents)
    )
    host_counts = checkpoint_to_parquet(
        lines.groupBy("host").agg(doc_count.alias("host_documents")), "hosts"
    )
    is_frequent = (F.col("documents") > limits.line_documents) | (
        100 * F.col("documents") > limits.line_percent * F.col("host_documents")
    )
    return (
        lookup_join(repeated_lines, host_counts, "host", "inner", keys_from=lines)
        .filter(is_frequent)
        .select("line")
    )


def _concat_remaining_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), removed_indices
    )
    return F.array_join(F.transform(remaining_indices, lambda idx: lines[idx]), "\n")
