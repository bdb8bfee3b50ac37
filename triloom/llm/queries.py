"""Corpus jobs on a folder of Parquet tables: ``documents``, ``pages``, ``labels`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.llm.cross_entropy import cross_entropy_difference
from triloom.llm.decontamination import measure_contamination
from triloom.llm.html_extraction import extract_main_text
from triloom.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from triloom.llm.positional_index import PositionalIndex
from triloom.llm.quality_classifier import (
    classify_quality,
    fit_quality_network,
    is_held_out,
)
from triloom.llm.quality_rules import apply_quality_rules
from triloom.llm.secret_scan import RULES, find_secrets
from triloom.llm.sentence_pieces import SentencePieceTokenizer
from triloom.llm.token_files import read_token_files, write_token_files
from triloom.llm.wordwise import tokenizer_path
from triloom.operators.joins import lookup_join
from triloom.sources.storage import generate_temp_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(F.col("doc_id"))
    )


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether enough remains after per-source boilerplate removal."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).drop(
        "clean_text"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secret findings, plus the spans of all findings."""
    plaintext_findings = F.filter(
        "findings", lambda finding: F.size(finding.encodings) == 0
    )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_findings, lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_findings(rule.kind) for rule in RULES],
        F.sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the byte-level network and flag the documents in the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = classify_quality(
        docs, fit_quality_network(docs, read_training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many of each document's words overlap benchmark items, with a digest of the matched item ids."""
    index = PositionalIndex.build(read_corpus_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def trusted_text_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's cross-entropy difference, using those labelled good and non-toxic as the target."""
    labels = read_corpus_table(spark, data_dir, "labels")
    trusted_ids = (
        labels.filter("quality = 1 AND toxic = 0")
        .select("doc_id", F.lit(True).alias("trusted"))
        .distinct()
    )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        lookup_join(docs, trusted_ids, "doc_id"), F.col("trusted")
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    tokenizer = SentencePieceTokenizer(
        spark, tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    return tokenizer.encode_documents(read_corpus_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(words=4)
    )


def coded_token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the documents as range-coded token files, then read back each one's offset, length and checksum."""
    folder = folder or generate_temp_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, folder, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), EOS_ID
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
