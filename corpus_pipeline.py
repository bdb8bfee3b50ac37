"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output and the input data directory. Every stage except the
last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.llm.decontamination import drop_contaminated
from triloom.llm.near_duplicates import drop_near_duplicates
from triloom.llm.quality_classifier import THRESHOLD, fit_quality_network, quality_score
from triloom.llm.queries import PIECE_MODEL, read_corpus_table, read_training_labels
from triloom.llm.secret_scan import redact_secrets
from triloom.llm.sentence_pieces import SentencePieceTokenizer
from triloom.llm.wordwise import tokenizer_path
from triloom.sources.storage import checkpoint_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the byte-level quality classifier. Null text is scored as an empty string."""
    model = fit_quality_network(docs, read_training_labels(spark, sf_dir))
    return docs.filter(quality_score(F.col("text"), model) >= THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact or near duplicates. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets and recompute ``n_chars``. Null text stays null."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify them by decoding. Null text yields null ids."""
    return SentencePieceTokenizer(spark, tokenizer_path(PIECE_MODEL)).encode_documents(
        docs
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing intermediate results to Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
