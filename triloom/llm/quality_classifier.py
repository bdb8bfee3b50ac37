"""Document quality scoring with a byte-level network trained on a bounded sample of labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triloom.llm.batches import to_ragged_bytes
from triloom.llm.byte_network import ByteNetwork, TrainingConfig

THRESHOLD = 0.7
SAMPLE_ROWS = 6000
SAMPLE_BYTES = 48 * 2**20


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 25% holdout set used to measure accuracy."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train a network to predict ``labels.quality`` from ``docs.text``, joined on ``doc_id``.

    Samples at most ``sample_rows`` documents by id hash, then drops the longest until the rest fit in
    ``sample_bytes``. Both limits apply to training only. Null labels and labels without a matching document are
    ignored, and conflicting labels for an id are averaged. With no labels, the network stays untrained and
    scores every text 0.88, so that no document is rejected without evidence.
    """
    sample_key = F.xxhash64("doc_id")
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sampled_labels = (
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    labelled_docs = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    sampled_docs = labelled_docs.orderBy(F.xxhash64("doc_id", "text")).limit(
        sample_rows
    )

    text_bytes = F.octet_length("text")
    shortest_first = Window.orderBy(text_bytes, "doc_id", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sample = (
        sampled_docs.withColumn("bytes", F.sum(text_bytes).over(shortest_first))
        .filter(F.col("bytes") <= sample_bytes)
        .toArrow()
    )
    network = ByteNetwork(training.seed)
    network.fit(
        *to_ragged_bytes(sample["text"].combine_chunks()),
        sample["label"].to_numpy(),
        training
    )
    return network


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Return the probability that the full text is of good quality. Null is scored as an empty string."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            network.probabilities(*to_ragged_bytes(texts)).astype(np.float64)
        )

    return F.arrow_udf(score, "double")(text)


def classify_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row, without a shuffle.

    The score depends only on the text, so identical texts score the same. Duplicate rows and null ids are
    preserved, and other columns are ignored.
    """
    scored = docs.select("doc_id", quality_score(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
