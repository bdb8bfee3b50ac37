"""Near-duplicate detection: circulant MinHash and LSH banding find candidates, verified on their full shingle sets.

Texts with identical shingle sets collapse into one node, so exact duplicates add no comparisons. Each bucket with
multiple distinct sets is keyed by its minimum set hash. Buckets with the same key form a *neighbourhood*, so a set is
shuffled roughly once instead of once per band. Only the candidates' texts are read a second time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from triloom.llm.batches import lengths_to_offsets, to_list_array, rebatch_by_bytes
from triloom.llm.circulant_minhash import CirculantMinHash, band_keys, shingle_sets
from triloom.llm.similarity_links import find_spanning_edges
from triloom.llm.staging import broadcast_if_small, document_key, cache_per_worker
from triloom.operators.components import connected_components
from triloom.operators.joins import lookup_join
from triloom.sources.storage import checkpoint_to_parquet

_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent`` percent.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``. By default that is
    5e-8 at the threshold and 1e-15 at 0.9; a lower ``percent`` needs more bands or fewer rows.
    """

    words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 4


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept`` for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Null texts and texts without words have no
    shingles and no matches. Duplicate rows get the same result, and rows that share an id are compared by their
    own texts. A null id is used as the component id only if the group has no other id. Other columns are ignored.
    """
    sketches = _compute_sketches(docs, config)
    labelled = lookup_join(
        sketches.drop("bands"),
        _assign_duplicate_groups(docs, sketches, config),
        "fingerprint",
    )
    doc_id = F.col("document.doc_id")
    component_id = F.coalesce("keeper.doc_id", doc_id)
    is_canonical = doc_id.eqNullSafe(component_id)
    return labelled.select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to exactly one row per `near_duplicate_groups` group, choosing one with the minimum id.

    All columns are preserved. Rows without words belong to no group and are always kept.
    """
    sketches = _compute_sketches(docs, config)
    labelled = lookup_join(
        sketches.drop("bands"),
        _assign_duplicate_groups(docs, sketches, config),
        "fingerprint",
        "inner",
    )
    canonical_counts = labelled.groupBy("document").agg(
        F.count_if(F.col("document") == F.col("keeper")).alias("keepers")
    )
    duplicate_keys = checkpoint_to_parquet(
        canonical_counts.filter("keepers != 1"), "surplus"
    )

    keyed = docs.select(document_key().alias("document"), F.struct("*").alias("row"))
    deduped = keyed.join(broadcast_if_small(duplicate_keys), "document", "anti")
    repeated_canonical = duplicate_keys.filter("keepers > 1")
    if not repeated_canonical.isEmpty():
        deduped = deduped.union(
            keyed.join(
                broadcast_if_small(repeated_canonical), "document", "semi"
            ).dropDuplicates(["document"])
        )
    return deduped.select("row.*")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Checkpoint one row per text: ``document``, ``n_shingles``, shingle set ``fingerprint``, ``bands`` and ``node``."""
    get_minhash = cache_per_worker(
        docs.sparkSession, lambda: CirculantMinHash(config.bands * config.rows)
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            sets = shingle_sets(batch["text"], config.words)
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            keys = band_keys(get_minhash().signatures(sets), config.bands)
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "n_shingles": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "bands": to_list_array(
                        keys[sizes > 0].ravel(),
                        lengths_to_offsets((sizes > 0) * config.bands),
                    ),
                }
            )

    schema = "document struct<doc_id: long, text_hash: long>, n_shingles long, fingerprint binary, bands array<long>"
    sketches = docs.select(document_key().alias("document"), "text").mapInArrow(
        sketch_batches, schema
    )
    return checkpoint_to_parquet(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Checkpoint one row per shingle set that shares an LSH bucket with another. ``centrality`` sums its bucket sizes."""
    banded = sketches.select(
        "fingerprint",
        "document",
        "node",
        "n_shingles",
        F.explode("bands").alias("bucket"),
    )
    set_hash = F.xxhash64("fingerprint")
    buckets = banded.groupBy("bucket").agg(
        F.min(set_hash).alias("neighbourhood"),
        F.max(set_hash).alias("last"),
        F.count("*").alias("size"),
    )
    shared_buckets = checkpoint_to_parquet(
        buckets.filter(F.col("neighbourhood") != F.col("last")).drop("last"), "buckets"
    )
    candidates = (
        lookup_join(banded, shared_buckets, "bucket", "inner")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("node").alias("node"),
            F.min("document").alias("document"),
            F.collect_set(F.struct("bucket", "neighbourhood", "size")).alias("buckets"),
        )
    )
    summary_columns = {
        "neighbourhoods": F.array_distinct("buckets.neighbourhood"),
        "centrality": F.aggregate(
            "buckets.size", F.lit(0).cast("long"), lambda total, size: total + size
        ),
    }
    return checkpoint_to_parquet(
        candidates.withColumns(summary_columns).drop("fingerprint", "buckets"),
        "candidates",
    )


def _with_shingles(
    candidates: DataFrame, docs: DataFrame, shingle_size: int
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
            sets = shingle_sets(batch["text"], shingle_size)
            shingles = to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets([len(hashes) for hashes in sets]),
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    texts = docs.select(document_key().alias("document"), "text").join(
        broadcast_if_small(candidates), "document"
    )
    unique_texts = texts.drop("document").dropDuplicates(["node"])
    schema = StructType([*unique_texts.drop("text").schema]).add(
        "shingles", ArrayType(LongType())
    )
    return checkpoint_to_parquet(
        unique_texts.mapInArrow(shingle_batches, schema), "shingles"
    )


def _assign_duplicate_groups(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Checkpoint each ``fingerprint`` that has exact or near duplicates, with its canonical document as ``keeper``."""
    candidates = _with_shingles(_find_candidates(sketches), docs, config.words)
    components = connected_components(
        checkpoint_to_parquet(find_spanning_edges(candidates, config.percent), "links")
    )

    rank = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document")
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("node").alias("node"),
            F.min(rank).alias("rank"),
            F.count("*").alias("copies"),
        )
    )
    grouped = distinct_sets.join(components, "node", "left").filter(
        (F.col("copies") > 1) | F.col("component").isNotNull()
    )
    grouped = checkpoint_to_parquet(
        grouped.select(
            "fingerprint", "rank", F.coalesce("component", "node").alias("group")
        ),
        "groups",
    )
    canonical_docs = grouped.groupBy("group").agg(
        F.min("rank")["document"].alias("keeper")
    )
    return checkpoint_to_parquet(
        lookup_join(grouped, canonical_docs, "group").select("fingerprint", "keeper"),
        "keepers",
    )
