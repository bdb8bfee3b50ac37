"""Rank documents by cross-entropy difference (Moore and Lewis, "Intelligent selection of training data").

A target n-gram model is trained on the in-domain documents and a background model on the full corpus. Both use
the same order, smoothing and vocabulary (every word in the corpus), so their per-token losses are comparable.

The models are fully distributed. Each corpus segment sends its pre-aggregated n-gram counts to the shards that
own the keys, and the shards return global totals in the same order. As a result, even the most frequent n-gram
costs one entry per segment, responses can omit the keys, and no counts are pruned or sampled. When the shard
count exceeds `FAN_OUT`, a tree aggregation merges counts from many senders at intermediate relays to avoid
shuffling tiny messages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.llm import batches as arrays
from triloom.llm.staging import segment_id
from triloom.session import shuffle_partitions
from triloom.sources.storage import checkpoint

SEGMENT_BYTES = 8 * 2**20
TOKENS_PER_SHARD = 2**21
FAN_OUT = 2**12

_SEGMENT = "segment long, doc_ids array<long>, documents binary, words binary, codes binary, target long, tokens long"
_COUNTS = "shard long, sender long, counts binary"
_TOTALS = "shard long, sender long, totals binary, words long"
_SCORE = "doc_id long, in_target boolean, n_tokens long, target_bits double, background_bits double"


@dataclass(frozen=True)
class SmoothingConfig:
    """Parameters for interpolated n-gram smoothing.

    Each order up to ``order`` is interpolated with the next lower one, down to the uniform distribution.
    An order whose context occurs ``c`` times has the weight ``trust * c / (c + doubt)``.
    """

    order: int = 2
    trust: float = 0.8
    doubt: float = 50.0


class _CorpusStats(NamedTuple):
    target_tokens: int
    background_tokens: int
    vocabulary: int


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    smoothing: SmoothingConfig = SmoothingConfig(),
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Score each row; a lower ``score`` means its text is more similar to the rows matching ``is_target``.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, the mean losses ``target_bits`` and ``background_bits``, and
    their difference ``score``. Text is split on ASCII whitespace, A-Z is lowercased, and a boundary token is
    appended. Scoring is leave-one-out: a row's own counts are excluded from both models, so being in the
    training data does not bias its score.

    Null or empty text yields only the boundary token. A null ``is_target`` is treated as false, and a model with
    no training text is uniform. Duplicate rows are each counted and get the same score. Null IDs are preserved,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"),
        is_target.eqNullSafe(True).alias("in_target"),
        "text",
    )
    segments = checkpoint(
        texts.mapInArrow(partial(_tokenize, segment_bytes=segment_bytes), _SEGMENT)
    )
    target_tokens, total_tokens = segments.agg(
        F.zeroifnull(F.sum("target")), F.zeroifnull(F.sum("tokens"))
    ).first()
    num_shards = max(
        shuffle_partitions(spark),
        total_tokens * max(smoothing.order - 1, 1) // TOKENS_PER_SHARD,
    )
    levels = max(1, math.ceil(math.log(num_shards, FAN_OUT)))
    fan_out = math.ceil(num_shards ** (1 / levels))

    counts = segments.mapInArrow(
        partial(_emit_ngram_counts, order=smoothing.order, shards=fan_out), _COUNTS
    )
    totals = checkpoint(_aggregate_counts(counts, fan_out, levels)).withColumnRenamed(
        "sender", "segment"
    )
    stats = _CorpusStats(
        target_tokens, total_tokens, totals.agg(F.sum("words")).first()[0]
    )

    def score_segment(segment: pa.Table, answers: pa.Table) -> pa.Table:
        return _Segment(segment.to_pylist()[0]).score(answers, stats, smoothing)

    left, right = (
        df.repartition(shuffle_partitions(spark), "segment")
        for df in (segments, totals)
    )
    scored = (
        left.groupBy("segment")
        .cogroup(right.groupBy("segment"))
        .applyInArrow(score_segment, _SCORE)
    )
    return scored.withColumn("score", F.col("target_bits") - F.col("background_bits"))


def _tokenize(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and yield one row per segment. The boundary token is the empty string."""
    for batch_index, batch in enumerate(
        arrays.rebatch_by_bytes(batches, segment_bytes)
    ):
        words = arrays.split_words(batch["text"])
        codes = np.insert(words.codes + np.int64(1), words.bounds[1:], 0)
        lengths = np.diff(words.bounds) + 1
        in_target = batch["in_target"].cast(pa.int64()).to_numpy()
        hashes = arrays.hash_words(pa.concat_arrays([pa.array([b""]), words.distinct]))
        # Give frequent words small codes and sort by hash within each frequency bucket; both improve compression.
        sort_order = np.lexsort([hashes, -np.log2(np.bincount(codes)).astype(np.int8)])
        yield pa.record_batch(
            {
                "segment": [segment_id(batch_index)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "documents": [arrays.pack_columns(lengths, in_target)],
                "words": [
                    arrays.pack_columns(
                        np.diff(hashes[sort_order], prepend=np.uint64(0))
                    )
                ],
                "codes": [arrays.pack_columns(np.argsort(sort_order)[codes])],
                "target": [int(lengths @ in_target)],
                "tokens": [len(codes)],
            }
        )


def _aggregate_counts(
    counts: DataFrame, fan_out: int, levels: int, level: int = 1
) -> DataFrame:
    """Tree-aggregate counts and return one response per message. Each level splits key ranges ``fan_out`` ways."""
    num_partitions = shuffle_partitions(counts.sparkSession)
    if level == levels:
        return (
            counts.repartition(num_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(_sum_shard_counts, _TOTALS)
        )

    def forward_counts(messages: pa.Table) -> pa.Table:
        merged = _MergedCounts(messages)
        return pa.table(
            _build_shard_messages(
                messages["relay"][0].as_py(),
                merged.keys,
                merged.sums,
                fan_out ** (level + 1),
            )
        )

    def distribute_totals(messages: pa.Table, answers: pa.Table) -> pa.Table:
        return _MergedCounts(messages).answer(
            _concat_responses(answers), sum(answers["words"].to_pylist())
        )

    relay_id = F.pmod(F.xxhash64("sender"), F.lit(fan_out ** (levels - level)))
    relay_groups = (
        counts.withColumn("relay", relay_id)
        .repartition(num_partitions, "shard", "relay")
        .groupBy("shard", "relay")
    )
    responses = _aggregate_counts(
        relay_groups.applyInArrow(forward_counts, _COUNTS), fan_out, levels, level + 1
    )
    response_groups = responses.withColumn(
        "parent", F.floor(F.col("shard") / fan_out)
    ).groupBy("parent", "sender")
    return relay_groups.cogroup(response_groups).applyInArrow(
        distribute_totals, _TOTALS
    )


def _emit_ngram_counts(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            segment_row = batch.slice(row_index, 1).to_pylist()[0]
            keys, *counts = _Segment(segment_row).counts(order)
            yield _build_shard_messages(segment_row["segment"], keys, counts, shards)


def _build_shard_messages(
    sender: int, keys: np.ndarray, counts: list[np.ndarray], shards: int
) -> pa.RecordBatch:
    """Build one message row per shard. Keys are sorted and range-partitioned, so they delta-encode compactly."""
    shard_ids = (keys >> 32) * shards >> 31
    shard_starts = arrays.run_starts(shard_ids)
    columns = arrays.delta_encode(keys, np.append(shard_starts, len(keys))), *counts
    parts = zip(
        *(np.split(column, shard_starts[1:]) for column in columns), strict=True
    )
    packed = [arrays.pack_columns(*part) for part in parts]
    return pa.record_batch(
        {
            "shard": shard_ids[shard_starts],
            "sender": [sender] * len(packed),
            "counts": packed,
        }
    )


def _sum_shard_counts(messages: pa.Table) -> pa.Table:
    merged = _MergedCounts(messages)
    return merged.answer(merged.sums, np.count_nonzero(merged.keys & 1))


def _concat_responses(answers: pa.Table) -> np.ndarray:
    """Return the target and background totals for all of a sender's keys, in the order they were sent."""
    return np.hstack(
        [
            arrays.unpack_columns(packed.as_py())
            for packed in answers.sort_by("shard")["totals"]
        ]
    )


class _MergedCounts:
    """Counts merged at a shard or relay: sorted distinct ``keys`` and their target and background ``sums``."""

    def __init__(self, messages: pa.Table):
        parts = [arrays.unpack_columns(packed.as_py()) for packed in messages["counts"]]
        keys = np.concatenate([np.cumsum(part[0]) for part in parts])
        self._senders = messages.select(["shard", "sender"])
        self._ends = np.cumsum([len(part[0]) for part in parts])
        self.keys, self._gram = _unique_with_inverse(keys)
        counts = (np.concatenate([part[column] for part in parts]) for column in (1, 2))
        self.sums = [
            np.bincount(self._gram, model_counts).astype(np.int64)
            for model_counts in counts
        ]

    def answer(self, totals: list[np.ndarray], words: int) -> pa.Table:
        """Build a response per sender with the totals for its keys. Only the first has the distinct word count."""
        parts = zip(
            *(np.split(total[self._gram], self._ends[:-1]) for total in totals),
            strict=True
        )
        responses = self._senders.append_column(
            "totals", [[arrays.pack_columns(*part) for part in parts]]
        )
        return responses.append_column("words", [[words, *[0] * (len(responses) - 1)]])


class _Segment:
    """The tokenized documents of one segment."""

    def __init__(self, stored: dict):
        self._doc_ids = pa.array(stored["doc_ids"], pa.int64())
        self._lengths, self._in_target = arrays.unpack_columns(stored["documents"])
        (hash_deltas,), (codes,) = arrays.unpack_columns(
            stored["words"]
        ), arrays.unpack_columns(stored["codes"])
        self._hashes = np.cumsum(hash_deltas.view(np.uint64))[codes]
        self._bounds = arrays.lengths_to_offsets(self._lengths)
        self._doc = arrays.parent_indices(self._bounds)
        # A document's trailing boundary token also serves as the context for its first word.
        self._previous = np.arange(-1, len(self._hashes) - 1)
        self._previous[self._bounds[:-1]] = self._bounds[1:] - 1

    def counts(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys up to ``order``, with their target and background counts."""
        keys = self._keys(order)
        distinct_keys, background_counts = np.unique(keys, return_counts=True)
        target_keys, counts = np.unique(
            keys[:, self._in_target[self._doc] > 0], return_counts=True
        )
        target_counts = np.zeros_like(background_counts)
        target_counts[np.searchsorted(distinct_keys, target_keys)] = counts
        return distinct_keys, target_counts, background_counts

    def score(
        self, answers: pa.Table, stats: _CorpusStats, smoothing: SmoothingConfig
    ) -> pa.Table:
        """Compute per-document losses from the shard totals for the keys returned by `counts`."""
        totals = _concat_responses(answers)
        ngram_ids_by_order = _unique_with_inverse(self._keys(smoothing.order))[1]
        in_doc_counts = [
            self._in_own_document(ngram_ids) for ngram_ids in ngram_ids_by_order
        ]
        positions = np.arange(len(self._doc)) - self._bounds[self._doc]

        def compute_cross_entropy(
            model_counts: np.ndarray, in_training_set: np.ndarray, num_tokens: int
        ) -> np.ndarray:
            probability = 1 / stats.vocabulary
            context_count = (num_tokens - in_training_set * self._lengths)[self._doc]
            for context_length, ngram_ids in enumerate(ngram_ids_by_order):
                count = (
                    model_counts[ngram_ids]
                    - in_training_set[self._doc] * in_doc_counts[context_length]
                )
                scale = (
                    smoothing.trust
                    / (context_count + smoothing.doubt)
                    * (positions >= context_length - 1)
                )
                probability = scale * count + (1 - scale * context_count) * probability
                context_count = count[self._previous]
            return (
                -np.add.reduceat(np.log2(probability), self._bounds[:-1])
                / self._lengths
            )

        return pa.table(
            {
                "doc_id": self._doc_ids,
                "in_target": self._in_target > 0,
                "n_tokens": self._lengths,
                "target_bits": compute_cross_entropy(
                    totals[0], self._in_target, stats.target_tokens
                ),
                "background_bits": compute_cross_entropy(
                    totals[1], np.ones_like(self._in_target), stats.background_tokens
                ),
            }
        )

    def _keys(self, order: int) -> np.ndarray:
        """Return the 63-bit hash of the n-gram ending at each token, with shape (order, tokens).

        Only unigram keys are odd. The key is 0 where a token has too little context for that order.
        """
        keys = np.empty((order, len(self._hashes)), np.int64)
        hashes = self._hashes
        keys[0] = hashes >> np.uint64(1) | np.uint64(1)
        for context_length in range(1, order):
            hashes = arrays.extend_hashes(hashes[self._previous], self._hashes)
            keys[context_length] = hashes >> np.uint64(2) << np.uint64(1)
            num_incomplete = np.minimum(self._lengths, context_length - 1)
            keys[
                context_length, arrays.concat_ranges(self._bounds[:-1], num_incomplete)
            ] = 0
        return keys

    def _in_own_document(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return the within-document frequency of each token's n-gram."""
        sorted_pairs = np.sort(
            ngram_ids.astype(np.int64) << 32 | np.arange(len(ngram_ids))
        )
        token_indices = sorted_pairs & 0xFFFFFFFF
        run_lengths = np.diff(
            arrays.run_starts(sorted_pairs >> 32, self._doc[token_indices]),
            append=len(ngram_ids),
        )
        counts = np.empty(len(ngram_ids), np.int32)
        counts[token_indices] = np.repeat(run_lengths, run_lengths)
        return counts


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    return distinct_keys, inverse.astype(np.int32).reshape(keys.shape)
