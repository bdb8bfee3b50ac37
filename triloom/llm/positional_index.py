"""Positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document: each *segment* covers a few megabytes of text and stores a posting list of
positions for every term. Building it therefore needs no shuffle, posting lists are bounded by the segment size even
for common terms, and segments can be searched independently. A stored index can be reused without the source text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from triloom.llm import batches as arrays
from triloom.llm.staging import cache_per_worker, segment_id
from triloom.session import shuffle_partitions
from triloom.sources.storage import generate_temp_path, checkpoint_to_parquet

# Every ASCII character except digits and lowercase letters.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
SEGMENT_BYTES = 8 * 2**20
QUERY_BLOCK_BYTES = 4 * 2**20

_CANDIDATES_PER_STEP = 2**18
_TERM_STRIDE = 2**32
# Each row is either a term with its positions (delta-encoded varints) or a document with its first word's position.
_ENTRY = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "postings": pa.binary(),
        "number": pa.int64(),
        "doc_id": pa.int64(),
        "first": pa.int64(),
        "n_words": pa.int64(),
    }
)
_MATCH = "segment long, number long, doc_id long, item_id string, start long, end long, gaps long"


class _Phrases(NamedTuple):
    """Distinct n-grams of one length as rows of term codes, plus a ragged array of the items containing each."""

    terms: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. Each corpus row is identified by its ``segment`` and its row ``number`` in that segment."""

    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index each row's ``text`` and write the index to a new folder, by default under shared storage.

        Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
        """

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_idx, batch in enumerate(
                arrays.rebatch_by_bytes(batches, segment_bytes)
            ):
                yield from _index_segment(segment_id(batch_idx), batch)

        folder = folder or generate_temp_path(docs.sparkSession, "positional-index")
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        texts.mapInArrow(index_partition, from_arrow_schema(_ENTRY)).write.parquet(
            folder
        )
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        """Load an index written by `build`."""
        return cls(spark.read.schema(from_arrow_schema(_ENTRY)).parquet(folder))

    def documents(self) -> DataFrame:
        """Return ``segment``, ``number``, ``doc_id`` and ``n_words`` for every indexed row."""
        return self.entries.where(F.col("number").isNotNull()).select(
            "segment", "number", "doc_id", "n_words"
        )

    def find(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find occurrences of each ``window``-word n-gram of an item's ``text``, or of the whole text if shorter.

        A match contains the words in order, with at most ``slop`` intervening words. Returns the document,
        ``item_id`` as a string, the word offsets ``start`` and ``end`` (exclusive) and ``gaps``, the number of
        intervening words (0 for an exact phrase). Items are split by total size into blocks of about
        ``block_bytes`` and searched one block at a time, so there is no limit on their number.
        """
        texts = (
            items.select(F.col("item_id").cast("string"), "text")
            .where(F.col("text").isNotNull())
            .distinct()
        )
        n_blocks = (
            1
            + texts.agg(F.zeroifnull(F.sum(F.octet_length("text") + 1))).first()[0]
            // block_bytes
        )
        if n_blocks == 1:
            return self._find_block(texts, window, slop)
        bucketed = checkpoint_to_parquet(
            texts.withColumn(
                "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
            ),
            "items",
        )
        block_matches = (
            self._find_block(bucketed.where(F.col("block") == block), window, slop)
            for block in range(n_blocks)
        )
        return reduce(
            DataFrame.union,
            [checkpoint_to_parquet(matches, "matches") for matches in block_matches],
        )

    def _find_block(self, texts: DataFrame, window: int, slop: int) -> DataFrame:
        spark, items = texts.sparkSession, texts.toArrow()
        item_ids = items["item_id"].combine_chunks().cast(pa.string())
        words = arrays.split_words(items["text"].combine_chunks(), SEPARATORS)
        get_query_block = cache_per_worker(
            spark,
            lambda: (item_ids, words.distinct, list(_extract_phrases(words, window))),
        )

        def search_segment(
            entries: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _Segment(pa.concat_batches(list(entries))).matches(
                *get_query_block(), slop
            )

        query_terms = spark.createDataFrame(
            pa.table({"term": words.distinct.cast(pa.string())}), "term string"
        )
        postings = self.entries.join(F.broadcast(query_terms), "term", "semi")
        search_entries = postings.unionByName(
            self.entries.where("n_words > 0").drop("term", "postings"), True
        )
        return (
            search_entries.repartition(shuffle_partitions(spark), "segment")
            .groupBy("segment")
            .applyInArrow(search_segment, _MATCH)
        )


def _index_segment(segment: int, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    def build_entries(n_rows: int, **columns) -> pa.RecordBatch:
        columns["segment"] = np.full(n_rows, segment)
        return pa.record_batch(
            [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in _ENTRY],
            _ENTRY,
        )

    words = arrays.split_words(docs["text"], SEPARATORS)
    doc_starts = words.bounds[:-1]
    doc_lengths = np.diff(words.bounds)
    yield build_entries(
        len(docs),
        number=np.arange(len(docs)),
        doc_id=docs["doc_id"],
        first=doc_starts,
        n_words=doc_lengths,
    )

    positions = np.sort(
        words.codes * np.int64(_TERM_STRIDE) + np.arange(len(words.codes))
    ) & (_TERM_STRIDE - 1)
    posting_offsets = arrays.lengths_to_offsets(np.bincount(words.codes))
    data, byte_offsets = arrays.encode_varints(
        arrays.delta_encode(positions, posting_offsets)
    )
    terms = words.distinct.cast(pa.string())
    yield build_entries(
        len(terms),
        term=terms,
        postings=arrays.to_binary_array(data, byte_offsets[posting_offsets]),
    )


def _extract_phrases(words: arrays.EncodedWords, window: int) -> Iterator[_Phrases]:
    lengths = np.diff(words.bounds)
    widths = np.minimum(lengths, window)
    for width in np.unique(widths[widths > 0]):
        item_idx = np.flatnonzero(widths == width)
        ngram_counts = lengths[item_idx] - width + 1
        ngrams = words.codes[
            arrays.concat_ranges(words.bounds[item_idx], ngram_counts)[:, None]
            + np.arange(width)
        ]
        rows = np.unique(
            np.column_stack(
                [ngrams, np.repeat(item_idx, ngram_counts).astype(np.int32)]
            ),
            axis=0,
        )
        group_starts = arrays.run_starts(*rows[:, :-1].T)
        yield _Phrases(
            rows[group_starts, :-1], rows[:, -1], np.append(group_starts, len(rows))
        )


class _Segment:
    """A segment's documents and the query terms' posting lists, merged into one sorted (term, position) array."""

    def __init__(self, entries: pa.RecordBatch):
        self._docs = entries.filter(entries["number"].is_valid()).sort_by("first")
        posting_lists = entries.filter(entries["term"].is_valid())
        data, byte_offsets = arrays.to_ragged_bytes(posting_lists["postings"])
        self._terms = posting_lists["term"].cast(pa.binary())
        self._bounds = arrays.lengths_to_offsets(data < 128)[byte_offsets]
        self._positions = arrays.delta_decode(arrays.decode_varints(data), self._bounds)
        keys = arrays.parent_indices(self._bounds) * _TERM_STRIDE + self._positions
        self._keys = np.concatenate([[-(2**62)], keys, [2**62]])

    def matches(
        self,
        item_ids: pa.Array,
        vocabulary: pa.Array,
        phrases: list[_Phrases],
        slop: int,
    ) -> Iterator[pa.RecordBatch]:
        segment_codes = pc.index_in(vocabulary, self._terms).fill_null(-1).to_numpy()
        doc_starts = self._docs["first"].to_numpy()
        doc_lengths = self._docs["n_words"].to_numpy()
        for codes, items, item_offsets in phrases:
            for phrase_idx, start, end in self._occurrences(segment_codes[codes], slop):
                doc_idx = np.searchsorted(doc_starts, start, "right") - 1
                start = start - doc_starts[doc_idx]
                end = end - doc_starts[doc_idx]
                item_counts = np.diff(item_offsets)[phrase_idx] * (
                    end <= doc_lengths[doc_idx]
                )
                for chunk in arrays.slice_by_weight(item_counts, _CANDIDATES_PER_STEP):
                    match_idx = np.repeat(
                        np.arange(chunk.start, chunk.stop), item_counts[chunk]
                    )
                    columns = {
                        name: self._docs[name].take(doc_idx[match_idx])
                        for name in ("segment", "number", "doc_id")
                    }
                    columns["item_id"] = item_ids.take(
                        items[
                            arrays.concat_ranges(
                                item_offsets[phrase_idx[chunk]], item_counts[chunk]
                            )
                        ]
                    )
                    gaps = end[match_idx] - start[match_idx] - codes.shape[1]
                    yield pa.record_batch(
                        {
                            **columns,
                            "start": start[match_idx],
                            "end": end[match_idx],
                            "gaps": gaps,
                        }
                    )

    def _occurrences(self, terms: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield the phrase indices, start positions and end positions of the matches in bounded chunks.

        Candidates are the positions of each phrase's rarest term. They are intersected with the other terms'
        posting lists, shifted by each term's offset from the rarest, in order of increasing frequency.
        """
        candidate_phrases = np.flatnonzero((terms >= 0).all(axis=1))
        term_freqs = np.diff(self._bounds)
        for chunk in arrays.slice_by_weight(
            term_freqs[terms[candidate_phrases]].min(axis=1), _CANDIDATES_PER_STEP
        ):
            chunk_terms = terms[candidate_phrases[chunk]].astype(np.int64)
            freq_order = np.argsort(term_freqs[chunk_terms], axis=1, kind="stable")
            rarest_terms = chunk_terms[np.arange(len(chunk_terms)), freq_order[:, 0]]
            phrase_idx = np.repeat(
                np.arange(len(chunk_terms)), term_freqs[rarest_terms]
            )
            positions = self._positions[
                arrays.concat_ranges(
                    self._bounds[rarest_terms], term_freqs[rarest_terms]
                )
            ]
            for offsets in freq_order.T[1:]:
                shift = offsets[phrase_idx] - freq_order[phrase_idx, 0]
                min_key = (
                    chunk_terms[phrase_idx, offsets[phrase_idx]] * _TERM_STRIDE
                    + positions
                    + shift
                    - slop * (shift < 0)
                )
                is_match = (
                    self._keys[np.searchsorted(self._keys, min_key)] <= min_key + slop
                )
                phrase_idx = phrase_idx[is_match]
                positions = positions[is_match]
            if len(phrase_idx):
                phrase_idx, start, end = self._spans(
                    chunk_terms, phrase_idx, positions - freq_order[phrase_idx, 0], slop
                )
                yield candidate_phrases[chunk][phrase_idx], start, end

    def _spans(
        self,
        terms: np.ndarray,
        phrase_idx: np.ndarray,
        max_start: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Match terms greedily from each start up to ``slop`` before ``max_start``; return spans within ``slop``."""
        starts = max_start[:, None] - np.arange(slop + 1)
        phrase_idx, start = np.divmod(
            np.unique((phrase_idx[:, None] * _TERM_STRIDE + starts)[starts >= 0]),
            _TERM_STRIDE,
        )
        end = start
        for offset in range(terms.shape[1]):
            base_key = terms[phrase_idx, offset] * _TERM_STRIDE
            positions = (
                self._keys[np.searchsorted(self._keys, base_key + end)] - base_key
            )
            within_slop = positions <= start + (offset + slop if offset else 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = positions[within_slop] + 1
        return phrase_idx, start, end
