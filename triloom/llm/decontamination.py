"""Detect training documents that contain benchmark passages, using a positional index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.llm.positional_index import PositionalIndex
from triloom.llm.staging import broadcast_if_small
from triloom.sources.storage import checkpoint_to_parquet

WINDOW_WORDS = 10
SLOP_WORDS = 2


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP_WORDS,
) -> DataFrame:
    """Measure each indexed row's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact matches of an item's windows), the matching
    ``item_ids`` sorted as strings, ``contaminated`` (has any exact match) and ``n_near`` (additional words covered
    by near matches with up to ``slop`` inserted words, which should be reviewed).

    Null or empty text has no words in either input. Every row gets its own result, including duplicate rows and
    rows with null or duplicate IDs. Item IDs are deduplicated; an item with a null ID counts toward matches but
    is not listed. Other columns are ignored.
    """
    is_exact = F.col("gaps") == 0
    span = F.struct("start", "end")
    match_stats = (
        index.find(benchmark, window, slop)
        .groupBy("segment", "number")
        .agg(
            _count_covered_words(F.collect_set(F.when(is_exact, span))).alias("n_hit"),
            _count_covered_words(F.collect_set(span)).alias("n_matched"),
            F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                "item_ids"
            ),
        )
    )
    n_hit = F.zeroifnull("n_hit")
    return (
        index.documents()
        .join(match_stats, ["segment", "number"], "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            (n_hit > 0).alias("contaminated"),
            (F.zeroifnull("n_matched") - n_hit).alias("n_near"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows whose text contains any benchmark window, preserving all columns.

    The index and join key is a hash of the text, so null or duplicate IDs do not affect which rows are dropped.
    """
    text_hash = F.xxhash64("text").alias("doc_id")
    matches = PositionalIndex.build(docs.select(text_hash, "text")).find(
        benchmark, window, slop
    )
    contaminated_hashes = checkpoint_to_parquet(
        matches.select("doc_id").distinct(), "contaminated"
    )
    keyed_docs = docs.select(text_hash, F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_hashes), "doc_id", "anti"
    ).select("row.*")


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        return F.struct(
            (acc.words + max_end - F.greatest(acc.reach, span.start)).alias("words"),
            max_end.alias("reach"),
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.sort_array(spans),
        F.struct(zero.alias("words"), zero.alias("reach")),
        merge_span,
    ).words
