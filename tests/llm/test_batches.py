import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from triloom.llm import batches
from triloom.llm.staging import exclusive_scan

TEXTS = st.lists(st.none() | st.text("aAbZ \u00e9\n\t\u00a0", max_size=12), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_regex(texts):
    words = batches.split_words(pa.array(texts, pa.string()))
    decoded = [word.decode() for word in words.distinct.take(words.codes).to_pylist()]
    actual = [
        decoded[start:end]
        for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True)
    ]
    assert actual == [re.findall("[^ \n\t]+", (text or "").lower()) for text in texts]


@given(st.lists(st.integers(0, 2**63 - 1), max_size=20))
@settings(deadline=None)
def test_varints_and_packed_columns_round_trip(numbers):
    values = np.array(numbers, np.int64)
    assert batches.decode_varints(batches.encode_varints(values)[0]).tolist() == numbers
    assert batches.unpack_columns(
        batches.pack_columns(values, values % 3)
    ).tolist() == [numbers, list(values % 3)]


def test_rebatch_groups_by_size_and_preserves_order():
    texts = ["x" * 1000, None, "", "y" * 100, "z" * 100, "last"]
    input_batches = pa.table({"text": texts}).to_batches(4)
    rebatched = [
        batch["text"].to_pylist()
        for batch in batches.rebatch_by_bytes(input_batches, 400)
    ]
    assert rebatched == [texts[:1], texts[1:5], texts[5:]]


def test_exclusive_scan_accumulates_sums_and_maxima_across_partitions(as_if_large):
    df = as_if_large.range(100).selectExpr("id", "id * 7 % 13 + id AS value")
    values = [i * 7 % 13 + i for i in range(100)]
    actual = (
        exclusive_scan(df, ["id"], sums={"total": "value"}, maxima={"peak": "value"})
        .orderBy("id")
        .collect()
    )
    assert [(row.total, row.peak) for row in actual] == [
        (sum(values[:n]), max([0, *values[:n]])) for n in range(100)
    ]
