"""Tests for nearest-neighbour searches against brute force. Distances must match bit for bit."""

import random
import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import physical_plan, collect_sorted_rows, write_tables
from triloom.operators import hot_keys
from triloom.operators.neighbours import (
    Rule,
    blocked,
    majority_vote,
    partitioned,
    scans,
    search,
    search_few_points,
    search_few_queries,
    search_in_blocks,
    selection,
    shortlist,
    split_tree,
    tasks,
)
from triloom.registry import JOBS

RULES = [
    Rule(ties, exclude)
    for ties in ("collapse", "rows")
    for exclude in (None, "self", "fold")
]
SEARCH_STRATEGIES = [search, search_few_queries, search_few_points, search_in_blocks]
EXTREME_DOUBLES = [
    0.0,
    -0.0,
    1e-200,
    5e-324,
    1e-160,
    1.0,
    1.0 + 2**-52,
    1e9,
    1e9 + 1e-6,
    1e154,
    -1e200,
    1.7e308,
]
ANY_DOUBLE = (
    st.sampled_from(EXTREME_DOUBLES)
    | st.floats(-4, 4, width=16)
    | st.floats(-1e300, 1e300)
)


def make_queries_and_points(vectors, ks=(1, 3, 7)):
    ids = random.Random(0).sample(range(-5000, 5000), len(vectors))
    points = [
        {"point_id": n, "features": v, "fold": n % 3}
        for n, v in zip(ids, vectors, strict=True)
    ]
    queries = [
        {"query_id": n, "k": ks[n % len(ks)], "features": v, "fold": n % 3}
        for n, v in zip(ids, vectors, strict=True)
    ]
    return queries, points


def make_edge_case_vectors(count, lengths=(3,)):
    """Generate vectors: about a third are duplicates; the rest have integer, Gaussian or extreme values."""
    rng = random.Random(count)
    samplers = [lambda: 0.5] * 3 + [lambda: float(rng.randint(-2, 2))] * 2
    samplers += [lambda: rng.gauss(0, 1)] * 3 + [lambda: rng.choice(EXTREME_DOUBLES)]
    return [
        [sampler() for _ in range(rng.choice(lengths))]
        for sampler in rng.choices(samplers, k=count)
    ]


def run(spark, method, queries, points, rule):
    input_dfs = [
        spark.createDataFrame(pa.Table.from_pylist(rows)) for rows in (queries, points)
    ]
    return sorted(
        collect_sorted_rows(
            method(*input_dfs, rule).select("query_id", "place", "point_id", "distance")
        )
    )


def make_point_cloud(count, dimensions, k):
    vectors = np.random.default_rng(0).normal(size=(count, dimensions))
    ids = np.arange(count)
    features = pa.array(list(vectors))
    queries = pa.table({"query_id": ids, "k": np.full(count, k), "features": features})
    return queries, pa.table({"point_id": ids, "features": features})


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def assert_sample_matches_brute_force(result, queries, points, rule):
    sampled_queries = queries.take(np.linspace(0, len(queries) - 1, 5, dtype=int))
    actual = result.filter(
        np.isin(result["query_id"], sampled_queries["query_id"])
    ).to_pylist()
    expected = brute_force.neighbours(
        sampled_queries.to_pylist(), points.to_pylist(), rule
    )
    assert (
        sorted(
            (row["query_id"], row["place"], row["point_id"], row["distance"])
            for row in actual
        )
        == expected
    )


@pytest.mark.parametrize("rule", RULES, ids=str)
@pytest.mark.parametrize("method", SEARCH_STRATEGIES)
def test_all_search_strategies_are_exact(spark, method, rule):
    inputs = make_queries_and_points(
        make_edge_case_vectors(400, lengths=(1, 3, 3, 3, 20))
    )
    assert run(spark, method, *inputs, rule) == brute_force.neighbours(*inputs, rule)


@pytest.mark.parametrize("rule", RULES, ids=str)
def test_exact_with_subtrees_and_oversized_cells(as_if_large, rule):
    inputs = make_queries_and_points(
        make_edge_case_vectors(500, lengths=(2, 3, 3, 3)) + [[1.0] * 9], ks=(1, 3, 60)
    )
    assert run(as_if_large, search, *inputs, rule) == brute_force.neighbours(
        *inputs, rule
    )


@pytest.mark.parametrize("rule", RULES, ids=str)
def test_hot_queries_are_deduplicated_before_search(spark, monkeypatch, rule):
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 50)
    inputs = make_queries_and_points(
        [[9.0] * 3] * 300 + make_edge_case_vectors(100), ks=(3,)
    )
    with mock.patch.object(
        partitioned, "find_candidates", wraps=partitioned.find_candidates
    ) as candidates_spy:
        assert run(spark, search, *inputs, rule) == brute_force.neighbours(
            *inputs, rule
        )
    assert candidates_spy.call_args.args[0].count() <= 100 + 4


@pytest.mark.parametrize("rule", RULES, ids=str)
def test_exact_when_scan_task_reads_many_blocks(as_if_large, monkeypatch, rule):
    monkeypatch.setattr(scans, "FEW_ROWS", 1_000)
    monkeypatch.setattr(scans, "MOST_SCAN_TASKS", 2)
    inputs = make_queries_and_points(make_edge_case_vectors(400))
    assert run(
        as_if_large, search_few_queries, *inputs, rule
    ) == brute_force.neighbours(*inputs, rule)


@pytest.mark.parametrize("rule", [Rule(), Rule("rows", "self")], ids=str)
def test_queries_spanning_too_many_cells_fall_back_to_blocked_search(
    as_if_large, monkeypatch, rule
):
    monkeypatch.setattr(partitioned, "MOST_VISITS", 3)
    inputs = make_queries_and_points(make_edge_case_vectors(300, lengths=(2, 20)))
    with mock.patch.object(
        partitioned.blocked,
        "find_candidates",
        wraps=partitioned.blocked.find_candidates,
    ) as candidates_spy:
        assert run(as_if_large, search, *inputs, rule) == brute_force.neighbours(
            *inputs, rule
        )
    assert 0 < candidates_spy.call_args.args[0].count() < 300


def test_scan_task_candidate_buffer_is_bounded(monkeypatch):
    monkeypatch.setattr(tasks, "MOST_HELD", 100)
    monkeypatch.setattr(tasks, "SCAN_BLOCK_BYTES", 1)
    queries, points = make_queries_and_points(
        [[float(n)] for n in range(1000)], ks=(2**31 - 1,)
    )
    broadcast_queries = mock.Mock(value=pa.Table.from_pylist(queries[:4]))
    output_batches = list(
        tasks.scan_points(
            pa.Table.from_pylist(points).to_batches(20),
            broadcast_queries,
            Rule("rows"),
            None,
        )
    )
    assert (
        max(map(len, output_batches)) <= 200 and sum(map(len, output_batches)) == 4000
    )


def test_high_dimensional_block_search_peak_memory_is_below_input_size():
    inputs = make_point_cloud(4_000, 256, k=3)
    rule = Rule(exclude="self")
    packed = [
        tasks.pack_block(table.append_column(tasks.BLOCK, pa.repeat(0, len(table))))
        for table in inputs
    ]
    result, peak_bytes = measure_peak_memory(
        lambda: tasks.search_packed(*packed, rule=rule)
    )
    assert len(result) == 3 * 4_000
    assert_sample_matches_brute_force(result, *inputs, rule)
    assert peak_bytes < sum(table.nbytes for table in inputs)


def test_packed_vector_search_is_zero_copy():
    inputs = (
        table.append_column(tasks.BLOCK, pa.repeat(0, len(table)))
        for table in make_point_cloud(100, 8, k=3)
    )
    packed = [
        tasks.pack_block(pa.Table.from_batches(table.to_batches(30)))
        for table in inputs
    ]
    with mock.patch.object(
        tasks, "Shortlist", wraps=shortlist.Shortlist
    ) as shortlist_spy:
        tasks.search_packed(*packed, rule=Rule("rows"))
    for matrix, block in zip(shortlist_spy.call_args.args[:2], packed, strict=True):
        assert np.shares_memory(
            matrix, np.frombuffer(block["rows"].chunk(0).buffers()[2], np.uint8)
        )


def test_blocked_search_without_points_returns_no_rows(spark):
    queries_df, points_df = map(spark.createDataFrame, make_point_cloud(10, 2, k=3))
    assert (
        search_in_blocks(queries_df, points_df.filter("point_id < 0")).collect() == []
    )


def test_blocked_search_shuffles_each_input_once(as_if_large):
    queries_df, points_df = map(
        as_if_large.createDataFrame, make_point_cloud(200, 8, k=3)
    )
    assert (
        physical_plan(blocked.find_candidates(queries_df, points_df, Rule())).count(
            "Exchange"
        )
        == 2
    )


def make_float32_vectors(count):
    """Generate float32 vectors whose squared differences round, underflow or overflow in float32."""
    rng = np.random.default_rng(0)
    scales = rng.choice([0.0, 1e-42, 1e-22, 1.0, 1e37], size=(count, 1))
    return (rng.normal(size=(count, 3)) * scales).astype(np.float32).tolist()


@pytest.mark.parametrize(
    ("doubles_in", "element"), [(None, "float"), (0, "double"), (1, "double")]
)
def test_vectors_are_shuffled_as_float32_only_if_lossless(
    as_if_large, doubles_in, element
):
    inputs = make_queries_and_points(make_float32_vectors(200))
    rule = Rule(exclude="self")
    if doubles_in is not None:
        inputs[doubles_in][-1]["features"] = [0.1, 0.2, 0.3]
    with mock.patch.object(
        blocked, "find_candidates", wraps=blocked.find_candidates
    ) as candidates_spy:
        assert run(
            as_if_large, search_in_blocks, *inputs, rule
        ) == brute_force.neighbours(*inputs, rule)
    assert [
        dict(df.dtypes)["features"] for df in candidates_spy.call_args.args[:2]
    ] == [f"array<{element}>"] * 2


@pytest.mark.parametrize("rule", [*RULES, Rule(scale=(1e-4, 3.0, 700.0))], ids=str)
def test_float32_vector_distances_use_double_precision(rule):
    inputs = make_queries_and_points(make_float32_vectors(300))
    tables = [pa.Table.from_pylist(rows) for rows in inputs]
    float32_features = tables[0]["features"].cast(pa.list_(pa.float32()))
    tables = [
        table.drop_columns("features").append_column("features", float32_features)
        for table in tables
    ]
    with mock.patch.object(shortlist, "_LEAF_POINTS", 4):
        actual = tasks.search_away(*tables, rule=rule).to_pylist()
    expected = brute_force.neighbours(*inputs, rule)
    assert (
        sorted(
            (row["query_id"], row["place"], row["point_id"], row["distance"])
            for row in actual
        )
        == expected
    )


def test_knn_handles_invalid_and_duplicate_embeddings(spark, tmp_path):
    rows = [
        (1, [0.0], 5),
        (1, [0.0], 5),
        (2, [-0.0], 6),
        (3, [2.0], 7),
        (4, [3.0], None),
        (5, [1.0, 1.0], 5),
    ]
    rows += [
        (6, None, 5),
        (7, [], 5),
        (8, [None], 5),
        (9, [np.nan], 5),
        (10, [np.inf], 5),
    ]
    embeddings = [
        {"vec_id": vec_id, "embedding": vector, "label": label}
        for vec_id, vector, label in rows
    ]
    actual = collect_sorted_rows(
        JOBS["knn_classify_embeddings"](
            spark, write_tables(tmp_path, embeddings=embeddings)
        )
    )
    assert sorted(actual) == [
        (1, 5, 6, 1, 0.0),
        (2, 6, 5, 1, 0.0),
        (3, 7, 6, 1, 4.0),
        (4, None, 6, 1, 1.0),
    ]


def test_large_cell_search_peak_memory_is_proportional_to_result_size():
    inputs = make_point_cloud(30_000, 6, k=3)
    rule = Rule(exclude="self")
    result, peak_bytes = measure_peak_memory(
        lambda: tasks.search_away(*inputs, rule=rule)
    )
    assert len(result) == 3 * 30_000
    assert_sample_matches_brute_force(result, *inputs, rule)
    assert peak_bytes < 6 * result.nbytes


@pytest.mark.parametrize("rule", RULES, ids=str)
@pytest.mark.parametrize("size", [1, 50])
def test_exact_when_candidates_are_scored_and_ranked_in_small_batches(rule, size):
    inputs = make_queries_and_points(make_edge_case_vectors(200, lengths=(1, 3, 3, 20)))
    with mock.patch.multiple(
        shortlist, _RANKED_PAIRS=size, _MEASURED_VALUES=size, _PENDING_VALUES=500
    ):
        actual = tasks.search_away(
            *map(pa.Table.from_pylist, inputs), rule=rule
        ).to_pylist()
    expected = brute_force.neighbours(*inputs, rule)
    assert (
        sorted(
            (row["query_id"], row["place"], row["point_id"], row["distance"])
            for row in actual
        )
        == expected
    )


@pytest.mark.parametrize("method", SEARCH_STRATEGIES)
def test_exact_with_scaled_features(as_if_large, method):
    rule = Rule("rows", scale=(1e-4, 3.0, 700.0))
    inputs = make_queries_and_points(make_edge_case_vectors(300))
    assert run(as_if_large, method, *inputs, rule) == brute_force.neighbours(
        *inputs, rule
    )


@pytest.mark.parametrize("ties", ["collapse", "rows"])
def test_exact_when_k_exceeds_point_count(as_if_large, ties):
    queries, points = make_queries_and_points(
        make_edge_case_vectors(300), ks=(2, 2**31 - 1)
    )
    assert max(query["k"] for query in queries[:6]) > selection.LARGE_K_THRESHOLD
    expected = brute_force.neighbours(queries[:6], points, Rule(ties))
    assert run(as_if_large, search, queries[:6], points, Rule(ties)) == expected


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    vectors=st.lists(
        st.lists(ANY_DOUBLE, min_size=2, max_size=2), min_size=1, max_size=80
    ),
    rule=st.sampled_from(RULES),
    leaf=st.sampled_from([1, 4, 20]),
)
def test_shortlist_search_is_exact_for_arbitrary_doubles(vectors, rule, leaf):
    queries, points = make_queries_and_points(vectors)
    points.sort(key=lambda point: point["point_id"], reverse=rule.ties == "collapse")

    def get_column(rows, name):
        return np.array([row[name] for row in rows])

    exclusion_keys = {
        None: None,
        "self": (get_column(queries, "query_id"), get_column(points, "point_id")),
        "fold": (get_column(queries, "fold"), get_column(points, "fold")),
    }[rule.exclude]
    matrices = get_column(queries, "features"), get_column(points, "features")
    with mock.patch.multiple(
        shortlist, _LEAF_POINTS=leaf, _PENDING_VALUES=50
    ), np.errstate(all="ignore"):
        radius = np.full(len(queries), np.inf)
        result = shortlist.Shortlist(
            *matrices, get_column(queries, "k"), radius, rule, exclusion_keys
        ).search()
    actual = [
        (queries[q]["query_id"], rank, points[p]["point_id"], d)
        for q, p, d, rank in zip(*result, strict=True)
    ]
    assert sorted(actual) == brute_force.neighbours(queries, points, rule)


def test_cells_are_balanced_despite_tied_coordinates():
    vectors = (np.random.default_rng(0).random((4096, 5)) < 0.02).astype(float)
    tie_breakers = np.arange(len(vectors))
    tree = split_tree.fit(
        vectors.ravel(), np.full(len(vectors), 5), tie_breakers, depth=6, scale=None
    )
    assert (
        np.bincount(split_tree.locate(tree, vectors, tie_breakers)).tolist()
        == [64] * 64
    )


def test_radius_search_prunes_most_cells():
    vectors = np.random.default_rng(0).random((20_000, 3))
    tree = split_tree.fit(
        vectors.ravel(), np.full(len(vectors), 3), np.arange(len(vectors)), 8, None
    )
    radius = np.array(
        [np.sort(((vectors - query) ** 2).sum(axis=1))[3] for query in vectors[:200]]
    )
    visits = sum(
        len(rows)
        for _, rows in split_tree.find_cells_within_radius(
            tree, vectors[:200], radius, 1.0, None
        )
    )
    assert visits / 200 < 4


@pytest.mark.parametrize(
    ("k", "ties", "point_ids", "label"),
    [
        (3, "collapse", [2, 3, 4], "B"),
        (3, "rows", [1, 2, 3], "A"),
        (2, "collapse", [2, 3], "A"),
        (10, "collapse", [2, 3, 4, 5], "B"),
    ],
)
def test_majority_vote_matches_hand_computed_results(spark, k, ties, point_ids, label):
    rows = [
        (1, [1.0], "A"),
        (2, [-1.0], "A"),
        (3, [2.0], "B"),
        (4, [3.0], "B"),
        (5, [4.0], "C"),
    ]
    points_df = spark.createDataFrame(
        rows, "point_id long, features array<double>, label string"
    )
    queries_df = spark.createDataFrame(
        [(0, k, [0.0])], "query_id long, k int, features array<double>"
    )
    neighbours_df = search_few_queries(queries_df, points_df, Rule(ties))
    assert [
        row.point_id for row in neighbours_df.orderBy("place").collect()
    ] == point_ids
    assert majority_vote(neighbours_df, ["query_id"]).first().predicted_label == label


def test_search_few_queries_shuffles_once_and_search_few_points_avoids_shuffle(spark):
    vectors_df = spark.range(50).select(
        "id", F.array(F.col("id").cast("double")).alias("features")
    )
    queries_df = vectors_df.selectExpr("id AS query_id", "3 AS k", "features")
    points_df = vectors_df.selectExpr("id AS point_id", "features", "'a' AS label")
    assert (
        physical_plan(
            majority_vote(search_few_queries(queries_df, points_df), ["query_id"])
        ).count("Exchange")
        == 1
    )
    assert "Exchange" not in physical_plan(search_few_points(queries_df, points_df))


@pytest.mark.parametrize(
    "wrong", [{"ties": "all"}, {"exclude": "x"}, {"reach": 0}, {"scale": (1.0, 0.0)}]
)
def test_invalid_rule_is_rejected(wrong):
    with pytest.raises(ValueError):
        Rule(**wrong)
