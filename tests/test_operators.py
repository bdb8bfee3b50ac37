"""Test the generic operators against plain Spark or Python on skewed data where one key has a third of the rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, physical_plan, collect_sorted_rows
from triloom.operators import hot_keys, joins
from triloom.operators.components import connected_components
from triloom.operators.filters import filter_without_pushdown
from triloom.operators.heavy_hitters import find_heavy_hitters
from triloom.operators.merge import latest_per_key, upsert, with_merge_status
from triloom.operators.ordering import SLICE_COLUMN, SlicedWindow, number_rows
from triloom.operators.quantiles import QUARTILES, exact_quantiles
from triloom.operators.ranking import (
    Join,
    nulls_last,
    top_k,
    top_k_after_joins,
    top_k_per_group,
)

ROWS = 1_200


def skewed_df(spark):
    """Return a DataFrame where a third of the keys are ``hot``, a sixth are null, and the rest are spread out."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN concat('k', id % 97) END AS key"
    return spark.range(0, ROWS, 1, 8).selectExpr(
        "id", key_expr, "pmod(hash(id), 200) AS amount"
    )


def max_partition_size(df):
    return max(
        Counter(row[0] for row in df.select(F.spark_partition_id()).collect()).values()
    )


def test_number_rows_is_global_and_balanced_with_skewed_keys(as_if_large):
    df = skewed_df(as_if_large).select("key")
    numbered_df = number_rows(df, [F.desc("key")])
    keys = sorted(
        (key for (key,) in collect_sorted_rows(df)),
        key=lambda key: key or "",
        reverse=True,
    )
    assert sorted(collect_sorted_rows(numbered_df)) == list(enumerate(keys, start=1))
    assert max_partition_size(numbered_df) < ROWS / 4


@pytest.mark.parametrize(
    "most_hot_keys", [1, 100], ids=["all groups cut", "hot groups cut"]
)
def test_sliced_window_matches_plain_window(as_if_large, monkeypatch, most_hot_keys):
    monkeypatch.setattr(hot_keys, "MOST_HOT_KEYS", most_hot_keys)
    df = skewed_df(as_if_large)
    window = SlicedWindow(["key"], ["amount", "id"])
    sliced_df = window.slice(df)
    assert (
        max(
            count
            for *_, count in collect_sorted_rows(
                sliced_df.groupBy("key", SLICE_COLUMN).count()
            )
        )
        < ROWS / 6
    )

    actual = window.with_next(
        window.with_previous(sliced_df, "before", ["id"]), "after", ["id"]
    )
    actual = window.with_sums(actual, {"so_far": "amount"}, totals={"in_all": "amount"})
    plain_window = Window.partitionBy("key").orderBy("amount", "id")
    expected = df.select(
        "id",
        F.lag("id").over(plain_window).alias("before"),
        F.lead("id").over(plain_window).alias("after"),
        F.sum("amount").over(plain_window).alias("so_far"),
        F.sum("amount").over(Window.partitionBy("key")).alias("in_all"),
    )
    actual = actual.selectExpr(
        "id", "before.id AS before", "after.id AS after", "so_far", "in_all"
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_sliced_window_shuffles_once_without_hot_keys(spark):
    window = SlicedWindow(["key"], ["id"])
    lagged_df = window.with_previous(window.slice(skewed_df(spark)), "before", ["id"])
    assert (
        physical_plan(window.with_sums(lagged_df, {"so_far": "amount"})).count(
            "Exchange"
        )
        == 1
    )


def test_exact_quantiles_match_numpy(as_if_large):
    df = skewed_df(as_if_large)
    amounts_by_key = {}
    for _, key, amount in collect_sorted_rows(df):
        amounts_by_key.setdefault(key, []).append(amount)
    probabilities = list(QUARTILES.values())
    expected = [
        (key, len(values), *np.quantile(values, probabilities).tolist())
        for key, values in amounts_by_key.items()
    ]
    assert_same_rows(
        collect_sorted_rows(exact_quantiles(df, "key", "amount", QUARTILES)), expected
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(as_if_large, how):
    fact_df = skewed_df(as_if_large)
    dimension_df = as_if_large.createDataFrame(
        [("hot", 1), ("k5", 2), ("k5", 3), (None, 4)], "key string, n int"
    )
    joined_df = joins.lookup_join(fact_df, dimension_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(dimension_df, "key", how)
    )
    assert (
        max_partition_size(filter_without_pushdown(joined_df, joined_df.key == "hot"))
        < ROWS / 6
    )


def test_fits_broadcast_enforces_byte_and_row_limits(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 64_000)
    assert joins.fits_broadcast(spark.range(0))
    assert joins.fits_broadcast(spark.range(1_000))
    assert not joins.fits_broadcast(spark.range(1_001))
    assert not joins.fits_broadcast(
        spark.range(2).selectExpr("repeat('x', 40000) AS text")
    )
    assert not joins.fits_broadcast(spark.range(10**12))


@pytest.mark.parametrize(
    "wanted", ["true", "id % 400 = 7"], ids=["from the shortlist", "from all rows"]
)
def test_top_k_after_joins_matches_join_then_top_k(as_if_large, wanted):
    df = skewed_df(as_if_large)
    tags_df = as_if_large.range(40).selectExpr(
        "if(id < 30, 'hot', 'k7') AS key", "nullif(id % 4, 0) AS tag"
    )
    allowed_df = df.filter(wanted).selectExpr("id", "id % 2 AS parity")
    order_by = [F.desc("amount")]
    actual = top_k_after_joins(
        df, order_by, 5, [Join(tags_df, "key", "left"), Join(allowed_df, "id", "inner")]
    )
    expected = top_k(
        df.join(tags_df, "key", "left").join(allowed_df, "id"),
        [*order_by, *nulls_last("tag", "parity")],
        5,
    )
    columns = ["place", "amount", "tag", "parity"]
    assert collect_sorted_rows(actual.select(*columns)) == collect_sorted_rows(
        expected.select(*columns)
    )


def test_top_k_applies_limit_before_shuffle(spark):
    assert "TakeOrderedAndProject" in physical_plan(
        top_k(skewed_df(spark), ["amount"], 3)
    )
    assert "Partial" in physical_plan(
        top_k_per_group(skewed_df(spark), ["key"], ["amount"], 3)
    )


def test_filter_without_pushdown_does_not_duplicate_expression(spark):
    hashed_df = spark.range(5).selectExpr("md5(string(id)) AS digest")
    assert (
        physical_plan(filter_without_pushdown(hashed_df, hashed_df.digest > "8")).count(
            "md5("
        )
        == 1
    )


def test_upsert_replaces_entire_row_with_latest_change(spark):
    target_df = spark.createDataFrame([(1, "old"), (2, "old")], "id int, text string")
    changelog_df = spark.createDataFrame(
        [(2, 8, "first"), (2, 9, None), (3, 1, "new")], "id int, at int, text string"
    )
    changes_df = latest_per_key(changelog_df, "id", "at")
    merged_df = with_merge_status(
        upsert(target_df, changes_df, "id"), target_df, changes_df.select("id"), "id"
    )
    assert collect_sorted_rows(merged_df) == [
        (1, "old", "kept"),
        (2, None, "updated"),
        (3, "new", "inserted"),
    ]


def test_heavy_hitters_stay_within_error_bounds_at_high_cardinality(spark):
    value_expr = (
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 300 IN (1, 2, 4) THEN 'one percent' "
    )
    value_expr += "WHEN id % 300 IN (5, 7) THEN 'too few' ELSE string(id) END AS value"
    df = spark.range(0, 300_000, 1, 7).selectExpr(value_expr, "string(NULL) AS nothing")
    heavy_hitters = {
        row.key_value: row
        for row in find_heavy_hitters(df, ["value", "nothing"], 0.01).collect()
    }
    assert set(heavy_hitters) == {"", "one percent"}
    for key, true_count in {"": 100_000, "one percent": 3_000}.items():
        assert heavy_hitters[key].total_rows == 300_000
        assert abs(heavy_hitters[key].row_estimate - true_count) <= 300


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_connected_components_handles_long_chain_star_and_cycle(request, session):
    chain = random.Random(0).sample(range(-(2**62), 2**62, 2**40), 2_000)
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (1, leaf) for leaf in range(2, 900)
    ]
    edges += [(901, 902), (902, 903), (903, 901), (901, 902), (904, 904)]
    components_df = connected_components(
        request.getfixturevalue(session).createDataFrame(edges, "a long, b long")
    )
    nodes_by_component = {}
    for node, component in collect_sorted_rows(components_df):
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {904},
        {901, 902, 903},
        set(range(1, 900)),
        set(chain),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_recomputation_after_shuffle_file_loss_is_deterministic(as_if_large):
    scan_count = as_if_large.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    df = skewed_df(as_if_large).mapInArrow(
        count_scans, "id long, key string, amount int"
    )
    window = SlicedWindow(["key"], ["id"])
    results = [
        number_rows(df, ["amount", "id"]),
        window.with_previous(window.slice(df), "before", ["id"]),
        joins.salted_join(df, df.groupBy("key").count(), "key"),
    ]
    rows_before = [collect_sorted_rows(result) for result in results]
    scan_count_before = scan_count.value
    # Simulate executor loss by unregistering its map outputs, as the scheduler does.
    spark_env = as_if_large._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert [collect_sorted_rows(result) for result in results] == rows_before
    assert scan_count.value > scan_count_before
