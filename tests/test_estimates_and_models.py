"""Tests for jobs with no SQL equivalent, checked against brute force, error bounds or held-out accuracy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    run_sql,
    collect_sorted_rows,
    write_tables,
)
from triloom.operators.neighbours import Rule
from triloom.plans.hospital import models as hospital_models
from triloom.plans.hospital.duckdb_sql import START, TIMELINES, UNIQUE_ENCOUNTERS
from triloom.plans.points import graphs
from triloom.plans.points import models as point_models
from triloom.plans.points.common import filter_valid_points
from triloom.plans.sweeps.time_model import fit_run_time
from triloom.registry import JOBS
from triloom.sources.tables import read_table, read_tables


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job",
    [
        *[
            name
            for name in JOBS
            if name.startswith("approx_") or name.endswith("_model")
        ],
        "knn_label_spreading",
        "point_prototypes",
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, job):
    assert collect_sorted_rows(JOBS[job](spark, write_tables(tmp_path))) == []


def test_patient_estimates_are_within_five_percent(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"""
        SELECT period, count(*), count(DISTINCT patient)
        FROM (
            SELECT patient, unnest([year(t) || '-Q' || quarter(t), year(t)::VARCHAR, 'all']) AS period
            FROM (SELECT patient, {START} AS t FROM encounters) WHERE patient IS NOT NULL AND t IS NOT NULL
        )
        GROUP BY period
        """,
    )
    estimates = sorted(
        collect_sorted_rows(JOBS["approx_patients_per_quarter"](spark, data_dir))
    )
    for (*period, estimate), (*expected, patient_count) in zip(
        estimates, sorted(exact), strict=True
    ):
        assert period == expected and abs(estimate - patient_count) <= max(
            2, 0.05 * patient_count
        )


def test_claim_quantiles_are_within_rank_error(spark, data_root, hostile_dir):
    for data_dir in (str(data_root / "sf0.1"), hostile_dir):
        valid_claim_filter = "encounterclass IS NOT NULL AND isfinite(total_claim_cost)"
        sql = f"SELECT encounterclass, list(total_claim_cost) FROM {UNIQUE_ENCOUNTERS} WHERE {valid_claim_filter} GROUP BY 1"
        costs = {name: np.array(values) for name, values in run_sql(data_dir, sql)[1]}
        rows = collect_sorted_rows(JOBS["approx_claim_quantiles"](spark, data_dir))
        assert {row[:2] for row in rows} == {
            (name, p) for name in costs for p in (25, 50, 75, 95, 99)
        }
        for name, percentile, count, estimate in rows:
            assert count == len(costs[name]) and estimate in costs[name]
            assert (costs[name] < estimate).sum() <= (
                percentile / 100 + 0.002
            ) * count + 1
            assert (costs[name] <= estimate).sum() >= (
                percentile / 100 - 0.002
            ) * count - 1


@pytest.mark.parametrize("key", ["code", "patient"])
def test_finds_all_frequent_keys(spark, data_dir, key):
    sql = f"SELECT {key}, count(*) FROM patient_procedures WHERE {key} IS NOT NULL GROUP BY 1"
    counts = dict(run_sql(data_dir, sql)[1])
    total = sum(counts.values())
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            JOBS["approx_frequent_procedure_keys"](spark, data_dir)
        )
        if row[0] == key
    ]
    assert {value for value, count in counts.items() if count >= 0.01 * total} <= {
        row[0] for row in actual
    }
    for value, estimate, total_rows in actual:
        assert total_rows == total and counts[value] >= 0.008 * total
        assert abs(estimate - counts[value]) <= 0.002 * total


def assert_high_knn_recall(spark, data_dir):
    points = brute_force.load_valid_points(data_dir)
    vectors = {point["point_id"]: point["features"] for point in points}
    matrix = np.array(list(vectors.values()))
    adjacency = {point_id: [] for point_id in vectors}
    for point_id, _, neighbour_id, distance in sorted(
        collect_sorted_rows(JOBS["approx_knn_graph"](spark, data_dir))
    ):
        assert neighbour_id != point_id
        assert distance == brute_force.squared_distance(
            vectors[point_id], vectors[neighbour_id]
        )
        adjacency[point_id].append((distance, neighbour_id))
    hits = 0
    for point_id, neighbours in adjacency.items():
        assert len(set(neighbours)) == 10 and neighbours == sorted(neighbours)
        kth_distance = np.partition(
            ((matrix - vectors[point_id]) ** 2).sum(axis=1), 10
        )[10]
        hits += sum(distance <= kth_distance for distance, _ in neighbours)
    assert hits / (10 * len(adjacency)) >= 0.95


def test_approx_knn_graph_covers_all_points_with_high_recall(spark, data_root):
    assert_high_knn_recall(spark, str(data_root / "sf0.1"))


def test_approx_knn_graph_has_high_recall_with_small_cells_and_duplicates(
    as_if_large, hostile_dir
):
    assert_high_knn_recall(as_if_large, hostile_dir)


def test_label_spreading_matches_brute_force(spark, data_dir):
    assert_label_spreading_matches_brute_force(spark, data_dir)


def test_label_spreading_distributes_hot_key_across_partitions(
    as_if_large, tmp_path, monkeypatch
):
    vectors = np.random.default_rng(0).normal(size=(900, 6))
    vectors[[1, 2, *range(600, 900)]] = vectors[0]
    labels = [*np.resize(["a", None, None, "b", "b"], 600), *[None] * 300]
    points = [
        {"point_id": n, "features": vectors[n], "label": labels[n]} for n in range(900)
    ]
    partitions_per_step = []
    original_ballots = graphs.ballots

    def spy_on_ballots(links, voters):
        votes_df = original_ballots(links, voters)
        assignments = votes_df.select("neighbour_id", F.spark_partition_id()).collect()
        partitions_per_step.append(
            len(
                {
                    partition_id
                    for neighbour_id, partition_id in assignments
                    if neighbour_id == 0
                }
            )
        )
        return votes_df

    monkeypatch.setattr(graphs, "ballots", spy_on_ballots)
    assert_label_spreading_matches_brute_force(
        as_if_large, write_tables(tmp_path, training_points=points)
    )
    assert partitions_per_step[0] > 3


def assert_label_spreading_matches_brute_force(spark, data_dir):
    points = brute_force.load_valid_points(data_dir)
    labels = {
        point["point_id"]: point["label"]
        for point in points
        if point["label"] is not None
    }
    queries = [
        {**point, "query_id": point["point_id"], "k": 3}
        for point in points
        if point["label"] is None
    ]
    adjacency = {query["query_id"]: [] for query in queries}
    for query_id, _, point_id, _ in brute_force.neighbours(
        queries, points, Rule("rows", "self")
    ):
        adjacency[query_id].append(point_id)
    steps = {}
    for step in range(1, len(adjacency) + 1):
        votes_by_point = {
            n: [labels[m] for m in adjacency[n] if m in labels]
            for n in adjacency
            if n not in labels
        }
        for point_id, votes in votes_by_point.items():
            if votes:
                labels[point_id], steps[point_id] = (
                    brute_force.majority_label(votes),
                    step,
                )
    expected = [
        (point_id, labels.get(point_id), steps.get(point_id)) for point_id in adjacency
    ]
    assert_same_rows(
        collect_sorted_rows(JOBS["knn_label_spreading"](spark, data_dir)), expected
    )


def test_label_propagates_through_long_chain(spark):
    # Gaps widen along the line, so each point's nearest neighbour is the one before it.
    chain = [
        {"point_id": n, "features": [float(n * n)], "label": None if n else "a"}
        for n in range(40)
    ]
    propagated_df = graphs.propagate_labels(
        make_input_df(spark, "training_points", chain), k=1
    )
    assert sorted(collect_sorted_rows(propagated_df)) == [
        (n, "a", n) for n in range(1, 40)
    ]


def reference_kmeans(points):
    centroids = list(dict.fromkeys(tuple(point["features"]) for point in points))[:16]
    for _ in range(10):
        clusters = [[] for _ in centroids]
        for point in points:
            distances = [
                brute_force.squared_distance(point["features"], centroid)
                for centroid in centroids
            ]
            clusters[distances.index(min(distances))].append(point)
        centroids = [
            (
                np.mean([point["features"] for point in cluster], axis=0).tolist()
                if cluster
                else centroid
            )
            for cluster, centroid in zip(clusters, centroids, strict=True)
        ]
    return [
        (
            cluster_id,
            *centroid,
            len(cluster),
            brute_force.majority_label(point["label"] for point in cluster),
        )
        for cluster_id, (centroid, cluster) in enumerate(
            zip(centroids, clusters, strict=True), start=1
        )
    ]


def test_prototypes_match_brute_force(spark, data_dir):
    points = [
        point
        for point in brute_force.load_valid_points(data_dir)
        if point["label"] is not None
    ]
    assert_same_rows(
        collect_sorted_rows(JOBS["point_prototypes"](spark, data_dir)),
        reference_kmeans(points),
    )


def test_kmeans_finds_distinct_initial_centroids_among_many_duplicates(spark):
    points = [
        {"point_id": n, "features": [float(max(n - 600, 0))] * 6, "label": "ab"[n % 2]}
        for n in range(605)
    ]
    assert_same_rows(
        collect_sorted_rows(
            point_models.fit_kmeans(make_input_df(spark, "training_points", points))
        ),
        reference_kmeans(points),
    )


def test_classifier_is_accurate_on_held_out_points(spark, sample_dir):
    scored = [
        row
        for row in collect_sorted_rows(
            JOBS["point_classifier_model"](spark, sample_dir)
        )
        if row[1] is not None
    ]
    assert np.mean([label == predicted for _, label, predicted in scored]) >= 0.8


def test_classifier_scores_all_non_training_points_without_label_leakage(
    spark, data_dir
):
    points = brute_force.load_valid_points(data_dir)
    training_labels = {
        p["point_id"]: p["label"]
        for p in points
        if p["label"] is not None and p["point_id"] % 5
    }
    points_df = filter_valid_points(read_table(spark, data_dir, "training_points"))
    relabelled_df = points_df.withColumn(
        "label", F.when(points_df.point_id % 5 == 0, "decoy").otherwise(points_df.label)
    )
    predictions, relabelled_predictions = (
        dict(
            collect_sorted_rows(
                point_models.score_with_gaussian_classifier(df).drop("label")
            )
        )
        for df in (points_df, relabelled_df)
    )
    assert predictions == relabelled_predictions and set(predictions.values()) <= set(
        training_labels.values()
    )
    assert set(predictions) == {point["point_id"] for point in points} - set(
        training_labels
    )


def test_classifier_handles_constant_and_extreme_features(spark):
    points = [
        {"point_id": n, "features": [1.0, n % 2, n % 2, 0, 0, 0], "label": "ab"[n % 2]}
        for n in range(50)
    ]
    points.append(
        {"point_id": 51, "features": [1.0, 0, 0, 0, 0, 1e300], "label": "far"}
    )
    scored = collect_sorted_rows(
        point_models.score_with_gaussian_classifier(
            make_input_df(spark, "training_points", points)
        )
    )
    assert len(scored) == 10 and all(
        label == predicted for _, label, predicted in scored
    )


@pytest.mark.parametrize(("unit", "labels_per_block"), [(1.0, 20_000), (1e200, 150)])
def test_classifier_handles_many_labels_at_any_feature_scale(
    spark, monkeypatch, unit, labels_per_block
):
    monkeypatch.setattr(point_models, "LABELS_PER_BLOCK", labels_per_block)
    noise = np.random.default_rng(0).normal(size=(4000, 6))
    points = [
        {
            "point_id": n,
            "features": (noise[n] + n // 10 * 50) * unit,
            "label": str(n // 10),
        }
        for n in range(4000)
    ]
    scored = collect_sorted_rows(
        point_models.score_with_gaussian_classifier(
            make_input_df(spark, "training_points", points)
        )
    )
    assert len(scored) == 800 and all(
        label == predicted for _, label, predicted in scored
    )


def test_risk_model_converges_or_raises(spark, monkeypatch):
    x = np.linspace(-3, 3, 400)
    readmitted = x > 2.9
    training_df = spark.createDataFrame(
        pd.DataFrame({"x": x, "readmitted": readmitted})
    )
    training_df = training_df.withColumn("features", array_to_vector(F.array("x")))
    model = hospital_models.fit_risk_model(training_df)
    # At the optimum, the predicted risks sum to the number of readmissions.
    assert model.transform(training_df).agg(F.sum("risk")).first()[0] == pytest.approx(
        readmitted.sum(), abs=1e-4
    )
    monkeypatch.setattr(hospital_models, "HOPELESS_ITERATIONS", 5)
    with pytest.raises(ArithmeticError, match="did not converge"):
        hospital_models.fit_risk_model(training_df)


def test_risk_model_scores_all_discharges_after_training_cutoff(
    as_if_large, hostile_dir
):
    scored_df = JOBS["readmission_risk_model"](as_if_large, hostile_dir)
    sql = f"SELECT id AS encounter_id, is_readmitted AS readmitted FROM {TIMELINES} WHERE year(stopped) >= 2022"
    assert_matches_sql(scored_df.drop("risk"), hostile_dir, sql)
    assert all(0 <= risk <= 1 for *_, risk in collect_sorted_rows(scored_df))


def test_risk_ranks_readmissions_above_other_discharges(spark, sample_dir):
    _, readmitted, risk = map(
        pd.Series,
        zip(
            *collect_sorted_rows(JOBS["readmission_risk_model"](spark, sample_dir)),
            strict=True,
        ),
    )
    area_under_curve = (risk.rank()[readmitted].mean() - (readmitted.sum() + 1) / 2) / (
        ~readmitted
    ).sum()
    assert area_under_curve >= 0.68


def test_risk_model_does_not_leak_future_data(spark, sample_dir):
    encounters_df, patients_df = read_tables(
        spark, sample_dir, "encounters", "patients"
    )
    before_2023_df = encounters_df.where(encounters_df.start_time < "2023")
    no_deathdate_df = patients_df.withColumn("deathdate", F.lit(None).cast("string"))
    full_risks = dict(
        collect_sorted_rows(
            hospital_models.score_readmission_risk(encounters_df, patients_df).drop(
                "readmitted"
            )
        )
    )
    cutoff_risks = dict(
        collect_sorted_rows(
            hospital_models.score_readmission_risk(
                before_2023_df, no_deathdate_df
            ).drop("readmitted")
        )
    )
    assert len(cutoff_risks) > 100 and all(
        math.isclose(full_risks[key], risk, rel_tol=1e-6)
        for key, risk in cutoff_risks.items()
    )


@pytest.mark.parametrize("years", [[2022], [2021, 2022], [2019, 2020, 2021, 2022]])
def test_models_handle_little_or_no_training_data(spark, tmp_path, years):
    encounters = [
        {"id": str(year), "patient": "p", "total_claim_cost": 10.0}
        | dict.fromkeys(["start_time", "stop_time"], f"{year}-06-01T00:00Z")
        for year in years
    ]
    data_dir = write_tables(tmp_path, encounters=encounters)
    ((_, _, risk),) = collect_sorted_rows(
        JOBS["readmission_risk_model"](spark, data_dir)
    )
    assert 0 <= risk <= 0.5
    expected = [("2022", 0, 10.0, 10.0)] if len(years) > 1 else []
    assert_same_rows(
        collect_sorted_rows(JOBS["claim_cost_model"](spark, data_dir)), expected
    )


def test_cost_model_predicts_positive_cost_for_all_claims_after_training_cutoff(
    spark, data_dir
):
    predictions_df = JOBS["claim_cost_model"](spark, data_dir)
    sql = f"""
        SELECT id AS encounter_id, (SELECT count(*) FROM patient_procedures WHERE encounter = id) AS procedure_count,
            total_claim_cost
        FROM {UNIQUE_ENCOUNTERS} WHERE year({START}) >= 2022 AND isfinite(total_claim_cost) AND total_claim_cost > 0
    """
    assert_matches_sql(predictions_df.drop("predicted_cost"), data_dir, sql)
    assert all(0 < cost < math.inf for *_, cost in collect_sorted_rows(predictions_df))


def test_cost_model_explains_most_of_the_variance(spark, sample_dir):
    actual, predicted = np.log(
        [
            row[2:]
            for row in collect_sorted_rows(JOBS["claim_cost_model"](spark, sample_dir))
        ]
    ).T
    assert np.mean((actual - predicted) ** 2) <= 0.25 * actual.var()


def test_run_time_model_matches_least_squares(spark, data_dir):
    terms = "1, num_mappers, num_reducers, block_size_bytes / 1048576, data_size / 1000, execution_time_sec"
    sql = (
        f"SELECT {terms} FROM sweep_runs WHERE success AND isfinite(execution_time_sec)"
    )
    runs = np.array(run_sql(data_dir, sql)[1], dtype=float)
    features = runs[:, :-1]
    scales = runs[:, :-1].max(axis=0)
    coefficients = np.linalg.lstsq(features / scales, runs[:, -1])[0] / scales
    rmse = math.sqrt(np.mean((features @ coefficients - runs[:, -1]) ** 2))
    names = ["intercept", "num_mappers", "num_reducers", "block_mb", "thousand_records"]
    expected = [
        (name, value, len(runs), rmse)
        for name, value in zip(names, coefficients.tolist(), strict=True)
    ]
    assert_same_rows(
        collect_sorted_rows(JOBS["run_time_model"](spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    "reducers", ["3", "2 * num_mappers + 1", "num_mappers + block_size_bytes / 1048576"]
)
def test_run_time_model_returns_no_rows_for_collinear_features(
    spark, sample_dir, reducers
):
    runs_df = read_table(spark, sample_dir, "sweep_runs").withColumn(
        "num_reducers", F.expr(reducers)
    )
    assert collect_sorted_rows(fit_run_time(runs_df)) == []
