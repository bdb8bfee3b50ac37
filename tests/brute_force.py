"""Brute-force nearest-neighbour reference implementation in plain Python."""

import math
from collections import Counter

import pyarrow.parquet as pq

from triloom.operators.neighbours import Rule


def squared_distance(left, right, scale=None):
    total = 0.0
    for a, b, divisor in zip(left, right, scale or [1.0] * len(left), strict=True):
        total += (a - b) * (a - b) / divisor
    return total


def neighbours(queries, points, rule=Rule()):
    """Return ``(query_id, rank, point_id, distance)`` for each query's k nearest points. Input rows are dicts."""
    results = []
    for query in queries:
        candidates = sorted(
            (
                squared_distance(query["features"], point["features"], rule.scale),
                point["point_id"],
            )
            for point in points
            if len(point["features"]) == len(query["features"])
            and not (rule.exclude == "self" and point["point_id"] == query["query_id"])
            and not (rule.exclude == "fold" and point["fold"] == query["fold"])
        )
        if rule.ties == "collapse":
            candidates = list(dict(candidates).items())
        for rank, (distance, point_id) in enumerate(candidates[: query["k"]], start=1):
            results.append((query["query_id"], rank, point_id, distance))
    return sorted(results)


def majority_label(labels):
    counts = Counter(labels)
    return min(counts, key=lambda label: (-counts[label], label), default=None)


def load_valid_points(data_dir):
    """Load the training points that have exactly six finite features, sorted by id."""
    rows = (
        pq.read_table(f"{data_dir}/training_points.parquet")
        .sort_by("point_id")
        .to_pylist()
    )
    return [
        row
        for row in rows
        if len(row["features"] or ()) == 6
        and all(x is not None and math.isfinite(x) for x in row["features"])
    ]
