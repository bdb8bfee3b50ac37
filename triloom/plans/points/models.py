"""Lightweight alternatives to neighbour search: k-means prototypes and a Gaussian classifier."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.operators.neighbours.votes import majority_label
from triloom.plans.points.common import DIMENSIONS, filter_labelled
from triloom.sources.storage import checkpoint, checkpoint_to_parquet
from triloom.sources.tables import create_literal_table

PROTOTYPES = 16
ITERATIONS = 10
HOLD_OUT_EVERY = 5
# The model has one row per label. Roughly this many labels are broadcast and scored at a time.
LABELS_PER_BLOCK = 20_000

_SEED_SHORTLIST_FACTOR = 16
# Sums of squares do not overflow for values up to 2 ** _SAFE_EXPONENT.
_SAFE_EXPONENT = 480


def _first_distinct_vectors(points: DataFrame, count: int) -> list[tuple[float, ...]]:
    shortlist_size = _SEED_SHORTLIST_FACTOR * count
    candidates = [
        tuple(row.features)
        for row in points.orderBy("point_id").select("features").take(shortlist_size)
    ]
    if len(set(candidates)) < count and len(candidates) == shortlist_size:
        distinct_vectors = points.groupBy("features").agg(
            F.min("point_id").alias("point_id")
        )
        candidates = [
            tuple(row.features)
            for row in distinct_vectors.orderBy("point_id").take(count)
        ]
    return list(dict.fromkeys(candidates))[:count]


def _aggregate_by_nearest_centroid(
    training: DataFrame, centroids: np.ndarray
) -> DataFrame:
    """Compute per-batch point counts and coordinate sums, grouped by nearest centroid and label."""
    coord_cols = [f"c{axis}" for axis in range(centroids.shape[1])]

    def aggregate_batches(batches):
        for batch in batches:
            coords = (
                batch["features"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
            )
            with np.errstate(over="ignore"):
                squared_distances = sum(
                    (x - centroids[:, [axis]]) ** 2 for axis, x in enumerate(coords)
                )
            columns = [
                squared_distances.argmin(axis=0).astype(np.int32) + 1,
                batch["label"],
                *coords,
            ]
            groups = pa.table(columns, ["centre_no", "label", *coord_cols]).group_by(
                ["centre_no", "label"], False
            )
            sums = groups.aggregate(
                [([], "count_all"), *((name, "sum") for name in coord_cols)]
            )
            yield from sums.rename_columns(
                ["centre_no", "label", "votes", *coord_cols]
            ).to_batches()

    return training.select("features", "label").mapInArrow(
        aggregate_batches,
        ", ".join(
            [
                "centre_no int, label string, votes long",
                *(f"{name} double" for name in coord_cols),
            ]
        ),
    )


def fit_kmeans(
    points: DataFrame,
    k: int = PROTOTYPES,
    iterations: int = ITERATIONS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Run Lloyd's k-means and return each centroid with its cluster size and majority label.

    Centroids are initialized from the first distinct vectors. Each iteration is a single scan whose tasks
    return one row per centroid. The centroid of an empty cluster is left unchanged.
    MLlib's k-means does not accept initial centroids, so its results would not be reproducible.
    """
    if iterations < 1:
        raise ValueError("k-means needs at least one iteration")
    coord_cols = [f"c{axis}" for axis in range(dimensions)]
    training = checkpoint_to_parquet(filter_labelled(points), "training-points")
    centroids = np.reshape(_first_distinct_vectors(training, k), (-1, dimensions))

    mean_exprs = [F.sum(name) / F.sum("votes") for name in coord_cols]
    for _ in range(iterations):
        partial_sums = _aggregate_by_nearest_centroid(training, centroids.copy())
        for centroid_no, *mean in (
            partial_sums.groupBy("centre_no").agg(*mean_exprs).collect()
        ):
            centroids[centroid_no - 1] = mean

    cluster_stats = (
        partial_sums.groupBy("centre_no", "label")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("centre_no")
        .agg(
            F.sum("votes").alias("point_count"),
            majority_label().alias("majority_label"),
        )
    )
    centroids_df = create_literal_table(
        points.sparkSession,
        [
            (centroid_no, *centroid)
            for centroid_no, centroid in enumerate(centroids.tolist(), start=1)
        ],
        ", ".join(["centre_no int", *(f"{name} double" for name in coord_cols)]),
    )
    return centroids_df.join(cluster_stats, "centre_no", "left").fillna(
        0, "point_count"
    )


def _units(training: DataFrame, dimensions: int) -> np.ndarray:
    """Return a power-of-two scale for each feature, which is 1 unless its squares would overflow."""
    max_abs = training.agg(
        *[F.max(F.abs(F.get("features", axis))) for axis in range(dimensions)]
    ).first()
    return np.array(
        [2.0 ** max(0, math.frexp(value or 0)[1] - _SAFE_EXPONENT) for value in max_abs]
    )


def _compute_label_moments(training: DataFrame, scales: np.ndarray) -> DataFrame:
    """Compute the ``size``, ``mean`` and upper ``triangle`` of the covariance matrix for each ``label``."""
    features = [
        F.get("features", axis) / float(scale) for axis, scale in enumerate(scales)
    ]
    index_pairs = zip(*np.triu_indices(len(scales)), strict=True)
    return training.groupBy("label").agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, features)).alias("mean"),
        F.array(*[F.covar_pop(features[i], features[j]) for i, j in index_pairs]).alias(
            "triangle"
        ),
    )


def _fit_gaussians(moments: pa.Table, prior_var: np.ndarray) -> list[tuple]:
    """Return a (label, mean, whitening matrix, log weight) tuple for each label, sorted by label."""
    labels, sizes, means, triangles = moments.sort_by("label").to_pydict().values()
    upper = np.triu_indices(len(prior_var))
    sizes = np.array(sizes)
    covariances = np.zeros((len(labels), len(prior_var), len(prior_var)))
    covariances[:, upper[0], upper[1]] = covariances[:, upper[1], upper[0]] = (
        np.reshape(triangles, (-1, len(upper[0])))
    )

    # Shrink towards the prior variance with a few pseudo-observations to keep a rare label's covariance invertible.
    shrinkage = np.maximum(len(prior_var) / (sizes + len(prior_var)), 1e-6)[
        :, None, None
    ]
    target_var = np.maximum(prior_var, 1e-6 * covariances.diagonal(0, 1, 2))
    chol = np.linalg.cholesky(
        (1 - shrinkage) * covariances
        + shrinkage * target_var[:, None] * np.eye(len(prior_var))
    )
    log_weights = np.log(sizes) - np.log(chol.diagonal(0, 1, 2)).sum(axis=1)
    return list(
        zip(labels, np.array(means), np.linalg.inv(chol), log_weights, strict=True)
    )


def _update_predictions(
    points: DataFrame, gaussians: list[tuple], scales: np.ndarray
) -> DataFrame:
    """Update each point's ``predicted_label`` and ``score`` if a label in ``gaussians`` scores higher."""
    model = points.sparkSession.sparkContext.broadcast(gaussians)

    def predict(batches):
        labels = pa.array([label for label, *_ in model.value], pa.string())
        for batch in batches:
            x = batch["features"].flatten().to_numpy().reshape(-1, len(scales)) / scales
            best_score = batch["score"].to_numpy().copy()
            best_index = np.full(len(batch), -1)
            for index, (_, mean, whitener, log_weight) in enumerate(model.value):
                with np.errstate(all="ignore"):
                    score = np.fmax(
                        log_weight - (((x - mean) @ whitener.T) ** 2).sum(axis=1) / 2,
                        np.finfo(float).min,
                    )
                best_index[score > best_score] = index
                np.maximum(best_score, score, out=best_score)
            predicted = labels.take(
                pa.array(best_index, mask=best_index < 0)
            ).fill_null(batch["predicted_label"])
            yield pa.record_batch(
                [*batch.columns[:-2], predicted, pa.array(best_score)],
                batch.column_names,
            )

    return points.mapInArrow(predict, points.schema.toNullable())


def score_with_gaussian_classifier(
    points: DataFrame,
    hold_out_every: int = HOLD_OUT_EVERY,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Fit one Gaussian per label and predict labels for the held-out and unlabelled points.

    This is quadratic discriminant analysis, which is invariant to feature scaling. Training is one aggregation.
    Scoring takes one scan per block of labels, keeping the highest-scoring label so far for each point.
    """
    is_training = F.col("label").isNotNull() & (F.col("point_id") % hold_out_every != 0)
    scales = _units(points.filter(is_training), dimensions)
    model = checkpoint(_compute_label_moments(points.filter(is_training), scales))
    diagonal_indices = np.flatnonzero(np.equal(*np.triu_indices(dimensions))).tolist()
    geomean_vars = [
        F.exp(F.avg(F.log(F.get("triangle", index)))) for index in diagonal_indices
    ]
    num_labels, *prior_var = model.agg(
        F.count("*"), *[F.coalesce(var, F.lit(1.0)) for var in geomean_vars]
    ).first()

    initial_cols = {
        "predicted_label": F.lit(None).cast("string"),
        "score": F.lit(-math.inf),
    }
    scored = points.filter(~is_training).withColumns(initial_cols)
    num_blocks = math.ceil(num_labels / LABELS_PER_BLOCK)
    for block in range(num_blocks):
        moments = model.filter(
            F.pmod(F.xxhash64("label"), F.lit(num_blocks)) == block
        ).toArrow()
        scored = _update_predictions(
            checkpoint(scored) if block else scored,
            _fit_gaussians(moments, np.array(prior_var)),
            scales,
        )
    return scored.filter(F.lit(num_labels > 0)).select(
        "point_id", "label", "predicted_label"
    )
