"""k-NN classification by majority vote.

Inputs are expected to come from `filter_valid_points` and `filter_valid_queries`. Unless noted otherwise, each
of the k smallest *distinct* distances gets one vote, so duplicate points cannot dominate the result.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triloom.operators.neighbours import (
    Rule,
    count_in_range,
    majority_vote,
    search,
    search_few_queries,
    tally_votes,
)
from triloom.plans.points.common import (
    DEFAULT_K,
    DIMENSIONS,
    as_queries,
    filter_labelled,
)

SQUARED_RADIUS = 4.0


def neighbours(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Return the k smallest distinct distances per query, each with its representative point and label."""
    nearest = search_few_queries(queries, filter_labelled(points))
    return nearest.select("query_id", "place", "point_id", "label", "distance")


def classify(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Return the predicted label for each query, with its vote count and the total number of votes."""
    predictions = majority_vote(
        search_few_queries(queries, filter_labelled(points)), ["query_id", "k"]
    )
    return predictions.select("query_id", "k", "predicted_label", "votes", "voters")


def label_shares(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Compute each label's vote share per query using standard k-NN, where equidistant points vote separately."""
    vote_counts = tally_votes(
        search_few_queries(queries, filter_labelled(points), Rule(ties="rows")),
        ["query_id"],
    )
    query_window = Window.partitionBy("query_id")
    return vote_counts.select(
        "query_id",
        "label",
        "votes",
        (vote_counts.votes / F.sum("votes").over(query_window)).alias("share"),
        "nearest_distance",
        (
            F.row_number().over(query_window.orderBy(F.desc("votes"), "label")) == 1
        ).alias("is_predicted"),
    )


def labels_in_range(
    queries: DataFrame, points: DataFrame, limit: float = SQUARED_RADIUS
) -> DataFrame:
    """Count the points per label within squared distance ``limit`` of each query.

    Queries with no matches get a null label and a count of 0.
    """
    counts = count_in_range(queries, filter_labelled(points), limit)
    return (
        queries.select("query_id")
        .join(counts, "query_id", "left")
        .fillna(0, "point_count")
    )


def classify_standardized(
    queries: DataFrame, points: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Classify with standard k-NN voting, dividing each squared difference by the feature's variance.

    This makes the distance scale-invariant. Constant features are ignored.
    """
    training = filter_labelled(points)
    features = [F.get("features", index) for index in range(dimensions)]
    # Detect constant features by min and max, since floating-point error can give them a tiny nonzero variance.
    variances = training.agg(
        *[F.when(F.min(x) < F.max(x), F.var_pop(x)) for x in features]
    ).first()
    feature_mask = [
        variance is not None and 0 < variance < math.inf for variance in variances
    ]

    masked_features = F.array(
        *[
            x if included else F.lit(0.0)
            for x, included in zip(features, feature_mask, strict=True)
        ]
    )
    scale = tuple(
        variance if included else 1.0
        for variance, included in zip(variances, feature_mask, strict=True)
    )
    search_inputs = queries.withColumn(
        "features", masked_features
    ), training.withColumn("features", masked_features)
    predictions = majority_vote(
        search_few_queries(*search_inputs, Rule(ties="rows", scale=scale)), ["query_id"]
    )
    return predictions.select("query_id", "predicted_label", "votes", "radius")


def fill_missing_labels(points: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Impute a label for each unlabelled point, using only labelled points as neighbours."""
    unlabelled = as_queries(points.filter(F.col("label").isNull()), k)
    predictions = majority_vote(
        search(unlabelled, filter_labelled(points)), ["query_id"]
    )
    return predictions.select(
        F.col("query_id").alias("point_id"),
        "predicted_label",
        "votes",
        "nearest_distance",
    )


def predict_leave_one_out(
    points: DataFrame, k: int = DEFAULT_K, method: Callable[..., DataFrame] = search
) -> DataFrame:
    """Return each point's true label and the label predicted from the other labelled points of the same dimension."""
    queries = as_queries(points, k, F.col("label").alias("own_label"))
    predictions = majority_vote(
        method(queries, filter_labelled(points), Rule(exclude="self")),
        ["query_id", "own_label"],
    )
    return predictions.selectExpr(
        "query_id AS point_id",
        "own_label AS label",
        "predicted_label",
        "votes",
        "nearest_distance",
    )
