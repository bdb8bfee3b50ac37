"""Evaluation of the k-NN classifier on labelled points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triloom.functions.numbers import sum_or_zero
from triloom.functions.vectors import squared_distance
from triloom.operators.joins import lookup_join
from triloom.operators.neighbours import Rule, search
from triloom.operators.neighbours.votes import majority_label
from triloom.plans.points.classify import predict_leave_one_out
from triloom.plans.points.common import (
    DEFAULT_K,
    DIMENSIONS,
    as_queries,
    filter_labelled,
)
from triloom.sources.storage import checkpoint

K_CHOICES = (1, 3, 5, 7, 9)
FOLDS = 5


def confusion_matrix(points: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Compute the confusion matrix from leave-one-out predictions on the labelled points."""
    predictions = predict_leave_one_out(filter_labelled(points), k).withColumnRenamed(
        "label", "true_label"
    )
    counts = predictions.groupBy("true_label", "predicted_label").agg(
        F.count("*").alias("point_count")
    )
    true_label_total = F.sum("point_count").over(Window.partitionBy("true_label"))
    return counts.withColumn("share_of_true", counts.point_count / true_label_total)


def label_metrics(points: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Compute per-label precision, recall and F1 from `confusion_matrix`.

    Overall accuracy can hide poor performance on rare labels.
    """
    matrix = confusion_matrix(points, k).withColumn(
        "agrees", F.col("true_label") == F.col("predicted_label")
    )
    unpivoted = matrix.unpivot(
        ["point_count", "agrees"], ["true_label", "predicted_label"], "side", "label"
    )
    is_true_label = unpivoted.side == "true_label"
    counts = unpivoted.groupBy("label").agg(
        sum_or_zero(F.when(is_true_label, unpivoted.point_count)).alias("actual"),
        sum_or_zero(F.when(~is_true_label, unpivoted.point_count)).alias("predicted"),
        sum_or_zero(
            F.when(is_true_label & unpivoted.agrees, unpivoted.point_count)
        ).alias("correct"),
    )
    return counts.withColumns(
        {
            "precision": F.try_divide("correct", "predicted"),
            "recall": F.try_divide("correct", "actual"),
            "f1": 2 * counts.correct / (counts.actual + counts.predicted),
        }
    )


def suspect_labels(points: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Find potentially mislabelled points, whose ``k`` neighbours all agree on a different label."""
    predictions = predict_leave_one_out(filter_labelled(points), k)
    return predictions.filter(
        (predictions.votes == k) & (predictions.label != predictions.predicted_label)
    ).drop("votes")


def label_compactness(points: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Compute the mean and maximum squared distance from each label's points to their centroid."""
    training = filter_labelled(points)
    centroid = F.array(
        *[F.avg(F.get("features", axis)) for axis in range(dimensions)]
    ).alias("centroid")
    with_centroid = lookup_join(
        training, checkpoint(training.groupBy("label").agg(centroid)), "label", "inner"
    )
    return (
        with_centroid.select(
            "label", squared_distance("features", "centroid").alias("distance")
        )
        .groupBy("label")
        .agg(
            F.count("*").alias("point_count"),
            F.avg("distance").alias("mean_distance"),
            F.max("distance").alias("max_distance"),
        )
    )


def choose_k(
    points: DataFrame, choices: Sequence[int] = K_CHOICES, folds: int = FOLDS
) -> DataFrame:
    """Compute cross-validated accuracy for each candidate k.

    A single search with the largest k is reused for all folds and candidates.
    """
    training = filter_labelled(points).withColumn("fold", F.pmod("point_id", folds))
    queries = as_queries(
        training, max(choices), "fold", F.col("label").alias("true_label")
    )
    predictions = (
        search(queries, training, Rule(exclude="fold"))
        .groupBy("query_id", "true_label", "label")
        .agg(*[F.count_if(F.col("place") <= k).alias(f"votes_{k}") for k in choices])
        .groupBy("query_id", "true_label")
        .agg(
            F.array(*[majority_label(f"votes_{k}") for k in choices]).alias("predicted")
        )
    )
    is_correct = F.col("predicted") == F.col("true_label")
    scores = (
        predictions.withColumn("k", F.lit(list(choices)))
        .select("true_label", F.inline(F.arrays_zip("k", "predicted")))
        .groupBy("k")
        .agg(F.count("*").alias("tested"), F.count_if(is_correct).alias("correct"))
    )
    is_best = F.row_number().over(Window.orderBy(F.desc("correct"), "k")) == 1
    return scores.withColumns(
        {"accuracy": scores.correct / scores.tested, "is_best": is_best}
    )
