"""Nearest-neighbour jobs that run on the Parquet tables in ``data_dir``.

Jobs that write output take a ``work_dir``. Rerunning a job with the same directory overwrites its outputs.
If it is omitted, the job uses a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.functions.vectors import is_valid_vector
from triloom.operators.neighbours import search_in_blocks
from triloom.plans.points import (
    classify,
    evaluate,
    file_job,
    graphs,
    models,
    text_format,
)
from triloom.plans.points.common import (
    DIMENSIONS,
    filter_valid_points,
    filter_valid_queries,
)
from triloom.session import run_concurrently
from triloom.sources.outputs import VersionedOutput
from triloom.sources.storage import generate_temp_path
from triloom.sources.tables import create_literal_table, read_table, read_tables

# Default query for the timed job: K, followed by the point to classify.
STANDARD_QUERY = "3,0.5,-1.2,0.3,0.1,0.8,-0.5"


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_points(read_table(spark, data_dir, "training_points"))


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_queries(read_table(spark, data_dir, "query_points"))


def labelled_vector_scan(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse training text into vectors and labels, and quarantine invalid lines with the rejection reason."""
    lines = read_table(spark, data_dir, "training_lines")
    quarantine = VersionedOutput(
        spark, work_dir or generate_temp_path(spark, "training-quarantine")
    )
    quarantine.replace(text_format.find_invalid_training_lines(lines))
    return text_format.parse_training_lines(lines).drop("line")


def knn_query_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse parameter files into one query per line, and flag the invalid ones."""
    return text_format.parse_all_line_queries(
        read_table(spark, data_dir, "parameter_files")
    )


def knn_classify_files(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage training text and parameter files, run the file-based job on them and return its predictions."""
    work_dir = work_dir or generate_temp_path(spark, "knn-files")
    lines, parameter_files = read_tables(
        spark, data_dir, "training_lines", "parameter_files"
    )
    with VersionedOutput(spark, f"{work_dir}/input").replacing() as input_dir:
        training_path = f"{input_dir}/training"
        parameters_path = f"{input_dir}/parameters"
        run_concurrently(
            spark,
            lambda: file_job.land_training_lines(lines, training_path),
            lambda: file_job.land_parameter_files(parameter_files, parameters_path),
        )
    predictions = file_job.classify_files(
        spark, training_path, f"{work_dir}/output", parameters_path, strict
    )
    file_id = F.regexp_extract(
        "parameter_file", r"/file_id=(-?[0-9]+)/[^/]*\z", 1
    ).cast("long")
    return predictions.select(
        file_id.alias("file_id"), "predicted_label", "votes", "voters"
    )


def knn_classify_one_query(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    query: str = STANDARD_QUERY,
) -> DataFrame:
    """Stage all training text and one parameter line, classify that point and write its label."""
    work_dir = work_dir or generate_temp_path(spark, "knn-one-query")
    with VersionedOutput(spark, f"{work_dir}/input").replacing() as input_dir:
        training_path = f"{input_dir}/training"
        parameters_path = f"{input_dir}/parameters"
        run_concurrently(
            spark,
            lambda: file_job.land_training_lines(
                read_table(spark, data_dir, "training_lines"), training_path
            ),
            lambda: create_literal_table(spark, [(query,)], "line string").write.text(
                parameters_path
            ),
        )
    return file_job.classify_one_query(
        spark, training_path, f"{work_dir}/output", parameters_path
    )


def knn_classify_per_file(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify every parameter file's query point against each training file separately."""
    tables = read_tables(spark, data_dir, "training_lines", "parameter_files")
    return file_job.classify_per_file(
        *tables,
        VersionedOutput(spark, work_dir or generate_temp_path(spark, "knn-per-file")),
    )


def knn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each query's k smallest distinct distances, with one representative point per distance."""
    return classify.neighbours(_queries(spark, data_dir), _read_points(spark, data_dir))


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the query points by majority vote over their k smallest distinct distances."""
    return classify.classify(_queries(spark, data_dir), _read_points(spark, data_dir))


def knn_classify_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the query points, counting equidistant points separately, and return each label's vote share."""
    return classify.label_shares(
        _queries(spark, data_dir), _read_points(spark, data_dir)
    )


def knn_radius_counts(
    spark: SparkSession, data_dir: str, limit: float = classify.SQUARED_RADIUS
) -> DataFrame:
    """Count the training points of each label within squared distance ``limit`` of each query point."""
    queries = read_table(spark, data_dir, "query_points").filter(
        is_valid_vector("features", DIMENSIONS)
    )
    return classify.labels_in_range(queries, _read_points(spark, data_dir), limit)


def knn_classify_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the query points using standardized features."""
    return classify.classify_standardized(
        _queries(spark, data_dir), _read_points(spark, data_dir)
    )


def knn_fill_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every unlabelled point against all labelled points."""
    return classify.fill_missing_labels(_read_points(spark, data_dir))


def knn_classify_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every embedding's label from the other embeddings of the same dimension."""
    points = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS point_id", "cast(embedding AS array<double>) AS features", "label"
    )
    predictions = classify.predict_leave_one_out(
        filter_valid_points(points, dimensions=None), method=search_in_blocks
    )
    return predictions.withColumnRenamed("point_id", "vec_id")


def knn_leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of leave-one-out predictions on the training points."""
    return evaluate.confusion_matrix(_read_points(spark, data_dir))


def knn_label_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label precision, recall and F1 from leave-one-out predictions."""
    return evaluate.label_metrics(_read_points(spark, data_dir))


def knn_suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training points whose neighbours all agree on a different label."""
    return evaluate.suspect_labels(_read_points(spark, data_dir))


def label_compactness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the points of each label lie from their centroid."""
    return evaluate.label_compactness(_read_points(spark, data_dir))


def knn_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose k by five-fold cross-validation over all training points."""
    return evaluate.choose_k(_read_points(spark, data_dir))


def knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact k-NN graph with three neighbours per point, excluding self-loops."""
    return graphs.neighbour_graph(_read_points(spark, data_dir))


def approx_knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate k-NN graph with ten neighbours per point, trading a little recall for speed."""
    return graphs.approximate_neighbour_graph(_read_points(spark, data_dir))


def knn_isolated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty points that lie farthest from their third-nearest neighbour."""
    return graphs.most_isolated_points(_read_points(spark, data_dir))


def mutual_neighbour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster points by the connected components of the mutual k-NN graph."""
    return graphs.mutual_clusters(_read_points(spark, data_dir))


def knn_label_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate labels to unlabelled points by iterating neighbour votes until convergence."""
    return graphs.propagate_labels(_read_points(spark, data_dir))


def point_prototypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the labelled points as 16 k-means prototypes with majority labels."""
    return models.fit_kmeans(_read_points(spark, data_dir))


def point_classifier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Gaussian classifier and score the held-out and unlabelled points without a neighbour search."""
    return models.score_with_gaussian_classifier(_read_points(spark, data_dir))
