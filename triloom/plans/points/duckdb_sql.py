"""The nearest-neighbour jobs' results as brute-force DuckDB SQL. The tests compare the two on small data."""

from triloom.functions.duckdb_sql import WHITE_SPACE, parse_decimal, squared_distance

_FINITE = "len(list_filter(features, lambda x: isfinite(x))) = len(features)"
_POINTS = f"(SELECT * FROM training_points WHERE len(features) = 6 AND {_FINITE})"
TRAINING = f"(SELECT * FROM {_POINTS} WHERE label IS NOT NULL)"
QUERIES = f"""(
    SELECT query_id, coalesce(k, 3) AS k, features FROM query_points
    WHERE len(features) = 6 AND {_FINITE} AND coalesce(k, 3) >= 1
)"""

_SQUARES = [
    f"(q.features[{i}] - p.features[{i}]) * (q.features[{i}] - p.features[{i}])"
    for i in range(1, 7)
]


def pairs_sql(
    queries: str,
    points: str,
    condition: str = "true",
    measure: str = " + ".join(_SQUARES),
) -> str:
    """Every query ``q`` with every point ``p`` that meets the condition, and their distance."""
    return f"""(
        SELECT q.query_id, q.k, p.point_id, p.label, {measure} AS distance
        FROM {queries} q, {points} p WHERE {condition}
    )"""


def nearest_distances_sql(candidates: str) -> str:
    """Each query's k smallest distinct distances, with the highest id at each."""
    return f"""(
        SELECT query_id, k, distance, max(point_id) AS point_id, arg_max(label, point_id) AS label,
            (row_number() OVER (PARTITION BY query_id ORDER BY distance))::INT AS place
        FROM {candidates} GROUP BY query_id, k, distance QUALIFY place <= k
    )"""


def _nearest_rows_sql(candidates: str) -> str:
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY distance, point_id))::INT AS place
        FROM {candidates} QUALIFY place <= k
    )"""


def vote_sql(neighbours: str) -> str:
    """The winning label of each query and k."""
    return f"""(
        SELECT query_id, k, label AS predicted_label, count(*)::INT AS votes,
            (sum(count(*)) OVER ballot)::INT AS voters, min(min(distance)) OVER ballot AS nearest_distance,
            max(max(distance)) OVER ballot AS radius
        FROM {neighbours} GROUP BY query_id, k, label
        WINDOW ballot AS (PARTITION BY query_id, k)
        QUALIFY row_number() OVER (PARTITION BY query_id, k ORDER BY count(*) DESC, label) = 1
    )"""


def _as_queries_sql(points: str, k: int = 3, condition: str = "true") -> str:
    return f"(SELECT point_id AS query_id, {k} AS k, features FROM {points} WHERE {condition})"


def _tokenize_sql(lines: str, first: int) -> str:
    return f"""(
        SELECT *, list_transform(tokens[{first}:{first + 5}], lambda t: {parse_decimal("t")}) AS numbers
        FROM (
            SELECT *, list_transform(string_split(line, ','), lambda t: trim(t, {WHITE_SPACE})) AS tokens
            FROM {lines} WHERE trim(line, {WHITE_SPACE}) <> ''
        )
    )"""


LABELLED_VECTOR_SCAN = f"""
SELECT line_id, data_file,
    CASE WHEN len(tokens) < 7 THEN 'short' WHEN list_count(numbers) < 6 THEN 'bad_number'
        WHEN tokens[7] = '' THEN 'no_label' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN numbers END AS features, CASE WHEN status = 'ok' THEN tokens[7] END AS label
FROM {_tokenize_sql("training_lines", 1)} WHERE NOT starts_with(line, 'feature_0')
"""

_PARAMETER_LINES = """(
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM (SELECT file_id, string_split(content, chr(10)) AS lines FROM parameter_files)
)"""
KNN_QUERY_SCAN = f"""
SELECT file_id, line_no,
    CASE WHEN len(tokens) < 7 THEN 'short'
        WHEN NOT regexp_full_match(tokens[1], '[+-]?[0-9]+') OR coalesce(try_cast(tokens[1] AS INT), 0) < 1
            THEN 'bad_k'
        WHEN list_count(numbers) < 6 THEN 'bad_number' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN try_cast(tokens[1] AS INT) END AS k,
    CASE WHEN status = 'ok' THEN numbers END AS features
FROM {_tokenize_sql(_PARAMETER_LINES, 2)}
"""

_FILE_QUERIES = f"(SELECT file_id AS query_id, * FROM ({KNN_QUERY_SCAN}) WHERE line_no = 1 AND status = 'ok')"
_FILE_POINTS = (
    f"(SELECT line_id AS point_id, * FROM ({LABELLED_VECTOR_SCAN}) WHERE status = 'ok')"
)

KNN_CLASSIFY_FILES = f"""
SELECT query_id AS file_id, predicted_label, votes, voters
FROM {vote_sql(nearest_distances_sql(pairs_sql(_FILE_QUERIES, _FILE_POINTS)))}
"""

_ONE_QUERY = "(SELECT 1 AS query_id, 3 AS k, [0.5, -1.2, 0.3, 0.1, 0.8, -0.5]::DOUBLE[] AS features)"
KNN_CLASSIFY_ONE_QUERY = f"""
SELECT predicted_label, votes, nearest_distance, radius, (SELECT count(*) FROM {_FILE_POINTS}) AS training_rows
FROM {vote_sql(nearest_distances_sql(pairs_sql(_ONE_QUERY, _FILE_POINTS)))}
"""

KNN_RADIUS_COUNTS = f"""
WITH asking AS (SELECT * FROM query_points WHERE len(features) = 6 AND {_FINITE})
SELECT query_id, label, count(label) AS point_count
FROM asking LEFT JOIN (SELECT * FROM {pairs_sql("asking", TRAINING)} WHERE distance <= 4) USING (query_id)
GROUP BY query_id, label
"""

KNN_CLASSIFY_PER_FILE = f"""
WITH points AS {_FILE_POINTS}, questions AS (
    SELECT struct_pack(data_file, file_id, training_rows) AS query_id, k, features
    FROM {_FILE_QUERIES}, (SELECT data_file, count(*) AS training_rows FROM points GROUP BY data_file)
)
SELECT query_id.data_file, query_id.file_id, predicted_label, votes, query_id.training_rows
FROM {vote_sql(nearest_distances_sql(pairs_sql("questions", "points", "q.query_id.data_file = p.data_file")))}
"""

KNN_NEIGHBOURS = f"""
SELECT query_id, place, point_id, label, distance FROM {nearest_distances_sql(pairs_sql(QUERIES, TRAINING))}
"""

KNN_CLASSIFY = f"""
SELECT query_id, k, predicted_label, votes, voters FROM {vote_sql(nearest_distances_sql(pairs_sql(QUERIES, TRAINING)))}
"""

KNN_CLASSIFY_BY_ROWS = f"""
SELECT query_id, label, count(*)::INT AS votes, count(*) / sum(count(*)) OVER (PARTITION BY query_id) AS share,
    min(distance) AS nearest_distance,
    row_number() OVER (PARTITION BY query_id ORDER BY count(*) DESC, label) = 1 AS is_predicted
FROM {_nearest_rows_sql(pairs_sql(QUERIES, TRAINING))} GROUP BY query_id, label
"""

_VARIANCES = ", ".join(
    f"CASE WHEN min(features[{i}]) OVER () < max(features[{i}]) OVER () THEN var_pop(features[{i}]) OVER () END"
    for i in range(1, 7)
)
_SCALED = " + ".join(
    f"coalesce({square} / p.variances[{i}], 0)"
    for i, square in enumerate(_SQUARES, start=1)
)
KNN_CLASSIFY_STANDARDIZED = f"""
WITH points AS (SELECT *, [{_VARIANCES}] AS variances FROM {TRAINING})
SELECT query_id, predicted_label, votes, radius
FROM {vote_sql(_nearest_rows_sql(pairs_sql(QUERIES, "points", measure=_SCALED)))}
"""

_UNLABELLED = _as_queries_sql(_POINTS, condition="label IS NULL")
_OTHER = "q.query_id <> p.point_id"

KNN_FILL_MISSING_LABELS = f"""
SELECT query_id AS point_id, predicted_label, votes, nearest_distance
FROM {vote_sql(nearest_distances_sql(pairs_sql(_UNLABELLED, TRAINING)))}
"""

_COMPARABLE = f"{_OTHER} AND p.label IS NOT NULL AND len(q.features) = len(p.features)"
_EMBEDDING_PAIRS = pairs_sql(
    _as_queries_sql("points"),
    "points",
    _COMPARABLE,
    squared_distance("q.features", "p.features"),
)
KNN_CLASSIFY_EMBEDDINGS = f"""
WITH points AS (
    SELECT * FROM (SELECT vec_id AS point_id, embedding::DOUBLE[] AS features, label FROM embeddings)
    WHERE len(features) > 0 AND {_FINITE}
)
SELECT point_id AS vec_id, label, predicted_label, votes, nearest_distance
FROM {vote_sql(nearest_distances_sql(_EMBEDDING_PAIRS))} JOIN points ON query_id = point_id
"""

_LEFT_OUT = f"""(
    SELECT point_id, label AS true_label, predicted_label, votes, voters, nearest_distance
    FROM {vote_sql(nearest_distances_sql(pairs_sql(_as_queries_sql(TRAINING), TRAINING, _OTHER)))}
    JOIN training_points ON query_id = point_id
)"""
KNN_LEAVE_ONE_OUT = f"""
SELECT true_label, predicted_label, count(*) AS point_count,
    count(*) / sum(count(*)) OVER (PARTITION BY true_label) AS share_of_true
FROM {_LEFT_OUT} GROUP BY true_label, predicted_label
"""

_OTHER_FOLD = "(q.query_id % 5 + 5) % 5 <> (p.point_id % 5 + 5) % 5"
KNN_CHOOSE_K = f"""
WITH ballots AS (
    SELECT query_id, choice AS k, label, distance
    FROM {nearest_distances_sql(pairs_sql(_as_queries_sql(TRAINING, 9), TRAINING, _OTHER_FOLD))}
    JOIN (VALUES (1), (3), (5), (7), (9)) choices (choice) ON place <= choice
)
SELECT *, correct / tested AS accuracy, row_number() OVER (ORDER BY correct DESC, k) = 1 AS is_best
FROM (
    SELECT k, count(*) AS tested, count(*) FILTER (predicted_label = label) AS correct
    FROM {vote_sql("ballots")} JOIN training_points ON query_id = point_id GROUP BY k
)
"""

KNN_GRAPH = f"""
SELECT query_id AS point_id, place, point_id AS neighbour_id, distance
FROM {_nearest_rows_sql(pairs_sql(_as_queries_sql(_POINTS), _POINTS, _OTHER))}
"""

MUTUAL_NEIGHBOUR_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED ({KNN_GRAPH}),
mutual AS MATERIALIZED (
    SELECT point_id, neighbour_id FROM links INTERSECT SELECT neighbour_id, point_id FROM links
),
reached (origin, point_id) AS (
    SELECT point_id, point_id FROM {_POINTS}
    UNION
    SELECT origin, neighbour_id FROM reached JOIN mutual USING (point_id) WHERE neighbour_id > origin
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT point_id, min(origin) AS cluster_id FROM reached GROUP BY point_id)
"""

KNN_ISOLATED_POINTS = f"""
SELECT (row_number() OVER (ORDER BY radius DESC, point_id))::INT AS place, *
FROM (SELECT point_id, distance AS radius FROM ({KNN_GRAPH}) WHERE place = 3) QUALIFY place <= 20
"""

KNN_LABEL_METRICS = f"""
SELECT *, correct / nullif(predicted, 0) AS "precision", correct / actual AS recall,
    2 * correct / (actual + predicted) AS f1
FROM (
    SELECT label, count(*) FILTER (true_label = label) AS actual,
        count(*) FILTER (predicted_label = label) AS predicted,
        count(*) FILTER (true_label = label AND predicted_label = label) AS correct
    FROM {_LEFT_OUT}, (SELECT DISTINCT label FROM {TRAINING}) GROUP BY label
)
"""

KNN_SUSPECT_LABELS = f"""
SELECT point_id, true_label AS label, predicted_label, nearest_distance
FROM {_LEFT_OUT} WHERE votes = 3 AND true_label <> predicted_label
"""

_CENTROID = (
    "["
    + ", ".join(f"avg(features[{i}]) OVER (PARTITION BY label)" for i in range(1, 7))
    + "]"
)
LABEL_COMPACTNESS = f"""
SELECT label, count(*) AS point_count, avg({squared_distance("features", "centroid")}) AS mean_distance,
    max({squared_distance("features", "centroid")}) AS max_distance
FROM (SELECT *, {_CENTROID} AS centroid FROM {TRAINING}) GROUP BY label
"""
