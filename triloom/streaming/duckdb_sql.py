"""DuckDB reference queries that tests compare with each stream's result after all input is processed."""

from triloom.functions.duckdb_sql import WHITE_SPACE, parse_decimal
from triloom.plans.hospital.duckdb_sql import (
    ACCEPTED,
    CLAIM,
    COST,
    COVERAGE,
    PLAIN_LINES,
    START,
    TIMELINES,
    UNIQUE_ENCOUNTERS,
)
from triloom.plans.points.duckdb_sql import (
    QUERIES,
    TRAINING,
    nearest_distances_sql,
    pairs_sql,
    vote_sql,
)
from triloom.plans.sweeps.duckdb_sql import ELAPSED, SUCCEEDED

STREAM_ENCOUNTER_INGEST = f"""
SELECT file_name, count(*) FILTER ({ACCEPTED}) AS accepted_lines,
    count(*) FILTER (NOT {ACCEPTED}) AS quarantined_lines,
    coalesce(sum({parse_decimal("fields[11]")}) FILTER ({ACCEPTED}), 0) AS claim_cost
FROM {PLAIN_LINES} WHERE folder = 'encounters' GROUP BY file_name
"""

STREAM_CLASS_SUMMARY = f"""
SELECT encounterclass, count(*) AS encounter_count, avg({CLAIM}) AS avg_cost
FROM encounters WHERE encounterclass IS NOT NULL GROUP BY encounterclass
"""

STREAM_PAYER_MONTHLY_CLAIMS = f"""
SELECT strftime({START}, '%Y-%m') AS start_month, payer AS payer_id, name AS payer_name,
    count(*) AS encounter_count, coalesce(sum({CLAIM}), 0) AS claim_cost,
    coalesce(sum({COVERAGE}), 0) AS covered_cost
FROM {UNIQUE_ENCOUNTERS} LEFT JOIN payers ON payer = payers.id WHERE {START} IS NOT NULL GROUP BY ALL
"""

STREAM_PROCEDURE_PAYER_COSTS = f"""
SELECT payer AS payer_id, name AS payer_name, count(*) AS procedure_count, sum({COST}) AS total_cost,
    max({COST}) AS max_cost
FROM patient_procedures JOIN {UNIQUE_ENCOUNTERS} en ON encounter = en.id
LEFT JOIN payers ON payer = payers.id GROUP BY ALL
"""

STREAM_READMISSION_ALERTS = f"""
SELECT id AS encounter_id, patient AS patient_id, previous_id AS previous_encounter_id, gap_sec
FROM {TIMELINES} WHERE is_readmission
"""

_PREDICTIONS = vote_sql(nearest_distances_sql(pairs_sql(QUERIES, TRAINING)))

STREAM_KNN_SCORING = f"""
SELECT query_id,
    CASE WHEN query_id IN (SELECT query_id FROM {QUERIES}) THEN 'ok' ELSE 'rejected' END AS status,
    predicted_label
FROM query_points LEFT JOIN {_PREDICTIONS} USING (query_id)
"""

STREAM_KNN_REFRESH = (
    f"SELECT query_id, predicted_label, votes, radius FROM {_PREDICTIONS}"
)

STREAM_RUN_MONITOR = f"""
SELECT data_size, count(*) AS launches, count(*) FILTER ({SUCCEEDED}) AS successes, avg(spent) AS avg_time,
    stddev_samp(spent) AS std_time,
    first(log_id ORDER BY spent, log_id) FILTER (spent IS NOT NULL) AS best_log_id,
    count(DISTINCT nullif(trim(output_text, {WHITE_SPACE}), '')) FILTER ({SUCCEEDED}) AS different_outputs
FROM (SELECT *, CASE WHEN {SUCCEEDED} THEN {ELAPSED} END AS spent FROM job_logs) GROUP BY data_size
"""
