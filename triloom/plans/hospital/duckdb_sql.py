"""The hospital jobs' results in plain DuckDB SQL, written for clarity. The tests compare the two."""

from triloom.functions.duckdb_sql import (
    normalize_timestamp,
    parse_decimal,
    finite_or_null,
    time,
)
from triloom.sources.schemas import DATABASE_TABLES, HOSPITAL_TABLES, STORED_TABLE_NAMES

START = time("start_time")
STOP = time("stop_time")
DURATION = f"date_diff('second', {START}, {STOP})"
CLAIM = finite_or_null("total_claim_cost")
COVERAGE = finite_or_null("payer_coverage")
COST = finite_or_null("base_cost")
UNIQUE_ENCOUNTERS = "(SELECT DISTINCT ON (id) * FROM encounters)"

_NAME = "first_name || ' ' || last_name"
_SCREENED_ID = "regexp_matches(id, '^[0-9a-f]')"
_SCREENED_PROCEDURES = (
    "(SELECT * FROM patient_procedures WHERE regexp_matches(start_time, '^[0-9]{4}-'))"
)

_LINES = (
    r"(SELECT * REPLACE (regexp_replace(line, '\r\z', '') AS line) FROM export_lines)"
)
PLAIN_LINES = f"(SELECT *, string_split(line, ',') AS fields FROM {_LINES} WHERE line_no <> 1 AND line <> '')"
ACCEPTED = "(len(fields) = 14 AND fields[1] NOT IN ('', 'Id'))"

_FIELD = '("([^"]|"")*"|[^",]*)'
_QUOTED_LINES = rf"""(
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '{_FIELD},', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM (SELECT * REPLACE (regexp_replace(line, '^\x{{FEFF}}', '') AS line) FROM {_LINES})
    WHERE line <> '' AND regexp_full_match(line, '{_FIELD}(,{_FIELD})*')
)"""
_NAMED_LINES = f"""(
    SELECT body.*, head.fields AS names
    FROM {_QUOTED_LINES} body JOIN {_QUOTED_LINES} head USING (folder, file_name)
    WHERE head.line_no = 1 AND body.line_no > 1
)"""

TIMELINES = f"""(
    SELECT *,
        coalesce(gap_sec BETWEEN 0 AND 2592000, false) AS is_readmission,
        coalesce(next_gap_sec BETWEEN 0 AND 2592000, false) AS is_readmitted
    FROM (
        SELECT *,
            lag(id) OVER timeline AS previous_id, lag(payer) OVER timeline AS previous_payer,
            date_diff('second', lag(stopped) OVER timeline, started) AS gap_sec,
            date_diff('second', stopped, lead(started) OVER timeline) AS next_gap_sec
        FROM (SELECT *, {START} AS started, {STOP} AS stopped FROM {UNIQUE_ENCOUNTERS})
        WHERE patient IS NOT NULL AND started IS NOT NULL
        WINDOW timeline AS (PARTITION BY patient ORDER BY started, id)
    )
)"""


def _delivered_table_sql(table: str, extra: str = "", condition: str = "true") -> str:
    columns = [
        (
            parse_decimal(f"fields[{at}]")
            if field.dataType.typeName() == "double"
            else f"nullif(fields[{at}], '')"
        )
        + f' AS "{field.name}"'
        for at, field in enumerate(HOSPITAL_TABLES[table], start=1)
    ]
    return f"(SELECT {extra} {', '.join(columns)} FROM {PLAIN_LINES} WHERE folder = '{table}' AND {condition})"


def _field_by_header_sql(header: str) -> str:
    return f"nullif(fields[list_position(names, '{header}')], '')"


HOSPITAL_DATABASE_SETUP = (
    "WITH "
    + ", ".join(
        f"delivered_{table} AS MATERIALIZED {_delivered_table_sql(table)}"
        for table in HOSPITAL_TABLES
    )
    + " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{field.name}' AS column_name, {at} AS column_position,
            '{field.dataType.typeName()}' AS data_type, count(*) AS row_count,
            count("{field.name}") AS filled_count, count(DISTINCT "{field.name}") AS distinct_count
        FROM delivered_{table}
        """
        for table, schema in HOSPITAL_TABLES.items()
        for at, field in enumerate(schema, start=1)
    )
)

HOSPITAL_REPORT_BATCH = f"""
WITH pr AS {_delivered_table_sql("patient_procedures")}, en AS {_delivered_table_sql("encounters")},
    pay AS {_delivered_table_sql("payers")}, pa AS {_delivered_table_sql("patients")},
entries AS (
    SELECT 'longest' AS report, encounter AS encounter_id, {_NAME} AS patient_name,
        NULL::VARCHAR AS payer_name, {DURATION}::DOUBLE AS amount
    FROM pr LEFT JOIN pa ON pr.patient = pa.id WHERE {DURATION} IS NOT NULL
    UNION ALL
    SELECT 'costliest', encounter, {_NAME}, pay.name, base_cost
    FROM pr JOIN en ON pr.encounter = en.id
    LEFT JOIN pay ON en.payer = pay.id LEFT JOIN pa ON pr.patient = pa.id
    UNION ALL
    SELECT 'claims', en.id, NULL, pay.name, total_claim_cost
    FROM en LEFT JOIN pay ON en.payer = pay.id WHERE start_time LIKE '2022%'
)
SELECT report,
    row_number() OVER (
        PARTITION BY report ORDER BY amount DESC NULLS LAST, encounter_id, patient_name, payer_name
    ) AS place,
    encounter_id, patient_name, payer_name, amount
FROM entries QUALIFY report = 'claims' OR place <= 5
"""

HOSPITAL_SQL_ENTRY = f"""
SELECT e.organization AS organization_id, o.name AS organization_name, e.payer AS payer_id,
    p.name AS payer_name, count(*) AS encounter_count, count(DISTINCT patient) AS patient_count,
    coalesce(sum({CLAIM}), 0) AS claim_cost
FROM {UNIQUE_ENCOUNTERS} e
LEFT JOIN organizations o ON o.id = e.organization LEFT JOIN payers p ON p.id = e.payer
GROUP BY ALL
"""

DELIMITED_SCAN = (
    f"SELECT * FROM {_delivered_table_sql('patient_procedures', 'file_name,')}"
)

HEADERED_CSV_SCAN = f"""
SELECT file_name, {_field_by_header_sql("Id")} AS id, {_field_by_header_sql("FIRST")} AS first_name, {_field_by_header_sql("MIDDLE")} AS middle_name,
    {_field_by_header_sql("LAST")} AS last_name, {_field_by_header_sql("ADDRESS")} AS address, {_field_by_header_sql("FIPS")} AS fips,
    {_field_by_header_sql("ZIP")} AS zip, {parse_decimal(_field_by_header_sql("LAT"))} AS lat, {parse_decimal(_field_by_header_sql("LON"))} AS lon
FROM {_NAMED_LINES} WHERE folder = 'patients'
"""

ENCOUNTER_CLASS_SUMMARY = f"""
SELECT encounterclass, count(*) AS encounter_count, avg(claim) AS avg_cost,
    (row_number() OVER (ORDER BY count(*) DESC, encounterclass))::INT AS place
FROM (
    SELECT {_field_by_header_sql("ENCOUNTERCLASS")} AS encounterclass, {parse_decimal(_field_by_header_sql("TOTAL_CLAIM_COST"))} AS claim
    FROM {_NAMED_LINES} WHERE folder = 'encounters' AND list_contains(names, 'TOTAL_CLAIM_COST')
)
WHERE encounterclass IS NOT NULL GROUP BY encounterclass
"""

CSV_TYPE_INFERENCE = f"""
WITH cells AS (
    SELECT folder, file_name, line_no, generate_subscripts(fields, 1)::INT AS column_position,
        unnest(fields) AS cell
    FROM {_QUOTED_LINES}
)
SELECT folder, file_name, column_position, head.cell AS column_name,
    count(body.cell) AS value_count, count({parse_decimal("body.cell")}) AS number_count,
    CASE WHEN value_count = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(body.cell, ' *[+-]?[0-9]{{1,18}} *')) THEN 'bigint'
        WHEN number_count = value_count THEN 'double'
        WHEN bool_and(body.cell IN ('True', 'False')) THEN 'boolean'
        ELSE 'string' END AS inferred_type
FROM (SELECT * FROM cells WHERE line_no = 1) head
LEFT JOIN (SELECT * FROM cells WHERE line_no > 1 AND cell <> '') body
    USING (folder, file_name, column_position)
GROUP BY folder, file_name, column_position, head.cell
"""

EXPORT_FILE_AUDIT = rf"""
WITH lines AS (
    SELECT *, len(string_split(line, ',')) AS fields,
        max(regexp_replace(line, '^\x{{FEFF}}', '')) FILTER (line_no = 1)
            OVER (PARTITION BY folder, file_name) AS header_text
    FROM {_LINES} JOIN (
        VALUES ('payers', 7), ('patients', 20), ('organizations', 8), ('encounters', 14),
            ('patient_procedures', 9)
    ) widths (folder, declared) USING (folder)
)
SELECT folder, file_name,
    max(starts_with(line, chr(65279))) FILTER (line_no = 1) AS has_bom,
    (max(fields) FILTER (line_no = 1))::INT AS header_fields,
    count(*) FILTER (kind = 'empty') AS empty_lines, count(*) FILTER (kind = 'header') AS header_lines,
    count(*) FILTER (kind = 'short') AS short_lines, count(*) FILTER (kind = 'long') AS long_lines,
    count(*) FILTER (kind = 'good') AS good_lines
FROM (
    SELECT *, CASE WHEN line_no = 1 THEN NULL WHEN line = '' THEN 'empty' WHEN line = header_text THEN 'header'
        WHEN fields < declared THEN 'short' WHEN fields > declared THEN 'long' ELSE 'good' END AS kind
    FROM lines
)
GROUP BY folder, file_name
"""

_MERGED = "id, start_time, stop_time, patient, payer, encounterclass"
ENCOUNTER_DELIVERY_UPSERT = f"""
WITH latest AS (
    SELECT * FROM {_delivered_table_sql("encounters", "line_id,", ACCEPTED)}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
)
SELECT {_MERGED}, total_claim_cost, payer_coverage,
    CASE WHEN id IN (SELECT id FROM encounters) THEN 'updated' ELSE 'inserted' END AS origin
FROM latest
UNION ALL
SELECT {_MERGED}, {CLAIM}, {COVERAGE}, 'kept' FROM {UNIQUE_ENCOUNTERS} WHERE id NOT IN (SELECT id FROM latest)
"""

ENCOUNTER_VALIDATION = f"""
SELECT DISTINCT id AS encounter_id,
    CASE WHEN started_at IS NULL THEN 'bad_start'
        WHEN stop_time <> '' AND stopped_at IS NULL THEN 'bad_stop'
        WHEN stopped_at < started_at THEN 'backward'
        WHEN patient IS NULL OR patient NOT IN (SELECT id FROM patients) THEN 'unknown_patient'
        WHEN {CLAIM} IS NULL OR total_claim_cost < 0 THEN 'bad_cost'
        WHEN payer_coverage NOT BETWEEN 0 AND total_claim_cost THEN 'bad_coverage'
        ELSE 'ok' END AS status,
    started_at, stopped_at, count(*) OVER (PARTITION BY id) AS copies
FROM (SELECT *, {START} AS started_at, {STOP} AS stopped_at FROM encounters)
"""

HOSPITAL_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS link, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
        count(target_id) AS matched_rows, count({column}) - count(target_id) AS orphan_rows,
        count(DISTINCT {column}) FILTER (target_id IS NULL) AS orphan_values
    FROM {table} LEFT JOIN (SELECT DISTINCT id AS target_id FROM {target}) ON {column} = target_id
    """
    for table, column, target in [
        ("encounters", "patient", "patients"),
        ("encounters", "organization", "organizations"),
        ("encounters", "payer", "payers"),
        ("patient_procedures", "patient", "patients"),
        ("patient_procedures", "encounter", "encounters"),
    ]
)

_BY_DURATION = (
    "ORDER BY duration_sec DESC, patient_id, encounter_id, start_time, stop_time"
)
LONGEST_PROCEDURES = f"""
SELECT (row_number() OVER ({_BY_DURATION}))::INT AS place, *
FROM (
    SELECT patient AS patient_id, {_NAME} AS patient_name, encounter AS encounter_id, start_time, stop_time,
        {DURATION} AS duration_sec
    FROM patient_procedures LEFT JOIN patients ON patient = id
)
WHERE duration_sec IS NOT NULL QUALIFY place <= 5
"""

LONGEST_PROCEDURES_SCREENED = f"""
SELECT (row_number() OVER ({_BY_DURATION}))::INT AS place, *
FROM (
    SELECT patient AS patient_id, first_name, last_name, encounter AS encounter_id,
        {normalize_timestamp("start_time")} AS start_time, {normalize_timestamp("stop_time")} AS stop_time, {DURATION} AS duration_sec
    FROM {_SCREENED_PROCEDURES} LEFT JOIN patients ON patient = id AND {_SCREENED_ID}
)
WHERE duration_sec IS NOT NULL QUALIFY place <= 5
"""

_BY_COST = "ORDER BY procedure_cost DESC NULLS LAST, patient_id, encounter_id"
COSTLIEST_PROCEDURES = f"""
SELECT (row_number() OVER ({_BY_COST}))::INT AS place, *
FROM (
    SELECT pr.patient AS patient_id, {_NAME} AS patient_name, encounter AS encounter_id,
        pay.name AS payer_name, {COST} AS procedure_cost
    FROM patient_procedures pr JOIN encounters en ON pr.encounter = en.id
    LEFT JOIN payers pay ON en.payer = pay.id LEFT JOIN patients pa ON pr.patient = pa.id
)
QUALIFY place <= 5
"""

COSTLIEST_PROCEDURES_SCREENED = f"""
SELECT (row_number() OVER ({_BY_COST}))::INT AS place, *
FROM (
    SELECT {COST} AS procedure_cost, pr.patient AS patient_id, first_name, last_name,
        pay.name AS payer_name, encounter AS encounter_id
    FROM {_SCREENED_PROCEDURES} pr
    JOIN (SELECT * FROM encounters WHERE {_SCREENED_ID}) en ON pr.encounter = en.id
    LEFT JOIN (SELECT * FROM payers WHERE {_SCREENED_ID}) pay ON en.payer = pay.id
    LEFT JOIN (SELECT * FROM patients WHERE {_SCREENED_ID}) pa ON pr.patient = pa.id
)
QUALIFY place <= 5
"""


def _claims_sql(screen: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {CLAIM} DESC NULLS LAST, en.id) AS place,
        pay.name AS payer_organization, {COVERAGE} AS payer_coverage, en.id AS encounter_id,
        {CLAIM} AS total_claim_cost
    FROM (SELECT * FROM encounters WHERE {screen}) en
    LEFT JOIN (SELECT * FROM payers WHERE {screen}) pay ON en.payer = pay.id
    WHERE start_time LIKE '2022%'
    """


PAYER_CLAIMS_FOR_YEAR = _claims_sql("true")
PAYER_CLAIMS_SCREENED = _claims_sql(_SCREENED_ID)

REPORT_VARIANT_DIFF = f"""
SELECT start_year, count(*) AS plain_rows, count(*) FILTER (fate = 'same') AS same_rows,
    count(*) FILTER (fate = 'dropped') AS dropped_rows, count(*) FILTER (fate = 'renamed') AS renamed_rows,
    coalesce(sum({CLAIM}) FILTER (fate = 'dropped'), 0) AS dropped_claim_cost
FROM (
    SELECT start_time[1:4]::INT AS start_year, total_claim_cost,
        CASE WHEN NOT {_SCREENED_ID} THEN 'dropped'
            WHEN payer IN (SELECT id FROM payers WHERE name IS NOT NULL AND NOT {_SCREENED_ID}) THEN 'renamed'
            ELSE 'same' END AS fate
    FROM encounters WHERE regexp_matches(start_time, '^[0-9]{{4}}')
)
GROUP BY start_year
"""

ENCOUNTERS_PER_YEAR = f"""
SELECT year({START})::INT AS start_year, count(DISTINCT id) AS encounter_count FROM encounters GROUP BY ALL
"""

CLASS_SHARE_BY_YEAR = f"""
SELECT *, 100 * encounter_count / sum(encounter_count) OVER (PARTITION BY start_year) AS pct
FROM (
    SELECT year({START})::INT AS start_year, encounterclass, count(DISTINCT id) AS encounter_count
    FROM encounters GROUP BY ALL
)
WHERE start_year IS NOT NULL
"""

LONG_STAY_SHARE = f"""
SELECT *, 100 * encounter_count / sum(encounter_count) OVER () AS pct
FROM (
    SELECT CASE WHEN {DURATION} > 86400 THEN 'over_24h' ELSE 'up_to_24h' END AS bucket,
        count(DISTINCT id) AS encounter_count
    FROM encounters WHERE {DURATION} IS NOT NULL GROUP BY ALL
)
"""

PATIENTS_PER_QUARTER = f"""
SELECT year({START})::INT AS start_year, quarter({START})::INT AS start_quarter,
    count(DISTINCT patient) AS patient_count
FROM encounters WHERE patient IS NOT NULL AND {START} IS NOT NULL GROUP BY ALL
"""

ZERO_COVERAGE_SHARE = """
SELECT count(DISTINCT id) FILTER (payer_coverage = 0) AS zero_coverage, count(DISTINCT id) AS encounter_count,
    100 * zero_coverage / nullif(encounter_count, 0) AS pct
FROM encounters
"""

AVG_CLAIM_BY_PAYER = f"""
SELECT payer AS payer_id, name AS payer_name, count(*) AS encounter_count, avg({CLAIM}) AS avg_claim_cost
FROM {UNIQUE_ENCOUNTERS} LEFT JOIN payers ON payer = payers.id GROUP BY ALL
"""

PAYER_COVERAGE_ROLLUP = f"""
SELECT grain, payer AS payer_id, start_year, name AS payer_name, encounter_count, claim_cost, covered_cost,
    100 * covered_cost / nullif(claim_cost, 0) AS covered_pct
FROM (
    SELECT CASE grouping(payer, start_year) WHEN 0 THEN 'payer_year' WHEN 1 THEN 'payer' ELSE 'all' END AS grain,
        payer, start_year, count(*) AS encounter_count, sum(total_claim_cost) AS claim_cost,
        sum(payer_coverage) AS covered_cost
    FROM (SELECT *, year({START})::INT AS start_year FROM {UNIQUE_ENCOUNTERS})
    WHERE start_year IS NOT NULL AND isfinite(total_claim_cost) AND isfinite(payer_coverage)
    GROUP BY ROLLUP (payer, start_year) HAVING count(*) > 0
) LEFT JOIN payers ON payer = id
"""

CLAIM_RECONCILIATION = f"""
SELECT *, base_encounter_cost + procedure_cost - total_claim_cost AS shortfall
FROM (
    SELECT id AS encounter_id, base_encounter_cost, count(encounter) AS procedure_count,
        coalesce(sum({COST}), 0) AS procedure_cost, total_claim_cost
    FROM {UNIQUE_ENCOUNTERS} LEFT JOIN patient_procedures ON encounter = id
    WHERE isfinite(base_encounter_cost) AND isfinite(total_claim_cost) GROUP BY ALL
)
WHERE shortfall > 0.005
"""

PROCEDURE_DURATIONS = f"""
SELECT patient AS patient_id, encounter AS encounter_id, code, {normalize_timestamp("start_time")} AS start_clean,
    {normalize_timestamp("stop_time")} AS stop_clean, {DURATION} AS duration_sec
FROM patient_procedures
"""

_KINDS = f"""(
    SELECT code, description, count(*) AS times, avg({COST}) AS avg_base_cost
    FROM patient_procedures GROUP BY ALL
)"""
MOST_FREQUENT_PROCEDURES = f"""
SELECT (row_number() OVER (ORDER BY times DESC, code, description))::INT AS place, *
FROM {_KINDS} QUALIFY place <= 10
"""

HIGHEST_AVG_COST_PROCEDURES = f"""
SELECT (row_number() OVER (ORDER BY round(avg_base_cost, 6) DESC, code, description))::INT AS place, *
FROM {_KINDS} WHERE avg_base_cost IS NOT NULL QUALIFY place <= 10
"""

COSTLIEST_PROCEDURES_PER_PAYER = f"""
SELECT payer AS payer_id, start_year,
    (row_number() OVER (
        PARTITION BY payer, start_year ORDER BY base_cost DESC, encounter, patient, code
    ))::INT AS place,
    name AS payer_name, encounter AS encounter_id, patient AS patient_id, code, base_cost AS procedure_cost
FROM patient_procedures
JOIN (SELECT DISTINCT id AS encounter, payer, year({START})::INT AS start_year FROM encounters)
    USING (encounter)
LEFT JOIN payers ON payer = id
WHERE isfinite(base_cost) AND start_year IS NOT NULL QUALIFY place <= 5
"""

PROCEDURE_COST_OUTLIERS = """
SELECT *, CASE WHEN base_cost < q1 - 1.5 * (q3 - q1) - 1e-6 THEN 'low'
    WHEN base_cost > q3 + 1.5 * (q3 - q1) + 1e-6 THEN 'high' END AS side
FROM (
    SELECT code, patient AS patient_id, encounter AS encounter_id, base_cost,
        quantile_cont(base_cost, 0.25) OVER (PARTITION BY code) AS q1,
        quantile_cont(base_cost, 0.75) OVER (PARTITION BY code) AS q3
    FROM patient_procedures WHERE code IS NOT NULL AND isfinite(base_cost)
)
WHERE side IS NOT NULL
"""

PROCEDURE_DETAIL_TABLE = f"""
SELECT pr.patient AS patient_id, {_NAME} AS patient_name, encounter AS encounter_id, encounterclass,
    pay.name AS payer_name, org.name AS organization_name, pr.code, {COST} AS procedure_cost,
    year({time("pr.start_time")})::INT AS start_year
FROM patient_procedures pr JOIN {UNIQUE_ENCOUNTERS} en ON pr.encounter = en.id
LEFT JOIN payers pay ON en.payer = pay.id LEFT JOIN organizations org ON en.organization = org.id
LEFT JOIN patients pa ON pr.patient = pa.id
"""

READMITTED_PATIENTS = f"""
SELECT count(DISTINCT patient) FILTER (is_readmission) AS readmitted_patients,
    count(*) FILTER (is_readmission) AS readmissions, count(DISTINCT patient) AS patient_count
FROM {TIMELINES}
"""

TOP_READMITTED_PATIENTS = f"""
SELECT (row_number() OVER (ORDER BY readmissions DESC, patient))::INT AS place, patient AS patient_id,
    {_NAME} AS patient_name, readmissions
FROM (SELECT patient, count(*) AS readmissions FROM {TIMELINES} WHERE is_readmission GROUP BY patient)
LEFT JOIN patients ON patient = id QUALIFY place <= 10
"""

READMISSION_RATE_BY_ORGANIZATION = f"""
SELECT organization AS organization_id, encounterclass, name AS organization_name, count(*) AS discharges,
    count(*) FILTER (is_readmitted) AS readmitted, 100 * readmitted / discharges AS rate_pct
FROM {TIMELINES} LEFT JOIN organizations ON organization = organizations.id
WHERE stopped IS NOT NULL GROUP BY organization, encounterclass, name
"""

CARE_EPISODES = f"""
SELECT patient AS patient_id, episode_no, first(id ORDER BY started, id) AS first_encounter_id,
    count(*) AS encounter_count, date_diff('second', min(started), max(started)) AS span_sec,
    coalesce(sum({CLAIM}), 0) AS claim_cost
FROM (
    SELECT *, count(*) FILTER (NOT is_readmission) OVER (PARTITION BY patient ORDER BY started, id) AS episode_no
    FROM {TIMELINES}
)
GROUP BY patient, episode_no
"""

PATIENT_CARE_SUMMARY = f"""
SELECT id AS patient_id, {_NAME} AS patient_name, coalesce(visits, 0) AS encounter_count,
    coalesce(insurers, 0) AS payer_count, coalesce(claimed, 0) AS claim_cost,
    coalesce(covered, 0) AS covered_cost, coalesce(items, 0) AS procedure_count,
    coalesce(itemized, 0) AS procedure_cost, first_seen, last_seen
FROM patients
LEFT JOIN (
    SELECT patient AS id, count(*) AS visits, count(DISTINCT payer) AS insurers, sum({CLAIM}) AS claimed,
        sum({COVERAGE}) AS covered, min({START})::DATE AS first_seen, max({START})::DATE AS last_seen
    FROM {UNIQUE_ENCOUNTERS} GROUP BY patient
) USING (id)
LEFT JOIN (
    SELECT patient AS id, count(*) AS items, sum({COST}) AS itemized FROM patient_procedures GROUP BY patient
) USING (id)
"""

_LOCATED = "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
NEAREST_ORGANIZATIONS = f"""
SELECT patient_id,
    (row_number() OVER (PARTITION BY patient_id ORDER BY distance_km, organization_id))::INT AS place,
    organization_id, distance_km, coalesce(visits, 0) AS encounter_count
FROM (
    SELECT p.id AS patient_id, o.id AS organization_id, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(o.lat - p.lat) / 2) ** 2
        + cos(radians(p.lat)) * cos(radians(o.lat)) * sin(radians(o.lon - p.lon) / 2) ** 2
    ))) AS distance_km
    FROM (SELECT * FROM patients WHERE {_LOCATED}) p, (SELECT * FROM organizations WHERE {_LOCATED}) o
)
LEFT JOIN (SELECT patient, organization, count(DISTINCT id) AS visits FROM encounters GROUP BY ALL)
    ON patient = patient_id AND organization = organization_id
QUALIFY place <= 3
"""

OVERLAPPING_STAYS = f"""
WITH stays AS MATERIALIZED {TIMELINES}
SELECT later.id AS encounter_id, later.patient AS patient_id, earlier.id AS previous_encounter_id,
    greatest(0, date_diff('second', later.started, least(later.stopped, earlier.stopped))) AS overlap_sec,
    later.organization = earlier.organization AS same_organization
FROM stays later JOIN stays earlier USING (patient)
WHERE (earlier.started, earlier.id) < (later.started, later.id) AND earlier.stopped > later.started
QUALIFY row_number() OVER (PARTITION BY later.id ORDER BY earlier.stopped DESC, earlier.id DESC) = 1
"""

PAYER_SWITCHES = f"""
SELECT previous_payer AS from_payer_id, payer AS to_payer_id, count(*) AS switches,
    count(DISTINCT patient) AS patient_count
FROM {TIMELINES} WHERE previous_payer <> payer GROUP BY ALL
"""

PROCEDURE_ENCOUNTER_AUDIT = f"""
SELECT organization AS organization_id, count(*) AS procedure_count,
    count(*) FILTER (pr.patient <> en.patient) AS other_patient,
    count(*) FILTER ({time("pr.start_time")} < {time("en.start_time")}) AS before_encounter,
    count(*) FILTER ({time("pr.start_time")} > {time("en.stop_time")}) AS after_encounter
FROM patient_procedures pr JOIN {UNIQUE_ENCOUNTERS} en ON encounter = id GROUP BY organization
"""

LENGTH_OF_STAY_BY_CLASS = f"""
SELECT encounterclass, count(*) AS encounter_count, quantile_cont(stay, 0.25) AS q1_hours,
    quantile_cont(stay, 0.5) AS median_hours, quantile_cont(stay, 0.75) AS q3_hours,
    quantile_cont(stay, 0.95) AS p95_hours
FROM (SELECT encounterclass, {DURATION} / 3600 AS stay FROM {UNIQUE_ENCOUNTERS})
WHERE stay >= 0 GROUP BY encounterclass
"""

MIDNIGHT_CENSUS = f"""
WITH stays AS MATERIALIZED (
    SELECT organization, {START}::DATE AS first_day, {STOP}::DATE AS last_day
    FROM {UNIQUE_ENCOUNTERS} WHERE {START} <= {STOP} OR {START} IS NOT NULL AND coalesce(stop_time, '') = ''
), calendar AS (
    SELECT organization AS organization_id, unnest(generate_series(
        min(first_day), (SELECT max(coalesce(last_day, first_day)) FROM stays), INTERVAL 1 DAY
    ))::DATE AS "day"
    FROM stays GROUP BY organization
)
SELECT organization_id, "day", count(*) FILTER (first_day = "day") AS admissions,
    count(*) FILTER (last_day = "day") AS discharges,
    count(*) FILTER (last_day > "day" OR last_day IS NULL) AS open_at_midnight
FROM calendar JOIN stays ON organization IS NOT DISTINCT FROM organization_id AND "day" >= first_day
GROUP BY organization_id, "day"
"""


def _refreshed_table_sql(table: str) -> str:
    stored = []
    delivered = []
    folder = STORED_TABLE_NAMES[table]
    for old, new in zip(HOSPITAL_TABLES[folder], DATABASE_TABLES[table], strict=True):
        is_amount = new.dataType.typeName() == "double"
        stored.append(
            f'{finite_or_null(old.name) if is_amount else old.name} AS "{new.name}"'
        )
        delivered.append(
            parse_decimal(_field_by_header_sql(new.name))
            if is_amount
            else _field_by_header_sql(new.name)
        )
    keyed = table != "procedures"
    return f"""(
        SELECT * FROM (
            SELECT {", ".join(stored)}, NULL AS line_id FROM {folder}
            UNION ALL
            SELECT {", ".join(delivered)}, line_id FROM fitting
            WHERE folder = '{folder}' AND {_field_by_header_sql("id") if keyed else "line"} IS NOT NULL
        )
        {"QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC NULLS LAST) = 1" if keyed else ""}
    )"""


HOSPITAL_DB_REFRESH = (
    f"""
    WITH fitting AS MATERIALIZED (
        SELECT body.*, list_transform(
            head.fields, lambda f: lower(f) || CASE WHEN lower(f) IN ('start', 'stop') THEN '_time' ELSE '' END
        ) AS names
        FROM {_QUOTED_LINES} body JOIN {_QUOTED_LINES} head USING (folder, file_name)
        WHERE head.line_no = 1 AND body.line <> head.line AND len(body.fields) = len(head.fields)
    ), """
    + ", ".join(
        f"current_{table} AS MATERIALIZED {_refreshed_table_sql(table)}"
        for table in DATABASE_TABLES
    )
    + " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
            count("{name}") AS filled_count, count(DISTINCT "{name}") AS distinct_count
        FROM current_{table}
        """ for table, schema in DATABASE_TABLES.items() for name in schema.names)
)

DIAGNOSIS_BURDEN = rf"""
SELECT reasoncode,
    CASE WHEN born <= seen THEN (strftime(seen, '%Y%m%d')::INT - strftime(born, '%Y%m%d')::INT) // 100000 * 10 END
        AS age_band,
    gender, count(*) AS encounter_count, count(DISTINCT patient) AS patient_count,
    coalesce(sum({CLAIM}), 0) AS claim_cost, coalesce(sum({COVERAGE}), 0) AS covered_cost
FROM (
    SELECT en.*, gender, {START}::DATE AS seen,
        CASE WHEN regexp_full_match(birthdate, '\d\d\d\d-\d\d-\d\d') THEN try_cast(birthdate AS DATE) END AS born
    FROM {UNIQUE_ENCOUNTERS} en LEFT JOIN patients pa ON patient = pa.id WHERE reasoncode IS NOT NULL
)
GROUP BY ALL
"""

PATIENT_COHORT_RETENTION = f"""
WITH visits AS (
    SELECT patient, started, date_trunc('quarter', min(started) OVER (PARTITION BY patient)) AS joined
    FROM (SELECT patient, {START} AS started FROM encounters) WHERE patient IS NOT NULL AND started IS NOT NULL
)
SELECT strftime(joined, '%Y-Q') || quarter(joined) AS cohort,
    (4 * (year(started) - year(joined)) + quarter(started) - quarter(joined))::INT AS quarters_since, cohort_size,
    count(DISTINCT patient) AS active_patients, 100.0::DOUBLE * count(DISTINCT patient) / cohort_size AS retained_pct
FROM visits JOIN (SELECT joined, count(DISTINCT patient) AS cohort_size FROM visits GROUP BY joined) USING (joined)
GROUP BY cohort, quarters_since, cohort_size
"""

PROCEDURE_BUNDLES = """
WITH RECURSIVE items AS MATERIALIZED (
    SELECT DISTINCT encounter, code FROM patient_procedures WHERE encounter IS NOT NULL AND code IS NOT NULL
), singles AS MATERIALIZED (
    SELECT code, list(encounter) AS baskets, (SELECT count(DISTINCT encounter) FROM items) AS total
    FROM items GROUP BY code HAVING count(*) >= 5
), bundles AS (
    SELECT [code] AS codes, baskets, len(baskets) / total AS by_chance, total FROM singles
    UNION ALL
    SELECT list_append(codes, code), list_intersect(b.baskets, s.baskets) AS common,
        by_chance * len(s.baskets) / s.total, s.total
    FROM bundles b JOIN singles s ON code > codes[-1] WHERE len(common) >= greatest(5, s.total / 1000)
)
SELECT row_number() OVER (ORDER BY len(baskets) DESC, codes) AS place, codes, len(baskets) AS encounter_count,
    len(baskets) / total / by_chance AS lift
FROM bundles WHERE len(codes) > 1
"""
