"""The sweep jobs' results in plain DuckDB SQL, written for clarity. The tests compare the two."""

from triloom.functions.duckdb_sql import WHITE_SPACE, finite_or_null

SUCCEEDED = "(exit_code = 0 AND marker_found IS TRUE)"
ELAPSED = finite_or_null("elapsed_sec")

_TIME = "execution_time_sec"
_TIMED = f"(SELECT * FROM sweep_runs WHERE success AND isfinite({_TIME}))"
_FACTORS = ("data_size", "block_size", "num_mappers", "num_reducers")
_RUN = f"test_id, {', '.join(_FACTORS)}, {_TIME}"
_BLOCK_LABEL = """
    CASE block_size_bytes WHEN 67108864 THEN '64MB' WHEN 134217728 THEN '128MB' WHEN 268435456 THEN '256MB' END
"""


def _factor_levels_sql(runs: str) -> str:
    long_form = [
        f"SELECT '{name}' AS factor, {name}::VARCHAR AS factor_level, * FROM {runs}"
        for name in _FACTORS
    ]
    return f"({' UNION ALL '.join(long_form)})"


def _count(caption: str) -> str:
    return f"try_cast(regexp_extract(stderr, '{caption}=([0-9]+)', 1) AS BIGINT)"


def _task_milliseconds_sql(tasks: str) -> str:
    wanted = f"contains(l, 'Total time spent by all {tasks}') AND regexp_matches(l, '= *[0-9]')"
    line = f"list_filter(string_split(stderr, chr(10)), lambda l: {wanted})[-1]"
    return f"coalesce(try_cast(regexp_extract({line}, '= *([0-9]+)', 1) AS BIGINT), 0)"


def _duration_label_sql(seconds: str) -> str:
    rest = f"coalesce(try_cast({seconds}::VARCHAR AS DECIMAL(35, 15)) % 60, {seconds} % 60)"
    return f"""
        CASE WHEN {seconds} < 60 THEN printf('%.2fs', round_even({seconds}, 2))
            ELSE printf('%.0fm %.2fs', floor({seconds} / 60), round_even({rest}, 2)) END
    """


RUN_RESULTS_PUBLISH = f"""
SELECT log_id, test_id, data_file, data_size, {_BLOCK_LABEL} AS block_size, block_size_bytes, num_mappers,
    num_reducers, {SUCCEEDED} AS success, round_even({ELAPSED}, 2) AS {_TIME},
    {_task_milliseconds_sql("maps")} AS map_time_ms, {_task_milliseconds_sql("reduces")} AS reduce_time_ms,
    CASE WHEN NOT {SUCCEEDED} THEN nullif(right(stderr, 500), '') END AS error
FROM job_logs
"""

RUN_THROUGHPUT_REPORT = f"""
SELECT log_id, data_file, CASE WHEN regexp_full_match(token, '[0-9]{{1,18}}') THEN token::BIGINT END AS records,
    bytes AS file_size,
    CASE WHEN bytes < 1024 THEN bytes || 'B' WHEN bytes < 1048576 THEN printf('%.2fKB', bytes / 1024)
        ELSE printf('%.2fMB', bytes / 1048576) END AS file_size_str,
    (block_size_bytes // 1048576) || 'MB' AS block_size, num_reducers,
    coalesce({_count("Launched map tasks")}, 0) AS num_mappers, round_even(spent, 2) AS execution_time,
    {_duration_label_sql("spent")} AS execution_time_str, exit_code = 0 AS success,
    CASE WHEN exit_code = 0 THEN trim(output_text, {WHITE_SPACE}) END AS result,
    coalesce({_count("Bytes Read")}, 0) AS bytes_read, coalesce({_count("Bytes Written")}, 0) AS bytes_written,
    CASE WHEN spent > 0 THEN round_even(records / spent, 2) ELSE 0 END AS throughput_records_per_sec,
    CASE WHEN spent > 0 THEN round_even(bytes / 1048576 / spent, 4) ELSE 0 END AS throughput_mb_per_sec
FROM (
    SELECT *, coalesce(file_size, 0) AS bytes, coalesce({ELAPSED}, 0) AS spent,
        replace(split_part(data_file, '_', 3), '.csv', '') AS token
    FROM job_logs
)
"""

FACTOR_IMPACT = f"""
SELECT *, 100 * range_sec / nullif(sum(range_sec) OVER (), 0) AS share_pct
FROM (
    SELECT factor, count(*) AS levels, max(mean) - min(mean) AS range_sec
    FROM (SELECT factor, factor_level, avg({_TIME}) AS mean FROM {_factor_levels_sql(_TIMED)} GROUP BY ALL)
    GROUP BY factor
)
"""

RUN_FINDINGS_REPORT = f"""
SELECT *, (SELECT count(*) FROM {_TIMED}) AS runs,
    (SELECT max({_TIME}) / nullif(min({_TIME}), 0) FROM {_TIMED}) AS speedup,
    (SELECT factor FROM ({FACTOR_IMPACT}) ORDER BY round(range_sec, 9) DESC, factor LIMIT 1) AS top_factor
FROM (
    (SELECT 'best' AS finding, {_RUN} FROM {_TIMED} ORDER BY {_TIME}, test_id LIMIT 1)
    UNION ALL
    (SELECT 'worst', {_RUN} FROM {_TIMED} ORDER BY {_TIME} DESC, test_id LIMIT 1)
)
"""

_SETTINGS = "test_id, data_size, block_size_bytes, num_mappers, num_reducers"
RUN_HISTORY_MERGE = f"""
SELECT {_SETTINGS}, {SUCCEEDED} AS success, round_even({ELAPSED}, 2) AS {_TIME},
    CASE WHEN test_id IN (SELECT test_id FROM sweep_runs) THEN 'updated' ELSE 'inserted' END AS origin,
    count(*) OVER (PARTITION BY test_id) AS launches
FROM job_logs QUALIFY log_id = max(log_id) OVER (PARTITION BY test_id)
UNION ALL
SELECT {_SETTINGS}, success, {finite_or_null(_TIME)}, 'kept', 0
FROM sweep_runs WHERE test_id NOT IN (SELECT test_id FROM job_logs)
"""

RUN_REPORT_LABELS = f"""
SELECT test_id, floor(data_size / 1000)::BIGINT || 'K' AS size_short, format('{{:,}}', data_size) AS size_grouped,
    {_BLOCK_LABEL} AS block_label, 'M:' || num_mappers || ', R:' || num_reducers AS config_label,
    {_duration_label_sql(finite_or_null(_TIME))} AS time_label
FROM sweep_runs
"""

JOB_LOG_COUNTERS = f"""
SELECT log_id, coalesce({_count("Launched map tasks")}, 0) AS map_tasks,
    coalesce({_count("Launched reduce tasks")}, 0) AS reduce_tasks,
    coalesce({_count("Bytes Read")}, 0) AS bytes_read, coalesce({_count("Bytes Written")}, 0) AS bytes_written,
    {_task_milliseconds_sql("maps")} AS map_time_ms, {_task_milliseconds_sql("reduces")} AS reduce_time_ms
FROM job_logs
"""

RUN_FAILURE_CAUSES = f"""
SELECT CASE exit_code WHEN -1 THEN 'timeout' WHEN 0 THEN 'no_marker' ELSE coalesce(
        list_filter(words, lambda w: ends_with(w, 'Exception') OR ends_with(w, 'Error'))[1], 'unknown'
    ) END AS cause,
    count(*) AS launches, count(DISTINCT test_id) AS tests, coalesce(sum({ELAPSED}), 0) AS wasted_sec,
    min(log_id) AS first_log_id
FROM (SELECT *, regexp_extract_all(stderr, '[A-Za-z0-9._]+') AS words FROM job_logs WHERE NOT {SUCCEEDED})
GROUP BY 1
"""

RUN_SETTINGS_CHECK = f"""
SELECT num_mappers, num_reducers, count(*) AS launches, count(*) FILTER (has_both) AS measured,
    count(*) FILTER (has_both AND maps = num_mappers) AS mappers_matched,
    count(*) FILTER (has_both AND reduces = num_reducers) AS reducers_matched,
    avg(maps) FILTER (has_both) AS avg_map_tasks, avg(reduces) FILTER (has_both) AS avg_reduce_tasks
FROM (
    SELECT *, {_count("Launched map tasks")} AS maps, {_count("Launched reduce tasks")} AS reduces,
        maps IS NOT NULL AND reduces IS NOT NULL AS has_both
    FROM job_logs WHERE exit_code = 0
)
GROUP BY num_mappers, num_reducers
"""

RUN_STATUS_COUNTS = """
SELECT data_size, count(*) AS total_runs, count(*) FILTER (success) AS successful_runs,
    count(*) FILTER (NOT success) AS failed_runs
FROM sweep_runs GROUP BY ROLLUP (data_size)
"""

FACTOR_STATS = f"""
SELECT factor, factor_level, count(*) AS runs, round(avg({_TIME}), 2) AS avg_time,
    round(min({_TIME}), 2) AS min_time, round(max({_TIME}), 2) AS max_time,
    round(stddev_samp({_TIME}), 2) AS std_time
FROM {_factor_levels_sql(_TIMED)} GROUP BY factor, factor_level
"""

TWO_FACTOR_MEANS = f"""
SELECT factor, factor_level::BIGINT AS factor_level, num_reducers, count(*) AS runs, avg({_TIME}) AS avg_time
FROM {_factor_levels_sql(_TIMED)} WHERE factor IN ('num_mappers', 'data_size') GROUP BY ALL
"""


def _cell(condition: str, name: str) -> str:
    return f"round(avg({_TIME}) FILTER ({condition}), 2) AS {name}"


_GRID = (2, 4, 8)
_REDUCER_CELLS = [_cell(f"num_reducers = {r}", f"reducers_{r}") for r in _GRID]
PIVOT_MEAN = f"""
SELECT num_mappers, {", ".join(_REDUCER_CELLS)}, {_cell(f"num_reducers NOT IN {_GRID}", "reducers_other")}
FROM {_TIMED} GROUP BY num_mappers
"""

_PAIR_CELLS = [
    _cell(f"num_mappers = {m} AND num_reducers = {r}", f"m{m}_r{r}")
    for m in _GRID
    for r in _GRID
]
PIVOT_MULTILEVEL = f"""
SELECT data_size, block_size, {", ".join(_PAIR_CELLS)},
    {_cell(f"num_mappers NOT IN {_GRID} OR num_reducers NOT IN {_GRID}", "other_pairs")}
FROM {_TIMED} GROUP BY data_size, block_size
"""

DISTINCT_LEVELS = f"""
SELECT factor, (row_number() OVER (
        PARTITION BY factor
        ORDER BY CASE WHEN factor <> 'block_size' THEN try_cast(factor_level AS BIGINT) END, factor_level
    ))::INT AS place, factor_level
FROM (SELECT DISTINCT factor, factor_level FROM {_factor_levels_sql("sweep_runs")} WHERE success)
"""

_MARKED = f"""(
    SELECT *, CASE WHEN {_TIME} < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN {_TIME} > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM (
        SELECT *, quantile_cont({_TIME}, 0.25) OVER peers AS q1, quantile_cont({_TIME}, 0.5) OVER peers AS median,
            quantile_cont({_TIME}, 0.75) OVER peers AS q3
        FROM {_TIMED} WINDOW peers AS (PARTITION BY num_reducers)
    )
)"""
BOX_PLOT_STATS = f"""
SELECT num_reducers, count(*) AS runs, q1, median, q3, min({_TIME}) FILTER (side IS NULL) AS whisker_low,
    max({_TIME}) FILTER (side IS NULL) AS whisker_high, count(*) FILTER (side = 'low') AS low_outliers,
    count(*) FILTER (side = 'high') AS high_outliers
FROM {_MARKED} GROUP BY ALL
"""

FASTEST_SLOWEST_RUNS = " UNION ALL ".join(f"""
    SELECT '{ranking}' AS ranking, (row_number() OVER (ORDER BY {_TIME} {direction}, test_id))::INT AS place,
        {_RUN}
    FROM {_TIMED} QUALIFY place <= 10
    """ for ranking, direction in [("fastest", "ASC"), ("slowest", "DESC")])

BEST_RUN_PER_DATA_SIZE = f"""
SELECT data_size, test_id, block_size, num_mappers, num_reducers, {_TIME} AS best_time_sec
FROM {_TIMED} QUALIFY row_number() OVER (PARTITION BY data_size ORDER BY {_TIME}, test_id) = 1
"""

RUN_TIME_OUTLIERS = f"SELECT {_RUN}, median, side FROM {_MARKED} WHERE side IS NOT NULL"

SETTING_RANKINGS = f"""
SELECT *, avg_time / nullif(min(avg_time) OVER (PARTITION BY data_size), 0) AS slowdown,
    (row_number() OVER (
        PARTITION BY data_size ORDER BY round(avg_time, 6), block_size, num_mappers, num_reducers
    ))::INT AS place
FROM (
    SELECT {", ".join(_FACTORS)}, count(*) AS runs, avg({_TIME}) AS avg_time,
        stddev_samp({_TIME}) / sqrt(count(*)) AS std_error
    FROM {_TIMED} GROUP BY ALL
)
"""

_SIDE = """
    SELECT data_size, block_size_bytes, num_mappers, num_reducers, count(*) AS runs, avg(seconds) AS mean,
        var_samp(seconds) / count(*) AS squared_error, count(DISTINCT seconds) > 1 AS varies
"""
RUN_REGRESSION_CHECK = f"""
SELECT data_size, block_size_bytes, num_mappers, num_reducers, coalesce(a.runs, 0) AS old_runs,
    coalesce(b.runs, 0) AS new_runs, a.mean AS old_avg, b.mean AS new_avg,
    CASE WHEN a.varies OR b.varies THEN (b.mean - a.mean) / sqrt(a.squared_error + b.squared_error) END AS t_score,
    CASE WHEN t_score IS NULL THEN 'undecided' WHEN t_score > 2 THEN 'slower' WHEN t_score < -2 THEN 'faster'
        ELSE 'no_clear_change' END AS verdict
FROM ({_SIDE} FROM (SELECT *, {_TIME} AS seconds FROM {_TIMED}) GROUP BY ALL) a
FULL JOIN (
    {_SIDE} FROM (SELECT *, {ELAPSED} AS seconds FROM job_logs WHERE {SUCCEEDED}) WHERE seconds IS NOT NULL GROUP BY ALL
) b USING (data_size, block_size_bytes, num_mappers, num_reducers)
"""
