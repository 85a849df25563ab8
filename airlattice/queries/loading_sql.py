"""DuckDB SQL equivalents of the queries in ``airlattice.queries.loading``."""

from airlattice.queries.common_sql import (
    CLEAN_STAGED,
    VALUE_ORDER_DESC,
    READING_COLUMNS,
    ROUNDED_POINT,
    STATS,
    expand_timeframes,
    rows_to_insert,
    try_cast_timestamp,
    score_locations,
    try_cast_int,
)

LOAD_STAGED_RECORDS = f"""
SELECT * FROM readings UNION ALL SELECT {READING_COLUMNS} FROM {rows_to_insert(CLEAN_STAGED)}"""

LOAD_RUNS_IN_ORDER = f"""
WITH clean AS {CLEAN_STAGED}, inserted AS {rows_to_insert("clean", first_by="run_id")}
SELECT run_id, job_name, parsed_rows,
    (SELECT count(*) FROM clean WHERE run_id = r.run_id) AS cleaned_rows,
    (SELECT count(DISTINCT (latitude, longitude, datetime)) FROM clean WHERE run_id = r.run_id)
        AS distinct_keys,
    (SELECT count(*) FROM inserted WHERE run_id = r.run_id) AS inserted_rows,
    (SELECT coalesce(sum(aqi), 0)::BIGINT FROM inserted WHERE run_id = r.run_id)
        AS inserted_aqi_sum,
    (SELECT count(*) FROM readings) + (SELECT count(*) FROM inserted WHERE run_id <= r.run_id)
        AS table_rows
FROM (SELECT run_id, count(*) AS parsed_rows FROM staged_records GROUP BY run_id) r
LEFT JOIN job_runs USING (run_id)"""

VALIDATE_STAGED_RECORDS = f"""
SELECT *, CASE
    WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinate'
    WHEN datetime IS NULL OR datetime = '' THEN 'no_time'
    WHEN {try_cast_timestamp("datetime")} IS NULL THEN 'bad_time'
    WHEN aqi IS NOT NULL AND {try_cast_int("aqi")} IS NULL THEN 'bad_aqi' END AS reason,
    reason <> 'bad_aqi' AS is_dropped
FROM staged_records WHERE reason IS NOT NULL"""

READINGS_PERIOD_SCAN = """
SELECT * FROM readings WHERE datetime BETWEEN '2024-01-29 00:00:00Z' AND '2024-02-04 23:59:59Z'"""

COMPACT_READINGS = f"""
SELECT *, count(*) OVER same_key AS source_rows
FROM (SELECT * REPLACE ({ROUNDED_POINT}) FROM readings)
WINDOW same_key AS (PARTITION BY latitude, longitude, datetime)
QUALIFY row_number() OVER (same_key ORDER BY {VALUE_ORDER_DESC}) = 1"""

UPSERT_REPAIRED_READINGS = f"""
SELECT {READING_COLUMNS}, if(copies IS NULL, 'insert', 'repair') AS change_kind,
    coalesce(copies, 0) AS replaced_rows
FROM {rows_to_insert(CLEAN_STAGED, "(FROM readings LIMIT 0)")}
LEFT JOIN (
    SELECT latitude, longitude, datetime, count(*) AS copies, bool_and(aqi IS NULL) AS all_null
    FROM readings GROUP BY ALL) USING (latitude, longitude, datetime)
WHERE copies IS NULL OR (all_null AND aqi IS NOT NULL)"""

INCREMENTAL_STATS_UPSERT = f"""
SELECT timeframe, latitude, longitude, now.p50_aqi, now.avg_aqi, now.point_count, now.sort_key,
    coalesce(was.point_count, 0) AS old_point_count, was.sort_key AS old_sort_key
FROM {score_locations(expand_timeframes(f"({LOAD_STAGED_RECORDS})"))} now
LEFT JOIN {STATS} was USING (timeframe, latitude, longitude)
WHERE now.point_count > old_point_count"""

WITHDRAW_RUN = f"""
WITH clean AS {CLEAN_STAGED}
SELECT latitude, longitude, datetime, was.aqi AS withdrawn_aqi, now.run_id AS new_run_id,
    now.aqi, now.aqi_code, now.category
FROM {rows_to_insert("clean", first_by="run_id")} was
LEFT JOIN {rows_to_insert("(FROM clean WHERE run_id <> 19)", first_by="run_id")} now
    USING (latitude, longitude, datetime)
WHERE was.run_id = 19"""

SPLIT_GROWN_BUCKETS = """
SELECT date_trunc('month', datetime)::DATE AS month,
    count(DISTINCT (latitude, longitude)) AS location_count, count(*) AS row_count,
    sum(aqi)::BIGINT AS aqi_sum
FROM readings GROUP BY ALL"""
