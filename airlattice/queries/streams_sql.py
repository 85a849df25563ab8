"""DuckDB SQL equivalents of the queries in ``airlattice.queries.streams`` (final results only)."""

from airlattice.queries.common_sql import (
    CLEAN_STAGED,
    VALUE_ORDER_DESC,
    MONTH_LABEL,
    READING_COLUMNS,
    USABLE_OBJECTS,
    rows_to_insert,
    records,
    score_locations,
)

_MAX_AQI_PER_KEY = f"""(
    SELECT {MONTH_LABEL} AS timeframe, latitude, longitude, datetime, max(aqi) AS aqi
    FROM {CLEAN_STAGED} WHERE aqi IS NOT NULL GROUP BY ALL)"""

STREAM_ARCHIVE_INGEST = f"""
SELECT {READING_COLUMNS} FROM {rows_to_insert(records(USABLE_OBJECTS), first_by="updated_at")}"""

_ALL_ARCHIVED_RESPONSES = """(
    FROM service_replies WHERE http_status = 200
    QUALIFY row_number() OVER (
        PARTITION BY sign(replied_at::DATE - DATE '2024-04-02'), period_start, latitude, longitude
        ORDER BY replied_at DESC, reply_id DESC) = 1)"""

STREAM_FOLLOW_JOB_ARCHIVE = f"""
SELECT {READING_COLUMNS} FROM {rows_to_insert(records(_ALL_ARCHIVED_RESPONSES), first_by="replied_at")}"""

STREAM_STAGED_MERGE = f"""
SELECT {READING_COLUMNS}, received_at FROM {CLEAN_STAGED}
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, datetime ORDER BY received_at, {VALUE_ORDER_DESC}) = 1"""

STREAM_LOCATION_STATS = f"SELECT * FROM {score_locations(_MAX_AQI_PER_KEY)}"

STREAM_PERIOD_COMPLETENESS = f"""
SELECT latitude, longitude,
    date_trunc('month', datetime) + to_days(((day(datetime) - 1) // 7 * 7)::INT) AS period_start,
    sum(copies)::BIGINT AS received_rows, count(*) AS distinct_times,
    count(*) >= 150 AS is_complete, list(arrived ORDER BY arrived)[150] AS completed_at
FROM (
    SELECT latitude, longitude, datetime, count(*) AS copies, min(received_at) AS arrived
    FROM {CLEAN_STAGED} GROUP BY ALL)
GROUP BY ALL"""

STREAM_POOR_AIR_ALERTS = f"""
WITH poor AS (
    SELECT latitude, longitude, datetime, min(aqi) AS aqi
    FROM {CLEAN_STAGED} WHERE aqi_code = 'uAQI' AND aqi BETWEEN 0 AND 49 GROUP BY ALL),
marked AS (
    SELECT *, datetime >= INTERVAL 3 HOUR
        + lag(datetime) OVER (PARTITION BY latitude, longitude ORDER BY datetime) AS starts
    FROM poor)
SELECT latitude, longitude, min(datetime) AS first_poor_at, max(datetime) AS last_poor_at,
    count(*) AS poor_times, min(aqi) AS worst_aqi
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY latitude, longitude ORDER BY datetime)
        AS alert
    FROM marked)
GROUP BY latitude, longitude, alert"""

STREAM_LATEST_READING = f"""
SELECT {READING_COLUMNS}, received_at, loc_idx
FROM {CLEAN_STAGED}
LEFT JOIN (SELECT latitude, longitude, min(loc_idx) AS loc_idx FROM locations GROUP BY ALL)
    USING (latitude, longitude)
WHERE aqi IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude ORDER BY datetime DESC, received_at, {VALUE_ORDER_DESC}) = 1"""

STREAM_SERVICE_HEALTH = """
SELECT time_bucket(INTERVAL 5 MINUTE, replied_at) - to_minutes(back) AS window_start,
    count(*) AS reply_count, count(*) FILTER (http_status = 200) AS ok_count,
    count(*) FILTER (http_status = 429) AS throttled_count,
    count(*) FILTER (http_status IN (503, 504)) AS unavailable_count,
    reply_count - ok_count - throttled_count - unavailable_count AS failed_count,
    reply_count / 600 AS replies_per_second, avg(latency_ms) AS avg_latency_ms,
    max(latency_ms) AS max_latency_ms
FROM service_replies, (VALUES (0), (5)) AS slides(back) GROUP BY window_start"""
