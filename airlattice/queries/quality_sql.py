"""DuckDB SQL equivalents of the queries in ``airlattice.queries.quality``."""

from airlattice.queries.common_sql import (
    CLEAN_STAGED,
    HOURLY,
    ROUNDED_POINT,
    percentile,
)

PERIOD_COMPLETENESS = """
SELECT *, row_count >= 150 AS is_complete, is_complete AND measured_hours < 150 AS is_hollow
FROM (
    SELECT latitude, longitude,
        date_trunc('month', datetime) + to_days(((day(datetime) - 1) // 7 * 7)::INT)
            AS period_start,
        count(*) AS row_count,
        count(DISTINCT date_trunc('hour', datetime)) FILTER (aqi IS NOT NULL) AS measured_hours
    FROM readings GROUP BY ALL)"""

COVERAGE_GAPS = """
WITH hours AS (
    SELECT latitude, longitude, date_trunc('hour', datetime) AS hour, count(aqi) > 0 AS measured
    FROM readings GROUP BY ALL),
gaps AS (
    SELECT latitude, longitude, hour + INTERVAL 1 HOUR AS gap_start,
        lead(hour) OVER (PARTITION BY latitude, longitude ORDER BY hour) - INTERVAL 1 HOUR
            AS gap_end
    FROM hours WHERE measured QUALIFY gap_end >= gap_start)
SELECT *, date_diff('hour', gap_start, gap_end) + 1 AS gap_hours,
    (SELECT count(*) FROM hours h
     WHERE NOT measured AND h.latitude = g.latitude AND h.longitude = g.longitude
       AND hour BETWEEN gap_start AND gap_end) AS null_hours
FROM gaps g"""

READINGS_QUALITY_PROFILE = f"""
WITH dated AS (SELECT *, date_trunc('month', datetime)::DATE AS month_start FROM readings),
by_row AS (
    SELECT month_start, count(*) AS row_count, count(*) FILTER (aqi IS NULL) AS null_aqi_rows,
        count(*) FILTER (aqi_code IS DISTINCT FROM 'uAQI') AS fallback_rows,
        count(*) FILTER (aqi_code = 'uAQI' AND aqi NOT BETWEEN 0 AND 100) AS out_of_range_rows,
        count(*) FILTER (datetime <> date_trunc('hour', datetime)) AS off_hour_rows
    FROM dated GROUP BY ALL),
by_key AS (
    SELECT month_start, count(*) AS key_count, count(*) FILTER (copies > 1) AS repeated_keys,
        count(*) FILTER (variants > 1) AS conflicting_keys
    FROM (
        SELECT month_start, latitude, longitude, datetime, count(*) AS copies,
            count(DISTINCT [aqi]) AS variants
        FROM dated GROUP BY ALL)
    GROUP BY ALL),
by_point AS (
    SELECT month_start, count(*) FILTER (spellings > 1) AS split_points
    FROM (
        SELECT month_start, {ROUNDED_POINT}, count(*) AS spellings
        FROM (SELECT DISTINCT month_start, latitude, longitude FROM dated) GROUP BY ALL)
    GROUP BY ALL)
SELECT * FROM by_row JOIN by_key USING (month_start) JOIN by_point USING (month_start)"""

CATEGORY_SHARES = """
SELECT latitude, longitude, aqi_code, category, count(*) AS row_count,
    count(*) / sum(count(*)) OVER same_index AS row_share, min(aqi) AS min_aqi, max(aqi) AS max_aqi,
    row_number() OVER (same_index ORDER BY count(*) DESC, category NULLS LAST) = 1 AS is_most_common
FROM readings GROUP BY latitude, longitude, aqi_code, category
WINDOW same_index AS (PARTITION BY latitude, longitude, aqi_code)"""

STUCK_VALUE_RUNS = f"""
WITH marked AS (
    SELECT *, lag((hour_start + INTERVAL 1 HOUR, aqi))
        OVER (PARTITION BY latitude, longitude ORDER BY hour_start)
        IS DISTINCT FROM (hour_start, aqi) AS starts
    FROM {HOURLY})
SELECT latitude, longitude, min(hour_start) AS run_start, max(hour_start) AS run_end,
    count(*) AS run_hours, aqi
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY latitude, longitude ORDER BY hour_start) AS run
    FROM marked)
GROUP BY latitude, longitude, run, aqi HAVING count(*) >= 12"""

STAGED_LATENESS_PROFILE = f"""
SELECT job_name, month_start, count(*) AS record_count, {percentile(50, "delay")} AS p50_delay,
    {percentile(99, "delay")} AS p99_delay, max(delay) AS max_delay,
    count(*) FILTER (delay > 168) AS late_records
FROM (
    SELECT coalesce(job_name, 'unknown') AS job_name,
        date_trunc('month', datetime)::DATE AS month_start,
        floor((epoch_us(received_at) - epoch_us(datetime)) / 3600e6)::BIGINT AS delay
    FROM {CLEAN_STAGED} LEFT JOIN job_runs USING (run_id))
GROUP BY job_name, month_start"""
