"""DuckDB SQL equivalents of the queries in ``airlattice.queries.planning``."""

from airlattice.queries.common_sql import (
    BACKFILL_POINTS,
    LISTED_LOCATIONS,
    ROUNDED_POINT,
    backfill_periods,
    backfill_requests,
    try_cast_double,
)

_REQUESTED_PERIODS = backfill_periods(r"""(
    SELECT DISTINCT TRY_CAST(month_text || '-01' AS DATE) AS month FROM job_runs
    WHERE job_name = 'backfill' AND regexp_full_match(month_text, '\d{4}-\d\d?'))""")

# After splitting on quotes, even segments are quoted text: commas and newlines are not delimiters.
SCAN_LOCATIONS_CSV = rf"""
WITH plain AS (
    SELECT file_name, array_to_string(list_transform(
        string_split(ltrim(csv_text, chr(65279)), '"'),
        lambda piece, n: if(n % 2 = 0, regexp_replace(piece, '[,\r\n]|^$', '?', 'g'), piece)
    ), '') AS text
    FROM location_files),
split AS (
    SELECT file_name,
        [string_split(line, ',') FOR line IN regexp_split_to_array(text, '\r?\n') IF line <> '']
            AS lines,
        list_position(lines[1], 'latitude') AS lat, list_position(lines[1], 'longitude') AS lon
    FROM plain)
SELECT file_name, row_pos, {try_cast_double("fields[lat]")} AS latitude,
    {try_cast_double("fields[lon]")} AS longitude, (row_pos % 4)::INT AS rotation_group
FROM (
    SELECT *, unnest(lines[2:]) AS fields, generate_subscripts(lines[2:], 1) - 1 AS row_pos
    FROM split WHERE lat IS NOT NULL AND lon IS NOT NULL)"""

LOCATION_LIST_CHANGES = f"""
WITH counted AS (
    SELECT {ROUNDED_POINT}, count(loc_idx) AS listed_rows, count(row_pos) AS uploaded_rows
    FROM (FROM locations UNION ALL BY NAME FROM ({SCAN_LOCATIONS_CSV}))
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL)
SELECT latitude, longitude,
    CASE WHEN listed_rows = 0 THEN 'added' WHEN uploaded_rows = 0 THEN 'removed' ELSE 'kept' END
        AS change_kind,
    listed_rows, uploaded_rows
FROM counted"""

LOCATION_FRESHNESS = f"""
SELECT *, CASE WHEN listed_rows = 0 THEN 'unlisted'
               WHEN last_measured_at IS NULL THEN 'never_measured'
               WHEN last_measured_at < '2024-03-04 00:00:00Z' THEN 'stale'
               ELSE 'fresh' END AS freshness
FROM (
    SELECT {ROUNDED_POINT}, count(loc_idx) AS listed_rows, count(datetime) AS stored_rows,
        max(datetime) FILTER (aqi IS NOT NULL) AS last_measured_at
    FROM (FROM {LISTED_LOCATIONS} UNION ALL BY NAME FROM readings) GROUP BY ALL)"""

WEEKLY_REQUEST_PLAN = f"""
WITH runs AS (
    SELECT *, (week(as_of) % 4)::INT AS rotation_group,
        date_trunc('month', as_of) + to_months(1 - coalesce(month_offset, 0)) - INTERVAL 1 SECOND
            AS period_end
    FROM job_runs WHERE job_name = 'weekly')
SELECT run_id, loc_idx, rotation_group, latitude, longitude,
    period_end - to_days(coalesce(day_count, 7) - 1) AS period_start, period_end, 168 AS page_size
FROM runs JOIN {LISTED_LOCATIONS} ON loc_idx % 4 = rotation_group"""

ROTATION_GROUP_BALANCE = f"""
WITH marked AS (
    SELECT *, (loc_idx % 4)::INT AS rotation_group, latitude + longitude IS NOT NULL AS located,
        abs(latitude) <= 90 AND abs(longitude) <= 180 AS in_range
    FROM locations),
originals AS (SELECT {ROUNDED_POINT}, min(loc_idx) AS first FROM marked WHERE in_range GROUP BY ALL)
SELECT rotation_group, count(*) AS listed_rows, count(*) FILTER (NOT located) AS unlocated_rows,
    count(DISTINCT (latitude, longitude)) FILTER (located) AS requests,
    count(DISTINCT (latitude, longitude)) FILTER (located AND NOT in_range)
        AS out_of_range_requests,
    count(DISTINCT (latitude, longitude)) FILTER (in_range)
        - count(*) FILTER (loc_idx IN (SELECT first FROM originals)) AS redundant_requests
FROM marked GROUP BY rotation_group"""

BACKFILL_REQUEST_PLAN = f"""
SELECT period_start, period_end, loc_idx, latitude, longitude, n // 1000 AS batch_id,
    (n % 1000)::INT AS batch_pos
FROM (
    SELECT *, row_number() OVER (PARTITION BY period_start ORDER BY loc_idx) - 1 AS n
    FROM {backfill_requests(_REQUESTED_PERIODS)})"""

BACKFILL_WORKLOAD_ESTIMATE = f"""
SELECT period_start, period_end,
    (24 * (period_end::DATE - period_start::DATE + 1))::INT AS period_hours,
    (SELECT count(*) FROM {BACKFILL_POINTS}) - count(loc_idx) AS skipped, count(loc_idx) AS needed,
    count(DISTINCT batch_id) AS batches, 21 * coalesce(max(batch_id), 0) AS pause_seconds
FROM {_REQUESTED_PERIODS} LEFT JOIN ({BACKFILL_REQUEST_PLAN}) USING (period_start, period_end)
GROUP BY period_start, period_end"""

GAP_REFETCH_PLAN = f"""
WITH RECURSIVE missing AS (
    SELECT latitude, longitude, TIMESTAMPTZ '2024-02-01 00:00:00Z' + to_hours(n) AS hour
    FROM {BACKFILL_POINTS}, range(29 * 24) AS hours(n)
    EXCEPT
    SELECT {ROUNDED_POINT}, date_trunc('hour', datetime) FROM readings WHERE aqi IS NOT NULL),
starts AS (
    SELECT latitude, longitude, min(hour) AS first_hour FROM missing GROUP BY ALL
    UNION ALL
    SELECT latitude, longitude, min(hour) FROM starts JOIN missing USING (latitude, longitude)
    WHERE hour >= first_hour + INTERVAL 168 HOUR GROUP BY ALL)
SELECT latitude, longitude, first_hour, max(hour) AS last_hour, count(*) AS missing_hours
FROM starts JOIN missing USING (latitude, longitude)
WHERE hour >= first_hour AND hour < first_hour + INTERVAL 168 HOUR GROUP BY ALL"""

SCAN_POINT_LIST_FILE = """
SELECT row_number() OVER in_order - 1 AS loc_idx, latitude, longitude,
    ((row_number() OVER in_order - 1) % 4)::INT AS rotation_group
FROM locations WINDOW in_order AS (ORDER BY loc_idx)"""
