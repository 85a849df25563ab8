"""DuckDB reference queries for ``airlattice.queries.archive``."""

from airlattice.queries.common_sql import (
    NAMED_OBJECTS,
    READING_COLUMNS,
    USABLE_OBJECTS,
    entries,
    rows_to_insert,
    parsed,
    records,
    try_cast_int,
)

REPLAY_ARCHIVE = (
    f"SELECT {READING_COLUMNS} FROM {rows_to_insert(records(USABLE_OBJECTS))}"
)

AUDIT_ARCHIVE_OBJECTS = f"""
WITH audited AS (
    SELECT *, CASE
        WHEN NOT starts_with(object_name, 'raw_responses/') THEN 'outside_prefix'
        WHEN NOT ends_with(object_name, '.json') THEN 'not_json'
        WHEN latitude IS NULL THEN 'bad_name'
        WHEN hours IS NULL THEN 'bad_body'
        WHEN found IS NULL THEN 'no_records'
        ELSE 'ok' END AS verdict
    FROM {parsed(NAMED_OBJECTS)}
    LEFT JOIN (SELECT object_name, count(*) AS found FROM {entries(USABLE_OBJECTS)} GROUP BY ALL)
        USING (object_name))
SELECT object_name, verdict,
    if(verdict IN ('bad_body', 'no_records', 'ok'), latitude, NULL) AS latitude,
    if(verdict IN ('bad_body', 'no_records', 'ok'), longitude, NULL) AS longitude,
    if(verdict IN ('no_records', 'ok'), len(hours), NULL) AS hour_entries,
    if(verdict IN ('no_records', 'ok'), coalesce(found, 0), NULL) AS record_count
FROM audited"""

ARCHIVE_RECORDS = (
    f"SELECT object_name, {READING_COLUMNS} FROM {records(USABLE_OBJECTS)}"
)

ARCHIVE_REVISIONS = f"""
SELECT latitude, longitude, datetime,
    min(updated_at) AS first_seen, first(aqi ORDER BY updated_at, aqi DESC) AS first_aqi,
    max(updated_at) AS last_seen, last(aqi ORDER BY updated_at, aqi) AS latest_aqi
FROM {records(USABLE_OBJECTS)} WHERE aqi_code = 'uAQI' AND aqi IS NOT NULL
GROUP BY latitude, longitude, datetime HAVING first_aqi <> latest_aqi"""

ARCHIVE_ALL_INDEXES = f"""
SELECT object_name, hour_pos::INT AS hour_pos, (place - 1)::INT AS index_pos, latitude, longitude,
    datetime, {try_cast_int("(item ->> 'aqi')")} AS aqi, item ->> 'code' AS aqi_code,
    item ->> 'category' AS category, place = preferred AS is_preferred
FROM (
    SELECT *, unnest(indexes) AS item, generate_subscripts(indexes, 1) AS place
    FROM {entries(USABLE_OBJECTS)})"""

ARCHIVE_FIELD_PROFILE = """
WITH RECURSIVE nodes AS (
    SELECT object_name, updated_at, '$' AS field_path, body::JSON AS node
    FROM raw_archive WHERE json_valid(body)
    UNION ALL
    SELECT object_name, updated_at,
        field_path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT field_path,
    CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN json_type(node) = 'VARCHAR' THEN 'string'
         ELSE lower(json_type(node)) END AS json_type,
    count(*) AS occurrences, count(DISTINCT object_name) AS object_count,
    min(updated_at) AS first_seen
FROM nodes GROUP BY ALL"""

RECONCILE_ARCHIVE_READINGS = f"""
WITH compared AS (
    SELECT object_name, (
        SELECT bool_or(
            s.aqi IS NOT DISTINCT FROM a.aqi AND s.aqi_code IS NOT DISTINCT FROM a.aqi_code)
        FROM readings s
        WHERE s.latitude = a.latitude AND s.longitude = a.longitude AND s.datetime = a.datetime
    ) AS matches
    FROM {records(USABLE_OBJECTS)} a)
SELECT object_name, count(*) FILTER (matches) AS matching_records,
    count(*) FILTER (NOT matches) AS differing_records,
    count(*) FILTER (matches IS NULL) AS missing_records, missing_records > 0 AS needs_replay
FROM compared GROUP BY object_name"""

REPLAY_ARCHIVE_FILES = f"""
WITH clean AS {records(USABLE_OBJECTS)},
holders AS (SELECT {READING_COLUMNS}, min(object_name) AS object_name FROM clean GROUP BY ALL),
won AS {rows_to_insert("holders")}
SELECT object_name, strlen(coalesce(body, '')) AS size_bytes,
    CASE WHEN latitude IS NULL THEN 'bad_name' WHEN hours IS NULL THEN 'bad_body' ELSE 'read' END
        AS verdict,
    (SELECT count(*) FROM clean WHERE object_name = f.object_name) AS record_count,
    (SELECT count(*) FROM won WHERE object_name = f.object_name) AS inserted_rows,
    (SELECT coalesce(sum(aqi), 0)::BIGINT FROM won WHERE object_name = f.object_name)
        AS inserted_aqi_sum
FROM {parsed(NAMED_OBJECTS)} f
WHERE starts_with(object_name, 'raw_responses/') AND ends_with(object_name, '.json')"""

_FILES = f"""(
    SELECT *, regexp_extract(object_name, '(?s)^(.*)/', 1) AS folder,
        strlen(coalesce(body, '')) AS bytes
    FROM {parsed(NAMED_OBJECTS)} WHERE starts_with(object_name, 'raw_responses/'))"""

ARCHIVE_FILE_INVENTORY = f"""
SELECT folder, count(*) AS files, sum(bytes)::BIGINT AS size_bytes,
    count(held) AS usable_files,
    count(latitude) FILTER (hours IS NOT NULL AND held IS NULL) AS recordless_files,
    count(latitude) FILTER (bytes = 0) AS empty_files,
    count(latitude) FILTER (bytes > 0 AND hours IS NULL) AS malformed_files,
    0::BIGINT AS unreadable_files,
    count(*) FILTER (latitude IS NULL AND ends_with(object_name, '.json')) AS misnamed_files,
    count(*) FILTER (NOT ends_with(object_name, '.json')) AS foreign_files,
    count(DISTINCT (latitude, longitude)) FILTER (latitude IS NOT NULL) AS locations,
    count(latitude) - locations AS respellings,
    coalesce(sum(held), 0)::BIGINT AS records, min(since) AS first_hour, max(until) AS last_hour
FROM {_FILES} LEFT JOIN (
    SELECT object_name, count(*) AS held, min(datetime) AS since, max(datetime) AS until
    FROM {entries(USABLE_OBJECTS)} GROUP BY object_name) USING (object_name)
GROUP BY folder"""

LOST_RESPONSE_PLAN = rf"""
WITH dated AS (
    SELECT *, try_strptime(
        regexp_extract(folder, '/(\d{{4}}-\d\d-\d\dT\d\d-\d\d-\d\d)Z(/|$)', 1), '%Y-%m-%dT%H-%M-%S'
    )::TIMESTAMPTZ AS period_start
    FROM {_FILES} WHERE latitude IS NOT NULL)
SELECT latitude, longitude, period_start,
    least(period_start::DATE + 6, last_day(period_start::DATE))::TIMESTAMPTZ
        + INTERVAL 86399 SECOND AS period_end,
    168 AS page_size, count(*) AS damaged_files
FROM dated WHERE period_start IS NOT NULL
GROUP BY latitude, longitude, period_start HAVING count(hours) = 0"""
