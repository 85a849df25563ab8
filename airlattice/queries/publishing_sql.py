"""DuckDB SQL equivalents of the queries in ``airlattice.queries.publishing``."""

from airlattice.queries.common_sql import (
    ALL_TIME_RANKED,
    CLEAN_STAGED,
    LISTED_LOCATIONS,
    MONTH_LABEL,
    RANKED,
    READING_COLUMNS,
    STATS,
    expand_timeframes,
    geohash,
    rows_to_insert,
    percentile,
    score_locations,
)

LOCATION_STATS = f"""
SELECT timeframe, latitude, longitude, {geohash(7)} AS geohash,
    * EXCLUDE (timeframe, latitude, longitude)
FROM {STATS}"""

TIMEFRAME_SUMMARY = f"""
SELECT * FROM (
    SELECT timeframe, (row_number() OVER (ORDER BY timeframe) - 1)::INT AS timeframe_pos,
        count(*) AS location_count, count(*) FILTER (point_count >= 100) AS confident_locations
    FROM {STATS} GROUP BY timeframe)
JOIN (
    SELECT timeframe, count(*) AS point_count, {percentile(50)} AS p50_aqi,
        {percentile(10)} AS p10_aqi, {percentile(1)} AS p01_aqi, avg(aqi) AS avg_aqi,
        avg((aqi >= 80)::INT) AS share_ge80
    FROM {expand_timeframes("readings")} GROUP BY timeframe) USING (timeframe)"""

GEOHASH_CELL_ROLLUP = f"""
WITH cells AS (
    SELECT latitude, longitude, left({geohash(7)}, n) AS geohash, n::INT AS cell_length
    FROM (SELECT DISTINCT latitude, longitude FROM readings), range(4, 8) AS lengths(n))
SELECT timeframe, geohash, cell_length, count(DISTINCT (latitude, longitude)) AS location_count,
    count(*) AS point_count, {percentile(50)} AS p50_aqi, {percentile(10)} AS p10_aqi,
    avg(aqi) AS avg_aqi, avg((aqi >= 80)::INT) AS share_ge80
FROM {expand_timeframes("readings")} JOIN cells USING (latitude, longitude)
GROUP BY timeframe, geohash, cell_length"""

REFRESH_SNAPSHOT = f"""
SELECT '1.1.0-ranked' AS version, '2024-04-08T00:00:00+00:00' AS generated_at_utc,
    dense_rank() OVER (ORDER BY latitude, longitude) - 1 AS location_pos, latitude, longitude,
    (dense_rank() OVER (ORDER BY timeframe) - 1)::INT AS timeframe_pos, timeframe,
    p50_aqi, p10_aqi, p01_aqi, round_even(avg_aqi * 1e2, 0) / 1e2 AS avg_aqi,
    round_even(share_ge80 * 1e4, 0) / 1e4 AS share_ge80, point_count, sort_key
FROM {STATS}"""

MAP_TOP_LOCATIONS = f"""
SELECT timeframe, location_rank, latitude, longitude, sort_key, p50_aqi,
    if(p < 0.5, printf('rgb(255,%d,0)', round(255 * (p * 2))::INT),
       printf('rgb(%d,255,0)', round(255 * (1 - (p - 0.5) * 2))::INT)) AS color
FROM (SELECT *, least(greatest(p50_aqi / 100, 0), 1) AS p FROM {RANKED} WHERE is_top)"""

PUBLISH_LOCATION_LINES = f"""
SELECT latitude, longitude, count(*)::INT AS timeframe_count,
    string_agg(timeframe, '|' ORDER BY timeframe) AS timeframes,
    max(sort_key) FILTER (timeframe = 'All Time') AS all_time_sort_key,
    max(p50_aqi) FILTER (timeframe = '2024-03 (March)') AS selected_p50_aqi,
    max(point_count) FILTER (timeframe = '2024-03 (March)') AS selected_point_count,
    max(sort_key) FILTER (timeframe = '2024-03 (March)') AS selected_sort_key
FROM {STATS} GROUP BY latitude, longitude"""

_POPUP = """
    printf('(%.4f, %.4f)', round_even(latitude * 1e4, 0)::BIGINT / 1e4,
        round_even(longitude * 1e4, 0)::BIGINT / 1e4) AS location_text,
    coalesce(p50_aqi::VARCHAR, 'N/A') AS p50_text, coalesce(p10_aqi::VARCHAR, 'N/A') AS p10_text,
    coalesce(p01_aqi::VARCHAR, 'N/A') AS p01_text,
    coalesce(printf('%.2f', round_even(avg_aqi * 1e2, 0) / 1e2), 'N/A') AS avg_text,
    coalesce(printf('%.2f%%', round_even(share_ge80 * 1e4, 0) / 1e2), 'N/A') AS share_text,
    coalesce(point_count::VARCHAR, 'N/A') AS count_text,
    coalesce(sort_key::VARCHAR, 'N/A') AS sort_key_text"""

PUBLISH_MARKER_LAYERS = f"""
SELECT timeframe, latitude, longitude, location_rank, {_POPUP} FROM {RANKED}"""

LOCATION_POPUP_REPORT = rf"""
SELECT latitude, longitude, {_POPUP},
    regexp_replace('geo:' || latitude || ',' || longitude, '\.0\b', '', 'g') AS map_link
FROM (SELECT DISTINCT latitude, longitude FROM {LISTED_LOCATIONS})
LEFT JOIN {ALL_TIME_RANKED} USING (latitude, longitude)"""

# All changed-shard columns except the digests, whose format is specific to the publisher.
SHARD_CONTENTS = f"""
WITH arrivals AS (
    SELECT *, NULL AS added_by FROM readings UNION ALL
    SELECT {READING_COLUMNS}, run_id FROM {rows_to_insert(CLEAN_STAGED, first_by="run_id")}),
located AS (
    SELECT run_id, latitude, longitude, count(*) AS n, count(DISTINCT {MONTH_LABEL}) AS months,
        {percentile(50)} AS p50, bool_or(added_by IS NOT DISTINCT FROM run_id) AS has_gained
    FROM (SELECT DISTINCT run_id FROM staged_records), arrivals
    WHERE aqi IS NOT NULL AND coalesce(added_by <= run_id, true)
    GROUP BY run_id, latitude, longitude)
SELECT run_id, {geohash(5)} AS geohash, count(*) AS location_count,
    sum(months)::BIGINT AS location_months, sum(n)::BIGINT AS point_count, avg(p50) AS mean_p50,
    bool_or(has_gained) AS is_written
FROM located GROUP BY ALL"""

_STAGED_BY_PUBLICATION = f"""(
    SELECT *, if(run_id = (SELECT min(run_id) FROM staged_records), 2, 3) AS publication
    FROM {CLEAN_STAGED})"""

SHARD_RETENTION = f"""
WITH arrivals AS (
    SELECT *, 1 AS publication FROM readings UNION ALL
    SELECT {READING_COLUMNS}, publication
    FROM {rows_to_insert(_STAGED_BY_PUBLICATION, first_by="publication")}),
measured AS (SELECT *, {geohash(5)} AS geohash FROM arrivals WHERE aqi IS NOT NULL),
versions AS (
    SELECT *, lead(since) OVER (PARTITION BY geohash ORDER BY since) AS until
    FROM (SELECT DISTINCT geohash, publication::BIGINT AS since FROM measured))
SELECT geohash, since, until, coalesce(until <= 2, false) AS is_expired,
    count(DISTINCT (latitude, longitude)) AS location_count, count(*) AS point_count
FROM versions JOIN measured USING (geohash) WHERE publication <= since
GROUP BY geohash, since, until"""

STALE_MAP_ENTRIES = f"""
WITH loaded AS (FROM readings UNION ALL SELECT {READING_COLUMNS} FROM {rows_to_insert(CLEAN_STAGED)})
SELECT timeframe, latitude, longitude, if(shown.sort_key IS NULL, 'missing', 'outdated') AS flaw,
    shown.point_count AS shown_point_count, due.point_count AS due_point_count,
    shown.sort_key AS shown_sort_key, due.sort_key AS due_sort_key
FROM {score_locations(expand_timeframes("loaded"))} due
LEFT JOIN {STATS} shown USING (timeframe, latitude, longitude)
WHERE due.point_count IS DISTINCT FROM shown.point_count"""
