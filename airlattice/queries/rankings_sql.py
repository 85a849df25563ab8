"""DuckDB SQL equivalents of the queries in ``airlattice.queries.rankings``."""

from airlattice.queries.common_sql import (
    ALL_TIME_RANKED,
    HOURLY,
    RANKED,
    expand_timeframes,
    rank_locations,
    score_locations,
)
from airlattice.queries.loading_sql import LOAD_STAGED_RECORDS

_MONTHLY_VALUES = """(
    SELECT *, date_trunc('month', datetime)::DATE AS month_start
    FROM readings WHERE aqi IS NOT NULL)"""
_MONTHLY_RANKED = rank_locations(
    score_locations(_MONTHLY_VALUES, "month_start"), "month_start"
)
_VISIBLE_BY_TOP_PERCENT = f"""(
    FROM {RANKED}, range(1, 101) AS slider(percent)
    WHERE location_rank <= ceil(location_count * (percent / 100)))"""

RANK_LOCATIONS = f"""
SELECT timeframe, latitude, longitude, sort_key, point_count >= 100 AS is_confident,
    location_rank, location_count, min(percent)::INT AS min_percent
FROM {_VISIBLE_BY_TOP_PERCENT} GROUP BY ALL"""

TOP_PERCENT_CUTOFFS = f"""
SELECT timeframe, percent::INT AS top_percent, count(*) AS shown_count,
    arg_max(sort_key, location_rank) AS cutoff_sort_key,
    count(*) FILTER (point_count < 100) AS low_confidence_count, avg(p50_aqi) AS mean_p50
FROM {_VISIBLE_BY_TOP_PERCENT} GROUP BY ALL"""

MONTHLY_RANK_MOVEMENT = f"""
WITH months AS {_MONTHLY_RANKED}
SELECT now.month_start, now.latitude, now.longitude, now.location_rank, now.p50_aqi,
    was.location_rank AS previous_rank, was.location_rank - now.location_rank AS places_gained,
    now.p50_aqi - was.p50_aqi AS p50_change
FROM months now LEFT JOIN months was
    ON was.latitude = now.latitude AND was.longitude = now.longitude
    AND was.month_start + INTERVAL 1 MONTH = now.month_start"""

CONSISTENTLY_TOP_LOCATIONS = f"""
WITH months AS {_MONTHLY_RANKED},
streaks AS (
    SELECT latitude, longitude, count(*) AS length FROM (
        SELECT *, month_start - to_months(
            (row_number() OVER (PARTITION BY latitude, longitude ORDER BY month_start))::INT
        ) AS streak
        FROM months WHERE is_top)
    GROUP BY latitude, longitude, streak)
SELECT latitude, longitude, count(*)::INT AS months_measured, count_if(is_top)::INT AS months_top,
    max(longest)::INT AS longest_streak, max(location_rank) AS worst_rank,
    count_if(is_top) = (SELECT count(DISTINCT month_start) FROM months) AS always_top
FROM months JOIN (SELECT latitude, longitude, max(length) AS longest FROM streaks GROUP BY ALL)
    USING (latitude, longitude)
GROUP BY latitude, longitude"""

RANKING_SENSITIVITY = f"""
SELECT latitude, longitude, p.sort_key AS published_key, p.location_rank AS published_rank,
    s.sort_key AS strict_key, s.location_rank AS strict_rank,
    published_rank - strict_rank AS places_gained
FROM {ALL_TIME_RANKED} p
LEFT JOIN {rank_locations(score_locations(f"(SELECT *, 'All Time' AS timeframe FROM {HOURLY})"))} s
    USING (latitude, longitude)"""

TOP_QUARTER_CHANGES = f"""
SELECT timeframe, latitude, longitude, if(now.is_top, 'entered', 'left') AS change_kind,
    was.location_rank AS rank_before, now.location_rank AS rank_after
FROM {rank_locations(score_locations(expand_timeframes(f"({LOAD_STAGED_RECORDS})")))} now
LEFT JOIN {RANKED} was USING (timeframe, latitude, longitude)
WHERE now.is_top <> coalesce(was.is_top, false)"""

MAP_TILE_PYRAMID = f"""
SELECT zoom::INT AS zoom,
    least(greatest(floor(2 ^ zoom * (longitude + 180) / 360), 0), 2 ^ zoom - 1)::INT AS tile_x,
    least(greatest(floor(2 ^ zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2), 0),
        2 ^ zoom - 1)::INT AS tile_y,
    count(*) AS location_count, count(*) FILTER (is_top) AS top_count,
    min(location_rank) AS best_rank, arg_min(latitude, location_rank) AS best_latitude,
    arg_min(longitude, location_rank) AS best_longitude,
    arg_min(p50_aqi, location_rank) AS best_p50_aqi
FROM {ALL_TIME_RANKED}, range(8, 13) AS zooms(zoom) GROUP BY ALL"""
