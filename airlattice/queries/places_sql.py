"""DuckDB SQL equivalents of the queries in ``airlattice.queries.places``."""

from airlattice.queries.common_sql import (
    ALL_TIME_RANKED,
    VALIDATED_PINS,
    HOURLY,
    RANKED,
    VALID_PINS,
    distance,
    percentile,
)

_CONFIDENT_MONTHLY_STATS = f"""(
    SELECT date_trunc('month', hour_start)::DATE AS month_start, latitude, longitude,
        {percentile(50)} AS p50_aqi, avg(aqi) AS avg_aqi
    FROM {HOURLY} GROUP BY month_start, latitude, longitude HAVING count(*) >= 100)"""

# Connected components: propagate the minimum members(id) over links(a, b), which must be symmetric.
_COMPONENTS = """
components(id, component) USING KEY (id) AS (
    SELECT id, id FROM members
    UNION ALL
    SELECT b, min(changed.component)
    FROM components changed JOIN links ON a = changed.id
    JOIN recurring.components known ON known.id = b
    WHERE changed.component < known.component GROUP BY b)"""

VALIDATE_COORDINATES = f"""
SELECT pin_id, problem IS NULL AS is_valid, problem, latitude, longitude FROM {VALIDATED_PINS}"""

PIN_NEAREST_LOCATION = f"""
WITH pins AS MATERIALIZED {VALID_PINS}
SELECT pin_id, nearest.* EXCLUDE (pin_id) FROM pins LEFT JOIN (
    SELECT pin_id, l.latitude, l.longitude, {distance("p", "l")} AS distance_m, p50_aqi,
        location_rank,
        location_rank <= ceil(location_count * (coalesce(top_percent, 25) / 100)) AS is_shown
    FROM pins p JOIN {RANKED} l ON l.timeframe = coalesce(p.timeframe, 'All Time')
    WHERE distance_m <= 5000
    QUALIFY row_number() OVER (PARTITION BY pin_id ORDER BY distance_m, location_rank) = 1
) nearest USING (pin_id)"""

PIN_BEST_NEARBY = f"""
WITH pins AS MATERIALIZED {VALID_PINS}
SELECT pin_id,
    (row_number() OVER (PARTITION BY pin_id ORDER BY sort_key DESC, l.latitude, l.longitude))::INT
        AS choice,
    l.latitude, l.longitude, {distance("p", "l")} AS distance_m, sort_key,
    count(*) OVER (PARTITION BY pin_id) AS candidate_count
FROM pins p, {ALL_TIME_RANKED} l WHERE distance_m <= 3000 QUALIFY choice <= 3"""

PIN_AQI_AT_TIME = f"""
WITH pins AS MATERIALIZED {VALID_PINS},
contributions AS (
    SELECT pin_id, hour_start, aqi, 1 / greatest({distance("p", "l")}, 1) ^ 2 AS weight
    FROM pins p CROSS JOIN range(6) AS ages(age)
    JOIN {HOURLY} l ON hour_start = date_trunc('hour', pinned_at) - to_hours(age)
    WHERE {distance("p", "l")} <= 1500
    QUALIFY age = min(age) OVER (PARTITION BY pin_id, l.latitude, l.longitude))
SELECT pin_id, count(aqi) AS source_count, max(hour_start) AS newest_hour,
    sum(aqi * weight) / sum(weight) AS estimated_aqi
FROM pins LEFT JOIN contributions USING (pin_id) GROUP BY pin_id"""

NEIGHBOUR_CONTRAST = f"""
WITH places AS {_CONFIDENT_MONTHLY_STATS}
SELECT a.month_start, a.latitude, a.longitude, a.p50_aqi, count(b.p50_aqi) AS neighbour_count,
    avg(b.p50_aqi) AS neighbour_mean,
    CASE WHEN neighbour_count = 0 THEN 'isolated'
         WHEN neighbour_mean - a.p50_aqi >= 5 THEN 'worse'
         WHEN a.p50_aqi - neighbour_mean >= 5 THEN 'better' ELSE 'similar' END AS contrast
FROM places a LEFT JOIN places b
    ON a.month_start = b.month_start AND (a.latitude, a.longitude) <> (b.latitude, b.longitude)
    AND {distance("a", "b")} <= 1500
GROUP BY a.month_start, a.latitude, a.longitude, a.p50_aqi"""

NEIGHBOUR_CORRELATION = f"""
WITH hourly AS {HOURLY}, places AS (SELECT DISTINCT latitude, longitude FROM hourly),
pairs AS MATERIALIZED (
    SELECT a.latitude AS latitude_a, a.longitude AS longitude_a, b.latitude AS latitude_b,
        b.longitude AS longitude_b, {distance("a", "b")} AS distance_m
    FROM places a, places b
    WHERE (a.latitude, a.longitude) < (b.latitude, b.longitude) AND distance_m <= 1500),
one_side AS MATERIALIZED (
    SELECT pairs.*, hour_start, aqi AS x
    FROM pairs JOIN hourly ON latitude = latitude_a AND longitude = longitude_a)
SELECT latitude_a, longitude_a, latitude_b, longitude_b, distance_m, count(*) AS common_hours,
    count(*) FILTER (x = aqi) AS equal_hours, avg(abs(x - aqi)) AS mean_abs_difference,
    if(min(x) < max(x) AND min(aqi) < max(aqi), corr(x, aqi), NULL) AS correlation
FROM one_side JOIN hourly
    ON latitude = latitude_b AND longitude = longitude_b AND hourly.hour_start = one_side.hour_start
GROUP BY ALL HAVING count(*) >= 100"""

FILL_UNMEASURED_POINTS = f"""
WITH RECURSIVE points AS (
    SELECT DISTINCT latitude, longitude FROM locations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
estimates(month_start, latitude, longitude, estimated_aqi, fill_round)
USING KEY (month_start, latitude, longitude) AS (
    SELECT month_start, latitude, longitude, avg_aqi, 0
    FROM {_CONFIDENT_MONTHLY_STATS} JOIN points USING (latitude, longitude)
    UNION ALL
    SELECT * FROM (
        SELECT month_start, p.latitude, p.longitude, avg(estimated_aqi), max(fill_round) + 1
        FROM estimates e, points p WHERE {distance("e", "p")} <= 1500 GROUP BY ALL
    ) ANTI JOIN recurring.estimates USING (month_start, latitude, longitude))
SELECT * FROM (SELECT DISTINCT date_trunc('month', datetime)::DATE AS month_start FROM readings)
CROSS JOIN points LEFT JOIN estimates USING (month_start, latitude, longitude)"""

CLEAN_AIR_ZONES = f"""
WITH RECURSIVE members AS (SELECT *, location_rank AS id FROM {ALL_TIME_RANKED} WHERE is_top),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM members x, members y WHERE {distance("x", "y")} <= 1500),
{_COMPONENTS}
SELECT latitude, longitude, location_rank, component AS zone_id,
    count(*) OVER (PARTITION BY component) AS zone_size,
    min(p50_aqi) OVER (PARTITION BY component) AS zone_min_p50
FROM members JOIN components USING (id)"""

POOR_AIR_EVENTS = f"""
WITH RECURSIVE members AS (
    SELECT *, row_number() OVER (ORDER BY day, latitude, longitude) AS id FROM (
        SELECT hour_start::DATE AS day, latitude, longitude, min(aqi) AS worst
        FROM {HOURLY} WHERE aqi < 50 GROUP BY ALL HAVING count(*) >= 6)),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM members x JOIN members y USING (day)
    WHERE {distance("x", "y")} <= 1500
    UNION ALL
    SELECT x.id, y.id FROM members x JOIN members y USING (latitude, longitude)
    WHERE abs(x.day - y.day) = 1),
{_COMPONENTS}
SELECT min(day) AS first_day, arg_min(m.latitude, id) AS latitude,
    arg_min(m.longitude, id) AS longitude, max(day) AS last_day,
    count(DISTINCT (m.latitude, m.longitude)) AS location_count, count(*) AS location_days,
    min(worst) AS worst_aqi
FROM members m JOIN components USING (id) GROUP BY component"""
