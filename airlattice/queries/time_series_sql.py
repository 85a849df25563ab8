"""DuckDB SQL equivalents of the queries in ``airlattice.queries.time_series``."""

from airlattice.queries.common_sql import HOURLY, percentile

DAILY_LOCATION_SUMMARY = f"""
SELECT latitude, longitude, hour_start::DATE AS utc_day, count(*)::INT AS hour_count,
    min(aqi) AS min_aqi, max(aqi) AS max_aqi, avg(aqi) AS avg_aqi, {percentile(50)} AS p50_aqi,
    count_if(aqi >= 80)::INT AS hours_ge80,
    first(hour(hour_start) ORDER BY aqi, hour_start)::INT AS worst_hour
FROM {HOURLY} GROUP BY latitude, longitude, utc_day"""

ROLLING_DAY_MEAN = f"""
SELECT *, (count(*) OVER recent)::INT AS window_hours, avg(aqi) OVER recent AS rolling_mean,
    min(aqi) OVER recent AS rolling_min
FROM {HOURLY}
WINDOW recent AS (
    PARTITION BY latitude, longitude ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)"""

POOR_AIR_EPISODES = f"""
WITH hourly AS {HOURLY},
episodes AS (
    SELECT latitude, longitude, min(hour_start) AS episode_start, max(hour_start) AS episode_end,
        count(*) AS episode_hours, min(aqi) AS worst_aqi,
        first(hour_start ORDER BY aqi, hour_start) AS worst_at, sum(50 - aqi)::BIGINT AS shortfall
    FROM (
        SELECT *, hour_start - to_hours(
            row_number() OVER (PARTITION BY latitude, longitude ORDER BY hour_start)) AS run
        FROM hourly WHERE aqi < 50)
    GROUP BY latitude, longitude, run HAVING count(*) >= 3)
SELECT e.*, good.hour_start AS recovered_at
FROM episodes e ASOF LEFT JOIN (FROM hourly WHERE aqi >= 80) good
    ON e.latitude = good.latitude AND e.longitude = good.longitude
    AND e.episode_end < good.hour_start"""

HOUR_OF_DAY_PROFILE = f"""
SELECT *, (row_number() OVER (
    PARTITION BY latitude, longitude ORDER BY avg_aqi DESC, hour_of_day))::INT AS hour_rank
FROM (
    SELECT latitude, longitude, hour(hour_start)::INT AS hour_of_day, count(*) AS day_count,
        sum(aqi) / count(*) AS avg_aqi, {percentile(10)} AS p10_aqi,
        avg((aqi >= 80)::INT) AS share_ge80
    FROM {HOURLY} GROUP BY latitude, longitude, hour_of_day)"""

FILL_SHORT_GAPS = f"""
WITH gaps AS (
    SELECT *, lead(aqi) OVER series AS aqi_after,
        date_diff('hour', hour_start, lead(hour_start) OVER series) - 1 AS g
    FROM {HOURLY} WINDOW series AS (PARTITION BY latitude, longitude ORDER BY hour_start))
SELECT latitude, longitude, hour_start + to_hours(k) AS hour_start, g::INT AS gap_hours,
    aqi AS aqi_before, aqi_after, aqi + (aqi_after - aqi) * k / (g + 1) AS filled_aqi
FROM gaps, range(1, 7) AS steps(k) WHERE k <= g AND g <= 6"""

WORST_HOURS_BY_MONTH = f"""
SELECT date_trunc('month', hour_start)::DATE AS month_start,
    (row_number() OVER (PARTITION BY month_start ORDER BY poor_locations DESC, hour_start))::INT
        AS hour_rank,
    *
FROM (
    SELECT hour_start, count(*) AS location_count, count(*) FILTER (aqi < 50) AS poor_locations,
        avg(aqi) AS avg_aqi, min(aqi) AS worst_aqi,
        first(latitude ORDER BY aqi, latitude, longitude) AS worst_latitude,
        first(longitude ORDER BY aqi, latitude, longitude) AS worst_longitude
    FROM {HOURLY} GROUP BY hour_start)
QUALIFY hour_rank <= 10"""

LOCATION_TREND = f"""
WITH days AS (FROM ({DAILY_LOCATION_SUMMARY}) WHERE hour_count >= 12)
SELECT latitude, longitude, count(DISTINCT earlier) + 1 AS day_count,
    count(*) FILTER (slope > 0) AS rising_pairs, count(*) FILTER (slope < 0) AS falling_pairs,
    {percentile(50, "slope")} AS slope_per_day
FROM (
    SELECT latitude, longitude, a.utc_day AS earlier,
        (b.p50_aqi - a.p50_aqi) / (b.utc_day - a.utc_day) AS slope
    FROM days a JOIN days b USING (latitude, longitude) WHERE a.utc_day < b.utc_day)
GROUP BY latitude, longitude"""

READING_ANOMALIES = f"""
WITH hourly AS (SELECT *, date_trunc('month', hour_start) AS month FROM {HOURLY}),
centred AS (
    FROM hourly JOIN (
        SELECT latitude, longitude, month, {percentile(50)} AS p50_aqi
        FROM hourly GROUP BY latitude, longitude, month HAVING count(*) >= 100
    ) USING (latitude, longitude, month))
SELECT latitude, longitude, hour_start, aqi, p50_aqi, median_deviation,
    (aqi - p50_aqi) / greatest(median_deviation, 1) AS score
FROM centred JOIN (
    SELECT latitude, longitude, month, {percentile(50, "abs(aqi - p50_aqi)")} AS median_deviation
    FROM centred GROUP BY latitude, longitude, month) USING (latitude, longitude, month)
WHERE abs(aqi - p50_aqi) > 5 * greatest(median_deviation, 1)"""
