"""DuckDB SQL equivalents of the deterministic queries in ``airlattice.queries.learning``."""

from airlattice.queries.archive_sql import ARCHIVE_ALL_INDEXES
from airlattice.queries.common_sql import HOURLY

CALIBRATE_LOCAL_INDEXES = f"""
WITH indexes AS ({ARCHIVE_ALL_INDEXES}),
pairs AS (
    SELECT other.aqi_code, other.aqi AS x, main.aqi AS y
    FROM indexes main JOIN indexes other USING (object_name, hour_pos)
    WHERE main.is_preferred AND main.aqi_code = 'uAQI' AND other.aqi_code <> 'uAQI'
      AND x IS NOT NULL AND y IS NOT NULL),
lines AS (
    SELECT aqi_code, count(*) AS pair_count, regr_slope(y, x) AS slope,
        regr_intercept(y, x) AS intercept
    FROM pairs GROUP BY aqi_code HAVING count(DISTINCT x) > 1)
SELECT aqi_code, pair_count, slope, intercept, sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse
FROM lines JOIN pairs USING (aqi_code) GROUP BY ALL"""

CALIBRATED_FALLBACK_READINGS = f"""
SELECT DISTINCT latitude, longitude, datetime, aqi_code, aqi AS local_aqi,
    least(greatest(intercept + slope * aqi, 0), 100) AS calibrated_aqi
FROM readings JOIN ({CALIBRATE_LOCAL_INDEXES}) USING (aqi_code) WHERE aqi IS NOT NULL"""

_FIT_ITERATIONS = ",".join(
    f"""
levels_{iteration} AS MATERIALIZED (
    SELECT latitude, longitude, avg(aqi - effect) AS level
    FROM hourly JOIN effects_{iteration - 1} USING (hour_start) GROUP BY ALL),
effects_{iteration} AS MATERIALIZED (
    SELECT hour_start, avg(aqi - level) AS effect
    FROM hourly JOIN levels_{iteration} USING (latitude, longitude) GROUP BY ALL)"""
    for iteration in range(1, 11)
)

COVERAGE_ADJUSTED_SCORES = f"""
WITH hourly AS MATERIALIZED {HOURLY},
effects_0 AS (SELECT DISTINCT hour_start, 0 AS effect FROM hourly),
{_FIT_ITERATIONS}
SELECT latitude, longitude, count(*) AS hour_count, avg(aqi) AS raw_mean, level AS adjusted_mean
FROM hourly JOIN levels_10 USING (latitude, longitude) GROUP BY ALL"""
