"""Deduplicated hourly time series per location, and the metrics derived from them.

A location's *hourly value* is its maximum main-index reading within 0..100 in a UTC hour.
Duplicates are aggregated before the first shuffle. A series then has at most 8,784 values a year,
however often the location was stored, so windows partitioned by location are bounded in size.
"""

from pyspark.sql import DataFrame

from airlattice.functions import exprs, evaluate_once
from airlattice.functions.clock import hour_of_day, hour_start, utc_date
from airlattice.functions.scoring import CONFIDENT_POINTS
from airlattice.operators.sites import SITE_WINDOW, SITE_KEY, partition_by_site
from airlattice.schemas import (
    EXCELLENT_AQI_THRESHOLD,
    LOCATION,
    MAIN_INDEX,
    MAIN_INDEX_MAX,
    POOR_AQI_THRESHOLD,
)

HOURS_OF_DAY = range(24)
IS_USABLE = f"aqi_code = '{MAIN_INDEX}' AND aqi >= 0 AND aqi <= {MAIN_INDEX_MAX}"
HOUR_WINDOW = f"{SITE_WINDOW} ORDER BY hour"


def for_each_hour(template: str, separator: str = ", ") -> str:
    """Repeat an expression for the 24 hours of a day, substituting each hour for ``{h}``."""
    return separator.join(template.format(h=hour) for hour in HOURS_OF_DAY)


# Count and sum of the non-null values in a day's ``hours`` array.
DAY_HOUR_COUNT = f"({for_each_hour('int(hours[{h}] IS NOT NULL)', ' + ')})"
DAY_TOTAL = f"({for_each_hour('coalesce(hours[{h}], 0)', ' + ')})"

_MEDIAN_POSITION = "int((hour_count - 1) div 2)"


def pack_days(readings: DataFrame, value_expr: str) -> DataFrame:
    """Pack hourly maxima of ``value_expr`` into an ``hours`` array per location and ``utc_day``.

    Shuffling days instead of hours cuts the number of rows and keys by a factor of 24.
    """
    with_hour_slot = readings.selectExpr(
        *LOCATION,
        f"{utc_date('datetime')} AS utc_day",
        f"{hour_of_day('datetime')} AS slot",
        f"tinyint({value_expr}) AS value",
    )
    hours_expr = f"array({for_each_hour('max(value) FILTER (WHERE slot = {h})')})"
    return with_hour_slot.groupBy(*LOCATION, "utc_day").agg(
        *exprs(f"{hours_expr} AS hours")
    )


def daily_values(readings: DataFrame) -> DataFrame:
    """Return the hourly values packed by day, with nulls for missing hours."""
    return pack_days(readings.where(IS_USABLE), "aqi")


def unpack_hours(days: DataFrame) -> DataFrame:
    """Explode non-null hours into rows with ``hour_of_day``, ``hour`` (since epoch) and ``aqi``."""
    return (
        days.selectExpr("* EXCEPT (hours)", "posexplode(hours) AS (hour_of_day, value)")
        .where("value IS NOT NULL")
        .selectExpr(
            "* EXCEPT (value)",
            "unix_date(utc_day) * 24L + hour_of_day AS hour",
            "bigint(value) AS aqi",
        )
    )


def hourly_values(readings: DataFrame) -> DataFrame:
    """Return one row per hourly value, already partitioned with ``partition_by_site``."""
    return unpack_hours(partition_by_site(daily_values(readings)))


def daily_summary(readings: DataFrame) -> DataFrame:
    """Compute daily AQI statistics per location, including the min, max, mean and median."""
    days = daily_values(readings).selectExpr(
        "*", "sort_array(array_compact(hours)) AS sorted"
    )
    return days.selectExpr(
        *LOCATION,
        "utc_day",
        "size(sorted) AS hour_count",
        "bigint(sorted[0]) AS min_aqi",
        "bigint(element_at(sorted, -1)) AS max_aqi",
        "aggregate(sorted, 0, (total, aqi) -> total + aqi) / size(sorted) AS avg_aqi",
        "bigint(sorted[int((size(sorted) - 1) div 2)]) AS p50_aqi",
        f"size(filter(sorted, aqi -> aqi >= {EXCELLENT_AQI_THRESHOLD})) AS hours_ge80",
        "int(array_position(hours, sorted[0])) - 1 AS worst_hour",
    )


def well_measured_months(readings: DataFrame) -> DataFrame:
    """Compute the mean and median for each location and ``month`` with enough hourly values.

    A month has at most 744 values, so its ``days`` and ``sorted`` arrays fit in a single row.
    """
    sorted_values = evaluate_once(
        "reverse(slice(sort_array(flatten(days.hours), false), 1, hour_count))"
    )
    return (
        daily_values(readings)
        .groupBy(*LOCATION, *exprs("trunc(utc_day, 'month') AS month"))
        .agg(
            *exprs(
                "collect_list(struct(utc_day, hours)) AS days",
                f"int(sum({DAY_HOUR_COUNT})) AS hour_count",
                f"sum({DAY_TOTAL}) / sum({DAY_HOUR_COUNT}) AS avg_aqi",
            )
        )
        .where(f"hour_count >= {CONFIDENT_POINTS}")
        .selectExpr("*", f"{sorted_values} AS sorted")
        .selectExpr("*", f"bigint(sorted[{_MEDIAN_POSITION}]) AS p50_aqi")
    )


def rolling_mean(readings: DataFrame, window_hours: int = 24) -> DataFrame:
    """Return each hourly value with the mean and min of the last ``window_hours`` clock hours."""
    window = f"{HOUR_WINDOW} RANGE {window_hours - 1} PRECEDING"
    return hourly_values(readings).selectExpr(
        *LOCATION,
        f"{hour_start('hour')} AS hour_start",
        "aqi",
        f"int(count(*) OVER ({window})) AS window_hours",
        f"avg(aqi) OVER ({window}) AS rolling_mean",
        f"min(aqi) OVER ({window}) AS rolling_min",
    )


def find_constant_runs(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours with the same value at a location."""
    value_window = f"OVER ({SITE_WINDOW}, aqi ORDER BY hour)"
    lead_offset = min_hours - 1
    # Gaps and islands: for a given value, hour minus row number is constant within a run. Only the
    # few rows with at least min_hours remaining in their run need to be grouped.
    with_run_id = hourly_values(readings).selectExpr(
        "*",
        f"hour - row_number() {value_window} AS run",
        f"lead(hour, {lead_offset}) {value_window} = hour + {lead_offset} AS lasts",
    )
    runs = (
        with_run_id.where("lasts")
        .groupBy(*SITE_KEY, "aqi", "run")
        .agg(*exprs("min(hour) AS first", f"max(hour) + {lead_offset} AS last"))
    )
    return runs.selectExpr(
        *LOCATION,
        f"{hour_start('first')} AS run_start",
        f"{hour_start('last')} AS run_end",
        "last - first + 1 AS run_hours",
        "aqi",
    )


def poor_air_episodes(readings: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find runs of consecutive poor-AQI hours, with their severity and the next excellent hour."""
    is_poor = f"aqi < {POOR_AQI_THRESHOLD}"
    is_excellent = f"aqi >= {EXCELLENT_AQI_THRESHOLD}"
    # In descending order, the next excellent hour is a running minimum, computed in one pass.
    descending_window = f"{HOUR_WINDOW} DESC ROWS UNBOUNDED PRECEDING"
    poor_hours = (
        hourly_values(readings)
        .where(f"{is_poor} OR {is_excellent}")
        .selectExpr(
            "*",
            f"hour + count_if({is_poor}) OVER ({descending_window}) AS episode",
            f"min(if({is_excellent}, hour, NULL)) OVER ({descending_window}) AS recovery",
        )
        .where(is_poor)
    )
    episodes = poor_hours.groupBy(*SITE_KEY, "episode").agg(
        *exprs(
            f"{hour_start('min(hour)')} AS episode_start",
            f"{hour_start('max(hour)')} AS episode_end",
            "count(*) AS episode_hours",
            "min(aqi) AS worst_aqi",
            f"{hour_start('min(struct(aqi, hour)).hour')} AS worst_at",
            f"sum({POOR_AQI_THRESHOLD} - aqi) AS shortfall",
            f"{hour_start('min(recovery)')} AS recovered_at",
        )
    )
    return episodes.where(f"episode_hours >= {min_hours}").drop("site", "episode")


def hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Compute AQI statistics per location and hour of day, ranking the hours from best to worst.

    A location's packed days (at most 366 a year) are collected into one row, then aggregated and
    ranked with array functions. This avoids exploding to one row per hourly value in any task.
    """
    sorted_values = "sort_array(array_compact(transform(days, day -> day[hour])))"
    hourly_stats = f"""transform(by_hour, (sorted, hour) -> if(size(sorted) = 0, NULL, struct(
        aggregate(sorted, 0L, (total, aqi) -> total + aqi) / size(sorted) AS avg_aqi,
        -hour AS earliness,
        bigint(size(sorted)) AS day_count,
        bigint(sorted[int((size(sorted) - 1) div 10)]) AS p10_aqi,
        size(filter(sorted, aqi -> aqi >= {EXCELLENT_AQI_THRESHOLD})) / size(sorted) AS share_ge80
    )))"""
    ranked_hours = f"sort_array(array_compact({hourly_stats}), false)"
    return (
        partition_by_site(daily_values(readings))
        .groupBy(*SITE_KEY)
        .agg(*exprs("collect_list(hours) AS days"))
        .selectExpr(
            *LOCATION, f"transform(sequence(0, 23), hour -> {sorted_values}) AS by_hour"
        )
        .selectExpr(*LOCATION, f"posexplode({ranked_hours}) AS (place, hour)")
        .selectExpr(
            *LOCATION,
            "-hour.earliness AS hour_of_day",
            "hour.day_count",
            "hour.avg_aqi",
            "hour.p10_aqi",
            "hour.share_ge80",
            "place + 1 AS hour_rank",
        )
    )


def fill_short_gaps(readings: DataFrame, max_hours: int = 6) -> DataFrame:
    """Return linearly interpolated values for the missing hours in gaps of up to ``max_hours``."""
    gaps = hourly_values(readings).selectExpr(
        *LOCATION,
        "hour",
        "aqi AS aqi_before",
        f"lead(aqi) OVER ({HOUR_WINDOW}) AS aqi_after",
        f"int(lead(hour) OVER ({HOUR_WINDOW}) - hour - 1) AS gap_hours",
    )
    return (
        gaps.where(f"gap_hours BETWEEN 1 AND {max_hours}")
        .selectExpr("*", "explode(sequence(1, gap_hours)) AS step")
        .selectExpr(
            *LOCATION,
            f"{hour_start('hour + step')} AS hour_start",
            "gap_hours",
            "aqi_before",
            "aqi_after",
            "aqi_before + (aqi_after - aqi_before) * step / (gap_hours + 1) AS filled_aqi",
        )
    )


def worst_hours_by_month(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's hours with the most poor-AQI locations, and the worst one in each."""
    location_struct = "struct(aqi AS worst_aqi, latitude AS worst_latitude, longitude AS worst_longitude)"
    hourly_stats = (
        unpack_hours(daily_values(readings))
        .groupBy("hour")
        .agg(
            *exprs(
                "trunc(min(utc_day), 'month') AS month_start",
                "count(*) AS location_count",
                f"count_if(aqi < {POOR_AQI_THRESHOLD}) AS poor_locations",
                "avg(aqi) AS avg_aqi",
                f"min({location_struct}) AS worst",
            )
        )
    )
    rank_window = "PARTITION BY month_start ORDER BY poor_locations DESC, hour"
    ranked = hourly_stats.selectExpr(
        "month_start",
        f"row_number() OVER ({rank_window}) AS hour_rank",
        f"{hour_start('hour')} AS hour_start",
        "location_count",
        "poor_locations",
        "avg_aqi",
        "worst.*",
    )
    return ranked.where(f"hour_rank <= {top_n}")


def detect_anomalies(readings: DataFrame, threshold: int = 5) -> DataFrame:
    """Find hours more than ``threshold`` median absolute deviations from their monthly median."""
    mad_expr = f"sort_array(transform(sorted, value -> abs(value - p50_aqi)))[{_MEDIAN_POSITION}]"
    months = well_measured_months(readings).selectExpr(
        *LOCATION, "days", "p50_aqi", f"{mad_expr} AS median_deviation"
    )
    scored = unpack_hours(
        months.selectExpr("* EXCEPT (days)", "inline(days)")
    ).selectExpr(
        *LOCATION,
        f"{hour_start('hour')} AS hour_start",
        "aqi",
        "p50_aqi",
        "median_deviation",
        "(aqi - p50_aqi) / greatest(median_deviation, 1) AS score",
    )
    return scored.where(f"abs(score) > {threshold}")
