"""Data quality profiles for stored readings and incoming records."""

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.clock import utc_month
from airlattice.functions.measures import percentile
from airlattice.operators.records import clean_records, round_coordinates
from airlattice.operators.stats import summarize, value_counts
from airlattice.schemas import LOCATION, MAIN_INDEX, MAIN_INDEX_MAX, READING_KEY

LATE_AFTER_HOURS = 168

_MICROS_PER_HOUR = 3_600_000_000


def readings_profile(readings: DataFrame) -> DataFrame:
    """Count null, fallback, out-of-range, duplicate and conflicting readings per month.

    The counts roll up from keys to locations to rounded points to months, so distinct counts do
    not expand the input and no single task has to process a whole month.
    """
    is_main_index = f"aqi_code <=> '{MAIN_INDEX}'"
    per_key = readings.groupBy(*READING_KEY).agg(
        *exprs(
            "count(*) AS copies",
            "count_if(aqi IS NULL) AS nulls",
            f"count_if(NOT {is_main_index}) AS fallbacks",
            f"count_if({is_main_index} AND (aqi < 0 OR aqi > {MAIN_INDEX_MAX})) AS impossible",
            "min(aqi) < max(aqi) AS values_differ",
        )
    )
    count_exprs = {
        "row_count": "sum(copies)",
        "null_aqi_rows": "sum(nulls)",
        "fallback_rows": "sum(fallbacks)",
        "out_of_range_rows": "sum(impossible)",
        "off_hour_rows": f"sum(if(unix_micros(datetime) % {_MICROS_PER_HOUR} = 0, 0, copies))",
        "key_count": "count(*)",
        "repeated_keys": "count_if(copies > 1)",
        "conflicting_keys": "count_if(values_differ OR (nulls > 0 AND nulls < copies))",
    }
    sum_aggs = exprs(*(f"sum({name}) AS {name}" for name in count_exprs))
    per_location = per_key.groupBy(
        *LOCATION, *exprs(f"{utc_month('datetime')} AS month_start")
    ).agg(
        *exprs(*(f"{count_expr} AS {name}" for name, count_expr in count_exprs.items()))
    )
    return (
        round_coordinates(per_location)
        .groupBy(*LOCATION, "month_start")
        .agg(*sum_aggs, *exprs("count(*) AS spellings"))
        .groupBy("month_start")
        .agg(*sum_aggs, *exprs("count_if(spellings > 1) AS split_points"))
    )


def category_shares(readings: DataFrame) -> DataFrame:
    """Compute the distribution of raw category labels per location and AQI code."""
    window = "PARTITION BY latitude, longitude, aqi_code"
    per_category = readings.groupBy(*LOCATION, "aqi_code", "category").agg(
        *exprs("count(*) AS row_count", "min(aqi) AS min_aqi", "max(aqi) AS max_aqi")
    )
    return per_category.selectExpr(
        "* EXCEPT (min_aqi, max_aqi)",
        f"row_count / sum(row_count) OVER ({window}) AS row_share",
        "min_aqi",
        "max_aqi",
        f"row_number() OVER ({window} ORDER BY row_count DESC, category NULLS LAST) = 1"
        " AS is_most_common",
    )


def lateness_profile(records: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Summarize record arrival delay in whole hours, per job name and event month."""
    lag_us = "(unix_micros(received_at) - unix_micros(datetime))"
    delays = clean_records(records).selectExpr(
        "run_id",
        f"{utc_month('datetime')} AS month_start",
        f"({lag_us} - pmod({lag_us}, {_MICROS_PER_HOUR})) div {_MICROS_PER_HOUR} AS delay",
    )
    delay_counts = (
        value_counts(delays, ["run_id", "month_start"], "delay")
        .join(job_runs.select("run_id", "job_name"), "run_id", "left")
        .fillna({"job_name": "unknown"})
    )
    measures = [
        "sum(weight) AS record_count",
        f"{percentile(50, 'delay')} AS p50_delay",
        f"{percentile(99, 'delay')} AS p99_delay",
        "max(delay) AS max_delay",
        f"sum(if(delay > {LATE_AFTER_HOURS}, weight, 0)) AS late_records",
    ]
    return summarize(delay_counts, ["job_name", "month_start"], measures, "delay")
