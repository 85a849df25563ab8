"""Measurement coverage: period completeness, hourly gaps and freshness of listed locations."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.clock import (
    hour_of_day,
    hour_start,
    period_start,
    time_literal,
    utc_date,
)
from airlattice.functions.geo import is_valid_coordinate
from airlattice.operators.records import HAS_LOCATION, round_coordinates
from airlattice.operators.series import HOUR_WINDOW
from airlattice.operators.sites import SITE_KEY, partition_by_site
from airlattice.schemas import LOCATION

# Minimum row count for a 168-hour period to be considered complete.
COMPLETE_ROWS = 150
FULL_ROTATION = timedelta(weeks=4)


def daily_coverage(readings: DataFrame) -> DataFrame:
    """Return the row count and ``stored`` and ``measured`` hour bitmasks per location and day."""
    with_hour_bit = readings.selectExpr(
        "*",
        f"{utc_date('datetime')} AS utc_day",
        f"shiftleft(1, {hour_of_day('datetime')}) AS hour_bit",
    )
    return with_hour_bit.groupBy(*LOCATION, "utc_day").agg(
        *exprs(
            "count(*) AS row_count",
            "bit_or(hour_bit) AS stored",
            "bit_or(if(aqi IS NULL, 0, hour_bit)) AS measured",
        )
    )


def period_completeness(
    readings: DataFrame, min_rows: int = COMPLETE_ROWS
) -> DataFrame:
    """Apply the backfill's completeness check to every location and period that has rows.

    ``is_hollow`` flags periods that pass only because of duplicate rows or null values.
    """
    periods = (
        daily_coverage(readings)
        .groupBy(*LOCATION, *exprs(f"{period_start('utc_day')} AS period_start"))
        .agg(
            *exprs(
                "sum(row_count) AS row_count",
                "sum(bit_count(measured)) AS measured_hours",
            )
        )
    )
    return periods.selectExpr(
        "*",
        f"row_count >= {min_rows} AS is_complete",
        f"row_count >= {min_rows} AND measured_hours < {min_rows} AS is_hollow",
    )


def coverage_gaps(readings: DataFrame) -> DataFrame:
    """Return the gaps between each location's measured hours.

    ``null_hours`` counts the hours in a gap that are stored with a null value, which an
    insert-only merge can never fill.
    """
    stored_hours = (
        partition_by_site(daily_coverage(readings))
        # Skip hours in the interior of a same-day measured run, since they cannot border a gap.
        .selectExpr(
            "*", "measured & shiftleft(measured, 1) & shiftright(measured, 1) AS inside"
        )
        .selectExpr("*", "explode(sequence(0, 23)) AS slot")
        .where("bit_get(stored & ~inside, slot) = 1")
        .selectExpr(
            *SITE_KEY,
            "unix_date(utc_day) * 24L + slot AS hour",
            "bit_get(measured, slot) = 1 AS is_measured",
            "bit_get(measured, slot + 1) = 1 AS goes_on",
        )
    )
    boundaries = (
        stored_hours.selectExpr("*", f"row_number() OVER ({HOUR_WINDOW}) AS nth")
        .where("is_measured")
        .selectExpr(
            "*",
            f"lead(hour) OVER ({HOUR_WINDOW}) AS next_hour",
            f"bigint(lead(nth) OVER ({HOUR_WINDOW}) - nth - 1) AS null_hours",
        )
    )
    return boundaries.where("NOT goes_on AND next_hour > hour + 1").selectExpr(
        *LOCATION,
        f"{hour_start('hour + 1')} AS gap_start",
        f"{hour_start('next_hour - 1')} AS gap_end",
        "next_hour - hour - 1 AS gap_hours",
        "null_hours",
    )


def location_freshness(
    locations: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    max_age: timedelta = FULL_ROTATION,
) -> DataFrame:
    """Classify each rounded location as fresh, stale, never measured or unlisted."""
    reading_stats = readings.groupBy(*LOCATION).agg(
        *exprs(
            "count(*) AS stored",
            "max(datetime) FILTER (WHERE aqi IS NOT NULL) AS measured_at",
        )
    )
    listed = locations.where(HAS_LOCATION).selectExpr(*LOCATION, "true AS is_listed")
    points = (
        round_coordinates(reading_stats.unionByName(listed, allowMissingColumns=True))
        .groupBy(*LOCATION)
        .agg(
            *exprs(
                "count(is_listed) AS listed_rows",
                "coalesce(sum(stored), 0) AS stored_rows",
                "max(measured_at) AS last_measured_at",
            )
        )
    )
    freshness = f"""CASE
        WHEN listed_rows = 0 THEN 'unlisted'
        WHEN last_measured_at IS NULL THEN 'never_measured'
        WHEN last_measured_at < {time_literal(as_of - max_age)} THEN 'stale'
        ELSE 'fresh'
    END"""
    return points.selectExpr("*", f"{freshness} AS freshness")


def diff_location_lists(listed: DataFrame, uploaded: DataFrame) -> DataFrame:
    """Classify each valid, rounded location as added, removed or kept by the uploaded list."""
    combined = listed.selectExpr(*LOCATION, "false AS is_upload").unionByName(
        uploaded.selectExpr(*LOCATION, "true AS is_upload")
    )
    change_kind = "if(every(is_upload), 'added', if(any(is_upload), 'kept', 'removed'))"
    return (
        round_coordinates(combined.where(is_valid_coordinate()))
        .groupBy(*LOCATION)
        .agg(
            *exprs(
                f"{change_kind} AS change_kind",
                "count_if(NOT is_upload) AS listed_rows",
                "count_if(is_upload) AS uploaded_rows",
            )
        )
    )
