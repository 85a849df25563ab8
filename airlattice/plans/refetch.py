"""Plan the minimum set of requests needed to fill a month's data gaps."""

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.clock import hour_start
from airlattice.operators.coverage import daily_coverage
from airlattice.operators.records import round_coordinates
from airlattice.plans.periods import PAGE_HOURS, month_periods
from airlattice.plans.requests import backfill_points
from airlattice.schemas import LOCATION

_DAY_BIT_STRING = "reverse(lpad(bin(coalesce(mask, 0)), 24, '0'))"
# Matches up to one page starting at a missing hour. The lookahead captures the rest of the month
# from that hour onward.
_NEXT_REQUEST_PATTERN = f"(?=(0.*)).{{1,{PAGE_HOURS}}}"
_LAST_MISSING_OFFSET = "length(trim(TRAILING '1' FROM page)) - 1"


def plan_gap_requests(
    locations: DataFrame, readings: DataFrame, month: str
) -> DataFrame:
    """Plan single-page requests covering each point's missing hours in ``month`` (``YYYY-MM``).

    Greedily starting each request at the earliest uncovered hour is optimal. Each point's month is
    encoded as an hourly bit string (0 = missing), and a regular expression does the greedy scan.
    """
    periods = month_periods(month)
    first, last = (
        int(t.timestamp()) // 3600 for t in (periods[0].start, periods[-1].end)
    )
    in_month = f"datetime >= {hour_start(str(first))} AND datetime < {hour_start(str(last + 1))}"
    masks = ", ".join(
        f"bit_or(measured) FILTER (WHERE unix_date(utc_day) = {day})"
        for day in range(first // 24, last // 24 + 1)
    )
    coverage = (
        round_coordinates(
            daily_coverage(readings.where(f"{in_month} AND aqi IS NOT NULL"))
        )
        .groupBy(*LOCATION)
        .agg(
            *exprs(
                f"array_join(transform(array({masks}), mask -> {_DAY_BIT_STRING}), '') AS digits"
            )
        )
    )

    hours = last - first + 1
    suffixes = f"regexp_extract_all(coalesce(digits, repeat('0', {hours})), '{_NEXT_REQUEST_PATTERN}')"
    return (
        backfill_points(locations)
        .join(coverage, list(LOCATION), "left")
        .selectExpr(*LOCATION, f"explode({suffixes}) AS rest")
        .selectExpr(
            "*",
            f"{last + 1} - length(rest) AS start",
            f"left(rest, {PAGE_HOURS}) AS page",
        )
        .selectExpr(
            *LOCATION,
            f"{hour_start('start')} AS first_hour",
            f"{hour_start(f'start + {_LAST_MISSING_OFFSET}')} AS last_hour",
            "bigint(length(replace(page, '1'))) AS missing_hours",
        )
    )
