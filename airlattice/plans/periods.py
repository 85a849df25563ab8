"""Request periods, derived from a table of runs or from a single run's arguments."""

import re
from calendar import monthrange
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from airlattice.functions import sql_string_literal
from airlattice.functions.clock import (
    PERIOD_DAYS,
    as_utc,
    day_end,
    from_micros,
    period_end,
    period_start,
    utc_month,
)

# Maximum number of hours the service returns per request.
PAGE_HOURS = 168

_MONTH_TEXT = "(?!0000)([0-9]{4})-(0?[1-9]|1[0-2])"


@dataclass(frozen=True, order=True)
class Period:
    """A time interval with inclusive start and end."""

    start: datetime
    end: datetime

    def pages(self) -> Iterator["Period"]:
        """Split the period into pages that each fit in one response."""
        page_duration = timedelta(hours=PAGE_HOURS)
        start = self.start
        while start <= self.end:
            yield Period(
                start, min(start + page_duration - timedelta(seconds=1), self.end)
            )
            start += page_duration


def trailing_periods(runs: DataFrame) -> DataFrame:
    """Add each weekly run's period: the last days of the month ``month_offset`` months earlier.

    Both bounds are at 23:59:59, so the default seven days span 144 hours.
    """
    last_day = f"last_day(add_months({utc_month('as_of')}, -coalesce(month_offset, 0)))"
    first_day = f"date_sub({last_day}, coalesce(day_count, {PERIOD_DAYS}) - 1)"
    return runs.selectExpr(
        "*",
        f"{day_end(first_day)} AS period_start",
        f"{day_end(last_day)} AS period_end",
    )


def split_month_periods(runs: DataFrame) -> DataFrame:
    """Split each distinct valid ``month_text`` into seven-day periods, truncated at month end."""
    pattern = sql_string_literal(rf"\A{_MONTH_TEXT}\z")
    year, month = (
        f"try_cast(regexp_extract(month_text, {pattern}, {n}) AS int)" for n in (1, 2)
    )
    months = (
        runs.selectExpr(f"make_date({year}, {month}, 1) AS month").dropna().distinct()
    )
    day_offsets = f"explode(sequence(0, dayofmonth(last_day(month)) - 1, {PERIOD_DAYS})) AS days_in"
    start_day = "date_add(month, days_in)"
    return months.selectExpr("month", day_offsets).selectExpr(
        f"{period_start(start_day)} AS period_start",
        f"{period_end(start_day)} AS period_end",
    )


def collect_periods(periods: DataFrame) -> list[Period]:
    """Collect periods to the driver as a sorted list. There are at most five per month."""
    rows = periods.selectExpr(
        "unix_micros(period_start)", "unix_micros(period_end)"
    ).collect()
    return sorted(Period(from_micros(start), from_micros(end)) for start, end in rows)


def weekly_period(
    as_of: datetime, month_offset: int = 0, days: int = PERIOD_DAYS
) -> Period:
    """Return the period of one weekly run, using the same logic as ``trailing_periods``."""
    as_of_utc = as_utc(as_of)
    year, month = divmod(as_of_utc.year * 12 + as_of_utc.month - 1 - month_offset, 12)
    end = datetime(
        year, month + 1, monthrange(year, month + 1)[1], 23, 59, 59, tzinfo=UTC
    )
    return Period(end - timedelta(days=days - 1), end)


def month_periods(month: str) -> list[Period]:
    """Return the backfill periods for a month in ``YYYY-MM`` format."""
    if not (match := re.fullmatch(_MONTH_TEXT, month)):
        raise ValueError(f"the month must be written as YYYY-MM, not {month!r}")
    make_datetime = partial(datetime, int(match[1]), int(match[2]), tzinfo=UTC)
    last_day = monthrange(int(match[1]), int(match[2]))[1]
    return [
        Period(
            make_datetime(day),
            make_datetime(min(day + PERIOD_DAYS - 1, last_day), 23, 59, 59),
        )
        for day in range(1, last_day + 1, PERIOD_DAYS)
    ]
