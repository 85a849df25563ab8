"""Request planning for weekly runs and backfills."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.clock import time_literal, utc_date
from airlattice.functions.geo import is_valid_coordinate
from airlattice.operators.coverage import COMPLETE_ROWS
from airlattice.operators.joins import broadcast_if_small
from airlattice.operators.ordering import number_rows
from airlattice.operators.records import HAS_LOCATION, filter_period, round_coordinates
from airlattice.plans.periods import PAGE_HOURS, Period, trailing_periods
from airlattice.schemas import LOCATION

# Number of location groups that weekly runs rotate through.
ROTATION_GROUPS = 4
# Service rate limit: requests per batch, and seconds to pause between batches.
BATCH_SIZE = 1000
BATCH_PAUSE_S = 21

_ROTATION_GROUP_EXPR = f"int(pmod(loc_idx, {ROTATION_GROUPS})) AS rotation_group"


def distinct_points(locations: DataFrame) -> DataFrame:
    """Deduplicate locations by coordinates, keeping the lowest ``loc_idx``."""
    return (
        locations.where(HAS_LOCATION)
        .groupBy(*LOCATION)
        .agg(*exprs("min(loc_idx) AS loc_idx"))
    )


def backfill_points(locations: DataFrame) -> DataFrame:
    """Return the distinct points to backfill. Unlike weekly runs, backfills round coordinates."""
    return distinct_points(round_coordinates(locations))


def rotation_group(as_of: str, num_groups: int = ROTATION_GROUPS) -> str:
    """Build the SQL expression for the active group: the ISO week modulo ``num_groups``."""
    return f"(weekofyear({utc_date(as_of)}) % {num_groups})"


def select_rotation_group(
    locations: DataFrame, as_of: datetime, num_groups: int = ROTATION_GROUPS
) -> DataFrame:
    """Filter locations to the rotation group active in the week of ``as_of``."""
    active_group = rotation_group(time_literal(as_of), num_groups)
    return locations.where(f"pmod(loc_idx, {num_groups}) = {active_group}")


def build_requests(points: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Build one request per point and period, exploding within each partition to avoid a join."""
    return _explode_periods(points, periods).selectExpr(
        "*", f"{PAGE_HOURS} AS page_size"
    )


def weekly_requests(job_runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the location rows and period covered by each weekly run in ``job_runs``."""
    runs = trailing_periods(job_runs.where("job_name = 'weekly'")).selectExpr(
        "run_id",
        f"{rotation_group('as_of')} AS rotation_group",
        "period_start",
        "period_end",
    )
    points = locations.where(HAS_LOCATION).selectExpr("*", _ROTATION_GROUP_EXPR)
    return points.join(broadcast_if_small(runs), "rotation_group").selectExpr(
        "run_id",
        "loc_idx",
        "rotation_group",
        *LOCATION,
        "period_start",
        "period_end",
        f"{PAGE_HOURS} AS page_size",
    )


def rotation_balance(locations: DataFrame) -> DataFrame:
    """Count rows and total, out-of-range and redundant requests per rotation group.

    A request is redundant if an earlier location row, in any group, rounds to the same point.
    """
    requests = locations.groupBy(*exprs(_ROTATION_GROUP_EXPR), *LOCATION).agg(
        *exprs(
            "count(*) AS listings",
            "min(loc_idx) AS loc_idx",
            f"{is_valid_coordinate()} AS is_real",
        )
    )
    first_loc_idx = "min(loc_idx) OVER (PARTITION BY latitude, longitude, is_real)"
    return (
        round_coordinates(requests)
        .selectExpr("*", f"loc_idx > {first_loc_idx} AS is_repeat")
        .groupBy("rotation_group")
        .agg(
            *exprs(
                "sum(listings) AS listed_rows",
                f"sum(if({HAS_LOCATION}, 0, listings)) AS unlocated_rows",
                f"count_if({HAS_LOCATION}) AS requests",
                f"count_if({HAS_LOCATION} AND NOT is_real) AS out_of_range_requests",
                "count_if(is_real AND is_repeat) AS redundant_requests",
            )
        )
    )


def completed_locations(
    readings: DataFrame, periods: Sequence[Period], min_rows: int = COMPLETE_ROWS
) -> DataFrame:
    """Return the rounded points and periods where a single stored location reaches ``min_rows``.

    Duplicates and rows with null values are counted. Periods must not overlap. Each reading is
    assigned to its period by binary search, so this takes one scan, one count and no range join.
    """
    if periods:
        readings = filter_period(readings, min(periods).start, max(periods).end)
    completed = (
        readings.groupBy(
            *LOCATION,
            *exprs(f"{_containing_period_start(sorted(set(periods)))} AS period_start"),
        )
        .agg(*exprs("count(*) AS row_count"))
        .where(f"period_start IS NOT NULL AND row_count >= {min_rows}")
    )
    return round_coordinates(completed).select("period_start", *LOCATION).distinct()


def find_missing_requests(requests: DataFrame, completed: DataFrame) -> DataFrame:
    """Return the requests whose point and period are not in ``completed``."""
    return requests.join(completed, ["period_start", *LOCATION], "left_anti")


def assign_request_batches(
    requests: DataFrame, size: int = BATCH_SIZE, point_count: int | None = None
) -> DataFrame:
    """Assign ``batch_id`` and ``batch_pos`` to each period's requests, ordered by ``loc_idx``.

    Requests without that column, such as retries, are ordered by coordinates. ``point_count`` is
    an optional upper bound on requests per period and only affects the query plan.
    """
    sort_cols = ["loc_idx"] if "loc_idx" in requests.columns else LOCATION
    return number_rows(
        requests, ["period_start"], sort_cols, most=point_count
    ).selectExpr(
        *requests.columns,
        f"(position - 1) div {size} AS batch_id",
        f"int((position - 1) % {size}) AS batch_pos",
    )


def backfill_requests(
    points: DataFrame,
    readings: DataFrame,
    periods: Sequence[Period],
    batch_size: int = BATCH_SIZE,
    point_count: int | None = None,
) -> DataFrame:
    """Build and batch the outstanding requests for the ``backfill_points`` in ``periods``."""
    requests = build_requests(points, periods)
    missing = find_missing_requests(requests, completed_locations(readings, periods))
    return assign_request_batches(missing, batch_size, point_count)


def backfill_workload(
    points: DataFrame, readings: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Summarize skipped and required requests, batch count and total pause time per period."""
    skipped_counts = (
        completed_locations(readings, periods)
        .join(points, list(LOCATION), "left_semi")
        .groupBy("period_start")
        .agg(*exprs("count(*) AS complete"))
    )
    point_counts = _explode_periods(points.selectExpr("count(*) AS points"), periods)
    return point_counts.join(skipped_counts, "period_start", "left").selectExpr(
        "period_start",
        "period_end",
        "int((unix_seconds(period_end) + 1 - unix_seconds(period_start)) div 3600) AS period_hours",
        "coalesce(complete, 0) AS skipped",
        "points - skipped AS needed",
        f"ceil(needed / {BATCH_SIZE}) AS batches",
        f"greatest(batches - 1, 0) * {BATCH_PAUSE_S} AS pause_seconds",
    )


def _explode_periods(df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    structs = ", ".join(
        f"struct({time_literal(p.start)}, {time_literal(p.end)})" for p in periods
    )
    array = f"cast(array({structs}) AS array<struct<period_start timestamp, period_end timestamp>>)"
    return df.selectExpr("*", f"inline({array})")


def _containing_period_start(periods: Sequence[Period]) -> str:
    """Build a SQL expression for the start of the period containing ``datetime``, or null.

    ``periods`` must be sorted.
    """
    if len(periods) > 1:
        earlier = periods[: len(periods) // 2]
        later = periods[len(periods) // 2 :]
        boundary = time_literal(later[0].start)
        return f"if(datetime < {boundary}, {_containing_period_start(earlier)}, {_containing_period_start(later)})"
    if not periods:
        return "CAST(NULL AS timestamp)"
    start = time_literal(periods[0].start)
    end = time_literal(periods[0].end)
    return f"if(datetime >= {start} AND datetime <= {end}, {start}, NULL)"
