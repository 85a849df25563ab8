"""Boundary tests for planning and ranking rules, with hand-computed expected values."""

import pytest

from airlattice.operators.map_views import list_timeframes
from airlattice.operators.ranking import top_percent_locations
from airlattice.operators.stats import all_time_stats, build_map_stats
from airlattice.plans.periods import Period, month_periods, weekly_period
from airlattice.plans.requests import (
    backfill_requests,
    backfill_workload,
    select_rotation_group,
)
from airlattice.schemas import READINGS
from airlattice.streaming.alerts import merge_episodes
from tests.support import at, frame, collect_sorted_rows


def points(spark, count):
    return spark.range(count).selectExpr(
        "id AS loc_idx", "double(id) latitude", "0d longitude"
    )


def copies(count, latitude, timestamp, aqi=None):
    return [(float(latitude), 0.0, at(timestamp), aqi, None, None)] * count


def test_weekly_period_covers_last_144_hours_of_month():
    july_period = Period(at("2025-07-25 23:59:59"), at("2025-07-31 23:59:59"))
    assert weekly_period(at("2025-07-10")) == july_period
    leap_year_period = Period(at("2024-02-27 23:59:59"), at("2024-02-29 23:59:59"))
    assert (
        weekly_period(at("2024-05-31 23:00"), month_offset=3, days=3)
        == leap_year_period
    )


@pytest.mark.parametrize(
    ("month", "count", "last_days"),
    [("2025-02", 4, (22, 28)), ("2024-2", 5, (29, 29)), ("2025-07", 5, (29, 31))],
)
def test_last_period_is_clipped_to_month_end(spark, month, count, last_days):
    periods = month_periods(month)
    assert len(periods) == count
    assert (periods[-1].start.day, periods[-1].end.day) == last_days


@pytest.mark.parametrize("as_of", ["2027-01-01", "2027-01-10 23:59"])
def test_iso_weeks_53_and_1_select_same_rotation_group(spark, as_of):
    selected_df = select_rotation_group(points(spark, 8), at(as_of))
    assert collect_sorted_rows(selected_df.select("loc_idx")) == [(1,), (5,)]


def test_period_is_complete_with_150_rows_from_one_stored_location(spark):
    stored_rows = [
        *copies(149, 0, "2024-02-01", aqi=5),
        *copies(1, 0, "2024-02-08", aqi=5),
        *copies(75, 1, "2024-02-01"),
        *copies(75, 1, "2024-02-07 23:59:59"),
        *copies(75, 2, "2024-02-03"),
        *copies(75, 2.000001, "2024-02-03"),
        *copies(150, 3.000001, "2024-02-03"),
    ]
    first_week = month_periods("2024-02")[:1]
    requests_df = backfill_requests(
        points(spark, 5), frame(spark, stored_rows, READINGS), first_week, 2
    )
    batches = collect_sorted_rows(
        requests_df.select("loc_idx", "batch_id", "batch_pos")
    )
    assert batches == [(0, 0, 0), (2, 0, 1), (4, 1, 0)]


@pytest.mark.parametrize(
    ("count", "expected"), [(0, (0, 0)), (1000, (1, 0)), (2001, (3, 42))]
)
def test_backfill_pauses_only_between_batches(spark, count, expected):
    first_week = month_periods("2024-02")[:1]
    workload_df = backfill_workload(
        points(spark, count), frame(spark, [], READINGS), first_week
    )
    assert collect_sorted_rows(workload_df.select("batches", "pause_seconds")) == [
        expected
    ]


def test_all_time_stats_for_values_1_to_100(spark):
    rows = [
        row for aqi in (*range(1, 101), None) for row in copies(1, 0, "2025-07-01", aqi)
    ]
    stats_df = all_time_stats(frame(spark, rows + copies(1, 1, "2025-07-01"), READINGS))
    assert collect_sorted_rows(stats_df) == [
        (0, 0, 50, 10, 1, 50.5, 0.21, 100, 5010015199)
    ]


def test_timeframes_list_months_with_aqi_values_then_all_time(spark):
    rows = copies(1, 0, "2025-07-01", 1) + copies(1, 0, "2025-06-30 23:59:59", 1)
    stats_df = build_map_stats(
        frame(spark, rows + copies(1, 0, "2025-08-01"), READINGS)
    )
    assert list_timeframes(stats_df) == ["2025-06 (June)", "2025-07 (July)", "All Time"]


def test_small_samples_rank_last_and_ties_break_by_coordinates(spark):
    rows = copies(99, 0, "2025-07-01", 100) + copies(100, 2, "2025-07-01", 1)
    stats_df = all_time_stats(
        frame(spark, rows + copies(100, 1, "2025-07-01", 1), READINGS)
    )
    ranks_df = top_percent_locations(stats_df, 100, within=()).select(
        "location_rank", "latitude"
    )
    assert collect_sorted_rows(ranks_df) == [(1, 1), (2, 2), (3, 0)]


def test_alert_ends_after_gap_of_exactly_three_hours(spark):
    timestamps = [
        at(f"2024-01-01 {time_of_day}")
        for time_of_day in ("00:00", "02:59:59", "05:59:59")
    ]
    schema = (
        "latitude double, longitude double, first_poor_at timestamp, last_poor_at timestamp, "
        "poor_times bigint, worst_aqi bigint"
    )
    alerts_df = merge_episodes(
        frame(spark, [(0.0, 0.0, t, t, 1, 9) for t in timestamps], schema)
    )
    assert collect_sorted_rows(alerts_df) == [
        (0, 0, *timestamps[:2], 2, 9),
        (0, 0, timestamps[2], timestamps[2], 1, 9),
    ]
