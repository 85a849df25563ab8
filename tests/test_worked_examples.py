"""Boundary-case tests for queries, using small synthetic inputs and hand-computed results."""

import json
import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from airlattice.queries.catalog import all_queries
from airlattice.sources.dataset import TABLE_SCHEMAS
from tests.support import to_arrow_table, at, collect_sorted_rows

DEFAULT_LOCATION = (1.0, 0.0)
MISSING_READING = object()
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
FIRST_WEEK = (at("2024-02-01"), at("2024-02-07 23:59:59"))
SECOND_WEEK = (at("2024-02-08"), at("2024-02-14 23:59:59"))


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the given tables, with all other tables empty."""

    def run_query(query_name, *args, **tables):
        for table, schema in TABLE_SCHEMAS.items():
            pq.write_table(
                to_arrow_table(tables.get(table, []), schema),
                tmp_path / f"{table}.parquet",
            )
        return collect_sorted_rows(
            all_queries()[query_name](spark, str(tmp_path), *args)
        )

    return run_query


def hour(offset):
    return at("2024-02-01") + timedelta(hours=offset)


def written(offset):
    return f"{hour(offset):%Y-%m-%dT%H:%M:%SZ}"


def make_point_north_of_origin(metres):
    return (math.degrees(metres / 6_371_000), 0.0)


def make_hourly_series(values, location=DEFAULT_LOCATION, start=0, code="uAQI"):
    indexed_values = enumerate(values, start)
    return [
        (*location, hour(n), value, code, None)
        for n, value in indexed_values
        if value is not MISSING_READING
    ]


def body(*entries):
    """Build a JSON response body. Each entry is an hour offset followed by ``(code, aqi)`` pairs."""
    hours_info = [
        {
            "dateTime": written(offset),
            "indexes": [{"code": c, "aqi": aqi} for c, aqi in indexes],
        }
        for offset, *indexes in entries
    ]
    return json.dumps({"hoursInfo": hours_info})


def archived(text, folder="a", updated_hour=0):
    return (f"raw_responses/{folder}/1_0.json", text, hour(updated_hour))


def replies(*attempts):
    """Build ``service_replies`` rows from ``(location, period, status, text)`` tuples."""
    return [
        (index, *location, *period, status, text, 1, hour(0))
        for index, (location, period, status, text) in enumerate(attempts)
    ]


def test_rolling_window_spans_24_clock_hours(ask):
    readings = (
        make_hourly_series([10, 999])
        + make_hourly_series([5])
        + make_hourly_series([20, 60], start=23)
    )
    assert ask("rolling_day_mean", readings=readings) == [
        (*DEFAULT_LOCATION, hour(0), 10, 1, 10.0, 10),
        (*DEFAULT_LOCATION, hour(23), 20, 2, 15.0, 10),
        (*DEFAULT_LOCATION, hour(24), 60, 2, 40.0, 20),
    ]


def test_stuck_value_run_requires_12_identical_hourly_values(ask):
    readings = make_hourly_series([7] * 11, start=-15) * 2 + make_hourly_series(
        [8] * 12, start=-4
    )
    assert ask("stuck_value_runs", readings=readings) == [
        (*DEFAULT_LOCATION, hour(-4), hour(7), 12, 8)
    ]


def test_episode_requires_three_hours_below_50_and_recovers_at_80(ask):
    result = ask(
        "poor_air_episodes",
        readings=make_hourly_series([49, 49, 50, 30, 10, 10, 79, 80]),
    )
    assert result == [
        (*DEFAULT_LOCATION, hour(3), hour(5), 3, 10, hour(4), 100, hour(7))
    ]


def test_hours_of_day_rank_by_mean_then_by_hour(ask):
    readings = make_hourly_series([80, 70, 90]) + make_hourly_series([60], start=24)
    assert ask("hour_of_day_profile", readings=readings) == [
        (*DEFAULT_LOCATION, 0, 2, 70.0, 60, 0.5, 2),
        (*DEFAULT_LOCATION, 1, 1, 70.0, 70, 0.0, 3),
        (*DEFAULT_LOCATION, 2, 1, 90.0, 90, 1.0, 1),
    ]


def test_interpolates_only_gaps_up_to_six_hours(ask):
    filled = ask(
        "fill_short_gaps",
        readings=make_hourly_series(
            [0, *[MISSING_READING] * 6, 70, *[MISSING_READING] * 7, 1]
        ),
    )
    assert filled == [
        (*DEFAULT_LOCATION, hour(n), 6, 0, 70, 10.0 * n) for n in range(1, 7)
    ]


def test_worst_hours_returns_ten_rows_and_breaks_ties_by_earliest_hour(ask):
    poor_air_readings = make_hourly_series(
        [49], (3.0, 0.0), 10
    ) * 2 + make_hourly_series([49], (2.0, 0.0), 10)
    assert ask(
        "worst_hours_by_month",
        readings=make_hourly_series([61] * 11) + poor_air_readings,
    ) == [
        (FEBRUARY, 1, hour(10), 3, 2, 53.0, 49, 2.0, 0.0),
        *(
            (FEBRUARY, n + 2, hour(n), 1, 0, 61.0, 61, *DEFAULT_LOCATION)
            for n in range(9)
        ),
    ]


def test_anomaly_requires_100_values_and_more_than_five_deviations(ask):
    readings = make_hourly_series([50] * 98 + [55, 56]) + make_hourly_series(
        [50] * 98 + [0], (2.0, 0.0)
    )
    assert ask("reading_anomalies", readings=readings) == [
        (*DEFAULT_LOCATION, hour(99), 56, 50, 0, 6.0)
    ]


def test_complete_period_requires_150_rows(ask):
    complete_rows = make_hourly_series([5] * 150, (2.0, 0.0))
    rows_with_null = make_hourly_series([5] * 149 + [None], (3.0, 0.0))
    assert ask(
        "period_completeness",
        readings=make_hourly_series([5] * 149) + complete_rows + rows_with_null,
    ) == [
        (1.0, 0.0, hour(0), 149, 149, False, False),
        (2.0, 0.0, hour(0), 150, 150, True, False),
        (3.0, 0.0, hour(0), 150, 149, True, True),
    ]


def test_coverage_gaps_are_bounded_by_measured_hours_and_count_nulls(ask):
    result = ask(
        "coverage_gaps",
        readings=make_hourly_series([None, 5, None, MISSING_READING, 999, None]),
    )
    assert result == [(*DEFAULT_LOCATION, hour(2), hour(3), 2, 1)]


def test_location_is_stale_after_four_weeks(ask):
    locations = [(n, float(n), 0.0, None) for n in (1, 2, 3)]
    readings = make_hourly_series([5], (1.000004, 0.0), 32 * 24) + make_hourly_series(
        [5], (2.0, 0.0), 32 * 24 - 1
    )
    readings += make_hourly_series([None], (3.0, 0.0)) + make_hourly_series(
        [5], (4.0, 0.0)
    )
    assert ask("location_freshness", locations=locations, readings=readings) == [
        (1.0, 0.0, 1, 1, at("2024-03-04"), "fresh"),
        (2.0, 0.0, 1, 1, at("2024-03-03 23:00"), "stale"),
        (3.0, 0.0, 1, 1, None, "never_measured"),
        (4.0, 0.0, 0, 1, hour(0), "unlisted"),
    ]


def test_quality_profile_counts_rows_keys_and_split_points(ask):
    readings = (
        make_hourly_series([5, 101])
        + make_hourly_series([None, 101])
        + make_hourly_series([300], (1.000001, 0.0), code=None)
    )
    readings.append((*DEFAULT_LOCATION, hour(0.5), 100, "uAQI", None))
    result = ask("readings_quality_profile", readings=readings)
    assert result == [(FEBRUARY, 6, 1, 1, 2, 1, 4, 2, 1, 1)]


def test_most_frequent_category_breaks_ties_ascending_with_nulls_last(ask):
    aqi_category_pairs = [(1, "a"), (3, "a"), (None, None), (None, None), (7, "B")]
    readings = [
        (*DEFAULT_LOCATION, hour(0), aqi, "uAQI", category)
        for aqi, category in aqi_category_pairs
    ]
    assert ask("category_shares", readings=readings) == [
        (*DEFAULT_LOCATION, "uAQI", "B", 1, 0.2, 7, 7, False),
        (*DEFAULT_LOCATION, "uAQI", "a", 2, 0.4, 1, 3, True),
        (*DEFAULT_LOCATION, "uAQI", None, 2, 0.4, None, None, False),
    ]


def test_delays_round_down_and_are_late_above_168_hours(ask):
    staged = [
        (9, *DEFAULT_LOCATION, written(0), "x", None, None, hour(delay))
        for delay in (-0.5, 168.9, 169)
    ]
    result = ask("staged_lateness_profile", staged_records=staged)
    assert result == [("unknown", FEBRUARY, 3, 168, 169, 169, 1)]


def test_refetch_window_ends_at_most_167_hours_after_start(ask):
    readings = make_hourly_series(
        [MISSING_READING if n in (0, 167, 168) else 5 for n in range(29 * 24)]
    )
    assert ask(
        "gap_refetch_plan", locations=[(0, *DEFAULT_LOCATION, None)], readings=readings
    ) == [
        (*DEFAULT_LOCATION, hour(0), hour(167), 2),
        (*DEFAULT_LOCATION, hour(168), hour(168), 1),
    ]


def test_top_seven_percent_cutoff_includes_eight_of_100_locations(ask):
    readings = [
        row for n in range(1, 101) for row in make_hourly_series([n], (n / 2, 0.0))
    ]
    cutoffs = ask("top_percent_cutoffs", readings=readings)
    assert len(cutoffs) == 200
    assert ("All Time", 6, 6, -90_404_040_499, 6, 97.5) in cutoffs
    assert ("All Time", 7, 8, -90_606_060_699, 8, 96.5) in cutoffs


RANKING_READINGS = (
    make_hourly_series([10, 30], start=-1)
    + make_hourly_series([20], (2.0, 0.0), -1)
    + make_hourly_series([5], (2.0, 0.0), 696)
)


def test_rank_movement_requires_previous_calendar_month(ask):
    assert ask("monthly_rank_movement", readings=RANKING_READINGS) == [
        (JANUARY, 1.0, 0.0, 2, 10, None, None, None),
        (JANUARY, 2.0, 0.0, 1, 20, None, None, None),
        (FEBRUARY, 1.0, 0.0, 1, 30, 2, 1, 20),
        (MARCH, 2.0, 0.0, 1, 5, None, None, None),
    ]


def test_month_without_values_breaks_streak(ask):
    assert ask("consistently_top_locations", readings=RANKING_READINGS) == [
        (1.0, 0.0, 2, 1, 1, 2, False),
        (2.0, 0.0, 2, 2, 1, 1, False),
    ]


def test_strict_ranking_ignores_local_indexes_and_duplicates(ask):
    readings = (
        make_hourly_series([999], code="local")
        + make_hourly_series([50], (2.0, 0.0)) * 2
    )
    assert ask("ranking_sensitivity", readings=readings) == [
        (1.0, 0.0, 909_089_901, 1, None, None, None),
        (2.0, 0.0, -94_949_494_998, 2, -94_949_494_999, 1, 1),
    ]


def test_higher_ranked_new_location_displaces_existing_one_from_top_quartile(ask):
    staged = [(1, n, 0.0, written(0), "90", "uAQI", None, hour(0)) for n in (1.0, 2.0)]
    assert ask(
        "top_quarter_changes", readings=make_hourly_series([10]), staged_records=staged
    ) == [
        (timeframe, *change)
        for timeframe in ("2024-02 (February)", "All Time")
        for change in [(1.0, 0.0, "left", 1, 2), (2.0, 0.0, "entered", None, 1)]
    ]


def test_tile_coordinates_just_northeast_of_origin(ask):
    readings = make_hourly_series([10], (0.001, 0.001)) + make_hourly_series(
        [20], (0.002, 0.002)
    )
    assert ask("map_tile_pyramid", readings=readings) == [
        (zoom, origin_tile, origin_tile - 1, 2, 1, 1, 0.002, 0.002, 20)
        for zoom, origin_tile in zip(
            range(8, 13), [128, 256, 512, 1024, 2048], strict=True
        )
    ]


def test_location_confidence_requires_100_values(ask):
    assert ask(
        "timeframe_summary", readings=make_hourly_series([0] + [80] * 99, start=-1)
    ) == [
        ("2024-01 (January)", 0, 1, 0, 1, 0, 0, 0, 0.0, 0.0),
        ("2024-02 (February)", 1, 1, 0, 99, 80, 80, 80, 80.0, 1.0),
        ("All Time", 2, 1, 1, 100, 80, 80, 0, 79.2, 0.99),
    ]


def test_readings_roll_up_to_four_geohash_precisions(ask):
    assert ask(
        "geohash_cell_rollup",
        readings=make_hourly_series([70, 80], (57.64911, 10.40744)),
    ) == [
        (timeframe, cell, len(cell), 1, 2, 70, 70, 75.0, 0.5)
        for timeframe in ("2024-02 (February)", "All Time")
        for cell in ("u4pr", "u4pru", "u4pruy", "u4pruyd")
    ]


def test_popup_shows_selected_timeframe(ask):
    tables = {
        "locations": [(0, *DEFAULT_LOCATION, None)],
        "readings": make_hourly_series([10, 90], start=-1),
    }
    formatted_metrics = ("90", "90", "90", "90.00", "100.00%", "1", "-90909090999")
    for timeframe, expected in [
        ("2024-02 (February)", formatted_metrics),
        ("never", ("N/A",) * 7),
    ]:
        result = ask("location_popup_report", "{latitude}", timeframe, **tables)
        assert result == [(*DEFAULT_LOCATION, "(1.0000, 0.0000)", *expected, "1")]


def test_pin_matches_top_three_locations_within_3000_metres(ask):
    aqi_by_distance = {0: 10, 1000: 20, 2000: 30, 3000: 40, 3001: 99}
    readings = [
        row
        for metres, aqi in aqi_by_distance.items()
        for row in make_hourly_series([aqi], make_point_north_of_origin(metres))
    ]
    pins = [(7, "0, 0", None, None, hour(0))]
    assert ask("pin_best_nearby", map_pins=pins, readings=readings) == [
        (7, 1, *make_point_north_of_origin(3000), 3000, -95_959_595_999, 4),
        (7, 2, *make_point_north_of_origin(2000), 2000, -96_969_696_999, 4),
        (7, 3, *make_point_north_of_origin(1000), 1000, -97_979_797_999, 4),
    ]


def test_pin_aqi_uses_five_hour_lookback_and_1500_metre_radius(ask):
    readings = make_hourly_series(
        [10], make_point_north_of_origin(500)
    ) + make_hourly_series([100, 0], make_point_north_of_origin(1500), 5)
    readings += make_hourly_series(
        [0], make_point_north_of_origin(1501), 5
    ) + make_hourly_series([0], make_point_north_of_origin(100), -1)
    pins = [(1, "0,0", None, None, hour(5.5)), (2, "50,50", None, None, hour(5.5))]
    assert ask("pin_aqi_at_time", map_pins=pins, readings=readings) == [
        (1, 2, hour(5), pytest.approx(19)),
        (2, 0, None, None),
    ]


def test_neighbour_contrast_uses_five_point_threshold_and_1500_metre_radius(ask):
    aqi_by_distance = {0: 50, 1500: 55, 3001: 70}
    readings = [
        row
        for metres, aqi in aqi_by_distance.items()
        for row in make_hourly_series([aqi] * 100, make_point_north_of_origin(metres))
    ]
    assert ask(
        "neighbour_contrast",
        readings=readings + make_hourly_series([0] * 99, make_point_north_of_origin(1)),
    ) == [
        (FEBRUARY, *make_point_north_of_origin(0), 50, 1, 55.0, "worse"),
        (FEBRUARY, *make_point_north_of_origin(1500), 55, 1, 50.0, "better"),
        (FEBRUARY, *make_point_north_of_origin(3001), 70, 0, None, "isolated"),
    ]


def test_neighbour_correlation_requires_100_shared_hours_within_1500_metres(ask):
    readings = make_hourly_series(
        [10, 20] * 50, make_point_north_of_origin(0)
    ) + make_hourly_series([10] * 99, make_point_north_of_origin(1))
    readings += make_hourly_series(
        [10, 30] * 50, make_point_north_of_origin(1500)
    ) + make_hourly_series([10, 30] * 50, make_point_north_of_origin(3001))
    result = ask("neighbour_correlation", readings=readings)
    assert result == [
        (
            *make_point_north_of_origin(0),
            *make_point_north_of_origin(1500),
            1500,
            100,
            50,
            5.0,
            1.0,
        )
    ]


def test_shared_neighbour_makes_both_endpoints_redundant(ask):
    aqi_by_distance = {0: 45, 1500: 50, 3000: 54, 4500: 60}
    readings = [
        row
        for metres, aqi in aqi_by_distance.items()
        for row in make_hourly_series([aqi] * 100, make_point_north_of_origin(metres))
    ]
    locations = [
        (n, *make_point_north_of_origin(metres), None)
        for n, metres in enumerate(aqi_by_distance)
    ]
    assert ask("redundant_points", locations=locations, readings=readings) == [
        (
            *make_point_north_of_origin(0),
            1,
            True,
            *make_point_north_of_origin(1500),
            5.0,
        ),
        (*make_point_north_of_origin(1500), 2, False, None, None, None),
        (
            *make_point_north_of_origin(3000),
            1,
            True,
            *make_point_north_of_origin(1500),
            4.0,
        ),
        (*make_point_north_of_origin(4500), 0, False, None, None, None),
    ]


def test_zones_transitively_connect_locations_within_1500_metres(ask):
    aqi_by_distance = {0: 90, 1500: 80, 3000: 70, 4501: 60} | dict.fromkeys(
        range(3700, 3712), 1
    )
    readings = [
        row
        for metres, aqi in aqi_by_distance.items()
        for row in make_hourly_series([aqi], make_point_north_of_origin(metres))
    ]
    assert ask("clean_air_zones", readings=readings) == [
        (*make_point_north_of_origin(0), 1, 1, 3, 70),
        (*make_point_north_of_origin(1500), 2, 1, 3, 70),
        (*make_point_north_of_origin(3000), 3, 1, 3, 70),
        (*make_point_north_of_origin(4501), 4, 4, 1, 60),
    ]


def test_events_cluster_days_with_six_poor_air_hours_across_space_and_time(ask):
    readings = make_hourly_series(
        [49] * 6, make_point_north_of_origin(0)
    ) + make_hourly_series([40] * 12, make_point_north_of_origin(1500), 18)
    readings += make_hourly_series(
        [30] * 6, make_point_north_of_origin(3001)
    ) + make_hourly_series([0] * 5, make_point_north_of_origin(2000))
    assert ask("poor_air_events", readings=readings) == [
        (FEBRUARY, *make_point_north_of_origin(0), date(2024, 2, 2), 2, 3, 40),
        (FEBRUARY, *make_point_north_of_origin(3001), FEBRUARY, 1, 1, 30),
    ]


def test_archive_audit_assigns_first_matching_status(ask):
    valid_body = body((0, ("uAQI", 5)), (1,))
    invalid_names = [
        "other/1_0.txt",
        "raw_responses/1_0.JSON",
        "raw_responses/1_x.json",
    ]
    objects = [(name, valid_body, hour(0)) for name in invalid_names]
    objects += [
        archived(valid_body),
        archived(valid_body[:-1], "b"),
        archived("{}", "c"),
    ]
    assert [row[1:] for row in ask("audit_archive_objects", raw_archive=objects)] == [
        ("outside_prefix", None, None, None, None),
        ("not_json", None, None, None, None),
        ("bad_name", None, None, None, None),
        ("ok", *DEFAULT_LOCATION, 2, 1),
        ("bad_body", *DEFAULT_LOCATION, None, None),
        ("no_records", *DEFAULT_LOCATION, 0, 0),
    ]


def test_first_uaqi_index_is_preferred_even_with_null_value(ask):
    response_body = body(
        (0, ("x", 7), ("uAQI", 7.5), ("uAQI", 9)), (1, ("uaqi", " 3 "))
    )
    assert [
        row[1:]
        for row in ask("archive_all_indexes", raw_archive=[archived(response_body)])
    ] == [
        (0, 0, *DEFAULT_LOCATION, hour(0), 7, "x", None, False),
        (0, 1, *DEFAULT_LOCATION, hour(0), None, "uAQI", None, True),
        (0, 2, *DEFAULT_LOCATION, hour(0), 9, "uAQI", None, False),
        (1, 0, *DEFAULT_LOCATION, hour(1), 3, "uaqi", None, True),
    ]


def test_reconciliation_matches_any_stored_duplicate_with_null_safe_equality(ask):
    archive_row = archived(
        body(*((n, ("uAQI", aqi)) for n, aqi in enumerate([5, None, 7, 8])))
    )
    readings = make_hourly_series([4, None, 0]) + make_hourly_series([5])
    result = ask(
        "reconcile_archive_readings", raw_archive=[archive_row], readings=readings
    )
    assert result == [(archive_row[0], 2, 1, 1, True)]


CALIBRATION_PAIRS = [(0, 99), (0, 97), (10, 79), (10, 77)]
CALIBRATION_ARCHIVE = archived(
    body(*((0, ("x", x), ("uAQI", y), ("flat", 1)) for x, y in CALIBRATION_PAIRS))
)


def test_local_index_regression_requires_two_distinct_values(ask):
    [(code, *fit_stats)] = ask(
        "calibrate_local_indexes", raw_archive=[CALIBRATION_ARCHIVE]
    )
    assert (code, fit_stats) == ("x", pytest.approx([4, -2, 98, 1]))


def test_fallback_readings_are_calibrated_and_clamped_to_uaqi_range(ask):
    readings = (
        make_hourly_series([20, 500], code="x")
        + make_hourly_series([1], start=2, code="flat")
        + make_hourly_series([9])
    )
    result = ask(
        "calibrated_fallback_readings",
        raw_archive=[CALIBRATION_ARCHIVE],
        readings=readings,
    )
    assert [(row[2], row[-1]) for row in result] == [
        (hour(0), pytest.approx(58)),
        (hour(1), 0),
    ]


def test_revision_requires_latest_value_to_differ_from_first(ask):
    objects = [
        archived(
            body((0, ("uAQI", revised_aqi)), (1, ("uAQI", reverted_aqi))),
            str(updated_hour),
            updated_hour,
        )
        for updated_hour, (revised_aqi, reverted_aqi) in enumerate(
            [(10, 50), (20, 60), (30, 50)]
        )
    ]
    result = ask("archive_revisions", raw_archive=objects)
    assert result == [(*DEFAULT_LOCATION, hour(0), hour(0), 10, hour(2), 30)]


def test_backfill_reports_request_and_record_counts(ask):
    response_body = body(*((n, ("uAQI", 5)) for n in (0, 168, 168, 169))).replace(
        written(169), "soon"
    )
    result = ask(
        "ingest_run_counts",
        locations=[(0, *DEFAULT_LOCATION, None)],
        readings=make_hourly_series([5] * 150),
        service_replies=replies((DEFAULT_LOCATION, SECOND_WEEK, 200, response_body)),
    )
    assert result == [(1, 4, 1, 4, 3, 1)]


def test_duplicate_key_across_periods_is_counted_in_earlier_period(ask):
    responses = [(DEFAULT_LOCATION, FIRST_WEEK, 200, body((168, ("uAQI", 1))))]
    responses += [
        (
            DEFAULT_LOCATION,
            SECOND_WEEK,
            200,
            body((168, ("uAQI", 2)), (169, ("uAQI", 2))),
        )
    ]
    tables = {
        "locations": [(0, *DEFAULT_LOCATION, None)],
        "service_replies": replies(*responses),
    }
    result = ask("backfill_resume_after_stop", **tables)
    assert result == [(hour(168 * week), 1, int(week < 2), 1, 0) for week in range(5)]


def test_backlog_contains_requests_that_fail_all_ten_attempts(ask):
    throttled_attempts = [(DEFAULT_LOCATION, FIRST_WEEK, 429, None)] * 9 + [
        (DEFAULT_LOCATION, FIRST_WEEK, 200, "{}")
    ]
    exhausted_attempts = [(DEFAULT_LOCATION, SECOND_WEEK, 503, "busy")] * 10 + [
        (DEFAULT_LOCATION, SECOND_WEEK, 200, "{}")
    ]
    result = ask(
        "failed_request_backlog",
        service_replies=replies(*throttled_attempts, *exhausted_attempts),
    )
    assert result == [(*DEFAULT_LOCATION, *SECOND_WEEK, "exhausted", 503, "busy")]


def test_rotation_group_balance_reports_wasted_requests(ask):
    latitudes = {0: 1.0, 4: 1.0, 8: None, 1: 1.000001, 5: 91.0}
    locations = [
        (loc_idx, latitude, 0.0, None) for loc_idx, latitude in latitudes.items()
    ]
    result = ask("rotation_group_balance", locations=locations)
    assert result == [(0, 3, 1, 1, 0, 0), (1, 2, 0, 2, 1, 1)]
