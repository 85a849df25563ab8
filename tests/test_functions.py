"""Tests for scalar SQL expressions against hand-computed values. Malformed inputs are synthetic."""

import math

import pytest

from airlattice.functions import clock, display, geo, sql_string_literal, scoring, text
from tests.support import at, frame


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, settings):
    """Return a helper that checks an expression against an {input row: expected value} mapping."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_expression(expression, schema, cases):
        rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        actual = (
            frame(spark, rows, schema)
            .selectExpr(f"{expression} AS value")
            .toArrow()["value"]
        )
        assert dict(zip(cases, actual.to_pylist())) == cases

    return assert_expression


def test_parse_integer(evaluate):
    valid = {
        "72": 72,
        "72.0": 72,
        " 72 ": 72,
        "+72.": 72,
        "7.2e1": 72,
        "7200e-2": 72,
        "-1": -1,
    }
    valid |= {
        "007": 7,
        "-0.0": 0,
        "0e999999999999": 0,
        ".5e1": 5,
        "1E3 ": 1000,
        "0.05e2": 5,
    }
    valid |= {str(n): n for n in (2**63 - 1, -(2**63))} | {
        "9007199254740993.0": 2**53 + 1
    }
    invalid = [
        None,
        "",
        " ",
        "72.5",
        "NaN",
        "Infinity",
        "7 2",
        "\t7",
        "7\n",
        "1d",
        "0x10",
        "٧",
        ".",
    ]
    invalid += [
        "72.000000000000000000001",
        "725e-1",
        str(2**63),
        "1e19",
        "1e999",
        "1e-999",
        "0.01",
    ]
    evaluate(text.parse_integer("x"), "x string", valid | dict.fromkeys(invalid))


def test_parse_decimal_and_leading_number(evaluate):
    common_cases = {
        "1": 1.0,
        " -.5 ": -0.5,
        "5.": 5.0,
        "1e2": 100.0,
        "NaN": None,
        "": None,
        "−1": None,
    }
    evaluate(
        text.parse_decimal("x"), "x string", common_cases | {"1f": None, "\t1": None}
    )
    prefix_cases = {
        "41.1abc": 41.1,
        " \t2e": 2.0,
        "1e+2x": 100.0,
        "1.2.3": 1.2,
        "(33": None,
    }
    evaluate(text.parse_leading_number("x"), "x string", common_cases | prefix_cases)


def test_parse_timestamp(evaluate):
    valid = {
        "2024-02-29T23:00:00Z": at("2024-02-29 23:00"),
        "2024-02-29T21:00:00-03:00": at("2024-03-01"),
        "2024-01-01T05:30:00.000001+05:30": at("2024-01-01 00:00:00.000001"),
    }
    invalid = [
        "2023-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:60Z",
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00+0100",
        "2024-01-01T00:00:00Z ",
        "2024-1-1T00:00:00Z",
        "2024-01-01",
    ]
    evaluate(text.parse_timestamp("x"), "x string", valid | dict.fromkeys(invalid))


def test_datetime_functions_use_utc(evaluate):
    before_epoch = at("1969-12-31 23:59:59.5")
    leap_day = at("2024-02-29 23:30")

    def check(expression, *expected):
        evaluate(
            expression, "t timestamp", dict(zip((before_epoch, leap_day), expected))
        )

    check(
        clock.hour_start(clock.epoch_hour("t")),
        at("1969-12-31 23:00"),
        at("2024-02-29 23:00"),
    )
    check(
        clock.timeframe_label(clock.utc_month("t")),
        "1969-12 (December)",
        "2024-02 (February)",
    )
    check(clock.period_start(clock.utc_date("t")), at("1969-12-29"), at("2024-02-29"))
    check(clock.iso_text("t", "-"), "1969-12-31T23-59-59Z", "2024-02-29T23-30-00Z")


def test_sort_key(evaluate):
    schema = "p50_aqi bigint, p10_aqi bigint, p01_aqi bigint, avg_aqi double, point_count bigint"
    cases = {
        (72, 55, 40, 70.4, 168): 7255407099,
        (72, 55, 40, 70.5, 100): 7255407199,
        (72, 55, 40, 70.4, 99): -92744592901,
        (100, 100, 100, 100.0, 500): 10101010099,
        (0, 0, 0, -0.5, 100): -1,
        (None, None, None, None, None): -(10**11),
        (2**62, 0, 0, 1.0, 100): scoring.KEY_LIMIT,
        (-(2**62), 0, 0, 1.0, 100): -scoring.KEY_LIMIT,
    }
    evaluate(scoring.sort_key(saturate=True), schema, cases)


def test_slider_arithmetic_uses_double_precision(evaluate):
    shown_count_cases = {(10, 25): 3, (10, 1): 1, (100, 7): 8, (100, 100): 100}
    evaluate(
        scoring.shown_count("m", "percent"), "m bigint, percent int", shown_count_cases
    )
    min_percent_cases = {
        (rank, count): next(
            p for p in range(1, 101) if rank <= math.ceil(count * (p / 100))
        )
        for count in (1, 3, 25, 50, 100, 175, 300)
        for rank in range(1, count + 1)
    }
    evaluate(
        scoring.min_percent(),
        "location_rank bigint, location_count bigint",
        min_percent_cases,
    )


def test_marker_colors_and_number_formatting(evaluate):
    color_cases = {
        None: "#999999",
        -5: "rgb(255,0,0)",
        25: "rgb(255,128,0)",
        50: "rgb(255,255,0)",
    }
    color_cases |= {75: "rgb(128,255,0)", 140: "rgb(0,255,0)"}
    evaluate(display.marker_color("x"), "x bigint", color_cases)
    format_cases = {
        None: "N/A",
        70.4: "70.40",
        0.125: "0.12",
        0.375: "0.38",
        -0.001: "0.00",
    }
    evaluate(display.fixed_text("x", 2), "x double", format_cases)
    evaluate(
        display.percent_text("x"),
        "x double",
        {None: "N/A", 0.2143: "21.43%", 1.0: "100.00%"},
    )


def test_geohash_and_tiles(evaluate):
    geohashes = {
        (57.64911, 10.40744): "u4pruyd",
        (0.0, 0.0): "s000000",
        (-1e-30, -1e-30): "7zzzzzz",
        (90.0, 180.0): "zzzzzzz",
        (-90.0, -180.0): "0000000",
    }
    for length in (1, 4, 7):
        prefixes = {point: geohash[:length] for point, geohash in geohashes.items()}
        evaluate(geo.geohash("a", "b", length), "a double, b double", prefixes)
    evaluate(geo.tile_x("x", "8"), "x double", {-180.0: 0, 0.0: 128, 180.0: 255})
    evaluate(
        geo.tile_y("x", "8"), "x double", {90.0: 0, 45.0: 92, 0.0: 128, -90.0: 255}
    )


def test_coordinates_round_half_to_even(evaluate):
    cases = {
        1.000005: 1.0,
        1.000015: 1.00002,
        -46.909871058: -46.90987,
        33.02: 33.02,
        None: None,
    }
    evaluate(geo.round_coordinate("x"), "x double", cases)


def test_sql_string_literal_round_trips_special_characters(evaluate):
    raw_text = "it's a \\' \"test\" of ${spark.app.name}\n"
    evaluate(sql_string_literal(raw_text), "x int", {0: raw_text})
