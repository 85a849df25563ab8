"""Validation and spatial lookups for pins, the coordinates that users enter on the map."""

from pyspark.sql import DataFrame

from airlattice.functions import exprs, evaluate_once
from airlattice.functions.clock import epoch_hour, hour_start
from airlattice.functions.geo import is_valid_coordinate
from airlattice.functions.scoring import DEFAULT_TOP_PERCENT, is_shown
from airlattice.functions.text import parse_leading_number
from airlattice.operators.ranking import rank_locations
from airlattice.operators.series import daily_values
from airlattice.operators.spatial import (
    aggregated_pairs_within_radius,
    nearest_within_radius,
    join_within_radius,
)
from airlattice.runtime import materialize
from airlattice.schemas import ALL_TIME, LOCATION

# Approximate distance between points, so this search radius finds a match for nearly every pin.
POINT_SPACING_M = 1000


def validate_coordinates(df: DataFrame, text_col: str = "coord_text") -> DataFrame:
    """Add ``is_valid``, ``problem`` and the coordinates for a ``latitude, longitude`` text.

    As in the map's input box, anything after the number at the start of each part is ignored.
    """
    problem_expr = f"""CASE
        WHEN NOT array_size(_parts) <=> 2 THEN 'not_two_parts'
        WHEN _first IS NULL OR _second IS NULL THEN 'not_a_number'
        WHEN NOT {is_valid_coordinate("_first", "_second")} THEN 'out_of_range'
    END"""
    parse_expr = evaluate_once(
        parse_leading_number("get(_parts, 0)"), parse_leading_number("get(_parts, 1)")
    )
    return (
        df.selectExpr("*", f"split({text_col}, ',', 3) AS _parts")
        .selectExpr("*", f"{parse_expr} AS (_first, _second)")
        .selectExpr("*", f"{problem_expr} AS problem")
        .selectExpr(
            *df.columns,
            "problem IS NULL AS is_valid",
            "problem",
            "if(problem IS NULL, _first, NULL) AS latitude",
            "if(problem IS NULL, _second, NULL) AS longitude",
        )
    )


def valid_pins(pins: DataFrame) -> DataFrame:
    """Return the pins with valid coordinates, filling null settings with the map's defaults."""
    valid = (
        validate_coordinates(pins)
        .where("is_valid")
        .drop("is_valid", "problem", "coord_text")
    )
    return valid.fillna({"timeframe": ALL_TIME, "top_percent": DEFAULT_TOP_PERCENT})


def find_nearest_location(
    pins: DataFrame, stats: DataFrame, radius_m: int = 5000
) -> DataFrame:
    """Find the nearest location to each valid pin within the pin's timeframe.

    ``is_shown`` indicates whether that location ranks within the pin's ``top_percent``.
    """
    pins = materialize(
        valid_pins(pins).select("pin_id", "timeframe", "top_percent", *LOCATION)
    )
    ranked = rank_locations(stats.select("timeframe", *LOCATION, "sort_key", "p50_aqi"))
    nearest = nearest_within_radius(
        pins.drop("top_percent"),
        materialize(ranked.drop("sort_key")),
        radii_m=sorted({min(POINT_SPACING_M, radius_m), radius_m}),
        probe_id="pin_id",
        tie_break="location_rank",
        by=["timeframe"],
    )
    return pins.join(nearest, "pin_id", "left").selectExpr(
        "pin_id",
        "near_latitude AS latitude",
        "near_longitude AS longitude",
        "distance_m",
        "p50_aqi",
        "location_rank",
        f"{is_shown('top_percent')} AS is_shown",
    )


def find_best_nearby(
    pins: DataFrame, stats: DataFrame, radius_m: int = 3000, top_k: int = 3
) -> DataFrame:
    """Return the ``top_k`` best locations near each valid pin, from one timeframe's statistics."""
    order_clause = "ORDER BY coalesce(sort_key, 0) DESC, near_latitude, near_longitude"

    def prune_to_top_k(df: DataFrame, keys: list[str]) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} {order_clause})"
        top_rows = df.selectExpr("*", f"{rank_expr} AS place").where(
            f"place <= {top_k}"
        )
        return top_rows.join(df.groupBy(*keys).count(), keys).selectExpr(
            "* EXCEPT (place, count, stands_for)",
            "if(place = 1, count, 0) AS stands_for",
        )

    candidates = aggregated_pairs_within_radius(
        materialize(valid_pins(pins).select("pin_id", *LOCATION).repartition("pin_id")),
        materialize(stats.selectExpr(*LOCATION, "sort_key", "1L AS stands_for")),
        radius_m,
        prune_to_top_k,
    )
    # Compute the top k and the count separately so both reduce the candidates before the shuffle.
    top_locations = candidates.selectExpr(
        "pin_id",
        f"row_number() OVER (PARTITION BY pin_id {order_clause}) AS choice",
        "near_latitude AS latitude",
        "near_longitude AS longitude",
        "distance_m",
        "sort_key",
    ).where(f"choice <= {top_k}")
    counts = candidates.groupBy("pin_id").agg(
        *exprs("sum(stands_for) AS candidate_count")
    )
    return top_locations.join(counts, "pin_id")


def aqi_at_pin_time(
    pins: DataFrame, readings: DataFrame, radius_m: int = 1500, max_age_hours: int = 5
) -> DataFrame:
    """Estimate each valid pin's AQI as of ``pinned_at`` by inverse squared distance weighting.

    Each nearby location contributes its latest value in the lookback window. Pins are joined only
    to the days overlapping that window, so the cost of this as-of join does not grow with history.
    """
    pins = materialize(
        valid_pins(pins).selectExpr(
            "pin_id", *LOCATION, f"{epoch_hour('pinned_at')} AS pin_hour"
        )
    )
    lookback_days = (
        f"sequence(floor((pin_hour - {max_age_hours}) / 24), floor(pin_hour / 24))"
    )
    probes = pins.selectExpr(
        "*", f"explode(cast({lookback_days} AS array<int>)) AS day"
    )
    daily = daily_values(readings).selectExpr(
        *LOCATION, "unix_date(utc_day) AS day", "hours"
    )

    hours_desc = (f"pin_hour - {age}" for age in range(max_age_hours + 1))
    hour_exprs = ", ".join(
        f"nvl2(get(hours, int({h} - day * 24)), {h}, NULL)" for h in hours_desc
    )
    contributions = (
        join_within_radius(probes, daily, radius_m, by=["day"], copy_probes=True)
        .selectExpr("*", f"coalesce({hour_exprs}) AS hour")
        .where("hour IS NOT NULL")
        .selectExpr("*", "get(hours, int(hour - day * 24)) AS aqi")
        .groupBy("pin_id", "near_latitude", "near_longitude")
        .agg(
            *exprs(
                "max(hour) AS hour",
                "max_by(aqi, hour) AS aqi",
                "1 / pow(greatest(min(distance_m), 1), 2) AS weight",
            )
        )
    )
    with_all_pins = contributions.unionByName(
        pins.select("pin_id"), allowMissingColumns=True
    )
    return with_all_pins.groupBy("pin_id").agg(
        *exprs(
            "count(hour) AS source_count",
            f"{hour_start('max(hour)')} AS newest_hour",
            "sum(aqi * weight) / sum(weight) AS estimated_aqi",
        )
    )
