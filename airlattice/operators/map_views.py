"""Transform location statistics into the formats that the map loads and displays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlattice.functions import exprs, sql_string_literal
from airlattice.functions.display import (
    fixed_text,
    integer_text,
    marker_color,
    percent_text,
    round_half_even,
)
from airlattice.functions.scoring import DEFAULT_TOP_PERCENT
from airlattice.operators.ranking import rank_locations, top_percent_locations
from airlattice.schemas import ALL_TIME, LOCATION

PUBLISHED_MEASURES = (
    "p50_aqi",
    "p10_aqi",
    "p01_aqi",
    "avg_aqi",
    "share_ge80",
    "point_count",
    "sort_key",
)
# Aggregate expression for the map's timeframe options: months chronologically, then all time.
TIMEFRAME_OPTIONS = "sort_array(collect_set(timeframe))"
# An RFC 5870 geo URI, which opens in the user's preferred map application.
GEO_LINK_TEMPLATE = "geo:{latitude},{longitude}"


def round_published_stats(stats: DataFrame) -> DataFrame:
    """Round the mean to 2 decimals and the share to 4. The sort key still uses the exact mean."""
    scales = {"avg_aqi": 2, "share_ge80": 4}
    return stats.withColumns(
        {name: F.expr(round_half_even(name, n)) for name, n in scales.items()}
    )


def list_timeframes(stats: DataFrame) -> list[str]:
    """Return the distinct timeframes in ``stats``, in ``TIMEFRAME_OPTIONS`` order."""
    return stats.selectExpr(TIMEFRAME_OPTIONS).first()[0]


def nest_stats_by_location(stats: DataFrame) -> DataFrame:
    """Return one row per location with a ``stats`` map keyed by timeframe (month or all time)."""
    measures = ", ".join(PUBLISHED_MEASURES)
    entries = f"sort_array(collect_list(struct(timeframe, struct({measures}))))"
    return stats.groupBy(*LOCATION).agg(*exprs(f"map_from_entries({entries}) AS stats"))


def unnest_stats(nested: DataFrame) -> DataFrame:
    """Explode the ``stats`` map into one row per location and timeframe, skipping null entries."""
    entries = nested.selectExpr(*LOCATION, "explode(stats) AS (timeframe, measures)")
    return entries.where("measures IS NOT NULL").select(
        "timeframe", *LOCATION, "measures.*"
    )


def select_timeframe(nested: DataFrame, timeframe: str = ALL_TIME) -> DataFrame:
    """Return the flattened statistics of the locations that have data for ``timeframe``."""
    return unnest_stats(nested).where(f"timeframe = {sql_string_literal(timeframe)}")


def color_locations(stats: DataFrame) -> DataFrame:
    """Add a marker ``color`` column based on each location's median AQI."""
    return stats.selectExpr("*", f"{marker_color('p50_aqi')} AS color")


def map_markers(
    nested: DataFrame, percent: int = DEFAULT_TOP_PERCENT, timeframe: str | None = None
) -> DataFrame:
    """Return markers for the top ``percent`` of published locations, for one or all timeframes."""
    stats = (
        unnest_stats(nested)
        if timeframe is None
        else select_timeframe(nested, timeframe)
    )
    columns = [*LOCATION, "sort_key", "p50_aqi"]
    top_locations = top_percent_locations(stats.select("timeframe", *columns), percent)
    return color_locations(top_locations.select("timeframe", "location_rank", *columns))


def marker_layers(
    nested: DataFrame,
    timeframe: str | None = None,
    link_template: str = GEO_LINK_TEMPLATE,
) -> DataFrame:
    """Return every marker with its rank, color and popup fields, for one or all timeframes."""
    stats = (
        unnest_stats(nested)
        if timeframe is None
        else select_timeframe(nested, timeframe)
    )
    return color_locations(rank_locations(stats)).selectExpr(
        "timeframe", *LOCATION, "location_rank", "color", *_popup_exprs(link_template)
    )


def format_location_report(
    stats: DataFrame,
    link_template: str = GEO_LINK_TEMPLATE,
    with_timeframe: bool = False,
) -> DataFrame:
    """Format the map's popup fields. The template may use ``{latitude}`` and ``{longitude}``.

    Set ``with_timeframe`` to add a ``timeframe_text`` heading to each row.
    """
    heading = ["concat('Timeframe: ', timeframe) AS timeframe_text"] * with_timeframe
    return stats.selectExpr(*LOCATION, *heading, *_popup_exprs(link_template))


def find_stale_entries(nested: DataFrame, stats: DataFrame) -> DataFrame:
    """Return mismatches between published and current statistics, per location and timeframe.

    The ``flaw`` column is ``missing`` if the entry is not published, ``outdated`` if any measure
    differs, or ``obsolete`` if the entry has no underlying readings.
    """
    join_keys = ["timeframe", *LOCATION]
    measures = f"struct({', '.join(PUBLISHED_MEASURES)})"
    published = unnest_stats(nested).selectExpr(*join_keys, f"{measures} AS shown")
    expected = round_published_stats(stats).selectExpr(*join_keys, f"{measures} AS due")
    fields = ("point_count", "sort_key")
    return (
        published.join(expected, join_keys, "full")
        .where("NOT shown <=> due")
        .selectExpr(
            *join_keys,
            "if(shown IS NULL, 'missing', if(due IS NULL, 'obsolete', 'outdated')) AS flaw",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in fields
                for side in ("shown", "due")
            ),
        )
    )


def _popup_exprs(link_template: str) -> tuple[str, ...]:
    link_expr = sql_string_literal(link_template)
    for name in LOCATION:
        link_expr = (
            f"replace({link_expr}, '{{{name}}}', format_number({name}, '0.{'#' * 24}'))"
        )
    latitude, longitude = (fixed_text(name, 4) for name in LOCATION)
    return (
        f"concat('(', {latitude}, ', ', {longitude}, ')') AS location_text",
        f"{integer_text('p50_aqi')} AS p50_text",
        f"{integer_text('p10_aqi')} AS p10_text",
        f"{integer_text('p01_aqi')} AS p01_text",
        f"{fixed_text('avg_aqi', 2)} AS avg_text",
        f"{percent_text('share_ge80')} AS share_text",
        f"{integer_text('point_count')} AS count_text",
        f"{integer_text('sort_key')} AS sort_key_text",
        f"{link_expr} AS map_link",
    )
