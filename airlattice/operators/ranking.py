"""Ranking locations, and how those ranks behave over time and under change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlattice.functions import exprs
from airlattice.functions.geo import tile_x, tile_y
from airlattice.functions.scoring import (
    CONFIDENT_POINTS,
    DEFAULT_TOP_PERCENT,
    is_shown,
    min_percent,
    shown_count,
)
from airlattice.operators.ordering import number_rows
from airlattice.operators.selection import select_first
from airlattice.operators.series import hourly_values
from airlattice.operators.sites import PER_SITE, SITE, by_site
from airlattice.operators.stats import (
    filter_measured,
    monthly_stats,
    monthly_value_counts,
    scored_stats,
    timeframe_stats,
    value_counts,
)
from airlattice.runtime import stash
from airlattice.schemas import LOCATION

# Groups of up to this many rows are ranked by one task each.
RANKED_PER_TASK = 250_000

# The greatest sort key comes first, a missing one counts as 0, and ties go by coordinates.
_BEST_FIRST = ("~coalesce(sort_key, 0L)", *LOCATION)
_BY_MONTH = f"{PER_SITE} ORDER BY month"


def rank_locations(
    stats: DataFrame, within: Sequence[str] = ("timeframe",)
) -> DataFrame:
    """Add ``location_rank`` and ``location_count`` within each group of statistics rows.

    The greatest sort key comes first, a missing one counts as 0, and ties go by coordinates.
    """
    order = exprs(*_BEST_FIRST)
    return number_rows(
        stats, within, order, position="location_rank", size="location_count"
    )


def top_percent_locations(
    stats: DataFrame,
    percent: int = DEFAULT_TOP_PERCENT,
    within: Sequence[str] = ("timeframe",),
) -> DataFrame:
    """The ranked rows that the map shows at a slider setting from 1 to 100.

    Each group's cut is found by counting, so only the rows that are shown get sorted.
    """
    if percent not in range(1, 101):
        raise ValueError(
            f"the percent must be a whole number from 1 to 100, not {percent!r}"
        )
    kept, most = select_first(
        stash(stats), within, _BEST_FIRST, shown_count("group_size", percent)
    )
    if most > RANKED_PER_TASK:
        ranked = rank_locations(kept, within)
    else:
        in_order = Window.partitionBy(*within).orderBy(*exprs(*_BEST_FIRST))
        ranked = kept.withColumn(
            "location_rank", F.row_number().over(in_order).cast("long")
        )
    counted = ranked.selectExpr(
        *stats.columns, "location_rank", "group_size AS location_count"
    )
    return counted.where(is_shown(percent))


def slider_positions(stats: DataFrame) -> DataFrame:
    """Every ranked row with the lowest slider setting at which it appears."""
    return rank_locations(stats).selectExpr(
        "*",
        f"point_count >= {CONFIDENT_POINTS} AS is_confident",
        f"{min_percent()} AS min_percent",
    )


def slider_cutoffs(stats: DataFrame) -> DataFrame:
    """For each timeframe and slider setting: how many locations show, and how good they are."""
    needed = stats.select("timeframe", *LOCATION, "sort_key", "p50_aqi", "point_count")
    steps = (
        slider_positions(needed)
        .groupBy("timeframe", "min_percent")
        .agg(
            *exprs(
                "count(*) AS added",
                "min(sort_key) AS lowest_key",
                "count_if(NOT is_confident) AS thin",
                "sum(double(p50_aqi)) AS p50_total",
            )
        )
    )
    return (
        steps.selectExpr("*", "explode(sequence(min_percent, 100)) AS top_percent")
        .groupBy("timeframe", "top_percent")
        .agg(
            *exprs(
                "sum(added) AS shown_count",
                "min_by(lowest_key, -min_percent) AS cutoff_sort_key",
                "sum(thin) AS low_confidence_count",
                "sum(p50_total) / sum(added) AS mean_p50",
            )
        )
    )


def monthly_rank_movement(readings: DataFrame) -> DataFrame:
    """Each location's monthly rank and typical value, against the calendar month before."""
    follows = f"lag(month) OVER ({_BY_MONTH}) = add_months(month, -1)"
    compared = by_site(_monthly_ranks(readings)).selectExpr(
        "*",
        f"if({follows}, lag(location_rank) OVER ({_BY_MONTH}), NULL) AS previous_rank",
        f"if({follows}, lag(p50_aqi) OVER ({_BY_MONTH}), NULL) AS previous_p50",
    )
    return compared.selectExpr(
        "month AS month_start",
        *LOCATION,
        "location_rank",
        "p50_aqi",
        "previous_rank",
        "previous_rank - location_rank AS places_gained",
        "try_subtract(p50_aqi, previous_p50) AS p50_change",
    )


def consistently_top(
    readings: DataFrame, percent: int = DEFAULT_TOP_PERCENT
) -> DataFrame:
    """The locations that were ever in a month's top percent, with how often and for how long."""
    ranks = _monthly_ranks(readings)
    month_count = ranks.where("location_rank = 1").count()
    # Month number minus tops so far stays the same exactly while a streak goes on.
    streaks = (
        by_site(ranks)
        .selectExpr("*", f"{is_shown(percent)} AS is_top")
        .selectExpr(
            "*",
            f"year(month) * 12 + month(month) - count_if(is_top) OVER ({_BY_MONTH}) AS streak",
        )
        .groupBy(*SITE, "streak")
        .agg(
            *exprs(
                "count(*) AS months",
                "count_if(is_top) AS tops",
                "max(location_rank) AS worst",
            )
        )
    )
    totals = exprs(
        "int(sum(months)) AS months_measured",
        "int(sum(tops)) AS months_top",
        "int(max(tops)) AS longest_streak",
        "max(worst) AS worst_rank",
        f"sum(tops) = {month_count} AS always_top",
    )
    return streaks.groupBy(*SITE).agg(*totals).where("months_top > 0").drop("site")


def ranking_sensitivity(readings: DataFrame) -> DataFrame:
    """The published all-time ranking beside one made from clean hourly values alone."""
    published = value_counts(filter_measured(readings), LOCATION)
    strict = value_counts(hourly_values(readings), SITE).drop("site")
    counts = published.selectExpr("*", "false AS is_strict").unionByName(
        strict.selectExpr("*", "true AS is_strict")
    )
    stats = scored_stats(counts, ["is_strict"]).select(
        "is_strict", *LOCATION, "sort_key"
    )
    side_by_side = exprs(
        "max(sort_key) FILTER (WHERE NOT is_strict) AS published_key",
        "max(location_rank) FILTER (WHERE NOT is_strict) AS published_rank",
        "max(sort_key) FILTER (WHERE is_strict) AS strict_key",
        "max(location_rank) FILTER (WHERE is_strict) AS strict_rank",
    )
    compared = (
        rank_locations(stats, ["is_strict"]).groupBy(*LOCATION).agg(*side_by_side)
    )
    return compared.selectExpr("*", "published_rank - strict_rank AS places_gained")


def top_changes(
    readings: DataFrame, inserts: DataFrame, percent: int = DEFAULT_TOP_PERCENT
) -> DataFrame:
    """The locations that enter or leave a timeframe's top percent once ``inserts`` are stored."""
    old = monthly_value_counts(readings).selectExpr("*", "array(false, true) AS stages")
    new = monthly_value_counts(inserts).selectExpr("*", "array(true) AS stages")
    counts = old.unionByName(new).selectExpr(
        "* EXCEPT (stages)", "explode(stages) AS after"
    )
    stats = timeframe_stats(counts, ["after"]).select(
        "after", "timeframe", *LOCATION, "sort_key"
    )
    compared = (
        rank_locations(stats, ["after", "timeframe"])
        .groupBy("timeframe", *LOCATION)
        .agg(
            *exprs(
                f"any(NOT after AND {is_shown(percent)}) AS was_top",
                f"any(after AND {is_shown(percent)}) AS is_top",
                "max(location_rank) FILTER (WHERE NOT after) AS rank_before",
                "max(location_rank) FILTER (WHERE after) AS rank_after",
            )
        )
    )
    return compared.where("was_top <> is_top").selectExpr(
        "timeframe",
        *LOCATION,
        "if(is_top, 'entered', 'left') AS change_kind",
        "rank_before",
        "rank_after",
    )


def tile_pyramid(
    stats: DataFrame, zooms: range = range(8, 13), percent: int = DEFAULT_TOP_PERCENT
) -> DataFrame:
    """Thin one timeframe's statistics to map tiles, each with its counts and best location."""
    ranked = rank_locations(stats.select(*LOCATION, "sort_key", "p50_aqi"), within=())
    best = """min(struct(
        location_rank AS best_rank, latitude AS best_latitude,
        longitude AS best_longitude, p50_aqi AS best_p50_aqi
    ))"""
    return (
        ranked.selectExpr("*", f"explode(array({', '.join(map(str, zooms))})) AS zoom")
        .selectExpr(
            "*",
            f"{tile_x('longitude', 'zoom')} AS tile_x",
            f"{tile_y('latitude', 'zoom')} AS tile_y",
        )
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            *exprs(
                "count(*) AS location_count",
                f"count_if({is_shown(percent)}) AS top_count",
                f"{best} AS best",
            )
        )
        .selectExpr("* EXCEPT (best)", "best.*")
    )


def _monthly_ranks(readings: DataFrame) -> DataFrame:
    stats = monthly_stats(readings).select("month", *LOCATION, "sort_key", "p50_aqi")
    return rank_locations(stats, ["month"])
