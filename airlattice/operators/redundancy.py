"""Find listed points that need not be fetched because a retained neighbour has similar readings."""

from functools import reduce

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.geo import is_valid_coordinate
from airlattice.operators.neighbours import neighbour_correlation
from airlattice.runtime import stash, stash_observed
from airlattice.schemas import LOCATION

_TRACKER_KEY = ("kept_latitude", "kept_longitude")


def redundant_points(
    locations: DataFrame, readings: DataFrame, max_difference: float = 5
) -> DataFrame:
    """Return each listed point's ``tracker_count``, ``is_dropped`` flag and replacement, if any.

    A point's trackers are the neighbours whose mean absolute difference from it over common hours
    is at most ``max_difference``. No two retained points track each other, so no further point
    can be dropped.
    """
    points = stash(locations.where(is_valid_coordinate()).select(*LOCATION).distinct())
    a = "latitude_a, longitude_a"
    b = "latitude_b, longitude_b"
    bidirectional_expr = (
        f"stack(2, {a}, {b}, {b}, {a}) AS ({', '.join(LOCATION + _TRACKER_KEY)})"
    )
    edges = stash(
        neighbour_correlation(readings)
        .where(f"mean_abs_difference <= {max_difference}")
        .selectExpr(bidirectional_expr, "mean_abs_difference")
        .join(points, list(LOCATION), "left_semi")
        .join(points.toDF(*_TRACKER_KEY), list(_TRACKER_KEY), "left_semi")
    )
    degrees = stash(edges.groupBy(*LOCATION).agg(*exprs("count(*) AS tracker_count")))
    dropped = _find_redundant_points(edges, degrees)
    most_similar_expr = (
        f"min(struct(mean_abs_difference, {', '.join(_TRACKER_KEY)})) AS closest"
    )
    replacements = (
        edges.join(dropped.toDF(*_TRACKER_KEY), list(_TRACKER_KEY), "left_anti")
        .groupBy(*LOCATION)
        .agg(*exprs(most_similar_expr))
    )
    return (
        points.join(degrees, list(LOCATION), "left")
        .join(replacements, list(LOCATION), "left")
        .selectExpr(
            *LOCATION,
            "coalesce(tracker_count, 0) AS tracker_count",
            "closest IS NOT NULL AS is_dropped",
            *(f"closest.{name}" for name in (*_TRACKER_KEY, "mean_abs_difference")),
        )
    )


def _find_redundant_points(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return the points outside a maximal independent set, using Luby's algorithm.

    A point with higher priority than all its active neighbours is kept, and those neighbours are
    dropped. Priority is the integer log2 of the degree, with ties broken by a hash to keep the
    iteration count low for any spatial layout.
    """

    def compute_priorities(
        alias: str, latitude_col: str, longitude_col: str
    ) -> DataFrame:
        priority = """named_struct('reach', int(log2(tracker_count)), 'lot',
            xxhash64(latitude, longitude), 'latitude', latitude, 'longitude', longitude)"""
        return degrees.selectExpr(
            f"latitude AS {latitude_col}",
            f"longitude AS {longitude_col}",
            f"{priority} AS {alias}",
        )

    active_edges = (
        edges.join(compute_priorities("point", *LOCATION), list(LOCATION))
        .join(compute_priorities("tracker", *_TRACKER_KEY), list(_TRACKER_KEY))
        .select("point", "tracker")
    )
    dropped = [degrees.select(*LOCATION).limit(0)]
    while True:
        active_edges, metrics = stash_observed(active_edges, "count(*) AS links")
        if not metrics.links:
            return reduce(DataFrame.union, dropped)
        top_neighbours = active_edges.groupBy("point").agg(
            *exprs("max(tracker) AS rival")
        )
        dominated = active_edges.join(
            top_neighbours.where("point > rival"), "point", "left_semi"
        )
        newly_dropped = stash(dominated.select("tracker").distinct())
        dropped.append(newly_dropped.select(*(f"tracker.{name}" for name in LOCATION)))
        active_edges = active_edges.join(newly_dropped, "tracker", "left_anti").join(
            newly_dropped.toDF("point"), "point", "left_anti"
        )
