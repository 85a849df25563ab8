"""Comparison and spatial interpolation between neighbouring locations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlattice.functions import exprs
from airlattice.functions.clock import utc_month
from airlattice.functions.geo import is_valid_coordinate
from airlattice.functions.scoring import CONFIDENT_POINTS
from airlattice.operators.grid import Grid
from airlattice.operators.joins import broadcast_if_small
from airlattice.operators.series import daily_values, well_measured_months
from airlattice.operators.spatial import join_within_radius, totals_within_radius
from airlattice.runtime import materialize, stash, stash_observed
from airlattice.schemas import LOCATION

NEIGHBOUR_RADIUS_M = 1500


def neighbour_contrast(
    readings: DataFrame, radius_m: int = NEIGHBOUR_RADIUS_M, margin: int = 5
) -> DataFrame:
    """Compare each location's monthly median AQI with the mean of its neighbours' medians."""
    medians = materialize(
        well_measured_months(readings).select("month", *LOCATION, "p50_aqi")
    )
    totals = totals_within_radius(medians, medians, radius_m, "p50_aqi", by=["month"])
    invalid_locations = medians.where(f"NOT {is_valid_coordinate()}").selectExpr(
        "*", "1L AS near_count", "p50_aqi AS near_total"
    )
    # The self-join matches each location to itself, so subtract it from its own totals.
    comparison = totals.unionByName(invalid_locations).selectExpr(
        "month AS month_start",
        *LOCATION,
        "p50_aqi",
        "near_count - 1 AS neighbour_count",
        "try_divide(near_total - p50_aqi, near_count - 1) AS neighbour_mean",
    )
    contrast_expr = f"""CASE
        WHEN neighbour_count = 0 THEN 'isolated'
        WHEN p50_aqi + {margin} <= neighbour_mean THEN 'worse'
        WHEN p50_aqi - {margin} >= neighbour_mean THEN 'better'
        ELSE 'similar'
    END"""
    return comparison.selectExpr("*", f"{contrast_expr} AS contrast")


def neighbour_correlation(
    readings: DataFrame,
    radius_m: int = NEIGHBOUR_RADIUS_M,
    min_hours: int = CONFIDENT_POINTS,
) -> DataFrame:
    """Compute Pearson correlation and AQI differences per neighbour pair over common hours."""
    daily = materialize(daily_values(readings))
    day_counts = daily.groupBy(*LOCATION).count()
    candidates = materialize(
        day_counts.where(f"count * 24 >= {min_hours}").select(*LOCATION)
    )
    a_cols = ["latitude_a", "longitude_a"]
    b_cols = ["latitude_b", "longitude_b"]
    pairs = (
        join_within_radius(candidates, candidates, radius_m)
        .where("array(latitude, longitude) < array(near_latitude, near_longitude)")
        .select(*LOCATION, "near_latitude", "near_longitude", "distance_m")
        .toDF(*a_cols, *b_cols, "distance_m")
    )
    # Explode the hourly arrays only after the joins, and aggregate before the next shuffle.
    pair_stats = (
        pairs.join(daily.toDF(*a_cols, "utc_day", "x"), a_cols)
        .join(daily.toDF(*b_cols, "utc_day", "y"), [*b_cols, "utc_day"])
        .selectExpr(*pairs.columns, "inline(arrays_zip(x, y))")
        .where("x IS NOT NULL AND y IS NOT NULL")
        .groupBy(*pairs.columns)
        .agg(
            *exprs(
                "count(*) AS common_hours",
                "count_if(x = y) AS equal_hours",
                "avg(abs(x - y)) AS mean_abs_difference",
                "count(*) * sum(int(x) * y) - sum(x) * sum(y) AS xy",
                "count(*) * sum(int(x) * x) - sum(x) * sum(x) AS xx",
                "count(*) * sum(int(y) * y) - sum(y) * sum(y) AS yy",
            )
        )
    )
    return pair_stats.where(f"common_hours >= {min_hours}").selectExpr(
        "* EXCEPT (xy, xx, yy)", "try_divide(xy, sqrt(double(xx) * yy)) AS correlation"
    )


def fill_unmeasured_points(
    locations: DataFrame, readings: DataFrame, radius_m: int = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Impute monthly means breadth-first from the well-measured points in ``locations``.

    Points with missing values are written once, partitioned by grid patch. Each iteration reads
    only the cells around the current BFS level and writes only the next level. A level's
    neighbours can only be in the previous, same or next level, so older levels are not checked.
    """
    months = [
        row[0]
        for row in readings.selectExpr(utc_month("datetime")).distinct().collect()
    ]
    points = locations.where(is_valid_coordinate()).select(*LOCATION).distinct()
    point_months = points.withColumn(
        "month", F.explode(F.lit(months).cast("array<date>"))
    )
    keys = ["month", *LOCATION]
    initial = stash(
        point_months.join(well_measured_months(readings), keys, "left").selectExpr(
            *keys, "avg_aqi AS estimated_aqi"
        )
    )
    grid = Grid.for_search(radius_m)
    missing = grid.locate(initial.where("estimated_aqi IS NULL").select(*keys))
    missing = missing.selectExpr("*", f"{grid.patch()} AS patch")
    missing = stash(missing.hint("rebalance", "patch"), "patch")

    levels = [initial.where("estimated_aqi IS NOT NULL")]
    while True:
        nearby_cells, metrics = stash_observed(
            grid.cover(levels[-1], radius_m).select("month", "cell").distinct(),
            "count(*) AS cells",
            f"collect_set({grid.patch()}) AS patches",
        )
        if not metrics.cells:
            break
        nearby = stash(
            missing.where(F.col("patch").isin(list(metrics.patches)))
            .join(
                broadcast_if_small(nearby_cells, metrics.cells),
                nearby_cells.columns,
                "left_semi",
            )
            .select(*keys)
            .join(reduce(DataFrame.unionByName, levels[-2:]), keys, "left_anti")
        )
        totals = totals_within_radius(
            nearby, levels[-1], radius_m, "estimated_aqi", by=["month"]
        )
        levels.append(
            stash(totals.selectExpr(*keys, "near_total / near_count AS estimated_aqi"))
        )

    numbered = (
        level.selectExpr("*", f"{i} AS fill_round") for i, level in enumerate(levels)
    )
    filled = initial.select(*keys).join(
        reduce(DataFrame.unionByName, numbered), keys, "left"
    )
    return filled.withColumnRenamed("month", "month_start")
