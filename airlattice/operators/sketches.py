"""Single-pass approximate aggregations with bounded memory, using Spark's mergeable sketches."""

import math

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.clock import timeframe_label, utc_date, utc_month
from airlattice.functions.geo import (
    geohash,
    geohash_column,
    geohash_row,
    encode_geohash,
)
from airlattice.operators.pins import valid_pins
from airlattice.operators.sites import SITE_KEY, partition_by_site
from airlattice.operators.stats import add_all_time, filter_measured
from airlattice.schemas import ALL_TIME, LOCATION, READING_KEY

AREA_SUMMARY_SCHEMA = "geohash string, utc_day date, point_count bigint, sketch binary"

# Sketch sizes. The quantile sketches have rank errors of at most 0.15% and 0.5% respectively, at
# 99% confidence; the distinct counts have a standard error of 0.8%.
LOCATION_SKETCH_SIZE = 2048
AREA_SKETCH_SIZE = 600
DISTINCT_SKETCH_BITS = 14


def location_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate map percentiles per location and timeframe, merging months for all-time values."""
    monthly_sketches = (
        filter_measured(readings)
        .groupBy(*LOCATION, *exprs(f"{utc_month('datetime')} AS month"))
        .agg(*exprs(f"kll_sketch_agg_bigint(aqi, {LOCATION_SKETCH_SIZE}) AS sketch"))
    )
    timeframe_sketches = (
        add_all_time(partition_by_site(monthly_sketches))
        .groupBy(*SITE_KEY, "month")
        .agg(*exprs(f"kll_merge_agg_bigint(sketch, {LOCATION_SKETCH_SIZE}) AS sketch"))
    )
    return timeframe_sketches.selectExpr(
        f"{timeframe_label('month')} AS timeframe",
        *LOCATION,
        "kll_sketch_get_n_bigint(sketch) AS point_count",
        _percentile_columns(50, 10, 1),
    )


def area_summaries(readings: DataFrame, precision: int = 5) -> DataFrame:
    """Build one compact KLL quantile sketch per geohash area and day."""
    with_cell = filter_measured(readings).selectExpr(
        f"{geohash_row('latitude', precision)} AS cell_row",
        f"{geohash_column('longitude', precision)} AS cell_column",
        f"{utc_date('datetime')} AS utc_day",
        "aqi",
    )
    summaries = with_cell.groupBy("cell_row", "cell_column", "utc_day").agg(
        *exprs(
            "count(*) AS point_count",
            f"kll_sketch_agg_bigint(aqi, {AREA_SKETCH_SIZE}) AS sketch",
        )
    )
    return summaries.selectExpr(
        f"{encode_geohash('cell_row', 'cell_column', precision)} AS geohash",
        "* EXCEPT (cell_row, cell_column)",
    )


def trailing_area_percentiles(summaries: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate trailing ``window_days`` percentiles per summarised day, using only the sketches."""
    windows = (
        # An area has only one summary per day, so repartition by area before exploding the rows.
        summaries.repartition("geohash")
        .selectExpr("*", f"explode(sequence(0, {window_days - 1})) AS age")
        .groupBy("geohash", *exprs("date_add(utc_day, age) AS utc_day"))
        .agg(
            *exprs(
                "min(age) AS newest",
                "sum(point_count) AS point_count",
                f"kll_merge_agg_bigint(sketch, {AREA_SKETCH_SIZE}) AS sketch",
            )
        )
    )
    return windows.where("newest = 0").selectExpr(
        "geohash", "utc_day", "point_count", _percentile_columns(50, 10)
    )


def distinct_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct locations and keys per day, month and all time from daily HLL sketches."""
    location_sketch, key_sketch = (
        f"hll_sketch_agg(xxhash64({', '.join(columns)}), {DISTINCT_SKETCH_BITS})"
        for columns in (LOCATION, READING_KEY)
    )
    daily_sketches = readings.groupBy(*exprs(f"{utc_date('datetime')} AS day")).agg(
        *exprs(
            "count(*) AS row_count",
            f"{location_sketch} AS locations",
            f"{key_sketch} AS keys",
        )
    )
    grains_expr = f"""stack(
        3, 'day', string(day), 'month', date_format(day, 'yyyy-MM'), 'all', '{ALL_TIME}'
    ) AS (grain, period_label)"""
    return (
        daily_sketches.selectExpr("*", grains_expr)
        .groupBy("grain", "period_label")
        .agg(
            *exprs(
                "sum(row_count) AS row_count",
                "hll_sketch_estimate(hll_union_agg(locations)) AS approx_locations",
                "least(hll_sketch_estimate(hll_union_agg(keys)), sum(row_count)) AS approx_keys",
            )
        )
    )


def popular_pin_cells(
    pins: DataFrame,
    min_share: float = 0.005,
    max_error: float = 0.0005,
    precision: int = 6,
) -> DataFrame:
    """Find geohash cells with at least ``min_share`` of the valid pins, without grouping by cell.

    Counts are accurate to within ``max_error`` as a fraction of the total, so cells that far below
    ``min_share`` may also be returned.
    """
    threshold = min_share - max_error
    # A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the total.
    top_k_expr = f"approx_top_k({geohash(*LOCATION, precision)}, {int(2 / threshold)}, {math.ceil(3.5 / max_error)})"
    return (
        valid_pins(pins)
        .selectExpr(f"{top_k_expr} AS cells", "count(*) AS valid_pins")
        .selectExpr("inline(cells) AS (geohash, approx_pins)", "valid_pins")
        .where(f"approx_pins >= valid_pins * {threshold!r}d")
    )


def _percentile_columns(*percentiles: int) -> str:
    """Build an expression with one column per percentile, querying ``sketch`` only once."""
    ranks = ", ".join(f"{percentile / 100}d" for percentile in percentiles)
    columns = ", ".join(
        f"q[{i}] AS p{percentile:02d}_aqi" for i, percentile in enumerate(percentiles)
    )
    quantiles = f"kll_sketch_get_quantile_bigint(sketch, array({ranks}))"
    return f"inline(transform(array({quantiles}), q -> struct({columns})))"
