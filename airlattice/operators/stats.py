"""Exact statistics per location and timeframe.

AQI values have low cardinality, so readings are first reduced to *value counts*. These are
aggregated map-side and are additive across months, areas and loads; percentiles are computed from
their cumulative sums. Raw readings are never sorted, and after the scan a location with a billion
rows costs no more than one with a thousand.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.functions.clock import timeframe_label, utc_month
from airlattice.functions.geo import (
    geohash,
    geohash_column,
    geohash_row,
    encode_geohash,
)
from airlattice.functions.measures import map_measures
from airlattice.functions.scoring import CONFIDENT_POINTS, KEY_LIMIT, sort_key
from airlattice.operators.sites import SITE_WINDOW, SITE_KEY, partition_by_site
from airlattice.runtime import READINGS_PER_TASK, limit_rows_per_task
from airlattice.schemas import LOCATION, READING_KEY

log = logging.getLogger(__name__)

GEOHASH_LENGTH = 7
SATURATED_KEYS = f"count_if(abs(sort_key) = {KEY_LIMIT}L)"

_WHOLE_GROUP = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def filter_measured(readings: DataFrame) -> DataFrame:
    """Keep readings with non-null coordinates and ``aqi``, regardless of index code."""
    return readings.where(
        "latitude IS NOT NULL AND longitude IS NOT NULL AND aqi IS NOT NULL"
    )


def value_counts(df: DataFrame, keys: Sequence[str], value: str = "aqi") -> DataFrame:
    """Count the occurrences of each value per group as ``weight``."""
    return df.groupBy(*keys, value).agg(*exprs("count(*) AS weight"))


def monthly_value_counts(readings: DataFrame) -> DataFrame:
    """Compute value counts per location and UTC ``month``."""
    with_month = filter_measured(readings).selectExpr(
        "*", f"{utc_month('datetime')} AS month"
    )
    return value_counts(with_month, [*LOCATION, "month"])


def add_all_time(monthly: DataFrame) -> DataFrame:
    """Duplicate each monthly row with a null ``month``, which represents the all-time timeframe."""
    return monthly.selectExpr(
        "* EXCEPT (month)", "explode(array(month, NULL)) AS month"
    )


def summarize(
    counts: DataFrame, keys: Sequence[str], measures: Sequence[str], value: str = "aqi"
) -> DataFrame:
    """Aggregate value counts with ``functions.measures``. A value may have several rows."""
    value_window = f"PARTITION BY {', '.join(keys)} ORDER BY {value}"
    cumulative_counts = counts.selectExpr(
        "*",
        f"sum(weight) OVER ({value_window} ROWS UNBOUNDED PRECEDING) AS running_weight",
        f"sum(weight) OVER ({value_window} {_WHOLE_GROUP}) AS total_weight",
    )
    return cumulative_counts.groupBy(*keys).agg(*exprs(*measures))


def label_months(df: DataFrame) -> DataFrame:
    """Add the ``timeframe`` label of each ``month``."""
    return df.selectExpr(f"{timeframe_label('month')} AS timeframe", "*")


def score_locations(
    stats: DataFrame, min_points: int = CONFIDENT_POINTS, saturate: bool = False
) -> DataFrame:
    """Add the map's ranking ``sort_key``. Callers that set ``saturate`` must report overflows."""
    return stats.selectExpr("*", f"{sort_key(min_points, saturate)} AS sort_key")


def warn_of_saturated_keys(count: int) -> None:
    """Log a warning if ``count``, the result of the ``SATURATED_KEYS`` aggregate, is non-zero."""
    if count:
        log.warning(
            "%d sort keys overflow; look for absurd values in the readings", count
        )


def geohash_locations(df: DataFrame, precision: int = GEOHASH_LENGTH) -> DataFrame:
    """Add each row's ``geohash``."""
    return df.selectExpr("*", f"{geohash(*LOCATION, precision)} AS geohash")


def scored_stats(
    counts: DataFrame, by: Sequence[str] = (), saturate: bool = False
) -> DataFrame:
    """Compute the map's measures and sort key per location and ``by`` group from value counts."""
    return _score_sites(partition_by_site(counts), by, saturate)


def all_time_stats(readings: DataFrame) -> DataFrame:
    """Compute statistics per location over its full history."""
    return scored_stats(value_counts(filter_measured(readings), LOCATION))


def monthly_stats(readings: DataFrame) -> DataFrame:
    """Compute statistics per location and ``month``."""
    return scored_stats(monthly_value_counts(readings), ["month"])


def timeframe_stats(
    monthly_counts: DataFrame, by: Sequence[str] = (), saturate: bool = False
) -> DataFrame:
    """Compute statistics per location and ``timeframe`` (monthly, all-time) from monthly counts."""
    counts = add_all_time(partition_by_site(monthly_counts))
    return label_months(_score_sites(counts, ["month", *by], saturate)).drop("month")


def build_map_stats(readings: DataFrame, saturate: bool = False) -> DataFrame:
    """Build the map's statistics table in a single scan of the readings."""
    return timeframe_stats(monthly_value_counts(readings), saturate=saturate)


def timeframe_summary(readings: DataFrame) -> DataFrame:
    """Compute each timeframe's menu position, coverage and region-wide measures."""
    value_window = f"{SITE_WINDOW}, month ORDER BY aqi"
    region_counts = (
        add_all_time(partition_by_site(monthly_value_counts(readings)))
        .selectExpr(
            "*",
            f"row_number() OVER ({value_window}) = 1 AS is_first",
            f"sum(weight) OVER ({value_window} {_WHOLE_GROUP}) AS location_points",
        )
        .groupBy("month", "aqi")
        .agg(
            *exprs(
                "sum(weight) AS weight",
                "count_if(is_first) AS locations",
                f"count_if(is_first AND location_points >= {CONFIDENT_POINTS}) AS confident",
            )
        )
    )
    coverage_exprs = [
        "sum(locations) AS location_count",
        "sum(confident) AS confident_locations",
    ]
    summary = label_months(
        summarize(region_counts, ["month"], [*coverage_exprs, *map_measures()])
    )
    # The unpartitioned window is safe because there is only one row per calendar month.
    return summary.selectExpr(
        "timeframe",
        "row_number() OVER (ORDER BY timeframe) - 1 AS timeframe_pos",
        "location_count",
        "confident_locations",
        "point_count",
        "p50_aqi",
        "p10_aqi",
        "p01_aqi",
        "avg_aqi",
        "share_ge80",
    )


def geohash_rollup(
    readings: DataFrame, precisions: Sequence[int] = (4, 5, 6, 7)
) -> DataFrame:
    """Compute statistics per timeframe and geohash cell at each of the given ``precisions``."""
    cell_structs = ", ".join(
        f"struct({precision} AS cell_length, {geohash_row('latitude', precision)} AS cell_row, "
        f"{geohash_column('longitude', precision)} AS cell_column)"
        for precision in precisions
    )
    cell_keys = ["cell_row", "cell_column", "cell_length"]
    # Flag the first row per location and month, and per location, so sums give distinct counts.
    previous_month = f"lag(month) OVER ({SITE_WINDOW} ORDER BY month)"
    projected = limit_rows_per_task(
        readings.select(*READING_KEY, "aqi"), READINGS_PER_TASK
    )
    cell_counts = (
        partition_by_site(monthly_value_counts(projected))
        .selectExpr("*", f"{previous_month} AS before")
        .selectExpr("*", f"inline(array({cell_structs}))")
        .groupBy(*cell_keys, "month", "aqi")
        .agg(
            *exprs(
                "sum(weight) AS weight",
                "count_if(NOT before <=> month) AS new_in_month",
                "count_if(before IS NULL) AS new_ever",
            )
        )
    )
    summary = summarize(
        add_all_time(cell_counts.repartition(*cell_keys)),
        [*cell_keys, "month"],
        ["sum(nvl2(month, new_in_month, new_ever)) AS location_count", *map_measures()],
    )
    return label_months(summary).selectExpr(
        "timeframe",
        f"{encode_geohash('cell_row', 'cell_column', 'cell_length')} AS geohash",
        "cell_length",
        "location_count",
        "point_count",
        "p50_aqi",
        "p10_aqi",
        "avg_aqi",
        "share_ge80",
    )


def _score_sites(counts: DataFrame, by: Sequence[str], saturate: bool) -> DataFrame:
    site_stats = summarize(counts, [*SITE_KEY, *by], map_measures())
    return score_locations(site_stats, saturate=saturate).drop("site")
