"""Robust trend estimation: the exact Theil-Sen slope of each location's daily values.

The slope is the median over all pairs of days, computed without materializing the pairs. The
number of pairs at least as steep as a candidate slope equals the number of ordered pairs in the
detrended series, which merge sort can count. A binary search over slopes then finds the median.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airlattice.functions import exprs
from airlattice.operators.series import daily_summary
from airlattice.schemas import LOCATION, MAIN_INDEX_MAX

_TREND_SCHEMA = (
    "latitude double, longitude double, day_count bigint, "
    "rising_pairs bigint, falling_pairs bigint, slope_per_day double"
)
# The inverse slope (days per index point) is a fraction with denominator at most MAIN_INDEX_MAX.
# Distinct fractions differ by more than 1 / _RESOLUTION, so a search at this resolution is exact.
_RESOLUTION = MAIN_INDEX_MAX**2
_VALUES_PER_BATCH = 1 << 20


def location_trends(readings: DataFrame, min_hours_per_day: int = 12) -> DataFrame:
    """Compute the lower median slope of each location's daily medians, in index points per day."""
    series = (
        daily_summary(readings)
        .where(f"hour_count >= {min_hours_per_day}")
        .selectExpr("*", "unix_date(utc_day) AS day")
        # One element per day, so the array stays small even with a century of history.
        .groupBy(*LOCATION)
        .agg(*exprs("sort_array(collect_list(struct(day, p50_aqi))) AS days"))
        .where("size(days) >= 2")
    )
    return series.mapInArrow(_fit_chunks, _TREND_SCHEMA)


def theil_sen(
    days: np.ndarray, values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rising pair count, falling pair count and median slope of each series.

    Row ``i`` of ``days`` and ``values`` holds a series of ``lengths[i]`` days in chronological
    order. The matrix width must be a power of two.
    """
    pair_counts = lengths * (lengths - 1) // 2
    falling = pair_counts - _count_ordered_pairs(values, lengths)
    rising = pair_counts - _count_ordered_pairs(-values, lengths)
    median_rank = (pair_counts + 1) // 2
    sign = np.select(
        [median_rank <= falling, median_rank > pair_counts - rising], [-1, 1], 0
    )
    target_rank = np.where(sign < 0, median_rank, pair_counts - median_rank + 1)

    # Binary search for the smallest inverse slope, scaled by _RESOLUTION, for which target_rank
    # or more pairs are at least as steep.
    low = np.zeros_like(lengths)
    high = _RESOLUTION * np.ptp(days, axis=1)
    while (high - low > 1).any():
        mid = (low + high + 1) // 2
        detrended = (sign * mid)[:, None] * values - _RESOLUTION * days
        meets_rank = _count_ordered_pairs(detrended, lengths) >= target_rank
        low = np.where(meets_rank, low, mid)
        high = np.where(meets_rank, mid, high)

    aqi_deltas = np.arange(1, MAIN_INDEX_MAX + 1)
    day_spans = high[:, None] * aqi_deltas // _RESOLUTION
    match_idx = (day_spans * _RESOLUTION > (high[:, None] - 1) * aqi_deltas).argmax(
        axis=1
    )
    day_span = np.take_along_axis(day_spans, match_idx[:, None], axis=1)[:, 0]
    return rising, falling, sign * aqi_deltas[match_idx] / np.maximum(day_span, 1)


def _count_ordered_pairs(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the pairs ``i < j`` with ``keys[i] <= keys[j]`` in each row using merge sort."""
    num_rows, width = keys.shape
    positions = np.arange(width)
    # Pad with large negative, strictly decreasing sentinels so padding adds no ordered pairs.
    keys = np.where(positions < lengths[:, None], keys, -(2**62) - positions)
    counts = np.zeros(num_rows, np.int64)
    run_length = 1
    while run_length < width:
        blocks = keys.reshape(num_rows, -1, 2 * run_length)
        order = blocks.argsort(kind="stable")
        right_rank_sum = ((order >= run_length) @ positions[: 2 * run_length]).sum(
            axis=1
        )
        counts += right_rank_sum - blocks.shape[1] * (
            run_length * (run_length - 1) // 2
        )
        keys = np.take_along_axis(blocks, order, axis=2)
        run_length *= 2
    return counts


def _fit_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        lengths = chunk["days"].value_lengths().to_numpy().astype(np.int64)
        widths = 2 ** np.ceil(np.log2(lengths)).astype(np.int64)
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            for indices in np.array_split(
                bucket, -(-len(bucket) * width // _VALUES_PER_BATCH)
            ):
                yield _fit_trends(chunk.take(indices), lengths[indices], width)


def _fit_trends(
    chunk: pa.RecordBatch, lengths: np.ndarray, width: int
) -> pa.RecordBatch:
    flat = chunk["days"].flatten()
    offsets = np.cumsum(lengths) - lengths
    indices = offsets[:, None] + np.minimum(np.arange(width), lengths[:, None] - 1)
    days, values = (
        flat.field(n).to_numpy().astype(np.int64)[indices] for n in ("day", "p50_aqi")
    )
    rising, falling, slope = theil_sen(days, values, lengths)
    return pa.record_batch(
        {
            **{name: chunk[name] for name in LOCATION},
            "day_count": lengths,
            "rising_pairs": rising,
            "falling_pairs": falling,
            "slope_per_day": slope,
        }
    )
