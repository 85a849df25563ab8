"""Validate the guarantees of approximate, ML and open-ended queries against exact results."""

import numpy as np
import pandas as pd
import pyarrow as pa

from airlattice.queries.common_sql import (
    BACKFILL_POINTS,
    HOURLY,
    VALID_PINS,
    expand_timeframes,
    geohash,
)
from airlattice.queries.places_sql import NEIGHBOUR_CORRELATION
from airlattice.queries.planning_sql import LOCATION_LIST_CHANGES
from airlattice.queries.publishing_sql import SHARD_CONTENTS
from tests.support import assert_same_rows, run_sql

CUTOFF = "TIMESTAMPTZ '2024-02-22 00:00:00Z'"
WARNING_CASES = f"""(
    SELECT latitude, longitude, hour_start, aqi AS current_aqi,
        min(aqi) OVER coming < 50 AS turned_poor
    FROM {HOURLY}
    WINDOW coming AS (PARTITION BY latitude, longitude ORDER BY hour_start
        RANGE BETWEEN INTERVAL 1 HOUR FOLLOWING AND INTERVAL 6 HOUR FOLLOWING)
    QUALIFY count(*) OVER coming = 6 AND aqi >= 50 AND hour(hour_start) % 6 = 0)"""
MARKED_HOURS = f"""(
    SELECT *, (epoch(hour_start) / 3600 + floor(latitude * 1000) + floor(longitude * 1000)) % 10 = 0
        AS is_held_out
    FROM {HOURLY})"""


def publish_changed_shards(result: pa.Table, data_dir: str) -> None:
    assert_same_rows(result.drop_columns("digest"), run_sql(SHARD_CONTENTS, data_dir))
    rows = result.sort_by("run_id").to_pylist()
    digests = {}
    for row in rows:
        assert row["digest"]
        if row["run_id"] != rows[0]["run_id"]:
            assert row["is_written"] == (row["digest"] != digests.get(row["geohash"]))
        digests[row["geohash"]] = row["digest"]


def approx_location_percentiles(result: pa.Table, data_dir: str) -> None:
    exact_sql = f"""SELECT timeframe, latitude, longitude, list(aqi ORDER BY aqi) AS ordered
        FROM {expand_timeframes("readings")} GROUP BY ALL"""
    for row in _join_with_exact(result, exact_sql, data_dir).itertuples():
        n = len(row.ordered)
        assert row.point_count == n
        assert row.p01_aqi <= row.p10_aqi <= row.p50_aqi
        for percentile, value in (
            (50, row.p50_aqi),
            (10, row.p10_aqi),
            (1, row.p01_aqi),
        ):
            ranks = np.flatnonzero(row.ordered == value) + 1
            assert np.abs(ranks - (n * percentile + 99) // 100).min() <= 1 + n / 200


def approx_area_percentiles(result: pa.Table, data_dir: str) -> None:
    exact_sql = f"""
        SELECT geohash, utc_day, list_sort(flatten(list(day_values) OVER (
            PARTITION BY geohash ORDER BY utc_day RANGE INTERVAL 6 DAY PRECEDING))) AS ordered
        FROM (SELECT {geohash(5)} AS geohash, datetime::DATE AS utc_day, list(aqi) AS day_values
              FROM readings WHERE aqi IS NOT NULL GROUP BY ALL)"""
    for row in _join_with_exact(result, exact_sql, data_dir).itertuples():
        n = len(row.ordered)
        assert row.point_count == n
        assert row.p10_aqi <= row.p50_aqi
        for percentile, value in ((50, row.p50_aqi), (10, row.p10_aqi)):
            low = max(n * (percentile - 2) // 100, 1)
            high = (n * (percentile + 2) + 99) // 100
            assert row.ordered[low - 1] <= value <= row.ordered[high - 1]


def approx_daily_coverage(result: pa.Table, data_dir: str) -> None:
    exact_sql = """
        SELECT grain, period_label, count(*) AS row_count,
            count(DISTINCT (latitude, longitude)) AS locations,
            count(DISTINCT (latitude, longitude, datetime)) AS keys
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain, unnest(
            [strftime(datetime, '%Y-%m-%d'), strftime(datetime, '%Y-%m'), 'All Time']) period_label
            FROM readings)
        GROUP BY ALL"""
    df = _join_with_exact(result, exact_sql, data_dir)
    for name in ("locations", "keys"):
        assert (
            (df[f"approx_{name}"] - df[name]).abs() <= np.maximum(df[name] / 20, 2)
        ).all()


def approx_popular_pin_cells(result: pa.Table, data_dir: str) -> None:
    exact = run_sql(
        f"SELECT {geohash(6)}, count(*) FROM {VALID_PINS} GROUP BY ALL", data_dir
    )
    counts = dict(zip(*exact.to_pydict().values()))
    total = sum(counts.values())
    reported_cells = result["geohash"].to_pylist()
    assert len(set(reported_cells)) == len(reported_cells)
    assert {cell for cell, count in counts.items() if count * 200 >= total} <= set(
        reported_cells
    )
    for row in result.to_pylist():
        assert row["valid_pins"] == total
        assert counts[row["geohash"]] * 250 >= total
        assert abs(row["approx_pins"] - counts[row["geohash"]]) * 1000 <= total


def forecast_six_hours_ahead(result: pa.Table, data_dir: str) -> float:
    """Validate the result and return the ratio of forecast RMSE to baseline RMSE."""
    expected_sql = f"""
        SELECT latitude, longitude, now.hour_start, now.aqi AS actual_aqi, was.aqi AS baseline_aqi
        FROM {HOURLY} now JOIN {HOURLY} was USING (latitude, longitude)
        WHERE was.hour_start + INTERVAL 6 HOUR = now.hour_start AND was.hour_start >= {CUTOFF}"""
    assert_same_rows(
        result.drop_columns("predicted_aqi"), run_sql(expected_sql, data_dir)
    )
    df = result.to_pandas()
    assert df.predicted_aqi.between(0, 100).all()
    return _error_ratio(df.actual_aqi, df.predicted_aqi, df.baseline_aqi)


def poor_air_warning(result: pa.Table, data_dir: str) -> tuple[float, float]:
    """Validate the result and return the ROC AUC and the RMSE relative to a constant baseline."""
    expected = run_sql(f"FROM {WARNING_CASES} WHERE hour_start >= {CUTOFF}", data_dir)
    assert_same_rows(result.drop_columns("probability"), expected)
    df = result.to_pandas()
    assert df.probability.between(0, 1).all()
    train_sql = f"FROM {WARNING_CASES} WHERE hour_start + INTERVAL 6 HOUR < {CUTOFF}"
    base_rate = run_sql(
        f"SELECT coalesce(avg(turned_poor::INT), 0) {train_sql}", data_dir
    )[0][0].as_py()
    positive_count = df.turned_poor.sum()
    mean_rank = df.probability.rank()[df.turned_poor].mean()
    auc = (mean_rank - (positive_count + 1) / 2) / max(len(df) - positive_count, 1)
    return auc, _error_ratio(df.turned_poor.astype(float), df.probability, base_rate)


def cluster_daily_profiles(result: pa.Table, data_dir: str) -> float:
    """Validate the result and return the ratio of within-cluster variance to total variance."""
    exact_sql = f"""
        SELECT latitude, longitude, sum(n)::BIGINT AS hour_count, list(mean ORDER BY hour) AS means
        FROM (SELECT latitude, longitude, hour(hour_start) AS hour, count(*) AS n, avg(aqi) AS mean
              FROM {HOURLY} GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 24 AND sum(n) >= 100"""
    df = _join_with_exact(result, exact_sql, data_dir).sort_values(
        ["latitude", "longitude"]
    )
    if df.empty:
        return 0
    means = np.stack(df.means)
    profiles = pd.DataFrame(means - means.mean(axis=1, keepdims=True))
    distinct_profile_count = len(profiles.round(8).drop_duplicates())
    assert list(df.cluster_id.unique()) == list(range(min(distinct_profile_count, 4)))
    centroids = profiles.groupby(df.cluster_id.to_numpy()).transform("mean")
    distances = np.linalg.norm(profiles - centroids, axis=1)
    np.testing.assert_allclose(df.centre_distance, distances, atol=1e-8)
    return (distances**2).sum() / max(profiles.var(ddof=0).sum() * len(df), 1e-9)


def impute_missing_aqi(result: pa.Table, data_dir: str) -> float:
    """Validate the result and return the holdout RMSE relative to a per-location mean baseline."""
    expected_sql = f"""
        SELECT latitude, longitude, hour_start, aqi IS NOT NULL AS is_held_out, aqi AS actual_aqi
        FROM (SELECT DISTINCT latitude, longitude, date_trunc('hour', datetime) AS hour_start
              FROM readings)
        LEFT JOIN {MARKED_HOURS} marked USING (latitude, longitude, hour_start)
        WHERE aqi IS NULL OR marked.is_held_out"""
    assert_same_rows(
        result.drop_columns("estimated_aqi"), run_sql(expected_sql, data_dir)
    )
    df = result.to_pandas()
    assert df.estimated_aqi.between(0, 100).all()
    baseline_sql = f"""SELECT latitude, longitude, avg(aqi) AS level
        FROM {MARKED_HOURS} WHERE NOT is_held_out GROUP BY ALL"""
    holdout_df = df[df.is_held_out].merge(run_sql(baseline_sql, data_dir).to_pandas())
    return _error_ratio(
        holdout_df.actual_aqi, holdout_df.estimated_aqi, holdout_df.level
    )


def publish_point_list(result: pa.Table, data_dir: str) -> None:
    expected_sql = f"""SELECT latitude, longitude, (loc_idx % 4)::INT AS old_group
        FROM ({LOCATION_LIST_CHANGES}) LEFT JOIN {BACKFILL_POINTS} USING (latitude, longitude)
        WHERE uploaded_rows > 0"""
    assert_same_rows(result.select(range(3)), run_sql(expected_sql, data_dir))
    df = result.to_pandas()
    assert sorted(df.row_pos) == list(range(len(df)))
    assert (df.rotation_group == df.row_pos % 4).all()
    max_unchanged = (
        min(sum(df.old_group == n), sum(df.rotation_group == n)) for n in range(4)
    )
    assert sum(df.old_group == df.rotation_group) == sum(max_unchanged)


def redundant_points(result: pa.Table, data_dir: str) -> None:
    locations_sql = """SELECT DISTINCT latitude, longitude FROM locations
        WHERE abs(latitude) <= 90 AND abs(longitude) <= 180"""
    assert_same_rows(result.select(range(2)), run_sql(locations_sql, data_dir))
    rows_by_point = {
        (row["latitude"], row["longitude"]): row for row in result.to_pylist()
    }
    neighbours = {point: {} for point in rows_by_point}
    for pair in run_sql(NEIGHBOUR_CORRELATION, data_dir).to_pylist():
        a, b = ((pair[f"latitude_{side}"], pair[f"longitude_{side}"]) for side in "ab")
        if (
            pair["mean_abs_difference"] <= 5
            and a in rows_by_point
            and b in rows_by_point
        ):
            neighbours[a][b] = neighbours[b][a] = pair["mean_abs_difference"]
    retained_points = {
        point for point, row in rows_by_point.items() if not row["is_dropped"]
    }
    for point, row in rows_by_point.items():
        assert row["tracker_count"] == len(neighbours[point])
        replacement = (
            row["mean_abs_difference"],
            row["kept_latitude"],
            row["kept_longitude"],
        )
        if point in retained_points:
            assert replacement == (None, None, None)
            assert not retained_points & set(neighbours[point])
        else:
            candidates = [
                (diff, *other)
                for other, diff in neighbours[point].items()
                if other in retained_points
            ]
            np.testing.assert_allclose(replacement, min(candidates), rtol=1e-12)


def _join_with_exact(result: pa.Table, exact_sql: str, data_dir: str) -> pd.DataFrame:
    """Join ``result`` to the exact result on their common columns, asserting a one-to-one match."""
    exact = run_sql(exact_sql, data_dir)
    joined_df = result.to_pandas().merge(exact.to_pandas(), validate="one_to_one")
    assert len(joined_df) == result.num_rows == exact.num_rows
    return joined_df


def _error_ratio(
    actual: pd.Series, estimate: pd.Series, baseline: pd.Series | float
) -> float:
    return np.sqrt(
        ((estimate - actual) ** 2).sum() / max(((baseline - actual) ** 2).sum(), 1e-9)
    )
