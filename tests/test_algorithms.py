"""Tests comparing the distributed operators with brute-force implementations."""

import random
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlattice.operators import spatial
from airlattice.operators.components import connected_components
from airlattice.operators.grid import Grid
from airlattice.operators.joins import salted_join
from airlattice.operators.neighbours import fill_unmeasured_points
from airlattice.operators.ordering import number_rows
from airlattice.operators.trend import theil_sen
from airlattice.schemas import READINGS
from tests.support import assert_same_rows, at, frame, collect_sorted_rows

POINT_SCHEMA = "latitude double, longitude double"


def test_number_rows_matches_window_function(spark, as_if_huge):
    df = spark.range(500).selectExpr(
        "id", "if(id % 3 = 0, id % 5, 0) AS kind", "id % 2 AS score"
    )
    expected_df = df.selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY kind ORDER BY score DESC, id)) AS position",
        "count(*) OVER (PARTITION BY kind) AS group_size",
    )
    assert_same_rows(number_rows(df, ["kind"], [F.desc("score"), "id"]), expected_df)


def test_row_count_bound_does_not_change_row_numbers(spark):
    df = spark.range(500).selectExpr("id", "id % 3 AS kind")
    small_bound_df, large_bound_df = (
        number_rows(df, ["kind"], [F.desc("id")], most=bound) for bound in (500, 10**9)
    )
    assert_same_rows(small_bound_df, large_bound_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(
    spark, as_if_huge, how
):
    skewed_df = spark.range(900).selectExpr(
        "id", "if(id % 3 > 0, 0, nullif(id, 3)) AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS label")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert (
        joined_df.where("key = 0").select(F.spark_partition_id()).distinct().count() > 1
    )


def test_connected_components_of_chains_stars_and_rings(spark, as_if_huge):
    ids = random.Random(1).sample(range(-(10**12), 10**12), 330)
    chain = sorted(ids[:200])
    star = ids[200:280]
    ring = ids[280:328]
    pair = ids[328:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
    ] * 2
    edges += zip(ring, ring[1:] + ring[:1])
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(frame(spark, edges, "a bigint, b bigint"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, (chain, star, ring, pair))
    )


def generate_random_points(rng, count):
    """Generate distinct points near the poles, antimeridian and (0, 0), metres to kilometres apart."""
    points = set()
    while len(points) < count:
        latitude, longitude = rng.choice(
            [(89.99, 0), (-90, 0), (60, 180), (0, 0), (0, 0), (0, 0)]
        )
        lat_spread = rng.choice([0.0001, 0.003, 0.03])
        lon_spread = 180 if abs(latitude) > 89 else lat_spread
        points.add(
            (
                min(max(latitude + rng.uniform(-lat_spread, lat_spread), -90), 90),
                (longitude + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
            )
        )
    return sorted(points)


@pytest.fixture
def scene(spark):
    """Return probes, targets and their distance matrix in metres, computed from 3D vectors."""
    rng = random.Random(3)
    point_sets = generate_random_points(rng, 120), generate_random_points(rng, 300)
    a, b = (
        np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )
        for lat, lon in (np.radians(points).T for points in point_sets)
    )
    distances_m = np.rint(
        2 * 6371000 * np.arcsin(np.linalg.norm(a[:, None] - b, axis=2).clip(0, 2) / 2)
    )
    probes, targets = (
        frame(
            spark,
            [(n, *point) for n, point in enumerate(points)],
            f"{name} bigint, {POINT_SCHEMA}",
        )
        for name, points in zip(("probe", "target"), point_sets)
    )
    return probes, targets, distances_m


@pytest.mark.parametrize("copy_probes", [False, True])
def test_join_within_radius_matches_brute_force(scene, copy_probes):
    probes, targets, distances_m = scene
    pairs = spatial.join_within_radius(probes, targets, 1500, copy_probes=copy_probes)
    expected = [(p, t, distances_m[p, t]) for p, t in np.argwhere(distances_m <= 1500)]
    assert (
        collect_sorted_rows(pairs.select("probe", "target", "distance_m")) == expected
    )


def test_totals_within_radius_with_dense_cells(scene, as_if_huge):
    probes, targets, distances_m = scene
    totals = spatial.totals_within_radius(probes, targets, 1500, "target")
    neighbour_ids = (np.flatnonzero(row <= 1500) for row in distances_m)
    expected = [
        (probe, len(ids), ids.sum())
        for probe, ids in enumerate(neighbour_ids)
        if len(ids)
    ]
    assert (
        collect_sorted_rows(totals.select("probe", "near_count", "near_total"))
        == expected
    )


def test_nearest_within_radius_with_dense_cells(scene, as_if_huge):
    probes, targets, distances_m = scene
    nearest_df = spatial.nearest_within_radius(
        probes, targets, [50, 400], "probe", "target"
    )
    expected = [
        (n, row.argmin(), row.min())
        for n, row in enumerate(distances_m)
        if row.min() <= 400
    ]
    assert (
        collect_sorted_rows(nearest_df.select("probe", "target", "distance_m"))
        == expected
    )


def test_dense_cluster_avoids_quadratic_pair_count(spark):
    num_points = 20_000
    dense_df = spark.range(num_points).selectExpr(
        "10 + id / 1e7 AS latitude", "20 + id % 97 / 1e5 longitude"
    )

    def deduplicate(df, keys):
        return df.dropDuplicates(keys)

    assert (
        spatial.aggregated_pairs_within_radius(
            dense_df, dense_df, 1500, deduplicate
        ).count()
        <= 4 * num_points
    )
    assert (
        spatial.linked_cells(Grid.for_linking(1500).locate(dense_df), 1500).count()
        <= 4 * num_points
    )


def test_fill_propagates_through_long_chain_of_unmeasured_points(spark):
    points = spark.range(30).selectExpr("id * 0.01d AS latitude", "0d AS longitude")
    readings = [
        (0.0, 0.0, at("2024-01-01") + timedelta(hours=n), 50, "uAQI", None)
        for n in range(100)
    ]
    filled_df = fill_unmeasured_points(points, frame(spark, readings, READINGS))
    assert collect_sorted_rows(filled_df.select("fill_round", "estimated_aqi")) == [
        (n, 50) for n in range(30)
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.dictionaries(
        st.integers(-30, 30) | st.integers(-700_000, 2_900_000),
        st.integers(0, 100) | st.just(50),
        min_size=2,
        max_size=16,
    )
)
def test_theil_sen_matches_median_of_pairwise_slopes(series):
    points = sorted(series.items())
    slopes = sorted((b[1] - a[1]) / (b[0] - a[0]) for a, b in combinations(points, 2))
    days, values = np.array([points + points[-1:] * (16 - len(points))]).transpose(
        2, 0, 1
    )
    num_positive, num_negative, slope = theil_sen(days, values, np.array([len(points)]))
    assert num_positive[0] == sum(s > 0 for s in slopes)
    assert num_negative[0] == sum(s < 0 for s in slopes)
    assert slope[0] == slopes[(len(slopes) - 1) // 2]
