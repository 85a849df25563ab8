"""Tests comparing approximate nearest neighbour search with brute-force search."""

import math

import numpy as np
import pytest

from airlattice.llm.hnsw import Graph
from airlattice.llm.vector_search import build_index, search_index
from airlattice.runtime import stash
from tests.llm import brute_force
from tests.llm.support import with_clashing_columns
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def generate_vectors(kind, count, dimensions):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(count, dimensions))
    return {
        "even": noise,
        "clustered": rng.normal(size=(25, dimensions))[np.arange(count) % 25]
        + noise / 10,
        "uneven_lengths": noise * rng.lognormal(0, 1, (count, 1)),
    }[kind]


@pytest.mark.parametrize("kind", ["even", "clustered", "uneven_lengths"])
def test_hnsw_graph_finds_largest_inner_products(kind):
    vectors = generate_vectors(kind, 2000, 32)
    graph = Graph.build(vectors, degree=16, beam=64)
    assert graph.layer_sizes.tolist() == [2000, 125, 7]
    assert graph.neighbours.shape == (2132, 33)
    queries = vectors[::19]
    expected = np.argsort(-queries @ vectors.T)[:, :20]
    actual = graph.search(queries, beam=128)
    assert all(len(set(row)) == 128 for row in actual)
    assert (
        np.mean([np.isin(*pair) for pair in zip(expected, actual[:, :20], strict=True)])
        >= 0.95
    )


def test_merges_shard_and_block_results_into_global_top_k(spark, as_if_huge):
    vectors = generate_vectors("even", 900, 16).astype(np.float32)
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    index = stash(build_index(df, shard_rows=300))
    assert collect_sorted_rows(index.selectExpr("count(*)", "sum(size(ids))")) == [
        (3, 900)
    ]
    actual = collect_sorted_rows(
        search_index(index, df.where("vec_id % 20 = 0"), 20, beam=60, block_rows=20)
    )
    expected = brute_force.nearest(range(900), vectors, range(0, 900, 20), 20)
    assert [row[:2] for row in actual] == [
        (query, n) for query in expected for n in range(1, 21)
    ]
    assert (
        sum(vec_id == expected[query][rank - 1] for query, rank, vec_id, _ in actual)
        >= 0.95 * 900
    )
    vectors_f64 = vectors.astype(np.float64)
    assert all(
        score == np.cumsum(vectors_f64[a] * vectors_f64[b])[-1]
        for a, _, b, score in actual
    )


@pytest.mark.parametrize(("kind", "most_visited"), [("clustered", 0.4), ("even", 1)])
def test_shard_pruning_adapts_to_data_distribution(spark, caplog, kind, most_visited):
    vectors = generate_vectors(kind, 3000, 16).astype(np.float32)
    # A third of the vectors are duplicates, and two with a different dimension have no centroid.
    vectors[::3] = vectors[0]
    rows_2d = [(3002, [1.0, 2.0]), (3003, [3.0, 4.0])]
    df = spark.createDataFrame([*enumerate(vectors.tolist()), *rows_2d], VECTORS_SCHEMA)
    index = stash(build_index(df, shard_rows=100, shards_per_cell=1))
    num_shards, num_indexed, max_shard_size = index.selectExpr(
        "count(*)", "sum(size(ids))", "max(size)"
    ).first()
    assert num_indexed == 3002 and max_shard_size < 140

    with caplog.at_level("INFO", "airlattice.llm.vector_search"):
        result_df = search_index(index, df.where("vec_id % 19 = 0"), pilot_queries=40)
    *actual, match_2d = collect_sorted_rows(result_df)
    expected = brute_force.nearest(range(3000), vectors, range(0, 3000, 19), 20)
    assert match_2d == (3002, 1, 3003, 11.0)
    assert [row[:2] for row in actual] == [
        (query, n) for query in expected for n in range(1, 21)
    ]
    assert (
        np.mean([vec_id in expected[query] for query, _, vec_id, _ in actual]) >= 0.95
    )
    num_searches = caplog.records[-1].args[0]
    assert num_searches <= most_visited * num_shards * len(expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [(1, [1.0, 0.0]), (3, [2.0, 5.0]), *[(2, [2.0, 1.0])] * 2, (4, [-3e38, 0.0])]
    rows += [(5, [1.0, 1.0, 1.0]), (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    df = with_clashing_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    index = stash(build_index(df))
    result_df = search_index(index, df.where("vec_id NOT IN (2, 3, 4)"))
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, float(np.float32(-3e38))),
    ]
    assert search_index(index, df.limit(0)).count() == 0
    assert search_index(stash(build_index(df.limit(0))), df).count() == 0
