"""Approximate maximum inner product search, with one HNSW graph per shard.

The index is a plain table with one row of flat arrays per shard, so it can be persisted and
reused. Shards belong to cells, which cluster vectors by direction. Queries are routed in blocks to
the shards of their nearest cells, and the per-shard top-k results are merged.

The probe depth depends on the data, so it is calibrated: a few pilot queries search every shard
and measure how many rows precede their neighbours in probe order. Clustered vectors need only a
few cells at any scale. For unclustered vectors, nearly all cells are probed.
"""

import logging
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F

from airlattice.llm.batches import (
    flatten_lists,
    list_array,
    sizes_to_offsets,
    ranges,
    run_offsets,
)
from airlattice.llm.hnsw import Graph
from airlattice.llm.vector_cells import (
    fit_centroids,
    assign_nearest_cells,
    sample_vectors,
    probe_cells,
)
from airlattice.operators.joins import broadcast_if_small
from airlattice.runtime import stash, stash_observed

log = logging.getLogger(__name__)

_CELL_KEY = ["dimensions", "cell"]
_GRAPH_SCHEMA = (
    "dimensions int, cell int, shard int, size bigint, vectors array<double>, "
    "layer_sizes array<int>, neighbours array<int>, copies array<int>, ids array<bigint>"
)
_CANDIDATE_SCHEMA = (
    "query_id bigint, dimensions int, ahead bigint, vec_id bigint, score double"
)


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 8192,
    degree: int = 16,
    beam: int = 64,
    shards_per_cell: int = 4,
    sample_rows: int = 65_536,
) -> DataFrame:
    """Index all valid rows, in shards of up to about ``shard_rows`` rows.

    There is one cell per ``shards_per_cell`` shards, limited by how many centroids a sample of
    ``sample_rows`` can fit. Each cell is hash-partitioned, so a skewed cell just gets more shards.

    Rows are skipped if their key is null, or their vector is null, empty or zero, or contains a
    null or non-finite value. Each dimensionality is sharded separately. Identical vectors in a
    shard share one node, and duplicate rows count once. Other columns are ignored, and empty
    input gives an empty index.
    """
    if degree < 2 or min(shard_rows, beam, shards_per_cell, sample_rows) < 1:
        raise ValueError("degree must be at least 2, and the other sizes positive")
    valid_vectors = _filter_valid_vectors(vectors, key, vector)
    assigned = valid_vectors.withColumn("cell", F.lit(0))
    cells, metrics = _count_shards(assigned, shard_rows)
    cell_counts = cells.selectExpr(
        "dimensions", f"shards div {shards_per_cell} AS cells"
    )
    centroids = cells.selectExpr(*_CELL_KEY, "CAST(NULL AS array<float>) AS centroid")
    if metrics.most_shards // shards_per_cell > 1:
        cell_counts = broadcast_if_small(cell_counts.where("cells > 1"), metrics.cells)
        centroids = stash(
            fit_centroids(valid_vectors.join(cell_counts, "dimensions"), sample_rows)
        )
        assigned = stash(assign_nearest_cells(valid_vectors, centroids))
        cells, metrics = _count_shards(assigned, shard_rows)
    sharded = assigned.join(
        broadcast_if_small(cells, metrics.cells), _CELL_KEY
    ).withColumn("shard", F.pmod(F.xxhash64("id", "vector"), "shards").cast("int"))

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, degree, beam)

    graphs = _repartition_and_group(
        sharded, metrics.shards, *_CELL_KEY, "shard"
    ).applyInArrow(build, _GRAPH_SCHEMA)
    return graphs.join(broadcast_if_small(centroids, metrics.cells), _CELL_KEY, "left")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    neighbours: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    beam: int = 128,
    block_rows: int = 4096,
    exclude_self: bool = True,
    coverage: float = 0.98,
    pilot_queries: int = 256,
) -> DataFrame:
    """Return each query's top ``neighbours``: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    ``index`` is a persisted result of ``build_index``. The score is the inner product, summed in
    order in double precision, with ties broken by the smaller id. A query is compared only with
    vectors of the same dimensionality, and returns all of them if there are fewer than requested.
    Queries that ``build_index`` would skip return no rows, and those that share a key are ranked
    together. Other columns are ignored, and an empty index or query table gives no rows.

    The probe depth is calibrated to recall the fraction ``coverage`` of the neighbours that a
    sample of ``pilot_queries`` finds across all shards. A ``coverage`` of 1 probes every cell.
    """
    if not 0 < coverage <= 1 or pilot_queries < 1:
        raise ValueError(
            "coverage must be above 0 and at most 1, and pilot_queries positive"
        )
    valid_queries = _filter_valid_vectors(queries, key, vector).distinct()

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(
            block, shard, neighbours, max(beam, 2 * neighbours), exclude_self
        )

    cells, metrics = stash_observed(
        index.where("centroid IS NOT NULL")
        .groupBy(*_CELL_KEY, "centroid")
        .agg(F.sum("size").alias("size")),
        "count(*) AS cells",
    )
    probes = valid_queries.selectExpr("*", "0 AS cell", "0L AS ahead")
    if metrics.cells:
        probe_limits = {}
        if coverage < 1:
            pilot_probes = probe_cells(
                sample_vectors(valid_queries, pilot_queries), cells, {}
            )
            pilot_results = _search_top_k(
                index, pilot_probes, search, neighbours, block_rows
            )
            limit_expr = F.greatest(F.percentile("ahead", coverage), F.lit(neighbours))
            probe_limits = dict(
                pilot_results.groupBy("dimensions").agg(limit_expr).collect()
            )
        probes = probe_cells(valid_queries, cells, probe_limits)
    top_k = _search_top_k(index, probes, search, neighbours, block_rows)
    return top_k.select("query_id", "rank", "vec_id", "score")


def _count_shards(df: DataFrame, shard_rows: int) -> tuple[DataFrame, Row]:
    return stash_observed(
        df.groupBy(*_CELL_KEY).agg(F.ceil(F.count("*") / shard_rows).alias("shards")),
        "count(*) AS cells",
        "nvl(sum(shards), 1) AS shards",
        "nvl(max(shards), 0) AS most_shards",
    )


def _search_top_k(
    index: DataFrame, probes: DataFrame, search: Callable, k: int, block_rows: int
) -> DataFrame:
    """Search each probed cell's shards. A graph is replicated once per query block routed to it."""
    probes = stash(probes)
    probe_counts = probes.groupBy(*_CELL_KEY).count()
    probe_counts = probe_counts.selectExpr("*", f"ceil(count / {block_rows}) AS blocks")
    shards, metrics = stash_observed(
        index.select(*_CELL_KEY, "shard").join(probe_counts, _CELL_KEY),
        "count(*) AS shards",
        "nvl(sum(blocks), 1) AS meetings",
        "nvl(sum(count), 0) AS searches",
    )
    log.info("%d searches in %d shards", metrics.searches, metrics.shards)
    shards = broadcast_if_small(shards.drop("count"), metrics.shards)
    block = F.pmod(F.xxhash64("id", "vector"), "blocks")
    blocks = probes.join(shards, _CELL_KEY).withColumn("block", block)
    graphs = index.drop("centroid").join(shards, [*_CELL_KEY, "shard"])
    graphs = graphs.selectExpr("*", "explode(sequence(0L, blocks - 1)) AS block")
    group_args = (metrics.meetings, *_CELL_KEY, "shard", "block")
    candidates = (
        _repartition_and_group(blocks, *group_args)
        .cogroup(_repartition_and_group(graphs.toDF(*graphs.columns), *group_args))
        .applyInArrow(search, _CANDIDATE_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    typed = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return typed.where(is_valid).withColumn("dimensions", F.size("vector"))


def _repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Group over enough partitions that few hold two groups, as groups are small but CPU-heavy."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(3 * min(num_groups, shuffle_partitions), *keys).groupBy(*keys)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return flatten_lists(table["vector"])[0].reshape(len(table), -1)


def _build_shard(table: pa.Table, degree: int, beam: int) -> pa.Table:
    vectors, vector_indices = np.unique(_to_matrix(table), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(vectors))
    members = np.unique(
        np.stack([np.argsort(permutation)[vector_indices], table["id"].to_numpy()]),
        axis=1,
    )
    graph = Graph.build(vectors[permutation], degree, beam)
    arrays = {
        "vectors": vectors[permutation].ravel(),
        "layer_sizes": graph.layer_sizes.astype(np.int32),
        "neighbours": graph.neighbours.ravel(),
        "copies": np.bincount(members[0]).astype(np.int32),
        "ids": members[1],
    }
    list_columns = {
        name: list_array(values, [len(values)]) for name, values in arrays.items()
    }
    shard_key = {name: table[name][:1] for name in (*_CELL_KEY, "shard")}
    return pa.table({**shard_key, "size": [members.shape[1]], **list_columns})


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, beam: int, exclude_self: bool
) -> pa.Table:
    query_fields = {
        "query_id": pa.int64(),
        "dimensions": pa.int32(),
        "ahead": pa.int64(),
    }
    schema = pa.schema(query_fields | {"vec_id": pa.int64(), "score": pa.float64()})
    if not len(block):
        return schema.empty_table()
    vectors, layer_sizes, links, id_counts, ids = (
        flatten_lists(shard[name])[0]
        for name in ("vectors", "layer_sizes", "neighbours", "copies", "ids")
    )
    queries = _to_matrix(block)
    query_ids = block["id"].to_numpy()
    vectors = vectors.reshape(layer_sizes[0], -1)
    nodes = Graph.of(vectors, layer_sizes, links).search(queries, beam)
    query_idx, beam_idx = np.nonzero(nodes >= 0)
    node_idx = nodes[query_idx, beam_idx]
    scores = np.zeros(len(query_idx))
    for query_values, vector_values in zip(
        queries.T.copy(), vectors.T.copy(), strict=True
    ):
        scores += query_values[query_idx] * vector_values[node_idx]

    # Duplicate vectors tie, so only a node's first k ids can qualify, plus one for a self-match.
    take_counts = np.minimum(id_counts[node_idx], k + 1)
    candidate_ids = ids[ranges(sizes_to_offsets(id_counts)[node_idx], take_counts)]
    query_idx = np.repeat(query_idx, take_counts)
    scores = np.repeat(scores, take_counts)
    order = np.lexsort((candidate_ids, -scores, query_idx))
    if exclude_self:
        order = order[candidate_ids[order] != query_ids[query_idx[order]]]
    top_k = order[ranges(0, np.diff(run_offsets(query_idx[order]))) < k]
    query_rows = block.select(["id", "dimensions", "ahead"]).take(query_idx[top_k])
    return pa.table(
        [*query_rows.columns, candidate_ids[top_k], scores[top_k]], schema=schema
    )
