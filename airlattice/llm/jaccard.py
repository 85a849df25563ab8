"""Similarity self-join of texts on the Jaccard index of their word shingles.

1. Sketch every text in one pass. Duplicates collapse into one *node* before any comparison.
2. Bucket nodes by their MinHash bands (LSH). Large buckets are split into blocks, and each pair
   of blocks forms a *tile*, which limits the group size per task without missing any pair.
3. Compare signatures incrementally within each tile and prune unlikely candidate pairs. Each pair
   is assigned to its first matching band, so it is evaluated only once.
4. Re-read only the texts of the remaining pairs and verify their exact similarity per tile.

Pairs are shuffled as adjacency lists, and ``jaccard_classes`` reduces them to link counts and star
edges within each tile. A group of distinct but similar texts still takes quadratic work, since it
has a quadratic number of links.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlattice.llm import minhash
from airlattice.llm.batches import (
    flatten_lists,
    list_array,
    mix64,
    sizes_to_offsets,
    parent_indices,
    slice_by_cost,
    ranges,
    run_offsets,
    rebatch_by_key,
)
from airlattice.llm.minhash import SimilarityConfig
from airlattice.llm.tasks import map_texts
from airlattice.operators.components import connected_components, min_component_labels
from airlattice.operators.joins import (
    broadcast_if_small,
    broadcast_or_salted_join,
    salted_join,
)
from airlattice.runtime import stash

BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1_000_000
# Chunk size: the number of pairs, or shingles of pairs, that a task holds in memory at once.
_PORTION = 1 << 18

_FINGERPRINT = "fingerprint struct<high: bigint, low: bigint>"


def jaccard_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns one row per document with its key, ``class_id`` and ``n_links`` (the number of rows
    linked to it). A class is a connected component of the similarity graph, identified by its
    minimum key. ASCII letters are lowercased before comparison, and the threshold is inclusive.

    A text shorter than the shingle width is a single shingle. A text without words is linked only
    to its exact duplicates, and null is treated as empty. Long texts are not truncated. Every row
    is a document, even with a duplicate or null key; a class with only null keys has a null id.
    Other columns are ignored, and empty input returns no rows.
    """
    join = _SimilarityJoin(docs, similarity, key, text)
    star_edges = stash(
        join.verifiable_tiles().mapInArrow(
            partial(_link_counts_and_star_edges, similarity),
            "node bigint, centre bigint, links bigint",
        )
    )
    components = connected_components(star_edges.selectExpr("node AS a", "centre AS b"))
    linked_nodes = stash(
        join.nodes.select("node", "fingerprint", "first_id", "copies")
        .join(
            star_edges.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(components, "node", "left")
        .selectExpr(
            "fingerprint",
            "first_id",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        .where("n_links > 0")
    )
    class_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("class_id")
    )
    classes = broadcast_or_salted_join(linked_nodes, class_ids, ["component"]).select(
        "fingerprint", "class_id", "n_links"
    )
    return broadcast_or_salted_join(
        join.rows, stash(classes), ["fingerprint"], "left"
    ).select(
        F.col("id").alias(key),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def jaccard_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find the similar pairs that ``jaccard_classes`` clusters on.

    Each group of duplicates is represented by its minimum key. Returns the pairs
    ``(left, right, jaccard)`` and a mapping from each row's key to its ``representative``.
    """
    join = _SimilarityJoin(docs, similarity, key, text)
    pairs = join.verifiable_tiles().mapInArrow(
        partial(_emit_verified_pairs, similarity), "a bigint, b bigint, jaccard double"
    )
    for endpoint in "ab":
        pairs = pairs.join(
            join.nodes.selectExpr(f"node AS {endpoint}", f"first_id AS id_{endpoint}"),
            endpoint,
        )
    representatives = join.nodes.selectExpr("fingerprint", "first_id AS representative")
    members = salted_join(join.rows, representatives, ["fingerprint"])
    return (
        pairs.selectExpr(
            "least(id_a, id_b) AS left", "greatest(id_a, id_b) AS right", "jaccard"
        ),
        members.select(F.col("id").alias(key), "representative"),
    )


def deduplicate_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum key in each ``jaccard_classes`` class, with all its columns.

    Rows that share a key are kept or dropped together, and deduplicated by text. Rows with a null
    key are always kept.
    """
    classes = jaccard_classes(
        docs.select(F.col(key).alias("id"), text), similarity, "id", text
    )
    affected_keys = stash(
        classes.groupBy("id")
        .agg(F.expr("bool_or(id = class_id) AS stays"), F.expr("count(*) AS rows"))
        .where("NOT stays OR rows > 1")
    )
    key_col = F.col("id").alias(key)
    result = docs.join(
        broadcast_if_small(affected_keys.select(key_col)), key, "left_anti"
    )
    duplicate_keys = affected_keys.where("stays").select(key_col)
    if count := duplicate_keys.count():
        duplicate_key_docs = docs.join(
            broadcast_if_small(duplicate_keys, count), key, "left_semi"
        )
        result = result.unionByName(duplicate_key_docs.dropDuplicates([key, text]))
    return result.to(docs.schema)


class _SimilarityJoin:
    """Self-join state: the fingerprinted ``rows``, and ``nodes``, one per group of duplicates."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, key: str, text: str
    ):
        self.similarity = similarity
        self.texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        sketch = map_texts(
            "text",
            partial(_sketch, similarity),
            f"{_FINGERPRINT}, size bigint, signature binary",
        )
        sketches = stash(
            self.texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
        )
        self.rows = sketches.select("id", "fingerprint")
        self.nodes = stash(
            sketches.groupBy("fingerprint", "size", "signature")
            .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )

    def verifiable_tiles(self) -> DataFrame:
        """Return the nodes of unpruned pairs with their shingles and partners, sorted by tile."""
        candidates = stash(
            self._tiles().mapInArrow(
                partial(_prune_candidates, self.similarity),
                "tile bigint, node bigint, partners array<bigint>",
            )
        )
        # Wrap the key in a struct to make the join null-safe.
        candidate_nodes = stash(
            self.nodes.join(candidates.select("node").distinct(), "node").selectExpr(
                "node", "fingerprint", "copies", "struct(first_id AS id) AS row"
            )
        )
        shingle_set_col = map_texts(
            "text",
            partial(_shingle_sets, self.similarity),
            f"{_FINGERPRINT}, shingles array<bigint>",
        )
        shingle_sets = (
            self.texts.select(F.struct("id").alias("row"), "text")
            .join(broadcast_if_small(candidate_nodes), "row")
            .withColumn("exact", shingle_set_col)
            .where("exact.fingerprint = fingerprint")
            .select("node", "copies", "exact.shingles")
            .dropDuplicates(["node"])
        )
        return _repartition_and_sort(
            candidates.join(shingle_sets, "node"), "tile", "node"
        )

    def _tiles(self) -> DataFrame:
        band_width = self.similarity.band_values
        band_expr = f"explode(sequence(0, {self.similarity.bands - 1})) AS band"
        band_values_expr = (
            f"substring(signature, band * {band_width} + 1, {band_width})"
        )
        node_buckets = self.nodes.selectExpr("*", band_expr).selectExpr(
            "node", "size", "band", f"xxhash64(band, {band_values_expr}) AS bucket"
        )
        n_blocks_expr = (
            f"greatest(count(*) / {BLOCK_TEXTS}, sum(size) / {BLOCK_SHINGLES})"
        )
        shared_buckets = stash(
            node_buckets.groupBy("bucket")
            .agg(
                F.expr("count(*) AS load"),
                F.expr(f"int(ceil({n_blocks_expr})) AS blocks"),
            )
            .where("load > 1")
        )
        members = salted_join(
            node_buckets.drop("size"),
            shared_buckets.drop("load"),
            ["bucket"],
            loads=shared_buckets,
        )
        tiles = (
            members.join(self.nodes.select("node", "signature"), "node")
            .selectExpr("*", "pmod(xxhash64(node), blocks) AS block")
            .selectExpr("*", "explode(sequence(0L, blocks - 1)) AS other")
            .selectExpr(
                "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
                "tinyint(sign(block - other)) AS side",
                "node",
                "band",
                "signature",
            )
        )
        return _repartition_and_sort(tiles, "tile", "side", "node")


def _repartition_and_sort(
    rows: DataFrame, partition_key: str, *order: str
) -> DataFrame:
    """Repartition by ``partition_key`` and sort within partitions.

    The partition count is explicit because data size is a poor estimate of compute cost here.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, partition_key).sortWithinPartitions(
        partition_key, *order
    )


def _fingerprints(shingles: np.ndarray, counts: np.ndarray) -> pa.StructArray:
    """Compute a 128-bit fingerprint of each text's multiset of shingles."""
    starts = sizes_to_offsets(counts)[:-1]
    halves = [
        np.add.reduceat(hashes, starts).view(np.int64)
        for hashes in (shingles, mix64(shingles))
    ]
    return pa.StructArray.from_arrays(halves, ["high", "low"])


def _sketch(similarity: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    shingles, counts = minhash.hash_shingles(texts, similarity.shingle_words)
    signatures = minhash.compute_signatures(shingles, counts, similarity.values)
    return pa.StructArray.from_arrays(
        [
            _fingerprints(shingles, counts),
            counts,
            pa.array([row.tobytes() for row in signatures]),
        ],
        ["fingerprint", "size", "signature"],
    )


def _shingle_sets(similarity: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    shingles, counts = minhash.hash_shingles(texts, similarity.shingle_words)
    shingle_sets = [
        np.unique(hashes)
        for hashes in np.split(shingles.view(np.int64), sizes_to_offsets(counts)[1:-1])
    ]
    shingle_lists = list_array(
        np.concatenate(shingle_sets), [len(hashes) for hashes in shingle_sets]
    )
    return pa.StructArray.from_arrays(
        [_fingerprints(shingles, counts), shingle_lists], ["fingerprint", "shingles"]
    )


def _prune_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    steps = similarity.pruning_steps()
    for tiles in rebatch_by_key(batches, "tile"):
        tile, side, node, band = (
            tiles[name].to_numpy() for name in tiles.column_names[:4]
        )
        signatures = np.frombuffer(b"".join(tiles["signature"].to_pylist()), np.uint8)
        signatures = signatures.reshape(len(tile), similarity.values)
        by_band = signatures.reshape(len(tile), similarity.bands, -1)
        band_keys = (by_band @ minhash.odd_multipliers(similarity.band_values)).T.copy()

        candidate_pairs = [
            minhash.prune_pairs(
                signatures,
                *_deduplicate_band_pairs(band_keys, band, left, right),
                steps,
            )
            for left, right in _generate_tile_pairs(tile, side)
        ]
        left, right = map(np.concatenate, zip(*candidate_pairs, strict=True))
        partner_counts = np.bincount(left, minlength=len(tile))
        is_candidate = (partner_counts + np.bincount(right, minlength=len(tile))) > 0
        partners = list_array(node[right], partner_counts[is_candidate])
        yield pa.record_batch(
            {
                "tile": tile[is_candidate],
                "node": node[is_candidate],
                "partners": partners,
            }
        )


def _generate_tile_pairs(
    tile: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row index pairs: all within a block (side 0), or side -1 with side 1."""
    offsets = run_offsets(tile)
    tile_indices = parent_indices(np.diff(offsets))
    row_indices = np.arange(len(tile))
    ends = offsets[1:][tile_indices]
    right_counts = np.bincount(tile_indices[side > 0], minlength=len(offsets))[
        tile_indices
    ]
    counts = np.select([side == 0, side < 0], [ends - row_indices - 1, right_counts])
    for chunk in slice_by_cost(counts, _PORTION):
        yield np.repeat(row_indices[chunk], counts[chunk]), ranges(
            (ends - counts)[chunk], counts[chunk]
        )


def _deduplicate_band_pairs(
    band_keys: np.ndarray, band: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already match on a band earlier than their tile's band."""
    for band_index, keys in enumerate(band_keys[: band[left].max(initial=0)]):
        is_new = (keys[left] != keys[right]) | (band[left] <= band_index)
        left, right = left[is_new], right[is_new]
    return left, right


def _verify_pairs(
    similarity: SimilarityConfig, tiles: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and exact Jaccard similarity of pairs that meet the threshold."""
    partners, partner_counts = flatten_lists(tiles["partners"])
    nodes, first_rows, node_indices = np.unique(
        tiles["node"].to_numpy(), return_index=True, return_inverse=True
    )
    left = np.repeat(node_indices, partner_counts)
    right = np.searchsorted(nodes, partners)
    shingles, sizes = flatten_lists(tiles["shingles"].take(first_rows))
    unique_shingles, shingles = np.unique(shingles, return_inverse=True)
    starts = sizes_to_offsets(sizes)
    in_left_set = np.zeros(len(unique_shingles), bool)

    intersection_sizes = np.zeros(len(left), np.int64)
    runs = run_offsets(left).tolist()
    for run_start, run_end in zip(runs, runs[1:], strict=False):
        left_shingles = shingles[starts[left[run_start]] : starts[left[run_start] + 1]]
        in_left_set[left_shingles] = True
        for chunk in slice_by_cost(sizes[right[run_start:run_end]], _PORTION):
            right_nodes = right[run_start:run_end][chunk]
            matches = in_left_set[
                shingles[ranges(starts[right_nodes], sizes[right_nodes])]
            ]
            offsets = sizes_to_offsets(sizes[right_nodes])[:-1]
            intersection_sizes[run_start:run_end][chunk] = np.add.reduceat(
                matches, offsets, dtype=np.int64
            )
        in_left_set[left_shingles] = False
    jaccard = intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
    is_linked = jaccard >= similarity.threshold
    return first_rows[left[is_linked]], first_rows[right[is_linked]], jaccard[is_linked]


def _link_counts_and_star_edges(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile"):
        node = tiles["node"].to_numpy()
        copies = tiles["copies"].to_numpy()
        left, right, _ = _verify_pairs(similarity, tiles)
        link_counts = np.zeros(len(node), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        centre = node[min_component_labels(left, right, len(node))]
        is_linked = link_counts > 0
        yield pa.record_batch(
            {
                "node": node[is_linked],
                "centre": centre[is_linked],
                "links": link_counts[is_linked],
            }
        )


def _emit_verified_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile"):
        node = tiles["node"].to_numpy()
        left, right, jaccard = _verify_pairs(similarity, tiles)
        yield pa.record_batch({"a": node[left], "b": node[right], "jaccard": jaccard})
