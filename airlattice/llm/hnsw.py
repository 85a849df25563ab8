"""Hierarchical navigable small world (HNSW) index for inner product search within one shard.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs" (2018). Searches are batched so that each step is
vectorised across queries. The graph uses float32; callers rescore the candidates exactly.
"""

from typing import NamedTuple

import numpy as np

from airlattice.llm.batches import sizes_to_offsets, ranges, run_offsets

_SEARCH_BATCH_SIZE = 128
_EXPANSIONS_PER_STEP = 4
_NO_NODE = np.iinfo(np.int64).max


class Graph(NamedTuple):
    """An HNSW graph in which layer ``l`` holds the first ``layer_sizes[l]`` vectors.

    The vectors must be in random order. ``neighbours`` has one row per node per layer, bottom layer
    first, padded with -1. Each row's first entry links to the previous node, forming a ring that
    keeps every node reachable.
    """

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def of(
        cls, vectors: np.ndarray, layer_sizes: np.ndarray, neighbours: np.ndarray
    ) -> "Graph":
        """Create a graph, scaling the vectors uniformly so their inner products fit in float32."""
        scale = np.median(np.abs(vectors).max(1))
        scaled = (vectors / scale).clip(-1e15, 1e15).astype(np.float32)
        return cls(scaled, layer_sizes, neighbours.reshape(layer_sizes.sum(), -1))

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Insert vectors in growing batches, linking each to ``degree`` neighbours per layer."""
        sizes = [len(vectors)]
        while sizes[-1] > degree:
            sizes.append(sizes[-1] // degree)
        empty_links = np.full((sum(sizes), 2 * degree + 1), -1, np.int32)
        graph = cls.of(vectors, np.array(sizes), empty_links)
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(2 * num_inserted, num_inserted + _SEARCH_BATCH_SIZE, len(vectors)),
            )
            graph._insert(batch, degree, beam)
            num_inserted += len(batch)
        for level, size in enumerate(sizes):
            graph.layer(level)[0, 0] = size - 1
        return graph

    def layer(self, level: int) -> np.ndarray:
        offsets = sizes_to_offsets(self.layer_sizes)
        return self.neighbours[offsets[level] : offsets[level + 1]]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found per query, by descending score, padded with -1."""
        queries = (queries / np.abs(queries).max(1, keepdims=True)).astype(np.float32)
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int32)
            for level in reversed(range(len(self.layer_sizes))):
                nodes = self._explore(level, batch, nodes[:, 0], 1 if level else beam)
            results.append(nodes)
        return np.concatenate(results)

    def _explore(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run best-first search on a layer until each query has expanded its top ``beam`` nodes."""
        layer = self.layer(level)
        best = np.full((len(queries), beam), _NO_NODE)
        # Each query has its own slice of flags, preceded by a sentinel slot for the -1 padding.
        flag_offsets = np.arange(len(queries))[:, None] * (len(layer) + 1) + 1
        unvisited = np.ones(len(queries) * (len(layer) + 1), bool)
        unvisited[flag_offsets - 1] = unvisited[
            flag_offsets + entry_points[:, None]
        ] = False
        best[:, 0] = _pack_candidates(
            np.vecdot(queries, self.vectors[entry_points]), entry_points
        )
        while len(rows := np.flatnonzero((is_unexpanded := (best & 1) == 0).any(1))):
            is_unexpanded = is_unexpanded[rows]
            row_offsets = flag_offsets[rows]
            neighbours = []
            is_new = []
            for _ in range(min(beam, _EXPANSIONS_PER_STEP)):
                next_slots = is_unexpanded.argmax(1)
                is_unexpanded[np.arange(len(rows)), next_slots] = False
                best[rows, next_slots] |= 1
                neighbours.append(
                    layer.take(_unpack_nodes(best[rows, next_slots]), axis=0)
                )
                for flag_indices in (
                    row_offsets + neighbours[-1][:, :1],
                    row_offsets + neighbours[-1][:, 1:],
                ):
                    is_new.append(unvisited.take(flag_indices))
                    unvisited[flag_indices] = False
            is_new = np.hstack(is_new)
            counts = is_new.sum(1)
            nodes = np.hstack(neighbours).take(np.flatnonzero(is_new))
            merged = np.full((len(rows), beam + counts.max()), _NO_NODE)
            merged[:, :beam] = best[rows]
            positions = ranges(np.arange(len(rows)) * merged.shape[1] + beam, counts)
            merged.put(
                positions,
                _pack_candidates(
                    self._products(queries, rows.repeat(counts), nodes), nodes
                ),
            )
            merged.sort()
            best[rows] = merged[:, :beam]
        return np.where(best == _NO_NODE, -1, _unpack_nodes(best))

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        entry_points = np.zeros(len(batch), np.int32)
        for level in reversed(range(len(self.layer_sizes))):
            new_nodes = batch[batch < self.layer_sizes[level]]
            beam_width = beam if len(new_nodes) else 1
            nearest = self._explore(
                level, self.vectors[batch], entry_points, beam_width
            )
            entry_points = nearest[:, 0]
            if not len(new_nodes):
                continue
            # Nodes in the same batch are not linked into the graph yet, so compare them directly.
            peers = np.where(new_nodes < new_nodes[:, None], new_nodes, -1)
            peer_scores = np.where(
                peers >= 0, self.vectors[new_nodes] @ self.vectors[new_nodes].T, -np.inf
            )
            candidates = np.hstack([nearest[: len(new_nodes)], peers])
            scores = np.hstack(
                [self._nearness(new_nodes, nearest[: len(new_nodes)]), peer_scores]
            )
            selected = self._spread_out(candidates, scores, 3 * degree, degree)
            layer = self.layer(level)
            layer[new_nodes, 0], layer[new_nodes, 1 : 1 + selected.shape[1]] = (
                new_nodes - 1,
                selected,
            )
            self._link_back(layer, new_nodes, selected)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse links, pruning overflowing rows to a diverse subset at 3/4 of capacity."""
        rows, cols = np.nonzero(selected >= 0)
        order = np.argsort(selected[rows, cols], kind="stable")
        sources = new_nodes[rows[order]]
        targets = selected[rows, cols][order]
        offsets = run_offsets(targets)
        nodes = targets[offsets[:-1]]
        num_added = np.diff(offsets)
        capacity = layer.shape[1] - 1
        num_existing = (layer[nodes, 1:] >= 0).sum(1)
        links = np.hstack(
            [layer[nodes, 1:], np.full((len(nodes), num_added.max()), -1, np.int32)]
        )
        links[
            np.repeat(np.arange(len(nodes)), num_added), ranges(num_existing, num_added)
        ] = sources
        layer[nodes, 1:] = links[:, :capacity]
        overflow_rows = np.flatnonzero(num_existing + num_added > capacity)
        for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
            batch = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
            scores = self._nearness(nodes[batch], links[batch])
            pruned_links = self._spread_out(
                links[batch], scores, 2 * capacity, capacity * 3 // 4
            )
            layer[nodes[batch], 1:] = -1
            layer[nodes[batch], 1 : 1 + pruned_links.shape[1]] = pruned_links

    def _spread_out(
        self,
        candidates: np.ndarray,
        scores: np.ndarray,
        max_candidates: int,
        max_neighbours: int,
    ) -> np.ndarray:
        """Select diverse neighbours using the HNSW neighbour selection heuristic.

        Prefer candidates closer to the node than to any already selected neighbour, then fill the
        remaining slots by descending score.
        """
        order = np.argsort(-scores, axis=1)[:, :max_candidates]
        candidates, scores = (
            np.take_along_axis(array, order, 1) for array in (candidates, scores)
        )
        vectors = self.vectors.take(candidates, axis=0)
        dominates = vectors @ vectors.transpose(0, 2, 1).copy() > scores[:, None, :]
        dominates = dominates.transpose(1, 2, 0).copy()
        is_dominated = (candidates < 0).T.copy()
        for i in range(len(is_dominated) - 1):
            is_dominated[i + 1 :] |= dominates[i, i + 1 :] & ~is_dominated[i]
        order = np.argsort(is_dominated.T, axis=1, kind="stable")[:, :max_neighbours]
        return np.take_along_axis(candidates, order, 1)

    def _nearness(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each node's inner products with its row of candidates. Padding scores -inf."""
        products = self.vectors.take(candidates, axis=0) @ self.vectors[nodes, :, None]
        return np.where(candidates >= 0, products[..., 0], -np.inf)

    def _products(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute the inner product of each query-node pair, in batches that fit the CPU cache."""
        products = np.empty(len(rows), np.float32)
        batch_size = (1 << 15) // queries.shape[1] + 1
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            node_vectors = self.vectors.take(nodes[batch], axis=0)
            np.vecdot(
                queries.take(rows[batch], axis=0), node_vectors, out=products[batch]
            )
        return products


def _pack_candidates(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack scores and node ids into int64 keys that sort by descending score.

    The lowest bit is reserved for marking a node as expanded.
    """
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _unpack_nodes(packed: np.ndarray) -> np.ndarray:
    return packed.astype(np.int32) >> 1
