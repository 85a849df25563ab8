"""Cluster vectors by direction into IVF cells, used to shard vectors and route queries.

Rows have a ``vector`` and its ``dimensions``. Each dimensionality has its own cells, or a single
cell if it has no centroids. There is at most one centroid per ``SAMPLED_PER_CELL`` rows of a
bounded sample, which limits how much data is collected and broadcast.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlattice.llm.batches import flatten_lists, list_array
from airlattice.llm.tasks import bounded_sample

SAMPLED_PER_CELL = 16
SAMPLE_VALUES = 1 << 24

_ROW_SCHEMA = "id bigint, vector array<double>, dimensions int"
_FIT_STEPS = 10
_PRODUCTS_PER_BATCH = 1 << 15


def sample_vectors(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with distinct vectors, capped at ``SAMPLE_VALUES`` elements."""
    keyed = df.withColumns({"draw": F.xxhash64("vector"), "chars": F.col("dimensions")})
    return bounded_sample(keyed, max_rows, SAMPLE_VALUES)


def fit_centroids(df: DataFrame, max_rows: int) -> DataFrame:
    """Fit a unit ``centroid`` per dimensionality and ``cell`` with spherical k-means on a sample.

    The ``cells`` column gives the target number of cells for each row's dimensionality.
    """
    schema = "dimensions int, cell int, centroid array<float>"
    return (
        sample_vectors(df, max_rows)
        .groupBy("dimensions")
        .applyInArrow(_fit_k_means, schema)
    )


def assign_nearest_cells(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the ``cell`` whose centroid has the largest inner product with each vector."""
    return probe_cells(df, centroids.withColumn("size", F.lit(1)), {}, 0).drop("ahead")


def probe_cells(
    df: DataFrame,
    cells: DataFrame,
    probe_limits: dict[int, float],
    default_limit: float = np.inf,
) -> DataFrame:
    """Emit each row once per ``cell`` that it probes, nearest centroid first.

    ``ahead`` is the cumulative ``size`` of the preceding cells. Probing stops once it exceeds the
    ``probe_limits`` entry for the row's dimensionality.
    """
    cells_by_dim = {}
    cell_rows = sorted(cells.select("dimensions", "cell", "size", "centroid").collect())
    for dim, dim_cells in groupby(cell_rows, lambda cell: cell.dimensions):
        _, cell_ids, sizes, centroids = zip(*dim_cells, strict=True)
        cells_by_dim[dim] = np.int32(cell_ids), np.int64(sizes), np.float32(centroids)
    broadcast_cells = df.sparkSession.sparkContext.broadcast(cells_by_dim)

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in batch["dimensions"].unique().to_pylist():
                default_cell = (
                    np.int32([0]),
                    np.int64([0]),
                    np.zeros((1, dim), np.float32),
                )
                dim_batch = batch.filter(batch["dimensions"].to_numpy() == dim)
                limit = probe_limits.get(dim, default_limit)
                yield from _generate_probes(
                    dim_batch, limit, *broadcast_cells.value.get(dim, default_cell)
                )

    projected = df.select("id", "vector", "dimensions")
    return projected.mapInArrow(probe_batches, f"{_ROW_SCHEMA}, cell int, ahead bigint")


def _generate_probes(
    batch: pa.RecordBatch,
    probe_limit: float,
    cell_ids: np.ndarray,
    sizes: np.ndarray,
    centroids: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    chunk_size = _PRODUCTS_PER_BATCH // len(cell_ids) + 1
    for chunk in (
        batch[start : start + chunk_size] for start in range(0, len(batch), chunk_size)
    ):
        products = _unit_vectors(chunk) @ centroids.T
        order = (
            np.argsort(-products, kind="stable")
            if probe_limit
            else products.argmax(1, keepdims=True)
        )
        preceding_rows = sizes[order].cumsum(1) - sizes[order]
        is_probed = preceding_rows <= probe_limit
        probes = chunk.take(np.nonzero(is_probed)[0])
        probes = probes.append_column("cell", pa.array(cell_ids[order[is_probed]]))
        yield probes.append_column("ahead", pa.array(preceding_rows[is_probed]))


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = flatten_lists(rows["vector"])[0].reshape(len(rows), -1)
    scaled = (vectors / np.abs(vectors).max(1, keepdims=True)).astype(np.float32)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _fit_k_means(sample: pa.Table) -> pa.Table:
    points = _unit_vectors(sample.sort_by("draw"))
    num_cells = max(min(sample["cells"][0].as_py(), len(points) // SAMPLED_PER_CELL), 1)
    centroids = points[:num_cells].copy()
    chunks = np.array_split(points, len(points) // 1024 + 1)
    for _ in range(_FIT_STEPS):
        sums = np.zeros_like(centroids)
        for chunk in chunks:
            np.add.at(sums, (chunk @ centroids.T).argmax(1), chunk)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return pa.table(
        {
            "dimensions": sample["dimensions"][:num_cells],
            "cell": np.arange(num_cells, dtype=np.int32),
            "centroid": list_array(centroids.ravel(), [points.shape[1]] * num_cells),
        }
    )
