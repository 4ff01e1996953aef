"""Exact k-means on an integer grid, with nearest centroids found through a vector-approximation file.

Each dimension is cut into a few *cells*, and a vector's *approximation* names its cell in each, in a few bits (Weber,
Schek and Blott, 1998). For each round, lookup tables say how much a cell can add to the distance from each centroid at
the least and at the most, so sums of table entries give an interval for every distance. Only centroids whose interval
overlaps that with the lowest upper end can be nearest. Where that leaves one, the approximation has settled the vector.
Only for the others is the full vector fetched and measured, and only against the centroids that are left.

Python sees approximations alone. A round shuffles nothing but each task's sums per cluster, and the driver and the
plan hold only the centroids.
"""

import math
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectra.functions.expressions import with_pushdown_barrier
from prospectra.llm.arrays import to_binary_array, flatten_to_bytes, lengths_to_offsets
from prospectra.llm.columns import lookup_literal
from prospectra.llm.scratch import stored
from prospectra.llm.vectors import vectors_to_matrix, quantize_embeddings

# The lookup tables go to every task, and may have this many entries: 128 MiB.
_MAX_TABLE_ENTRIES = 1 << 24

# This many intervals are summed at a time, which keeps them in the processor's cache.
_INTERVALS_PER_BATCH = 1 << 14


class ApproximationFile(NamedTuple):
    """Stored rows of ``vec_id``, ``vector`` and ``approximation``.

    Cell ``c`` of dimension ``d`` holds the values from ``marks[d, c]`` to just below ``marks[d, c + 1]``.
    """

    rows: DataFrame
    marks: np.ndarray
    bits: int


class ClusteringResult(NamedTuple):
    """Each row's ``vec_id``, ``cluster``, squared ``distance`` and ``n_candidates``, and the centroids by cluster."""

    members: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    vectors: DataFrame,
    width: int,
    n_clusters: int,
    n_rounds: int,
    scale: int = 256,
    seed: int = 0,
    bits: int = 6,
) -> ClusteringResult:
    """Cluster each ``embedding`` of ``width`` components, each read as the integer ``floor(scale * x)``.

    The centroids start as the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, in that order. A round gives each
    vector to its nearest centroid, on a tie the one with the lower number, and moves each centroid to the floor of its
    vectors' mean; one without vectors stays. After the last round the vectors are assigned once more. ``bits`` affects
    only how many distances are worked out, never the result.

    An embedding has no row if it is null, has another width, or has a component that is null, not finite, or so large
    that squared distances would not fit 64 bits. Repeated rows each count, and may start equal centroids. Null ids
    start centroids last. With fewer vectors than clusters there are as many centroids as vectors, and an empty table
    has none. Other columns are ignored.
    """
    if min(width, n_clusters) < 1 or not 1 <= bits <= 8:
        raise ValueError(
            "There must be a dimension and a cluster, and a cell takes 1 to 8 bits."
        )
    if 2 * n_clusters * width << bits > _MAX_TABLE_ENTRIES:
        raise ValueError(
            "The lookup tables would be too large for a task. Use fewer bits or fewer clusters."
        )
    largest = math.isqrt((1 << 63) // width) // 2 - 1
    file = build_approximation_file(
        quantize_embeddings(
            vectors.filter(F.size("embedding") == width), scale, largest
        ),
        width,
        bits,
    )
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = (
        file.rows.orderBy(draw.asc_nulls_last(), "vector")
        .select("vector")
        .take(n_clusters)
    )
    centroids = np.array([row.vector for row in starts], np.int64).reshape(-1, width)
    for _ in range(n_rounds):
        centroids, before = (
            _update_centroids(assign_clusters(file, centroids), centroids),
            centroids,
        )
        if np.array_equal(centroids, before):
            break
    distance = _squared_distance(centroids, F.col("cluster")).alias("distance")
    return ClusteringResult(
        stored(
            assign_clusters(file, centroids).select(
                "vec_id", "cluster", distance, "n_candidates"
            )
        ),
        centroids,
    )


def build_approximation_file(
    grid: DataFrame, width: int, bits: int
) -> ApproximationFile:
    """Store each integer ``vector`` with its approximation. The cells are laid out from all rows, and cover them."""
    marks = _compute_cell_boundaries(grid, width, bits)

    @F.arrow_udf("binary")
    def approximation(vectors: pa.Array) -> pa.Array:
        columns = zip(marks[:, 1:-1], vectors_to_matrix(vectors, width).T)
        cells = np.array(
            [inner.searchsorted(values, "right") for inner, values in columns], np.uint8
        ).T
        packed = np.packbits(
            np.unpackbits(cells[..., None], axis=2)[..., -bits:].reshape(
                len(cells), -1
            ),
            axis=1,
        )
        return to_binary_array(
            packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
        ).cast(pa.binary())

    return ApproximationFile(
        stored(grid.withColumn("approximation", approximation("vector"))), marks, bits
    )


def assign_clusters(file: ApproximationFile, centroids: np.ndarray) -> DataFrame:
    """Add each row's nearest ``cluster``, and the ``n_candidates`` that its approximation left to choose from."""
    width, bits = len(file.marks), file.bits
    shared = file.rows.sparkSession.sparkContext.broadcast(
        build_distance_bound_tables(file.marks, centroids)
    )

    @F.arrow_udf("array<int>")
    def candidates(approximations: pa.Array) -> pa.Array:
        packed = flatten_to_bytes(approximations)[0].reshape(len(approximations), -1)
        spelt = np.unpackbits(packed, axis=1, count=width * bits).reshape(
            len(packed), width, bits
        )
        cells = spelt @ (1 << np.arange(bits, dtype=np.uint8)[::-1])
        steps = np.array_split(
            cells, 1 + len(cells) * shared.value.shape[-1] // _INTERVALS_PER_BATCH
        )
        return pa.concat_arrays(
            [_find_candidate_centroids(shared.value, step) for step in steps]
        )

    measured = F.transform(
        "candidates",
        lambda it: F.struct(_squared_distance(centroids, it), it.alias("cluster")),
    )
    nearest = F.when(F.size("candidates") == 1, F.get("candidates", 0)).otherwise(
        F.array_min(measured)["cluster"]
    )
    verdict = with_pushdown_barrier(nearest).alias("cluster"), F.size(
        "candidates"
    ).alias("n_candidates")
    return file.rows.withColumn("candidates", candidates("approximation")).select(
        "vec_id", "vector", *verdict
    )


def build_distance_bound_tables(marks: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """By dimension and cell, the least and the most that it adds to the squared distance from each centroid.

    Of ``(x - c) ** 2``, the part ``(x - m) ** 2`` for the centroids' mean ``m`` is the same for all of them. It is left
    out, which changes no comparison and narrows the intervals several times over. What remains is linear in ``x``, so
    it is least and greatest at the ends of a cell.
    """
    middle = centroids.sum(axis=0) // max(len(centroids), 1)
    ends = np.stack([marks[:, :-1], marks[:, 1:] - 1], axis=2)[..., None]
    return np.sort(
        (ends - centroids.T[:, None, None]) ** 2
        - (ends - middle[:, None, None, None]) ** 2,
        axis=2,
    )


def _find_candidate_centroids(tables: np.ndarray, cells: np.ndarray) -> pa.Array:
    """For each approximation, the centroids whose interval begins no later than the first interval ends."""
    intervals = np.zeros((len(cells), *tables.shape[2:]), np.int64)
    for table, column in zip(tables, cells.T):
        intervals += table.take(column, axis=0)
    overlaps = intervals[:, 0] <= intervals[:, 1].min(axis=1, keepdims=True)
    numbers = np.nonzero(overlaps)[1].astype(np.int32)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(overlaps.sum(axis=1)).astype(np.int32), numbers
    )


def _compute_cell_boundaries(grid: DataFrame, width: int, bits: int) -> np.ndarray:
    """Cells are narrowest on average if their density is the square root of the values', taken to be bell-shaped."""
    figures = F.min("col"), F.max("col") + 1, F.avg("col"), F.stddev_pop("col")
    dimensions = grid.select(F.posexplode("vector")).groupBy("pos").agg(*figures)
    quantiles = np.array(
        [
            NormalDist(0, math.sqrt(2)).inv_cdf(cell / (1 << bits))
            for cell in range(1, 1 << bits)
        ]
    )
    marks = np.zeros((width, (1 << bits) + 1), np.int64)
    for dimension, start, end, mean, spread in dimensions.collect():
        marks[dimension] = [
            start,
            *np.ceil(mean + spread * quantiles).clip(start, end),
            end,
        ]
    return marks


def _squared_distance(centroids: np.ndarray, cluster: Column) -> Column:
    centroid = F.get(lookup_literal(centroids.tolist(), "array<array<long>>"), cluster)
    squares = F.zip_with("vector", centroid, lambda x, c: (x - c) * (x - c))
    return F.aggregate(
        squares, F.lit(0).cast("long"), lambda total, square: total + square
    )


def _update_centroids(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    sums = (
        assigned.select("cluster", F.posexplode("vector"))
        .groupBy("cluster", "pos")
        .agg(F.sum("col"), F.count("*"))
    )
    cluster, dimension, total, n = (
        column.to_numpy() for column in sums.toArrow().columns
    )
    moved = centroids.copy()
    moved[cluster, dimension] = total // n
    return moved
