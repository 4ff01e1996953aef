"""PCA whitening of embeddings using an exact scatter matrix.

Vectors are quantized, and each task sums its vectors and their outer products in integer arithmetic. For ``n`` vectors
with sum ``S``, the *scatter matrix* ``n * sum(x x') - S S'`` is ``n ** 2`` times their covariance, with no rounding
error regardless of the size of the mean or the partitioning. :mod:`prospectra.llm.spectrum` computes its
eigendecomposition. Vectors are never shuffled, and the driver collects only a square matrix sized by their dimension.
"""

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectra.llm import spectrum
from prospectra.llm.vectors import (
    matrix_to_list_array,
    vectors_to_matrix,
    quantize_embeddings,
)

# Differences between components of this magnitude still fit in 64 bits.
_MAX_MAGNITUDE = 1 << 61

# Components are split into limbs and multiplied in chunks of rows, both small enough to be exact in float64.
_LIMB_BITS = 20
_N_LIMBS = 4
_CHUNK_ROWS = 4096


class WhiteningModel(NamedTuple):
    """A fitted model. ``sums`` totals ``n`` quantized vectors; ``components`` rows are sorted by descending variance."""

    n: int
    sums: list[int]
    total_variance: float
    variances: np.ndarray
    components: np.ndarray


def quantize_vectors(
    embeddings_df: DataFrame, scale: int = 1024, offset: int = 0
) -> DataFrame:
    """Return the ``vec_id`` and quantized ``vector``, ``floor(scale * x) + offset``, of each valid ``embedding``.

    An embedding is dropped if it is null or empty, or has a component that is null, non-finite, or too large for
    64-bit quantization. Duplicate rows and null ids are kept, and other columns are ignored.
    """
    return quantize_embeddings(embeddings_df, scale, _MAX_MAGNITUDE, offset)


def fit_whitening(
    quantized_df: DataFrame, n_components: int, max_width: int = 1024
) -> WhiteningModel:
    """Fit the top principal components of the :func:`quantize_vectors` output, using the population covariance.

    Duplicate rows are counted. If dimensions differ, the most common one is used, with ties going to the larger. A
    dimension above ``max_width`` raises ``ValueError``, since the matrix size and decomposition cost grow with the
    dimension, though not with the row count. Zero-variance directions cannot be whitened, so there may be fewer than
    ``n_components``, and none if the input is empty or has only one distinct vector. Components with equal variance
    get an arbitrary but deterministic orthonormal basis.
    """
    dim_counts = quantized_df.groupBy(F.size("vector").alias("width")).count()
    dim = dim_counts.agg(F.max(F.struct("count", "width"))["width"]).first()[0]
    if dim is None:
        return WhiteningModel(0, [], 0.0, np.empty(0), np.empty((0, 0)))
    if dim > min(max_width, spectrum.MAX_MATRIX_SIZE):
        raise ValueError(
            f"The vectors have {dim} components, more than max_width or {spectrum.MAX_MATRIX_SIZE}."
        )
    moments = _compute_moments(quantized_df.filter(F.size("vector") == dim), dim)
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    eigenvalues = spectrum.find_largest_roots(
        spectrum.characteristic_polynomial(quantized_df.sparkSession, scatter),
        n_components,
    )
    variances = np.array([float(eigenvalue / n**2) for eigenvalue in eigenvalues])
    return WhiteningModel(
        n,
        sums.tolist(),
        scatter.trace() / n**2,
        variances,
        spectrum.compute_eigenvectors(scatter, eigenvalues),
    )


def whiten(quantized_df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Replace each ``vector`` with its ``whitened`` components and its ``deviation``.

    A vector is centred, projected onto each component, and divided by that component's standard deviation.
    ``deviation`` is the exact sum of ``(n * x - S) ** 2``, which is ``n ** 2`` times the squared distance from the
    mean, or null on 64-bit overflow. Vectors whose dimension differs from the model's are dropped; all other rows are
    kept and transformed independently.
    """
    n, dim = max(model.n, 1), len(model.sums)
    floor_means, remainders = (
        np.array([divmod(total, n) for total in model.sums], np.int64).reshape(dim, 2).T
    )
    broadcast_projection = quantized_df.sparkSession.sparkContext.broadcast(
        model.components.T / np.sqrt(model.variances)
    )

    @F.arrow_udf("whitened array<double>, deviation long")
    def whiten_batch(vectors: pa.Array) -> pa.Array:
        shifted = vectors_to_matrix(vectors, dim) - floor_means
        centred = shifted - remainders / n
        # A slight overflow wraps to a negative sum; a larger one is caught by the floating-point estimate.
        deviations = np.square(shifted * n - remainders).sum(axis=1)
        overflow_mask = (deviations < 0) | (
            np.square(centred * n).sum(axis=1) > 1.5 * 2.0**63
        )
        columns = [
            matrix_to_list_array(centred @ broadcast_projection.value),
            pa.array(deviations, mask=overflow_mask),
        ]
        return pa.StructArray.from_arrays(columns, ["whitened", "deviation"])

    valid_df = quantized_df.filter(F.size("vector") == dim)
    return valid_df.select("vec_id", whiten_batch("vector").alias("result")).select(
        "vec_id", "result.*"
    )


def compute_identity_error(whitened_df: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity, or 0 if empty."""
    component_stats = (
        whitened_df.select(F.posexplode("whitened"))
        .groupBy("pos")
        .agg(F.avg("col"), F.count("*"))
        .collect()
    )
    if not component_stats:
        return 0.0
    mean = np.array([row[1] for row in sorted(component_stats)])
    n = component_stats[0][2]

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_components, n_components))
        for batch in batches:
            centred = vectors_to_matrix(batch["whitened"], n_components) - mean
            total += centred.T @ centred
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    grouped_by_cell = (
        whitened_df.select("whitened")
        .mapInArrow(sum_outer_products, "cell long, total double")
        .groupBy("cell")
    )
    errors_df = grouped_by_cell.agg(
        F.expr(f"abs(sum(total) / {n} - int(cell % {n_components + 1} = 0)) AS error")
    )
    return errors_df.agg(F.max("error")).first()[0]


def _compute_moments(quantized_df: DataFrame, dim: int) -> np.ndarray:
    """Return the exact sum of outer products, with a 1 prepended to each vector to also get the count and sums."""
    augmented_dim = dim + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2 * _N_LIMBS + 1, augmented_dim * augmented_dim), np.int64)
        for batch in batches:
            matrix = np.insert(vectors_to_matrix(batch["vector"], dim), 0, 1, axis=1)
            for chunk in np.array_split(
                matrix, math.ceil(len(matrix) / _CHUNK_ROWS) or 1
            ):
                for (i, left), (j, right) in product(
                    enumerate(_split_into_limbs(chunk).astype(float)), repeat=2
                ):
                    limbs = _split_into_limbs((left.T @ right).ravel().astype(np.int64))
                    totals[i + j : i + j + len(limbs)] += limbs
        limb_index, cell = np.nonzero(totals)
        yield pa.record_batch(
            {"place": limb_index, "cell": cell, "total": totals[limb_index, cell]}
        )

    partial_sums_df = quantized_df.select("vector").mapInArrow(
        compute_partial_sums, "place long, cell long, total long"
    )
    table = (
        partial_sums_df.groupBy("place", "cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    limb_index, cell, total = (column.to_numpy() for column in table.columns)
    moments = np.zeros(augmented_dim * augmented_dim, object)
    np.add.at(
        moments, cell, total.astype(object) << (limb_index * _LIMB_BITS).astype(object)
    )
    return moments.reshape(augmented_dim, augmented_dim)


def _split_into_limbs(values: np.ndarray) -> np.ndarray:
    """Split values into as many signed limbs as the largest magnitude needs, least significant first."""
    magnitudes = np.abs(values)
    signs = np.sign(values)
    shifts = range(0, int(magnitudes.max(initial=1)).bit_length(), _LIMB_BITS)
    return np.array(
        [signs * (magnitudes >> shift & (1 << _LIMB_BITS) - 1) for shift in shifts]
    )
