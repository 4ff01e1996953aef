"""Tests for whitening and its exact eigendecomposition, checked against integer arithmetic and LAPACK."""

import math
from fractions import Fraction
from operator import add

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prospectra.llm import jobs, spectrum
from prospectra.llm.whitening import (
    fit_whitening,
    quantize_vectors,
    compute_identity_error,
    whiten,
)
from tests.llm.corpus import make_embeddings_df, get_executed_plan, with_extra_columns
from tests.support.compare import collect_sorted_tuples

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 1.0],
    [math.nan, 0.0, 0.0],
    [0.0, -math.inf, 0.0],
    [1e30, 0.0, 0.0],
    [1.0, 2.0],
]


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial using the Faddeev-LeVerrier recurrence."""
    coefficients, partial = [1], matrix * 0
    for k in range(1, len(matrix) + 1):
        partial = matrix @ (
            partial + coefficients[-1] * np.identity(len(matrix), object)
        )
        coefficients.append(-partial.trace() // k)
    return coefficients


def make_matrix_with_eigenvalues(eigenvalues):
    """Build an integer matrix with the given eigenvalues multiplied by a known scale factor.

    Return the matrix, the scale factor and the eigenvectors as rows.
    """
    normal = np.arange(1, len(eigenvalues) + 1).astype(object)
    householder = (normal @ normal) * np.identity(len(normal), object) - 2 * np.outer(
        normal, normal
    )
    return (
        householder @ np.diag(np.array(eigenvalues, object)) @ householder,
        (normal @ normal) ** 2,
        householder / (normal @ normal),
    )


def run_job(spark, data_dir, rows):
    make_embeddings_df(spark, rows, "float").write.parquet(
        f"{data_dir}/embeddings.parquet"
    )
    return collect_sorted_tuples(jobs.whiten_embeddings(spark, data_dir))


@pytest.mark.parametrize(
    ("shape", "largest"), [((1, 1), 9), ((30, 12), 10**15), ((4, 9), 1000), ((9, 9), 1)]
)
def test_characteristic_polynomial_matches_reference(spark, shape, largest):
    factor = (
        np.random.default_rng(0).integers(-largest, largest + 1, shape).astype(object)
    )
    factor[:, 1::4] = 0
    assert spectrum.characteristic_polynomial(
        spark, factor.T @ factor
    ) == reference_characteristic_polynomial(factor.T @ factor)


@pytest.mark.parametrize("prime", [2, 3, 5])
def test_characteristic_polynomial_mod_handles_zero_pivots(prime):
    for seed in range(30):
        matrix = np.random.default_rng(seed).integers(-9, 9, (7, 7)).astype(object)
        assert spectrum.characteristic_polynomial_mod(matrix, prime).tolist() == [
            coeff % prime for coeff in reference_characteristic_polynomial(matrix)
        ]


def test_resolves_close_and_small_eigenvalues_beyond_double_precision():
    eigenvalues = [10**30 + 1, 10**30, 4096, 1, 0, 0]
    matrix, scale, eigenvectors = make_matrix_with_eigenvalues(eigenvalues)
    roots = spectrum.find_largest_roots(reference_characteristic_polynomial(matrix), 8)
    assert len(roots) == 4
    assert all(
        abs(root / (scale * expected) - 1) < Fraction(1, 10**45)
        for root, expected in zip(roots, eigenvalues)
    )
    cosines = (
        spectrum.compute_eigenvectors(matrix, roots) @ eigenvectors.astype(float).T
    )
    assert np.abs(np.abs(cosines) - np.eye(4, 6)).max() < 1e-15


@pytest.mark.parametrize(
    "matrix",
    [
        make_matrix_with_eigenvalues([7, 7, 7, 2, 2])[0],
        np.diag(np.array([4, 4, 4, 1, 1], object)),
    ],
)
def test_repeated_eigenvalue_yields_orthonormal_basis(matrix):
    roots = spectrum.find_largest_roots(reference_characteristic_polynomial(matrix), 4)
    eigenvectors = spectrum.compute_eigenvectors(matrix, roots)
    assert roots[0] == roots[2] > roots[3]
    assert np.abs(eigenvectors @ eigenvectors.T - np.identity(4)).max() < 1e-15
    assert (
        np.abs(
            eigenvectors @ matrix.astype(float) / np.array(roots, float)[:, None]
            - eigenvectors
        ).max()
        < 1e-14
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.builds(
            add, st.sampled_from([0, 2**20, 10**12, 10**16, 10**30]), st.integers(0, 4)
        ),
        min_size=1,
    )
)
def test_resolves_any_mix_of_repeated_clustered_and_separated_eigenvalues(eigenvalues):
    eigenvalues = sorted(eigenvalues[:7], reverse=True)
    matrix, scale, eigenvectors = make_matrix_with_eigenvalues(eigenvalues)
    roots = spectrum.find_largest_roots(reference_characteristic_polynomial(matrix), 8)
    assert len(roots) == np.count_nonzero(eigenvalues)
    for root, expected, vector in zip(
        roots, eigenvalues, spectrum.compute_eigenvectors(matrix, roots)
    ):
        assert abs(root / (scale * expected) - 1) < Fraction(1, 10**45)
        other_eigenvectors = eigenvectors[
            [value != expected for value in eigenvalues]
        ].astype(float)
        assert np.abs(other_eigenvectors @ vector).max(
            initial=0
        ) < 1e-15 and vector @ vector == pytest.approx(1, abs=1e-15)


def test_fits_high_dimensional_vectors_without_decimal_factorization(
    spark, monkeypatch
):
    monkeypatch.delattr(spectrum, "_factorized")
    matrix = np.random.default_rng(3).integers(-1000, 1000, (400, 160))
    model = fit_whitening(
        quantize_vectors(
            make_embeddings_df(spark, enumerate(matrix.astype(float).tolist())), 1
        ),
        8,
    )
    variances, components = (
        arr[..., :-9:-1] for arr in np.linalg.eigh(np.cov(matrix.T, bias=True))
    )
    assert model.variances == pytest.approx(variances, rel=1e-12)
    assert np.abs(np.abs(model.components @ components) - np.identity(8)).max() < 1e-11


def test_job_matches_lapack_and_integer_arithmetic(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    centered = quantized - quantized.mean(axis=0)
    n = len(quantized)
    variances, components = (
        arr[..., ::-1] for arr in np.linalg.eigh(centered.T @ centered / n)
    )
    expected = (centered @ components / np.sqrt(variances))[:, :8]
    deviations = ((n * quantized.astype(object) - quantized.sum(axis=0)) ** 2).sum(
        axis=1
    )

    actual = collect_sorted_tuples(jobs.whiten_embeddings(spark, sample_dir))
    vec_ids = table["vec_id"].to_pylist()
    assert [row[:4] for row in actual] == [
        (vec_id, k, n, deviation)
        for vec_id, deviation in zip(vec_ids, deviations)
        for k in range(1, 9)
    ]
    whitened, explained_ratio, identity_error = np.array(
        [row[4:] for row in actual]
    ).T.reshape(3, n, 8)
    assert np.abs(whitened - expected * np.sign(whitened[0] * expected[0])).max() < 1e-9
    assert np.abs(explained_ratio / (variances[:8] / variances.sum()) - 1).max() < 1e-12
    assert len(set(identity_error.ravel())) == 1 and identity_error.max() < 1e-12


@pytest.mark.parametrize("offset", [0, -(10**18)])
def test_model_is_exact_regardless_of_offset_and_partitioning(spark, offset):
    matrix = np.random.default_rng(1).integers(-(10**7), 10**7, (9000, 3)) * [
        1,
        1,
        0,
    ] + [0, 0, 5]
    vectors_df = make_embeddings_df(spark, enumerate(matrix.astype(float).tolist()))
    single_partition, multi_partition = (
        fit_whitening(quantize_vectors(vectors_df.repartition(n), 1, offset), 8)
        for n in (1, 7)
    )
    assert (
        single_partition.sums
        == multi_partition.sums
        == [int(total) + 9000 * offset for total in matrix.sum(axis=0)]
    )
    assert np.array_equal(
        single_partition.components, multi_partition.components
    ) and np.array_equal(single_partition.variances, multi_partition.variances)
    assert single_partition.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[:0:-1], rel=1e-12
    )


def test_drops_invalid_vectors_and_keeps_duplicates(spark, tmp_path):
    valid_rows = [
        (1, [1.0, 0.0, 7.0]),
        (2, [0.0, 1.0, 7.0]),
        (3, [-1.0, 0.0, 7.0]),
        (None, [0.0, -1.0, 7.0]),
    ] * 2
    actual = run_job(spark, tmp_path, [*valid_rows, *enumerate(INVALID_VECTORS, 10)])
    assert [row[:4] for row in actual] == [
        (vec_id, k, 8, 8192**2) for vec_id in (None, 1, 2, 3) for k in (1, 1, 2, 2)
    ]
    assert all(row[5] == pytest.approx(0.5) and row[6] < 1e-12 for row in actual)


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS[:6], [[0.5, 0.25]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    assert run_job(spark, tmp_path, enumerate(vectors)) == []


def test_deviation_is_null_on_int64_overflow_and_extra_columns_are_ignored(spark):
    max_safe_value = math.isqrt(2**63) // 7
    values = [
        0,
        max_safe_value,
        -max_safe_value,
        max_safe_value + 1,
        -max_safe_value - 1,
        2**50,
        -(2**50),
    ]
    vectors_df = with_extra_columns(
        make_embeddings_df(spark, [(value, [float(value)]) for value in values]),
        "vector",
        "x",
        "result",
        "whitened",
    )
    quantized_df = quantize_vectors(vectors_df, scale=1)
    whitened_df = whiten(quantized_df, fit_whitening(quantized_df, 8))
    assert dict(collect_sorted_tuples(whitened_df, "vec_id", "deviation")) == {
        value: (7 * value) ** 2 if abs(value) <= max_safe_value else None
        for value in values
    }
    assert "Exchange" not in get_executed_plan(whitened_df)


def test_identity_error_is_computed_from_input_values(spark):
    values = np.random.default_rng(2).normal(50, [1, 1.5, 1], (200, 3))
    df = spark.createDataFrame(
        [(vector,) for vector in values.tolist()], "whitened array<double>"
    )
    assert compute_identity_error(df, 3) == pytest.approx(
        np.abs(np.cov(values.T, bias=True) - np.identity(3)).max()
    )


def test_rejects_vectors_exceeding_max_width(spark):
    with pytest.raises(ValueError, match="max_width"):
        fit_whitening(
            quantize_vectors(make_embeddings_df(spark, [(1, [0.0] * 5)])),
            2,
            max_width=4,
        )
