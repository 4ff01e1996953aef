"""Compute eigenvalues and eigenvectors of a symmetric integer matrix from its exact characteristic polynomial.

The polynomial is computed modulo many primes, distributed across Spark tasks, by Hessenberg reduction (Cohen, "A Course
in Computational Algebraic Number Theory", 2.2.4) and reconstructed with the Chinese remainder theorem. All its roots
are real, so Descartes' rule of signs counts them exactly and bisection isolates them. Nothing is rounded until a root
is known well beyond double precision, so the rank is exact and clustered or tiny eigenvalues are resolved as reliably
as any others. Matrices are NumPy arrays of Python integers, and polynomials are coefficient lists, highest power first.
"""

import math
import random
from contextlib import suppress
from decimal import Decimal, DecimalException, localcontext
from fractions import Fraction
from functools import cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# With primes below this bound, a sum of 2,048 products of two residues fits in 63 bits.
_PRIME_UPPER_BOUND = 1 << 26
MAX_MATRIX_SIZE = 2047

# Relative tolerance for root refinement.
_ROOT_TOLERANCE = Fraction(1, 1 << 160)
_MAX_GUESS_BITS = 48

_DECIMAL_PRECISION = 80
_INVERSE_ITERATIONS = 3

# An eigenvector has converged once its residual, relative to the eigenvalue, is as small as the root's error allows.
_RESIDUAL_TOLERANCE = Decimal(float(2 * _ROOT_TOLERANCE))
_MAX_CORRECTIONS = 12

# Extra diagonal shift, relative to the matrix norm, that keeps the matrix nonsingular in double precision.
_DOUBLE_SHIFT = 2.0**-46


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(xI - matrix)`` for a matrix with no negative eigenvalues."""
    size = len(matrix)
    # The absolute coefficients sum to the product of (1 + eigenvalue), which is largest when all eigenvalues are equal.
    primes = _select_crt_primes(2 * (2 + matrix.trace() // size) ** size)
    broadcast_matrix = spark.sparkContext.broadcast(matrix)

    @F.arrow_udf("array<long>")
    def compute_residues(moduli: pa.Array) -> pa.Array:
        return pa.array(
            [
                characteristic_polynomial_mod(broadcast_matrix.value, prime)
                for prime in moduli.to_pylist()
            ],
            pa.list_(pa.int64()),
        )

    indices_df = spark.range(
        len(primes),
        numPartitions=min(len(primes), spark.sparkContext.defaultParallelism),
    )
    primes_array = F.split(F.lit(" ".join(map(str, primes))), " ").cast("array<long>")
    residues_df = indices_df.select(
        F.get(primes_array, F.col("id").cast("int")).alias("prime")
    ).select("prime", compute_residues("prime"))
    coefficients, modulus = np.zeros(size + 1, object), 1
    for prime, residues in residues_df.collect():
        coefficients += modulus * (
            (np.array(residues, object) - coefficients)
            * pow(modulus, -1, prime)
            % prime
        )
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial mod ``prime`` from the Hessenberg form's leading principal submatrices."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(matrix)
    leading_polys = np.zeros((size + 1, size + 1), np.int64)
    subdiagonal_products = np.ones(size, np.int64)
    leading_polys[0, 0] = 1
    for k in range(size):
        subdiagonal_products[:k] = (
            subdiagonal_products[:k] * hessenberg[k, k - 1] % prime
        )
        weights = hessenberg[: k + 1, k] * subdiagonal_products[: k + 1] % prime
        leading_polys[k + 1] = (
            np.roll(leading_polys[k], 1) - weights @ leading_polys[: k + 1]
        ) % prime
    return leading_polys[size, ::-1]


def find_largest_roots(polynomial: list[int], limit: int) -> list[Fraction]:
    """Return up to ``limit`` positive roots, descending, with multiplicity. All roots must be real and non-negative."""
    deflated = np.trim_zeros(polynomial, "b")
    count_above = cache(partial(_count_roots_above, deflated))
    roots = []
    for rank in range(min(limit, len(deflated) - 1)):
        low = Fraction(0)
        high = Fraction(1 << deflated[1].bit_length())
        while high - low > low * _ROOT_TOLERANCE:
            if count_above(low) - count_above(high) == 1:
                low, high = _refine_root_interval(deflated, low, high, (-1) ** rank)
            else:
                midpoint = (low + high) / 2
                low, high = (
                    (midpoint, high)
                    if count_above(midpoint) > rank
                    else (low, midpoint)
                )
        roots.append(high)
    return roots


def compute_eigenvectors(matrix: np.ndarray, eigenvalues: list[Fraction]) -> np.ndarray:
    """Return orthonormal eigenvectors as rows, each with its largest-magnitude entry positive.

    Uses inverse iteration: shifted by an eigenvalue, the matrix is nearly singular, so solving with it amplifies a
    vector's component in that eigenspace. Previous eigenvectors are projected out, so a repeated eigenvalue gets a
    basis of its eigenspace. Solves run in double precision and are corrected with high-precision residuals. When
    doubles cannot separate two eigenvalues, it falls back to a ``Decimal`` LU factorization, which is much slower but
    equally precise.
    """
    eigenvectors, rng = [], random.Random(0)
    decimal_matrix = np.frompyfunc(Decimal, 1, 1)(matrix)
    float_matrix = matrix.astype(float)
    for eigenvalue in eigenvalues:
        with localcontext(
            prec=_DECIMAL_PRECISION + len(str(matrix.trace() // eigenvalue))
        ):
            perturbed_eigenvalue = eigenvalue * (1 + _ROOT_TOLERANCE / 3)
            shift = (
                Decimal(perturbed_eigenvalue.numerator)
                / perturbed_eigenvalue.denominator
            )
            initial_vector = np.array([Decimal(rng.uniform(-1, 1)) for _ in matrix])
            vector = _inverse_iteration_double(
                decimal_matrix, float_matrix, shift, initial_vector, eigenvectors
            )
            eigenvectors.append(
                _inverse_iteration_decimal(
                    decimal_matrix, shift, initial_vector, eigenvectors
                )
                if vector is None
                else vector
            )
    return np.array(eigenvectors, float).reshape(len(eigenvectors), len(matrix))


def _select_crt_primes(product_bound: int) -> list[int]:
    divisors = np.arange(2, math.isqrt(_PRIME_UPPER_BOUND) + 1)
    candidates = (
        n for n in range(_PRIME_UPPER_BOUND - 1, 0, -2) if (n % divisors).all()
    )
    primes, product = [], 1
    while product <= product_bound:
        primes.append(next(candidates))
        product *= primes[-1]
    return primes


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce to upper Hessenberg form in place, using similarity transforms to preserve the eigenvalues."""
    for k in range(1, len(matrix) - 1):
        pivot = k + int(np.argmax(matrix[k:, k - 1] > 0))
        if matrix[pivot, k - 1]:
            matrix[[k, pivot]] = matrix[[pivot, k]]
            matrix[:, [k, pivot]] = matrix[:, [pivot, k]]
            multipliers = (
                matrix[k + 1 :, k - 1] * pow(int(matrix[k, k - 1]), -1, prime) % prime
            )
            matrix[k + 1 :, k - 1 :] = (
                matrix[k + 1 :, k - 1 :] - np.outer(multipliers, matrix[k, k - 1 :])
            ) % prime
            matrix[:, k] = (matrix[:, k] + matrix[:, k + 1 :] @ multipliers) % prime
    return matrix


def _scale_roots(polynomial: list[int], point: Fraction) -> list[int]:
    """Return the polynomial with its roots multiplied by the denominator of ``point``, which must be a power of two."""
    bits = point.denominator.bit_length() - 1
    return [coefficient << bits * power for power, coefficient in enumerate(polynomial)]


def _synthetic_division(polynomial: list[int], point: int) -> list[int]:
    """Divide by ``x - point`` and return the quotient's coefficients followed by the remainder."""
    return list(
        accumulate(polynomial, lambda acc, coefficient: acc * point + coefficient)
    )


def _evaluate_scaled(polynomial: list[int], point: Fraction) -> int:
    """Evaluate the polynomial at ``point``, up to a positive scale factor."""
    return _synthetic_division(_scale_roots(polynomial, point), point.numerator)[-1]


def _count_roots_above(polynomial: list[int], point: Fraction) -> int:
    """Count the roots above ``point`` as the number of sign changes in the Taylor coefficients at that point."""
    quotient, signs = _scale_roots(polynomial, point), []
    while quotient:
        *quotient, remainder = _synthetic_division(quotient, point.numerator)
        signs += [remainder > 0] if remainder else []
    return sum(left != right for left, right in pairwise(signs))


def _refine_root_interval(
    polynomial: list[int], low: Fraction, high: Fraction, sign_above: int
) -> tuple[Fraction, Fraction]:
    """Narrow the interval around the single root in ``(low, high]`` (Abbott, "Quadratic Interval Refinement").

    A secant step predicts which of several equal subintervals contains the root, and exact signs at its endpoints check
    the prediction. A correct guess squares the number of subintervals, and a wrong one backs off towards bisection.
    """
    evaluate = cache(partial(_evaluate_scaled, polynomial))
    degree = len(polynomial) - 1
    bits = 1
    while high - low > low * _ROOT_TOLERANCE:
        step = (high - low) / (1 << bits)
        abs_f_low = abs(evaluate(low)) << degree * high.denominator.bit_length()
        abs_f_high = abs(evaluate(high)) << degree * low.denominator.bit_length()
        guess = low + step * ((abs_f_low << bits) // (abs_f_low + abs_f_high + 1))
        for point in (guess, guess + step):
            if low < point < high:
                low, high = (
                    (point, high) if evaluate(point) * sign_above < 0 else (low, point)
                )
        bits = (
            min(2 * bits, _MAX_GUESS_BITS) if high - low == step else max(bits // 2, 1)
        )
    return low, high


def _inverse_iteration_double(
    matrix: np.ndarray,
    float_matrix: np.ndarray,
    shift: Decimal,
    vector: np.ndarray,
    basis: list[np.ndarray],
) -> np.ndarray | None:
    """Return a unit eigenvector for ``shift``, or ``None`` if the double-precision iteration does not converge.

    Follows Neumaier, "Residual Inverse Iteration". If ``A`` is the shifted matrix and ``N`` is shifted slightly further,
    ``v - solve(N, A v)`` is a multiple of ``solve(N, v)``. In that form the solver's rounding error affects only the
    correction, which shrinks with the residual.
    """
    scaled_matrix = float_matrix / float(shift)
    shifted_matrix = scaled_matrix - np.identity(len(scaled_matrix)) * (
        1 + _DOUBLE_SHIFT * np.linalg.norm(scaled_matrix, np.inf)
    )

    def solve_shifted(rhs: np.ndarray) -> np.ndarray:
        return np.array(
            list(map(Decimal, np.linalg.solve(shifted_matrix, rhs.astype(float))))
        )

    with suppress(np.linalg.LinAlgError, DecimalException):
        vector = _orthonormalize(solve_shifted(vector), basis)
        for _ in range(_MAX_CORRECTIONS):
            residual = matrix @ vector / shift - vector
            if (residual @ residual).sqrt() <= _RESIDUAL_TOLERANCE:
                return vector
            vector = _orthonormalize(vector - solve_shifted(residual), basis)
    return None


def _inverse_iteration_decimal(
    matrix: np.ndarray, shift: Decimal, vector: np.ndarray, basis: list[np.ndarray]
) -> np.ndarray:
    lu, permutation = _factorized(matrix - np.identity(len(matrix), object) * shift)
    for _ in range(_INVERSE_ITERATIONS):
        vector = _orthonormalize(_solve_factored(lu, vector[permutation]), basis)
    return vector


def _orthonormalize(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """Orthogonalize against ``basis`` (Gram-Schmidt) and normalize, making the largest-magnitude entry positive."""
    for basis_vector in basis:
        vector = vector - basis_vector * (basis_vector @ vector)
    return vector / (vector @ vector).sqrt().copy_sign(max(vector, key=abs))


def _factorized(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """LU-factorize the matrix in place with partial pivoting. Return the packed factors and the row permutation."""
    permutation = np.arange(len(matrix))
    for k in range(len(matrix)):
        pivot = k + int(np.argmax(abs(matrix[k:, k])))
        matrix[[k, pivot]], permutation[[k, pivot]] = (
            matrix[[pivot, k]],
            permutation[[pivot, k]],
        )
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])
    return matrix, permutation


def _solve_factored(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for k in range(len(vector)):
        vector[k + 1 :] -= lu[k + 1 :, k] * vector[k]
    for k in reversed(range(len(vector))):
        vector[k] /= lu[k, k]
        vector[:k] -= lu[:k, k] * vector[k]
    return vector
