"""Compute the leading eigenpairs of a positive semi-definite integer matrix from its exact characteristic polynomial.

The polynomial is computed modulo many primes by Hessenberg reduction and reconstructed with the Chinese remainder
theorem. All roots are real, so Descartes' rule of signs gives the exact number above a point, and bisection isolates
each one. Inverse iteration then finds the null space of the matrix shifted by that root. Rank and multiplicities never
depend on a tolerance, and eigenvectors are accurate to double precision even for closely spaced eigenvalues.

Work is distributed across tasks by prime, then by root. Polynomials are lists of integers, highest degree first.
"""

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from fractions import Fraction
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

ROOT_BITS = 128
_SOLVER_DIGITS = 60
_INVERSE_ITERATIONS = 2
# Target number of matrix entries per task, across all primes in its vectorized batch.
_CELLS_PER_TASK = 1 << 21


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` positive eigenvalues in descending order, and their unit eigenvectors as rows.

    `matrix` must hold Python integers. A repeated eigenvalue gets an orthonormal basis of its eigenspace. Each
    vector's largest-magnitude entry is positive.
    """
    polynomial = characteristic_polynomial(spark, matrix)
    count = min(count, count_roots_above(polynomial, Fraction(0)))
    if not count:
        return np.zeros(0), np.zeros((0, len(matrix)))

    def solve_eigenpairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for root_index in (
            root_index for batch in batches for root_index in batch["id"].to_pylist()
        ):
            root = isolate_root(polynomial, root_index)
            vector = null_vector(matrix, root, seed=root_index)
            yield pa.record_batch(
                {"place": [root_index], "value": [float(root)], "vector": [vector]}
            )

    root_indices = spark.range(1, count + 1, numPartitions=count)
    eigenpairs = root_indices.mapInArrow(
        solve_eigenpairs, "place long, value double, vector array<double>"
    )
    _, values, vectors = zip(*sorted(eigenpairs.collect()))
    # Orthonormalization only affects the vectors of repeated eigenvalues, which come from different random starts.
    basis = np.linalg.qr(np.transpose(vectors)).Q.T
    return np.array(values), basis * np.sign(
        np.take_along_axis(basis, np.abs(basis).argmax(1, keepdims=True), 1)
    )


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of det(x I - matrix)."""
    # The coefficient magnitudes sum to det(I + matrix), which is bounded by Hadamard's inequality.
    primes = _choose_primes(
        len(matrix),
        product_above=2 * math.prod(1 + value for value in matrix.diagonal()),
    )
    prime_groups = list(batched(primes, 1 + _CELLS_PER_TASK // (1 + matrix.size)))

    def compute_residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (
            prime_groups[index]
            for batch in batches
            for index in batch["id"].to_pylist()
        ):
            yield pa.record_batch(
                {
                    "prime": group,
                    "residues": list(polynomial_residues(matrix, np.array(group))),
                }
            )

    residues_df = spark.range(
        len(prime_groups), numPartitions=len(prime_groups)
    ).mapInArrow(compute_residues, "prime long, residues array<long>")
    modulus, coefficients = math.prod(primes), 0
    for prime, residues in residues_df.collect():
        cofactor = modulus // prime
        coefficients += np.array(residues, object) * (
            cofactor * pow(cofactor, -1, prime)
        )
    return ((coefficients + modulus // 2) % modulus - modulus // 2).tolist()


def polynomial_residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Compute the characteristic polynomial modulo each prime by recurrence on the Hessenberg form's leading blocks."""
    size = len(matrix)
    moduli = primes[:, None]
    hessenberg = _hessenberg(matrix, primes)
    block_polynomials = np.zeros((len(primes), size + 1, size + 1), np.int64)
    block_polynomials[:, 0, -1] = 1
    # For each row, the product of the subdiagonal entries from that row down to the current one.
    subdiagonal_products = np.ones((len(primes), size), np.int64)
    for k in range(size):
        subdiagonal_products[:, :k] = (
            subdiagonal_products[:, :k] * hessenberg[:, k, k - 1, None] % moduli
        )
        weights = hessenberg[:, : k + 1, k] * subdiagonal_products[:, : k + 1] % moduli
        lower_terms = np.einsum("pi,pij->pj", weights, block_polynomials[:, : k + 1])
        block_polynomials[:, k + 1] = (
            np.roll(block_polynomials[:, k], -1, axis=1) - lower_terms
        ) % moduli
    return block_polynomials[:, size]


def count_roots_above(polynomial: list[int], point: Fraction) -> int:
    """Count the roots greater than a dyadic `point`, with multiplicity. All roots must be real."""
    signs = [value > 0 for value in _taylor_coefficients(polynomial, point) if value]
    return sum(left != right for left, right in pairwise(signs))


def isolate_root(polynomial: list[int], place: int) -> Fraction:
    """Return the `place`-th largest root (1-based) to `ROOT_BITS` bits. It must be positive, and no root negative."""
    # The second coefficient is the negated sum of the roots, which gives an upper bound.
    low = Fraction(0)
    high = Fraction(1 << polynomial[1].bit_length())
    n_above_low = count_roots_above(polynomial, low)
    n_above_high = 0
    while (high - low) * 2**ROOT_BITS > low:
        middle = (low + high) / 2
        if n_above_low - n_above_high > 1:
            n_above = count_roots_above(polynomial, middle)
        else:
            # Once the root is isolated, the polynomial's sign determines which half contains it.
            n_above = n_above_high + (
                (-1) ** n_above_high * next(_taylor_coefficients(polynomial, middle))
                < 0
            )
        if n_above >= place:
            low, n_above_low = middle, n_above
        else:
            high, n_above_high = middle, n_above
    return high


def null_vector(matrix: np.ndarray, root: Fraction, seed: int) -> np.ndarray:
    """Find a unit vector in the null space of (matrix - root * I) by inverse iteration from a random start."""
    size = len(matrix)
    # Gaussian elimination loses about log10(trace / root) digits, so add precision to compensate.
    digits = _SOLVER_DIGITS + (matrix.trace() // root).bit_length() // 3
    with localcontext(prec=digits):
        shift = Decimal(root.numerator) / root.denominator
        lu = matrix - shift * np.eye(size, dtype=object)
        permutation = np.arange(size)
        for k in range(size):
            pivot = k + np.abs(lu[k:, k]).argmax()
            lu[[k, pivot]], permutation[[k, pivot]] = (
                lu[[pivot, k]],
                permutation[[pivot, k]],
            )
            lu[k, k] = lu[k, k] or shift.scaleb(-digits)
            lu[k + 1 :, k] /= lu[k, k]
            lu[k + 1 :, k + 1 :] -= np.outer(lu[k + 1 :, k], lu[k, k + 1 :])

        vector = np.array(
            [Decimal(value) for value in np.random.default_rng(seed).normal(size=size)]
        )
        for _ in range(_INVERSE_ITERATIONS):
            vector = vector[permutation]
            for k in range(size):
                vector[k + 1 :] -= lu[k + 1 :, k] * vector[k]
            for k in reversed(range(size)):
                vector[k] /= lu[k, k]
                vector[:k] -= lu[:k, k] * vector[k]
            vector /= (vector @ vector).sqrt()
    return vector.astype(np.float64)


def _hessenberg(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Reduce the matrix to upper Hessenberg form modulo each prime, using similarity transformations."""
    reduced = np.array([matrix % prime for prime in primes.tolist()], np.int64)
    prime_indices = np.arange(len(primes))
    for k in range(1, len(matrix) - 1):
        pivots = k + (reduced[:, k:, k - 1] != 0).argmax(axis=1)
        reduced[prime_indices, k], reduced[prime_indices, pivots] = (
            reduced[prime_indices, pivots],
            reduced[prime_indices, k],
        )
        reduced[prime_indices, :, k], reduced[prime_indices, :, pivots] = (
            reduced[prime_indices, :, pivots],
            reduced[prime_indices, :, k],
        )
        # Inversion by Fermat's little theorem maps 0 to 0, so an already eliminated column is left unchanged.
        inverses = [
            [pow(int(pivot), prime - 2, prime)]
            for pivot, prime in zip(reduced[:, k, k - 1], primes.tolist())
        ]
        multipliers = reduced[:, k + 1 :, k - 1] * inverses % primes[:, None]
        lower_rows = reduced[:, k + 1 :, k - 1 :]
        lower_rows -= multipliers[:, :, None] * reduced[:, None, k, k - 1 :]
        lower_rows %= primes[:, None, None]
        reduced[:, :, k] += np.einsum("pij,pj->pi", reduced[:, :, k + 1 :], multipliers)
        reduced[:, :, k] %= primes[:, None]
    return reduced


def _choose_primes(size: int, product_above: int) -> list[int]:
    """Pick the largest primes that keep a sum of `size` products within int64, until their product exceeds the bound."""
    primes = []
    product = 1
    candidate = (1 << (62 - size.bit_length()) // 2) - 1
    divisors = np.arange(3, math.isqrt(candidate) + 1, 2)
    while product <= product_above:
        if (candidate % divisors).all():
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    return primes


def _taylor_coefficients(polynomial: list[int], point: Fraction) -> Iterator[int]:
    """Yield the polynomial's value and derivatives at a dyadic `point`, each scaled by a positive factor."""
    numerator = point.numerator
    bits = point.denominator.bit_length() - 1
    coefficients = [value << bits * power for power, value in enumerate(polynomial)]
    while coefficients:
        *coefficients, remainder = accumulate(
            coefficients, lambda acc, value: acc * numerator + value
        )
        yield remainder
