"""Leading eigenvalues and eigenvectors of a symmetric integer matrix, free of rounding errors.

The characteristic polynomial is computed modulo many primes, in Spark tasks, and put together by
the Chinese remainder theorem. All its roots are real, so the number of roots above a point is the
number of sign changes after moving the polynomial there: bisection finds each root as exactly as
wanted. Inverse iteration in long fixed-point numbers then gives the null space at each root.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: A root is located to this many bits, and roots that agree in ``SAME_BITS`` count as one.
ROOT_BITS, SAME_BITS = 128, 96
#: Primes below 2**31, so that products of two residues fit a signed 64-bit number.
PRIME_LIMIT = 1 << 31
PRIMES_PER_TASK = 32


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``limit``, by sieving the numbers under it."""
    small = np.ones(int(limit**0.5) + 2, bool)
    small[:2] = False
    for n in range(2, int(len(small) ** 0.5) + 1):
        if small[n]:
            small[n * n :: n] = False
    width = 64 * count + 4096  # one number in about 22 is prime here
    open_ = np.ones(width, bool)
    for p in np.flatnonzero(small):
        open_[(limit - 1) % p :: p] = False  # place i stands for limit - 1 - i
    return [limit - 1 - int(i) for i in np.flatnonzero(open_)[:count]]


def _powers_mod(base: np.ndarray, exponent: np.ndarray, p: np.ndarray) -> np.ndarray:
    result, base, exponent = np.ones_like(base), base % p, exponent.copy()
    while exponent.any():
        result = np.where(exponent & 1, result * base % p, result)
        base, exponent = base * base % p, exponent >> 1
    return result


def polynomials_mod(residues: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomials (lowest coefficient first) of one matrix per prime.

    ``residues`` has the shape (primes, d, d). Each matrix is brought to Hessenberg form by
    similarity steps; the polynomials of its leading blocks follow from each other.
    """
    h, p = residues.copy(), primes[:, None]
    each, d = np.arange(len(primes)), residues.shape[1]
    for k in range(d - 2):
        pivot = k + 1 + np.argmax(h[:, k + 1 :, k] != 0, axis=1)
        h[each, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[each, pivot].copy()
        h[each, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[each, :, pivot].copy()
        inverse = _powers_mod(h[:, k + 1, k], primes - 2, primes)  # 0 where the column is empty already
        factors = h[:, k + 2 :, k] * inverse[:, None] % p
        h[:, k + 2 :] = (h[:, k + 2 :] - factors[:, :, None] * h[:, None, k + 1] % p[:, :, None]) % p[:, :, None]
        for i in range(k + 2, d):
            h[:, :, k + 1] = (h[:, :, k + 1] + factors[:, i - k - 2, None] * h[:, :, i]) % p
    blocks = [np.zeros((len(primes), d + 1), np.int64)]
    blocks[0][:, 0] = 1
    for m in range(d):
        new = (np.roll(blocks[m], 1, axis=1) - h[:, m, m, None] * blocks[m]) % p
        below = np.ones(len(primes), np.int64)
        for i in range(m - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            new = (new - (below * h[:, i, m] % primes)[:, None] * blocks[i]) % p
        blocks.append(new)
    return blocks[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact integer coefficients, lowest first. Only the d x d matrix travels, whatever it sums up."""
    d = len(matrix)
    norm = max(sum(abs(value) for value in row) for row in matrix)
    # The coefficient of x**(d - k) is at most binomial(d, k) * norm**k.
    bits = d + d * max(norm, 1).bit_length() + 2
    primes = primes_below(PRIME_LIMIT, bits // 30 + 1)
    whole = np.array(matrix, dtype=object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("prime").to_numpy()
            if len(own):
                residues = np.stack([(whole % int(p)).astype(np.int64) for p in own])
                found = pa.array(polynomials_mod(residues, own).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("prime"), found], ["prime", "coefficients"])

    rows = spark.createDataFrame([(p,) for p in primes], "prime long")
    rows = rows.repartition(-(-len(primes) // PRIMES_PER_TASK))
    found = rows.mapInArrow(run, "prime long, coefficients array<long>").collect()
    product = 1
    for row in found:
        product *= row.prime
    total = [0] * (d + 1)
    for row in found:
        rest = product // row.prime
        unit = rest * pow(rest, -1, row.prime)
        total = [value + unit * part for value, part in zip(total, row.coefficients)]
    centred = [value % product for value in total]
    return [value - product if 2 * value > product else value for value in centred]


def _roots_above(polynomial: list[int], numerator: int, bits: int) -> int:
    """How many roots of a polynomial with only real roots lie above ``numerator / 2**bits``."""
    degree = len(polynomial) - 1
    moved, power = [], 1
    for i, value in enumerate(polynomial):
        moved.append((value * power) << (bits * (degree - i)))
        power *= numerator or 1
    shifted = np.array(moved[::-1], dtype=object)
    for end in range(degree + 1, 1, -1) if numerator else ():
        shifted[:end] = np.cumsum(shifted[:end])
    signs = [value > 0 for value in shifted if value]
    return sum(one != other for one, other in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """Up to ``count`` positive roots in falling order, each too large by a share of 2**-ROOT_BITS at most."""
    found: list[Fraction] = []
    bound = sum(abs(value) for value in polynomial[-2:-1]) + 1  # the trace, as no root is negative
    for number in range(1, min(count, _roots_above(polynomial, 0, 0)) + 1):
        low, high, bits = 0, 1 << bound.bit_length(), 0
        while (high - low) << ROOT_BITS > high:
            if high - low == 1:
                low, high, bits = 2 * low, 2 * high, bits + 1
            middle = (low + high) // 2
            if _roots_above(polynomial, middle, bits) >= number:
                low = middle
            else:
                high = middle
        found.append(Fraction(high, 1 << bits))
    return found


def _null_space(matrix: list[list[int]], root: Fraction, size: int) -> np.ndarray:
    """``size`` orthonormal columns spanning the null space of ``matrix - root``."""
    d, random_ = len(matrix), random.Random(1)
    scale = max(1, max(abs(value) for row in matrix for value in row)).bit_length()
    bits = 4 * ROOT_BITS + 2 * scale
    # Just off the root, so that the system stays solvable.
    root = root * (1 + Fraction(1, 1 << (ROOT_BITS + 2)))
    left = np.array([[value << bits for value in row] for row in matrix], dtype=object)
    left[np.arange(d), np.arange(d)] -= (root.numerator << bits) // root.denominator
    right = np.array([[random_.getrandbits(32) << bits for _ in range(size)] for _ in range(d)], dtype=object)
    order, lower = np.arange(d), np.zeros((d, d), dtype=object)
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(left[k:, k])))
        for table in (left, lower, order):
            table[[k, pivot]] = table[[pivot, k]]
        left[k, k] = left[k, k] or 1
        lower[k + 1 :, k] = (left[k + 1 :, k] << bits) // left[k, k]
        left[k + 1 :, k:] -= lower[k + 1 :, k, None] * left[None, k, k:] >> bits
    for _ in range(4):
        right = right[order]
        for k in range(d):
            right[k + 1 :] -= lower[k + 1 :, k, None] * right[None, k] >> bits
        for k in range(d - 1, -1, -1):
            right[k] = (right[k] << bits) // left[k, k]
            right[:k] -= left[:k, k, None] * right[None, k] >> bits
        largest = np.maximum(np.abs(right).max(axis=0), 1)
        right = (right << bits) // largest
    columns = np.array([[float(Fraction(value, 1 << bits)) for value in row] for row in right])
    basis = np.zeros((d, size))
    for j in range(size):
        column = columns[:, j]
        for _ in range(2):
            column = column - basis[:, :j] @ (basis[:, :j].T @ column)
            column = column / np.linalg.norm(column)
        basis[:, j] = column * np.sign(column[np.argmax(np.abs(column))])
    return basis


def leading_components(spark: SparkSession, matrix: list[list[int]], count: int) -> tuple[list[Fraction], np.ndarray]:
    """The largest positive eigenvalues (at most ``count``) and their unit eigenvectors as columns.

    ``matrix`` has integer entries, is symmetric and has no negative eigenvalue. Where eigenvalues
    are equal, any orthonormal vectors of their common space are components.
    """
    roots = largest_roots(characteristic_polynomial(spark, matrix), count)
    vectors, first = [np.zeros((len(matrix), 0))], 0
    while first < len(roots):
        last = first + 1
        while last < len(roots) and (roots[first] - roots[last]) * (1 << SAME_BITS) < roots[first]:
            last += 1
        vectors.append(_null_space(matrix, roots[first], last - first))
        first = last
    return roots, np.concatenate(vectors, axis=1)
