"""Whitened principal components of embeddings, from an exactly summed covariance.

Entries become integers, so the scatter matrix of all distinct vectors is an exact integer matrix
whatever the order of summation, and its eigenvectors are the same on every run and cluster. Tasks
sum up their own vectors; only the matrix (dimensions times dimensions) reaches the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.exact_spectrum import leading_components
from reelmart.session import work_location

STEPS_PER_UNIT = 256
#: Integers are summed in digits of this many bits: products of up to ``ROWS`` rows stay exact in a double.
DIGIT, ROWS = 20, 8192

WHITENED = "id {id}, component int, n long, deviation decimal(38, 0), whitened double, explained double, identity_error double"


def whole_steps(vector: str) -> Column:
    """The vector's entries in steps of 1/256, rounded down (at the ends of the range of a long: that end)."""
    return F.transform(vector, lambda entry: F.floor(entry.cast("double") * STEPS_PER_UNIT))


def usable(vector: str) -> Column:
    """Whether a vector is there and has finite entries only."""
    return F.coalesce(F.forall(vector, lambda entry: F.abs(entry.cast("double")) < float("inf")), F.lit(False))


def _rows(column: pa.Array, width: int = 0) -> Iterator[np.ndarray]:
    """The vectors as matrices of up to ``ROWS`` rows; shorter vectors end in zeros."""
    for first in range(0, len(column), ROWS):
        part = column.slice(first, ROWS)
        lengths = np.diff(part.offsets.to_numpy())
        matrix = np.zeros((len(part), max(width, lengths.max())), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = part.flatten().to_numpy()
        yield matrix


def _digits(matrix: np.ndarray) -> list[np.ndarray]:
    """``matrix`` as digits of base 2**DIGIT between minus and plus half the base, lowest first."""
    digits = []
    while matrix.any():
        low = matrix & ((1 << DIGIT) - 1)
        carry = low >> (DIGIT - 1)
        digits.append((low - (carry << DIGIT)).astype(float))
        matrix = (matrix >> DIGIT) + carry
    return digits


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over rows of the products of any two entries, a constant 1 being the last entry of each row."""
    for batch in batches:
        for matrix in _rows(batch.column("x")):
            digits = _digits(np.pad(matrix, ((0, 0), (0, 1)), constant_values=1))
            # The constant is number -1, so vectors of any length agree on it.
            number = np.append(np.arange(matrix.shape[1]), -1).astype(np.int32)
            left, right = np.triu_indices(len(number))
            for i, one in enumerate(digits):
                for j, other in enumerate(digits):
                    sums = (one.T @ other)[left, right].astype(np.int64)
                    place = np.full(len(sums), i + j, np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v) for v in (number[left], number[right], place, sums)], ["i", "j", "place", "value"]
                    )


@dataclass
class Whitening:
    """What turns a vector into whitened components; its size depends on the dimensions only."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one column per component
    deviations: np.ndarray
    explained: list[float]

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """The vectors minus the mean, without losing digits where the mean is large."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (matrix - whole).astype(float) - rest

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return self.centred(matrix) @ self.directions / self.deviations

    def squared_deviation(self, matrix: np.ndarray) -> list[Decimal | None]:
        """Sum over the dimensions of (n * x - sum) squared, exact; NULL beyond 38 digits."""
        away = matrix.astype(object) * self.n - np.array(self.sums, dtype=object)
        return [Decimal(v) if v < 10**38 else None for v in (away * away).sum(axis=1)]


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """The whitening of the vectors ``x``; None if there are none or all are equal."""
    spark = distinct.sparkSession
    partial = distinct.select("x").mapInArrow(_products, "i int, j int, place int, value long")
    total = F.sum(F.col("value").cast("decimal(38, 0)")).alias("value")
    products: dict[tuple[int, int], int] = defaultdict(int)
    for i, j, place, value in partial.groupBy("i", "j", "place").agg(total).collect():
        products[i, j] += int(value) << (DIGIT * place)
    n, width = products[-1, -1], max((i for i, _ in products), default=-1) + 1
    sums = [products[i, -1] for i in range(width)]
    scatter = [[n * products[min(i, j), max(i, j)] - sums[i] * sums[j] for j in range(width)] for i in range(width)]
    trace = sum(scatter[i][i] for i in range(width))
    if not trace:
        return None
    roots, directions = leading_components(spark, scatter, components)
    deviations = np.array([float(root / n**2) ** 0.5 for root in roots])
    return Whitening(n, sums, directions, deviations, [float(root / trace) for root in roots])


def identity_error(distinct: DataFrame, whitening: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    size, width = len(whitening.explained), len(whitening.sums)
    left, right = np.triu_indices(size + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix in _rows(batch.column("x"), width):
                whitened = np.pad(whitening.apply(matrix), ((0, 0), (0, 1)), constant_values=1)
                sums = (whitened.T @ whitened)[left, right]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v) for v in (left.astype(np.int32), right.astype(np.int32), sums)], ["i", "j", "value"]
                )

    means = np.zeros((size + 1, size + 1))
    partial = distinct.select("x").mapInArrow(run, "i int, j int, value double")
    for i, j, value in partial.groupBy("i", "j").agg(F.sum("value")).collect():
        means[i, j] = means[j, i] = value / whitening.n
    covariance = means[:size, :size] - np.outer(means[:size, size], means[:size, size])
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: DataFrame, id_column: str, vector: str, components: int = 4) -> DataFrame:
    """One row per usable row of ``vectors`` and component: its whitened value and how it was found.

    Entries are taken in whole steps of 1/256. Mean and covariance are those of the distinct
    vectors, so copies carry no weight, but every row gets its values. Components are numbered by
    falling variance; fewer than ``components`` exist where the vectors span fewer dimensions, and
    none (no rows) where there are no two different vectors.

    Returns ``id_column``, ``component``, ``n`` (distinct vectors), ``deviation`` (squared distance of
    n times the vector from the sum of all, exact; NULL beyond 38 digits), ``whitened``,
    ``explained`` (the component's share of the variance) and ``identity_error``.

    Rows whose vector is NULL or has a NULL, NaN or infinite entry are left out. Where lengths
    differ, missing entries count as 0, but vectors of different length are never copies. Ids may be
    NULL or repeat. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(vector)).select(F.col(id_column).alias("id"), whole_steps(vector).alias("x"))
    location = work_location(spark, "distinct-vectors")
    rows.select("x").distinct().write.parquet(location)
    distinct = spark.read.parquet(location)
    schema = WHITENED.format(id=vectors.schema[id_column].dataType.simpleString())
    whitening = fit(distinct, components)
    if whitening is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_column)
    error, size, width = identity_error(distinct, whitening), len(whitening.explained), len(whitening.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for matrix in _rows(batch.column("x"), width):
                row = pa.array(np.repeat(np.arange(len(matrix)), size))
                deviation = pa.array(whitening.squared_deviation(matrix), pa.decimal128(38, 0))
                columns = [
                    batch.column("id").slice(first, len(matrix)).take(row),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(matrix))),
                    pa.array(np.full(len(row), whitening.n)),
                    deviation.take(row),
                    pa.array(whitening.apply(matrix).ravel()),
                    pa.array(np.tile(whitening.explained, len(matrix))),
                    pa.array(np.full(len(row), error)),
                ]
                first += len(matrix)
                names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
