"""Whitening of embeddings along their principal components, from exact integer statistics.

Every entry becomes a whole number, ``floor(1024 * entry) + 100000``, so counts, sums and the scatter
matrix are exact however Spark splits the rows.  The eigenvalues are the roots of the scatter
matrix's characteristic polynomial, which is also exact: Hessenberg reduction gives it modulo many
primes, each a task of its own, and the Chinese remainder theorem puts the coefficients together.
All roots are real, so the sign changes of the shifted polynomial count the roots above any number;
halving intervals finds each root to 38 digits.  Inverse iteration with as many digits then gives
the vector that the matrix sends to zero once the root is taken off its diagonal.

Rows are left out if their vector is null or empty, holds a null or an entry that is not finite, or
has another length than most (on a tie, the longer length stays).  Rows that repeat an id stay
separate rows.  A direction without variance cannot be whitened: its values are null.  An empty table
gives an empty result.  The scatter matrix has one row and column for each dimension and lives on the
driver; up to a few hundred dimensions its polynomial takes seconds to minutes.
"""

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import stage
from ledgerlake.sources.tables import read_source

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
ROOT_BITS = 128
DIGITS = 60
_BLOCK = 1 << 20


class Whitening(NamedTuple):
    """What whitens a vector x: (n * x - sums) / n, times ``directions``."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float]


# --- exact sums --------------------------------------------------------------------------------


def _usable(vector: Column) -> Column:
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (F.size(vector) > 0) & ~broken


def _whole(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The vectors of a list column, entries scaled and rounded down (not shifted), in blocks."""
    entries = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    rows = max(1, _BLOCK // size)
    for at in range(0, len(entries), rows):
        yield np.floor(SCALE * entries[at : at + rows].astype(float))


def _products(vectors: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of columns, of which the first is all ones."""
    table = np.column_stack([np.ones(len(vectors)), vectors])
    if np.abs(table).max() ** 2 * len(table) >= 2.0**53:
        table = np.array([[int(c) for c in row] for row in table], object)
    else:
        return (table.T @ table).astype(np.int64).astype(object)
    return table.T @ table


def _sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        column = batch.column(0)
        lengths = pc.list_value_length(column).to_numpy()
        for size in map(int, np.unique(lengths)):
            for vectors in _whole(column.filter(pa.array(lengths == size)), size):
                totals[size] = totals.get(size, 0) + _products(vectors)
    for size, total in totals.items():
        flat = [str(t) for t in total.ravel()]
        yield pa.RecordBatch.from_pydict({"size": pa.array([size] * len(flat), pa.int32()), "place": pa.array(range(len(flat)), pa.int32()), "total": flat})


def _scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Count, sums of entries and sums of products of the vectors of the commonest length."""
    partial = vectors.mapInArrow(_sum_products, "size int, place int, total string")
    totals = stage(partial.groupBy("size", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")), "scatter")
    most = totals.where("place = 0").orderBy(F.desc("total"), F.desc("size")).first()
    if most is None:
        return None
    rows = totals.where(F.col("size") == most["size"]).orderBy("place").collect()
    table = np.array([int(r["total"]) for r in rows], object).reshape(most["size"] + 1, -1)
    return table[0, 0], table[0, 1:], table[1:, 1:]


# --- characteristic polynomial -----------------------------------------------------------------


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes under ``limit``."""
    small = np.ones(math.isqrt(limit) + 1, bool)
    small[:2] = False
    for i in range(2, math.isqrt(len(small)) + 1):
        if small[i]:
            small[i * i :: i] = False
    found, width = [], 64 * count + 1024
    while len(found) < count:
        low = limit - width
        prime = np.ones(width, bool)
        for p in np.flatnonzero(small).tolist():
            prime[-low % p :: p] = False
        found += (np.flatnonzero(prime)[::-1] + low).tolist()
        limit = low
    return found[:count]


def polynomial_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """The characteristic polynomial of a whole-number matrix modulo each prime (below 2**31), one
    row for each prime, highest power first."""
    n, p = len(matrix), np.array(primes, np.int64)
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    each = np.arange(len(p))
    for j in range(n - 2):
        pivot = j + 1 + np.argmax(h[:, j + 1 :, j] != 0, axis=1)
        h[each, pivot], h[each, j + 1] = h[each, j + 1], h[each, pivot]
        h[each, :, pivot], h[each, :, j + 1] = h[each, :, j + 1], h[each, :, pivot]
        inverse = np.array([pow(a, -1, q) if a else 0 for a, q in zip(h[:, j + 1, j].tolist(), primes)])
        factor = h[:, j + 2 :, j] * inverse[:, None] % p[:, None]
        h[:, j + 2 :] = (h[:, j + 2 :] - factor[:, :, None] * h[:, j + 1, None, :] % p[:, None, None]) % p[:, None, None]
        added = (h[:, :, j + 2 :] * factor[:, None, :] % p[:, None, None]).sum(2)
        h[:, :, j + 1] = (h[:, :, j + 1] + added) % p[:, None]
    leading = np.zeros((n + 1, len(p), n + 1), np.int64)  # of the first k rows and columns, lowest power first
    leading[0, :, 0] = 1
    for k in range(1, n + 1):
        own = np.roll(leading[k - 1], 1, axis=1) - h[:, k - 1, k - 1, None] * leading[k - 1] % p[:, None]
        below = np.ones(len(p), np.int64)
        for i in range(k - 1, 0, -1):
            below = below * h[:, i, i - 1] % p
            own -= (h[:, i - 1, k - 1] * below % p)[:, None] * leading[i - 1] % p[:, None]
        leading[k] = own % p[:, None]
    return leading[n][:, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients, highest power first, for a symmetric matrix without negative eigenvalues."""
    n = len(matrix)
    largest = 2 * (2 + sum(matrix.diagonal()) // n) ** n
    primes = primes_below(1 << 31, largest.bit_length() // 30 + 1)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["prime"].tolist()
            yield pd.DataFrame({"prime": own, "rest": list(polynomial_modulo(matrix, own))})

    rests = spark.createDataFrame([(q,) for q in primes], "prime long").mapInPandas(reduce, "prime long, rest array<long>").collect()
    product = math.prod(primes)
    total = np.zeros(n + 1, object)
    for prime, rest in rests:
        others = product // prime
        total += np.array(rest, object) * (others * pow(others, -1, prime))
    return [int(c) - product if 2 * c > product else int(c) for c in total % product]


# --- eigenvalues and eigenvectors --------------------------------------------------------------


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots are above ``x``, each as often as it repeats, if all of them are real."""
    shifted = list(polynomial)
    for end in range(len(shifted) - 1, 0, -1):
        for i in range(1, end + 1):
            shifted[i] += x * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, limit: int) -> list[int]:
    """The largest roots, rounded up, of a polynomial whose roots are real and from 0 to ``limit``."""
    roots = []
    for rank in range(1, min(count, len(polynomial) - 1) + 1):
        low, high, above_low, above_high = -1, limit, len(polynomial) - 1, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = roots_above(polynomial, middle)
            else:  # one root is left, and the sign tells on which side it lies
                value = 0
                for c in polynomial:
                    value = value * middle + c
                above = above_high + (value != 0 and (value < 0) != above_high % 2)
            if above >= rank:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(high)
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gaussian elimination; a pivot of zero counts as a tiny one."""
    table, n = np.column_stack([matrix, right]), len(matrix)
    tiny = max(abs(c) for c in matrix.ravel()) * Decimal(10) ** (10 - DIGITS) or Decimal(1)
    for j in range(n):
        pivot = j + max(range(n - j), key=lambda i: abs(table[j + i, j]))
        table[[j, pivot]] = table[[pivot, j]]
        table[j, j] = table[j, j] or tiny
        table[j + 1 :, j:] -= np.outer(table[j + 1 :, j] / table[j, j], table[j, j:])
    result = table[:, n]
    for j in range(n - 1, -1, -1):
        result[j] = (result[j] - table[j, j + 1 : n] @ result[j + 1 :]) / table[j, j]
    return result


def eigenvectors(matrix: np.ndarray, values: list[Decimal]) -> np.ndarray:
    """A unit eigenvector for each eigenvalue, as columns; those of repeated values are orthogonal."""
    with localcontext(prec=DIGITS):
        exact, found = np.array([[Decimal(int(c)) for c in row] for row in matrix], object), []
        for value in values:
            vector = np.array([1 / Decimal(3 * len(found) + i + 1) for i in range(len(exact))], object)
            for _ in range(2):
                vector = _solve(exact - np.diag([value] * len(exact)), vector)
                for other in found:
                    vector = vector - other * (other @ vector)
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
        return np.array(found, object).T.astype(float)


def fit(spark: SparkSession, n: int, sums: np.ndarray, products: np.ndarray, components: int) -> Whitening:
    """Principal components from the exact count, sums and sums of products."""
    scatter = n * products - np.outer(sums, sums)  # n * n times the covariance
    trace = int(sum(scatter.diagonal()))
    shift = max(0, ROOT_BITS - trace.bit_length())
    polynomial = characteristic_polynomial(spark, scatter)
    roots = largest_roots([c << (shift * k) for k, c in enumerate(polynomial)], components, (trace + 1) << shift)
    with localcontext(prec=DIGITS):
        values = [Decimal(r) / (1 << shift) for r in roots]
        deviations = [float(v.sqrt() / n) or math.nan for v in values]
        explained = [float(v / trace) if trace else 0.0 for v in values]
    return Whitening(n, sums, eigenvectors(scatter, values) / deviations, explained)


# --- whitened vectors --------------------------------------------------------------------------


def _squares(centred: np.ndarray) -> np.ndarray:
    """Exact sums of squares of the rows; one beyond 64 bits stops the job."""
    if np.abs(centred).max(initial=0) ** 2 * centred.shape[1] < 2.0**63:
        whole = centred.astype(np.int64)
        return (whole * whole).sum(1)
    return np.array([sum(int(c) ** 2 for c in row) for row in centred], np.int64)


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """The ``key``, ``deviation`` and ``whitened`` values (one for each component, by falling
    eigenvalue) of every usable row, and the whitening that gives them.

    ``deviation`` is the squared distance from the mean, times n * n, of the whole-number vector."""
    usable = rows.select(F.col(key), F.col(vector).alias("vector")).where(_usable(F.col("vector")))
    spark, schema = rows.sparkSession, f"{key} {rows.schema[key].dataType.simpleString()}, deviation long, whitened array<double>"
    found = _scatter(usable.select("vector"))
    if found is None:
        return spark.createDataFrame([], schema), None
    model = fit(spark, *found, components)
    n, sums, size = model.n, model.sums.astype(np.int64), len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for whole in _whole(batch.column(1), size):
                centred = n * whole.astype(np.int64) - sums
                values = (centred / n) @ model.directions
                flat = pa.array(values.ravel(), mask=np.isnan(values.ravel()))
                lists = pa.ListArray.from_arrays(np.arange(0, flat.__len__() + 1, values.shape[1], dtype=np.int32), flat)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(whole)), pa.array(_squares(centred)), lists], [key, "deviation", "whitened"])
                at += len(whole)

    return usable.where(F.size("vector") == size).mapInArrow(run, schema), model


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest distance between an entry of the covariance of ``whitened`` and the unit matrix."""
    value = [F.col("whitened")[i] for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.covar_pop(value[i], value[j]) for i, j in pairs]).first()
    return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs) if c is not None), default=0.0)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each usable embedding and component, with how much the component explains."""
    rows, model = whiten(read_source(spark, source_dir, "embeddings"))
    if model is None:
        model = Whitening(0, np.zeros(0), np.zeros((0, 0)), [])
    rows = stage(rows, "whitened")
    error = identity_error(rows, len(model.explained)) if model.explained else 0.0
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
