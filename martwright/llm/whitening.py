"""Whitening of embeddings from the exact spectrum of their scatter matrix.

Entries are rounded to whole numbers, so that the scatter matrix is one of integers. Its
characteristic polynomial is found modulo many primes, each by a Hessenberg reduction in
a task of its own, and put together by Chinese remaindering. The roots are isolated by
exact sign counts, and inverse iteration in long fixed-point numbers gives the components.
What reaches Spark's driver depends on the vectors' length, not on their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 1024       # whole numbers a unit of an entry is divided into
BITS = 128         # precision of roots, relative to the trace
GUARD = 64         # further bits of the fixed-point numbers
_ROWS = 1 << 14


@dataclass
class Whitening:
    """``n`` vectors with the sums ``sums`` of their whole numbers; rows of ``components`` belong to ``values``,
    the positive eigenvalues of the covariance, from the largest down; ``trace`` is the sum of all eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    trace: float


# -- whole numbers and their scatter ------------------------------------------

def whole_numbers(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of vectors of one length that hold only finite numbers, and ``floor(STEPS * entry)`` of them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.asarray(pc.fill_null(pc.list_value_length(column), 0), np.int64)
    entries = np.asarray(pc.fill_null(pc.list_flatten(column).cast(pa.float64()), np.nan))
    first = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]).tolist():
        at = np.flatnonzero(sizes == size)
        rows = entries[first[at][:, None] + np.arange(size)]
        good = np.isfinite(rows).all(axis=1)
        rows = np.floor(rows[good] * STEPS)
        if rows.size and np.abs(rows).max() >= 2**62:
            raise OverflowError("an entry of a vector is too large for a whole number of 64 bits")
        yield at[good], rows.astype(np.int64)


def products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` as exact integers of any size."""
    most = int(np.abs(rows).max(initial=0))
    if most * most * max(len(rows), 1) < 2**53:
        return (rows.T.astype(np.float64) @ rows.astype(np.float64)).astype(np.int64).astype(object)
    rows = rows.astype(object)
    return rows.T @ rows


def _sums(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Number, sums and products of all vectors of the greatest length, added up by Spark cell by cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest, total = 0, None
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                for _, rows in whole_numbers(batch.column(0).slice(at, _ROWS)):
                    if len(rows) and rows.shape[1] >= longest:
                        # A leading 1 makes the first row hold the number of vectors and their sums.
                        cells = products(np.column_stack([np.ones(len(rows), np.int64), rows]))
                        total = total + cells if rows.shape[1] == longest else cells
                        longest = rows.shape[1]
        if longest:
            i, j = np.triu_indices(longest + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(i), longest)), pa.array(i), pa.array(j), pa.array(list(map(str, total[i, j])))],
                ["size", "i", "j", "value"])

    cells = vectors.select(F.col(column)).mapInArrow(run, "size bigint, i bigint, j bigint, value string")
    cells = cells.groupBy("size", "i", "j").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    found = cells.collect()
    if not found:
        return None
    longest = max(r["size"] for r in found)
    total = np.zeros((longest + 1, longest + 1), object)
    for r in found:
        if r["size"] == longest:
            total[r["i"], r["j"]] = total[r["j"], r["i"]] = int(r["value"])
    return total[0, 0], total[0, 1:], total[1:, 1:]


# -- the characteristic polynomial --------------------------------------------

def primes(bits: int) -> list[int]:
    """Primes below 2**31, from the largest down, whose product has more than ``bits`` bits."""
    def prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 3, 5, 7):  # enough for all numbers below 3,215,031,751
            x = pow(base, odd, n)
            if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
                return False
        return True

    out, n = [], 2**31 - 1
    while len(out) * 30 <= bits:
        if prime(n):
            out.append(n)
        n -= 2
    return out


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of ``det(x - matrix)`` modulo the prime ``p``, from the highest power down."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    # Row k: the polynomial of the first k rows and columns, from the lowest power up.
    poly = np.zeros((d + 1, d + 1), np.int64)
    poly[0, 0] = 1
    for k in range(1, d + 1):
        factor, path = np.zeros(k, np.int64), 1
        for i in range(k - 1, -1, -1):
            factor[i] = h[i, k - 1] * path % p
            path = path * int(h[i, i - 1]) % p if i else 0
        poly[k, 1:] = poly[k - 1, :-1]
        poly[k] = (poly[k] - (factor[:, None] * poly[:k] % p).sum(axis=0)) % p
    return poly[d, ::-1].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of ``det(x - matrix)`` for a matrix of integers without negative eigenvalues."""
    d = len(matrix)
    # No coefficient exceeds (1 + trace / d) ** d, as the eigenvalues' products are largest when all are equal.
    moduli = primes(d * (1 + int(np.trace(matrix)) // d).bit_length() + d + 1)
    slices = min(len(moduli), max(spark.sparkContext.defaultParallelism, len(moduli) * d**3 // 10**8))
    parts = spark.sparkContext.parallelize(moduli, slices).map(lambda p: polynomial_modulo(matrix, p)).collect()
    whole = 1
    for p in moduli:
        whole *= p
    total = np.zeros(d + 1, object)
    for p, part in zip(moduli, parts):
        rest = whole // p
        total += np.array(part, object) * (rest * pow(rest, -1, p))
    total %= whole
    return [c - whole if c > whole // 2 else c for c in total.tolist()]


# -- roots and components -----------------------------------------------------

def largest_roots(polynomial: list[int], most: int, limit: int) -> list[tuple[int, int]]:
    """The largest positive roots, rounded up to whole numbers, and how many roots each stands for.

    All roots are real and at most ``limit``. Then as many are greater than ``a`` as
    the coefficients of the polynomial moved by ``a`` change their sign.
    """
    d = len(polynomial) - 1

    def greater(a: int) -> int:
        moved = list(polynomial)
        for stop in range(d, 0, -1):
            for i in range(1, stop + 1):
                moved[i] += a * moved[i - 1]
        signs = [c > 0 for c in moved if c]
        return sum(x != y for x, y in zip(signs, signs[1:]))

    def value(x: int) -> int:
        out = 0
        for c in polynomial:
            out = out * x + c
        return out

    found, n_found = [], 0
    open_ = [(0, limit, greater(0), 0)]  # roots in (low, high], with those greater than each end
    while open_ and n_found < most:
        low, high, above_low, above_high = open_.pop()
        n = above_low - above_high
        if n == 1:
            while high - low > 1:
                middle = (low + high) // 2
                at = value(middle)
                if at == 0:
                    low, high = middle - 1, middle
                elif (at > 0) == (above_high % 2 == 0):
                    high = middle
                else:
                    low = middle
        if n and high - low == 1:
            found.append((high, n))
            n_found += n
        elif n:
            middle = (low + high) // 2
            above = greater(middle)
            open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_vectors(matrix: np.ndarray, n: int) -> np.ndarray:
    """``n`` unit vectors at right angles that a nearly singular matrix of fixed-point numbers takes to almost nothing."""
    d, bits = len(matrix), BITS + GUARD
    a = matrix.copy()
    x = np.array([[int(v) for v in row] for row in np.random.default_rng(1).integers(-2**40, 2**40, (d, n))], object) << bits
    order = []
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        order.append(pivot)
        a[k, k] = a[k, k] or 1
        a[k + 1:, k] = (a[k + 1:, k] << bits) // a[k, k]
        a[k + 1:, k + 1:] -= (a[k + 1:, k, None] * a[k, k + 1:]) >> bits
    for _ in range(2):
        for k in range(d):
            x[[k, order[k]]] = x[[order[k], k]]
            x[k + 1:] -= (a[k + 1:, k, None] * x[k]) >> bits
        for k in range(d - 1, -1, -1):
            x[k] = (x[k] - (a[k, k + 1:, None] * x[k + 1:]).sum(axis=0)) // a[k, k]
        x = (x << bits) // np.abs(x).max(axis=0)
    q, _ = np.linalg.qr((x / (1 << bits)).astype(np.float64))
    return (q * np.sign(q[np.abs(q).argmax(axis=0), np.arange(n)])).T


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Fit to all vectors with only finite numbers; ``None`` if there are none.

    A vector that is shorter than the longest lacks entries and is left out, too. Directions in
    which the vectors don't differ are no components, so that there can be fewer than asked for.
    """
    found = _sums(vectors, column)
    if found is None:
        return None
    n, sums, cells = found
    scatter = n * cells - np.outer(sums, sums)   # n * n times the covariance
    trace = int(np.trace(scatter))
    d = len(scatter)
    if not trace:
        return Whitening(n, sums, np.zeros((0, d)), np.zeros(0), 0.0)
    spark = vectors.sparkSession
    shift = max(0, BITS - trace.bit_length())
    scaled = [c << shift * k for k, c in enumerate(characteristic_polynomial(spark, scatter))]
    roots = largest_roots(scaled, components, trace << shift)
    fixed = scatter << shift

    def directions(root: tuple[int, int]) -> np.ndarray:
        return null_vectors(fixed - np.diag([root[0]] * d).astype(object), root[1])

    parts = spark.sparkContext.parallelize(roots, len(roots)).map(directions).collect()
    values = np.array([float(Decimal(r) / (n * n << shift)) for r, times in roots for _ in range(times)])
    return Whitening(n, sums, np.concatenate(parts)[:components], values[:components], float(Decimal(trace) / (n * n)))


def whiten(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The key of each fitted vector with ``deviation`` and ``whitened``.

    ``whitened`` are its components, each of variance 1 over all vectors. ``deviation`` is the exact
    sum of ``(n * x - sum of all x) ** 2`` over the entries' whole numbers ``x``. Vectors that the
    fit leaves out are left out here; repeated keys give a row each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if model else ():
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                for at, rows in whole_numbers(part.column(1)):
                    if len(at) and rows.shape[1] == len(model.sums):
                        yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at)), *_whitened(rows, model)],
                                                         [key, "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(run, f"{key} {kind}, deviation decimal(38,0), whitened array<double>")


def _whitened(rows: np.ndarray, model: Whitening) -> tuple[pa.Array, pa.Array]:
    largest = model.n * int(np.abs(rows).max()) + max(map(abs, model.sums))
    exact = np.int64 if largest * largest * rows.shape[1] < 2**63 else object
    off = model.n * rows.astype(exact) - model.sums.astype(exact)
    deviation = (off * off).sum(axis=1)
    deviation = pa.array(deviation if exact is np.int64 else list(map(Decimal, deviation))).cast(pa.decimal128(38, 0))
    out = (off / model.n).astype(np.float64) @ (model.components / np.sqrt(model.values)[:, None]).T
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * out.shape[1])
    return deviation, pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry."""
    w = F.col("whitened")
    cells = [F.abs(F.covar_pop(w[i], w[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return whitened.agg(F.array_max(F.array(*cells))).first()[0] if components else 0.0
