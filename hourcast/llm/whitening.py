"""Whitening of embeddings by the exact characteristic polynomial of their scatter.

Vectors are rounded to integers, so that their scatter matrix is exact however the rows
are spread over workers.  Its characteristic polynomial is computed modulo many primes, a
Hessenberg reduction each, and put together by Chinese remaindering.  All roots of this
polynomial are real, so the sign changes of its shifted coefficients count the roots above
any number exactly; that isolates every eigenvalue, repeated ones included.  Inverse
iteration in fixed-point arithmetic then finds the null space of the matrix less each
eigenvalue, whose directions are the components.

Only the scatter, whose size is set by the vectors' length, reaches the driver.  Time
grows with about the fourth power of that length; a length of 64 takes seconds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.sources.tables import read_table

STEP = 64  # integers per unit of a vector's entries
LARGEST = 1 << 50  # of a vector's integers
FRACTION = 64  # bits behind the point of an eigenvalue
PRECISION = 160  # bits behind the point in inverse iteration


# ---------------------------------------------------------------- exact scatter

def _integers(column: pa.Array) -> np.ndarray:
    """Vectors of a batch as rows of whole numbers, still in floating point."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * STEP).reshape(len(column), -1)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """rows' * rows in Python integers; floating point is used only where it is exact."""
    largest = max(int(np.abs(rows).max(initial=1)), 1)
    block = (1 << 53) // largest ** 2
    if block < 64:
        exact = np.array([[int(x) for x in row] for row in rows], object)
        return exact.T.dot(exact)
    total = np.zeros((rows.shape[1],) * 2, object)
    for at in range(0, len(rows), block):
        part = rows[at:at + block]
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _sum_products(batches):
    total = None
    for batch in batches:
        if len(batch):
            rows = _integers(batch.column(0))
            part = exact_products(np.column_stack([np.ones(len(rows)), rows]))
            total = part if total is None else total + part
    if total is not None:
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], names=["i", "j", "value"])


def _square(sums: DataFrame, dtype) -> np.ndarray:
    """Symmetric matrix of (i, j, value) rows, summed over the workers."""
    rows = sums.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    size = 1 + max((r.j for r in rows), default=-1)
    out = np.zeros((size, size), dtype)
    for r in rows:
        out[r.i, r.j] = out[r.j, r.i] = int(r.value) if dtype is object else r.value
    return out


# ---------------------------------------------------------------- characteristic polynomial

def _is_prime(n: int) -> bool:
    """Miller-Rabin test, certain below 3.4e14 with these bases."""
    if any(n % q == 0 for q in (2, 3, 5, 7, 11, 13, 17)):
        return False
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7, 11, 13, 17):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """Primes under 2^31 whose product exceeds `bound`."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo p of the characteristic polynomial, constant first, by Hessenberg reduction."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for k in range(1, d - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        r = k + int(below[0])
        h[[k, r]] = h[[r, k]]
        h[:, [k, r]] = h[:, [r, k]]
        share = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - share[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * share % p).sum(axis=1)) % p
    polynomials = np.zeros((d + 1, d + 1), np.int64)
    polynomials[0, 0] = 1
    path = np.ones(0, np.int64)  # products of the entries below the diagonal, from each earlier row to this one
    for k in range(d):
        if k:
            path = np.append(path, 1) * h[k, k - 1] % p
        weights = np.append(path * h[:k, k] % p, h[k, k])
        polynomials[k + 1, 1:] = polynomials[k, :-1]
        polynomials[k + 1] = (polynomials[k + 1] - (polynomials[:k + 1] * weights[:, None] % p).sum(axis=0)) % p
    return polynomials[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, of det(x - matrix) for a symmetric integer matrix without negative eigenvalues."""
    d = len(matrix)
    # The coefficients' sum is largest if all eigenvalues are equal.
    primes = primes_beyond(2 * (2 + int(np.trace(matrix)) // d) ** d)

    def residues(batches):
        for batch in batches:
            rows = [(i, polynomial_modulo(matrix, primes[i]).tolist()) for i in batch.column(0).to_pylist()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["i", "residues"])

    parts = spark.range(0, len(primes), 1, min(len(primes), 32)).mapInArrow(residues, "i long, residues array<long>").collect()
    product, out = math.prod(primes), [0] * (d + 1)
    for part in parts:
        p = primes[part.i]
        unit = product // p * pow(product // p, -1, p)
        out = [(c + unit * r) % product for c, r in zip(out, part.residues)]
    return [c - product if c > product // 2 else c for c in out]


# ---------------------------------------------------------------- roots

def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed x, counted as often as they occur; all roots must be real."""
    shifted = list(polynomial)
    for low in range(len(shifted) - 1):
        for k in range(len(shifted) - 2, low - 1, -1):
            shifted[k] += x * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign_at(polynomial: list[int], x: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * x + c
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], k: int, bits: int = FRACTION) -> list[int]:
    """The k largest positive roots, falling, in units of 2^-bits and rounded up to them; fewer if there are fewer.

    The polynomial's roots must all be real and not negative.
    """
    d = len(polynomial) - 1
    scaled = [c << (bits * (d - i)) for i, c in enumerate(polynomial)]
    top = max(-scaled[d - 1], 0) + 1 if d else 1  # the sum of all roots
    found: list[int] = []
    # Halves to search: roots in (low, high], with the numbers of roots above both.
    halves = [(0, top, roots_above(scaled, 0), 0)]
    while halves and len(found) < k:
        low, high, above_low, above_high = halves.pop()
        inside = above_low - above_high
        if inside == 0:
            continue
        if inside == 1:
            right = _sign_at(scaled, high)
            while high - low > 1 and right:
                middle = (low + high) // 2
                sign = _sign_at(scaled, middle)
                low, high = (low, middle) if sign in (0, right) else (middle, high)
                right = sign if high == middle else right
        if high - low == 1 or inside == 1:
            found += [high] * inside
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        halves += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:k]


# ---------------------------------------------------------------- components

def _solver(matrix: np.ndarray, root: int):
    """Solve (matrix - root) x = b in fixed-point arithmetic, by elimination with pivots."""
    d = len(matrix)
    a = matrix * (1 << PRECISION)
    for i in range(d):
        a[i, i] -= root << (PRECISION - FRACTION)
    order, shares = np.arange(d), []
    for k in range(d):
        r = k + max(range(d - k), key=lambda i: abs(a[k + i, k]))
        a[[k, r]], order[[k, r]] = a[[r, k]], order[[r, k]]
        for share in shares:
            share[k], share[r] = share[r], share[k]
        a[k, k] = a[k, k] or 1  # the matrix is singular up to rounding
        share = np.zeros(d, object)
        share[k + 1:] = a[k + 1:, k] * (1 << PRECISION) // a[k, k]
        a[k + 1:, k + 1:] -= (share[k + 1:, None] * a[k, k + 1:]) >> PRECISION
        shares.append(share)

    def solve(b: np.ndarray) -> np.ndarray:
        x = b[order] * (1 << PRECISION)
        for k in range(d):
            x[k + 1:] -= (shares[k][k + 1:] * x[k]) >> PRECISION
        for k in range(d - 1, -1, -1):
            x[k] = ((x[k] << PRECISION) - a[k, k + 1:].dot(x[k + 1:])) // a[k, k]
        return x
    return solve


def _unit(x: np.ndarray) -> np.ndarray:
    return x * (1 << PRECISION) // max(math.isqrt(int(x.dot(x))), 1)


def eigenvectors(matrix: np.ndarray, roots: list[int], rounds: int = 4) -> np.ndarray:
    """Unit eigenvectors of a symmetric integer matrix for its roots in order, one a row, in double precision."""
    found: list[np.ndarray] = []
    solve, solved = None, None
    draw = np.random.default_rng(1)
    for root in roots:
        if root != solved:
            solve, solved = _solver(matrix, root), root
        x = _unit(np.array(draw.integers(1, 1 << 30, len(matrix)).tolist(), object))
        for _ in range(rounds):
            x = _unit(solve(x))
            for other in found:  # keeps the directions of repeated roots apart
                x = x - (other * (int(x.dot(other)) >> PRECISION) >> PRECISION)
            x = _unit(x)
        found.append(x)
    return np.array([[v / (1 << PRECISION) for v in x] for x in found]).reshape(len(found), len(matrix))


# ---------------------------------------------------------------- whitening

@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: number and sums of the vectors' integers, and the components' directions and sizes."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray  # standard deviation along each component, times n
    explained: np.ndarray

    def centred(self, column: pa.Array) -> np.ndarray:
        """n times the vectors' integers less their sums, exactly."""
        rows = _integers(column)
        if self.n * int(np.abs(rows).max(initial=0)) + max(map(abs, self.sums), default=0) < 1 << 62:
            return rows.astype(np.int64) * self.n - self.sums.astype(np.int64)
        return np.array([[int(x) * self.n for x in row] for row in rows], object) - self.sums

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(np.float64) @ self.directions.T / self.deviations


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has only finite entries that fit, and the length that most of them have (ties: the longer)."""
    fits = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float(LARGEST // STEP))
    good = vectors.filter(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, fits))
    lengths = good.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return good.filter(F.size(column) == (lengths.length if lengths else 0))


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """Components of usable vectors by falling variance.  Directions without any variance are left out."""
    products = _square(vectors.select(column).mapInArrow(_sum_products, "i int, j int, value decimal(38,0)"), object)
    if not len(products):
        return Whitening(0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, sums = int(products[0, 0]), products[0, 1:]
    scatter = products[1:, 1:] * n - np.outer(sums, sums)
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    sizes = np.array([r / (1 << FRACTION) for r in roots])
    total = int(np.trace(scatter))
    return Whitening(n, sums, eigenvectors(scatter, roots), np.sqrt(sizes), sizes / total if total else sizes)


def identity_error(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity, from a pass over all of them."""
    def products(batches):
        total = 0.0
        for batch in batches:
            rows = fitted.whiten(fitted.centred(batch.column(0)))
            rows = np.column_stack([np.ones(len(rows)), rows])
            total = total + rows.T @ rows
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                             names=["i", "j", "value"])

    if not len(fitted.deviations):
        return 0.0
    sums = _square(vectors.select(column).mapInArrow(products, "i int, j int, value double"), float) / fitted.n
    covariance = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", components: int = 32) -> DataFrame:
    """Whitened coordinates of every usable vector: one row per vector and component, components numbered from 1.

    Vectors that are null, empty, hold null or non-finite entries or entries beyond 2^44, or differ in length from most
    others are left out.  Other columns are ignored; repeated rows and ids count and return as often as they occur.
    `deviation` is the squared distance from the mean, times n squared, of the vectors' integers; it is null where it
    exceeds a long.  Without any variance, and for an empty table, there are no rows.
    """
    used = usable_vectors(vectors.select(id_column, column), column)
    fitted = fit_whitening(used, column, components)
    error = identity_error(used, fitted, column)
    k = len(fitted.deviations)

    def rows(batches):
        for batch in batches:
            for at in range(0, len(batch) if k else 0, 2000):
                part = batch.slice(at, 2000)
                centred = fitted.centred(part.column(1))
                wide = centred.dtype == object or len(fitted.sums) * int(np.abs(centred).max(initial=0)) ** 2 >= 1 << 63
                squares = ((centred.astype(object) if wide else centred) ** 2).sum(axis=1)
                squares = pa.array([int(s) if s < 1 << 63 else None for s in squares], pa.int64()) if wide else pa.array(squares)
                each = pa.array(np.repeat(np.arange(len(part)), k))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(part))),
                     squares.take(each), pa.array(fitted.whiten(centred).ravel()), pa.array(np.tile(fitted.explained, len(part)))],
                    names=["id", "component", "deviation", "whitened", "explained"])

    kind = used.schema[id_column].dataType.simpleString()
    out = used.mapInArrow(rows, f"id {kind}, component int, deviation long, whitened double, explained double")
    return out.select(F.col("id").alias(id_column), "component", F.lit(fitted.n).cast("long").alias("n"), "deviation",
                      "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened coordinates of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
