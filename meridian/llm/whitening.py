"""Whitening of embeddings by principal components, exact up to the final projection.

Entries are put on an integer grid, so the scatter matrix of all vectors is a matrix of integers.
Its characteristic polynomial is found exactly: by Hessenberg reduction modulo many primes, one
task each, joined by Chinese remaindering. The polynomial has only real roots, so sign changes
count exactly how many lie above a number; bisection isolates them to ``ROOT_BITS`` binary
places. The components span the null spaces, by inverse iteration in integers of that precision.

The vectors are read twice: once for their sums of products, once to project them. What the
first pass brings to the driver has the size of the scatter matrix, whatever the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.common import pin

GRID = 64  # grid steps per unit
ROOT_BITS = 80
# Vectors multiplied at once. With limbs of 20 bits their sums of products stay exact in doubles.
ROWS = 8192
LIMB = 20
WORK_BITS = 128  # precision of the components before they are rounded


@dataclass(frozen=True)
class Components:
    """Principal components by falling variance, with the moments that they come from."""

    width: int
    count: int
    sums: list[int]
    vectors: np.ndarray  # a column each
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


# --------------------------------------------------------------------------- moments


def usable(vector: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite and small enough for the grid."""
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < 2.0**56, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & fits, F.lit(False))


def exact_products(rows: np.ndarray) -> dict[int, np.ndarray]:
    """The product of a tall integer matrix's transpose with itself, as summands by power of two."""
    sign, left, limbs = np.sign(rows), np.abs(rows), []
    while left.any():
        limbs.append((sign * (left & ((1 << LIMB) - 1))).astype(np.float64))
        left >>= LIMB
    total: dict[int, np.ndarray] = {}
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total[LIMB * (i + j)] = total.get(LIMB * (i + j), 0) + (a.T @ b).astype(np.int64)
    return total


def _grid_rows(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, entries in whole grid steps) for runs of vectors of one length."""
    for first in range(0, len(vectors), ROWS):
        part = vectors.slice(first, ROWS)
        entries = part.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        yield first, np.floor(entries * GRID).astype(np.int64).reshape(len(part), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        lengths = batch.column(0).value_lengths().to_numpy(zero_copy_only=False)
        for width in np.unique(lengths).tolist():
            for _, rows in _grid_rows(batch.column(0).filter(pa.array(lengths == width))):
                rows = np.hstack([np.ones((len(rows), 1), np.int64), rows])
                for shift, product in exact_products(rows).items():
                    sums[width, shift] = sums.get((width, shift), 0) + product.astype(object)
    for (width, shift), product in sums.items():
        i, j = np.triu_indices(width + 1)
        keys = [np.full(len(i), width), np.full(len(i), shift), i, j]
        values = pa.array([Decimal(v) for v in product[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([*[pa.array(k.astype(np.int32)) for k in keys], values], names=["width", "shift", "i", "j", "value"])


def scatter_matrix(vectors: DataFrame) -> tuple[int, list[int], np.ndarray] | None:
    """(n, sums, scatter) over the usable vectors of the most common length, None if there are none.

    The scatter is n² times the covariance. All numbers are exact.
    """
    parts = vectors.mapInArrow(_moments, "width int, shift int, i int, j int, value decimal(38,0)")
    parts = pin(parts.groupBy("width", "shift", "i", "j").agg(F.sum("value").alias("value")))
    count = parts.where("i = 0 AND j = 0 AND shift = 0").orderBy(F.desc("value"), F.desc("width")).first()
    if count is None:
        return None
    full = np.zeros((count.width + 1, count.width + 1), object)
    for row in parts.where(F.col("width") == count.width).toLocalIterator():
        full[row.i, row.j] += int(row.value) << row.shift
    full = full + np.triu(full, 1).T
    n, sums = full[0, 0], full[0, 1:]
    return n, sums.tolist(), n * full[1:, 1:] - np.outer(sums, sums)


# --------------------------------------------------------------------------- characteristic polynomial


def _is_prime(n: int) -> bool:
    odd = (n - 1) // ((n - 1) & (1 - n))
    for base in (2, 3, 5, 7):  # these decide every number below 3 billion
        power, x = odd, pow(base, odd, n)
        while power != n - 1 and x not in (1, n - 1):
            x, power = x * x % n, power * 2
        if x != n - 1 and power % 2 == 0:
            return False
    return True


def _primes(product: int) -> list[int]:
    """The largest primes below 2^31, as many as multiply to more than ``product``."""
    found, p = [], (1 << 31) + 1
    while product:
        p -= 2
        if _is_prime(p):
            found.append(p)
            product //= p
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """det(xI - matrix) modulo a prime below 2^31, by Hessenberg reduction; lowest power first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        swap = [k + 1, k + 1 + int(below[0])]
        h[swap] = h[swap[::-1]]
        h[:, swap] = h[:, swap[::-1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    # Polynomials of the leading parts, each from those before it.
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[: k + 1] % p).sum(axis=0)) % p
    return leading[size].tolist()


def _each(spark: SparkSession, items: list[int], work: Callable[[int], list]) -> list[list[str]]:
    """``work`` of every item, each in a task of its own; numbers travel as text, since they may be long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.column(0).to_pylist():
                found = [str(v) for v in work(items[place])]
                yield pa.RecordBatch.from_arrays([pa.array([place]), pa.array([found])], names=["place", "found"])

    found = spark.range(0, len(items), 1, len(items)).mapInArrow(run, "place long, found array<string>")
    return [row.found for row in sorted(found.collect(), key=lambda row: row.place)]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """det(xI - matrix) of a scatter matrix of integers, exactly; lowest power first."""
    size, trace = len(matrix), int(matrix.trace())
    # The roots are not negative, so the coefficients add up to at most (1 + trace / size) ^ size.
    primes = _primes(2 * (2 + trace // size) ** size)
    groups = [primes[i::64] for i in range(min(64, len(primes)))]
    residues: dict[int, list[str]] = {}
    found = _each(spark, groups, lambda group: [v for p in group for v in polynomial_modulo(matrix, p)])
    for group, values in zip(groups, found, strict=True):
        for i, p in enumerate(group):
            residues[p] = values[i * (size + 1) : (i + 1) * (size + 1)]
    product = math.prod(primes)
    shares = {p: product // p * pow(product // p % p, -1, p) for p in primes}
    joined = [sum(int(residues[p][k]) * shares[p] for p in primes) % product for k in range(size + 1)]
    return [c - product if 2 * c > product else c for c in joined]


# --------------------------------------------------------------------------- roots


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots of a polynomial with only real roots (highest power first) are greater than ``x``."""
    moved = list(polynomial)
    for end in range(len(moved), 1, -1):
        for k in range(1, end):
            moved[k] += x * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(polynomial: list[int], x: int) -> int:
    value = 0
    for c in polynomial:
        value = value * x + c
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], wanted: int) -> list[tuple[int, int]]:
    """(root, how often) of the largest positive roots, at least ``wanted`` in all if there are so many.

    Takes coefficients from the lowest power on, all roots real and none negative. Roots are in
    units of 2^-``ROOT_BITS``, rounded up; roots that agree in all these places count as one.
    """
    zeros = next(k for k, c in enumerate(polynomial) if c)
    scaled = [c << ROOT_BITS * k for k, c in enumerate(reversed(polynomial[zeros:]))]
    top = -scaled[1] if len(scaled) > 1 else 0  # the sum of all roots
    found, parts = [], [(0, top, len(scaled) - 1, 0)]
    while parts and sum(often for _, often in found) < wanted:
        low, high, above_low, above_high = parts.pop()
        inside = above_low - above_high  # roots in (low, high]
        if not inside:
            continue
        if inside == 1:
            while high - low > 1:
                middle = (low + high) // 2
                at_high, at_middle = _sign(scaled, high), _sign(scaled, middle)
                if at_high == 0:
                    break
                low, high = (low, middle) if at_middle in (0, at_high) else (middle, high)
        if inside == 1 or high - low == 1:
            found.append((high, inside))
            continue
        middle = (low + high) // 2
        above = roots_above(scaled, middle)
        parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


# --------------------------------------------------------------------------- components


def null_space(matrix: np.ndarray, root: int, often: int) -> np.ndarray:
    """Orthonormal vectors, one per column, that ``matrix`` stretches by ``root``; in units of 2^-``WORK_BITS``."""
    size = len(matrix)
    start = np.random.default_rng(1).integers(1, 1 << 30, (size, often)).astype(object)
    a = np.hstack([(matrix << ROOT_BITS) - root * np.identity(size, int).astype(object), start << ROOT_BITS])
    for k in range(size):
        best = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, best]] = a[[best, k]]
        a[k, k] = a[k, k] or 1
        a[k + 1 :] -= a[k + 1 :, k : k + 1] * a[k] // a[k, k]
    found = np.zeros((size, often), object)
    for k in range(size - 1, -1, -1):
        found[k] = ((a[k, size:] << WORK_BITS) - a[k, k + 1 : size] @ found[k + 1 :]) // a[k, k]
    for i in range(often):
        v = found[:, i]
        for j in range(i):
            v = v - ((v @ found[:, j]) * found[:, j] >> 2 * WORK_BITS)
        v = v * (1 if max(v, key=abs) > 0 else -1)
        found[:, i] = (v << WORK_BITS) // max(math.isqrt(v @ v), 1)
    return found


def principal_components(vectors: DataFrame, most: int) -> Components | None:
    """The first ``most`` components with a positive variance, None if no vector is usable."""
    moments = scatter_matrix(vectors)
    if moments is None:
        return None
    n, sums, scatter = moments
    spark, size = vectors.sparkSession, len(sums)
    roots = largest_roots(characteristic_polynomial(spark, scatter), most) if scatter.any() else []
    found = _each(spark, roots, lambda root: null_space(scatter, *root).T.ravel().tolist()) if roots else []
    columns = np.array([int(v) / (1 << WORK_BITS) for part in found for v in part]).reshape(-1, size).T[:, :most]
    values = [root for root, often in roots for _ in range(often)][:most]
    variances = np.array([root / (n * n << ROOT_BITS) for root in values])
    covariance = (scatter / (n * n)).astype(np.float64)
    whitened = columns.T @ covariance @ columns / np.sqrt(np.outer(variances, variances))
    error = float(np.abs(whitened - np.identity(len(values))).max()) if values else 0.0
    explained = np.array([root / (int(scatter.trace()) << ROOT_BITS) for root in values])
    return Components(size, n, sums, columns, variances, explained, error)


def _projected(found: Components) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    scaled = found.vectors / np.sqrt(found.variances)
    most = len(found.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in _grid_rows(batch.column(1)):
                largest = int(np.abs(rows).max()) * found.count + max(abs(s) for s in found.sums)
                exact = np.int64 if found.width * largest * largest < 1 << 63 else object
                centred = rows.astype(exact) * found.count - np.array(found.sums, exact)
                squares = (centred * centred).sum(axis=1)
                if exact is object:
                    squares = [Decimal(v) if v < 10**38 else None for v in squares]
                each = np.repeat(np.arange(len(rows)), most)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(rows)).take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, most + 1, dtype=np.int32), len(rows))),
                        pa.array(squares).cast(pa.decimal128(38, 0)).take(pa.array(each)),
                        pa.array(((centred / found.count).astype(np.float64) @ scaled).ravel()),
                        pa.array(np.tile(found.explained, len(rows))),
                    ],
                    names=["vec_id", "component", "deviation", "whitened", "explained"],
                )

    return run


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """The vectors of ``embeddings`` (vec_id, embedding) in whitened coordinates, a row per vector and component.

    ``n`` is the number of vectors, ``deviation`` the sum over all entries of the squared
    difference of n times the entry and the entries' sum (null from 38 digits on), ``whitened``
    the coordinate, ``explained`` the component's share of the variance, and ``identity_error``
    how far the covariance of the coordinates is from the identity at most.

    Left out are vectors that are null or empty, hold a null, infinite or huge entry (2^56 and
    more), or differ in length from most. Components without variance have no coordinates, so
    an empty table, or one of equal vectors, gives no rows. Repeated rows all count.
    """
    rows = embeddings.select("vec_id", "embedding").where(usable(F.col("embedding")))
    found = principal_components(rows.select("embedding"), components)
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, deviation decimal(38,0), whitened double, explained double"
    if found is None or not len(found.variances):
        projected = embeddings.sparkSession.createDataFrame([], schema)
    else:
        projected = rows.where(F.size("embedding") == found.width).mapInArrow(_projected(found), schema)
    return projected.select(
        "vec_id",
        "component",
        F.lit(found.count if found else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        "explained",
        F.lit(found.identity_error if found else 0.0).alias("identity_error"),
    )
