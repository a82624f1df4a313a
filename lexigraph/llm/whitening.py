"""Whitens embeddings with principal components from an exact characteristic polynomial.

Vectors are put on an integer grid, so their scatter matrix is a matrix of
integers, summed exactly by all tasks.  Its characteristic polynomial is found
modulo many primes, one task taking some of them: each image is reduced to
Hessenberg form, from which the polynomial follows by a recurrence, and the
Chinese remainder theorem puts the integer coefficients together.  All roots of
such a polynomial are real, so the sign changes of its shifted coefficients count
the roots above any point exactly (Descartes), and bisection isolates each
eigenvalue to full precision, multiple ones included.  A component is the null
space of the matrix less its eigenvalue, found by inverse iteration.

The components come from each distinct grid vector once, so copies have no weight.
Only sums of the size of the matrix reach the driver.

Defined cases: vectors that are null, or hold null or non-finite entries, are left
out, and so are those whose length is not the commonest one (of equally common
lengths, the longest); directions without variance have no component; equal
eigenvalues have some orthonormal basis as their components; ids may be null or
repeated; without vectors there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.session import stage_table

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
# Bits to which an eigenvalue is isolated, relative to itself.
PRECISION = 64
# Primes reduced at a time by a task.
PRIMES = 16
# Digits that are multiplied exactly in double precision, and rows summed so.
LIMB, ROWS = 20, 4096


@dataclass
class Components:
    """n vectors with per-dimension sums, and their covariance's largest eigenvalues, unit eigenvectors (columns) and shares of the trace."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray


def on_grid(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """id, x: the usable vectors as integers floor(SCALE * c) + SHIFT."""
    given = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where("size(v) > 0")
    usable = given.where(F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    lengths = usable.groupBy(F.size("v").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    length = lengths.orderBy(F.desc("n"), F.desc("length")).limit(1).select("length").first()
    grid = F.transform("v", lambda c: F.floor(c * F.lit(float(SCALE))) + F.lit(SHIFT))
    return usable.where(F.size("v") == (length[0] if length else 0)).select("id", grid.alias("x"))


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(d: np.ndarray) -> np.ndarray:
    """The exact sum of d' d over the rows, as Python integers."""
    limbs = []
    while np.abs(d).max(initial=0) >= 1 << LIMB:
        limbs.append((d & ((1 << LIMB) - 1)).astype(np.float64))
        d = d >> LIMB
    limbs.append(d.astype(np.float64))
    total = np.zeros((d.shape[1], d.shape[1]), object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            for k in range(0, len(d), ROWS):
                total += (a[k : k + ROWS].T @ b[k : k + ROWS]).astype(np.int64).astype(object) << (LIMB * (i + j))
    return total


def scatter(vectors: DataFrame) -> tuple[int, list[int], list[list[int]]]:
    """n, the sums S of x, and n * sum((x - S/n)(x - S/n)'), all exact, for the rows (x)."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            if len(batch):
                d = _matrix(batch.column(0)) - SHIFT
                n, sums, products = n + len(d), sums + d.sum(0).astype(object), products + _products(d)
        if n:
            cells = [n, *sums, *products[np.triu_indices(len(sums))]]
            values = pa.array([Decimal(int(c)) for c in cells], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int32()), values], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(summed, "cell int, value decimal(38,0)").groupBy("cell").agg(F.sum("value").alias("value"))
    total = [int(v) for v in cells.orderBy("cell").toArrow()["value"].to_pylist()]
    if not total:
        return 0, [], []
    n, size = total[0], (isqrt(8 * len(total) + 1) - 3) // 2
    sums, upper = total[1 : size + 1], iter(total[size + 1 :])
    matrix = [[0] * size for _ in range(size)]
    for i in range(size):
        for j in range(i, size):
            # The sums of integers are exact, so centring them afterwards loses nothing.
            matrix[i][j] = matrix[j][i] = n * next(upper) - sums[i] * sums[j]
    return n, [s + n * SHIFT for s in sums], matrix


def _inverse(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """1 / a modulo each prime, by Fermat's theorem."""
    result, power, base = np.ones_like(a), p - 2, a % p
    while power.any():
        result = np.where(power & 1, result * base % p, result)
        base, power = base * base % p, power >> 1
    return result


def polynomials_modulo(h: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Coefficients, constant first, of det(x - h[i]) modulo p[i] for matrices of residues h; p below 2 ** 31."""
    count, size, _ = h.shape
    h, every, q = h.copy(), np.arange(count), p[:, None]
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(1)
        rows = h[every, pivot].copy()
        h[every, pivot], h[:, k + 1] = h[:, k + 1].copy(), rows
        columns = h[every, :, pivot].copy()
        h[every, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), columns
        factor = h[:, k + 2 :, k] * _inverse(h[:, k + 1, k], p)[:, None] % q
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, None, k + 1] % p[:, None, None]) % p[:, None, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None] % p[:, None, None]).sum(2)) % q
    found = np.zeros((count, size + 1, size + 1), np.int64)
    found[:, 0, 0] = 1
    for k in range(size):
        found[:, k + 1, 1:] = found[:, k, :-1]
        # Products of the entries below the diagonal, from row k upwards.
        below = np.ones((count, k + 1), np.int64)
        for i in range(k - 1, -1, -1):
            below[:, i] = below[:, i + 1] * h[:, i + 1, i] % p
        weights = h[:, : k + 1, k] * below % q
        found[:, k + 1] = (found[:, k + 1] - (weights[:, :, None] * found[:, : k + 1] % p[:, None, None]).sum(1)) % q
    return found[:, size]


def _primes(count: int) -> list[int]:
    """The largest primes below 2 ** 31, by the Miller-Rabin test, which is exact there for these bases."""

    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 3, 5, 7):
            x = pow(base, odd, n)
            if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
                return False
        return True

    found, n = [], (1 << 31) - 1
    while len(found) < count:
        if is_prime(n):
            found.append(n)
        n -= 2
    return found


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Integer coefficients, constant first, of a matrix without negative eigenvalues."""
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # No coefficient exceeds (1 + trace / size) ** size, as the eigenvalues' means bound their symmetric sums.
    bits = size * (trace // size + 2).bit_length() + 2
    primes = _primes(-(-bits // 30))
    shared = spark.sparkContext.broadcast(matrix)

    def images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = batch.column(0).to_numpy()
            for i in range(0, len(p), PRIMES):
                some = p[i : i + PRIMES]
                residues = np.array([[[a % q for a in row] for row in shared.value] for q in some.tolist()], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(polynomials_modulo(residues, some).tolist())], ["p", "c"])

    tasks = min(len(primes), max(1, spark.sparkContext.defaultParallelism))
    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    found = dealt.mapInArrow(images, "p long, c array<long>").collect()
    product = 1
    for p in primes:
        product *= p
    total = [0] * (size + 1)
    for row in found:
        others = product // row.p
        unit = others * pow(others, -1, row.p)
        total = [t + c * unit for t, c in zip(total, row.c)]
    residues = [t % product for t in total]
    return [r - product if r > product // 2 else r for r in residues]


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed x, for a polynomial whose roots are all real."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += x * c[k + 1]
    signs = [a > 0 for a in c if a]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The largest positive roots, multiple ones repeated, for a monic polynomial without negative or complex roots."""
    polynomial = polynomial[next(i for i, a in enumerate(polynomial) if a) :]
    size = len(polynomial) - 1
    if not size:
        return []

    def above(m: int, power: int, known: int | None) -> int:
        """Roots above m * 2**power; ``known`` is that number or one less."""
        shift = max(0, -power)
        scaled, x = [a << (shift * (size - k)) for k, a in enumerate(polynomial)], m << max(0, power)
        if known is None:
            return roots_above(scaled, x)
        value = 0
        for a in reversed(scaled):
            value = value * x + a
        # The value's sign tells whether the number is odd.
        return known + (value != 0 and (value < 0) != (known % 2 == 1))

    found: list[Fraction] = []
    # Intervals from low * 2**power, exclusive, to (low + 1) * 2**power, the highest
    # last, with the roots above both ends.  The sum of all roots bounds the largest.
    intervals = [(0, (-polynomial[-2]).bit_length(), size, 0)]
    while intervals and len(found) < count:
        low, power, above_low, above_high = intervals.pop()
        if above_low == above_high:
            continue
        if low.bit_length() > PRECISION:
            found += [Fraction(2 * low + 1) * Fraction(2) ** (power - 1)] * (above_low - above_high)
            continue
        middle = above(2 * low + 1, power - 1, above_high if above_low - above_high == 1 else None)
        intervals += [(2 * low, power - 1, above_low, middle), (2 * low + 1, power - 1, middle, above_high)]
    return found[:count]


def _long(value: int | Fraction) -> np.longdouble:
    high = float(value)
    return np.longdouble(high) + np.longdouble(float(value - Fraction(high)))


def null_vectors(matrix: list[list[int]], roots: list[Fraction]) -> np.ndarray:
    """Orthonormal columns v with matrix v = root v, in extended precision."""
    size, rng = len(matrix), np.random.default_rng(0)
    trace = sum(matrix[i][i] for i in range(size))
    base = np.array([[_long(Fraction(a, trace)) for a in row] for row in matrix])
    found = np.zeros((size, 0), np.longdouble)
    for root in roots:
        shifted = base.copy()
        shifted[np.diag_indices(size)] = [_long((matrix[i][i] - root) / trace) for i in range(size)]
        factors, order = _factored(shifted)
        v = rng.standard_normal(size).astype(np.longdouble)
        for _ in range(4):
            for _ in range(2):
                v = v - found @ (found.T @ v)
                v = v / np.sqrt(v @ v)
            v = _solved(factors, order, v)
        for _ in range(2):
            v = v - found @ (found.T @ v)
            v = v / np.sqrt(v @ v)
        found = np.column_stack((found, v))
    return found.astype(np.float64)


def _factored(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Triangular factors by elimination with row exchange; a pivot that vanishes becomes tiny."""
    a, order = a.copy(), np.arange(len(a))
    for k in range(len(a)):
        pivot = k + int(np.abs(a[k:, k]).argmax())
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if abs(a[k, k]) < np.finfo(np.longdouble).eps:
            a[k, k] = np.finfo(np.longdouble).eps
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
    return a, order


def _solved(a: np.ndarray, order: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = b[order].copy()
    for i in range(len(x)):
        x[i] -= a[i, :i] @ x[:i]
    for i in range(len(x) - 1, -1, -1):
        x[i] = (x[i] - a[i, i + 1 :] @ x[i + 1 :]) / a[i, i]
    return x


def components(vectors: DataFrame, count: int = COMPONENTS) -> Components:
    """Principal components of the grid vectors in column ``x``, each row counted once."""
    n, sums, matrix = scatter(vectors)
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    if not trace:
        return Components(n, sums, np.zeros(0), np.zeros((len(sums), 0)), np.zeros(0))
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), count)
    values = np.array([float(r / n**2) for r in roots])
    return Components(n, sums, values, null_vectors(matrix, roots), np.array([float(r / trace) for r in roots]))


def whitened(rows: DataFrame, model: Components) -> DataFrame:
    """``rows`` of (id, x) as id, deviation, whitened.

    deviation is the exact sum of (n * x - S) ** 2, null where it does not fit
    a long; whitened holds the coordinate on each component, of variance 1.
    """
    n, sums, axes = model.n, model.sums, model.vectors / np.sqrt(model.values)

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            largest = n * (int(np.abs(x).max()) + 1) + max(map(abs, sums))
            if largest**2 * len(sums) < 1 << 63:
                centred = n * x - np.array(sums, np.int64)
            else:
                centred = n * x.astype(object) - np.array(sums, object)
            squares = [s if s < 1 << 63 else None for s in map(int, (centred * centred).sum(1))]
            places = (centred.astype(np.float64) / n) @ axes
            ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * axes.shape[1])
            lists = pa.ListArray.from_arrays(ends, pa.array(places.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(squares, pa.int64()), lists], ["id", "deviation", "whitened"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "x").mapInArrow(coordinates, f"id {id_type}, deviation long, whitened array<double>")


def identity_error(vectors: DataFrame, model: Components) -> float:
    """Largest entry of the whitened vectors' covariance less the identity, measured over all of ``vectors``."""
    size = len(model.values)

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            z = _matrix(batch.column(0))
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])

    if not size:
        return 0.0
    # Whitened coordinates are centred, so their products need no correction.
    sums = whitened(vectors.select(F.lit(0).alias("id"), "x"), model).select("whitened").mapInArrow(multiplied, "cell int, value double")
    cells = sums.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow()["value"].to_numpy()
    return float(np.abs(cells.reshape(size, size) / model.n - np.eye(size)).max())


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: id, component, n, deviation, whitened, explained, identity_error."""
    grid = on_grid(rows, id_col, vector_col)
    fitted = stage_table(grid.select("x").distinct(), "distinct-vectors")
    model = components(fitted, count)
    error = identity_error(fitted, model)
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    each = whitened(grid, model).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
