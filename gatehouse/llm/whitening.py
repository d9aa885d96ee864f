"""Whitens embedding vectors: uncorrelated components of unit variance, largest first.

The components are eigenvectors of the vectors' covariance, found by the Jacobi-Davidson
method.  The covariance itself is never formed.  Spark multiplies it by a few vectors at a
time: every block of rows is centred, multiplied and multiplied back, and only sums of the
size of those few vectors reach the driver.  There, a subspace is searched for the best
approximations (Rayleigh-Ritz).  For each one that is not exact yet, some steps of MINRES
solve the correction equation, projected away from the approximation and from what is
found already, and the solution extends the subspace.  An eigenvector whose residual has
reached double precision is locked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import read_table
from gatehouse.sources.tables import ensure_checkpoint_dir

COMPONENTS = 8
BLOCK_ROWS = 4_096
INNER_STEPS = 8
#: Up to so many partitions are summed up on the driver, without a shuffle.
DIRECT_SUMS = 64
#: Residual, as a share of the largest eigenvalue, that counts as double precision.
PRECISION = 64 * np.finfo(float).eps
_TRIES = 200


class Whitening(NamedTuple):
    """What was fitted: the number and sums of the vectors, and their components as columns."""

    count: int
    sums: np.ndarray
    variance: float
    values: np.ndarray
    vectors: np.ndarray


def orthonormal(block: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Directions of ``block`` that none of the others has."""
    for _ in range(2):  # once more, for what rounding left
        for other in others:
            block = block - other @ (other.T @ block)
        sizes = np.linalg.norm(block, axis=0)
        block = block[:, sizes > 1e-300] / sizes[sizes > 1e-300]
        left, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, sizes > 1e-10]
    return block


def minres(multiply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column, by some steps of MINRES."""
    beta = np.linalg.norm(right, axis=0)
    tiny = np.finfo(float).tiny
    solution, old, new = np.zeros_like(right), np.zeros_like(right), right / np.maximum(beta, tiny)
    direction = older = np.zeros_like(right)
    rest, last = beta, np.zeros_like(beta)
    cosine, sine, old_cosine, old_sine = np.ones_like(beta), last, np.ones_like(beta), last
    for _ in range(steps):
        product = multiply(new)
        alpha = (new * product).sum(axis=0)
        product = product - alpha * new - last * old
        beta = np.linalg.norm(product, axis=0)
        # Rotate the new column of the tridiagonal matrix as the two before it.
        above, middle = old_sine * last, old_cosine * last
        middle, low = cosine * middle + sine * alpha, cosine * alpha - sine * middle
        size = np.maximum(np.hypot(low, beta), tiny)
        old_cosine, old_sine, cosine, sine = cosine, sine, low / size, beta / size
        older, direction = direction, (new - middle * direction - above * older) / size
        solution = solution + cosine * rest * direction
        rest = -sine * rest
        old, new, last = new, product / np.maximum(beta, tiny), beta
    return solution


def largest_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix that is only given by its products, and their vectors."""
    wanted = min(wanted, size)
    most = min(size, 6 * wanted)
    locked, values = np.empty((size, 0)), np.empty(0)
    basis = orthonormal(np.random.default_rng(1).standard_normal((size, min(size, 2 * wanted))))
    images = multiply(basis)
    for _ in range(_TRIES):
        inner = basis.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        left = wanted - len(values)
        best = basis[:, :left]
        residual = images[:, :left] - best * ritz[:left]
        residual -= locked @ (locked.T @ residual)
        scale = max([*values[:1], ritz[0], np.finfo(float).tiny])
        exact = np.linalg.norm(residual, axis=0) <= PRECISION * scale
        done = int(np.argmin(exact)) if not exact.all() else left
        locked, values = np.hstack([locked, best[:, :done]]), np.append(values, ritz[:done])
        if len(values) == wanted:
            return values, locked
        # With few directions left of many, go on with the best.
        basis, images = (x[:, done : done + (most // 2 if basis.shape[1] > most else size)] for x in (basis, images))
        best, residual, shift = best[:, done:], residual[:, done:], ritz[done:left]

        def project(x: np.ndarray, best: np.ndarray = best) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - best * (best * x).sum(axis=0)

        def shifted(x: np.ndarray, shift: np.ndarray = shift, project: Callable = project) -> np.ndarray:
            return project(multiply(x) - shift * x)

        more = orthonormal(project(minres(shifted, -project(residual), INNER_STEPS)), locked, basis)
        if not more.shape[1]:
            more = orthonormal(np.random.default_rng(len(values)).standard_normal((size, left)), locked, basis)
        basis, images = np.hstack([basis, more]), np.hstack([images, multiply(more)]) if more.shape[1] else images
    raise ArithmeticError("the eigenvectors did not reach double precision")


def is_whole(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` entries, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``vector`` has no missing, NULL, NaN or infinite entry.

    The longest vector of the table sets the number of entries; an empty table stays empty.
    """
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    return vectors.where(is_whole(F.col("vector"), size))


def total(parts: RDD) -> np.ndarray:
    """Sum of all arrays.

    Few partitions send their sums straight to the driver.  A fit takes many sums, and a
    shuffle in each of them would cost more than the products.
    """
    return parts.treeReduce(np.add, depth=1 if parts.getNumPartitions() <= DIRECT_SUMS else 2)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            block = _matrix(batch["vector"].slice(at, BLOCK_ROWS))
            yield pa.record_batch({"size": pa.array([len(block)], pa.int64()), "data": pa.array([block.tobytes()], pa.binary())})


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Find the largest components of the ``vector`` column (array<double>, as :func:`whole_vectors` leaves it).

    Rows count as often as they occur.  Components without variance are left out, so
    equal vectors have none.  None if there are no vectors.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    packed = vectors.select(F.col("vector").cast("array<double>")).coalesce(max(2, spark.sparkContext.defaultParallelism))
    stored = packed.mapInArrow(_pack, "size long, data binary").checkpoint()
    count = stored.agg(F.sum("size")).first()[0]
    if not count:
        return None
    blocks = stored.rdd.map(lambda r: np.frombuffer(r.data).reshape(r.size, -1)).persist(StorageLevel.MEMORY_AND_DISK)

    sums = total(blocks.map(lambda block: block.sum(axis=0)))
    middle = sums / count
    variance = float(total(blocks.map(lambda block: ((block - middle) ** 2).sum()))) / count

    def multiply(some: np.ndarray) -> np.ndarray:
        return total(blocks.map(lambda block: (centred := block - middle).T @ (centred @ some))) / count

    values, found = largest_eigenpairs(multiply, len(sums), components)
    blocks.unpersist()
    real = values > len(sums) * np.finfo(float).eps * max(variance, np.finfo(float).tiny)
    return Whitening(count, sums, variance, values[real], found[:, real])


def whitened(vector: Column, fit: Whitening) -> Column:
    """The components of a vector as an array of doubles, each of unit variance over the fitted vectors."""
    middle, scaled = fit.sums / fit.count, fit.vectors / np.sqrt(fit.values)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        found = (_matrix(vectors) - middle) @ scaled
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    return project(vector.cast("array<double>"))


def identity_error(rows: DataFrame, size: int) -> float:
    """Largest difference between the covariance of the ``whitened`` column and the identity."""
    values = [F.col("whitened")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = rows.agg(*[F.covar_pop(values[i], values[j]) for i, j in pairs]).first()
    return max([abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True)], default=0.0)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first components of every embedding, with its distance from the mean and the variance explained.

    Entries are taken as whole numbers, in steps of 1/1024 and moved by 100,000, so that
    sums over any number of rows are exact.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    table = read_table(spark, root, "embeddings").withColumn("vector", F.col("embedding").cast("array<double>"))
    rows = whole_vectors(table).select(F.col("vec_id").cast("long"), scaled.alias("x"))
    fit = fit_whitening(rows.select(F.col("x").alias("vector")))
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    sums = F.array(*[F.lit(int(s)) for s in fit.sums])
    squares = F.zip_with("x", sums, lambda x, s: (x * fit.count - s) * (x * fit.count - s))
    found = rows.select("vec_id", "x", whitened(F.col("x"), fit).alias("whitened"))
    error = identity_error(found, len(fit.values))
    explained = F.array(*[F.lit(float(v / fit.variance)) for v in fit.values])
    each = found.select("vec_id", F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"), F.posexplode("whitened"))
    return each.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(fit.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        explained[F.col("pos")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
