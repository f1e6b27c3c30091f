"""Whitening of embeddings: projections on their main components, scaled to variance one.

Entries are rounded down to multiples of 1/256, so counts, sums and products
are exact integers whatever the order of the rows, and every run finds the same
components. Spark sums them over all rows; only the matrix of sums, whose size
is the embeddings' dimension squared, reaches the driver. Its characteristic
polynomial is again computed in tasks, a few primes in each.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.llm.exact_spectrum import (
    coefficient_bits, combine_residues, eigenvectors, largest_roots, polynomials_modulo, primes_below,
)
from logtide.llm.storage import staged
from logtide.session import table_path

SCALE = 256
COMPONENTS = 4
#: Large sums travel as digits in base 2**PART_BITS.
PART_BITS = 30
#: Entries that a task works on at a time, and primes.
ENTRIES = 1 << 19
PRIMES = 8


class Whitening(NamedTuple):
    """What was learned from ``n`` distinct vectors: their sums, and of each component its direction,
    its variance and that variance's share of the whole."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    explained: list[float]


def whole_entries(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the entries times 256 rounded down; without vectors that are null, empty or hold
    a null, infinite or undefined entry. Entries beyond the range of a long take its nearest end."""
    unusable = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    usable = vectors.filter((F.size(column) > 0) & ~F.exists(column, unusable))
    return usable.select("vec_id", F.transform(column, lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A batch in slices of bounded size, each with its vectors ``x`` as a matrix."""
    if len(batch):
        dimension = len(batch["x"][0])
        rows = max(1, ENTRIES // dimension)
        for start in range(0, len(batch), rows):
            part = batch.slice(start, rows)
            yield part, part["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x``, exact: as doubles while no sum can pass 2**53."""
    if int(np.abs(x.astype(float)).max()) ** 2 * len(x) < 1 << 53:
        return np.rint(x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object)
    return x.T.astype(object) @ x.astype(object)


def sums_of_products(vectors: DataFrame, dimension: int) -> tuple[int, list[int], np.ndarray]:
    """The number of vectors, their sums and the sums of the products of their entries."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension + 1, dimension + 1), object)
        for batch in batches:
            for _, x in blocks(batch):
                total[0, 0] += len(x)
                total[0, 1:] += x.astype(object).sum(0)
                total[1:, 1:] += products(x)
        cells = [(i, j, int(total[i, j])) for i in range(dimension + 1) for j in range(i, dimension + 1)]
        at, part = 0, 0
        while any(value for _, _, value in cells):
            ends = [value in (-1, 0) or value.bit_length() <= PART_BITS for _, _, value in cells]
            digits = [value if end else value & (1 << PART_BITS) - 1 for (_, _, value), end in zip(cells, ends)]
            yield pa.record_batch({
                "i": pa.array([i for i, _, _ in cells], pa.int32()), "j": pa.array([j for _, j, _ in cells], pa.int32()),
                "place": pa.array([at] * len(cells), pa.int32()), "digit": pa.array(digits, pa.int64()),
            })
            cells = [(i, j, 0 if end else value >> PART_BITS) for (i, j, value), end in zip(cells, ends)]
            at += 1

    parts = vectors.select("x").mapInArrow(add, "i int, j int, place int, digit long")
    total = np.zeros((dimension + 1, dimension + 1), object)
    for i, j, place, digit in parts.groupBy("i", "j", "place").agg(F.sum("digit")).collect():
        total[i, j] += digit << PART_BITS * place
        if i != j:
            total[j, i] = total[i, j]
    return total[0, 0], total[0, 1:].tolist(), total[1:, 1:]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The coefficients of ``det(t - matrix)``, constant term first, of a positive semidefinite integer matrix."""
    bits = coefficient_bits(len(matrix), int(matrix.trace()))
    primes = primes_below(1 << 31, bits // 30 + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PRIMES):
                part = batch["prime"].slice(start, PRIMES)
                found = polynomials_modulo(matrix, part.to_numpy())
                yield pa.record_batch({"prime": part, "residues": pa.array(list(found), pa.list_(pa.int64()))})

    tasks = min(spark.sparkContext.defaultParallelism, -(-len(primes) // PRIMES))
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks).mapInArrow(
        reduce, "prime long, residues array<long>"
    ).collect()
    return combine_residues(np.array([r.residues for r in rows], object), [r.prime for r in rows])


def learn_whitening(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """The first ``count`` components of distinct vectors ``x`` of one length, fewer where the rest have no variance.

    None if there is no vector.
    """
    first = vectors.select(F.size("x")).first()
    if first is None:
        return None
    n, sums, squares = sums_of_products(vectors, first[0])
    scatter = n * squares - np.outer(np.array(sums, object), np.array(sums, object))  # n * n * covariance
    trace = int(scatter.trace())
    if trace == 0:
        return Whitening(n, sums, np.zeros((0, len(sums))), [], [])
    polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
    roots = [r for r in largest_roots(polynomial, min(count, len(sums)), trace) if r > 0]
    return Whitening(
        n, sums, eigenvectors(scatter, roots), [float(r / (n * n)) for r in roots], [float(r / Fraction(trace)) for r in roots]
    )


def project(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` (``vec_id, x``) with ``deviation``, n² times the squared distance from the mean, and ``whitened``,
    an array with the projection on each component. A deviation of more than 38 digits is null."""
    schema = T.StructType([vectors.schema["vec_id"]]).add("deviation", T.DecimalType(38, 0)).add("whitened", T.ArrayType(T.DoubleType()))
    scaled = (model.components / np.sqrt(model.variances)[:, None]).T if model.variances else model.components.T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(model.sums, object)
        for batch in batches:
            for part, x in blocks(batch):
                largest = max(model.n * int(np.abs(x.astype(float)).max()), int(np.abs(sums).max())) * 2
                exact = np.int64 if largest**2 * x.shape[1] < 1 << 62 else object
                from_mean = model.n * x.astype(exact) - sums.astype(exact)
                squares = (from_mean * from_mean).sum(1).tolist()
                deviation = [Decimal(s) if s < 10**38 else None for s in squares]
                whitened = (from_mean / model.n).astype(float) @ scaled
                yield pa.record_batch(
                    [part["vec_id"], pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(whitened), pa.list_(pa.float64()))],
                    names=schema.names,
                )

    return vectors.select("vec_id", "x").mapInArrow(place, schema)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity matrix, at its worst entry."""
    pairs = [(i, j) for i in range(len(model.variances)) for j in range(i + 1)]
    if not pairs:
        return 0.0
    column = lambda i: F.col("whitened")[i]
    found = project(vectors, model).agg(*[F.covar_pop(column(i), column(j)) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(vectors: DataFrame, column: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """Every usable row of ``vectors`` on each of the ``count`` components with the most variance.

    The result has ``vec_id, component`` (from 1), ``n, deviation, whitened, explained`` and ``identity_error``.
    Components are learned from each distinct vector once, so copies don't
    weigh more. Null vectors and those with null, infinite or undefined entries
    are left out, and so are vectors of another length than most distinct ones
    (of the smaller length in a tie). Repeated rows all stay. Without variance
    there is no component, and the result is empty, as for an empty table.
    """
    usable = whole_entries(vectors, column)
    distinct = staged(usable.select(F.lit(None).cast("long").alias("vec_id"), "x").distinct(), "whitening")
    usual = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    one_length = F.size("x") == (usual["size"] if usual else 0)
    model = learn_whitening(distinct.filter(one_length), count) or Whitening(0, [], np.zeros((0, 0)), [], [])
    shares = F.array(*map(F.lit, model.explained)).cast("array<double>")
    error = identity_error(distinct.filter(one_length), model)
    return (
        project(usable.filter(one_length), model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
            F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All usable embeddings on their four main components."""
    whitened = whiten(spark.read.parquet(table_path(base_dir, "embeddings")))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
