"""Whitening of embeddings with an exact covariance.

Entries become whole numbers. Each dimension's numbers are stored as bit planes
across rows, 64 rows to a word, so that a cross-product of two dimensions is a
sum of popcounts of ANDed planes, weighted by the planes' powers of two. The
sums are exact whatever the number and order of rows; rounding starts only after
the means are taken out.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64
ORIGIN = 1_000_000
# Larger entries count as this; it keeps sums over 10^11 rows within 38 digits.
LARGEST = float(1 << 44)


def whole_numbers(vectors: pa.Array, size: int) -> np.ndarray:
    """A row of numbers for each vector: ``floor(64 * entry) + 1000000``."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    return np.floor(np.clip(values * STEPS, -LARGEST, LARGEST)).astype(np.int64) + ORIGIN


def cross_products(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of each column and of the products of each two columns, as Python integers."""
    rows, size = numbers.shape
    low = numbers.min(axis=0)
    shifted = numbers - low
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((-(-rows // 64) * 64, size), np.int64)
    padded[:rows] = shifted
    planes = np.stack([np.packbits((padded >> b) & 1 == 1, axis=0) for b in range(bits)], axis=1)
    planes = np.ascontiguousarray(planes.transpose(2, 1, 0)).reshape(size * bits, -1).view(np.uint64)
    counts = np.zeros((size * bits, size * bits), np.int64)
    for i, plane in enumerate(planes):
        counts[i, i:] = counts[i:, i] = np.bitwise_count(plane & planes[i:]).sum(axis=1)
    kind = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    powers = np.array([1 << b for b in range(bits)], kind)
    weighted = counts.reshape(size, bits, size, bits).astype(kind)
    products = np.tensordot(np.tensordot(weighted, powers, (3, 0)), powers, (1, 0)).astype(object)
    sums = (np.diagonal(counts).reshape(size, bits).astype(kind) @ powers).astype(object)
    low = low.astype(object)
    return sums + rows * low, products + np.outer(sums, low) + np.outer(low, sums) + rows * np.outer(low, low)


@dataclass
class Whitening:
    """What turns vectors into uncorrelated components of variance one, most important first.

    ``sums`` are the exact column sums over the ``rows`` fitted. ``directions``
    has a column for each component, already divided by its deviation; a
    component without variance has none and gives NaN. ``error`` is the largest
    entry by which the components' covariance differs from the identity.
    """

    size: int
    rows: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    error: float

    @classmethod
    def fit(cls, rows: int, sums: np.ndarray, products: np.ndarray, components: int) -> Whitening:
        centred = rows * products - np.outer(sums, sums)
        covariance = (centred / (rows * rows)).astype(float)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
        total = np.trace(covariance)
        real = values > max(total, 1e-300) * len(sums) * np.finfo(float).eps
        directions = vectors / np.sqrt(np.where(real, values, np.nan))
        kept = directions[:, real]
        error = np.abs(kept.T @ covariance @ kept - np.eye(kept.shape[1])).max(initial=0)
        return cls(len(sums), rows, sums, directions, np.where(real, values, 0) / (total or 1), float(error))


def usable_vectors(vectors: DataFrame, column: str, size: int | None = None) -> DataFrame:
    """Rows whose vector is there, not empty, and has only finite entries; of ``size`` entries if given."""
    entries = F.col(column)
    finite = F.forall(entries, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.coalesce((F.size(entries) == size if size else F.size(entries) > 0) & finite, F.lit(False)))


def fit_whitening(vectors: DataFrame, components: int = 32, column: str = "embedding") -> Whitening | None:
    """Fit on all usable vectors of the most common length; None if there is no usable vector.

    Tasks send one number for each pair of dimensions, whatever their rows.
    """
    lengths = usable_vectors(vectors, column).groupBy(F.size(column).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size = common["size"]

    def scatter(batches):
        rows, sums, products = 0, np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            if batch.num_rows:
                numbers = whole_numbers(batch.column(0), size)
                rows += len(numbers)
                more, crossed = cross_products(numbers)
                sums, products = sums + more, products + crossed
        first, second = np.triu_indices(size)
        total = [Decimal(v) for v in (rows, *sums, *products[first, second])]
        left, right = [-1, *[-1] * size, *first.tolist()], [-1, *range(size), *second.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int32()), pa.array(right, pa.int32()), pa.array(total, pa.decimal128(38, 0))], names=["i", "j", "total"])

    parts = usable_vectors(vectors, column, size).select(column).mapInArrow(scatter, "i int, j int, total decimal(38,0)")
    found = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).toArrow().to_pydict()
    table = {(i, j): int(v) for i, j, v in zip(found["i"], found["j"], found["total"])}
    sums = np.array([table[-1, j] for j in range(size)], object)
    products = np.array([[table[min(i, j), max(i, j)] for j in range(size)] for i in range(size)], object)
    return Whitening.fit(table[-1, -1], sums, products, components)


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(key, deviation, whitened) of every usable vector of the fitted length.

    ``deviation`` is the squared distance to the mean times ``rows`` squared, an
    exact whole number; ``whitened`` has a value for each component.
    """
    kind = vectors.schema[key].dataType.simpleString()
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def project(batches):
        own = shared.value
        for batch in batches:
            numbers, sums = whole_numbers(batch.column(1), own.size) - ORIGIN, own.sums - own.rows * ORIGIN
            # Squares and their sum fit in 64 bits, or are taken as Python integers.
            reach = int(np.abs(numbers).max(initial=0)) * own.rows + max(map(abs, sums))
            exact = np.int64 if reach * reach * own.size < 1 << 63 else object
            apart = own.rows * numbers.astype(exact) - sums.astype(exact)
            deviation = pa.array([Decimal(int(v)) for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
            values = (apart / own.rows).astype(float) @ own.directions
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists], names=["key", "deviation", "whitened"])

    rows = usable_vectors(vectors, column, model.size).select(key, column)
    return rows.mapInArrow(project, f"key {kind}, deviation decimal(38,0), whitened array<double>").withColumnRenamed("key", key)


def component_rows(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``whiten`` with a row for each vector and component, beside the model's own figures.

    No row without a model. A component without variance has a null value.
    """
    model = model or Whitening(-1, 0, np.zeros(1, object), np.zeros((1, 0)), np.zeros(0), 0.0)
    share = F.array(*[F.lit(float(v)) for v in model.explained]).cast("array<double>")
    rows = whiten(vectors, model, key, column).select(key, "deviation", F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        key,
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        F.nanvl("value", F.lit(None).cast("double")).alias("whitened"),
        F.get(share, F.col("place")).alias("explained"),
        F.lit(model.error).alias("identity_error"),
    )
