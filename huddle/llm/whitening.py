"""Embedding whitening: principal components by spectral divide and conquer.

Spark sums the covariance of all vectors. Its size depends on the vectors' length
alone, so the driver splits it: the polar factor of the shifted covariance tells the
eigenvalues above the shift from those below, and gives a projector on either side.
Each side is a smaller problem of the same kind. The components are then broadcast,
and the vectors are whitened where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Vector entries c become the whole numbers floor(SCALE * c) + SHIFT, whose sums are exact.
SCALE, SHIFT = 1024, 100_000
# Larger whole numbers can't be told apart as doubles.
_LARGEST = 2.0**53
COMPONENTS = 8
# Components whose variance is a smaller share of the largest one's are noise of the arithmetic.
LEAST_VARIANCE = 1e-12
# Entries of the covariance in which two sides may still touch, as a share of its norm.
_TOLERANCE = 1e-14


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps on QR factors."""
    size = len(matrix)
    factor = matrix / np.abs(matrix).sum(1).max()
    # A lower bound on the singular values; a smaller one than needed costs a step or two.
    least = 1e-16
    for _ in range(30):
        square = least**2
        root = np.cbrt(4 * (1 - square) / square**2) if least < 1 else 0.0
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        following = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        change = np.abs(following - factor).max()
        factor = (following + following.T) / 2
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        if change < 1e-13 and least > 1 - 1e-10:
            break
    return factor


def _split(matrix: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the eigenvectors above a shift, and how many these are."""
    size, scale = len(matrix), np.abs(matrix).max()
    diagonal = np.sort(np.diag(matrix))
    spread = np.linalg.norm(matrix - np.eye(size) * diagonal.mean())
    if spread <= _TOLERANCE * size * scale:
        return None
    # The median first; others if it meets an eigenvalue or leaves one side empty.
    middle = size // 2
    shifts = [(diagonal[middle - 1] + diagonal[middle]) / 2, diagonal.mean()]
    shifts += [diagonal.mean() + share * spread for share in (0.05, -0.05, 0.13, -0.13, 0.29, -0.29, 0.53, -0.53)]
    best = None
    for shift in shifts:
        shifted = matrix - shift * np.eye(size)
        if not shifted.any():
            continue
        projector = (polar_factor(shifted) + np.eye(size)) / 2
        rank = int(round(np.trace(projector)))
        if not 0 < rank < size:
            continue
        # The columns that stand out most span the projector's range; a second pass cleans the basis.
        start = projector[:, np.argsort(-np.diag(projector))[:rank]]
        start = start + projector @ np.random.default_rng(size).normal(0, 0.1, (size, rank))
        basis, _ = np.linalg.qr(projector @ np.linalg.qr(start)[0], mode="complete")
        touching = np.abs(basis[:, :rank].T @ matrix @ basis[:, rank:]).max() / scale
        if best is None or touching < best[0]:
            best = touching, basis, rank
        if touching <= _TOLERANCE * size:
            break
    return None if best is None else best[1:]


def spectral_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    values, vectors = np.zeros(len(matrix)), np.zeros_like(matrix)
    done = 0
    open_blocks = [np.eye(len(matrix))]
    while open_blocks:
        basis = open_blocks.pop()
        inner = basis.T @ matrix @ basis
        inner = (inner + inner.T) / 2
        parts = _split(inner) if len(inner) > 1 else None
        if parts is None:
            # One vector, or a subspace on which the matrix only scales: any basis serves.
            values[done : done + len(inner)], vectors[:, done : done + len(inner)] = np.diag(inner), basis
            done += len(inner)
        else:
            turned, rank = parts
            open_blocks += [basis @ turned[:, rank:], basis @ turned[:, :rank]]
    order = np.argsort(-values, kind="stable")
    return _polished(matrix, vectors[:, order])


def _polished(matrix: np.ndarray, vectors: np.ndarray, steps: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Remove what rounding left of each eigenvector in the others, to first order."""
    for _ in range(steps):
        vectors, _ = np.linalg.qr(vectors)
        inner = vectors.T @ matrix @ vectors
        values = np.diag(inner)
        gap = values[None, :] - values[:, None]
        # Vectors of equal eigenvalues may be any basis of their subspace.
        apart = np.abs(gap) > 1e-8 * np.abs(values).max()
        vectors = vectors + vectors @ np.where(apart, inner / np.where(apart, gap, 1), 0)
    vectors, _ = np.linalg.qr(vectors)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """Where the vectors lie (``count`` and whole-number ``sums``) and their components, by falling variance."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def whole_numbers(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of a list column, and their entries as whole numbers, one row each.

    Without a ``size`` the first usable vector sets it.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE) + SHIFT
    usable = np.concatenate([[0], np.cumsum(~(np.abs(values) < _LARGEST))])
    ends = np.cumsum(lengths)
    good = np.flatnonzero((lengths > 0) & (usable[ends] == usable[ends - lengths]))
    if size is None:
        size = int(lengths[good[0]]) if len(good) else 0
    good = good[lengths[good] == size]
    return good, values[(ends - lengths)[good, None] + np.arange(size)].astype(np.int64)


def _totals(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Number and per-dimension sums of the vectors of the most common length (the longest of equals)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            lengths = pc.fill_null(pc.list_value_length(batch.column(0)), 0)
            for size in pc.unique(lengths).to_pylist():
                places, x = whole_numbers(batch.column(0), size)
                if size and len(places):
                    count, sums = found.get(size, (0, np.zeros(size, np.int64)))
                    found[size] = count + len(places), sums + x.sum(0)
        for size, (count, sums) in found.items():
            columns = [np.full(size, size), np.arange(size), np.full(size, count), sums]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["size", "place", "count", "total"])

    sums = vectors.select(column).mapInArrow(add, "size long, place long, count long, total long")
    sums = sums.groupBy("size", "place").agg(F.sum("count").alias("count"), F.sum("total").alias("total")).checkpoint()
    chosen = sums.where("place = 0").orderBy(F.desc("count"), F.desc("size")).first()
    if chosen is None:
        return 0, np.zeros(0, np.int64)
    rows = sums.where(F.col("size") == chosen["size"]).orderBy("place").collect()
    return chosen["count"], np.array([row["total"] for row in rows], np.int64)


def _covariance(vectors: DataFrame, column: str, count: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of the whole-number vectors, each centred before it is multiplied."""
    size = len(sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            centred = whole_numbers(batch.column(0), size)[1] - sums / count
            products += centred.T @ centred
        row, other = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(other), pa.array(products[row, other])], ["row", "other", "product"])

    products = vectors.select(column).mapInArrow(add, "row long, other long, product double")
    found = products.groupBy("row", "other").agg(F.sum("product").alias("product")).toPandas()
    matrix = np.zeros((size, size))
    matrix[found["row"], found["other"]] = matrix[found["other"], found["row"]] = found["product"] / count
    return matrix


def fit_whitening(vectors: DataFrame, column: str = "embedding") -> Whitening:
    """Fit components to all usable vectors of ``column``.

    Vectors that are null or empty, or that hold null, non-finite or huge entries, don't count,
    nor do those of another length than most have. Without vectors there are no components.
    """
    count, sums = _totals(vectors, column)
    if not count:
        return Whitening(0, sums, np.zeros(0), np.zeros((0, 0)), 0.0)
    matrix = _covariance(vectors, column, count, sums)
    variances, components = spectral_components(matrix)
    real = variances > LEAST_VARIANCE * max(variances[0], 0)
    return Whitening(count, sums, variances[real], components[:, real], float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """``key``, ``deviation`` and the ``whitened`` coordinates of every vector that the model can place.

    ``whitened`` holds the distance from the mean along the first ``components``, in standard
    deviations. ``deviation`` is the exact squared distance of the vector's multiple by the number of
    vectors from their sum, null where it exceeds a long. Repeated rows are whitened each.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(model)
    size, width = len(model.sums), min(components, len(model.variances))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        axes = model.components[:, :width] / np.sqrt(model.variances[:width])
        for batch in batches:
            places, x = whole_numbers(batch.column(1), size)
            if not width or not len(places):
                continue
            found = (x - model.sums / model.count) @ axes
            # Python's whole numbers where 64 bits might not hold the sum.
            wide = float(np.abs(x).max() + 1) * model.count > 2.0**62 or (((x - model.sums / model.count) * model.count) ** 2).sum(1).max() > 2.0**62
            apart = (x.astype(object) if wide else x) * model.count - model.sums
            apart = [None if d >= 2**63 else int(d) for d in (apart * apart).sum(1)]
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, width, dtype=np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)), pa.array(apart, pa.int64()), lists], [key, "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(place, f"`{key}` {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, width: int) -> float:
    """Largest difference between the covariance of stored ``whitened`` coordinates and the identity."""
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    found = whitened.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"{i}_{j}") for i, j in pairs]).first()
    return max((abs((value or 0.0) - (i == j)) for value, (i, j) in zip(found, pairs, strict=True)), default=0.0)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding of a data folder along its first components, one row each, with the fit's measures."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = fit_whitening(vectors)
    found = whiten(vectors, model).checkpoint()
    explained = (model.variances[:COMPONENTS] / (model.total_variance or 1.0)).tolist()
    error = identity_error(found, len(explained))
    shares = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("place")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )
