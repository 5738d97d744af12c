"""Whitens embeddings by the leading singular vectors of the centred table of vectors.

Golub-Kahan-Lanczos bidiagonalisation: starting from one direction v, the
products u = Xv and Xᵀu of the centred rows X take turns, each made orthogonal
to all before it.  What remains is a small bidiagonal matrix, whose singular
value decomposition gives the components and their deviations.

X is only ever read by Spark tasks.  As every u is X times a combination w of
the directions so far, tasks compute Xw and Xᵀ(Xw) in one reading and return
sums as long as one vector; inner products of the u follow from these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finsheets.llm.tables import read
from finsheets.store import stage

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
#: Vectors that are stored and multiplied together.
BLOCK_ROWS = 4096
#: Directions and components with less than this share of the largest singular value count as none.
NOTHING = 1e-10


def fixed_point(vector: Column, scale: int = SCALE, shift: int = SHIFT) -> Column:
    """``floor(scale * x) + shift`` of every entry, or null where the vector or an entry is missing or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale) + shift))


def _as_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), pa.concat_arrays([part.column(0)]))
            yield pa.RecordBatch.from_arrays([ids, pa.array([np.asarray(part.column(1).flatten()).tobytes()])],
                                             ["ids", "rows"])


def vector_blocks(vectors: DataFrame, id_col: str, vector: Column) -> tuple[DataFrame, int]:
    """``ids, rows``: blocks of the vectors (``vector``, whole numbers) that are not null, and their length.

    Vectors of another length than most lack entries, or have too many, and are left out.
    """
    kept = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("x")).where("x is not null")
    lengths = kept.groupBy(F.size("x").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    most = lengths.agg(F.max(F.struct("n", "length"))).first()[0]
    width = most.length if most else 0
    blocks = kept.where(F.size("x") == width).mapInArrow(_as_blocks, "ids array<long>, rows binary")
    return stage(vectors.sparkSession, blocks, "vectors"), width


class CentredRows:
    """The vectors as a matrix, of which tasks multiply blocks after taking off the mean."""

    def __init__(self, blocks: DataFrame, width: int):
        self.blocks, self.width = blocks, width
        totals = self._summed(lambda x: np.append(x.sum(axis=0), len(x)), width + 1, np.int64)
        self.sums, self.n = totals[:-1], int(totals[-1])
        self.mean = self.sums / max(self.n, 1)

    def _summed(self, of_block, length: int, number) -> np.ndarray:
        """The sum of ``of_block`` over all blocks; every task adds up its own first."""
        width = self.width

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(length, number)
            for batch in batches:
                for rows in batch.column(0):
                    total += of_block(np.frombuffer(rows.as_py(), np.int64).reshape(-1, width))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(total)], ["entry", "value"])

        kind = "long" if number is np.int64 else "double"
        found = (self.blocks.select("rows").mapInArrow(add, f"entry long, value {kind}")
                 .groupBy("entry").agg(F.sum("value").alias("value")).collect())
        out = np.zeros(length, number)
        for entry, value in found:
            out[entry] = value
        return out

    def squares(self) -> float:
        """The squared entries of the centred rows, summed up."""
        mean = self.mean
        return float(self._summed(lambda x: np.array([((x - mean) ** 2).sum()]), 1, np.float64)[0])

    def there_and_back(self, w: np.ndarray) -> np.ndarray:
        """Xᵀ(Xw) for the centred rows X and one or more columns w."""
        mean = self.mean

        def multiply(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ w)).ravel()
        return self._summed(multiply, w.size, np.float64).reshape(w.shape)


def _less(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``vector`` without its share in the orthonormal rows of ``basis``; twice, as the first leaves rounding errors."""
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector


def bidiagonalised(x: CentredRows, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal directions V (rows) and the bidiagonal B with XVᵀ = UB for orthonormal columns U.

    Where the directions reachable from the start are exhausted, as with few
    vectors or equal singular values, the next one is drawn anew.
    """
    draw, width = np.random.default_rng(seed), x.width
    v, w, q = (np.zeros((width, width)) for _ in range(3))
    b, largest = np.zeros((width, width)), 0.0
    left = np.zeros(width)
    for j in range(width):
        length = np.linalg.norm(left)
        if j and length > NOTHING * largest:
            b[j - 1, j] = length
        else:
            left = _less(draw.standard_normal(width), v[:j])
        v[j] = _less(left / np.linalg.norm(left), v[:j])
        v[j] /= np.linalg.norm(v[j])
        # u = Xw; q = Xᵀu, so that the product of an earlier u with Xw is that of its q with w.
        wj, qj = v[j], x.there_and_back(v[j])
        for _ in range(2):
            shares = q[:j] @ wj
            wj, qj = wj - w[:j].T @ shares, qj - q[:j].T @ shares
        b[j, j] = np.sqrt(max(0.0, wj @ qj))
        largest = max(largest, b[j, j])
        if b[j, j] > NOTHING * largest:
            w[j], q[j] = wj / b[j, j], qj / b[j, j]
            left = _less(q[j] - b[j, j] * v[j], v[:j + 1])
        else:
            b[j, j], left = 0.0, np.zeros(width)
    return v, b


@dataclass(frozen=True)
class Whitening:
    """Components (rows) with the variance along each, and what they were fitted on."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    #: Largest entry of the whitened vectors' covariance, less the identity.
    identity_error: float


def fit_whitening(x: CentredRows, n_components: int = COMPONENTS) -> Whitening:
    """The leading components of the centred rows; fewer where the vectors vary in fewer directions."""
    if not x.n or not x.width:
        return Whitening(x.n, x.sums, np.zeros((0, x.width)), np.zeros(0), 0.0, 0.0)
    v, b = bidiagonalised(x)
    _, deviations, directions = np.linalg.svd(b)
    kept = np.flatnonzero(deviations > NOTHING * max(deviations[0], 1.0))[:n_components]
    components, variances = directions[kept] @ v, deviations[kept] ** 2 / x.n
    scaled = components / np.sqrt(variances)[:, None]
    covariance = scaled @ x.there_and_back(scaled.T) / x.n if len(kept) else np.zeros((0, 0))
    error = float(np.abs(covariance - np.eye(len(kept))).max(initial=0.0))
    return Whitening(x.n, x.sums, components, variances, x.squares() / x.n, error)


def whiten(x: CentredRows, fitted: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of every vector.

    ``deviation`` is its exact squared distance from the mean times the squared
    number of vectors, and ``whitened`` holds one number per component.
    """
    n, sums, width = fitted.n, fitted.sums, x.width
    mean, scaled = x.mean, (fitted.components / np.sqrt(fitted.variances)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, rows in zip(batch.column(0), batch.column(1)):
                values = np.frombuffer(rows.as_py(), np.int64).reshape(-1, width)
                # Whole numbers of any size where 64 bits might not hold the sum.
                farthest = max(abs(n * int(v) - int(s)) for v, s in
                               [*zip(values.max(axis=0), sums), *zip(values.min(axis=0), sums)])
                exact = np.int64 if farthest ** 2 * width < 1 << 63 else object
                away = values.astype(exact) * n - sums.astype(exact)
                found = (values - mean) @ scaled
                offsets = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array((away * away).sum(axis=1).tolist(), pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))], ["vec_id", "deviation", "whitened"])
    return x.blocks.mapInArrow(project, "vec_id long, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                        n_components: int = COMPONENTS, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Vectors that are null, hold a null or non-finite entry or differ in length
    from most are left out.  Repeated rows count as often as they occur, and a
    vector without an id keeps a null one.  Without variance there are no rows.
    """
    x = CentredRows(*vector_blocks(vectors, id_col, fixed_point(F.col(vector_col), scale, shift)))
    fitted = fit_whitening(x, n_components)
    if not len(fitted.variances):
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                                        "whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(e / fitted.total_variance)) for e in fitted.variances])
    return (whiten(x, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened leading components of every vector of ``embeddings``."""
    return whitened_components(read(spark, folder, "embeddings"))
