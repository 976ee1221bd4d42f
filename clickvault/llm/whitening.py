"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have mean 0, variance 1 and no correlation in their main directions, so
no direction of the embedding space drowns the others when vectors are compared.

The centred vectors, as rows of a tall matrix A, are factorised as Q R.  Every pass sums
the small Gram matrix of the rows over the cluster, takes its Cholesky factor and makes
the rows orthogonal to each other by a triangular solve; the first factor is shifted
away from singularity.  Two or three passes make Q orthogonal to rounding error, which a
single Gram matrix of badly conditioned embeddings would not.  The product of the factors
is R, and its singular value decomposition gives the directions (right singular vectors)
and their variances.  Rows are never stored in orthogonal form: each pass applies the
factors found so far.  Only matrices of the vectors' width reach the driver.

Vectors are used as whole numbers, floor(scale * x), and each distinct one counts once in
the fit, so repeated documents do not pull the directions.

Defined results: NULL vectors and those with NULL or non-finite components take no part;
components that a shorter vector lacks are 0; directions without variance are left out, so
fewer than two distinct vectors give no rows; a deviation beyond 64 bits is NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickvault.llm.columns import stored
from clickvault.llm.vector_search import SCALE, usable

COMPONENTS = 4
MAX_PASSES = 5
_ROWS = 4096
# Directions whose standard deviation is a smaller part of the largest one are rounding noise.
_NOISE = 1e-12


@dataclass
class Whitening:
    """Number of distinct vectors and their sums, and the directions (rows) with their variances, largest first."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of whole-number vectors along the directions, in standard deviations."""
        return (vectors - self.sums / self.n) @ self.directions.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> np.ma.MaskedArray:
        """Sum of (n * x - sum)**2 over the components, exact; masked where 64 bits do not hold it."""
        away = vectors * self.n - self.sums
        size = (away.astype(float) ** 2).sum(axis=1)
        return np.ma.array((away**2).sum(axis=1), mask=size > 9.2e18)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _gram(vectors: DataFrame, width: int, rows_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all ``vectors`` of r r^T, r being the row that ``rows_of`` makes of each."""

    def partial(batches):
        total = 0
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                rows = rows_of(_matrix(batch.column(0).slice(first, _ROWS), width))
                total = total + rows.T @ rows
        if np.ndim(total):
            places = [pa.array(p.ravel(), pa.int32()) for p in np.indices(total.shape)]
            yield pa.RecordBatch.from_arrays([*places, pa.array(total.ravel())], ["i", "j", "value"])

    cells = vectors.mapInArrow(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = cells.toPandas()
    gram = np.zeros((found.i.max() + 1,) * 2)
    gram[found.i, found.j] = found.value
    return (gram + gram.T) / 2


def _cholesky(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper factor R of a Gram matrix, R^T R = ``gram``, shifted as far as it takes to exist."""
    width = len(gram)
    shift = np.finfo(float).eps * width * max(np.trace(gram), np.finfo(float).tiny)
    tried = shift if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + tried * np.eye(width)).T
        except np.linalg.LinAlgError:
            tried = max(10 * tried, shift)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of distinct whole-number vectors of one width (column ``x``); None for fewer than two."""
    sums = vectors.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x"), F.count(F.lit(1))).collect()
    if not sums or sums[0][2] < 2:
        return None
    n, width = sums[0][2], len(sums)
    total = np.array([s[1] for s in sorted(sums)], np.int64)
    factor = np.eye(width)
    for number in range(MAX_PASSES):
        solved = factor

        def orthogonal(block: np.ndarray) -> np.ndarray:
            return np.linalg.solve(solved.T, (block - total / n).T).T

        gram = _gram(vectors, width, orthogonal)
        factor = _cholesky(gram, shifted=number == 0) @ factor
        if np.abs(gram - np.eye(width)).max() < 0.1:
            break
    _, sizes, directions = np.linalg.svd(factor)
    real = int((sizes[:components] > _NOISE * sizes[0]).sum())
    return Whitening(n, total, directions[:real], sizes[:real] ** 2 / n, float((sizes**2).sum() / n))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened fit vectors and the identity."""
    covariance = _gram(vectors, len(model.sums), model.apply) / model.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Components as floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", vector: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """One row per vector and component (from 1, the largest variance first).

    Columns: vec_id, component, n (distinct vectors), deviation (squared distance from the
    mean, times n squared), whitened, explained (the component's share of all variance) and
    identity_error of the fit.
    """
    given = F.col(f"`{vector}`")
    rows = stored(vectors.where(usable(given)).select(F.col(f"`{vec_id}`").alias("vec_id"), whole_numbers(given, scale).alias("x")))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), width - F.size("x"))))
    distinct = stored(rows.select("x").distinct())
    model = fit_whitening(distinct, components)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], schema)

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def project(x: pa.Array) -> pa.Array:
        block = _matrix(x, width)
        away, along = model.deviations(block), model.apply(block)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(along.ravel()), along.shape[1]).cast(pa.list_(pa.float64()))
        deviation = pa.array(away.data, pa.int64(), mask=np.ma.getmaskarray(away))
        return pa.StructArray.from_arrays([deviation, lists], ["deviation", "whitened"])

    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    placed = rows.select("vec_id", project("x").alias("p")).select(
        "vec_id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened")
    )
    return placed.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(identity_error(distinct, model)).alias("identity_error"),
    )
