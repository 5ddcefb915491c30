"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors, as rows of a tall matrix, are brought into the form Q R
without ever moving them: each pass over the table adds up the Gram matrix of
the rows as they stand, takes its Cholesky factor on the driver, and lets the
next pass orthogonalise the rows by a triangular solve. A small shift of the
diagonal keeps the factor defined for nearly dependent columns; later passes
remove the error it brings. The product of all factors is R, and its singular
value decomposition gives the components: what the tasks send is bounded by the
square of the vectors' length, however many there are.

Defined results for odd rows: vectors that are NULL, hold NULL or non-finite
entries, or differ in length from the most common one are left out; repeated
rows count each time; directions without variance are no components; an empty
table gives an empty result; other columns come back as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 3
# Standard deviations below this share of the largest are rounding errors.
LEAST_SHARE = 1e-11


def usable_vectors(df: DataFrame, column: str) -> DataFrame:
    """The rows whose vector in ``column`` has finite entries only and the most common length (the longer of ties)."""
    vector = F.col(f"`{column}`")
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = df.where(vector.isNotNull() & finite)
    common = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == (common["length"] if common else 0))


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def _added_up(df: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over the batches of vectors: one array per task, added cell by cell on the executors."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(_matrix(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = df.select(F.col(f"`{column}`").cast("array<double>").alias("v")).mapInArrow(per_task, "cell long, value double")
    found = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return found["value"].to_numpy(dtype=np.float64)


def _orthogonalise(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    for factor in factors:
        rows = np.linalg.solve(factor.T, rows.T).T
    return rows


def _cholesky(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper factor of ``gram``, whose diagonal is shifted if asked for or if the factor needs it."""
    width = len(gram)
    shift = 11 * width * (width + 1) * np.finfo(float).eps * np.trace(gram) + np.finfo(float).tiny
    try:
        return np.linalg.cholesky(gram + shifted * shift * np.eye(width)).T
    except np.linalg.LinAlgError:
        return np.linalg.cholesky(gram + shift * np.eye(width)).T


@dataclass
class Whitening:
    """A fitted transformation; components are in order of falling variance."""

    n: int
    sums: np.ndarray  # per dimension, over the fitted vectors
    components: np.ndarray  # unit vectors, one per row
    variances: np.ndarray  # of the components
    explained: np.ndarray  # share of each component in the variance of all dimensions

    def apply(self, df: DataFrame, column: str, name: str = "whitened") -> DataFrame:
        """Add ``name``, the vector's coordinates along the components in standard deviations."""
        mean, scaled = self.sums / max(self.n, 1), self.components / np.sqrt(self.variances)[:, None]

        @F.pandas_udf("array<double>")
        def whiten(vectors):
            return type(vectors)(list((np.stack(vectors.to_numpy()).astype(np.float64) - mean) @ scaled.T)) if len(vectors) else vectors

        return df.withColumn(name, whiten(F.col(f"`{column}`").cast("array<double>")))


def covariance(df: DataFrame, column: str) -> np.ndarray:
    """The covariance matrix (divisor n) of usable vectors, centred before multiplying."""
    totals = _added_up(df, column, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    if not len(totals):
        return np.zeros((0, 0))
    mean = totals[:-1] / totals[-1]
    gram = _added_up(df, column, lambda rows: (rows - mean).T @ (rows - mean))
    return gram.reshape(len(mean), len(mean)) / totals[-1]


def fit_whitening(df: DataFrame, column: str, components: int) -> Whitening:
    """Fit the first ``components`` directions of the usable vectors in ``column``."""
    totals = _added_up(df, column, lambda rows: np.append(rows.sum(axis=0), len(rows)))
    if not len(totals):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    n, sums = int(totals[-1]), totals[:-1]
    width, mean = len(sums), sums / n
    factors: list[np.ndarray] = []
    r = np.eye(width)
    for _ in range(PASSES):
        def gram_part(rows: np.ndarray) -> np.ndarray:
            q = _orthogonalise(rows - mean, factors)
            return q.T @ q

        gram = _added_up(df, column, gram_part).reshape(width, width)
        factors = [*factors, factor := _cholesky((gram + gram.T) / 2, shifted=not factors)]
        r = factor @ r
    _, deviations, directions = np.linalg.svd(r)
    variances = deviations**2 / n
    kept = (deviations > LEAST_SHARE * (deviations[0] + np.abs(mean).max() * np.sqrt(n)))[:components].sum()
    return Whitening(n, sums, directions[:kept], variances[:kept], variances[:kept] / variances.sum())
