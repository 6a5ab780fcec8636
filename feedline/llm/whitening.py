"""Whitening of embeddings by shifted Cholesky QR.

Whitened vectors have uncorrelated entries of variance one.  The covariance
of the centred rows ``X`` is never decomposed itself, because squaring ``X``
loses its small directions.  Instead ``X`` is factored as ``Q R``:

1. a pass over the rows sums up their Gram matrix;
2. its Cholesky factor, taken with a small shift on the diagonal so that it
   always exists, makes the rows nearly orthogonal by a triangular solve;
3. further passes repeat this on the solved rows until nothing is left to do.

The product of the factors is ``R``; its singular values and vectors are
those of ``X``.  Rows stay where they are: a pass moves one small matrix per
partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.vectors import matrix

#: A squared length of an orthogonalised direction above SETTLED is near one, and one below GONE is rounding noise.
SETTLED, GONE = 0.1, 1e-10
PASSES = 6
#: Part of the largest deviation below which a direction does not vary: double precision cannot tell it from zero.
FLAT = 1e-13


@dataclass(frozen=True)
class Whitening:
    """Components (rows, by falling variance) of ``n`` vectors with the exact sums ``sums``."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean; whole parts are taken off as integers first, so large means cost no digits."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (vectors - whole) - rest

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """Exact ``sum((n * vector - sums) ** 2)`` of every vector."""
        whole = np.array([s // self.n for s in self.sums], np.int64)
        away, rest = vectors - whole, np.array([s % self.n for s in self.sums], np.int64)
        reach = self.n * (int(np.abs(away).max(initial=0)) + 1)
        if reach * reach * max(1, len(self.sums)) >= 1 << 63:
            away, rest = away.astype(object), rest.astype(object)
        return ((self.n * away - rest) ** 2).sum(axis=1).tolist()

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances)[:, None]).T


def solved(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows @ inverse(upper)`` by substitution, column after column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


def gram(vectors: DataFrame, made: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Gram matrix of ``made(rows)`` over all rows; ``made`` returns ``width`` columns."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = made(matrix(batch.column(0)))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    parts = vectors.mapInArrow(partial, "sums array<double>").select(array_to_vector("sums").alias("sums"))
    # Many partitions are added up in groups first.
    groups = parts.groupBy((F.spark_partition_id() % 64).alias("_group")).agg(Summarizer.sum(F.col("sums")).alias("sums"))
    return groups.agg(Summarizer.sum(F.col("sums"))).first()[0].toArray().reshape(width, width)


def fit(vectors: DataFrame, most: int | None = None) -> Whitening | None:
    """Whitening of the only column of ``vectors``: lists of longs, all of one length, none NULL.

    Keeps the first ``most`` components (all by default).  Directions along
    which the vectors do not vary have none, so there can be fewer.  Without
    any vector the result is None.  ``vectors`` is read about six times and
    should be a stored table.
    """
    name = vectors.columns[0]
    width = vectors.select(F.size(name)).first()
    if width is None:
        return None
    entry = [F.sum(F.get(name, F.lit(i)).cast("decimal(38,0)")) for i in range(width[0])]
    n, *sums = vectors.agg(F.count("*"), *entry).first()
    start = Whitening(n, tuple(int(s) for s in sums), np.zeros((0, width[0])), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def orthogonalised(rows: np.ndarray) -> np.ndarray:
        out = start.centred(rows)
        for factor in factors:
            out = solved(out, factor)
        return out

    rounding = 11 * (n * width[0] + width[0] * (width[0] + 1)) * np.finfo(float).eps / 2
    product, total = np.eye(width[0]), 0.0
    for _ in range(PASSES):
        square = gram(vectors, orthogonalised, width[0])
        if not factors:
            total = float(np.trace(square)) / n
            if total == 0:
                return start
        lengths, axes = np.linalg.eigh(square)
        if factors and not ((lengths > GONE) & (lengths < SETTLED)).any():
            break
        shift = min(rounding, 1e-6) * lengths[-1]
        factors.append(np.linalg.cholesky(square + shift * np.eye(width[0])).T)
        product = factors[-1] @ product
    # What the last pass still measured goes into R as well, so that R has exactly the singular values of X.
    kept = lengths > GONE
    _, singular, components = np.linalg.svd((np.sqrt(lengths[kept]) * axes[:, kept]).T @ product, full_matrices=False)
    varied = singular > FLAT * singular[0]
    return Whitening(n, start.sums, components[varied][:most], (singular[varied] ** 2 / n)[:most], total)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity, measured over ``vectors``."""
    width = len(model.variances)
    return float(np.abs(gram(vectors, model.project, width) / model.n - np.eye(width)).max(initial=0)) if width else 0.0


def whitened(df: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``df`` with ``_white``: ``entries``, one per component, and the exact ``deviation`` from the mean.

    ``deviation`` is ``sum((n * vector - sums) ** 2)``.  A NULL ``vector``
    gives NULL.
    """
    kind = pa.struct([("entries", pa.list_(pa.float64())), ("deviation", pa.decimal128(38, 0))])

    @F.arrow_udf("entries array<double>, deviation decimal(38,0)")
    def white(vectors: pa.Array) -> pa.Array:
        rows = matrix(vectors.drop_null())
        made = iter(zip(model.project(rows), model.deviations(rows), strict=True))
        found = (next(made) if there else None for there in vectors.is_valid().to_pylist())
        return pa.array([None if f is None else {"entries": f[0], "deviation": f[1]} for f in found], kind)

    return df.withColumn("_white", white(F.col(vector)))
