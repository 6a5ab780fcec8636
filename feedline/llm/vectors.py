"""Embedding vectors as whole numbers on a grid, so that sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Grid steps from zero beyond which an entry counts as this far away.
FARTHEST = 1 << 28


def on_grid(vector: Column, steps: int, origin: int = 0) -> Column:
    """``floor(steps * entry) + origin`` of every entry, as longs.

    NULL for vectors that are NULL or hold a NULL or non-finite entry.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    far = float(FARTHEST)

    def step(entry: Column) -> Column:
        near = F.greatest(F.least(entry.cast("double") * steps, F.lit(far)), F.lit(-far))
        return F.floor(near) + F.lit(origin).cast("long")

    return F.when(finite, F.transform(vector, step))


def of_common_length(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` has the length that most have (the greater one of two as common); empty and NULL vectors go."""
    lengths = df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return df.where(F.size(vector) == (most["length"] if most else -1))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of an Arrow list column without NULLs, all of one length."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
