"""Arrow batches cut to a bounded amount of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of text that travel to a Python worker at once.
SENT = 1 << 22


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that start inside send their rows to Python workers in batches of about ``SENT`` bytes.

    Spark's own limits let thousands of long texts travel at once, and the
    executor and each of its workers hold several such batches.  A limit that
    the session sets itself stays.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is not None:
        yield
        return
    spark.conf.set(limit, str(SENT))
    try:
        yield
    finally:
        spark.conf.unset(limit)


def blocks(batches: Iterable[pa.RecordBatch], column: int, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with about ``size`` bytes in ``column``, or one longer row."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = upto[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(upto, before + size, side="right")))
            yield batch.slice(at, end - at)
            at = end


def utf8(text: pa.Scalar) -> bytes:
    """UTF-8 bytes of a string value; empty for NULL."""
    buffer = text.as_buffer()
    return buffer.to_pybytes() if buffer else b""
