"""Text reaches and passes Python workers in bounded amounts, on texts made up for these tests."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedline.llm import batches, winnow

LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_rows_are_sent_in_small_batches(spark):
    def sizes(found):
        for batch in found:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))
    with batches.small_batches(spark):
        with batches.small_batches(spark):
            pass
        got = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(got) >= 20_000_000 and max(got) < 1.5 * batches.SENT
    assert spark.conf.get(LIMIT, None) is None


def test_a_limit_of_the_session_stays(spark):
    spark.conf.set(LIMIT, "1m")
    try:
        with batches.small_batches(spark):
            assert spark.conf.get(LIMIT) == "1m"
        assert spark.conf.get(LIMIT) == "1m"
    finally:
        spark.conf.unset(LIMIT)


def test_search_for_item_windows_takes_little_memory():
    texts = pa.RecordBatch.from_arrays([pa.array(range(400)), pa.array(["some words " * 1000] * 400)], ["doc_id", "text"])
    find = winnow._suspects(np.zeros(winnow.FILTER_BITS // 8, np.uint8), [10], 5)
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in find(iter([texts]))) == 400
        assert tracemalloc.get_traced_memory()[1] < 60_000_000
    finally:
        tracemalloc.stop()
