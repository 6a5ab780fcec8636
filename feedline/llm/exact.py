"""Exact duplicates by an exchange of compressed fingerprints.

Moving every text to find the few that repeat would cost a shuffle of the
whole corpus.  Instead each partition sends the sorted, Golomb-coded 48-bit
fingerprints of its texts to the owners of their value ranges.  An owner
answers with one bit per fingerprint: whether another partition sent it too.
Only the texts whose fingerprint repeats are then shuffled and compared byte
by byte; the others are known to be unique.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import stored

FINGERPRINT_BITS = 48
#: Fingerprints that one owner compares.
OWNED = 1 << 21


def golomb_encode(values: np.ndarray) -> tuple[bytes, int]:
    """Sorted values as Golomb-coded gaps: quotients in unary, then remainders of ``k`` bits; returns the code and k."""
    gaps = np.diff(values, prepend=0).astype(np.uint64)
    k = max(0, int(gaps.mean()).bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    low = (gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(np.concatenate([unary, low.astype(np.uint8).ravel()])).tobytes(), k


def golomb_decode(code: bytes, k: int, count: int) -> np.ndarray:
    """The ``count`` values of :func:`golomb_encode`."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ends = np.flatnonzero(bits)[:count]  # the first `count` ones end the quotients
    gaps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1) << np.uint64(k)
    start = int(ends[-1]) + 1
    low = bits[start : start + count * k].reshape(count, k).astype(np.uint64)
    return np.cumsum(gaps + (low << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64))


def repeated_fingerprints(rows: DataFrame) -> DataFrame:
    """The rows of ``rows`` (part, fingerprint, ...) whose fingerprint occurs more than once.

    ``part`` names the partition a row came from; it must hold no more rows
    than one task can sort.
    """
    owners = rows.count() // OWNED + int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = (1 << FINGERPRINT_BITS) // owners + 1

    def send(part: pd.DataFrame) -> pd.DataFrame:
        values = np.unique(part["fingerprint"].to_numpy())
        at = np.searchsorted(values, np.arange(owners + 1) * width)
        full = [(o, a, b) for o, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)) if b > a]
        codes = [golomb_encode(values[a:b] - o * width) for o, a, b in full]
        return pd.DataFrame(
            {
                "part": part["part"].iloc[0],
                "owner": [o for o, _, _ in full],
                "code": [c for c, _ in codes],
                "k": [k for _, k in codes],
                "n": [b - a for _, a, b in full],
            }
        )

    def compare(sent: pd.DataFrame) -> pd.DataFrame:
        lists = [golomb_decode(c, k, n) for c, k, n in zip(sent["code"], sent["k"], sent["n"], strict=True)]
        _, where, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        again = np.split(times[where] > 1, np.cumsum(sent["n"])[:-1])
        return pd.DataFrame({"part": sent["part"], "owner": sent["owner"], "again": [np.packbits(a).tobytes() for a in again]})

    def pick(part: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        values, where, times = np.unique(part["fingerprint"].to_numpy(), return_inverse=True, return_counts=True)
        at = np.searchsorted(values, np.arange(owners + 1) * width)
        again = times > 1
        for owner, bits in zip(answers["owner"], answers["again"], strict=True):
            a, b = at[owner], at[owner + 1]
            again[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        return part[again[where]]

    sent = rows.groupBy("part").applyInPandas(send, "part int, owner int, code binary, k int, n long")
    answers = sent.groupBy("owner").applyInPandas(compare, "part int, owner int, again binary")
    return rows.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(pick, rows.schema)


def normalised(text: Column) -> Column:
    """Runs of ASCII white space as one space; NULL as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_sha256``, ``keep_id`` and ``group_size``.

    Texts are equal if their normalised bytes are; ``keep_id`` is the smallest
    ``doc_id`` among them.  Rows without an id belong to a group but are never
    the one to keep unless no row of the group has an id (``keep_id`` NULL).
    """
    clean = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("text"))
    digest = F.sha2("text", 256)
    fingerprint = F.conv(F.substring("text_sha256", 1, FINGERPRINT_BITS // 4), 16, 10).cast("long")
    rows = stored(
        clean.select("doc_id", digest.alias("text_sha256"), F.spark_partition_id().alias("part")).withColumn(
            "fingerprint", fingerprint
        ),
        "exact-fingerprints",
    )
    suspects = stored(repeated_fingerprints(rows.select("part", "fingerprint")).select("fingerprint").distinct(), "exact-suspects")
    # The texts themselves are the grouping key, so equal means equal bytes.
    prints = clean.withColumn("text_sha256", digest).withColumn("fingerprint", fingerprint)
    groups = (
        prints.join(suspects, "fingerprint", "left_semi")
        .groupBy("text", "text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("text_sha256", "keep_id", "group_size")
    )
    alone = F.col("group_size").isNull()
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id",
        "text_sha256",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
