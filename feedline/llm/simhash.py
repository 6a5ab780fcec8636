"""Near duplicates by SimHash: fingerprints, links within a few bits, groups.

A document's 64-bit fingerprint has a bit set where more than half of its
word shingles' hashes have it.  Documents with few differing bits are near
copies; groups are the connected components of these links.

Links are found by multi-index hashing.  A fingerprint is cut into segments;
if two fingerprints differ in at most ``max_bits`` bits, then in one segment
they differ in very few.  Every fingerprint is stored in one table per
segment and looks up the small Hamming ball around its own segment value.
Full distances are then checked among those that meet, and each meeting
returns only the links that hold its members together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.batches import blocks, small_batches, utf8
from feedline.llm.graph import components
from feedline.llm.tables import stored

SEED = 42
#: Hashes turned into bits at a time.
BLOCK = 1 << 16
#: Members that one task compares at a time; larger meetings are dealt out as pairs of blocks.
MEETING = 8192
#: Meetings up to this size are first searched for any near pair, many at a time.
SMALL = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the lower-cased text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    set_bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(last), BLOCK):
        pairs = zip(first[at : at + BLOCK], last[at : at + BLOCK], strict=True)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in pairs], dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(last)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, doc_id: str, text: str, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1):
            prints = np.array([fingerprint(utf8(t), shingle) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(hashed, f"doc_id {kind}, fingerprint bigint")


def segments(max_bits: int, count: int) -> list[tuple[int, int, int]]:
    """(lowest bit, width, radius) of each segment that has to be looked up.

    With ``max_bits = count * r + a``, two fingerprints within ``max_bits``
    differ in at most r bits in one of the first ``a + 1`` segments, or in at
    most r - 1 bits in one of the others.
    """
    radius, rest = divmod(max_bits, count)
    edges = [64 * i // count for i in range(count + 1)]
    cut = [(edges[i], edges[i + 1] - edges[i], radius - (i > rest)) for i in range(count)]
    return [s for s in cut if s[2] >= 0]


def meeting_points(bits: Column, max_bits: int, count: int) -> Column:
    """Array of the table entries under which a fingerprint is stored and looked up.

    Values of a segment that differ in at most r bits both reach the value of
    their common bits by clearing at most r bits, so that half of the Hamming
    ball is enough to meet.
    """

    def clearing_one(values: Column, width: int) -> Column:
        ones = F.array(*[F.lit(1 << i).cast("long") for i in range(width)])
        return F.flatten(
            F.transform(values, lambda v: F.transform(F.filter(ones, lambda one: v.bitwiseAND(one) != 0), lambda one: v - one))
        )

    entries = []
    for number, (low, width, radius) in enumerate(segments(max_bits, count)):
        values = F.array(F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1)))
        for _ in range(radius):
            values = F.array_distinct(F.concat(values, clearing_one(values, width)))
        table = F.lit(number << 32)
        entries.append(F.transform(values, lambda v: v + table))
    return F.concat(*entries)


def _spanning(bits: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links (as positions) that join all fingerprints connected within ``max_bits``."""
    left, a, b = np.arange(len(bits)), [], []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(bits[left] ^ bits[at]) <= max_bits
            if near.any():
                found = left[near].tolist()
                a += [at] * len(found)
                b += found
                queue += found
                left = left[~near]
    return a, b


def _links_of_meetings(max_bits: int):
    """Turns rows (meeting, id, fingerprint), one meeting after the other, into links."""

    def of_whole(rows: np.ndarray) -> pa.RecordBatch:
        meeting, ids, bits = rows[0], rows[1], rows[2].view(np.uint64)
        starts = np.flatnonzero(np.r_[True, meeting[1:] != meeting[:-1]])
        sizes = np.diff(np.r_[starts, len(meeting)])
        worth = sizes > SMALL
        group = np.repeat(np.arange(len(starts)), sizes)
        for lag in range(1, min(int(sizes.max()), SMALL)):  # most small meetings have no near pair
            near = (meeting[lag:] == meeting[:-lag]) & (np.bitwise_count(bits[lag:] ^ bits[:-lag]) <= max_bits)
            worth[group[:-lag][near]] = True
        a_at, b_at = [], []
        for at, n in zip(starts[worth].tolist(), sizes[worth].tolist(), strict=True):
            a, b = _spanning(bits[at : at + n], max_bits)
            a_at += [at + int(i) for i in a]
            b_at += [at + int(i) for i in b]
        return pa.RecordBatch.from_arrays([pa.array(ids[np.array(x, int)]) for x in (a_at, b_at)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            last = int(np.searchsorted(rows[0], rows[0, -1]))  # the last meeting may go on
            held = rows[:, last:]
            if last:
                yield of_whole(rows[:, :last])
        if held.size:
            yield of_whole(held)

    return run


def near_links(prints: DataFrame, max_bits: int, count: int = 3) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint: ``id`` and
    ``fingerprint``.  Every pair within the distance is connected by the
    returned links.  ``count`` segments of 64 / count bits each keep random
    meetings rare up to about 2 ** (64 / count) distinct fingerprints.
    """
    met = prints.select(
        F.explode(meeting_points(F.col("fingerprint"), max_bits, count)).alias("entry"), "id", "fingerprint"
    )
    large = met.groupBy("entry").count().where(F.col("count") > MEETING)
    blocks = large.select("entry", F.ceil(F.col("count") * 2 / MEETING).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks")
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = met.join(blocks, "entry", "left").select("*", other.alias("other")).select(
        F.when(F.col("blocks").isNull(), F.col("entry"))
        .otherwise(F.xxhash64("entry", F.least(own, "other"), F.greatest(own, "other")))
        .alias("meeting"),
        "id",
        "fingerprint",
    )
    return (
        dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(_links_of_meetings(max_bits), "a bigint, b bigint")
    )


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits.  ``doc_id`` must be an integer column.  NULL
    and empty texts have fingerprint 0 and are linked like any other.  Rows
    without an id get the group of their fingerprint but never name one; the
    group is NULL if no row with that fingerprint has an id.
    """
    with small_batches(docs.sparkSession):
        rows = stored(with_fingerprints(docs, doc_id, text, shingle), "simhash")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id")), "simhash-distinct")
    links = near_links(prints.where(F.col("id").isNotNull()), max_bits)
    groups = prints.join(components(links), F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
