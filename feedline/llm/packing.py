"""Packing of documents into sequences of a fixed number of tokens.

Texts longer than a sequence are cut into full pieces and a rest; nothing
else is cut.  Which lengths share a sequence depends only on how many pieces
there are of every length, a table no longer than a sequence.  The plan is
made on that table:

1. the longest piece left opens a sequence;
2. if one, two or three available lengths fill the gap exactly, they close
   it.  They are found by hashing their sum: single lengths and sums of pairs
   are indexed, and a triple is a single length and an indexed pair;
3. otherwise the longest piece that fits goes in (best fit), and the smaller
   gap is tried again.

A combination is used at once for as many sequences as its lengths allow.
Pieces then find their place by their number among those of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.batches import blocks
from feedline.llm.tables import numbered, stored
from feedline.llm.tokens import BLOCK, word_encoder


class Lengths:
    """How many pieces of every length are left, with an index of the sums of two lengths."""

    def __init__(self, counts: np.ndarray) -> None:
        """``counts[n]`` pieces have length ``n``; there are none of length 0."""
        self.counts = counts.astype(np.int64)
        self.there = self.counts > 0
        sums = np.rint(np.convolve(self.there.astype(float), self.there.astype(float)))
        self.pairs = sums[: len(counts)].astype(np.int64)  # ordered pairs of available lengths by their sum

    def take(self, lengths: Counter[int], times: int) -> None:
        for length, uses in lengths.items():
            self.counts[length] -= uses * times
            if not self.counts[length]:
                others = self.there[: len(self.there) - length]
                self.pairs[length:] -= 2 * others
                if 2 * length < len(self.pairs):
                    self.pairs[2 * length] += 1  # the length with itself was one ordered pair, not two
                self.there[length] = False

    def enough(self, lengths: tuple[int, ...], held: Counter[int]) -> bool:
        need = held + Counter(lengths)
        return all(self.counts[n] >= uses for n, uses in need.items())

    def pair(self, total: int, held: Counter[int], below: int) -> tuple[int, ...] | None:
        """Two lengths of at most ``below`` with this sum, the first as long as possible."""
        if total < 2 or not self.pairs[total]:
            return None
        firsts = np.arange(min(total - 1, below), (total - 1) // 2, -1)
        for first in firsts[self.there[firsts] & self.there[total - firsts]]:
            if self.enough(found := (int(first), int(total - first)), held):
                return found
        return None

    def filling(self, gap: int, held: Counter[int]) -> tuple[int, ...] | None:
        """One, two or three available lengths that sum to ``gap``, besides those in ``held``."""
        if self.there[gap] and self.enough((gap,), held):
            return (gap,)
        if two := self.pair(gap, held, gap):
            return two
        firsts = np.arange(gap - 2, (gap + 2) // 3 - 1, -1)
        for first in firsts[self.there[firsts] & (self.pairs[gap - firsts] > 0)]:
            if self.enough((int(first),), held) and (rest := self.pair(int(gap - first), held + Counter((int(first),)), int(first))):
                return (int(first), *rest)
        return None

    def longest(self, most: int, held: Counter[int]) -> int:
        """The longest available length up to ``most``; 0 if none fits."""
        for length in np.flatnonzero(self.there[: most + 1])[::-1]:
            if self.enough((int(length),), held):
                return int(length)
        return 0


def plan(counts: np.ndarray) -> np.ndarray:
    """Where pieces go, given how many there are of every length up to that of a sequence.

    Rows are runs of equal pieces: ``length``, ``first`` (number of the run's
    first piece among those of its length), ``uses`` per sequence, the first
    ``sequence`` and the ``offset`` in it.  A run fills ``uses`` places of one
    sequence, then those of the next.
    """
    size = len(counts) - 1
    left, used, runs, sequence = Lengths(counts), np.zeros(len(counts), np.int64), [], 0
    while top := left.longest(size, Counter()):
        held = Counter((top,))
        gap = size - top
        while gap:
            more = left.filling(gap, held) or tuple(filter(None, [left.longest(gap, held)]))
            if not more:
                break
            if len(more) == 1 and more[0] < gap:  # best fit: as many alike as fit
                more *= min(gap // more[0], int(left.counts[more[0]]) - held[more[0]])
            held.update(more)
            gap -= sum(more)
        times = min(int(left.counts[n]) // uses for n, uses in held.items())
        offset = 0
        for length, uses in held.items():
            runs.append((length, used[length], uses, sequence, offset))
            used[length] += uses * times
            offset += length * uses
        left.take(held, times)
        sequence += times
    return np.array(runs, np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text encoded, closed by ``end_id`` and cut into pieces of at most ``size`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32``; NULL texts count as
    empty, so that every row has at least one piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in blocks(batches, 1, BLOCK):
            ids, lengths = encoder.encode(batch.column(1), end_id)
            raw = memoryview(ids.astype("<u4").tobytes())
            parts = -(-lengths // size)
            row = np.repeat(np.arange(len(lengths)), parts)
            number = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            start = number * size
            length = np.minimum(lengths[row] - start, size)
            begin = (np.cumsum(lengths) - lengths)[row] + start
            sums = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(begin.tolist(), length.tolist(), strict=True)]
            made = [batch.column(0).take(pa.array(row)), pa.array(number, pa.int32()), *map(pa.array, (start, length)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(made, ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed(cut: DataFrame, size: int) -> DataFrame:
    """``cut`` (pieces with their ``length``, from 1 to ``size``) with ``sequence_id`` and ``offset``.

    Sequences have no gaps before their end, and no piece is cut.  ``cut`` is
    read more than once and should be a stored table.
    """
    names = cut.columns
    found = cut.groupBy("length").count().toArrow()  # at most `size` rows
    counts = np.zeros(size + 1, np.int64)
    counts[found["length"].to_numpy()] = found["count"].to_numpy()
    runs = plan(counts)
    # Pieces are numbered by length, so a run is a range of numbers.
    before = np.cumsum(counts) - counts
    first = before[runs[:, 0]] + runs[:, 1]
    runs, first = runs[np.argsort(first)], np.sort(first)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            at = np.searchsorted(first, position, side="right") - 1
            length, _, uses, sequence, offset = runs[at].T
            times, inside = np.divmod(position - first[at], uses)
            made = [pa.array(sequence + times), pa.array(offset + inside * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], [*names, "sequence_id", "offset"])

    order = F.struct("length", *[c for c in names if c != "length"])
    ranked = numbered(cut, order, "pieces").select(*names, "position")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema.fields)
    return ranked.mapInArrow(place, f"{types}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048) -> DataFrame:
    """Texts of ``docs`` encoded, cut and packed; see :func:`pieces` and :func:`packed`."""
    return packed(stored(pieces(docs, tokenizer, end_id, size), "token-pieces"), size)
