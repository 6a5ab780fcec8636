"""Token ids of a corpus in succinct shard files: one wavelet matrix per shard.

A wavelet matrix stores a sequence of ids as one bit plane per id bit.  The
highest bit of every id forms the first plane; ids are then reordered, zeros
before ones, and the next bit forms the next plane.  Counts of ones before
every block make these answers quick without unpacking the shard:

* :func:`access`: the id at a position,
* :func:`rank`: how often an id occurs before a position,
* :func:`select`: the position of an id's n-th occurrence.

Shards are the rows of a Parquet table in ascending document order: bit
planes, block counts and the documents' boundaries.  Parquet compresses them
and Spark writes them to any store, part by part.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedline.llm.batches import blocks, small_batches
from feedline.llm.tables import offsets_of, stored

#: Ids per shard; a longer document has a shard of its own.
SHARD = 1 << 20
#: Bits per counted block of a plane.
COUNTED = 512
#: Bytes of text encoded at once: words repeat inside a block, so large blocks look up fewer of them.
BLOCK = 1 << 22
#: Pieces whose ids a worker remembers.
REMEMBERED = 500_000
#: Kinds of bytes.  A word of ASCII letters, digits and signs falls into runs of one kind, and every digit stands alone.
SPACE, LETTER, DIGIT, SIGN, OTHER = range(5)

SHARDS = "part int, shard int, n bigint, planes array<binary>, ones array<binary>, doc_ids array<bigint>, lengths array<bigint>"


def _kinds(apart: str) -> np.ndarray:
    """Kind of every byte; words with a byte of ``apart``, a control character or any byte beyond ASCII are never cut."""
    kinds = np.full(256, OTHER, np.uint8)
    for byte in range(0x21, 0x7F):
        char = chr(byte)
        kinds[byte] = LETTER if char.isalpha() else DIGIT if char.isdigit() else OTHER if char in apart else SIGN
    kinds[list(b" \t\n\v\f\r")] = SPACE
    return kinds


class WordEncoder:
    """Encodes texts piece by piece and remembers the pieces' ids.

    A piece is a word with the white space behind it, or a part of a plain
    ASCII word where the tokenizer is known to cut it.  Right for tokenizers
    that drop white space and never join text across it, so that the ids of a
    text are those of its pieces one after another.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self.tokenizer = Tokenizer.from_file(path)
        made = self.tokenizer.normalizer.normalize_str("Word,;12") if self.tokenizer.normalizer else ""
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(made) if made and self.tokenizer.pre_tokenizer else []
        self.cuts = [piece for piece, _ in cut] == ["word", ",;", "1", "2"]
        # An apostrophe can begin a piece of its own, and special tokens are found before anything is cut.
        special = "".join(t.content[:1] for t in self.tokenizer.get_added_tokens_decoder().values())
        self.kinds = _kinds("'" + special)
        self.signs = "".join(chr(b) for b in np.flatnonzero(self.kinds == SIGN))
        # How the model sees the letters of Latin-1 and Latin Extended-A inside a word.
        self.letters: dict[int, str] = {}
        for code in range(0x180) if self.cuts else ():
            if chr(code).isalpha():
                seen = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(f"a{chr(code)}b"))
                if len(seen) == 1:
                    self.letters[code] = seen[0][0][1:-1]
        self.alphabet = frozenset(map(chr, self.letters))
        self.forget()

    def parts(self, word: str) -> tuple[str, ...] | None:
        """A word as the model takes it, if it is plain letters, signs or a digit, or letters and then signs."""
        body = word.rstrip(self.signs)
        if self.alphabet.issuperset(body):
            return body.translate(self.letters), word[len(body) :]
        return (word,) if self.cuts and len(word) == 1 and word.isascii() and word.isdigit() else None

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, pieces: list[bytes]) -> None:
        """Adds the ids of new pieces."""
        model, ids, counts, other = self.tokenizer.model.tokenize, [], [], []
        for piece in pieces:
            parts = self.parts(piece.decode("utf-8", "replace").strip(" \t\n\v\f\r"))
            if parts is None:
                other.append(piece)
                continue
            found = [t.id for part in parts if part for t in model(part)]
            ids += found
            counts.append(len(found))
            self.places[piece] = len(self.places)
        learned = [np.array(ids, np.uint32)]
        for at in range(0, len(other), 1000):  # many words as one text; offsets tell whose the ids are
            some = [w.decode("utf-8", "replace") for w in other[at : at + 1000]]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            first = np.cumsum([0] + [len(w) + 1 for w in some])
            begins = np.array([a for a, _ in found.offsets], np.int64)
            counts += np.bincount(np.searchsorted(first, begins, side="right") - 1, minlength=len(some))[: len(some)].tolist()
            learned.append(np.array(found.ids, np.uint32))
        self.places.update(zip(other, range(len(self.places), len(self.places) + len(other)), strict=True))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts, dtype=np.int64)])
        self.ids = np.concatenate([self.ids, *learned])

    def cut(self, text: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where the pieces of ``text`` begin; ``rows`` are the beginnings of its rows."""
        kinds = self.kinds[text]
        begins = np.empty(len(text), bool)
        begins[0] = True
        begins[1:] = (kinds[1:] != SPACE) & ((kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT))
        begins[rows] = True
        at = np.flatnonzero(begins)
        words = (kinds[at] == SPACE) | (kinds[at - 1] == SPACE)
        words[np.searchsorted(at, rows)] = True
        if not self.cuts:
            return at[words]
        starts = at[words]
        whole = np.zeros(len(starts), bool)
        whole[np.searchsorted(starts, np.flatnonzero(kinds == OTHER), side="right") - 1] = True
        return at[words | ~whole[np.cumsum(words) - 1]]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end_id``, and the number of ids per text; NULL counts as empty."""
        joined = pc.fill_null(texts, "").cast(pa.large_string())
        bounds = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
        text = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        if not len(text):
            return np.full(len(texts), end_id, np.uint32), np.ones(len(texts), np.int64)
        at = self.cut(text, np.unique(bounds[:-1][bounds[:-1] < len(text)]))
        offsets = np.append(at, len(text))
        pieces = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(text)]).dictionary_encode()
        known = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.places) > REMEMBERED:
            self.forget()
        place = np.fromiter(map(self.places.get, known, itertools.repeat(-1)), np.int64, len(known))
        missing = np.flatnonzero(place < 0)
        if len(missing):
            new = [known[i] for i in missing.tolist()]
            self.learn(new)
            place[missing] = np.fromiter(map(self.places.__getitem__, new), np.int64, len(new))
        begins, sizes = self.starts[place], self.starts[place + 1] - self.starts[place]
        index = pieces.indices.to_numpy()
        sizes = sizes[index]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(upto[-1]) + np.repeat(begins[index] - upto[:-1], sizes)]
        ends = upto[np.searchsorted(at, bounds[1:])]
        return np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder; words learned in one task serve the next."""
    return WordEncoder(path)


def build(ids: np.ndarray, bits: int) -> tuple[list[bytes], list[bytes]]:
    """Bit planes, highest first, and per plane the ones before every counted block."""
    planes, ones = [], []
    for bit in range(bits - 1, -1, -1):
        set_here = (ids & ids.dtype.type(1 << bit)) != 0
        packed = np.packbits(set_here)
        planes.append(packed.tobytes())
        padded = np.concatenate([packed, np.zeros(-len(packed) % (COUNTED // 8), np.uint8)])
        per_block = np.bitwise_count(padded.view(np.uint64)).reshape(-1, COUNTED // 64).sum(axis=1, dtype=np.uint32)
        ones.append(np.concatenate([[0], np.cumsum(per_block)]).astype("<u4").tobytes())
        # Taking by position is much faster than by a mask of random bits.
        ids = np.concatenate([ids.take(np.flatnonzero(~set_here)), ids.take(np.flatnonzero(set_here))])
    return planes, ones


def restore(planes: list[bytes], n: int) -> np.ndarray:
    """All ids of a shard, from the last plane back to the first."""
    kind = np.uint16 if len(planes) <= 16 else np.uint32
    ids = np.zeros(n, kind)
    for level in range(len(planes) - 1, -1, -1):
        set_here = np.unpackbits(np.frombuffer(planes[level], np.uint8), count=n).astype(bool)
        zeros = n - int(np.count_nonzero(set_here))
        before = np.empty(n, kind)
        before[np.flatnonzero(~set_here)] = ids[:zeros]
        before[np.flatnonzero(set_here)] = ids[zeros:] | kind(1 << (len(planes) - 1 - level))
        ids = before
    return ids


def _ones_before(plane: bytes, counts: bytes, at: int) -> int:
    block = at // COUNTED
    whole = int.from_bytes(counts[4 * block : 4 * block + 4], "little")
    rest = at - block * COUNTED
    some = int.from_bytes(plane[block * COUNTED // 8 : (at + 7) // 8], "big") >> (-at % 8)
    return whole + (some & ((1 << rest) - 1)).bit_count()


def _zeros(planes: list[bytes], ones: list[bytes], level: int, n: int) -> int:
    return n - _ones_before(planes[level], ones[level], n)


def access(planes: list[bytes], ones: list[bytes], n: int, at: int) -> int:
    """The id at position ``at``."""
    value = 0
    for level, plane in enumerate(planes):
        bit = plane[at // 8] >> (7 - at % 8) & 1
        before = _ones_before(plane, ones[level], at)
        at = _zeros(planes, ones, level, n) + before if bit else at - before
        value = value << 1 | bit
    return value


def _range_of(planes: list[bytes], ones: list[bytes], n: int, value: int, at: int) -> tuple[int, int]:
    """Where ``value`` starts below the last plane, and where its occurrences before ``at`` end."""
    start = 0
    for level, plane in enumerate(planes):
        a, b = _ones_before(plane, ones[level], start), _ones_before(plane, ones[level], at)
        if value >> (len(planes) - 1 - level) & 1:
            zeros = _zeros(planes, ones, level, n)
            start, at = zeros + a, zeros + b
        else:
            start, at = start - a, at - b
    return start, at


def rank(planes: list[bytes], ones: list[bytes], n: int, value: int, at: int) -> int:
    """Occurrences of ``value`` before position ``at``."""
    start, end = _range_of(planes, ones, n, value, at)
    return end - start


def select(planes: list[bytes], ones: list[bytes], n: int, value: int, number: int) -> int:
    """Position of occurrence ``number`` (from 0) of ``value``; -1 if there are fewer."""
    if rank(planes, ones, n, value, n) <= number:
        return -1
    low, high = 0, n - 1
    while low < high:
        middle = (low + high) // 2
        if rank(planes, ones, n, value, middle + 1) > number:
            high = middle
        else:
            low = middle + 1
    return low


def _shards(tokenizer: str, end_id: int):
    """Wavelet matrices of the texts of one task, in their order."""

    def shard(number: int, held: list[tuple[list, np.ndarray, np.ndarray]], bits: int) -> pa.RecordBatch:
        ids = np.concatenate([i for _, i, _ in held])
        planes, ones = build(ids.astype(np.uint16) if bits <= 16 else ids, bits)
        row = [
            [TaskContext.get().partitionId()], [number], [len(ids)], [planes], [ones],
            [[d for docs, _, _ in held for d in docs]], [np.concatenate([n for _, _, n in held])],
        ]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

    schema = pa.schema(
        [("part", pa.int32()), ("shard", pa.int32()), ("n", pa.int64()), ("planes", pa.list_(pa.binary())),
         ("ones", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        bits = max(encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id).bit_length()
        held, size, number = [], 0, 0
        for batch in blocks(batches, 1, BLOCK):
            ids, lengths = encoder.encode(batch.column(1), end_id)
            docs, upto, at = batch.column(0).to_pylist(), np.concatenate([[0], np.cumsum(lengths)]), 0
            while at < len(docs):
                end = int(np.searchsorted(upto, upto[at] + SHARD - size, side="right")) - 1
                if end <= at and held:
                    yield shard(number, held, bits)
                    held, size, number = [], 0, number + 1
                    continue
                end = max(end, at + 1)
                held.append((docs[at:end], ids[upto[at] : upto[end]], lengths[at:end]))
                size, at = size + int(upto[end] - upto[at]), end
        if held:
            yield shard(number, held, bits)

    return run


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, close it with ``end_id`` and write the ids in ascending ``doc_id`` order.

    ``doc_id`` is an integer column; rows without one come first and rows
    that share one are ordered by text.  NULL texts count as empty.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    made = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = made.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    shards = ordered.mapInArrow(_shards(tokenizer, end_id), SHARDS)
    with small_batches(docs.sparkSession):
        shards.write.option("compression", "zstd").parquet(path)


def read_documents(shards: DataFrame) -> DataFrame:
    """Every document of a shard table: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, n, planes, ids, lengths in zip(*batch.columns, strict=True):
                raw = memoryview(restore([p.as_buffer() for p in planes], n.as_py()).astype("<u4").tobytes())
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(raw[4 * (e - s) : 4 * e]) for s, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
                rows = len(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part.as_py()] * rows, pa.int32()),
                        pa.array([number.as_py()] * rows, pa.int32()),
                        ids.values,
                        pa.array(ends - sizes),
                        pa.array(sizes),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"],
                )

    read = shards.select("part", "shard", "n", "planes", "doc_ids", "lengths").mapInArrow(
        run, "part int, shard int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint"
    )
    # Shards are numbered inside their part: starts add up over the parts first, then over each part's shards.
    sizes = stored(shards.select("part", "shard", "n"), "token-shards")
    parts = offsets_of(sizes.groupBy("part").agg(F.sum("n").alias("n")), "part", "n")
    earlier = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    places = sizes.join(parts, "part").select("part", "shard", (F.col("before") + inside).alias("before"))
    return read.join(places, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )
