"""Benchmark contamination by winnowing: shared word windows between a corpus and test items.

An item is cut into windows of ``window`` consecutive words (a shorter item
is one window).  A document is contaminated where it contains such a window.

Winnowing finds the places to look at.  Among the hashes of the word k-grams
inside a window the smallest is the window's fingerprint.  Equal windows have
equal fingerprints, so every shared window is found, while a text keeps only
a fraction of its hashes.  Fingerprints of the test items are summed up in a
bit table of fixed size.  Document fingerprints that miss it are dropped in
the same pass over the text; for the others, the windows they stand for are
joined with the items' windows, word by word, and the hits are extended to
the stretches of words they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.batches import blocks, small_batches, utf8
from feedline.llm.tables import stored

#: Bits of the table of item fingerprints: 1 MB, whatever the number of items.
FILTER_BITS = 1 << 23
#: Bytes of text that are hashed at once; hashing takes about fifty times as much memory.
BLOCK = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Digits, lower-case letters and everything beyond ASCII are kept; capitals are lowered, the rest separates words.
LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: pa.Scalar) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and non-ASCII characters."""
    return utf8(text).translate(LETTERS).split()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(joined: bytes, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word of space-joined ``joined``: a polynomial over its bytes."""
    data = np.frombuffer(joined, np.uint8).astype(np.uint64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    place = np.arange(len(data)) - np.repeat(starts, lengths + 1)[: len(data)]
    powers = np.cumprod(np.full(int(lengths.max()) + 2, BASE, np.uint64))
    data = _mixed(data + np.uint64(1)) * powers[place]
    data[(starts + lengths)[:-1]] = 0  # the spaces
    return _mixed(np.add.reduceat(data, starts))


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash per k consecutive words."""
    out = words[: len(words) - k + 1].copy()
    for i in range(1, k):
        out = out * BASE + words[i : len(words) - k + 1 + i]
    return _mixed(out)


def window_fingerprints(grams: np.ndarray, width: int) -> np.ndarray:
    """The smallest hash among ``width`` consecutive ones, per position."""
    out, done = grams, 1
    while done < width:
        step = min(done, width - done)
        out, done = np.minimum(out[:-step], out[step:]), done + step
    return out


def _prints(words: np.ndarray, length: int, k: int) -> np.ndarray:
    """The fingerprint of every window of ``length`` words."""
    k = min(k, length)
    return window_fingerprints(gram_hashes(words, k), length - k + 1)


def item_windows(items: DataFrame, item_id: str, text: str, window: int, k: int, least: int = 1) -> DataFrame:
    """Distinct (``words``, ``length``, ``print``, ``item_id``) over all items of at least ``least`` words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, value in zip(batch.column(0), batch.column(1), strict=True):
                words = words_of(value)
                if len(words) < least:
                    continue
                n = min(window, len(words))
                hashes = word_hashes(b" ".join(words), np.array([len(w) for w in words]))
                texts = [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(texts, pa.binary()),
                        pa.array([n] * len(texts), pa.int32()),
                        pa.array(_prints(hashes, n, k).view(np.int64)),
                        pa.array([item] * len(texts), item.type),
                    ],
                    ["words", "length", "print", "item_id"],
                )

    kind = items.select(item_id).schema[0].dataType.simpleString()
    cut_up = items.select(item_id, text).mapInArrow(cut, f"words binary, length int, print bigint, item_id {kind}")
    return cut_up.distinct()


def _filter_of(windows: DataFrame, bits: int) -> np.ndarray:
    """Bit table of the fingerprints; the driver gets no more than its fixed size from each merge."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(bits, bool)
        for batch in batches:
            table[batch.column(0).to_numpy().view(np.uint64) % np.uint64(bits)] = True
        packed = np.packbits(table, bitorder="little").view(np.int64)
        used = np.flatnonzero(packed)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed[used])], ["at", "bits"])

    words = windows.select("print").distinct().mapInArrow(mark, "at bigint, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    table = np.zeros(bits // 64, np.int64)
    rows = words.toArrow()
    table[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return table.view(np.uint8)


def _suspects(known: np.ndarray, lengths: list[int], k: int):
    """Per document its number of words and the windows whose fingerprint may be an item's."""
    bits = np.uint64(len(known) * 8)

    def seen(prints: np.ndarray) -> np.ndarray:
        at = prints % bits
        return np.flatnonzero(known[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1, BLOCK):
            texts = [words_of(t) for t in batch.column(1)]
            found = of_block(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([[s for s, _, _ in f] for f in found], pa.list_(pa.int64())),
                    pa.array([[p for _, p, _ in f] for f in found], pa.list_(pa.int64())),
                    pa.array([[w for _, _, w in f] for f in found], pa.list_(pa.binary())),
                ],
                ["doc_id", "n_words", "starts", "prints", "windows"],
            )

    def of_block(texts: list[list[bytes]]) -> list[list[tuple[int, int, bytes]]]:
        """(start, fingerprint, words) of the suspect windows of each text."""
        found: list[list[tuple[int, int, bytes]]] = [[] for _ in texts]
        words = [w for t in texts for w in t]
        if not words:
            return found
        ends = np.cumsum([len(t) for t in texts])
        hashes = word_hashes(b" ".join(words), np.array([len(w) for w in words]))
        for n in lengths:
            if len(words) < n:
                continue
            prints = _prints(hashes, n, k)
            suspect = seen(prints)
            for i, fingerprint in zip(suspect.tolist(), prints[suspect].view(np.int64).tolist(), strict=True):
                doc = int(np.searchsorted(ends, i, side="right"))
                if i + n <= ends[doc]:  # windows do not cross documents
                    found[doc].append((i - int(ends[doc]) + len(texts[doc]), fingerprint, b" ".join(words[i : i + n])))
        return found

    return run


def contamination(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    k: int = 5,
    least: int = 1,
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids``.

    ``n_hit`` counts the words inside any occurrence of an item's window and
    ``item_ids`` (sorted as strings) names the items those windows come from.
    NULL and empty texts have no words and no hits; items of fewer than
    ``least`` words match nothing.  Rows that share a ``doc_id`` are told apart; items that share an
    ``item_id`` count as one item, and those without one count as hits but
    are not named.
    """
    windows = stored(item_windows(items, item_id, item_text, window, k, least), "winnow-items")
    lengths = [r.length for r in windows.select("length").distinct().collect()]  # at most `window` values
    find = _suspects(_filter_of(windows, FILTER_BITS), lengths, k)
    kind = docs.select(doc_id).schema[0].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, starts array<bigint>, prints array<bigint>, windows array<binary>"
    with small_batches(docs.sparkSession):
        looked = stored(
            docs.select(doc_id, text).mapInArrow(find, schema).withColumn("row", F.monotonically_increasing_id()), "winnow-suspects"
        )
    places = looked.select("row", F.explode(F.arrays_zip("starts", "prints", "windows")).alias("at")).select(
        "row", F.col("at.starts").alias("start"), F.col("at.prints").alias("print"), F.col("at.windows").alias("words")
    )
    same = places.join(windows, ["print", "words"])
    named = same.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = same.select("row", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    new_words = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hit = spans.withColumn("new", F.greatest(new_words, F.lit(0))).groupBy("row").agg(F.sum("new").alias("n_hit"))
    none = F.array().cast("array<string>")
    return (
        looked.select("row", "doc_id", "n_words")
        .join(hit, "row", "left")
        .join(named, "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"))
    )
