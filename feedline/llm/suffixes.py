"""Remove text that repeats from earlier documents, byte by byte.

Every byte of a document inside a string of ``length`` bytes that also starts
in a document with a smaller id is removed.

Sorting all suffixes of a corpus would put a row per byte into every shuffle.
Here a text is cut into segments first: among the q-grams of each window of
``length`` bytes the one with the smallest hash is its anchor, and a segment
holds the neighbouring windows with a common anchor.  Equal windows have equal
anchors, so segments that could share a window meet under one key.

Anchor hashes are exchanged first.  Only segments whose anchor occurs in
another document travel with their text.  An anchor with very many segments,
a common string in unlike contexts, would bring them all to one task; each of
its windows travels alone instead, under a key of its own.  Where segments
meet, a hash groups their windows, and each is compared byte by byte with the
first of its group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.batches import blocks, utf8
from feedline.llm.tables import stored

GRAM = 16
BASE = 0x9E3779B97F4A7C15
#: Text that one task searches for repeats of its own before it sends segments.
BLOCK = 1 << 25
#: Anchors keep 48 bits of their hash, above 16 zero bits that pack well: unlike anchors with equal bits only send
#: a few segments in vain.
UNUSED_BITS = 16
#: Segments that may meet under one anchor; more are spread by window.
CROWD = 10_000
#: Segments and windows that one task remembers to settle repeats at once.
REMEMBERED = 1 << 21
ANCHORS = "anchor bigint, doc_id bigint, known bigint, n bigint"
#: ``stop`` alone is set for text that is settled.  Windows that travel alone have a negative ``anchor`` and a digest
#: as ``segment``; they repeat without a gap from ``start`` to ``stop``.
MEETING = "anchor int, doc_id bigint, start bigint, stop bigint, segment binary"
SPANS = "doc_id bigint, start bigint, stop bigint"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from every position, built from halves."""
    out = data.astype(np.uint64) + np.uint64(1)
    size = 1
    while size < GRAM:
        out = out[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + out[size:]
        size *= 2
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def smallest_of(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` consecutive hashes, for every window."""
    out, done = hashes, 1
    while done < width:
        step = min(done, width - done)
        out, done = np.minimum(out[:-step], out[step:]), done + step
    return out


def segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, start and end of the segments of a text; none if it is shorter than ``length``.

    Neighbours with equal anchors, as in a long run of one character, are one segment.
    """
    if len(text) < length:
        none = np.zeros(0, np.int64)
        return none, none, none
    smallest = smallest_of(gram_hashes(np.frombuffer(text, np.uint8)), length - GRAM + 1)
    first = np.concatenate([[0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1])
    stop = np.append(first[1:], len(smallest)) + (length - 1)
    return (smallest[first] << np.uint64(UNUSED_BITS)).view(np.int64), first, stop


def anchor_counts(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct anchor hashes of a text and their numbers of segments; a long segment counts as several."""
    anchor, start, stop = segments(text, length)
    found, counts = np.unique(anchor, return_counts=True)
    long = np.flatnonzero(stop - start > 2 * length)
    np.add.at(counts, np.searchsorted(found, anchor[long]), (stop - start)[long] // length)
    return found, counts


def short(anchors: np.ndarray) -> np.ndarray:
    """31 bits of each anchor, enough within one document."""
    return (anchors >> UNUSED_BITS) % (1 << 31)


def among(keys: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Which ``keys`` are listed."""
    if not len(listed):
        return np.zeros(len(keys), bool)
    listed = np.sort(listed)
    return listed[np.minimum(np.searchsorted(listed, keys), len(listed) - 1)] == keys


def first_equal(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For every window of ``length`` bytes from ``starts``, the number of the first window that equals it.

    Windows are grouped by a hash, and every window is then compared with the
    first of its group.  ``data`` needs ``length`` bytes of padding at its end.
    """
    grams = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64).ravel()
    parts = [grams[starts + at] for at in (*range(0, length - 8, 8), length - 8)]
    hashes = np.zeros(len(starts), np.uint64)
    for part in parts:
        hashes = (hashes ^ part) * np.uint64(BASE)
        hashes ^= hashes >> np.uint64(32)
    groups = pc.dictionary_encode(pa.array(hashes)).indices.to_numpy()  # numbered as they appear
    first = np.flatnonzero(np.diff(np.maximum.accumulate(groups), prepend=-1))[groups]
    if all((part == part[first]).all() for part in parts):
        return first
    _, first, groups = np.unique(np.stack(parts, axis=1), axis=0, return_index=True, return_inverse=True)
    return first[groups.ravel()]  # unlike windows had one hash


def _ask(length: int):
    """Anchors of every document, so that the rows of an anchor number at most one per block of text.

    ``known`` is 0 where other blocks must tell whether the anchor recurs.  In a
    block with several documents of one anchor, the first asks on behalf of
    all; each also gets a row with its own non-zero ``known``.  ``n`` counts
    the document's segments.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1, BLOCK):
            found = [
                (*anchor_counts(utf8(text), length), doc_id.as_py())
                for doc_id, text in zip(*batch.columns, strict=True)
                if doc_id.is_valid
            ]
            if not found:
                continue
            anchor, n = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            doc = np.repeat(np.array([d for *_, d in found], np.int64), [len(a) for a, *_ in found])
            order = np.argsort(anchor, kind="stable")
            same = np.diff(anchor[order]) == 0
            asks = np.sort(order[~np.r_[False, same][: len(order)]])  # in order of documents, which packs better
            shared = order[(np.r_[False, same] | np.r_[same, False])[: len(order)]]
            rows = np.r_[asks, shared]
            known = np.r_[np.zeros(len(asks), np.int64), doc[shared] | np.int64(1 << 62)]
            columns = [pa.array(c) for c in (anchor[rows], doc[rows], known, n[rows])]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "known", "n"])

    return run


def _send(length: int):
    """Segments with a listed anchor, or their windows if it is listed as its complement.

    Those that repeat from a smaller id in the same block are settled at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, 1, BLOCK):
            seen: dict[bytes, int] = {}
            ids, listed = batch.column(0).to_pylist(), batch.column(2)
            rows: list[list] = []
            whole: list[tuple[int, int, int, bytes]] = []  # anchor, document, start and text of segments that travel whole
            for row in sorted((r for r in range(len(ids)) if listed[r].is_valid), key=ids.__getitem__):
                text, doc_id = utf8(batch.column(1)[row]), ids[row]
                settled: list[list[int]] = []
                alone: dict[bytes, list] = {}  # the last row of each window sent alone
                found = segments(text, length)
                keys, wanted = short(found[0]), listed[row].values.to_numpy()
                crowded = among(keys, ~wanted[wanted < 0])
                recurs = crowded | among(keys, wanted)
                for anchor, start, stop, spread in zip(*(x[recurs].tolist() for x in (keys, *found[1:], crowded)), strict=True):
                    segment = text[start:stop]
                    if seen.setdefault(segment, doc_id) != doc_id:
                        settle(settled, start, stop)
                    elif not spread:
                        whole.append((anchor, doc_id, start, segment))
                    else:
                        for at in range(start, stop - length + 1):
                            window = text[at : at + length]
                            if seen.setdefault(window, doc_id) != doc_id:
                                settle(settled, at, at + length)
                            elif window in alone and at <= alone[window][3]:
                                alone[window][3] = at + length
                            else:
                                digest = hashlib.blake2b(window, digest_size=16).digest()
                                key = ~(int.from_bytes(digest[:4]) >> 1)
                                alone[window] = [key, doc_id, at, at + length, digest]
                                rows.append(alone[window])
                        if len(rows) > 100_000:
                            yield sent(rows)
                            rows, alone = [], {}
                if len(whole) > 50_000:
                    yield sent_whole(whole)
                    whole = []
                if len(seen) > REMEMBERED:
                    seen = {}
                rows += [[doc_id % (1 << 31), doc_id, start, stop, None] for start, stop in settled]
            yield sent_whole(whole)
            yield sent(rows)

    def settle(settled: list[list[int]], start: int, stop: int) -> None:
        if settled and start <= settled[-1][1]:
            settled[-1][1] = stop
        else:
            settled.append([start, stop])

    def sent_whole(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        anchor, doc, start, segment = zip(*rows, strict=True) if rows else [()] * 4
        return batch_of([anchor, doc, start, np.zeros(len(rows), np.int64), segment])

    def sent(rows: list[list]) -> pa.RecordBatch:
        return batch_of(list(zip(*rows, strict=True)) or [[]] * 5)

    def batch_of(columns: list) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "doc_id", "start", "stop", "segment"]
        )

    return run


def _meet(length: int):
    """Spans to remove, from segments sorted by anchor and document."""

    def repeated(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        doc, start, stop = (table.column(i).to_numpy() for i in (1, 2, 3))
        settled = table.column(4).is_null().to_numpy()
        anchor = table.column(0).to_numpy()
        same = anchor[1:] == anchor[:-1]
        met = (np.r_[False, same] | np.r_[same, False]) & ~settled
        found = [(doc[settled], start[settled], stop[settled])]
        if met.any():
            rows = np.flatnonzero(met)
            data = np.frombuffer(b"".join(table.column(4).take(pa.array(rows)).to_pylist()) + bytes(length), np.uint8)
            sizes = pc.binary_length(table.column(4)).to_numpy(zero_copy_only=False)[rows].astype(np.int64)
            counts = sizes - length + 1  # windows of each segment
            row = np.repeat(np.arange(len(rows)), counts)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            # Equal windows share their anchor, so the first of them is in the document with the smallest id.
            earliest = first_equal(data, (np.cumsum(sizes) - sizes)[row] + inside, length)
            of = doc[rows][row]
            gone = np.flatnonzero(of[earliest] < of)
            first = np.r_[True, (np.diff(gone) != 1) | (np.diff(row[gone]) != 0)][: len(gone)]
            last = np.r_[first[1:], True][: len(gone)]
            at, to = gone[first], gone[last]
            found.append((doc[rows][row[at]], start[rows][row[at]] + inside[at], start[rows][row[at]] + inside[to] + length))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["doc_id", "start", "stop"])

    def later(batch: pa.RecordBatch, smallest: dict[bytes, int], before: int) -> pa.RecordBatch:
        """Spans of windows that travelled alone, but for those of the first document with each."""
        gone = []
        for row, (key, doc, window) in enumerate(zip(*(batch.column(i).to_pylist() for i in (0, 1, 4)), strict=True)):
            if key != before:
                smallest.clear()
                before = key
            if smallest.setdefault(window, doc) != doc:
                gone.append(row)
        return batch.select(["doc_id", "start", "stop"]).take(pa.array(gone, pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        smallest: dict[bytes, int] = {}
        before = 0
        for batch in batches:
            alone = int(np.searchsorted(batch.column(0).to_numpy(), 0))
            if alone:
                yield later(batch.slice(0, alone), smallest, before)
                before = batch.column(0)[alone - 1].as_py()
                batch = batch.slice(alone)
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))  # the last anchor may go on in the next batch
            if last or (held and held[-1].column(0)[-1].as_py() != keys[0]):
                yield repeated(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield repeated(pa.Table.from_batches(held))

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of every text without its spans."""
    for batch in blocks(batches, 1):
        rows = []
        for doc_id, text, spans in zip(*batch.columns, strict=True):
            data, kept, end, removed, runs = utf8(text), hashlib.sha256(), 0, 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or []):
                if start > end or not runs:
                    kept.update(data[end:start])
                    runs += 1
                    end = start
                removed += max(0, stop - end)
                end = max(end, stop)
            kept.update(data[end:])
            rows.append((doc_id.as_py(), len(data), removed, runs, kept.hexdigest()))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        kinds = [batch.column(0).type, pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def meeting_segments(texts: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """Segments and windows of ``texts`` (doc_id, text) that may repeat, with the ``anchor`` under which they meet."""
    asked = texts.mapInArrow(_ask(length), ANCHORS)
    rows = F.count("*").over(Window.partitionBy("anchor", "known"))
    key = F.pmod(F.shiftright("anchor", UNUSED_BITS), F.lit(1 << 31)).cast("int")  # as short() does
    recurring = asked.withColumn("_rows", rows).where((F.col("known") != 0) | (F.col("_rows") > 1))
    recurring = stored(recurring.select("doc_id", key.alias("key"), "n"), "repeat-anchors")
    crowded = stored(recurring.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") > crowd).select("key"), "repeat-crowds")
    marked = recurring.join(crowded.withColumn("_crowded", F.lit(True)), "key", "left")
    listed = marked.groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.when(F.col("_crowded"), F.bitwise_not("key")).otherwise(F.col("key"))).alias("_anchors")
    )
    # A left join, like the one that cuts the texts, so that both use one shuffle of the texts.
    return with_lists(texts, listed).mapInArrow(_send(length), MEETING)


def repeated_spans(texts: DataFrame, length: int, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``start`` and ``stop`` of byte ranges to remove from ``texts`` (doc_id, text); ranges may overlap."""
    met = meeting_segments(texts, length, crowd).repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return met.mapInArrow(_meet(length), SPANS)


def with_lists(texts: DataFrame, lists: DataFrame) -> DataFrame:
    """``texts`` with the list that ``lists`` (_doc, list) has for each document, or NULL."""
    return texts.join(lists, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 50, crowd: int = CROWD) -> DataFrame:
    """Per document its size, the bytes and runs removed, and the SHA-256 of what is left.

    NULL and empty texts have no bytes.  A document never loses text to
    itself.  Rows without an id stay whole and remove nothing from others;
    rows that share an id must share their text.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    spans = repeated_spans(texts, length, crowd).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("start", "stop")).alias("_spans")
    )
    return with_lists(texts, spans).mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )
