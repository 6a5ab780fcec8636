"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Scores are exact inner products of integer vectors, found by table lookups in
place of multiplications (the "Four Russians" method).  For every group of
eight dimensions an anchor has a table with the sums of all 256 subsets of
its eight entries.  The other rows are stored as bit planes, so that the same
bit of eight entries makes one byte.  That byte is the index into the table;
sums of one plane are added, doubled and added to the next plane's.

Anchors are taken in blocks of a fixed size.  Each block is sent to all tasks,
which scan the stored rows where they are, so every anchor meets every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedline.llm.tables import numbered, stored
from feedline.llm.vectors import matrix
from feedline.session import new_work_dir

#: Anchors sent to the tasks at once, and those scored at once in a task.
ANCHORS, TOGETHER = 4096, 256
#: Rows scored at once; with TOGETHER this keeps sums in the processor's cache.
ROWS = 512


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """(rows, planes, groups) bytes of non-negative integers, highest plane first, eight dimensions per byte."""
    bits = values[:, None, :] >> np.arange(planes - 1, -1, -1)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors) sums of every subset of eight entries; the first entry is the highest bit of the subset."""
    count, width = anchors.shape
    groups = -(-width // 8)
    eights = np.zeros((groups * 8, count), np.int64)
    eights[:width] = anchors.T
    small = np.abs(anchors).sum(axis=1).max(initial=0) < 1 << 15  # then whole planes fit as well
    tables = np.zeros((groups, 256, count), np.int16 if small else np.int64)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + eights[7 - bit :: 8][:, None, :].astype(tables.dtype)
    return tables


def scores(packed: np.ndarray, tables: np.ndarray, least: int, sums: np.ndarray) -> np.ndarray:
    """Inner products of packed rows (their entries less ``least``) with the anchors of ``tables``, whose entries sum to ``sums``."""
    reach = (int(np.abs(tables).max(initial=0)) * len(tables) << packed.shape[1]) + int(np.abs(least * sums).max(initial=0))
    total = np.zeros((len(packed), tables.shape[2]), np.int32 if reach < 1 << 31 else np.int64)
    part, one = (np.empty(total.shape, tables.dtype) for _ in range(2))
    index = np.ascontiguousarray(packed.transpose(1, 2, 0)).astype(np.intp)
    for plane in index:
        np.take(tables[0], plane[0], axis=0, out=part, mode="clip")
        for table, bytes_of in zip(tables[1:], plane[1:], strict=True):
            np.take(table, bytes_of, axis=0, out=one, mode="clip")
            part += one
        total <<= 1
        total += part
    return total + (least * sums).astype(total.dtype)


class Best:
    """The ``count`` highest scores of every anchor so far, equal ones by ascending id."""

    def __init__(self, count: int, anchors: int) -> None:
        self.count, self.anchors = count, anchors
        self.anchor = self.score = self.id = np.zeros(0, np.int64)
        self.least = np.full(anchors, np.iinfo(np.int64).min)  # what a score must reach to matter

    def add(self, anchor: np.ndarray, score: np.ndarray, whose: np.ndarray) -> None:
        """Offers scores with the numbers of their anchors and the ids of their rows."""
        if not len(anchor):
            return
        anchor, score, whose = (
            np.concatenate(pair) for pair in ((self.anchor, anchor), (self.score, score), (self.id, whose))
        )
        order = np.lexsort((whose, -score, anchor))
        anchor, score, whose = anchor[order], score[order], whose[order]
        place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        last = place == self.count - 1
        self.least[anchor[last]] = score[last]
        kept = place < self.count
        self.anchor, self.score, self.id = anchor[kept], score[kept], whose[kept]


def packed_rows(rows: DataFrame, least: int, planes: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` with the vectors as ``planes`` of their entries less ``least``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = [row.tobytes() for row in bit_planes(matrix(batch.column(2)) - least, planes)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(made)], ["id", "label", "planes"])

    return rows.select("id", "label", "vector").mapInArrow(pack, "id long, label long, planes binary")


def highest(
    packed: DataFrame,
    anchors: tuple[np.ndarray, np.ndarray, np.ndarray],
    least: int,
    planes: int,
    count: int,
    bands: np.ndarray | None = None,
) -> DataFrame:
    """The highest scores of every anchor, first over each task's rows and then over all.

    ``anchors`` holds ids, labels and vectors.  Without ``bands`` other rows
    of the anchor's label compete.  ``bands`` (anchors, bands, 2) gives lowest
    and highest allowed scores; rows of other labels compete in each band.
    Returns ``anchor`` (its number), ``band``, ``place`` from 1, ``id`` and ``score``.
    """
    own_ids, own_labels, vectors = anchors
    everything = np.iinfo(np.int64)
    limits = np.tile(np.array([everything.min, everything.max]), (len(own_ids), 1, 1)) if bands is None else bands
    lists = limits.shape[1]
    groups = -(-vectors.shape[1] // 8)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[Best]] = {}
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy() for i in (0, 1))
            packed_bytes = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(ids), planes, groups)
            for first in range(0, len(own_ids), TOGETHER):
                some = slice(first, first + TOGETHER)
                tables, sums = subset_sums(vectors[some]), vectors[some].sum(axis=1)
                near = np.flatnonzero(np.isin(labels, own_labels[some])) if bands is None else np.arange(len(ids))
                tops = held.setdefault(first, [Best(count, len(sums)) for _ in range(lists)])
                low, high = limits[some, :, 0], limits[some, :, 1]
                for at in range(0, len(near), ROWS):
                    rows = near[at : at + ROWS]
                    found = scores(packed_bytes[rows], tables, least, sums)
                    # Most scores are out of reach of every band of their anchor.
                    needed = np.maximum(low, np.stack([top.least for top in tops], axis=1))
                    row, anchor = np.nonzero((found >= needed.min(axis=1)) & (found <= high.max(axis=1)))
                    score, row = found[row, anchor].astype(np.int64), rows[row]
                    alike = labels[row] == own_labels[anchor + first]
                    fit = alike & (ids[row] != own_ids[anchor + first]) if bands is None else ~alike
                    for band, top in enumerate(tops):
                        kept = fit & (score >= needed[anchor, band]) & (score <= high[anchor, band])
                        top.add(anchor[kept], score[kept], ids[row[kept]])
        for first, band, top in [(f, b, top) for f, tops in held.items() for b, top in enumerate(tops)]:
            made = [top.anchor + first, np.full(len(top.id), band), top.id, top.score]
            yield pa.RecordBatch.from_arrays([pa.array(m, pa.int64()) for m in made], ["anchor", "band", "id", "score"])

    found = packed.mapInArrow(scan, "anchor long, band long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= count)


def hard_negatives(
    rows: DataFrame,
    anchor: str,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
) -> DataFrame:
    """Hard negatives of every row where the boolean column ``anchor`` is true.

    ``rows`` has an integer ``id``, an integer ``label`` and ``vector``, a list
    of longs of one common length, none of them NULL.  An anchor's positives
    are its best other rows of its label.  For each, its negatives are the best
    rows of other labels that score from ``least_percent`` to ``most_percent``
    of the positive's score.  Higher scores come first, then smaller ids.  Rows
    with an anchor's own id count as the anchor.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; pairs without any negative have no row.
    """
    spark = rows.sparkSession
    whole = [F.col(c).cast("long").alias(c) for c in ("id", "label")]
    rows = stored(rows.select(*whole, "vector", F.col(anchor).alias("anchor")), "vectors")
    least, most = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if least is None:
        return spark.createDataFrame([], schema)
    planes = max(1, (most - least).bit_length())
    packed = stored(packed_rows(rows, least, planes), "bit-planes")
    # Anchors of one label stand together, so that their own kind is found without scoring all rows.
    queries = numbered(rows.where("anchor").select("id", "label", "vector"), F.struct("label", "id", "vector"), "anchors")
    queries = stored(queries.withColumn("block", F.floor(F.col("position") / ANCHORS)), "anchor-blocks")
    folder = new_work_dir(spark, "hard-negatives")
    blocks = queries.agg(F.max("block")).first()[0]
    for block in range(0 if blocks is None else blocks + 1):
        one = queries.where(F.col("block") == block).orderBy("position").select("id", "label", "vector").toArrow().combine_chunks()
        ids, labels = one["id"].to_numpy(), one["label"].to_numpy()
        anchors = ids, labels, matrix(one["vector"].combine_chunks())
        own = highest(packed, anchors, least, planes, positives).toArrow()  # at most ANCHORS * positives rows
        who, place, score = own["anchor"].to_numpy(), own["place"].to_numpy() - 1, own["score"].to_numpy()
        bands = np.tile(np.array([1, 0]), (len(ids), positives, 1))  # empty unless there is such a positive
        bands[who, place] = np.stack([-(-least_percent * score // 100), most_percent * score // 100], axis=1)
        known = spark.createDataFrame(
            pa.table(
                {"anchor": who, "band": place.astype(np.int64), "anchor_id": ids[who], "positive_id": own["id"], "positive_score": score}
            )
        )
        found = highest(packed, anchors, least, planes, negatives, bands)
        found.join(F.broadcast(known), ["anchor", "band"]).select(  # as many rows as `own`
            "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder) if blocks is not None else spark.createDataFrame([], schema)
