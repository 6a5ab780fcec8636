"""Web archives: write pages as WARC records, give every record its own gzip member, read them back.

Many archives are one gzip stream from end to end, so that reaching a record
means inflating everything before it.  :func:`normalise` inflates such a
file once, writes each record as a gzip member of its own and returns an
index with the archive, offset and length of every record.

Spark's text reader and writer move the bytes, so archives can live in any
store Spark reaches, tasks can be repeated, and no file has to fit in memory:

* A record ends in a line feed, which the writer adds as its line separator.
* The reader cuts a stream at blank lines; the parser puts it together again.
* A gzip member ends with the high byte of the record's size, which is zero
  below 16 MB, so the separator between members is that zero byte.  Longer
  records get an empty member at the end, which inflates to nothing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import stored

BLANK_LINE = b"\r\n\r\n"
#: Bytes inflated at a time while members are told apart.
CHUNK = 1 << 16
INDEX = "page_id bigint, record_type string, part int, file int, offset bigint, length bigint"
PAGES = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in base 32: 40 bits at a time through base-32 digits, spelled in the usual alphabet."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def urn(page_id: Column) -> Column:
    """Record id of a page."""
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def records(pages: DataFrame, page_id: str, url: str, html: str, date: str, min_revisit: int) -> DataFrame:
    """One ``record`` (text without its last line feed) per page.

    Of the pages whose equal payload has at least ``min_revisit`` bytes, the
    one with the smallest id holds it; the others refer to that one.
    """
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    made = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), body.alias("body"))
    digest = sha1_base32(F.col("body"))
    first = stored(
        made.where(F.octet_length("body") >= min_revisit)
        .groupBy(digest.alias("digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
        .select("digest", "first_id"),
        "warc-copies",
    )
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False)) | (
        F.col("page_id").isNull() & F.col("first_id").isNotNull()
    )
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("body").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("body").cast("string")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: "),
        urn(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "")), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                urn(F.col("first_id")),
            ),
        ).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
    )
    joined = made.withColumn("digest", digest).join(first, "digest", "left").withColumn("block", block)
    length = F.octet_length("block").cast("string")
    return joined.select(F.concat(head, length, F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n\r")).alias("record"))


def write_monolithic(made: DataFrame, path: str) -> None:
    """Archives that are one gzip stream each."""
    made.write.option("compression", "gzip").option("lineSep", "\n").text(path)


def split_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(headers, block, whole record) of a stream that was cut at its blank lines."""
    held, need, start = bytearray(), 0, 0
    headers: dict[str, str] = {}
    for piece in pieces:
        held += piece
        held += BLANK_LINE
        while held and len(held) >= need:
            if not start:
                start = held.find(BLANK_LINE) + 4
                lines = bytes(held[: start - 4]).decode("utf-8", "replace").split("\r\n")[1:]
                headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
                need = start + int(headers["content-length"]) + len(BLANK_LINE)
            if len(held) < need:
                break
            whole = bytes(held[:need])
            del held[:need]
            yield headers, whole[start:-4], whole
            need = start = 0


def _id_of(urn: str | None) -> int | None:
    number = (urn or "").rpartition(":")[2].rstrip(">")
    return int(number) if number else None


def _members(records_per_file: int):
    """One gzip member per record, with its place in the archive this task writes."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            yield from (v.as_buffer().to_pybytes() for v in batch.column(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        for number, (headers, _, whole) in enumerate(split_records(pieces(batches))):
            member = gzip.compress(whole, compresslevel=5, mtime=0)
            if member[-1]:
                member += gzip.compress(b"", mtime=0)
            if number % records_per_file == 0:
                offset = 0
            row = (
                _id_of(headers.get("warc-record-id")), headers["warc-type"], part, number // records_per_file,
                offset, len(member), member[:-1],
            )
            offset += len(member)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("record_type", pa.string()), ("part", pa.int32()), ("file", pa.int32()),
         ("offset", pa.int64()), ("length", pa.int64()), ("member", pa.binary())]
    )
    return run


def normalise(spark: SparkSession, monolithic: str, archives: str, index: str, records_per_file: int = 5000) -> None:
    """Rewrite the archives below ``monolithic`` with one gzip member per record, and index them.

    ``index`` gets one row per record: its archive is the file of ``archives``
    named ``part-<part>-...-c<file>``, and its member takes ``length`` bytes
    from ``offset``.  ``records_per_file`` keeps archives small enough to be
    opened whole.
    """
    stream = spark.read.option("lineSep", BLANK_LINE.decode()).text(monolithic).select(F.col("value").cast("binary"))
    members = stream.mapInArrow(_members(records_per_file), f"{INDEX}, member binary").persist(StorageLevel.DISK_ONLY)
    try:
        members.select(F.col("member").cast("string")).write.option("lineSep", "\0").option(
            "maxRecordsPerFile", records_per_file
        ).text(archives)
        members.drop("member").write.parquet(index)
    finally:
        members.unpersist()


def inflated(content: memoryview) -> Iterator[bytes]:
    """The gzip members of an archive, one by one."""
    at = 0
    while at < len(content):
        member, out = zlib.decompressobj(31), []
        while not member.eof:
            piece = content[at : at + CHUNK]
            if not piece:
                raise ValueError("archive ends inside a record")
            out.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        yield b"".join(out)


def read_archives(spark: SparkSession, archives: str) -> DataFrame:
    """Every record's page: id, size and SHA-1 of the full payload, record type and the page it refers to.

    A revisit has no payload of its own; its HTTP headers give the size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield pa.RecordBatch.from_pylist([page(m) for m in inflated(memoryview(content.as_buffer())) if m], schema)

    def page(member: bytes) -> dict:
        headers, block, _ = next(split_records([member[:-4]]))
        head, _, body = block.partition(BLANK_LINE)
        size = next(line for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        whole = headers["warc-type"] == "response"
        return {
            "page_id": _id_of(headers.get("warc-record-id")),
            "payload_bytes": len(body) if whole else int(size.partition(b":")[2]),
            "payload_digest": base64.b32encode(hashlib.sha1(body).digest()).decode()
            if whole
            else headers["warc-payload-digest"].partition(":")[2],
            "record_type": headers["warc-type"],
            "refers_to": _id_of(headers.get("warc-refers-to")),
        }

    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
         ("record_type", pa.string()), ("refers_to", pa.int64())]
    )
    return spark.read.format("binaryFile").load(archives).select("content").mapInArrow(run, PAGES)
