"""The common envelope every feed is reduced to, and its inverse.

An envelope row is ``timestamp, ingest_ts, source, payload_json``: the event
time at full precision, the ingest clock, the feed label and the cleaned row
as one JSON object.  The payload holds every clean column in order, then the
feed label as ``source``; NULL members are omitted and times are UTC text cut
to milliseconds.  When a feed has its own field named like the label column
(social ``source`` = platform), the label replaces it in place and the
original value is appended as ``<name>_original``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import JSON_TIME_FORMAT, row_to_json
from feedline.spec import FeedSpec

ENVELOPE_COLUMNS = ("timestamp", "ingest_ts", "source", "payload_json")


def tag_feed(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Set ``source`` to the feed label, keeping a same-named payload field apart.

    For a feed whose own schema has ``source`` the original moves to
    ``source_original`` (NULL when the payload had none); for the others
    ``source`` is appended.
    """
    if spec.keep_original == "source":
        return df.withColumn("source_original", F.col("source")).withColumn("source", F.lit(spec.label))
    return df.withColumn("source", F.lit(spec.label))


def payload_columns(spec: FeedSpec) -> list[str]:
    """Members of the payload JSON, in order."""
    cols = list(spec.clean_columns)
    if spec.keep_original == "source":
        return cols + ["source_original"]
    return cols + ["source"]


def envelope(
    clean: DataFrame, spec: FeedSpec, json_options: dict[str, str] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Project cleaned rows of one feed onto the envelope (``json_options`` as in
    :func:`feedline.functions.row_to_json`), with the columns ``keep`` behind it."""
    tagged = tag_feed(clean, spec)
    return tagged.select(
        F.col("timestamp"),
        F.col("ingest_ts"),
        F.col("source"),
        row_to_json(*payload_columns(spec), options=json_options).alias("payload_json"),
        *keep,
    )


def union_feeds(*envelopes: DataFrame) -> DataFrame:
    """UNION ALL by column name; rows alike across feeds are all kept."""
    return reduce(lambda a, b: a.unionByName(b), envelopes)


def clean_schema(spec: FeedSpec) -> T.StructType:
    """Schema of a cleaned feed, as read back from a payload."""
    fields = list(spec.schema.fields)
    fields += [T.StructField(name, T.DoubleType(), True) for name, _ in spec.derived]
    fields.append(T.StructField("ingest_ts", T.TimestampType(), True))
    return T.StructType(fields)


def unpack(envelopes: DataFrame, spec: FeedSpec) -> DataFrame:
    """Read one feed's rows of an envelope table back into typed clean columns.

    Absent members come back NULL; times carry milliseconds only.
    """
    schema = clean_schema(spec)
    opts = {"timeZone": "UTC", "timestampFormat": JSON_TIME_FORMAT}
    parsed = envelopes.where(F.col("source") == spec.label).select(
        F.from_json("payload_json", schema, opts).alias("_row")
    )
    cols: list[Column] = [F.col(f"_row.{f.name}").alias(f.name) for f in schema.fields]
    return parsed.select(*cols)
