"""Payloads read member by member, whatever their names: what a declared schema would not show.

A payload's top-level members become a list in the order of the text, with
repeated names kept.  Each has its JSON type and its text, from which a value
can be read by the rules of :mod:`feedline.operators.parse`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import decode_utf8
from feedline.operators.dedup import one_copy
from feedline.operators.parse import JSON_READ_OPTIONS, timestamp_of
from feedline.spec import FeedSpec

_OPTIONS = {name: value for name, value in JSON_READ_OPTIONS.items() if name != "columnNameOfCorruptRecord"}
#: Type names of VARIANT values by JSON type; all others are numbers.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def members(payload: str) -> Column:
    """``name``, ``kind`` (VARIANT type name) and ``text`` of every member; NULL if the text does not begin with an object."""
    values = F.from_json(payload, "map<string, variant>", _OPTIONS)
    texts = F.from_json(payload, "map<string, string>", _OPTIONS)
    kinds = F.transform(F.map_values(values), lambda v: F.coalesce(F.schema_of_variant(v), F.lit("VOID")))
    return F.arrays_zip(F.map_keys(values).alias("name"), kinds.alias("kind"), F.map_values(texts).alias("text"))


def json_type(kind: Column) -> Column:
    """JSON type of a VARIANT type name."""
    named = [F.when(kind.startswith(name), F.lit(json)) for name, json in _JSON_TYPES.items()]
    return F.coalesce(*named, F.lit("number"))


def value_of(dtype: T.DataType, kind: Column, text: Column) -> Column:
    """The member's value for a field of this type, NULL if it is null or cannot be read."""
    number = json_type(kind) == "number"
    if isinstance(dtype, T.TimestampType):
        return timestamp_of(kind, text)
    if isinstance(dtype, T.IntegerType):
        return F.when(number & text.rlike(r"^-?\d+$"), text.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return F.when(number, text.try_cast("double"))
    return F.when((json_type(kind) != "array") & (kind != "VOID"), text)


def schema_drift(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every field name and JSON type in a feed's payloads, accepted or not.

    One row per ``field`` and ``json_type``: whether the feed ``declared`` the
    name, how many ``records`` have such a member, how many of them hold an
    ``unreadable`` value (NULL if not declared), and when the first and the
    last arrived.  A name repeated in a record counts once per type.
    """
    distinct = one_copy(records.select("partition", "offset", "arrival_ts", decode_utf8("value").alias("payload")))
    read = distinct.select("arrival_ts", F.explode(F.array(members("payload"))).alias("members"))

    def unreadable(m: Column) -> Column:
        values = [F.when(m["name"] == f.name, value_of(f.dataType, m["kind"], m["text"]).isNotNull()) for f in spec.schema.fields]
        return ~F.coalesce(*values, F.lit(True)) & (m["kind"] != "VOID")

    def once(found: Column) -> Column:  # as texts, which are compared by hash
        return F.array_distinct(F.transform(found, lambda m: F.concat_ws(" ", json_type(m["kind"]), m["name"])))

    # Repeats are dropped inside each record, so that only sums per name and type are kept and shuffled.
    kinds = read.select("arrival_ts", once(F.col("members")).alias("all"), once(F.filter("members", unreadable)).alias("bad"))
    found = kinds.select("arrival_ts", "bad", F.explode("all").alias("kind"))
    declared = F.col("field").isin(*spec.fields)
    return found.groupBy("kind").agg(
        F.count("*").alias("records"),
        F.count_if(F.array_contains("bad", F.col("kind"))).alias("unreadable"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    ).withColumns(
        {"json_type": F.substring_index("kind", " ", 1), "field": F.expr("substring(kind, instr(kind, ' ') + 1)")}
    ).select(
        F.lit(spec.label).alias("feed"), "field", "json_type", declared.alias("declared"),
        "records", F.when(declared, F.col("unreadable")).alias("unreadable"), "first_arrival", "last_arrival",
    )


def read_tolerantly(rejects: DataFrame, spec: FeedSpec) -> DataFrame:
    """Dead letters of one feed with the feed's fields read again by looser rules.

    Names match whatever their case: an exactly spelled one goes first, then
    the first in the text.  A missing or unreadable event time becomes the
    time of arrival.  ``saved`` tells whether all required fields are there now.
    """

    def field(f: T.StructField) -> Column:
        exact = F.filter("_members", lambda m: m["name"] == f.name)
        alike = F.filter("_members", lambda m: F.lower(m["name"]) == f.name.lower())
        chosen = F.coalesce(F.get(exact, F.lit(0)), F.get(alike, F.lit(0)))
        value = value_of(f.dataType, chosen["kind"], chosen["text"])
        if f.name == spec.event_time:
            value = F.when(F.col("_members").isNotNull(), F.coalesce(value, F.col("arrival_ts")))
        return value.alias(f.name)

    split = rejects.select("*", F.explode(F.array(members("raw_payload"))).alias("_members"))
    read = split.select(*rejects.columns, *[field(f) for f in spec.schema.fields])
    there = [F.col(name).isNotNull() for name in spec.required]
    return read.withColumn("saved", F.array_min(F.array(*there)))
