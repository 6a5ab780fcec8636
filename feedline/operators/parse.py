"""Schema-driven JSON parsing and routing of records.

Every record is parsed once with ``from_json`` against the feed's declared
schema plus a corrupt-record column, then classified with one expression:

1. ``empty``            the payload is NULL or only white space;
2. accepted (NULL)      a JSON object whose required fields are non-NULL and
                        readable (``strict`` also demands that every present
                        field is readable);
3. ``malformed``        not a JSON object, or some declared field unreadable;
4. ``missing_required`` a JSON object that lacks a required field.

Parsing rules: text is the payload decoded as UTF-8 with bad bytes replaced
by U+FFFD; names are case-sensitive and unknown fields are ignored; anything
after the first JSON object is ignored; a string field takes the text of any
JSON scalar (or an object's JSON text); an int needs a 32-bit JSON integer,
a double a JSON number (no NaN/Infinity tokens); a timestamp is ISO-8601
text with ``T`` or a space, up to 6 fraction digits, ``Z``, an offset or no
zone (read as UTC), or epoch seconds as a JSON integer.  Unreadable optional
fields become NULL.  Typed fields are NULL on rejected rows.

Nothing is dropped here: rejected records stay in the frame with their raw
text and reason, so the dead-letter route and the valid route are two
filters over one parse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedline.functions import decode_utf8, is_blank
from feedline.spec import FeedSpec

EMPTY = "empty"
MALFORMED = "malformed"
MISSING_REQUIRED = "missing_required"
REASONS = (EMPTY, MALFORMED, MISSING_REQUIRED)

_CORRUPT = "_corrupt_record"
_PARSED = "_parsed"

# from_json options that give the parsing rules above.
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "timeZone": "UTC",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
}

PARSED_META = ("topic", "partition", "offset", "arrival_ts", "raw_payload", "reason")


def _all(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


# ISO-8601 text a timestamp field accepts: date, 'T' or a space, time with up to
# six fraction digits, then 'Z', an offset or nothing (read as UTC).
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Epoch seconds whose microseconds still fit a 64-bit timestamp.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _read_schema(spec: FeedSpec) -> T.StructType:
    """The declared schema as handed to ``from_json``: timestamp fields are read as
    VARIANT, which keeps the JSON type, so that text and epoch numbers can be told
    apart and checked exactly; every other field keeps its declared type."""
    fields = [
        T.StructField(f.name, T.VariantType(), True) if isinstance(f.dataType, T.TimestampType) else f
        for f in spec.schema.fields
    ]
    return T.StructType(fields + [T.StructField(_CORRUPT, T.StringType(), True)])


def timestamp_of(kind: Column, text: Column) -> Column:
    """Timestamp of a JSON value given its VARIANT type name and text: ISO-8601 text
    or epoch seconds, else NULL (calendar-invalid text included)."""
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    utc_text = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    seconds = text.try_cast("decimal(20,6)")
    is_number = kind.isin(*_INTEGER_TYPES, "DOUBLE") | kind.startswith("DECIMAL")
    return (
        F.when(is_number & (F.abs(seconds) <= _MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))
        .when((kind == "STRING") & text.rlike(TIMESTAMP_TEXT), utc_text.try_cast("timestamp"))
    )


def _parse(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Decode and parse each record exactly once.

    Output: the record metadata, ``raw_payload``, and ``_parsed``: a struct with
    every declared field typed, ``_corrupt_record``, and ``_unreadable``, true
    when some declared field is present but cannot be read.

    The parsed struct is produced by a one-element ``explode``: the optimizer
    may not move filters on its fields below that generator, so ``from_json``
    runs once per record instead of once per filter that references a field
    (predicate pushdown would otherwise copy the call into every condition).
    The typed struct built from it sits behind a second one for the same
    reason; the VARIANT type name and text of each timestamp field are
    projected in between, where common subexpressions are shared.
    """
    text = records.select(
        "topic", "partition", "offset", "arrival_ts", decode_utf8("value").alias("raw_payload")
    )
    raw = F.from_json("raw_payload", _read_schema(spec), JSON_READ_OPTIONS)
    exploded = text.select("*", F.explode(F.array(raw)).alias("_raw"))
    # A text field takes an array's JSON as its text.  Only where a value looks like one are the types read too.
    texts = [f.name for f in spec.schema.fields if isinstance(f.dataType, T.StringType)]
    typed_again = T.StructType([T.StructField(name, T.VariantType()) for name in texts])
    bracket = reduce(lambda a, b: a | b, [F.coalesce(F.col(f"_raw.{name}").startswith("["), F.lit(False)) for name in texts], F.lit(False))
    again = F.when(bracket, F.from_json("raw_payload", typed_again, {**JSON_READ_OPTIONS, "columnNameOfCorruptRecord": "_none"}))
    exploded = exploded.withColumn("_types", again)
    times = [f.name for f in spec.schema.fields if isinstance(f.dataType, T.TimestampType)]
    described = exploded.select(
        "*",
        *[F.schema_of_variant(F.col(f"_raw.{name}")).alias(f"_kind_{name}") for name in times],
        *[F.variant_get(F.col(f"_raw.{name}"), "$", "string").alias(f"_text_{name}") for name in times],
    )
    typed, bad_values = [], []
    for f in spec.schema.fields:
        if f.name in times:
            kind, value = F.col(f"_kind_{f.name}"), F.col(f"_text_{f.name}")
            ts = timestamp_of(kind, value)
            bad_values.append(kind.isNotNull() & (kind != "VOID") & ts.isNull())
            typed.append(ts.alias(f.name))
        elif f.name in texts:
            is_array = F.coalesce(F.schema_of_variant(F.col(f"_types.{f.name}")).startswith("ARRAY"), F.lit(False))
            bad_values.append(is_array)
            typed.append(F.when(~is_array, F.col(f"_raw.{f.name}")).alias(f.name))
        else:
            typed.append(F.col(f"_raw.{f.name}").alias(f.name))
    corrupt = F.col(f"_raw.{_CORRUPT}")
    unreadable = corrupt.isNotNull()
    for bad in bad_values:
        unreadable = unreadable | F.coalesce(bad, F.lit(False))
    parsed = F.struct(*typed, corrupt.alias(_CORRUPT), unreadable.alias("_unreadable"))
    return described.select(
        "topic", "partition", "offset", "arrival_ts", "raw_payload", F.explode(F.array(parsed)).alias(_PARSED)
    )


def _field(name: str) -> Column:
    return F.col(f"{_PARSED}.{name}")


def parse_records(records: DataFrame, spec: FeedSpec, strict: bool = False) -> DataFrame:
    """Parse topic records of one feed.

    Input: topic records (``topic, partition, offset, arrival_ts, value``).
    Output: ``topic, partition, offset, arrival_ts, raw_payload, reason`` and
    the declared fields, one row per input row.  Works on batch and
    streaming frames alike; holds no state.
    """
    parsed = _parse(records, spec)
    required_ok = _all([_field(name).isNotNull() for name in spec.required])
    unreadable = _field("_unreadable")
    accepted = (required_ok & ~unreadable) if strict else required_ok
    reason = (
        F.when(is_blank("raw_payload"), F.lit(EMPTY))
        .when(accepted, F.lit(None).cast("string"))
        .when(unreadable, F.lit(MALFORMED))
        .otherwise(F.lit(MISSING_REQUIRED))
    )
    classified = parsed.withColumn("reason", reason)
    typed = [
        F.when(F.col("reason").isNull(), _field(f.name)).cast(f.dataType).alias(f.name)
        for f in spec.schema.fields
    ]
    return classified.select(*PARSED_META, *typed)


def parse_fields_kept(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every record with the fields that could be read, whatever its reason.

    All fields are NULL when the payload is blank or not a JSON object, and
    an unreadable field is NULL.  This is what the required-field filter
    looks at; its kept rows are exactly the accepted rows of
    :func:`parse_records`.
    """
    parsed = _parse(records, spec)
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        *[_field(f.name).alias(f.name) for f in spec.schema.fields],
    )


def route_valid(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Accepted records flattened to the declared columns, with arrival metadata."""
    return parsed.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "arrival_ts", *spec.fields
    )


def route_invalid(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Dead-letter rows: feed, partition, offset, arrival_ts, raw_payload, reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(spec.label).alias("feed"),
        "partition",
        "offset",
        "arrival_ts",
        "raw_payload",
        "reason",
    )
