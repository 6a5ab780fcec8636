"""Feed descriptions.

A feed is described once, as data: its topic, the declared payload schema,
the fields a usable record must carry, the defaults and normalisations the
cleaner applies, and the key that identifies one logical event.  Every
operator in the library takes a :class:`FeedSpec`, so adding a feed means
adding a spec, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Metadata columns every parsed record carries, in this order.
RECORD_COLUMNS = ("partition", "offset", "arrival_ts")

# Arrival order of records: broker time, then partition, then offset.
ARRIVAL_ORDER = ("arrival_ts", "partition", "offset")


@dataclass(frozen=True)
class FeedSpec:
    """Declarative description of one JSON feed.

    label       feed name used in envelopes and dead letters ('web', ...)
    topic       topic / table the raw records come from
    schema      declared payload fields, in producer order
    required    fields that must be present and readable to accept a record
    key         dedup key identifying one logical event
    defaults    value used when a field is NULL after parsing
    upper       fields upper-cased after defaults
    lower       fields lower-cased after defaults
    trim_spaces fields stripped of leading/trailing U+0020 only
    derived     extra columns appended by the cleaner, name -> builder
    event_time  event-time column for watermarks
    lateness    watermark delay
    keep_original  payload field that the feed tag would overwrite; it is kept
                   in the envelope under ``<name>_original``
    """

    label: str
    topic: str
    schema: T.StructType
    required: tuple[str, ...]
    key: tuple[str, ...]
    defaults: dict[str, Any] = field(default_factory=dict)
    upper: tuple[str, ...] = ()
    lower: tuple[str, ...] = ()
    trim_spaces: tuple[str, ...] = ()
    derived: tuple[tuple[str, Callable[[], Column]], ...] = ()
    event_time: str = "timestamp"
    lateness: str = "10 minutes"
    keep_original: str | None = None

    @property
    def fields(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)

    @property
    def clean_columns(self) -> tuple[str, ...]:
        """Columns of the cleaned feed, in order."""
        return self.fields + tuple(name for name, _ in self.derived) + ("ingest_ts",)


def _s(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


WEB_SCHEMA = T.StructType(
    [
        _s("timestamp", T.TimestampType()),
        _s("ip", T.StringType()),
        _s("method", T.StringType()),
        _s("url", T.StringType()),
        _s("status", T.IntegerType()),
        _s("user_agent", T.StringType()),
        _s("session_id", T.StringType()),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        _s("timestamp", T.TimestampType()),
        _s("transaction_id", T.StringType()),
        _s("user_id", T.StringType()),
        _s("product_id", T.StringType()),
        _s("price", T.DoubleType()),
        _s("quantity", T.IntegerType()),
        _s("currency", T.StringType()),
    ]
)

SOCIAL_SCHEMA = T.StructType(
    [
        _s("timestamp", T.TimestampType()),
        _s("post_id", T.StringType()),
        _s("user_id", T.StringType()),
        _s("text", T.StringType()),
        _s("source", T.StringType()),
        _s("lang", T.StringType()),
    ]
)


def _line_amount() -> Column:
    return (F.col("price") * F.col("quantity")).cast("double")


WEB = FeedSpec(
    label="web",
    topic="web_logs",
    schema=WEB_SCHEMA,
    required=("timestamp", "ip", "url"),
    key=("session_id", "timestamp"),
    defaults={"status": 0, "method": "GET"},
    upper=("method",),
)

SALES = FeedSpec(
    label="sales",
    topic="sales_transactions",
    schema=SALES_SCHEMA,
    required=("timestamp", "transaction_id", "user_id", "product_id"),
    key=("transaction_id",),
    defaults={"price": 0.0, "quantity": 1},
    derived=(("amount", _line_amount),),
)

SOCIAL = FeedSpec(
    label="social",
    topic="social_feeds",
    schema=SOCIAL_SCHEMA,
    required=("timestamp", "post_id", "user_id", "text"),
    key=("post_id",),
    defaults={"lang": "en"},
    lower=("lang",),
    trim_spaces=("text",),
    keep_original="source",
)

#: The progress log of streams, read as a feed.  It is not one of the captured topics in FEEDS.
PROGRESS = FeedSpec(
    label="progress",
    topic="query_progress",
    schema=T.StructType(
        [
            _s("timestamp", T.TimestampType()),
            _s("runId", T.StringType()),
            _s("batchId", T.IntegerType()),
            _s("name", T.StringType()),
            _s("numInputRows", T.IntegerType()),
            _s("inputRowsPerSecond", T.DoubleType()),
        ]
    ),
    required=("timestamp", "runId", "batchId"),
    key=("runId", "batchId"),
    defaults={"inputRowsPerSecond": 0.0},
)

FEEDS: dict[str, FeedSpec] = {spec.label: spec for spec in (WEB, SALES, SOCIAL)}


def feed(label: str) -> FeedSpec:
    """Look up a built-in feed by label ('web', 'sales' or 'social')."""
    return FEEDS[label]
