"""Batch reports and jobs over a folder of captured topic tables.

Every function takes ``(spark, base)`` where ``base`` holds the topic tables
(``web_logs.parquet``, ``sales_transactions.parquet``,
``social_feeds.parquet``), and returns a lazy DataFrame with the columns
documented on the function.  They replay captured data, so the ingest clock
defaults to one fixed instant (:data:`REPLAY_CLOCK`) and a replay is
reproducible; pass ``clock=None`` to stamp the real start time instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.functions import clock_column, row_to_json
from feedline.operators import audit
from feedline.operators.dedup import keep_latest, late_flags
from feedline.operators.envelope import tag_feed, union_feeds, unpack
from feedline.operators.members import schema_drift
from feedline.operators.parse import parse_fields_kept
from feedline.operators.quality import fill_defaults, line_amount as add_line_amount
from feedline.operators.quality import normalize_case, require_fields, stamp_ingest, trim_text
from feedline.plans import feeds
from feedline.plans.feeds import REPLAY_CLOCK, Clock
from feedline.sources import decoded_records, distinct_records, from_offsets, start_offsets_at
from feedline.spec import FEEDS, SALES, SOCIAL, WEB, FeedSpec

# Broker time from which the offset scan report starts reading each partition.
SCAN_FROM = "2025-03-04T00:00:00Z"


# ---------------------------------------------------------------- parsing

def _parse_report(spark: SparkSession, base: str, spec: FeedSpec) -> DataFrame:
    p = feeds.parsed(spark, base, spec)
    return p.select("partition", "offset", "arrival_ts", "raw_payload", "reason", *spec.fields)


def parse_web_json(spark: SparkSession, base: str) -> DataFrame:
    """Every web record with raw text, arrival metadata, reject reason and typed fields."""
    return _parse_report(spark, base, WEB)


def parse_sales_json(spark: SparkSession, base: str) -> DataFrame:
    """Every sales record with raw text, arrival metadata, reject reason and typed fields."""
    return _parse_report(spark, base, SALES)


def parse_social_json(spark: SparkSession, base: str) -> DataFrame:
    """Every social record with raw text, arrival metadata, reject reason and typed fields."""
    return _parse_report(spark, base, SOCIAL)


def valid_sales_records(spark: SparkSession, base: str) -> DataFrame:
    """Accepted sales records, flattened, with partition, offset and arrival_ts; no cleaning."""
    return feeds.accepted(spark, base, SALES).drop("topic")


def strict_reject_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales records classified in strict mode: any unreadable field makes a record malformed."""
    return feeds.parsed(spark, base, SALES, strict=True).select("partition", "offset", "reason")


def reject_records(spark: SparkSession, base: str) -> DataFrame:
    """Dead-letter rows of all three feeds: feed, partition, offset, arrival_ts, raw_payload, reason."""
    return feeds.all_rejects(spark, base)


def feed_scan_offsets(spark: SparkSession, base: str) -> DataFrame:
    """The web topic read from per-partition starting offsets, key and value as text.

    The starting offsets are derived from the table itself: per partition the
    first offset whose broker time is at or after :data:`SCAN_FROM`.
    """
    recs = feeds.records(spark, base, WEB, distinct=False)
    start = start_offsets_at(recs, clock_column(SCAN_FROM))
    return decoded_records(distinct_records(from_offsets(recs, start)))


# ---------------------------------------------------------------- cleaning steps

def _required_report(spark: SparkSession, base: str, spec: FeedSpec) -> DataFrame:
    rows = parse_fields_kept(feeds.records(spark, base, spec), spec)
    return require_fields(rows, spec.required).select("partition", "offset", *spec.fields)


def require_fields_web(spark: SparkSession, base: str) -> DataFrame:
    """Web rows with timestamp, ip and url present (empty strings count as present)."""
    return _required_report(spark, base, WEB)


def require_fields_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales rows with timestamp, transaction_id, user_id and product_id present."""
    return _required_report(spark, base, SALES)


def require_fields_social(spark: SparkSession, base: str) -> DataFrame:
    """Social rows with timestamp, post_id, user_id and text present."""
    return _required_report(spark, base, SOCIAL)


def fill_defaults_web(spark: SparkSession, base: str) -> DataFrame:
    """Accepted web records with NULL status as 0 and NULL method as 'GET'."""
    rows = fill_defaults(feeds.accepted(spark, base, WEB), WEB)
    return rows.select("partition", "offset", "status", "method")


def fill_defaults_sales(spark: SparkSession, base: str) -> DataFrame:
    """Accepted sales records with NULL price as 0.0 and NULL quantity as 1."""
    rows = fill_defaults(feeds.accepted(spark, base, SALES), SALES)
    return rows.select("partition", "offset", "price", "quantity")


def fill_defaults_social(spark: SparkSession, base: str) -> DataFrame:
    """Accepted social records with NULL lang as 'en'."""
    rows = fill_defaults(feeds.accepted(spark, base, SOCIAL), SOCIAL)
    return rows.select("partition", "offset", "lang")


def normalize_method_case(spark: SparkSession, base: str) -> DataFrame:
    """Accepted web records with the defaulted method upper-cased."""
    rows = normalize_case(fill_defaults(feeds.accepted(spark, base, WEB), WEB), WEB)
    return rows.select("partition", "offset", "method")


def normalize_lang_case(spark: SparkSession, base: str) -> DataFrame:
    """Accepted social records with the defaulted language lower-cased."""
    rows = normalize_case(fill_defaults(feeds.accepted(spark, base, SOCIAL), SOCIAL), SOCIAL)
    return rows.select("partition", "offset", "lang")


def trim_post_text(spark: SparkSession, base: str) -> DataFrame:
    """Accepted social records with text stripped of U+0020 spaces at both ends."""
    return trim_text(feeds.accepted(spark, base, SOCIAL), SOCIAL).select("partition", "offset", "text")


def line_amount(spark: SparkSession, base: str) -> DataFrame:
    """Accepted sales records with amount = price * quantity after defaults."""
    rows = add_line_amount(fill_defaults(feeds.accepted(spark, base, SALES), SALES))
    return rows.select("partition", "offset", "price", "quantity", "currency", "amount")


def stamp_ingest_time(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Accepted sales records stamped with the run's ingest clock."""
    return stamp_ingest(feeds.accepted(spark, base, SALES), clock).select("partition", "offset", "ingest_ts")


def tag_feed_social(spark: SparkSession, base: str) -> DataFrame:
    """Accepted social records labelled 'social', the platform kept as source_original."""
    return tag_feed(feeds.accepted(spark, base, SOCIAL), SOCIAL).select(
        "partition", "offset", "source", "source_original"
    )


# ---------------------------------------------------------------- dedup

def _latest_report(spark: SparkSession, base: str, spec: FeedSpec) -> DataFrame:
    latest = keep_latest(feeds.accepted(spark, base, spec, distinct=False), spec.key)
    return latest.select("partition", "offset", *spec.fields)


def keep_latest_web(spark: SparkSession, base: str) -> DataFrame:
    """One web row per (session_id, timestamp): the last to arrive, values as parsed."""
    return _latest_report(spark, base, WEB)


def keep_latest_sales(spark: SparkSession, base: str) -> DataFrame:
    """One sales row per transaction_id: the last to arrive, values as parsed."""
    return _latest_report(spark, base, SALES)


def keep_latest_social(spark: SparkSession, base: str) -> DataFrame:
    """One social row per post_id: the last to arrive, values as parsed."""
    return _latest_report(spark, base, SOCIAL)


def clean_web_logs(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """The cleaned web feed, one row per (session_id, timestamp)."""
    return feeds.clean_feed(spark, base, WEB, clock)


def clean_sales(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """The cleaned sales feed, one row per transaction_id."""
    return feeds.clean_feed(spark, base, SALES, clock)


def clean_social(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """The cleaned social feed, one row per post_id."""
    return feeds.clean_feed(spark, base, SOCIAL, clock)


# ---------------------------------------------------------------- envelope

def envelope_web(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Cleaned web rows as envelopes."""
    return feeds.feed_envelope(spark, base, WEB, clock)


def envelope_sales(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Cleaned sales rows as envelopes."""
    return feeds.feed_envelope(spark, base, SALES, clock)


def envelope_social(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Cleaned social rows as envelopes (platform kept as source_original)."""
    return feeds.feed_envelope(spark, base, SOCIAL, clock)


def sales_row_json(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """Each cleaned sales row serialised to one JSON object: transaction_id, json."""
    clean = feeds.clean_feed(spark, base, SALES, clock)
    return clean.select("transaction_id", row_to_json(*SALES.clean_columns).alias("json"))


def union_all_feeds(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """The three feed envelopes stacked, no dedup across feeds."""
    return feeds.unified(spark, base, clock)


def unpack_sales_envelopes(envelopes: DataFrame) -> DataFrame:
    """Sales rows of an envelope table read back to typed columns."""
    return unpack(envelopes, SALES)


def envelope_unpack_sales(spark: SparkSession, base: str, clock: Clock = REPLAY_CLOCK) -> DataFrame:
    """The sales part of the unified output read back from payload_json."""
    return unpack_sales_envelopes(feeds.unified(spark, base, clock))


# ---------------------------------------------------------------- audits

def feed_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per feed: records read against empty, malformed, incomplete, duplicate and output rows."""
    return union_feeds(*[audit.reconcile(feeds.parsed(spark, base, spec), spec) for spec in FEEDS.values()])


def duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Sales transactions accepted more than once: copies, versions, first and last arrival."""
    return audit.duplicate_groups(feeds.accepted(spark, base, SALES), SALES)


# Reference SQL of offset_coverage over the three topic tables, by gaps and islands:
# consecutive captured offsets share ``offset - row_number()``, so each island is one run.
OFFSET_COVERAGE_SQL = """
WITH r AS (
    SELECT topic, "partition", "offset" FROM web_logs
    UNION ALL SELECT topic, "partition", "offset" FROM sales_transactions
    UNION ALL SELECT topic, "partition", "offset" FROM social_feeds
), o AS (
    SELECT topic, "partition", "offset", count(*) AS n FROM r GROUP BY topic, "partition", "offset"
), i AS (
    SELECT *, "offset" - row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS island FROM o
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(sum(n) AS BIGINT) AS records, count(*) AS distinct_offsets, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(DISTINCT island) - 1 AS gaps
FROM i
GROUP BY topic, "partition"
"""


def offset_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition of the three topic tables: offsets captured, copies,
    missing offsets and gaps (records lost between broker and capture)."""
    return union_feeds(
        *[audit.offset_coverage(feeds.records(spark, base, spec, distinct=False)) for spec in FEEDS.values()]
    )


def reject_share_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per feed and UTC arrival day: records, rejects by reason and the rejected share."""
    return union_feeds(*[audit.reject_share_daily(feeds.parsed(spark, base, spec), spec) for spec in FEEDS.values()])


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Dead-letter counts per feed, reason and UTC arrival hour."""
    return audit.reject_reason_counts(feeds.all_rejects(spark, base))


def sessionless_collapse_audit(spark: SparkSession, base: str) -> DataFrame:
    """Sessionless web hits sharing an event time, which the web dedup key collapses."""
    return audit.sessionless_collapse(feeds.accepted(spark, base, WEB))


def approx_distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct dedup keys per feed and UTC arrival hour (sizes dedup state)."""
    return union_feeds(
        *[audit.approx_distinct_keys(feeds.accepted(spark, base, spec, distinct=False), spec) for spec in FEEDS.values()]
    )


def event_lag_profile(spark: SparkSession, base: str, delay_minutes: int = 10) -> DataFrame:
    """Per feed and UTC arrival hour: lag percentiles of arrival behind event time and
    rows beyond the watermark delay."""
    return union_feeds(
        *[audit.event_lag_profile(feeds.accepted(spark, base, spec), spec, delay_minutes) for spec in FEEDS.values()]
    )


def watermark_late_rows(spark: SparkSession, base: str, delay_minutes: int = 10) -> DataFrame:
    """Accepted rows a 10-minute event-time watermark would drop, judged in arrival order."""
    rows = union_feeds(
        *[
            feeds.accepted(spark, base, spec).select(
                F.lit(spec.label).alias("feed"), "partition", "offset", "arrival_ts",
                F.col(spec.event_time).alias("event_ts"),
            )
            for spec in FEEDS.values()
        ]
    )
    flagged = late_flags(rows, "event_ts", delay_minutes, group="feed")
    return flagged.select("feed", "partition", "offset", "event_ts", "cutoff", "late")


def payload_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Every field name and JSON type that the payloads of each feed really carry."""
    return union_feeds(*[schema_drift(feeds.records(spark, base, spec, distinct=False), spec) for spec in FEEDS.values()])
