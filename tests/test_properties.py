"""Whole-table properties: partitioning does not change results, cleaning is idempotent."""

from feedline.operators.dedup import keep_latest
from feedline.operators.parse import parse_records, route_valid
from feedline.operators.quality import clean_rows
from feedline.plans.feeds import topic_path
from feedline.sources import read_topic_table
from feedline.spec import FEEDS

CLOCK = "2025-03-10T00:00:00Z"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _clean(records, spec):
    return keep_latest(clean_rows(route_valid(parse_records(records, spec), spec), spec, CLOCK), spec.key).select(
        *spec.clean_columns
    )


def test_results_do_not_depend_on_partitioning(spark, sf001):
    for spec in FEEDS.values():
        records = read_topic_table(spark, topic_path(sf001, spec))
        one = _clean(records.coalesce(1), spec)
        many = _clean(records.repartition(11), spec)
        assert _rows(one) == _rows(many)


def test_cleaning_twice_changes_nothing(spark, sf001):
    for spec in FEEDS.values():
        once = clean_rows(route_valid(parse_records(read_topic_table(spark, topic_path(sf001, spec)), spec), spec), spec, CLOCK)
        twice = clean_rows(once.select(*spec.fields, "partition", "offset", "arrival_ts"), spec, CLOCK)
        assert _rows(once.select(*spec.clean_columns)) == _rows(twice.select(*spec.clean_columns))


def test_results_do_not_depend_on_session_time_zone(spark, sf001):
    from feedline.plans import batch_queries as bq

    queries = (bq.parse_sales_json, bq.envelope_sales, bq.reject_reason_counts, bq.approx_distinct_keys, bq.sales_row_json)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [_rows(q(spark, sf001)) for q in queries]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = [_rows(q(spark, sf001)) for q in queries]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
