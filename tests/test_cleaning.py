"""Cleaning steps on rows the tests build: whole tables, then edge cases."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from feedline.operators.dedup import keep_latest
from feedline.operators.envelope import envelope, payload_columns, unpack
from feedline.operators.quality import clean_rows
from feedline.plans.feeds import clean_feed_from_accepted, clean_table
from feedline.spec import SALES, SOCIAL, WEB

CLOCK = "2025-03-10T00:00:00Z"
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _frame(spark, spec, rows, arrival=True):
    cols = list(spec.fields)
    df = spark.createDataFrame(rows, spec.schema)
    if arrival:
        df = df.withColumn("arrival_ts", F.lit(T0)).withColumn("partition", F.lit(0)).withColumn(
            "offset", F.monotonically_increasing_id()
        )
    return df.select(*cols, *([c for c in ("partition", "offset", "arrival_ts") if arrival]))


def test_archived_tables_clean_without_arrival_columns(spark):
    """Made-up archive rows: text event times, keys that repeat, and a row without its required fields."""
    sales = spark.createDataFrame(
        [("2023-05-06T07:08:09Z", "s-7", "ann", "mug", None, 3, "eur"), ("2023-05-06T09:08:09+02:00", "s-7", "ann", "mug", 4.5, 3, "eur"),
         ("2023-05-06 10:00:00", "s-8", "bob", "pan", -2.0, None, None), ("yesterday", "s-9", "bob", "pan", 1.0, 1, None)],
        "timestamp string, transaction_id string, user_id string, product_id string, price double, quantity int, currency string",
    )
    rows = {r.transaction_id: (r.timestamp, r.amount) for r in clean_table(sales, SALES, CLOCK).collect()}
    assert rows == {"s-7": (datetime(2023, 5, 6, 7, 8, 9), 13.5), "s-8": (datetime(2023, 5, 6, 10), -2.0)}
    hits = [(T0, "10.0.0.9", "put", "/cart", None, None, "v1"), (T0, "10.0.0.9", None, "/cart", 201, None, "v1"), (T0, None, "get", "/", 1, None, "v2")]
    web = clean_table(_frame(spark, WEB, hits, arrival=False), WEB, CLOCK).collect()
    assert [(r.session_id, r.method, r.status) for r in web] == [("v1", "PUT", 0)]
    posts = [(T0, "n1", "cy", "  two words ", "forum", "DE"), (T0, "n1", "cy", "  two words ", "forum", "DE"), (T0, "n2", "cy", "x", None, None)]
    social = clean_table(_frame(spark, SOCIAL, posts, arrival=False), SOCIAL, CLOCK).orderBy("post_id").collect()
    assert [(r.text, r.lang) for r in social] == [("two words", "de"), ("x", "en")]


def test_edge_cases(spark):
    web = clean_rows(_frame(spark, WEB, [
        (T0, "1.1.1.1", "post", "/", None, None, "s1"),
        (T0, "1.1.1.1", " get ", "", 200, None, "s2"),
        (T0, "1.1.1.1", "", "/x", 200, None, "s3"),
    ], arrival=False), WEB, CLOCK).orderBy("session_id").collect()
    assert [(r["method"], r["status"], r["url"]) for r in web] == [("POST", 0, "/"), (" GET ", 200, ""), ("", 200, "/x")]
    sales = clean_rows(_frame(spark, SALES, [
        (T0, "t1", "u", "p", None, None, None), (T0, "t2", "u", "p", 5.0, -2, "usd"),
    ], arrival=False), SALES, CLOCK).orderBy("transaction_id").collect()
    assert [(r["price"], r["quantity"], r["amount"]) for r in sales] == [(0.0, 1, 0.0), (5.0, -2, -10.0)]
    social = clean_rows(_frame(spark, SOCIAL, [
        (T0, "p1", "u", "   ", None, "FR"), (T0, "p2", "u", "\t x \t", None, "pt-BR"),
        (T0, "p3", "u", " STRASSE ", None, "En "),
    ], arrival=False), SOCIAL, CLOCK).orderBy("post_id").collect()
    assert [(r["text"], r["lang"]) for r in social] == [("", "fr"), ("\t x \t", "pt-br"), ("STRASSE", "en ")]


def test_unicode_case_mapping(spark):
    rows = spark.createDataFrame([("straße",), ("İ",), ("ǅ",)], "m string")
    got = [r[0] for r in rows.select(F.upper("m")).collect()]
    assert got == ["straße".upper(), "İ".upper(), "ǅ".upper()]


def test_keep_latest_null_keys_form_one_group_and_latest_wins(spark):
    df = spark.createDataFrame(
        [(None, T0, 1, "a"), (None, T0, 2, "b"), ("s", T0, 3, "c"), ("s", T0, 0, "d")],
        "session_id string, timestamp timestamp, offset long, v string",
    ).withColumn("arrival_ts", F.lit(T0)).withColumn("partition", F.lit(0))
    got = {r["session_id"]: r["v"] for r in keep_latest(df, ("session_id", "timestamp")).collect()}
    assert got == {None: "b", "s": "c"}


def test_envelope_payload_round_trip(spark):
    row = (datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=timezone.utc), "p1", "u1", "x", "Chirper", None)
    clean = clean_rows(_frame(spark, SOCIAL, [row], arrival=False), SOCIAL, CLOCK).select(*SOCIAL.clean_columns)
    env = envelope(clean, SOCIAL).collect()[0]
    payload = json.loads(env["payload_json"])
    assert list(payload) == [c for c in payload_columns(SOCIAL) if payload.get(c) is not None]
    assert payload["source"] == "social" and payload["source_original"] == "Chirper" and payload["lang"] == "en"
    assert payload["timestamp"] == "2024-01-01T00:00:00.123Z" and payload["ingest_ts"] == "2025-03-10T00:00:00.000Z"
    assert env["timestamp"].microsecond == 123456


def test_unpack_reads_back_sales(spark):
    row = (T0, "t1", "u1", "p1", 2.5, None, None)
    clean = clean_rows(_frame(spark, SALES, [row], arrival=False), SALES, CLOCK).select(*SALES.clean_columns)
    back = unpack(envelope(clean, SALES), SALES).collect()[0]
    assert (back["transaction_id"], back["price"], back["quantity"], back["amount"], back["currency"]) == ("t1", 2.5, 1, 2.5, None)


def test_envelope_json_options_and_custom_key(spark):
    import dataclasses

    row = (datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=timezone.utc), "1.1.1.1", None, "/", 200, None, None)
    clean = clean_rows(_frame(spark, WEB, [row], arrival=False), WEB, CLOCK).select(*WEB.clean_columns)
    env = envelope(clean, WEB, json_options={"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}).collect()[0]
    assert json.loads(env["payload_json"])["timestamp"] == "2024-01-01T00:00:00.123456Z"
    by_ip = dataclasses.replace(WEB, key=("session_id", "timestamp", "ip"))
    rows = [(T0, "1.1.1.1", None, "/", 200, None, None), (T0, "2.2.2.2", None, "/", 200, None, None)]
    assert clean_feed_from_accepted(_frame(spark, WEB, rows), by_ip, CLOCK).count() == 2
    assert clean_feed_from_accepted(_frame(spark, WEB, rows), WEB, CLOCK).count() == 1
