from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from feedline.operators.parse import parse_fields_kept, parse_records, route_invalid, route_valid
from feedline.sources import TOPIC_SCHEMA, as_records
from feedline.spec import SALES, WEB

from brute import classify

UTC = timezone.utc
ARRIVAL = datetime(2025, 3, 1, tzinfo=UTC)

# Made-up payloads covering the dirty shapes a topic carries.
SALES_PAYLOADS = [
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":"t1","user_id":"u1","product_id":"p1","price":10.0,"quantity":2,"currency":"USD"}',
    b'{"timestamp":"2025-03-01T00:00:00.123456Z","transaction_id":"t2","user_id":"u1","product_id":"p1"}',
    b'{"timestamp":"2025-03-01T02:00:00.5+02:00","transaction_id":"t3","user_id":"u1","product_id":"p1"}',
    b'{"timestamp":"2025-03-01 00:00:01","transaction_id":"t4","user_id":"u1","product_id":"p1"}',
    b'{"timestamp":1740787200,"transaction_id":"t5","user_id":"u1","product_id":"p1"}',
    b'{"timestamp":"not-a-time","transaction_id":"t6","user_id":"u1","product_id":"p1"}',
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":"t7","user_id":"u1","product_id":"p1","price":"12.50"}',
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":"t8","user_id":"u1","product_id":"p1","quantity":1.5}',
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":"t9","user_id":"u1","product_id":"p1","quantity":3000000000}',
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":"t10","user_id":null,"product_id":"p1"}',
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":"t11","product_id":"p1","price":"x"}',
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":"t12","user_id":"","product_id":" "}',
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":7,"user_id":{"a":1},"product_id":true}',
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":"t14","user_id":"u","product_id":"p"} trailing',
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":"t15","user_id":"u","product_id":"p"',
    b'{"TIMESTAMP":"2025-03-01T00:00:00Z","transaction_id":"t16","user_id":"u","product_id":"p"}',
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":"t17","user_id":"u","product_id":"p","price":NaN}',
    b"{'timestamp':'2025-03-01T00:00:00Z'}",
    b"<html><body>502 Bad Gateway</body></html>",
    b"null", b"42", b"[]", b'[{"transaction_id":"t"}]', b"{}",
    b"", b" ", b"\n", b" \t ", None,
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":"t\xff\xfe","user_id":"u","product_id":"p"}',
    b'{"timestamp":"2025-03-01T00:00:00Z","transaction_id":"caf\xc3\xa9","user_id":"\xe4\xb8\xad","product_id":"p","price":-5,"quantity":0}',
    b'  {"timestamp":"2025-03-01T00:00:00Z","transaction_id":"t20","user_id":"u","product_id":"p"}',
]

# Time texts outside ISO-8601 as accepted: each is unreadable, so its record is malformed.
ODD_TIMES = ["2025-03-01", "2025-03-01T10", "2025-03-01T10:00", "2025-03-01T00:00:00.1234567Z",
             " 2025-03-01T00:00:00Z", "2025-03-01T00:00:00z", "2025-03-01T00:00:00+0200", "2025-03-0100:00:00",
             "2025-03-01 T00:00:00", "2025-02-30T00:00:00Z", "2025-03-01T24:00:00Z", "1740787200"]
ODD_TIME_PAYLOADS = [
    ('{"timestamp":"%s","transaction_id":"t","user_id":"u","product_id":"p"}' % t).encode() for t in ODD_TIMES
] + [
    b'{"timestamp":1.5,"transaction_id":"t","user_id":"u","product_id":"p"}',
    b'{"timestamp":true,"transaction_id":"t","user_id":"u","product_id":"p"}',
    b'{"timestamp":{"s":1},"transaction_id":"t","user_id":"u","product_id":"p"}',
    b'{"timestamp":"2025-03-01T00:00:00.5-01:30","transaction_id":"t","user_id":"u","product_id":"p"}',
    b'{"timestamp":0,"transaction_id":"t","user_id":"u","product_id":"p"}',
]


def _records(spark, payloads, topic="sales_transactions"):
    rows = [(None, p, topic, 0, i, ARRIVAL, 1) for i, p in enumerate(payloads)]
    return as_records(spark.createDataFrame(rows, TOPIC_SCHEMA))


@pytest.mark.parametrize("strict", [False, True])
def test_reasons_match_brute_force(spark, strict):
    parsed = parse_records(_records(spark, SALES_PAYLOADS), SALES, strict=strict).orderBy("offset").collect()
    assert len(parsed) == len(SALES_PAYLOADS)
    for row, payload in zip(parsed, SALES_PAYLOADS):
        reason, vals = classify(payload, "sales", strict=strict)
        assert row["reason"] == reason, (payload, row["reason"], reason)
        if reason is None:
            for name in ("transaction_id", "price", "quantity", "currency"):
                expect = vals[name]
                if name == "transaction_id" and isinstance(expect, str) and payload.count(b'"transaction_id":7'):
                    expect = "7"
                assert row[name] == expect, (payload, name)
            assert row["timestamp"] == vals["timestamp"].replace(tzinfo=None) or row["timestamp"].astimezone(UTC) == vals["timestamp"]


def test_typed_fields_null_on_rejects_and_raw_text_kept(spark):
    parsed = parse_records(_records(spark, SALES_PAYLOADS), SALES).collect()
    for row in parsed:
        if row["reason"] is not None:
            assert all(row[f] is None for f in SALES.fields)
    bad_utf8 = [r for r in parsed if r["offset"] == len(SALES_PAYLOADS) - 3][0]
    assert bad_utf8["raw_payload"] == SALES_PAYLOADS[-3].decode("utf-8", errors="replace")
    assert bad_utf8["reason"] is None
    assert bad_utf8["transaction_id"] == "t��"


def test_values_as_parsed(spark):
    rows = {r["offset"]: r for r in parse_records(_records(spark, SALES_PAYLOADS), SALES).collect()}
    assert rows[2]["timestamp"].astimezone(UTC) == datetime(2025, 3, 1, 0, 0, 0, 500000, tzinfo=UTC)
    assert rows[4]["timestamp"].astimezone(UTC) == datetime(2025, 3, 1, tzinfo=UTC)
    assert rows[6]["reason"] is None and rows[6]["price"] is None
    assert rows[11]["user_id"] == "" and rows[11]["product_id"] == " "
    assert rows[12]["transaction_id"] == "7" and rows[12]["user_id"] == '{"a":1}' and rows[12]["product_id"] == "true"
    assert rows[10]["reason"] == "malformed"
    assert rows[15]["reason"] == "missing_required"


def test_routes_partition_the_records(spark):
    parsed = parse_records(_records(spark, SALES_PAYLOADS), SALES)
    valid = route_valid(parsed, SALES).count()
    invalid = route_invalid(parsed, SALES)
    assert valid + invalid.count() == len(SALES_PAYLOADS)
    assert set(invalid.columns) == {"feed", "partition", "offset", "arrival_ts", "raw_payload", "reason"}
    assert {r["feed"] for r in invalid.collect()} == {"sales"}


def test_required_filter_sees_parsed_fields(spark):
    rows = parse_fields_kept(_records(spark, SALES_PAYLOADS), SALES)
    kept = rows.where(F.col("timestamp").isNotNull() & F.col("transaction_id").isNotNull()
                      & F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    accepted = route_valid(parse_records(_records(spark, SALES_PAYLOADS), SALES), SALES)
    assert sorted(r["offset"] for r in kept.collect()) == sorted(r["offset"] for r in accepted.collect())


def test_web_wrong_types(spark):
    payloads = [
        b'{"timestamp":"2025-03-01T00:00:00Z","ip":"1.1.1.1","url":"/","status":"200","method":1}',
        b'{"timestamp":"2025-03-01T00:00:00Z","ip":"1.1.1.1","URL":"/"}',
        b'{"timestamp":"2025-03-01T00:00:00Z","ip":"1.1.1.1","url":"/","status":"200"',
    ]
    rows = parse_records(_records(spark, payloads, "web_logs"), WEB).orderBy("offset").collect()
    assert rows[0]["reason"] is None and rows[0]["status"] is None and rows[0]["method"] == "1"
    assert rows[1]["reason"] == "missing_required"
    assert rows[2]["reason"] == "malformed"


def test_time_texts_follow_the_rule(spark):
    rows = parse_records(_records(spark, ODD_TIME_PAYLOADS), SALES).orderBy("offset").collect()
    for row, payload in zip(rows, ODD_TIME_PAYLOADS):
        reason, vals = classify(payload, "sales")
        assert row["reason"] == reason, payload
        if reason is None:
            assert row["timestamp"].replace(tzinfo=UTC) == vals["timestamp"]
    assert [r["reason"] for r in rows[: len(ODD_TIMES)]] == ["malformed"] * len(ODD_TIMES)
