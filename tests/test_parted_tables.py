"""Tables changed part by part: daily merges and refilled predictions, against full rebuilds and plain Python."""

import json
from collections import defaultdict
from datetime import timezone

import brute
import pytest
from pyspark.sql import functions as F

from feedline.plans import merge_jobs
from feedline.plans.ingest_job import topic_tables

ENVELOPE = ("timestamp", "source", "payload_json")


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_day_reports_its_changes(spark, base):
    want = {}
    for feed, names in brute.KEYS.items():
        days = defaultdict(list)
        for r in brute.parsed(base, feed):
            if r["reason"] is None:
                days[r["arrival_ts"].astimezone(timezone.utc).date() if r["arrival_ts"].tzinfo else r["arrival_ts"].date()].append(r)
        held = {}
        for day, arrived in sorted(days.items()):
            before = dict(held)
            for r in sorted(arrived, key=lambda r: (r["arrival_ts"], r["partition"], r["offset"])):
                held[tuple(r["fields"][n] for n in names)] = cleaned(feed, r["fields"])
            keys = {tuple(r["fields"][n] for n in names) for r in arrived}
            new, same = keys - before.keys(), {k for k in keys & before.keys() if before[k] == held[k]}
            want[day, feed] = (len(new), len(keys) - len(new) - len(same), len(same), len(held))
    got = {(r.day, r.source): tuple(r[2:]) for r in merge_jobs.unified_daily_merge(spark, base).collect()}
    assert got == want


def cleaned(feed, fields):
    v = dict(fields)
    for name, value in {"web": {"status": 0, "method": "GET"}, "sales": {"price": 0.0, "quantity": 1}, "social": {"lang": "en"}}[feed].items():
        v[name] = value if v[name] is None else v[name]
    if feed == "web":
        v["method"] = v["method"].upper()
    if feed == "social":
        v["text"], v["lang"] = v["text"].strip(" "), v["lang"].lower()
    return v


def test_a_stopped_merge_leaves_no_trace(spark, scratch):
    table = merge_jobs.PartedTable(spark, scratch, "n long")
    numbers = spark.range(20).select(F.col("id").alias("n"), (F.col("id") % 4).cast("string").alias("part"))
    assert table.read().count() == 0
    table.replace_parts(numbers)
    with pytest.raises(Exception, match="stopped"):
        table.replace_parts(numbers.withColumn("n", F.when(F.col("n") == 7, F.raise_error(F.lit("stopped"))).otherwise(-1)))
    assert rows(table.read().select("n")) == sorted(((n,) for n in range(20)), key=repr)
    table.replace_parts(numbers.where("part = '3' AND n < 5"))
    assert {r.n for r in table.read().collect()} == {n for n in range(20) if n % 4 != 3 or n < 5}


def make_client(folder, refuses):
    """Made-up endpoint for the test: notes every call in a file, refuses some payloads."""

    class Client:
        def invoke_keyed(self, body, content_type, key):
            import uuid

            with open(f"{folder}/{uuid.uuid4().hex}", "w") as note:
                note.write(key)
            if json.loads(body)["n"] % refuses == 0:
                raise RuntimeError("refused")
            return "ok"

    return Client


def test_only_failed_rows_are_sent_again(spark, scratch, tmp_path):
    from feedline.operators.scoring import call_key

    envelopes = spark.range(60).select(
        F.current_timestamp().alias("timestamp"), F.current_timestamp().alias("ingest_ts"), F.lit("web").alias("source"),
        F.to_json(F.struct(F.col("id").alias("n"))).alias("payload_json"),
    )
    reply = F.when(F.col("payload_json").contains("5"), F.lit("down"))
    table = merge_jobs.scored_table(spark, scratch)
    merge_jobs.store_scored(table, envelopes.withColumns({"prediction_raw": F.when(reply.isNull(), F.lit("first")), "prediction_error": reply}), parts=7)
    fives = {n for n in range(60) if "5" in str(n)}
    for number, (sent, left) in enumerate([(fives, {n for n in fives if n % 5 == 0}), ({n for n in fives if n % 5 == 0}, {n for n in fives if n % 5 == 0})]):
        notes = tmp_path / str(number)
        notes.mkdir()
        got = {json.loads(r.payload_json)["n"]: r for r in merge_jobs.refill_predictions(table, make_client(str(notes), 5), 3).collect()}
        assert len(got) == 60 and {n for n, r in got.items() if r.retried} == sent
        assert {n for n, r in got.items() if r.prediction_error} == left and all(got[n].prediction_raw is None for n in left)
        assert all(r.prediction_raw == ("ok" if n in fives else "first") for n, r in got.items() if n not in left)
        assert sorted(f.read_text() for f in notes.iterdir()) == sorted(call_key(f'{{"n":{n}}}'.encode()) for n in sent)
