"""Batch reports over the captured topic tables, checked against the brute-force model."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

import brute
from feedline.plans import batch_queries as bq

UTC = timezone.utc


def _utc(ts):
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def model(base):
    return {feed: brute.parsed(base, feed) for feed in ("web", "sales", "social")}


@pytest.mark.parametrize("feed,query", [("web", bq.parse_web_json), ("sales", bq.parse_sales_json),
                                        ("social", bq.parse_social_json)])
def test_parse_reasons(spark, base, model, feed, query):
    got = {(r["partition"], r["offset"]): r for r in query(spark, base).collect()}
    want = {(r["partition"], r["offset"]): r for r in model[feed]}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g["reason"] == w["reason"], (k, w["raw_payload"])
        assert g["raw_payload"] == w["raw_payload"]
        if w["reason"] is None:
            for name, typ in brute.FIELDS[feed]:
                if typ == "timestamp":
                    assert _utc(g[name]) == w["fields"][name]
                elif typ == "string" and not isinstance(w["fields"][name], str):
                    continue
                else:
                    assert g[name] == w["fields"][name], (k, name)


def test_strict_subset(spark, base):
    strict = {(r["partition"], r["offset"]): r["reason"] for r in bq.strict_reject_sales(spark, base).collect()}
    normal = {(r["partition"], r["offset"]): r["reason"] for r in bq.parse_sales_json(spark, base).collect()}
    assert strict.keys() == normal.keys()
    for k, reason in strict.items():
        if reason is None:
            assert normal[k] is None
        elif reason != normal[k]:
            assert reason == "malformed" and normal[k] is None
    model = {(r["partition"], r["offset"]): r["reason"] for r in brute.parsed(base, "sales", strict=True)}
    assert strict == model


@pytest.mark.parametrize("feed,query", [("web", bq.clean_web_logs), ("sales", bq.clean_sales),
                                        ("social", bq.clean_social)])
def test_clean_latest_wins(spark, base, feed, query):
    want = brute.clean(base, feed)
    rows = query(spark, base).collect()
    assert len(rows) == len(want)
    for r in rows:
        key = tuple(_utc(r[k]) if k == "timestamp" else r[k] for k in brute.KEYS[feed])
        w = want[key]
        for name, value in w.items():
            got = _utc(r[name]) if name == "timestamp" else r[name]
            assert got == value, (key, name)
        assert _utc(r["ingest_ts"]).isoformat() == "2025-03-10T00:00:00+00:00"


def test_reconciliation_balances(spark, base, model):
    rows = {r["feed"]: r for r in bq.feed_reconciliation(spark, base).collect()}
    for feed in ("web", "sales", "social"):
        r = rows[feed]
        counts = Counter(p["reason"] for p in model[feed])
        assert r["records"] == len(model[feed])
        assert r["empty"] == counts["empty"] and r["malformed"] == counts["malformed"]
        assert r["missing_required"] == counts["missing_required"] and r["accepted"] == counts[None]
        assert r["output"] == len(brute.clean(base, feed))
        assert r["records"] == r["empty"] + r["malformed"] + r["missing_required"] + r["accepted"]
        assert r["duplicates"] == r["accepted"] - r["output"] >= 0


def test_reject_records_and_hour_counts(spark, base, model):
    rejects = bq.reject_records(spark, base).collect()
    want = {(f, r["partition"], r["offset"]): r["reason"] for f, rows in model.items() for r in rows if r["reason"]}
    assert {(r["feed"], r["partition"], r["offset"]): r["reason"] for r in rejects} == want
    counts = defaultdict(int)
    for f, rows in model.items():
        for r in rows:
            if r["reason"]:
                hour = _utc(r["arrival_ts"]).replace(minute=0, second=0, microsecond=0)
                counts[(f, r["reason"], hour)] += 1
    got = {(r["feed"], r["reason"], _utc(r["arrival_hour"])): r["rejects"] for r in bq.reject_reason_counts(spark, base).collect()}
    assert got == dict(counts)


def test_duplicate_groups(spark, base, model):
    groups = defaultdict(list)
    for r in model["sales"]:
        if r["reason"] is None:
            groups[r["fields"]["transaction_id"]].append(r)
    want = {}
    for k, rows in groups.items():
        if len(rows) >= 2:
            versions = {tuple(sorted((n, str(v)) for n, v in r["fields"].items())) for r in rows}
            want[k] = (len(rows), len(versions), min(r["arrival_ts"] for r in rows), max(r["arrival_ts"] for r in rows))
    got = {r["transaction_id"]: (r["copies"], r["versions"], _utc(r["first_arrival"]), _utc(r["last_arrival"]))
           for r in bq.duplicate_groups(spark, base).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2]
        assert got[k][2] == _utc(want[k][2]) and got[k][3] == _utc(want[k][3])


def test_sessionless_collapse(spark, base, model):
    groups = defaultdict(list)
    for r in model["web"]:
        if r["reason"] is None and r["fields"]["session_id"] is None:
            groups[r["fields"]["timestamp"]].append(r["fields"]["ip"])
    want = {t: (len(ips), len(set(ips))) for t, ips in groups.items() if len(ips) >= 2}
    got = {_utc(r["timestamp"]): (r["hits"], r["distinct_ips"]) for r in bq.sessionless_collapse_audit(spark, base).collect()}
    assert got == want


def test_approx_distinct_keys_within_tolerance(spark, base, model):
    exact = defaultdict(set)
    for feed, rows in model.items():
        for r in rows:
            if r["reason"] is None:
                hour = _utc(r["arrival_ts"]).replace(minute=0, second=0, microsecond=0)
                exact[(feed, hour)].add(tuple(r["fields"][k] for k in brute.KEYS[feed]))
    got = {(r["feed"], _utc(r["arrival_hour"])): r["keys"] for r in bq.approx_distinct_keys(spark, base).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - len(v)) / len(v) for k, v in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_watermark_late_rows_sequential(spark, base, model):
    want = {}
    for feed, rows in model.items():
        acc = sorted((r for r in rows if r["reason"] is None), key=lambda r: (r["arrival_ts"], r["partition"], r["offset"]))
        top = None
        for r in acc:
            t = r["fields"]["timestamp"]
            cutoff = None if top is None else top - timedelta(minutes=10)
            want[(feed, r["partition"], r["offset"])] = (cutoff, cutoff is not None and t <= cutoff)
            top = t if top is None else max(top, t)
    got = {(r["feed"], r["partition"], r["offset"]): (r["cutoff"] and _utc(r["cutoff"]), r["late"])
           for r in bq.watermark_late_rows(spark, base).collect()}
    assert got == want


def test_keep_latest_values_as_parsed(spark, base, model):
    rows = bq.keep_latest_sales(spark, base).collect()
    by_key = defaultdict(list)
    for r in model["sales"]:
        if r["reason"] is None:
            by_key[r["fields"]["transaction_id"]].append(r)
    assert len(rows) == len(by_key)
    for r in rows:
        last = max(by_key[r["transaction_id"]], key=lambda x: (x["arrival_ts"], x["partition"], x["offset"]))
        assert (r["partition"], r["offset"]) == (last["partition"], last["offset"])
        assert r["price"] == last["fields"]["price"] and r["quantity"] == last["fields"]["quantity"]


def test_event_lag_profile(spark, base, model):
    lags = defaultdict(list)
    for feed, rows in model.items():
        for r in rows:
            if r["reason"] is None:
                hour = _utc(r["arrival_ts"]).replace(minute=0, second=0, microsecond=0)
                lags[(feed, hour)].append((_utc(r["arrival_ts"]) - r["fields"]["timestamp"]).total_seconds())
    got = {(r["feed"], _utc(r["arrival_hour"])): r for r in bq.event_lag_profile(spark, base).collect()}
    assert got.keys() == lags.keys()
    for k, values in lags.items():
        r = got[k]
        values.sort()
        assert r["rows"] == len(values)
        assert abs(r["max_lag_s"] - values[-1]) < 1e-6
        assert r["beyond_delay"] == sum(v > 600 for v in values)
        assert r["p50_lag_s"] in values and r["p99_lag_s"] <= values[-1]


def _accepted(model, feed):
    return {(r["partition"], r["offset"]): r for r in model[feed] if r["reason"] is None}


def test_per_record_steps(spark, base, model):
    web, sales, social = _accepted(model, "web"), _accepted(model, "sales"), _accepted(model, "social")

    def got(query):
        return {(r["partition"], r["offset"]): r for r in query(spark, base).collect()}

    fw = got(bq.fill_defaults_web)
    assert fw.keys() == web.keys()
    for k, r in fw.items():
        f = web[k]["fields"]
        assert r["status"] == (0 if f["status"] is None else f["status"])
        assert r["method"] == ("GET" if f["method"] is None else f["method"])
    nm = got(bq.normalize_method_case)
    assert all(r["method"] == ("GET" if web[k]["fields"]["method"] is None else web[k]["fields"]["method"]).upper()
               for k, r in nm.items())
    la = got(bq.line_amount)
    assert la.keys() == sales.keys()
    for k, r in la.items():
        f = sales[k]["fields"]
        price = 0.0 if f["price"] is None else f["price"]
        qty = 1 if f["quantity"] is None else f["quantity"]
        assert (r["price"], r["quantity"], r["amount"], r["currency"]) == (price, qty, price * qty, f["currency"])
    tp = got(bq.trim_post_text)
    assert all(r["text"] == social[k]["fields"]["text"].strip(" ") for k, r in tp.items())
    nl = got(bq.normalize_lang_case)
    assert all(r["lang"] == ("en" if social[k]["fields"]["lang"] is None else social[k]["fields"]["lang"]).lower()
               for k, r in nl.items())
    tf = got(bq.tag_feed_social)
    assert all(r["source"] == "social" and r["source_original"] == social[k]["fields"]["source"] for k, r in tf.items())
    vs = got(bq.valid_sales_records)
    assert vs.keys() == sales.keys()
    rq = got(bq.require_fields_sales)
    assert rq.keys() == sales.keys()
    st = got(bq.stamp_ingest_time)
    assert {_utc(r["ingest_ts"]).isoformat() for r in st.values()} == {"2025-03-10T00:00:00+00:00"}


def test_scan_offsets(spark, base):
    recs = brute.load_records(base, "web")
    cut = datetime(2025, 3, 4, tzinfo=UTC)
    start = {}
    for r in recs:
        if _utc(r["timestamp"]) >= cut:
            start[r["partition"]] = min(start.get(r["partition"], r["offset"]), r["offset"])
    want = {(r["partition"], r["offset"]): brute.decode(r["value"]) for r in recs
            if r["partition"] not in start or r["offset"] >= start[r["partition"]]}
    got = {(r["partition"], r["offset"]): r["value_text"] for r in bq.feed_scan_offsets(spark, base).collect()}
    assert got == want


def test_envelopes_and_row_json(spark, base):
    for feed, query in (("web", bq.envelope_web), ("sales", bq.envelope_sales), ("social", bq.envelope_social)):
        want = brute.clean(base, feed)
        rows = query(spark, base).collect()
        assert len(rows) == len(want)
        for r in rows:
            p = json.loads(r["payload_json"])
            assert r["source"] == feed == p["source"]
            key = tuple(p.get(k) for k in brute.KEYS[feed])
            assert _utc(r["timestamp"]).isoformat(timespec="milliseconds").replace("+00:00", "Z") == p["timestamp"]
            assert p["ingest_ts"] == "2025-03-10T00:00:00.000Z"
            assert None not in p.values()
            assert key[0] is not None or feed == "web"
    rows = bq.sales_row_json(spark, base).collect()
    clean = brute.clean(base, "sales")
    for r in rows:
        p = json.loads(r["json"])
        assert list(p)[0] == "timestamp" and p["transaction_id"] == r["transaction_id"]
        w = clean[(r["transaction_id"],)]
        assert p["amount"] == w["amount"] and p.get("currency") == w["currency"]
    unpacked = {r["transaction_id"]: r for r in bq.envelope_unpack_sales(spark, base).collect()}
    assert unpacked.keys() == {k[0] for k in clean}
    for (tid,), w in clean.items():
        u = unpacked[tid]
        assert (u["price"], u["quantity"], u["amount"], u["currency"]) == (w["price"], w["quantity"], w["amount"], w["currency"])
        assert abs((_utc(u["timestamp"]) - w["timestamp"]).total_seconds()) < 0.001


def test_reject_share_daily(spark, base, model):
    want = defaultdict(Counter)
    for feed, rows in model.items():
        for r in rows:
            want[(feed, _utc(r["arrival_ts"]).date())][r["reason"]] += 1
    got = {(r["feed"], r["arrival_day"]): r for r in bq.reject_share_daily(spark, base).collect()}
    assert got.keys() == want.keys()
    for k, c in want.items():
        r = got[k]
        assert (r["records"], r["empty"], r["malformed"], r["missing_required"]) == (
            sum(c.values()), c["empty"], c["malformed"], c["missing_required"])
        assert abs(r["reject_share"] - (sum(c.values()) - c[None]) / sum(c.values())) < 1e-12
