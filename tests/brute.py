"""Brute-force model of the feed rules, in plain Python, for tests.

It reads payloads with the standard ``json`` module and applies the parsing,
routing, cleaning and dedup rules row by row, so that the Spark plans can
be compared with an independent, obviously-sequential implementation.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

TS_RE = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$"
)

FIELDS = {
    "web": [("timestamp", "timestamp"), ("ip", "string"), ("method", "string"), ("url", "string"),
            ("status", "int"), ("user_agent", "string"), ("session_id", "string")],
    "sales": [("timestamp", "timestamp"), ("transaction_id", "string"), ("user_id", "string"),
              ("product_id", "string"), ("price", "double"), ("quantity", "int"), ("currency", "string")],
    "social": [("timestamp", "timestamp"), ("post_id", "string"), ("user_id", "string"), ("text", "string"),
               ("source", "string"), ("lang", "string")],
}
REQUIRED = {
    "web": ["timestamp", "ip", "url"],
    "sales": ["timestamp", "transaction_id", "user_id", "product_id"],
    "social": ["timestamp", "post_id", "user_id", "text"],
}
KEYS = {"web": ["session_id", "timestamp"], "sales": ["transaction_id"], "social": ["post_id"]}
TOPICS = {"web": "web_logs", "sales": "sales_transactions", "social": "social_feeds"}


def _reject_constant(token):
    raise ValueError(token)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


def decode(value):
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def read_time(text):
    m = TS_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    micros = int((frac or "").ljust(6, "0")) if frac else 0
    try:
        dt = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        dt -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return dt


def read_field(v, typ):
    """(readable, value) of one JSON value under a declared type."""
    if v is None:
        return True, None
    if typ == "string":
        if isinstance(v, str):
            return True, v
        if isinstance(v, bool):
            return True, "true" if v else "false"
        if isinstance(v, (int, float)):
            return True, json.dumps(v)
        if isinstance(v, dict):
            return True, json.dumps(v, separators=(",", ":"))
        return False, None
    if typ == "int":
        if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
            return True, v
        return False, None
    if typ == "double":
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return True, float(v)
        return False, None
    if typ == "timestamp":
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return True, datetime.fromtimestamp(0, tz=timezone.utc) + timedelta(microseconds=round(v * 10**6))
        if isinstance(v, str):
            t = read_time(v)
            return (t is not None), t
        return False, None
    raise ValueError(typ)


def classify(value, feed, strict=False):
    """(reason, fields) of one payload; fields are None for rejects."""
    text = decode(value)
    if text is None or text.strip(" \t\n\r\x0b\x0c") == "":
        return "empty", None
    try:
        obj, _ = _DECODER.raw_decode(text.lstrip(" \t\n\r"))
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    vals, unreadable = {}, False
    for name, typ in FIELDS[feed]:
        ok, val = read_field(obj.get(name), typ)
        unreadable |= not ok
        vals[name] = val if ok else None
    if all(vals[f] is not None for f in REQUIRED[feed]) and not (strict and unreadable):
        return None, vals
    return ("malformed" if unreadable else "missing_required"), None


def load_records(base, feed):
    """Distinct records of a topic table as dicts (first copy of each (topic, partition, offset))."""
    table = pq.read_table(f"{base}/{TOPICS[feed]}.parquet").to_pylist()
    seen, out = set(), []
    for r in table:
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        out.append(r)
    return out


def parsed(base, feed, strict=False):
    rows = []
    for r in load_records(base, feed):
        reason, vals = classify(r["value"], feed, strict)
        rows.append({"partition": r["partition"], "offset": r["offset"], "arrival_ts": r["timestamp"],
                     "raw_payload": decode(r["value"]), "reason": reason, "fields": vals})
    return rows


def clean(base, feed):
    """Latest-wins cleaned rows keyed by the feed key (without ingest_ts)."""
    best = {}
    for r in parsed(base, feed):
        if r["reason"] is not None:
            continue
        v = dict(r["fields"])
        if feed == "web":
            v["status"] = 0 if v["status"] is None else v["status"]
            v["method"] = ("GET" if v["method"] is None else v["method"]).upper()
        elif feed == "sales":
            v["price"] = 0.0 if v["price"] is None else v["price"]
            v["quantity"] = 1 if v["quantity"] is None else v["quantity"]
            v["amount"] = v["price"] * v["quantity"]
        else:
            v["text"] = v["text"].strip(" ")
            v["lang"] = ("en" if v["lang"] is None else v["lang"]).lower()
        key = tuple(v[k] for k in KEYS[feed])
        order = (r["arrival_ts"], r["partition"], r["offset"])
        if key not in best or order > best[key][0]:
            best[key] = (order, v)
    return {k: v for k, (_, v) in best.items()}
