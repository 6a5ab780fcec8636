"""Property test: randomly generated payloads are classified and read as the
brute-force model reads them.  The payloads are made up by the generator."""

import json
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedline.operators.parse import parse_records
from feedline.sources import TOPIC_SCHEMA, as_records
from feedline.spec import SALES

from brute import classify

UTC = timezone.utc
ARRIVAL = datetime(2025, 3, 1, tzinfo=UTC)

times = st.one_of(
    st.builds(
        lambda d, sep, frac, zone: f"2025-03-{d:02d}{sep}10:11:12{frac}{zone}",
        st.integers(1, 31), st.sampled_from(["T", " ", "t", ""]),
        st.sampled_from(["", ".5", ".123", ".123456", ".1234567"]),
        st.sampled_from(["", "Z", "+02:00", "-05:30", "+0200", "z"]),
    ),
    # Epoch seconds within what Python datetimes can hold once collected.
    st.integers(-(2**35), 2**35),
    st.sampled_from(["not-a-time", "", "2025-03-01", 1.5, 1740787200.25, 1740787200.0, True]),
)
scalars = st.one_of(st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.text(max_size=8),
                    st.floats(allow_nan=False, allow_infinity=False, width=32))
field_values = {
    "timestamp": st.one_of(st.none(), times),
    "transaction_id": st.one_of(st.none(), st.text(max_size=6), st.integers(0, 99)),
    "user_id": st.one_of(st.none(), st.text(max_size=6), st.just("[1]"), st.lists(st.integers(0, 9), max_size=2), st.dictionaries(st.sampled_from("ab"), st.integers(0, 9), max_size=2)),
    "product_id": st.one_of(st.none(), st.text(max_size=6)),
    "price": scalars,
    "quantity": scalars,
    "currency": st.one_of(st.none(), st.text(max_size=4)),
}


@st.composite
def payloads(draw):
    obj = {}
    for name, values in field_values.items():
        if draw(st.booleans()) or name in ("transaction_id", "user_id"):
            obj[name] = draw(values)
    if draw(st.booleans()):
        obj["extra"] = draw(scalars)
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    cut = draw(st.sampled_from(["whole", "whole", "whole", "truncated", "tail", "array", "blank"]))
    if cut == "truncated":
        text = text[: max(1, len(text) // 2)]
    elif cut == "tail":
        text = text + " trailing <junk>"
    elif cut == "array":
        text = "[" + text + "]"
    elif cut == "blank":
        text = draw(st.sampled_from(["", " ", "\n\t "]))
    return text.encode("utf-8")


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(payloads(), min_size=150, max_size=150))
def test_random_payloads_match_model(spark, batch):
    rows = [(None, p, "sales_transactions", 0, i, ARRIVAL, 1) for i, p in enumerate(batch)]
    parsed = parse_records(as_records(spark.createDataFrame(rows, TOPIC_SCHEMA)), SALES).orderBy("offset").collect()
    for row, payload in zip(parsed, batch):
        reason, vals = classify(payload, "sales")
        assert row["reason"] == reason, payload
        if reason is None:
            assert row["timestamp"].replace(tzinfo=UTC) == vals["timestamp"], payload
            assert row["price"] == vals["price"] and row["quantity"] == vals["quantity"], payload
            if isinstance(vals["product_id"], str):
                assert row["product_id"] == vals["product_id"]
