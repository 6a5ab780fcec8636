"""Activity reports compared with plain Python over the brute-force clean feeds."""

from collections import Counter, defaultdict
from datetime import timedelta, timezone

import pytest
from pyspark.sql import functions as F

import brute
from feedline.plans import activity_queries as aq

UTC = timezone.utc


def utc(ts):
    return ts and (ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_visits(spark, base):
    sessions = defaultdict(list)
    for row in brute.clean(base, "web").values():
        if row["session_id"] is not None:
            sessions[row["session_id"]].append((row["timestamp"], row["url"]))
    want = set()
    for session, hits in sessions.items():
        visit = []
        for hit in sorted(hits) + [None]:
            if visit and (hit is None or hit[0] - visit[-1][0] > timedelta(minutes=30)):
                pages = len({url for _, url in visit})
                want.add((session, visit[0][0], visit[-1][0], len(visit), pages, visit[0][1], visit[-1][1]))
                visit = []
            visit.append(hit)
    got = [(r[0], utc(r[1]), utc(r[2]), *r[3:]) for r in aq.web_visits(spark, base).collect()]
    assert len(got) == len(want) and set(got) == want


def test_visits_hold_no_list_of_urls(spark, data_dir):
    plan = aq.web_visits(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().toString()
    assert "collect_set" not in plan and "session_window" not in plan


def test_sales_after_posts(spark, base):
    posts = defaultdict(list)
    for row in brute.clean(base, "social").values():
        posts[row["user_id"]].append((row["timestamp"], row["post_id"], row["source"]))
    want = {}
    for row in brute.clean(base, "sales").values():
        at = row["timestamp"]
        near = [p for p in posts[row["user_id"]] if at - timedelta(hours=24) <= p[0] <= at]
        ts, post, platform = max(near, key=lambda p: p[:2], default=(None, None, None))
        want[row["transaction_id"]] = (row["user_id"], post, platform, ts)
    rows = aq.purchase_post_attribution(spark, base).collect()
    assert len(rows) == len(want)
    assert {r.transaction_id: (r.user_id, r.post_id, r.platform, utc(r.post_ts)) for r in rows} == want


def test_trending_terms(spark, base):
    counts = Counter()
    for row in brute.clean(base, "social").values():
        counts.update((row["timestamp"].date(), term) for term in set(row["text"].lower().split()))
    rises = defaultdict(list)
    for (day, term), posts in counts.items():
        earlier = counts.get((day - timedelta(days=1), term), 0)
        if posts > earlier:
            rises[day].append((earlier - posts, term, posts, earlier))
    want = {
        (day, rank, term, posts, earlier, -fall)
        for day, found in rises.items()
        for rank, (fall, term, posts, earlier) in enumerate(sorted(found)[:20], 1)
    }
    assert {tuple(r) for r in aq.daily_trending_terms(spark, base).collect()} == want


def test_daily_activity(spark, base):
    feeds = {feed: list(brute.clean(base, feed).values()) for feed in brute.KEYS}
    days = defaultdict(lambda: {"hits": 0, "sessions": set(), "errors": 0, "sales": 0, "posts": 0, "users": set()})
    for feed, rows in feeds.items():
        for row in rows:
            day = days[utc(row["timestamp"]).date()]
            if feed == "web":
                day["hits"] += 1
                day["errors"] += 500 <= row["status"] <= 599
                day["sessions"] |= {row["session_id"]} - {None}
            else:
                day["sales" if feed == "sales" else "posts"] += 1
                day["users"].add(row["user_id"])
    known, want = set(), set()
    for date, d in sorted(days.items()):
        want.add((date, d["hits"], len(d["sessions"]), d["errors"], d["sales"], d["posts"], len(d["users"]), len(d["users"] - known)))
        known |= d["users"]
    got = list(map(tuple, aq.daily_activity_report(spark, base).collect()))
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("hours", [24, 1])
def test_post_history(spark, base, hours):
    posts, sales = (list(brute.clean(base, feed).values()) for feed in ("social", "sales"))

    def count(rows, post, field):
        start = utc(post["timestamp"]) - timedelta(hours=hours)
        return sum(r[field] == post[field] and start <= utc(r["timestamp"]) < utc(post["timestamp"]) for r in rows)

    want = {
        p["post_id"]: (p["user_id"], utc(p["timestamp"]), count(posts, p, "user_id"), count(sales, p, "user_id"), count(posts, p, "text"))
        for p in posts
    }
    got = aq.post_history_features(spark, base, hours * 3600).collect()
    assert len(got) == len(want) and {r.post_id: (r.user_id, utc(r.timestamp), *r[3:]) for r in got} == want


def test_post_history_edges(spark):
    """Made-up posts at the ends of the window, at one instant and before 1970."""
    hour = 3600
    times = {"a": 0, "b": hour, "c": hour, "d": 2 * hour, "e": -1, "f": 2 * hour + 1}
    posts = spark.createDataFrame([(p, "u", "", t) for p, t in times.items()], "post_id string, user_id string, text string, t long")
    sales = spark.createDataFrame([("u", hour), ("u", hour - 1), ("v", hour)], "user_id string, t long")
    posts, sales = (rows.withColumn("timestamp", F.timestamp_seconds("t")) for rows in (posts, sales))
    got = {r.post_id: tuple(r[3:]) for r in aq.history_features(posts, sales, hour).collect()}
    assert got == {"a": (1, 0, 1), "b": (1, 1, 1), "c": (1, 1, 1), "d": (2, 1, 2), "e": (0, 0, 0), "f": (1, 0, 1)}
    assert aq.history_features(posts.limit(0), sales, hour).count() == 0
