"""Reports on what users do, across cleaned feeds: visits, sales after posts, trending terms, days, history of posts.

Every function takes ``(spark, base)`` like the jobs of
:mod:`feedline.plans.batch_queries` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedline.functions import lower_case, utc_day
from feedline.plans.feeds import clean_feed
from feedline.spec import SALES, SOCIAL, WEB, FeedSpec


#: Longest pause within a visit.
PAUSE = 30 * 60 * 1_000_000


def web_visits(spark: SparkSession, base: str) -> DataFrame:
    """Visits per web session, separated by more than 30 minutes without a hit: times, hits, pages, entry and exit page.

    Hits of one half-hour slot always share a visit.  Slots are put in order
    per session, so a busy session has a row per half hour there, not per hit.
    """
    hits = clean_feed(spark, base, WEB).where(F.col("session_id").isNotNull() & F.col("timestamp").isNotNull())
    slot = F.floor(F.unix_micros("timestamp") / F.lit(PAUSE)).alias("slot")
    seen = hits.groupBy("session_id", slot, "url").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n")
    )
    # Reading ``n`` here too lets Spark use one shuffle of ``seen`` for both sides of the join.
    slots = seen.groupBy("session_id", "slot").agg(F.min("first").alias("from"), F.max("last").alias("to"), F.sum("n").alias("n")).where("n > 0")
    order = Window.partitionBy("session_id").orderBy("slot")
    pause = F.unix_micros("from") - F.unix_micros(F.lag("to").over(order))
    starts = slots.withColumn("start", F.when(F.coalesce(pause > PAUSE, F.lit(True)), F.col("from")))
    visits = starts.select("session_id", "slot", F.last("start", ignorenulls=True).over(order).alias("visit_start"))
    pages = seen.join(visits, ["session_id", "slot"], "left").groupBy("session_id", "visit_start", "url").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")
    )
    return pages.groupBy("session_id", "visit_start").agg(
        F.max("last").alias("visit_end"),
        F.sum("n").alias("hits"),
        F.count("*").alias("pages"),
        F.min_by("url", F.struct("first", "url")).alias("entry_url"),
        F.max_by("url", F.struct("last", "url")).alias("exit_url"),
    )


def purchase_post_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Every cleaned sale with the buyer's latest post in the 24 hours before it, if any.

    Sales and posts are sorted together per user and UTC day, and each sale
    looks back at the last post.  A post appears on its own day and the next,
    so a busy user's rows are split by day and no pairs are formed.
    """
    sales = clean_feed(spark, base, SALES).select(
        "user_id", "timestamp", utc_day("timestamp").alias("day"), "transaction_id", "amount", F.lit(None).alias("post")
    )
    days = F.explode(F.array(utc_day("timestamp"), utc_day("timestamp") + 1))
    post = F.struct("post_id", F.col("source").alias("platform"), F.col("timestamp").alias("post_ts"))
    posts = clean_feed(spark, base, SOCIAL).select("user_id", "timestamp", days.alias("day"), post.alias("post"))
    before = Window.partitionBy("user_id", "day").orderBy(
        "timestamp", F.col("post").isNull(), "post.post_id"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = sales.unionByName(posts.withColumn("is_post", F.lit(True)), allowMissingColumns=True)
    last = F.last("post", ignorenulls=True).over(before)
    found = rows.withColumn("last", last).where(F.col("is_post").isNull())
    recent = F.col("last.post_ts") >= F.col("timestamp") - F.expr("INTERVAL 24 HOURS")
    return found.withColumn("last", F.when(recent, F.col("last"))).select("transaction_id", "user_id", "amount", "last.*")


def daily_trending_terms(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """Per UTC day the terms whose number of posts rose most against the day before."""
    words = F.split(lower_case("text"), r"(?U)\s+")
    posts = clean_feed(spark, base, SOCIAL).select(utc_day("timestamp").alias("day"), F.explode(F.array_distinct(words)).alias("term"))
    counts = posts.where("term != ''").groupBy("day", "term").agg(F.count("*").alias("n"))
    # Every count also stands on the next day, as the count before it.
    both = F.inline(F.array(
        F.struct(F.col("day"), F.col("n").alias("posts"), F.lit(0).cast("long").alias("posts_before")),
        F.struct((F.col("day") + 1).alias("day"), F.lit(0).cast("long").alias("posts"), F.col("n").alias("posts_before")),
    ))
    rises = (
        counts.select("term", both)
        .groupBy("day", "term")
        .agg(F.sum("posts").alias("posts"), F.sum("posts_before").alias("posts_before"))
        .withColumn("rise", F.col("posts") - F.col("posts_before"))
        .where("rise > 0")
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "term"))
    return rises.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.date_from_unix_date("day").alias("day"), "rank", "term", "posts", "posts_before", "rise"
    )


def daily_activity_report(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day of the event: hits, sessions, server errors, sales, posts, active users and users never seen before.

    Users and sessions are first brought down to one row per day each, so a
    busy one has few rows by the time the days are summed up.
    """
    day = utc_day("timestamp").alias("day")
    hits = clean_feed(spark, base, WEB).select(day, "session_id", F.col("status").between(500, 599).cast("long").alias("error"))
    sessions = hits.groupBy("day", "session_id").agg(F.count("*").alias("hits"), F.sum("error").alias("errors"))
    traffic = sessions.groupBy("day").agg(
        F.sum("hits").alias("hits"), F.count("session_id").alias("sessions"), F.sum("errors").alias("server_errors")
    )

    def acts(spec: FeedSpec) -> DataFrame:
        return clean_feed(spark, base, spec).select(day, "user_id", F.lit(spec.label).alias("feed"))

    users = acts(SALES).unionByName(acts(SOCIAL)).groupBy("user_id", "day").agg(
        F.count_if(F.col("feed") == SALES.label).alias("sales"), F.count_if(F.col("feed") == SOCIAL.label).alias("posts")
    )
    first = F.row_number().over(Window.partitionBy("user_id").orderBy("day")) == 1
    people = users.withColumn("first", first).groupBy("day").agg(
        F.sum("sales").alias("sales"), F.sum("posts").alias("posts"),
        F.count("*").alias("active_users"), F.count_if("first").alias("new_users"),
    )
    counts = ("hits", "sessions", "server_errors", "sales", "posts", "active_users", "new_users")
    both = traffic.unionByName(people, allowMissingColumns=True)
    return both.groupBy("day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]).select(
        F.date_from_unix_date("day").alias("day"), *counts
    )


def post_history_features(spark: SparkSession, base: str, window_s: int = 24 * 3600) -> DataFrame:
    """Every cleaned post with what happened in the ``window_s`` seconds before it: posts and sales of its author, posts of the same text."""
    return history_features(clean_feed(spark, base, SOCIAL), clean_feed(spark, base, SALES), window_s)


def history_features(posts: DataFrame, sales: DataFrame, window_s: int) -> DataFrame:
    """``author_posts``, ``author_sales`` and ``same_text`` of each post over the time before it; later rows never count.

    Time is cut into spans as long as the window.  The window of a post then
    starts in the span before its own, at the post's own place within the
    span.  So each post asks two questions: how many rows come earlier in its
    span, and how many come at its place or later in the span before.  Both
    are running counts per author (or text) and span: no pairs are formed, and
    a busy author or a text that everyone posts is divided by time.
    """
    width = F.lit(window_s * 1_000_000)
    micros = F.unix_micros("timestamp")
    place = F.pmod(micros, width).alias("place")
    span = F.call_function("div", micros, width) - (micros % width < 0).cast("long")

    def marks(rows: DataFrame, about: str, key: Column, asker: Column, counts_as: str) -> DataFrame:
        counts = [F.lit(int(c == counts_as)).alias(c) for c in ("post", "sale")]
        return rows.select(F.lit(about).alias("about"), key.alias("key"), span.alias("span"), place, *counts, asker.alias("asker"))

    me = F.struct("post_id", "user_id", "timestamp")
    nobody = F.lit(None).cast(posts.select(me.alias("me")).schema["me"].dataType)
    text = F.sha2("text", 256)  # texts can be long, and each would travel twice
    here = (
        marks(posts, "author", F.col("user_id"), me, "post")
        .unionByName(marks(posts, "text", text, me, "post"))
        .withColumn("older", F.lit(False))
    )
    earlier = here.withColumns({"span": F.col("span") - 1, "post": F.lit(0), "older": F.lit(True)})
    sold = marks(sales, "author", F.col("user_id"), nobody, "sale").withColumn("older", F.lit(False))

    group = Window.partitionBy("about", "key", "span")
    before = group.orderBy("place").rangeBetween(Window.unboundedPreceding, -1)

    def seen(count: str) -> Column:
        passed = F.coalesce(F.sum(count).over(before), F.lit(0))
        return F.when(F.col("older"), F.sum(count).over(group) - passed).otherwise(passed)

    answers = here.unionByName(earlier).unionByName(sold).withColumns({"posts": seen("post"), "sales": seen("sale")})
    of_author = F.col("about") == "author"
    return answers.where(F.col("asker").isNotNull()).groupBy("asker").agg(
        F.sum(F.when(of_author, F.col("posts"))).alias("author_posts"),
        F.sum(F.when(of_author, F.col("sales"))).alias("author_sales"),
        F.sum(F.when(~of_author, F.col("posts"))).alias("same_text"),
    ).select("asker.*", "author_posts", "author_sales", "same_text")
