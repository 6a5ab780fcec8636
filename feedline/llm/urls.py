"""Judge URLs by a list of rules and by token combinations mined from them.

The list says which hosts and paths to block or allow.  For URLs it does not
cover, FP-growth mines which combinations of host labels and path names go
with URLs that are labelled bad.  Combinations that are frequent and reliable enough, and
not implied by a shorter one, become rules of their own.  Each is filed in an
inverted index under its rarest token, so a URL meets few candidates.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BLOCK = "=block"
#: Tokens of one URL that are mined together; the number of combinations doubles with each.
MINED = 8


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, capitals lowered; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def listed(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url`` with the longest fitting ``rule`` and its ``verdict``, for the URLs that have one.

    ``urls`` has distinct ``url`` with ``host`` and ``path``.  A rule
    ``host/path`` fits its host and all subdomains if the path starts as the
    rule's does.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cut = rules.select(
        F.substring_index("rule", "/", 1).alias("suffix"),
        F.expr("substring(rule, locate('/', rule))").alias("start"),
        "rule",
        "verdict",
    )
    met = urls.select("url", "path", F.explode(suffixes).alias("suffix")).join(cut, "suffix").where(F.col("path").startswith(F.col("start")))
    return met.groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("_best")).select("url", "_best.*")


def tokens(host: Column, path: Column) -> Column:
    """All host labels, and the path names that hold a letter."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    names = F.filter(F.split(F.regexp_replace(path, r"\.[A-Za-z0-9]+$", ""), "/"), lambda x: x.rlike("[A-Za-z]"))
    return F.array_distinct(F.concat(labels, F.transform(names, lambda x: F.concat(F.lit("path:"), x))))


def matching(items: DataFrame, rules: DataFrame) -> DataFrame:
    """(``key``, ``tokens``) rows with each ``rule`` (an array of tokens) they contain."""
    return (
        items.withColumn("filed", F.explode("tokens"))
        .join(rules, "filed")
        .where(F.size(F.array_except("rule", "tokens")) == 0)
        .select("key", "rule")
    )


def mined_rules(
    labelled: DataFrame, min_support: float = 0.001, min_count: int = 20, min_confidence: float = 0.9, sample: int = 1_000_000
) -> DataFrame:
    """``rule`` (tokens) and ``filed`` (the rarest of them) for blocked URLs among ``labelled`` (url, tokens, blocked).

    Of URLs with many tokens, the ones that go with blocked URLs most often
    are mined, wherever they stand.

    A rule holds for at least ``min_support`` of the URLs and ``min_count`` of
    them, and at least ``min_confidence`` of the URLs with its tokens are
    blocked.  Mining reads about ``sample`` URLs, chosen by hash.
    """
    total = labelled.count()
    share = min(1.0, sample / max(total, 1))
    chosen = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < int(share * (1 << 20)))
    counted = chosen.select("url", "blocked", F.explode("tokens").alias("token"))
    telling = counted.groupBy("token").agg(F.avg(F.col("blocked").cast("int")).alias("share"), F.count("*").alias("n")).where(F.col("n") >= min_count)
    ranked = counted.join(telling, "token").groupBy("url", "blocked").agg(F.array_sort(F.collect_list(F.struct(-F.col("share"), -F.col("n"), "token"))).alias("t"))
    chosen = ranked.select("blocked", F.slice("t.token", 1, MINED).alias("tokens"))
    baskets = stored(
        chosen.select(F.when(F.col("blocked"), F.concat("tokens", F.array(F.lit(BLOCK)))).otherwise(F.col("tokens")).alias("items")),
        "url-baskets",
    )
    support = max(min_support, min_count / max(total * share, min_count))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.element_at("consequent", 1) == BLOCK).select(F.array_sort("antecedent").alias("rule"))
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("token"), "freq")
    rarest = (
        found.withColumn("token", F.explode("rule"))
        .join(counts, "token")
        .groupBy("rule")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("filed"))
    )
    rules = stored(rarest, "url-rules")
    implied = matching(rules.select(F.col("rule").alias("key"), F.col("rule").alias("tokens")), rules).where(F.col("key") != F.col("rule"))
    return stored(rules.join(implied.select(F.col("key").alias("rule")).distinct(), "rule", "left_anti"), "url-rules")


def judged(pages: DataFrame, rules: DataFrame, labels: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``_url``: ``host``, ``path``, the list's ``rule`` (or NULL) and the ``verdict``.

    The list decides where one of its ``rules`` (rule, verdict) fits.  Other
    URLs are blocked if a rule mined from ``labels`` (url, blocked) matches,
    and allowed if none does.  Rows of ``labels`` with a NULL are ignored; of
    several for one URL, one that blocks it counts.  NULL
    and malformed URLs have an empty host and path and are allowed.
    """
    distinct = pages.select(F.col(url).alias("url")).where(F.col(url).isNotNull()).distinct()
    cut = distinct.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    by_list = stored(
        cut.join(listed(cut, rules), "url", "left").withColumn("tokens", tokens(F.col("host"), F.col("path"))), "url-listed"
    )
    known = labels.where("url IS NOT NULL AND blocked IS NOT NULL").groupBy("url").agg(F.max("blocked").alias("blocked"))
    labelled = known.select("url", tokens(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens"), "blocked")
    mined = mined_rules(stored(labelled, "url-labels"))
    open_urls = by_list.where(F.col("verdict").isNull()).select(F.col("url").alias("key"), "tokens")
    bad = matching(open_urls, mined).select(F.col("key").alias("url"), F.lit("block").alias("mined")).distinct()
    verdicts = by_list.join(bad, "url", "left").select(
        F.col("url").alias("_key"),
        F.struct("host", "path", "rule", F.coalesce("verdict", "mined", F.lit("allow")).alias("verdict")).alias("_found"),
    )
    none = F.struct(
        F.lit("").alias("host"), F.lit("").alias("path"), F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict")
    )
    return (
        pages.join(verdicts, pages[url] == F.col("_key"), "left").withColumn("_url", F.coalesce("_found", none)).drop("_key", "_found")
    )
