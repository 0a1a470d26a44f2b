"""Judges urls by rules, and hosts without a rule by the company they keep.

Rules name a host and a path prefix; the longest one that fits a url decides.
For all other urls two measures travel over the links between hosts:
trust starts at hosts whose pages are allowed by rule and follows their links
(personalised PageRank); distrust starts at blocked ones and follows links
backwards, to the hosts that point at them. A host whose distrust reaches the
threshold and exceeds its trust is blocked.

A url that is null or has no `://` has an empty host and path; it starts with
no measure and is allowed. Repeated pages count repeatedly.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import stored, table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
FOLLOW = 0.7
TOLERANCE = 1e-3
THRESHOLD = 0.15  # what a host has by itself if half of its pages are blocked
LINK = r"""(?i)\bhref\s*=\s*["']?(?:[a-z]+:)?//([^/?#"'\s>]+)"""


def lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: str) -> tuple[Column, Column]:
    rest = F.expr(f"CASE WHEN instr({url}, '://') > 0 THEN substring({url}, instr({url}, '://') + 3) ELSE '' END")
    return lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, start = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between different hosts, weights summing to 1 for each source."""
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
    counts = links.select(F.col("host").alias("source"), lower(F.col("target")).alias("target")).groupBy("source", "target").count()
    counts = counts.where("source != target AND source != ''")
    totals = counts.groupBy("source").agg(F.sum("count").alias("total"))
    return counts.join(totals, "source").select("source", "target", (F.col("count") / F.col("total")).alias("weight"))


def propagated(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, score): seeds (host, seed) and what reaches each host over links.

    Each round passes on the share FOLLOW, so the number of rounds that leaves
    less than the tolerance untravelled is known beforehand.
    """
    start = seeds.select("host", (F.col("seed") * (1 - FOLLOW)).alias("score")).where("score > 0")
    scores = start
    for _ in range(math.ceil(math.log(TOLERANCE) / math.log(FOLLOW))):
        arrived = scores.join(links, scores.host == links.source).select(
            F.col("target").alias("host"), (F.col("score") * F.col("weight") * FOLLOW).alias("score")
        )
        scores = stored(arrived.unionByName(start).groupBy("host").agg(F.sum("score").alias("score")), "host-scores")
    return scores


def judged_pages(pages: DataFrame, rules: dict[str, str] = RULES, threshold: float = THRESHOLD) -> DataFrame:
    """(page_id, host, path, rule, verdict) of pages (page_id, url, html)."""
    host, path = url_parts("url")
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    ruled = pages.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for item in rules.items() for x in item])[F.col("rule")]
    share = lambda verdict: F.avg(F.when(by_rule == verdict, 1.0).otherwise(0.0)).alias(verdict)
    hosts = stored(ruled.where("host != ''").groupBy("host").agg(share("allow"), share("block")), "host-seeds")
    links = stored(host_links(pages), "host-links")
    if links.isEmpty():
        trust, distrust = (hosts.select("host", (F.col(c) * (1 - FOLLOW)).alias("score")) for c in ("allow", "block"))
    else:
        back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
        trust = propagated(hosts.select("host", F.col("allow").alias("seed")), links)
        distrust = propagated(hosts.select("host", F.col("block").alias("seed")), back)
    blocked = distrust.where(F.col("score") >= threshold).join(trust.toDF("host", "trust"), "host", "left").where(
        F.col("score") > F.coalesce("trust", F.lit(0.0))
    ).select("host", F.lit("block").alias("spread"))
    return ruled.drop("html").join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, "spread", F.lit("allow")).alias("verdict")
    )


def url_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return judged_pages(table(spark, source_dir, "pages"))
