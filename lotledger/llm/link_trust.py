"""Verdicts on page URLs from rules, and from trust that spreads over host links.

Rules name a host and a path. Where no rule fits, the host's place in the link
graph decides. Personalised PageRank starts from the hosts with pages that
rules allow and follows the links. Distrust starts from the hosts that a rule
blocks as a whole and follows the links backwards, since a host answers for
what it links to. A host is blocked if its distrust outweighs its trust.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.session import materialize

#: (verdict, host/path); a rule holds for the host's subdomains too.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
DAMPING = 0.85
STEPS = 12
#: Ranks are written down after so many steps, to keep the plan short.
STEPS_WRITTEN = 4
#: Share of all trust by which a host's distrust must exceed its trust.
MARGIN = 0.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"(?is)<a\s[^>]*?href\s*=\s*[\"']?((?:[a-z][a-z0-9+.-]*:)?//[^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased; empty without a scheme or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null if none does."""
    name = verdict = F.lit(None).cast("string")
    for kind, rule in sorted(rules, key=lambda r: len(r[1])):
        own, _, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{start}")
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(kind)).otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between different hosts.

    Links are absolute addresses in the pages' anchors. A host is also linked
    both ways with its parent domain, if that has two parts at least.
    """
    links = (pages.select(F.col("host").alias("source"),
                          F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
             .select("source", url_host(F.regexp_replace("link", "^//", "http://")).alias("target")))
    parent = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    family = pages.select("host").distinct().select(F.col("host").alias("source"), parent.alias("target"))
    family = family.union(family.select("target", "source"))
    return (links.union(family).where("source != '' and target != '' and source != target")
            .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))


def _spread(spark: SparkSession, links: DataFrame, seeds: DataFrame) -> DataFrame:
    """(kind, host, rank) of trust along the links and distrust against them."""
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").union(
        links.select(F.lit("distrust"), "target", "source", "weight"))
    out = both.groupBy("kind", "source").agg(F.sum("weight").alias("out"))
    shares = materialize(spark, both.join(out, ["kind", "source"]).select(
        "kind", "source", "target", (F.col("weight") / F.col("out")).alias("share")), "link-shares")
    ranks = seeds
    for step in range(1, STEPS + 1):
        moved = (shares.join(ranks.withColumnRenamed("host", "source"), ["kind", "source"])
                 .select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank")))
        kept = seeds.select("kind", "host", (F.col("rank") * (1 - DAMPING)).alias("rank"))
        ranks = kept.union(moved).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % STEPS_WRITTEN == 0:
            ranks = materialize(spark, ranks, "host-ranks")
    return ranks


def judge_urls(spark: SparkSession, pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for pages with page_id, url and html.

    Pages without a host, and hosts that neither trust nor distrust reaches,
    are allowed unless a rule says otherwise. Null html has no links. Other
    columns are not looked at.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = pages.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("by_rule"))
    # A rule about one section of a host says nothing against the rest of it.
    whole = [r for kind, r in rules if kind == "block" and r.endswith("/") and r.count("/") == 1]
    seeds = (judged.where((F.col("by_rule") == "allow") | F.col("rule").isin(whole)).where("host != ''")
             .groupBy(F.when(F.col("by_rule") == "allow", "trust").otherwise("distrust").alias("kind"), "host")
             .agg(F.count("*").cast("double").alias("pages")))
    total = seeds.groupBy("kind").agg(F.sum("pages").alias("total"))
    seeds = materialize(spark, seeds.join(total, "kind").select(
        "kind", "host", (F.col("pages") / F.col("total")).alias("rank")), "host-seeds")
    ranks = _spread(spark, host_links(pages), seeds)
    signed = F.when(F.col("kind") == "trust", F.col("rank")).otherwise(-F.col("rank"))
    blocked = ranks.groupBy("host").agg(F.sum(signed).alias("balance")).where(F.col("balance") < -MARGIN)
    return (judged.join(blocked.select("host", F.lit("block").alias("by_links")), "host", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("by_rule", "by_links", F.lit("allow")).alias("verdict")))
