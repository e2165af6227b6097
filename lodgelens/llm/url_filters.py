"""URL verdicts from explicit rules and from trust that spreads over links between hosts.

Pages that a rule fits take its verdict. For the others the host decides:
trust starts at hosts with allowed pages and follows links forward, distrust
starts at hosts with blocked pages and follows links backward, because a host
that links to bad ones is suspect. Both are personalised PageRanks over the
host graph. A host passes when trust makes up enough of the two together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.session import checkpoint_root, stored, work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
TOLERANCE = 0.001  # share of all score that may still move between hosts when the rounds end


@dataclass(frozen=True)
class Rule:
    """``verdict`` for the host of ``prefix`` and its subdomains, where the path starts with the rest of it."""

    verdict: str
    prefix: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[Rule], host: Column, path: Column, value: str) -> Column:
    """``value`` (prefix or verdict) of the longest rule that fits, else null. Rules are a short policy list."""
    choices = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: len(r.prefix)):
        domain, slash, rest = rule.prefix.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        choices.insert(0, F.when(fits, F.lit(getattr(rule, value))))
    return F.coalesce(*choices)


def page_links(pages: DataFrame) -> DataFrame:
    """(from_url, to_url) of every absolute link in the pages' HTML."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?(https?://[^"'\s>]+)"""), F.lit(1))
    return pages.select(F.col("url").alias("from_url"), F.explode(targets).alias("to_url"))


def spread(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """(host, score): personalised PageRank over ``edges`` (a, b, share) from ``seeds`` (host, seed).

    Rounds go on until the scores of all hosts together change by less than
    ``tolerance`` in one round. What moves shrinks by the damping each time, so at
    most 43 rounds are needed for a tolerance of 0.001.
    """
    ranks, moved = seeds.select("host", F.col("seed").alias("score")), 1.0
    while moved >= tolerance:
        for _ in range(4):
            got = (edges.join(ranks.select(F.col("host").alias("a"), "score"), "a")
                   .groupBy(F.col("b").alias("host")).agg(F.sum(F.col("score") * F.col("share")).alias("got")))
            ranks = ranks.select("host", F.col("score").alias("before")).join(seeds, "host").join(got, "host", "left").select(
                "host", "before", ((1 - damping) * F.col("seed") + damping * F.coalesce("got", F.lit(0.0))).alias("score"))
        ranks = ranks.checkpoint()
        moved = ranks.agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0
    return ranks.select("host", "score")


def judge_pages(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None, least_trust: float = 1 / 3) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust) of every row of ``pages`` (page_id, url, html).

    ``links`` (from_url, to_url) are those in the HTML unless given. ``trust``
    is the host's trust divided by its trust and distrust, null for a host
    that neither reaches; such hosts, and pages without a host, are allowed.
    Repeated rows give repeated results; other columns are not read.
    """
    checkpoint_root(pages.sparkSession)
    links = page_links(pages) if links is None else links
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = judged.select("*", fitting_rule(rules, F.col("host"), F.col("path"), "prefix").alias("rule"),
                           fitting_rule(rules, F.col("host"), F.col("path"), "verdict").alias("by_rule"))
    edges = (links.select(host_of(F.col("from_url")).alias("a"), host_of(F.col("to_url")).alias("b"))
             .where("a <> b AND a <> '' AND b <> ''").groupBy("a", "b").agg(F.count("*").alias("links")).checkpoint())
    seen = judged.where("host <> ''").groupBy("host").agg(
        F.count_if(F.col("by_rule") == "allow").alias("allowed"),
        F.count_if(F.col("by_rule") == "block").alias("blocked"))
    hosts = (seen.unionByName(edges.select(F.explode(F.array("a", "b")).alias("host")).distinct()
                              .select("host", F.lit(0).alias("allowed"), F.lit(0).alias("blocked")))
             .groupBy("host").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).checkpoint())
    total = hosts.agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).first()

    def shares(by: str, other: str) -> DataFrame:
        """Edges from ``by`` to ``other``, each with its share of the links at ``by``."""
        out = edges.groupBy(by).agg(F.sum("links").alias("all_links"))
        return edges.join(out, by).select(F.col(by).alias("a"), F.col(other).alias("b"),
                                          (F.col("links") / F.col("all_links")).alias("share")).checkpoint()

    seeds = lambda c: hosts.select("host", (F.col(c) / float(total[c] or 1)).alias("seed"))
    trust = spread(shares("a", "b"), seeds("allowed")).withColumnRenamed("score", "good")
    distrust = spread(shares("b", "a"), seeds("blocked")).withColumnRenamed("score", "bad")
    scores = trust.join(distrust, "host").select("host", F.try_divide("good", F.col("good") + F.col("bad")).alias("trust"))
    # With a known size, Spark sends few hosts to every task and splits the pages of a hot host otherwise.
    scores = stored(scores, f"{work_dir(pages.sparkSession, 'host_trust')}/scores")
    by_host = F.when(F.coalesce("trust", F.lit(1.0)) >= least_trust, "allow").otherwise("block")
    return (judged.join(scores, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("by_rule", by_host).alias("verdict"), "trust"))
