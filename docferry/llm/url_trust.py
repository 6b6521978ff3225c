"""URL filters: explicit rules, and for the rest trust that flows over links.

Hosts that an allow rule names are trusted, hosts that a block rule names are
not.  Trust flows along links (a personalised PageRank from the trusted
hosts): what good hosts link to is probably good.  Distrust flows against them
from the blocked hosts: what links to bad hosts is probably bad.  A host is
blocked when it has more distrust than trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.scratch import Scratch

RULE_SCHEMA = "action string, host string, path string"
DAMPING = 0.85
MOST_ROUNDS = 20
SETTLED = 1e-6


def host_of(url: Column) -> Column:
    """Lower-case A-Z host after the first ``://``; empty without one."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, with the share of the linking host's links.

    Relative links stay within their host and carry nothing.
    """
    links = pages.select(host_of(F.col("url")).alias("source"), F.explode(F.regexp_extract_all(
        F.coalesce("html", F.lit("")), F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^\s"'>]+)"""),
        F.lit(1))).alias("link"))
    link = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    counted = (links.select("source", host_of(link).alias("target"))
               .where("source != target and source != '' and target != ''")
               .groupBy("source", "target").agg(F.count("*").alias("links")))
    out = counted.groupBy("source").agg(F.sum("links").alias("out"))
    into = counted.groupBy(F.col("target").alias("t")).agg(F.sum("links").alias("into"))
    return counted.join(out, "source").join(into, F.col("target") == F.col("t")).select(
        "source", "target", (F.col("links") / F.col("out")).alias("forward"),
        (F.col("links") / F.col("into")).alias("backward"))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each distinct (host, path), if any.

    A rule fits its host and all subdomains, if the path starts with the
    rule's.  Returns host, path, action, rule; only places that a rule fits.
    """
    places = urls.select("host", "path").distinct()
    suffixes = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    rule = F.concat(F.col("rules.host"), F.lit("/"), F.expr("substring(rules.path, 2)"))
    return (places.select("*", F.explode(suffixes).alias("zone")).alias("places")
            # The rules come from a list that the driver holds.  Sent to the places, they
            # need no shuffle by zone, where one like ``com`` has most hosts.
            .join(F.broadcast(rules).alias("rules"), (F.col("zone") == F.col("rules.host"))
                  & F.col("places.path").startswith(F.col("rules.path")))
            .groupBy("places.host", "places.path")
            .agg(F.max_by(F.struct("action", rule.alias("rule")), F.struct(F.length(rule), rule, "action")).alias("best"))
            .select("host", "path", "best.*"))


def spread(seeds: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """Trust and distrust of every host that either reaches.

    ``seeds`` has host, trust and distrust, each adding up to 1 (or 0).  What
    flows into a host without further links ends there.  Stops when a round
    moves less than ``SETTLED`` in total, or after ``MOST_ROUNDS``, when at
    most 4 % of the flow is still under way.
    """
    now = seeds = scratch.store(seeds, "seeds")
    for _ in range(MOST_ROUNDS):
        trust = now.join(links, now["host"] == links["source"]).select(
            links["target"].alias("host"), (F.col("trust") * F.col("forward") * DAMPING).alias("trust"),
            F.lit(0.0).alias("distrust"))
        distrust = now.join(links, now["host"] == links["target"]).select(
            links["source"].alias("host"), F.lit(0.0).alias("trust"),
            (F.col("distrust") * F.col("backward") * DAMPING).alias("distrust"))
        start = seeds.select("host", F.expr(f"trust * {1 - DAMPING} trust"), F.expr(f"distrust * {1 - DAMPING} distrust"))
        old = now.select("host", F.lit(0.0).alias("trust"), F.lit(0.0).alias("distrust"),
                         F.expr("trust old_trust"), F.expr("distrust old_distrust"))
        later = scratch.store(
            start.unionByName(trust).unionByName(distrust).unionByName(old, allowMissingColumns=True)
            .groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"),
                                 F.sum(F.coalesce("old_trust", F.lit(0.0))).alias("old_trust"),
                                 F.sum(F.coalesce("old_distrust", F.lit(0.0))).alias("old_distrust")), "ranks")
        moved = later.agg(F.sum(F.abs(F.expr("trust - old_trust")) + F.abs(F.expr("distrust - old_distrust")))).first()[0]
        now = later.select("host", "trust", "distrust")
        if (moved or 0.0) < SETTLED:
            break
    return now


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A verdict for every page's URL.

    ``rules`` has (action, host, path) with action ``allow`` or ``block`` and a
    path that begins with ``/``.  Where no rule fits, the host's trust decides;
    a host without evidence is allowed, and so is an empty or null URL.
    Repeated pages get a row each; an empty table gives none.

    Columns: page_id, host, path, rule, verdict, trust, distrust.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "url-trust")
    urls = scratch.store(pages.select(pages["page_id"].alias("page_id"), host_of(pages["url"]).alias("host"),
                                      path_of(pages["url"]).alias("path")), "urls")
    matched = scratch.store(match_rules(urls, spark.createDataFrame(rules, RULE_SCHEMA)), "matched")
    links = scratch.store(host_links(pages), "links")
    votes = matched.groupBy("host").agg(F.count_if(F.expr("action = 'allow'")).alias("allowed"),
                                        F.count_if(F.expr("action = 'block'")).alias("blocked"))
    total = votes.agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).first()
    seeds = votes.select("host", (F.col("allowed") / (total["allowed"] or 1)).alias("trust"),
                         (F.col("blocked") / (total["blocked"] or 1)).alias("distrust"))
    ranks = spread(seeds, links, scratch).withColumnRenamed("host", "ranked")
    verdict = F.coalesce("action", F.when(F.col("distrust") > F.col("trust"), F.lit("block")).otherwise(F.lit("allow")))
    return (urls.join(matched, ["host", "path"], "left")
            .join(ranks, F.col("host") == F.col("ranked"), "left")
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
