"""Judge web pages by URL rules, and by the link graph where no rule fits.

Trust spreads from hosts with allowed pages along their links; distrust spreads from hosts with
blocked pages against the links, to those who link to them.  Both are personalised PageRank over host
edges: a host keeps a share of its own seed and takes the rest from its neighbours.

Distrust is shared out among all who link to a host, so each gets little where they are many.  Exposure
doesn't depend on the others: it is how far a host's own links to other hosts lead to blocked pages.
Anyone can be linked to, but a host chooses its own links.  So trust makes up for some distrust only,
however many trusted hosts link to a host.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import settle
from lakeshore.sources.tables import read_table

#: Share of a host's score that comes from its neighbours, the largest change that ends the rounds, and their number at most:
#: changes shrink by the share each round, so even the summed scores of billions of hosts settle before.
DAMPING, TOLERANCE, MAX_ROUNDS = 0.85, 1e-4, 200

#: A host without a fitting rule is blocked if its distrust or its exposure exceeds its trust by more than the margin;
#: trust counts up to this much.
MARGIN, MOST_TRUST = 0.5, 0.3

SCORES = ["trust", "distrust", "exposure"]


class Rule(NamedTuple):
    """``prefix`` is a host, which stands for its subdomains too, and the start of a path."""

    verdict: str
    prefix: str


RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules): each host's rules from the longest to the shortest; hosts without any are absent."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    at = F.locate("/", F.col("prefix"))
    keyed = rules.select(F.substring("prefix", F.lit(1), at - 1).alias("parent"),
                         F.struct(F.length("prefix").alias("size"), "prefix", F.substring("prefix", at, F.length("prefix")).alias("start"), "verdict").alias("rule"))
    found = hosts.select("host", F.explode(parents).alias("parent")).join(keyed, "parent")
    return found.groupBy("host").agg(F.sort_array(F.collect_list("rule"), asc=False).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """(from, to, n): links between hosts in the pages' ``html``.

    Links without a host stay on their own host, and so does one more link for every page.
    """
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)"""), F.lit(1))
    hosts = F.transform(targets, lambda t: F.when(t.rlike("^([a-zA-Z]+:)?//"), split_url(F.regexp_replace(t, "^//", "http://"))[0]).otherwise(F.col("host")))
    all_links = F.concat(F.coalesce(hosts, F.array().cast("array<string>")), F.array("host"))
    return pages.select(F.col("host").alias("from"), F.explode(all_links).alias("to")).groupBy("from", "to").agg(F.count("*").alias("n"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust, exposure) after all have spread over the links.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, with values from 0 to 1.  A host without a seed
    starts from 0, and a host whose links all stay on it keeps its seed.  Exposure is the distrust seed,
    and for the share of a host that has no seed the damped mean exposure of the other hosts it links to.
    """
    links = settle(links, "host-links")
    elsewhere = F.col("from") != F.col("to")
    given = links.groupBy("from").agg(F.sum("n").alias("given"), F.sum(F.when(elsewhere, F.col("n"))).alias("given_elsewhere"))
    taken = links.groupBy("to").agg(F.sum("n").alias("taken"))
    nothing = F.lit(0.0)
    forward = links.join(given, "from").select("from", "to", (F.col("n") / F.col("given")).alias("trust_share"),
                                               nothing.alias("distrust_share"), nothing.alias("exposure_share"))
    back = links.join(taken, "to").join(given, "from").select(F.col("to").alias("from"), F.col("from").alias("to"), nothing, F.col("n") / F.col("taken"),
                                                              F.when(elsewhere, F.col("n") / F.col("given_elsewhere")).otherwise(nothing))
    steps = settle(forward.union(back), "host-steps")
    nodes = steps.select(F.col("from").alias("host")).distinct()
    start = settle(nodes.join(seeds, "host", "left").na.fill(0.0, ["trust", "distrust"]).toDF("host", "trust_seed", "distrust_seed"), "host-seeds")
    scores = start.select("host", "trust_seed", "distrust_seed", F.col("distrust_seed").alias("exposure")).toDF("host", *SCORES)
    gain = {kind: DAMPING * F.coalesce(f"{kind}_gain", nothing) for kind in SCORES}
    new = [((1 - DAMPING) * F.col(f"{kind}_seed") + gain[kind]).alias(kind) for kind in ("trust", "distrust")]
    new.append((F.col("distrust_seed") + (1 - F.col("trust_seed") - F.col("distrust_seed")) * gain["exposure"]).alias("exposure"))
    for _ in range(MAX_ROUNDS):
        gained = steps.join(scores.withColumnRenamed("host", "from"), "from").groupBy(F.col("to").alias("host")).agg(
            *(F.sum(F.col(kind) * F.col(f"{kind}_share")).alias(f"{kind}_gain") for kind in SCORES))
        before = scores.toDF("host", *(f"{kind}_before" for kind in SCORES))
        after = settle(start.join(gained, "host", "left").select("host", *new).join(before, "host"), "host-scores")
        change = after.agg(F.max(F.greatest(*(F.abs(F.col(kind) - F.col(f"{kind}_before")) for kind in SCORES)))).first()[0]
        scores = after.select("host", *SCORES)
        if (change or 0) < TOLERANCE:
            break
    return scores


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Every page's host, path, longest fitting rule (or null) and verdict.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` has ``verdict`` (allow or block) and
    ``prefix``, a host followed by the start of a path.  A rule fits its host and all subdomains.  A
    host's seeds are the shares of its pages that rules allow and block.  Pages without a host are
    judged together, as one host without links to others.
    """
    host, path = split_url(F.col("url"))
    located = pages.select("page_id", host.alias("host"), path.alias("path"))
    by_host = fitting_rules(located.select("host").distinct(), rules).withColumnRenamed("host", "rule_host")
    fitting = F.filter("rules", lambda r: F.col("path").startswith(r.start))
    ruled = located.join(by_host, F.col("host") == F.col("rule_host"), "left").select("page_id", "host", "path", F.try_element_at(fitting, F.lit(1)).alias("rule"))
    shares = [F.avg(F.when(F.col("rule.verdict") == v, 1.0).otherwise(0.0)).alias(name) for v, name in (("allow", "trust"), ("block", "distrust"))]
    scores = spread(ruled.groupBy("host").agg(*shares), host_links(pages.select(host.alias("host"), "html")))
    blocked = scores.select(F.col("host").alias("scored"), F.when(F.greatest("distrust", "exposure") - F.least("trust", F.lit(MOST_TRUST)) > MARGIN, "block").otherwise("allow").alias("by_links"))
    return ruled.join(blocked, F.col("host") == F.col("scored"), "left").select(
        "page_id", "host", "path", F.col("rule.prefix").alias("rule"), F.coalesce("rule.verdict", "by_links").alias("verdict"))


def url_filter_job(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts for all pages under :data:`RULES`; see :func:`judge_pages`."""
    return judge_pages(read_table(spark, base, "pages"), spark.createDataFrame(RULES))
