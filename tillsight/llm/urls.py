"""URL filter: rules for hosts and paths, and trust spread over the links between hosts.

Where no rule fits a page, its host decides. Trust flows from hosts with allowed pages along their
links (personalised PageRank). Distrust flows the other way, from hosts with blocked pages to those
that link to them: it is the chance that a reader who follows a host's links ends on blocked pages,
so it does not depend on how many others link there. A host whose own pages are mostly blocked, or
mostly allowed, by rules is judged by them. Any other is blocked if the distrust of the hosts that
it links to is above a threshold, unless trusted hosts vouch for it: trust counts as its share of
what would arrive if every host were trusted.
Hosts that are only linked to take part as well; the rules are applied to the URLs of those links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import join_lookup, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Verdict for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.endswith("host", F.lit(f".{self.host}"))
        return host & F.startswith("path", F.lit(self.path))


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


# Relative change of a score below which it counts as settled.
TOLERANCE = 1e-4


def _host(name: Column) -> Column:
    return F.translate(name, UPPER, LOWER)


def judge_by_rules(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add host, path, rule and ruled (the rule's verdict); the longest fitting rule wins."""
    parts = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
    url = F.coalesce("url", F.lit(""))
    pages = pages.withColumn("host", _host(F.regexp_extract(url, parts, 1))).withColumn("path", F.regexp_extract(url, parts, 2))
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    pick = lambda value: F.coalesce(*[F.when(r.fits(), F.lit(value(r))) for r in longest])
    return pages.withColumn("rule", pick(lambda r: r.host + r.path)).withColumn("ruled", pick(lambda r: r.verdict))


def arrivals(flows: DataFrame, scores: DataFrame) -> DataFrame:
    """What (kind, source, target, share) brings to each host from the scores: kind, host, arrived."""
    senders = scores.select(F.col("kind").alias("of"), F.col("host").alias("sender"), F.col("score").alias("sent"))
    return (flows.join(senders, (F.col("kind") == F.col("of")) & (F.col("source") == F.col("sender")))
            .groupBy("kind", F.col("target").alias("host")).agg(F.sum(F.col("share") * F.col("sent")).alias("arrived")))


def spread(flows: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank of (kind, host, seed) over (kind, source, target, share), to a fixed point.

    Changes are measured against each host's own score, so faint scores settle too. Every host in
    reach is reached after as many rounds as it is links away; from then on the damping ends it.
    """
    scores = saved(seeds.withColumn("score", F.col("seed")).withColumn("change", F.lit(1.0)))
    while (scores.agg(F.max("change")).first()[0] or 0) > tolerance:
        score = (1 - damping) * F.col("seed") + damping * F.coalesce("arrived", F.lit(0.0))
        change = F.when(score > 0, F.abs(score - F.col("score")) / score).otherwise(0.0)
        scores = saved(scores.join(arrivals(flows, scores), ["kind", "host"], "left")
                       .select("kind", "host", "seed", score.alias("score"), change.alias("change")))
    return scores


def host_trust(judged: DataFrame, rules: tuple[Rule, ...], threshold: float) -> DataFrame:
    """Trust and distrust of every known_host, with or without pages, and whether it is blocked.

    ``judged`` has host, ruled, linked (URLs from ``//`` on) and local links. Links without a host
    stay on their own. Hosts without any link keep what they have. A host's own pages decide if the
    shares that rules block and allow differ by more than ``threshold``; if not, it is blocked if
    the distrust that its links to other hosts bring is above ``threshold`` and above its trust.
    """
    share = lambda verdict: F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))
    shares = [share("allow").alias("trust"), share("block").alias("distrust")]
    url = F.regexp_replace("link", "^//([^/]++)/?+", "http://$1/")  # without a path, a URL means the path /
    away = judged.select(F.col("host").alias("source"), F.explode("linked").alias("link")).select("source", url.alias("url"))
    away = judge_by_rules(away, rules)
    crawled = saved(judged.groupBy("host").agg(F.sum("local").alias("local"), *shares))
    others = away.join(crawled, "host", "left_anti").groupBy("host").agg(F.lit(0).alias("local"), *shares)
    hosts = saved(crawled.unionByName(others))
    links = (away.groupBy("source", F.col("host").alias("target")).agg(F.count("*").alias("n"))
             .union(hosts.select("host", "host", F.greatest("local", F.lit(1)))).groupBy("source", "target").agg(F.sum("n").alias("n")))
    links = saved(links)

    def flow(kind: str, giver: str, taker: str) -> DataFrame:
        total = links.groupBy(F.col("source").alias("from")).agg(F.sum("n").alias("total"))
        return links.join(total, F.col("source") == F.col("from")).select(
            F.lit(kind).alias("kind"), F.col(giver).alias("source"), F.col(taker).alias("target"), (F.col("n") / F.col("total")).alias("share"))

    forward = flow("trust", "source", "target")
    flows = saved(forward.union(forward.withColumn("kind", F.lit("visits"))).union(flow("distrust", "target", "source")))
    seeds = hosts.select("host", F.stack(F.lit(3), F.lit("trust"), "trust", F.lit("visits"), F.lit(1.0), F.lit("distrust"), "distrust").alias("kind", "seed"))
    scores = spread(flows, seeds.select("kind", "host", "seed"))
    between = flows.where("source <> target")
    offered = between.where("kind = 'distrust'").groupBy(F.col("target").alias("host")).agg(F.lit("offered").alias("kind"), F.sum("share").alias("arrived"))
    found = scores.join(arrivals(between, scores), ["kind", "host"], "left").unionByName(offered, allowMissingColumns=True)
    of = lambda kind, value: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(value))), F.lit(0.0))
    part = lambda kind, whole: F.coalesce(F.try_divide(of(kind, "arrived"), of(whole, "arrived")), F.lit(0.0))
    own, vouched, warned = of("distrust", "seed") - of("trust", "seed"), part("trust", "visits"), part("distrust", "offered")
    return saved(found.groupBy(F.col("host").alias("known_host")).agg(
        of("trust", "score").alias("trust"), of("distrust", "score").alias("distrust"),
        F.when(F.abs(own) > threshold, own > 0).otherwise((warned > threshold) & (warned > vouched)).alias("blocked")))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """Verdict on every page.

    Returns page_id, host, path, rule (NULL if none fits), verdict, and the host's trust and
    distrust. A NULL url, or one without ``://``, has an empty host and path and is judged with the
    others like it. Other columns of ``pages`` are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    linked = F.regexp_extract_all(html, F.lit(r"""(?i)\shref\s*+=\s*+["']?+(?:https?+:)?+(//[^/?#"'\s>]++[^?#"'\s>]*+)"""), F.lit(1))
    judged = judge_by_rules(pages.select("page_id", "url", "html"), rules)
    judged = judged.select("page_id", "host", "path", "rule", "ruled", linked.alias("linked"),
                           F.regexp_count(html, F.lit(r"(?i)\shref\s*+=")).alias("local"))
    judged = saved(judged.withColumn("local", F.col("local") - F.size("linked")))
    found = join_lookup(judged, host_trust(judged, rules, threshold), F.col("host") == F.col("known_host"))
    return found.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
                        "trust", "distrust")
