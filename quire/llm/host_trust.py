"""URL verdicts from path rules and from trust that spreads over the host graph.

Where a rule fits a page's host and path, the longest one decides.  The other
pages get the verdict of their host: personalised PageRank spreads trust from
hosts with allowed pages along links, and distrust from hosts with blocked
pages against them, since who links to a bad host is suspect.  Hosts are linked
by the absolute links of their pages, and with the domain above them.

Everything is DataFrame expressions; page contents are read once and only
counts per pair of hosts are shuffled.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import stored
from quire.sources.parquet import read_table

LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'>\s]+)"""
ROUNDS = 8
DAMPING = 0.85
BLOCK_RATIO = 1.5  # a host is blocked where distrust exceeds trust by this factor


@dataclass(frozen=True)
class Rule:
    """Holds for a host and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without one."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_fit(rules: tuple[Rule, ...], value: str) -> Column:
    """``name`` or ``verdict`` of the longest rule that fits the columns host and path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        found = F.when(fits & F.col("path").startswith(rule.path), getattr(rule, value)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight) between different hosts, from links and from the domain above."""
    linked = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("target"))
    linked = linked.groupBy(F.col("host").alias("source"), lower_ascii(F.col("target")).alias("target")).agg(F.count("*").alias("weight"))
    above = F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1)
    hosts = pages.select("host").distinct().select("host", above.alias("above")).where("above != ''")
    upward = hosts.select(F.col("host").alias("source"), F.col("above").alias("target"), F.lit(1).alias("weight"))
    downward = hosts.select(F.col("above").alias("source"), F.col("host").alias("target"), F.lit(1).alias("weight"))
    links = linked.unionByName(upward).unionByName(downward).where("source != target and source != '' and target != ''")
    return links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Personalised PageRank of (kind, host) from ``seed`` along ``links`` (kind, source, target, weight)."""
    totals = links.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    shares = stored(
        links.join(totals, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("weight") / F.col("total")).alias("share")),
        "host-links",
    )
    ranks = seeds.select("kind", "host", F.col("seed").alias("rank"))
    for _ in range(rounds):
        moved = ranks.join(shares, ["kind", "host"]).select("kind", F.col("target").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        kept = seeds.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("rank"))
        ranks = stored(moved.unionByName(kept).groupBy("kind", "host").agg(F.sum("rank").alias("rank")), "host-ranks")
    return ranks


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, the rule that decided (``host/path`` or
    null), verdict, and the host's trust and distrust.  A null url, or one
    without ``://``, has an empty host and path; hosts that nothing reaches
    are allowed.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    judged = split.select("page_id", "host", "path", first_fit(rules, "name").alias("rule"), first_fit(rules, "verdict").alias("ruled"))
    shares = judged.where("ruled is not null").groupBy("host").agg(
        F.avg((F.col("ruled") == "allow").cast("double")).alias("trust"), F.avg((F.col("ruled") == "block").cast("double")).alias("distrust")
    )
    seeds = stored(shares.unpivot("host", ["trust", "distrust"], "kind", "seed").where("seed > 0"), "host-seeds")
    links = host_links(split)
    forward = links.withColumn("kind", F.lit("trust"))
    backward = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight", F.lit("distrust").alias("kind"))
    ranks = spread(seeds, forward.unionByName(backward))
    hosts = ranks.groupBy("host").agg(*(F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(kind) for kind in ("trust", "distrust")))
    scored = judged.join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > BLOCK_RATIO * F.col("trust"), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page."""
    return judge_pages(read_table(spark, data_dir, "pages"))
