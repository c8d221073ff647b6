"""Allow or block pages by URL rules, and by link propagation where no rule fits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equisieve.session import broadcast_if_small, stage

# Share of a host's score that comes from links; the rest stays with the seeds.
DAMPING = 0.85
# Change of a host's part of distrust in one pass that counts as none.
TOLERANCE = 1e-4
# Part of distrust in a host's score from which its pages are blocked.
BLOCK_SHARE = 0.5

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (``allow`` or ``block``) for ``host``, its subdomains, and paths from ``path`` on."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return f"{self.host}{self.path}"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest fitting rule as a struct of ``name`` and ``verdict``; null if none fits."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the number of linking pages."""
    targets = F.array_distinct(
        F.transform(F.regexp_extract_all(html_column, F.lit(LINK), 1), lambda link: url_host(F.regexp_replace(link, "^//", "http://")))
    )
    return (
        pages.select(url_host(F.col(url_column)).alias("source"), F.explode(targets).alias("target"))
        .where("source != '' and target != '' and source != target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("pages"))
    )


def distrust_share(score: str) -> Column:
    """Part of distrust in the sum of a host's scores; null if that is 0."""
    return F.try_divide(F.sum(F.when(F.col("kind") == "distrust", F.col(score)).otherwise(0.0)), F.sum(score))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of every kind of seed at once: ``kind``, ``host``, ``score``.

    ``links`` has ``kind``, ``source``, ``target`` and ``pages``; ``seeds`` has ``kind``,
    ``host`` and ``weight``. A seed of weight 1 gives out one unit in all; hosts without links
    pass nothing on. Passes go on while one reaches a host for the first time or moves the part
    of distrust in any host's score by more than ``TOLERANCE``, so verdicts do not depend on
    how many other hosts there are.
    """
    out = links.groupBy("kind", "source").agg(F.sum("pages").alias("all_pages"))
    shares = stage(
        links.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("pages") / F.col("all_pages")).alias("share")),
        "host-links",
    )
    given = stage(seeds.select("kind", "host", (F.col("weight") * (1 - DAMPING)).alias("score")), "host-seeds")
    scores, new = given, given
    # Each pass sends on only what the last one brought, so the total converges like a power series.
    while True:
        sent = (
            new.withColumnRenamed("host", "source")
            .join(shares, ["kind", "source"])
            .groupBy("kind", F.col("target").alias("host"))
            .agg(F.sum(F.col("score") * F.col("share") * DAMPING).alias("score"))
            .where("score > 0")
        )
        new = stage(sent, "host-scores")
        if new.isEmpty():
            break
        both = scores.withColumn("before", F.col("score")).union(new.withColumn("before", F.lit(0.0)))
        merged = stage(both.groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")), "host-scores")
        scores = merged.drop("before")
        moved = F.abs(distrust_share("score") - distrust_share("before"))
        moving = merged.groupBy("host").agg(F.min("before").alias("least"), moved.alias("moved")).where((F.col("least") == 0) | (F.col("moved") > TOLERANCE))
        if moving.isEmpty():
            break
    return scores


def judge_urls(
    pages: DataFrame, rules: list[UrlRule], id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """A verdict for every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``distrust``.

    The longest rule that fits decides. Where none fits, the host's place among the links does.
    Every host with a page that some rule judges is a seed: the part of its pages that are
    blocked is distrust, passed back to the hosts that link to it, and the rest is trust, passed
    on along its own links. A host is blocked when ``distrust``, its part of the two scores,
    exceeds one half; without any score it is allowed. Pages with a null URL or
    one without ``://`` have an empty host and path and are allowed unless a rule fits.
    """
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    parsed = pages.select(
        F.col(id_column).alias("page_id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path")
    ).withColumn("rule", rule)
    links = stage(host_links(pages, url_column, html_column), "host-links")
    both_ways = links.select(F.lit("trust").alias("kind"), "source", "target", "pages").union(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "pages")
    )
    seeds = (
        parsed.where("host != ''")
        .groupBy("host")
        .agg(F.count("rule").alias("ruled"), F.avg((~F.col("rule.verdict").eqNullSafe("block")).cast("double")).alias("allowed"))
        .where("ruled > 0")
        .select(
            "host",
            F.explode(F.create_map(F.lit("trust"), F.col("allowed"), F.lit("distrust"), 1 - F.col("allowed"))).alias("kind", "weight"),
        )
        .where("weight > 0")
    )
    scores = propagate(both_ways, seeds)
    hosts = stage(scores.groupBy("host").agg(distrust_share("score").alias("distrust")), "host-verdicts")
    judged = parsed.join(broadcast_if_small(hosts, hosts.count()), "host", "left")
    linked = F.when(F.col("distrust") > BLOCK_SHARE, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"), F.coalesce("rule.verdict", linked).alias("verdict"), "distrust"
    )
