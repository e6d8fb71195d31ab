"""URL filtering by rules, and by the link graph where no rule fits.

Trust flows from hosts that allow rules name, along links, as personalised
PageRank. Distrust flows from hosts that block rules name, against the links:
who links to a bad host is suspect. A host is blocked if distrust outweighs
trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow.plans.graph import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host of a URL, A-Z lower-cased; empty for null or where there is no '://'."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of a URL, from its first slash up to '?' or '#'; empty if it has none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) for the host or a parent domain whose path starts the URL's; null if none fits."""
    order = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = lambda h, p: ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
    return F.coalesce(*[F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for v, h, p in order], F.lit(None))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(source_url, target_url) for the links in the HTML of `pages` that name a host; others stay on their own."""
    targets = F.regexp_extract_all(F.col(html_col), F.lit(r"""(?i)<a\s[^>]*?\bhref\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    links = pages.select(F.col(url_col).alias("source_url"), F.explode(targets).alias("target"))
    return links.select("source_url", F.when(F.startswith("target", F.lit("//")), F.concat(F.lit("http:"), "target")).otherwise(F.col("target")).alias("target_url"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """(host, score): personalised PageRank of the weighted `edges` (a, b, share) from `seeds` (host, seed), which sum to 1.

    Passes go on until every host that links lead to has a score and the scores
    change by less than `tolerance` in all. The score that hosts without links
    hold is not passed on. Each pass is one join and one aggregation with partial
    sums, so a host that half the web links to costs no more than one row per task.
    """
    scores = seeds.select("host", F.col("seed").alias("score"))
    while True:
        moved = scores.join(edges, scores["host"] == edges["a"]).select(F.col("b").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"))
        moved = moved.unionByName(seeds.select("host", (F.col("seed") * (1 - damping)).alias("score")))
        both = moved.unionByName(scores.select("host", F.col("score").alias("before")), allowMissingColumns=True)
        scores = stored(both.groupBy("host").agg(F.sum("score").alias("score"), F.sum("before").alias("before")).where("score is not null"), "scores")
        left = scores.agg(F.sum(F.abs(F.col("score") - F.coalesce("before", F.lit(0.0)))).alias("change"), F.count_if(F.isnull("before")).alias("new")).first()
        scores = scores.select("host", "score")
        if not left["new"] and (left["change"] or 0) < tolerance:
            return scores


def host_scores(judged: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
    """(host, trust, distrust) from `judged` (host, verdict) and the `links` (source_url, target_url).

    A host's seed is the share of its pages that an allow rule, or a block
    rule, covers. Links inside a host do not count, nor do links without hosts.
    """
    edges = links.select(url_host(F.col("source_url")).alias("a"), url_host(F.col("target_url")).alias("b"))
    edges = stored(edges.where("a != b and a != '' and b != ''").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "edges")
    shares = lambda e: e.join(e.groupBy("a").agg(F.sum("n").alias("all")), "a").select("a", "b", (F.col("n") / F.col("all")).alias("share"))
    forward, backward = stored(shares(edges), "forward"), stored(shares(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "n")), "backward")
    hosts = judged.where("host != ''").groupBy("host").agg(F.avg(F.expr("if(verdict <=> 'allow', 1D, 0D)")).alias("allow"), F.avg(F.expr("if(verdict <=> 'block', 1D, 0D)")).alias("block"))
    hosts = stored(hosts, "hosts")
    found = {}
    for name, seed, graph in (("trust", "allow", forward), ("distrust", "block", backward)):
        total = hosts.agg(F.sum(seed).alias("total"))
        seeds = hosts.where(F.col(seed) > 0).join(F.broadcast(total)).select("host", (F.col(seed) / F.col("total")).alias("seed"))
        found[name] = propagate(graph, stored(seeds, "seeds"), damping, tolerance).withColumnRenamed("score", name)
    return found["trust"].join(found["distrust"], "host", "full").na.fill(0.0, ["trust", "distrust"])


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url", most_distrust: float = 0.5) -> DataFrame:
    """For every row of `pages`: id, host, path, rule, trust, distrust and verdict (allow or block).

    The longest fitting rule decides. Where none fits, the host is blocked if
    distrust makes up more than `most_distrust` of its trust and distrust. Hosts
    that neither reaches are allowed, as are pages without a host.
    """
    pages = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    pages = pages.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    pages = pages.select("id", "host", "path", "found.rule", "found.verdict")
    scores = stored(host_scores(pages.select("host", "verdict"), links), "trust")
    pages = pages.join(scores, "host", "left")
    by_graph = F.when(F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust")), "block").otherwise("allow")
    return pages.select("id", "host", "path", "rule", "trust", "distrust", F.coalesce("verdict", by_graph).alias("verdict"))
