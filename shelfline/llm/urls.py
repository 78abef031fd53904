"""Allow and block rules for web addresses, spread over redirects.

A rule names a host, with all its subdomains, and the start of a path.  Pages
that no rule covers are judged by what the rules say about their aliases:
addresses that redirect to each other or name each other as canonical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.graphs import connected_components
from shelfline.session import materialize

ALLOW, BLOCK = "allow", "block"
#: Host labels that servers redirect to or from the plain host.
PREFIXES = r"^(www|m)\."
#: What may differ at a path's end between an address and its canonical form.
ENDINGS = r"(/|/index\.html?|\.html?)$"


def rule_table(spark, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``(host, path, verdict)`` rows; large lists come as a table with these columns."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def with_parts(urls: DataFrame) -> DataFrame:
    """Add ``host``, with A-Z lower-cased, and ``path`` to rows with ``url``;
    both are empty for null or without ``://``."""
    rest = F.expr("case when locate('://', url) > 0 then substring(url, locate('://', url) + 3) else '' end")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, verdict)`` for the distinct addresses that a rule fits.
    The longest host wins, then the longest path; between equal rules, allow."""
    labels = F.split("host", r"\.")
    names = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    hosts = urls.select("url", "path", F.explode(names).alias("name"))
    listed = rules.select(F.col("host").alias("name"), F.col("path").alias("start"), "verdict")
    fits = hosts.join(listed, "name").where(F.startswith("path", "start"))
    rank = F.struct(F.length("name"), F.length("start"), F.col("verdict") == ALLOW)
    best = F.max_by(F.struct(F.concat("name", "start").alias("rule"), "verdict"), rank)
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def declared_links(pages: DataFrame) -> DataFrame:
    """``(a, b)``: a page's address and the one that its HTML names as
    canonical or refreshes to.  Only full addresses are taken."""
    tag = lambda pattern: F.regexp_extract("html", pattern, 1)
    canonical = F.regexp_extract(tag(r"(?i)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>)"), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(tag(r"(?i)(<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>)"), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = pages.where("url is not null and html is not null").select(F.col("url").alias("a"), F.explode(F.array(canonical, refresh)).alias("b"))
    return found.where(F.locate("://", F.col("b")) > 0)


def canonical_links(urls: DataFrame) -> DataFrame:
    """``(a, b)``: each address and its canonical form, to which servers
    commonly redirect: https, no ``www.`` or ``m.``, no fragment, no slash,
    ``.html`` or index page at the end.  The query stays, as it may tell pages apart."""
    query = F.regexp_extract("url", r"^[^?#]*(\?[^#]*)", 1)
    host, path = F.regexp_replace("host", PREFIXES, ""), F.regexp_replace("path", ENDINGS, "")
    return urls.where("host <> ''").select(F.col("url").alias("a"), F.concat(F.lit("https://"), host, path, query).alias("b"))


def judge(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages``.

    A page's own rule decides.  Without one, the page is blocked if a rule
    blocks one of its aliases and none allows one, and else allowed.  Aliases
    are the connected component of an address over canonical links, HTML
    refreshes and ``redirects``, an optional table of ``(a, b)`` addresses.
    Null addresses and ones without ``://`` have no aliases and are allowed.
    """
    links = declared_links(pages).unionByName(canonical_links(with_parts(pages.select("url").distinct())))
    if redirects is not None:
        links = links.unionByName(redirects.select("a", "b"))
    links = materialize(links.distinct(), "aliases")
    known = with_parts(links.select(F.explode(F.array("a", "b")).alias("url")).distinct())
    ruled = materialize(match_rules(known, rules), "ruled")
    groups = materialize(connected_components(links).withColumnRenamed("node", "url"), "alias-groups")
    said = groups.join(ruled, "url").groupBy("component").agg(F.bool_or(F.col("verdict") == ALLOW).alias("allowed"))
    aliased = groups.join(said, "component").select("url", F.when(F.col("allowed"), ALLOW).otherwise(BLOCK).alias("spread"))
    judged = groups.select("url").union(ruled.select("url")).distinct().join(ruled, "url", "left").join(aliased, "url", "left")
    parts = with_parts(pages.select("page_id", "url"))
    return parts.join(judged, "url", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", "spread", F.lit(ALLOW)).alias("verdict"))
