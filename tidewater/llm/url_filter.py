"""Allow and block pages by URL rules, and by what their aliases are.

A page that no rule covers takes the decision of the pages it is equivalent to:
redirects (``<meta http-equiv="refresh">``) and canonical links are edges, and
connected components over them are sets of aliases. In such a set an explicit allow
goes before any block.

All work is done by built-in SQL functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.stored import stored


class Rule(NamedTuple):
    """A decision (``allow`` or ``block``) on a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, allow before block if as long; null if none fits."""
    order = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict, r.host))
    fits = [F.when(((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path)),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in order]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _address(url: Column) -> Column:
    """The URL as a graph node: without fragment, host in lower case; null without ``://``."""
    return F.when(F.contains(url, F.lit("://")), F.concat(
        url_host(url), F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^#]*)", 1)))


def _linked_url(html: Column, tag: str, mark: str, value: str) -> Column:
    """The URL in the first ``tag`` that has the attribute ``mark``, whatever the attributes' order."""
    found = F.regexp_extract(html, rf"(?i)<{tag}\b(?=[^>]*\b{mark})[^>]*?\b{value}\s*([^\s\"'>]+)", 1)
    return F.when(found != "", F.replace(found, F.lit("&amp;"), F.lit("&")))


def _resolved(target: Column, base: Column) -> Column:
    """``target`` as a browser reads it on a page at ``base``; null if it names no other address."""
    origin = F.regexp_extract(base, r"(?s)\A.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url_path(base), r"(?s)\A.*/", 0)
    whole = (F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), target)
             .when(target.rlike(r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:|#)") | (~F.startswith(target, F.lit("//")) & (origin == "")), None)
             .when(F.startswith(target, F.lit("//")), F.concat(F.lit("any:"), target))
             .when(F.startswith(target, F.lit("/")), F.concat(origin, target))
             .when(F.startswith(target, F.lit("?")), F.concat(origin, url_path(base), target))
             .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), target)))
    parts = F.split(url_path(whole), "/")
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda done, part: F.when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(part == ".", done).otherwise(F.concat(done, F.array(part))))
    ends = F.when(url_path(whole).rlike(r"/\.\.?\z") & (F.size(kept) > 0), "/").otherwise("")
    return F.when(url_path(whole).rlike(r"/\.\.?(?:/|\z)"), F.concat(
        F.regexp_extract(whole, r"(?s)\A.*?://[^/?#]*", 0), F.lit("/"), F.array_join(kept, "/"), ends,
        F.regexp_extract(whole, r"(?s)\A[^?#]*(.*)", 1))).otherwise(whole)


def alias_edges(pages: DataFrame) -> DataFrame:
    """Edges ``a, b`` between addresses of the same page, from ``pages(url, html)``."""
    targets = F.array(_linked_url(F.col("html"), "link", r"rel\s*=\s*[\"']?canonical\b", r"href\s*=\s*[\"']?"),
                      _linked_url(F.col("html"), "meta", r"http-equiv\s*=\s*[\"']?refresh\b", r"url\s*=\s*[\"']?"))
    linked = pages.select("url", F.explode(targets).alias("target")).where("target is not null")
    return linked.select(_address(F.col("url")).alias("a"), _address(_resolved(F.col("target"), F.col("url"))).alias("b")).where("a <> b")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """The decision on every row of ``pages(page_id, url, html)``.

    Returns ``page_id, host, path, rule, verdict``. ``rule`` is the longest rule that
    fits, written as host and path, and gives the verdict; where it is null, an alias
    of the page decides. Pages with no decision among their aliases are allowed. A null
    URL, or one without ``://``, has an empty host and path and no aliases.
    """
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), _address(url).alias("node"))
    judged = stored(judged.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules)), "url_filter")
    aliases = stored(connected_components(alias_edges(pages)), "url_filter")
    ruled = aliases.withColumn("url", F.concat(F.lit("any://"), F.col("node")))
    own = matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)
    decided = (ruled.select("component", own["verdict"].alias("verdict")).where("verdict is not null")
               .groupBy("component").agg(F.min("verdict").alias("shared")))  # allow sorts before block
    passed = stored(aliases.join(stored(decided, "url_filter"), "component").select("node", "shared"), "url_filter")
    return judged.join(passed, "node", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "shared", F.lit("allow")).alias("verdict"))
