"""Allow and block rules for urls, carried over to the urls that redirects and canonical links tie to them.

Urls that lead to each other are aliases: connected components over redirect and canonical-link edges.
A url that no rule fits takes the decision of its aliases: allowed where any of them is allowed by a
rule, else blocked where any is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.components import connected_components
from trafficlens.llm.storage import stored

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TRACKING = r"(?:utm_[a-z]+|gclid|fbclid|ref)=[^&#]*"


class Rule(NamedTuple):
    """Holds for a host and its subdomains, where the url's path starts with `path`."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """The host of a url, A-Z lowered; empty for null or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """The path of a url, without query and fragment; empty for null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits a url, as a struct of verdict and rule; null where none fits."""
    host, path, found = url_host(url), url_path(url), F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule"))).otherwise(found)
    return found


def plain_url(url: Column) -> Column:
    """Where a url leads without its fragment, tracking parameters and final slash, over https."""
    plain = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), r"^(?i:http)://", "https://")
    plain = F.regexp_replace(F.regexp_replace(plain, rf"(?<=[?&]){_TRACKING}&?", ""), r"[?&]+$", "")
    return F.regexp_replace(plain, r"/$", "")


def _without_dots(path: Column) -> Column:
    """A path from the root with its segments . and .. carried out."""
    segments = F.split(F.regexp_replace(F.substr(path, F.lit(2)), r"(^|/)(\.\.?)$", "$1$2/"), "/")

    def step(done: Column, segment: Column) -> Column:
        up = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(segment == "..", up).when(segment == ".", done).otherwise(F.concat(done, F.array(segment)))

    plain = F.concat(F.lit("/"), F.array_join(F.aggregate(segments, F.array().cast("array<string>"), step), "/"))
    return F.when(path.rlike(r"/\.\.?(/|$)"), plain).otherwise(path)


def absolute_url(address: Column, page: Column) -> Column:
    """Where an address on a page leads; null for a relative one on a page without ``://``, and the page for an empty one or a fragment."""
    site, path = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1), url_path(page)
    own, rest = F.regexp_extract(address, r"(?s)^([^?#]*)", 1), F.regexp_extract(address, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_replace(F.regexp_replace(path, r"[^/]*$", ""), r"^/", ""))
    return (
        F.when(address.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), address)
        .when(site == "", None)
        .when(address.startswith("//"), F.concat(F.regexp_extract(page, r"^(.*?:)//", 1), address))
        .when((address == "") | address.startswith("#"), page)
        .when(address.startswith("?"), F.concat(site, path, address))
        .otherwise(F.concat(site, _without_dots(F.when(own.startswith("/"), own).otherwise(F.concat(folder, own))), rest))
    )


def _value(tag: Column, name: str) -> Column:
    return F.replace(F.regexp_extract(tag, rf"""(?i)\b{name}\s*=\s*["']?\s*([^\s"'<>]*)""", 1), F.lit("&amp;"), F.lit("&"))


def _named_targets(html: Column) -> Column:
    """Addresses that a page names as its canonical url or sends the reader on to."""
    links = F.filter(F.regexp_extract_all(html, F.lit(r"(?i)<link\s[^<>]*>"), F.lit(0)), lambda t: F.lower(_value(t, "rel")) == "canonical")
    sent = F.filter(F.regexp_extract_all(html, F.lit(r"(?i)<meta\s[^<>]*>"), F.lit(0)), lambda t: F.lower(_value(t, "http-equiv")) == "refresh")
    return F.concat(F.transform(links, lambda t: _value(t, "href")), F.transform(sent, lambda t: _value(t, "url")))


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs (source, target) of urls that lead to each other, from pages with url and html.

    They come from canonical links and refreshes in the html, and from each url's plain form. Relative
    targets start from the page's url, or from its base element if it has one.
    """
    named = F.coalesce(_named_targets(F.col("html")), F.array().cast("array<string>"))
    base = absolute_url(_value(F.regexp_extract("html", r"(?i)<base\s[^<>]*>", 0), "href"), F.col("url"))
    pages = pages.where("url IS NOT NULL").select("url", named.alias("named"), F.when(F.size(named) > 0, base).alias("base"))
    named = F.transform("named", lambda t: F.when(t == "", F.col("url")).otherwise(absolute_url(t, F.col("base"))))
    targets = F.filter(F.concat(named, F.array(plain_url(F.col("url")))), lambda t: t.contains("://"))
    return pages.select(F.col("url").alias("source"), F.explode(targets).alias("target")).where("source <> target").distinct()


def judge_urls(pages: DataFrame, rules: Sequence[Rule], links: DataFrame | None = None, default: str = "allow") -> DataFrame:
    """All rows and columns of `pages`, with host, path, rule and verdict from their url.

    `rules` is a short list that becomes part of the plan. `links` has pairs of urls that redirect to
    each other; without it those of :func:`alias_links` count. New columns replace given ones of the
    same names. A url that no rule fits has a null rule, and the verdict of its aliases or `default`; so
    has a null url.
    """
    links = alias_links(pages) if links is None else links
    source, target = links.columns[:2]
    # urls are long; from here on each is a number, with what the rules say of it
    ends = [F.struct(F.xxhash64(c).alias("id"), fitting_rule(F.col(c), rules)["verdict"].alias("verdict")) for c in (source, target)]
    links = stored(links.select(ends[0].alias("a"), ends[1].alias("b")), "alias-links")
    groups = connected_components(links.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    decided = links.select("a.*").union(links.select("b.*")).where("verdict IS NOT NULL").distinct()
    decided = groups.join(decided, F.col("node") == F.col("id")).groupBy("component").agg(F.min("verdict").alias("of_aliases"))  # allow before block
    carried = stored(groups.join(decided, "component").select(F.col("node").alias("alias"), "of_aliases"), "alias-verdicts")

    found = fitting_rule(F.col("url"), rules)
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url")), "rule": found["rule"], "verdict": found["verdict"]})
    judged = judged.join(carried, F.xxhash64("url") == F.col("alias"), "left")
    return judged.withColumn("verdict", F.coalesce("verdict", "of_aliases", F.lit(default))).drop("alias", "of_aliases")
