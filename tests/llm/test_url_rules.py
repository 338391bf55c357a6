from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql import functions as F

from trafficlens.llm.queries import PAGE_RULES
from trafficlens.llm.url_rules import absolute_url, alias_links, judge_urls


def judged(spark, rows, **more):
    pages = spark.createDataFrame([(i, url, html, "old") for i, (url, html) in enumerate(rows)], "page_id long, url string, html string, verdict string")
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, PAGE_RULES, **more).collect()}


def test_longest_fitting_rule_wins(spark):
    urls = [
        "https://A.Example.NET/en/1?x=/de/#y", "http://example.net/de/", "http://example.com/de/x", "http://notexample.com/de/x", "http://x.org/fr/a",
        "http://x.net?q", "no scheme", None, "", "http://", "HTTP://user.NET/a://b/", "http://ÄB.net/é", "http://example.com/DE/",
    ]
    assert list(judged(spark, [(u, None) for u in urls]).values()) == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "/de/", "net/", "block"),
        ("example.com", "/de/x", "example.com/de/", "block"),
        ("notexample.com", "/de/x", None, "allow"),
        ("x.org", "/fr/a", "org/fr/", "allow"),
        ("x.net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("user.net", "/a://b/", "net/", "block"),
        ("Äb.net", "/é", "net/", "block"),
        ("example.com", "/DE/", None, "allow"),
    ]


def test_decisions_reach_aliases_and_allow_goes_first(spark):
    rows = [
        ("http://short.io/a", '<link rel="canonical" href="https://bad.net/page">'),
        ("http://mirror.io/a", "<LINK href='http://short.io/a' rel=canonical>"),
        ("http://other.io/", '<meta http-equiv="refresh" content="0; url=https://good.org/fr/1">'),
        ("http://both.io/", '<link rel=canonical href="http://bad.net/1"><meta http-equiv=refresh content="1;url=http://x.org/fr/2">'),
        ("http://bad.net/", '<link rel=canonical href="http://x.org/fr/3">'),
        ("http://alone.io/", '<link rel="stylesheet" href="http://bad.net/page">'),
        ("http://short.io/a#part", None),
    ]
    assert [v[3] for v in judged(spark, rows).values()] == ["block", "block", "allow", "allow", "block", "allow", "block"]


def test_relative_links_and_given_redirects(spark):
    pages = spark.createDataFrame([("http://a.io/x", '<link rel=canonical href="/y&amp;z"><link rel=canonical href="//b.io/"><link rel=canonical href="c">')], "url string, html string")
    assert {r["target"] for r in alias_links(pages).collect()} == {"http://a.io/y&z", "http://b.io/", "http://a.io/c", "https://a.io/x"}
    links = spark.createDataFrame([("http://a.io/", "http://bad.net/"), (None, "http://b.io/")], "source string, target string")
    assert [v[3] for v in judged(spark, [("http://a.io/", None), ("http://b.io/", None), ("http://a.io/", None)], links=links).values()] == ["block", "allow", "block"]
    assert judged(spark, [("http://a.io/", None)], links=links.where("false"))[0][3] == "allow"


def test_relative_addresses_lead_where_browsers_go(spark):
    pages = ["http://a.io", "http://a.io/", "http://a.io/b/c/d?q=/e/#f/g", "https://a.io/b/"]
    addresses = ["de/start.html", "../x", "../../../x/", "./", "..", "a/./b/../c?u=../d#/../e", "?id=7", "/x/../y", "//b.io/z", "http://c.io/q", "mailto:x", "x?u=http://d.io/"]
    rows = [(p, a) for p in pages for a in addresses if (p, a) != ("http://a.io", "?id=7")]
    found = spark.createDataFrame(rows, "page string, address string").select("page", "address", absolute_url(F.col("address"), F.col("page")).alias("url")).collect()
    assert [r["url"] for r in found] == [urljoin(p, a) for p, a in rows]


def test_decisions_pass_over_relative_links(spark):
    rows = [
        ("http://example.com/start", '<meta http-equiv="refresh" content="0; url=de/start.html">'),
        ("http://a.io/b/c", "<link rel=canonical href='../x'>"),
        ("http://a.io/x", '<link rel="canonical" href="http://bad.net/">'),
        ("http://c.io/b/", '<base href="http://bad.net/y/"><link rel="canonical" href="z">'),
        ("http://d.io/", '<link rel="canonical" href="de/?u=http://bad.net/">'),
    ]
    assert [v[3] for v in judged(spark, rows).values()] == ["block", "block", "block", "block", "allow"]
