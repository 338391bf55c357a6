"""Text operators against Python's standard library and golden cases."""

from __future__ import annotations

import urllib.parse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trafficlens.functions import features as feat
from trafficlens.functions import text

# (uri, byte-view payload, length, sqli flag, xss flag, special, prefix, upper, digit, space)
GOLDEN = [
    ("/p?id=7", "id=7", 4, -1, -1, 1, 0, 0, 1, 0),
    ("/p?color=red", "color=red", 9, 1, -1, 1, 0, 0, 0, 0),
    ("/p?id=1%27%20OR%20%271%27=%271", "id=1' OR '1'='1", 15, 1, -1, 6, 0, 2, 3, 2),
    ("/p?q=%3Cscript%3Ealert(1)%3C/script%3E", "q=<script>alert(1)</script>", 27, -1, 1, 6, 0, 0, 1, 0),
    ("/p?q=union+select", "q=union+select", 14, -1, -1, 2, 0, 0, 0, 0),
    ("/p?q=union%20select", "q=union select", 14, 1, -1, 1, 0, 0, 0, 1),
    ("/p?a=!()", "a=!()", 5, -1, -1, 1, 0, 0, 0, 0),
    ("/p?a=%EF%BC%81", "a=\xef\xbc\x81", 5, -1, -1, 4, 0, 0, 0, 0),
    ("/p?a=！", "a=\\uff01", 8, -1, -1, 2, 2, 0, 2, 0),
    ("/p?a=%E4%B8%AD", "a=\xe4\xb8\xad", 5, -1, -1, 1, 0, 0, 0, 0),
    ("/p?a=中", "a=\\u4e2d", 8, -1, -1, 2, 2, 0, 2, 0),
    ("/p?a=😀", "a=\\U0001f600", 12, -1, -1, 2, 1, 1, 7, 0),
    ("/p?a=%5Cx41", "a=\\x41", 6, -1, -1, 2, 2, 0, 2, 0),
    ("/p?a=%26%23x61;", "a=&x61;", 7, -1, -1, 3, 0, 0, 2, 0),
    ("/p?a=1#&#x61;", "a=1&#x61;", 9, -1, -1, 4, 2, 0, 3, 0),
    ("/p?a=100%", "a=100%", 6, -1, -1, 2, 1, 0, 3, 0),
    ("/p?a=%2527", "a=%27", 5, -1, -1, 2, 1, 0, 2, 0),
    ("/p;s=1?a=2#f", "s=1a=2f", 7, -1, -1, 2, 0, 0, 2, 0),
]


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "s STRING")
    return df.select(expr(F.col("s")).alias("r")).collect()[0]["r"]


def test_golden_features(spark):
    df = spark.createDataFrame([(g[0],) for g in GOLDEN], "uri STRING")
    view = text.byte_view(text.url_payload(text.percent_decode(F.col("uri"), 1)))
    out = df.select("uri", view.alias("p")).select(
        "uri", "p", F.length("p").alias("n"),
        feat.sql_keyword_flag("p").alias("sf"), feat.xss_keyword_flag("p").alias("xf"),
        feat.special_char_count("p").alias("sp"), feat.escape_prefix_count("p").alias("pre"),
        feat.upper_rate("p").alias("up"), feat.digit_rate("p").alias("dg"), feat.space_rate("p").alias("spc"),
    ).collect()
    got = {r["uri"]: r for r in out}
    for uri, payload, n, sf, xf, sp, pre, up, dg, spc in GOLDEN:
        r = got[uri]
        assert r["p"] == payload, uri
        assert (r["n"], r["sf"], r["xf"], r["sp"], r["pre"]) == (n, sf, xf, sp, pre), uri
        assert r["up"] == pytest.approx(up / n) and r["dg"] == pytest.approx(dg / n), uri
        assert r["spc"] == pytest.approx(spc / n), uri


def test_decode_before_split_drops_encoded_delimiter(spark):
    df = spark.createDataFrame([("/p?a=%23b",)], "u STRING")
    first = text.url_payload(text.percent_decode(F.col("u")))
    after = text.percent_decode(text.url_payload(F.col("u")))
    r = df.select(first.alias("a"), after.alias("b")).collect()[0]
    assert (r["a"], r["b"]) == ("a=b", "a=#b")


def test_filters_edge_cases(spark):
    from trafficlens.operators.requests import filter_condition

    rows = [
        ("Request", "GET", "/p?%2520", "", True, False),
        ("Request", "POST", "/p?a=1", "%2520", True, True),
        ("Request", "POST", "/p?a=1", "", False, False),
        ("Response", "GET", "/p?a=1", "", False, False),
        ("Request", "get", "/p?a=1", "", False, False),
        ("Request", "HEAD", "/p?a=1", "", False, False),
        ("Request", "GET", "/p", "", False, False),
        ("Request", "GET", "/p?%20%09", "", False, False),
    ]
    df = spark.createDataFrame(rows, "http_type STRING, method STRING, uri STRING, data STRING, single BOOLEAN, double BOOLEAN")
    out = df.select("single", "double", filter_condition(1, 1).alias("s"), filter_condition(2, 1).alias("d")).collect()
    for r in out:
        assert (r["s"], r["d"]) == (r["single"], r["double"])


url_text = st.lists(
    st.sampled_from(list("ab%2F5E9cz+ ;?#/:=&") + ["中", "é", "%C3", "%e4", "%2527", "\t"]), max_size=16
).map("".join)


@settings(max_examples=150, deadline=None)
@given(st.lists(url_text, min_size=1, max_size=20))
def test_percent_decode_matches_latin1_unquote(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    got = [r["d"] for r in df.select(text.percent_decode(F.col("s")).alias("d")).collect()]
    assert got == [urllib.parse.unquote(v, encoding="latin-1") for v in values]


@settings(max_examples=80, deadline=None)
@given(st.lists(url_text, min_size=1, max_size=20))
def test_url_split_matches_urlparse(spark, values):
    # Unknown schemes may differ, and Python 3 (unlike the detectors) strips
    # leading spaces and removes tabs before splitting.
    values = [v for v in values if ":" not in v and " " not in v and "\t" not in v]
    if not values:
        return
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    got = df.select(text.url_payload(F.col("s")).alias("p"), text.url_path(F.col("s")).alias("q")).collect()
    for v, r in zip(values, got):
        u = urllib.parse.urlparse(v)
        assert r["p"] == u.params + u.query + u.fragment, v
        assert r["q"] == u.path, v


@settings(max_examples=80, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_byte_view_matches_raw_unicode_escape(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    got = [r["v"] for r in df.select(text.byte_view(F.col("s")).alias("v")).collect()]
    assert got == [v.encode("raw_unicode_escape").decode("latin-1") for v in values]


@settings(max_examples=80, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=12)), min_size=1, max_size=20))
def test_key_decoding_drops_invalid_bytes(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "b BINARY")
    got = [r["t"] for r in df.select(text.decode_utf8_lenient(F.col("b")).alias("t")).collect()]
    assert got == [None if v is None else v.decode("utf-8", "ignore") for v in values]


def test_is_chinese_whole_string(spark):
    cases = [("中", True), ("中a", True), ("a中", False), ("", False), ("龦", True), ("龦a", False)]
    df = spark.createDataFrame(cases, "s STRING, want BOOLEAN")
    for r in df.select("want", text.is_chinese("s").alias("got")).collect():
        assert r["got"] == r["want"]


def test_prune_empty_example(spark):
    import json

    from trafficlens.operators.alerts import document

    raw = '{"a":0,"b":"","c":null,"d":{"x":null},"e":"0","f":[],"g":false,"h":0.0,"i":" "}'
    df = spark.createDataFrame([(raw,)], "j STRING")
    rec = F.try_variant_get(F.parse_json("j"), "$", "map<string,variant>")
    doc = df.select(document(rec).alias("d")).collect()[0]["d"]
    assert json.loads(doc) == {"d": {"x": None}, "e": "0", "i": " "}
