"""Sessions, isolated pages, thresholds and drift against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trafficlens.functions.text import url_path
from trafficlens.operators.distributions import calibrated_thresholds, feature_drift, running_totals
from trafficlens.operators.page_graph import page_isolation
from trafficlens.operators.sessions import attack_sessions
from trafficlens.plans import access, corpus, http


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def sessions_of(alerts) -> list:
    """Alerts (message, src_ip, at, host, alarm_type) put in order one by one."""
    by_address = defaultdict(set)
    for alert in alerts:
        if alert[1] is not None and alert[2] is not None:
            by_address[alert[1]].add(alert)
    found = []
    for address, own in by_address.items():
        session: list = []
        for alert in [*sorted(own, key=lambda a: (a[2], repr(a))), None]:
            if session and (alert is None or alert[2] - session[-1][2] >= dt.timedelta(minutes=30)):
                kinds = [a[4] for a in session]
                hosts = {a[3] for a in session} - {None}
                found.append((address, session[0][2], session[-1][2], len({a[0] for a in session}), kinds.count("SqlInjection"), kinds.count("Xss"), len(hosts)))
                session = []
            session.append(alert)
    return sorted(found)


def test_sessions_end_with_a_gap_of_thirty_minutes(spark):
    """Made-up alerts of a busy and a quiet address, some exactly the gap apart, with copies."""
    draw, start = random.Random(2), dt.datetime(2026, 1, 1)
    rows = [("t", 0, 10_000 + k, "quiet", start + dt.timedelta(minutes=m, microseconds=u), "h", "Xss") for k, (m, u) in enumerate([(0, 0), (30, 0), (59, 0), (89, -1), (118, 0)])]
    for offset in range(600):
        message = ("t", 1, offset, draw.choice(["busy", "busy", "other"]), start + dt.timedelta(minutes=draw.randrange(6000)), draw.choice(["a", "b", None]))
        rows += [(*message, kind) for kind in draw.choice([["Xss"], ["SqlInjection"], ["Xss", "SqlInjection"]])]
    rows += [("t", 2, 1, None, start, "h", "Xss"), ("t", 2, 2, "late", None, "h", "Xss"), *rows[:20]]
    alerts = spark.createDataFrame(rows, "topic string, partition int, offset long, src_ip string, at timestamp, host string, alarm_type string")
    want = sessions_of([(r[:3], *r[3:]) for r in rows])
    assert sorted(map(tuple, attack_sessions(alerts).collect())) == want
    assert [s[3] for s in want if s[0] == "quiet"] == [1, 4]


def test_sessions_work_out_each_alert_once(spark):
    """Made-up alerts, counted as they are made."""
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(host):
        made.add(1)
        return host

    rows = [("t", 0, k, "a", dt.datetime(2026, 1, 1, k), "h", "Xss") for k in range(20)]
    alerts = spark.createDataFrame(rows, "topic string, partition int, offset long, src_ip string, at timestamp, host string, alarm_type string")
    assert attack_sessions(alerts.withColumn("host", counted("host"))).count() == 20
    assert made.value == 20


def test_sessions_add_up_to_all_alerts(spark, folder):
    found = http.attack_sessions(spark, folder)
    assert found.columns == ["src_ip", "started", "ended", "requests", "sqli", "xss", "hosts"]
    held = http._accepted(spark, folder).select("topic", "partition", "offset", http.json_log.parse_request_time(F.col("ts")).alias("at"), http.json_log.string_field(F.col("record"), "host").alias("host"))
    alerts = http.detect_all_alerts(spark, folder).join(held.distinct(), ["topic", "partition", "offset"])
    rows = [((r["topic"], r["partition"], r["offset"]), r["src_ip"], r["at"], r["host"], r["alarm_type"]) for r in alerts.collect()]
    assert sorted(map(tuple, found.collect())) == sessions_of(rows)


def test_isolated_pages(spark, folder):
    records = access.decode_avro(spark, folder)
    rows = records.where("status BETWEEN 200 AND 299 AND cs_uri IS NOT NULL").select(url_path(F.col("cs_uri")), "src_ip", "http_method", "ts").collect()
    pages, seen = defaultdict(set), defaultdict(set)
    for page, address, *_ in rows:
        pages[address].add(page)
        seen[page].add(address)
    want = []
    for page, visitors in seen.items():
        own = [r for r in rows if r[0] == page]
        loners = sum(len(pages[v]) == 1 for v in visitors)
        want.append((page, len(own), sum(r[2] == "POST" for r in own), len(visitors), loners, loners / len(visitors), min(r[3] for r in own), max(r[3] for r in own)))
    assert sorted(map(tuple, access.webshell_scan(spark, folder).collect())) == sorted(want)


def test_a_page_that_everyone_visits(spark):
    """Made-up visits: one page is everyone's, one has a visitor of its own."""
    rows = [(200, f"/all?x={k}", f"ip{k}", "GET", None) for k in range(50)] + [(204, "/shell.php;v", "stranger", "POST", None), (404, "/none", "ip1", "GET", None), (200, None, "ip1", "GET", None), (200, "/b", "ip1", "post", None)]
    records = spark.createDataFrame(rows, "status int, cs_uri string, src_ip string, http_method string, ts timestamp")
    found = {r["page"]: (r["requests"], r["posts"], r["visitors"], r["loners"], r["isolation"]) for r in page_isolation(records).collect()}
    assert found == {"/all": (50, 0, 50, 49, 0.98), "/shell.php": (1, 1, 1, 1, 1.0), "/b": (1, 0, 1, 0, 0.0)}


def test_running_totals_over_many_ranges(spark):
    draw = random.Random(4)
    values = {("g", draw.randrange(-500, 500) / 8): draw.randrange(5) for _ in range(300)} | {("h", 1.5): 3}
    counts = spark.createDataFrame([(g, v, n) for (g, v), n in values.items()], "name string, value double, n long")
    found = {(r[0], r[1]): r[3] for r in running_totals(counts, ["name"], "value", ["n"], ranges=7).collect()}
    assert found == {(g, v): sum(n for (h, w), n in values.items() if h == g and w <= v) for g, v in values}


def test_thresholds_with_ties_and_missing_labels(spark):
    rows = [("m", "Normal", 1.0)] * 99 + [("m", "Normal", 5.0), ("m", "Xss", 1.0), ("m", "Xss", 5.0), ("m", "Xss", 7.0), ("only", "Normal", 1.0), ("attacks", "Xss", 1.0)]
    found = {r[0]: tuple(r)[1:] for r in calibrated_thresholds(spark.createDataFrame(rows, "model_id string, label string, margin double")).collect()}
    assert found["m"][1:] == (1.0, 2 / 3, 0.01)
    assert found["m"][0] == pytest.approx((99 / 2 + 99.5 + 100) / 300)
    assert found["only"] == found["attacks"] == (None,) * 4


def test_drift_of_every_feature(spark, folder):
    found = {(r["detector"], r["feature"]): r for r in corpus.feature_drift(spark, folder).collect()}
    assert len(found) == 12
    sides = {"sqli": http.featurize_requests_sqli, "xss": http.featurize_requests_xss}
    trained = corpus.read_corpus(spark, folder).collect()
    for detector, live in sides.items():
        vectors = [r["features"] for r in trained if r["detector"] == detector], [r["features"] for r in live(spark, folder).collect()]
        for k, feature in enumerate(("flag", "special", "prefix", "upper", "digit", "space")):
            a, b = ([v[k] for v in side] for side in vectors)
            row = found[detector, feature]
            assert (row["corpus_rows"], row["live_rows"]) == (len(a), len(b))
            assert (row["corpus_mean"], row["live_mean"]) == (pytest.approx(sum(a) / len(a)), pytest.approx(sum(b) / len(b)))
            assert row["distance"] == pytest.approx(max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b}))


def test_drift_without_live_requests(spark):
    corpus_rows = spark.createDataFrame([("xss", [1.0] * 6)], "detector string, features array<double>")
    found = feature_drift(corpus_rows, corpus_rows.where("false")).collect()
    assert len(found) == 12
    assert {(r["detector"], r["corpus_rows"], r["live_rows"], r["corpus_mean"], r["live_mean"], r["distance"]) for r in found} == {("xss", 1, 0, 1.0, None, None), ("sqli", 0, 0, None, None, None)}
