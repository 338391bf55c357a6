"""Reports without reference SQL, checked against brute-force Python over
the rows of simpler queries."""

from __future__ import annotations

from collections import Counter, defaultdict

from trafficlens.plans import access, http, jobs


def _key(r):
    return (r["topic"], r["partition"], r["offset"])


def test_sensor_volume_brute_force(spark, small):
    raw = spark.read.parquet(f"{small}/http_messages.parquet").collect()
    sensor = {}
    for r in raw:
        sensor[_key(r)] = None if r["key"] is None else bytes(r["key"]).decode("utf-8", "ignore")
    kept = {_key(r) for r in http.filter_requests(spark, small).collect()}
    alerts = [_key(r) for r in http.detect_all_alerts(spark, small).collect()]
    want = defaultdict(lambda: [0, 0, 0])
    for k, s in sensor.items():
        want[s][0] += 1
        want[s][1] += k in kept
    for k in alerts:
        want[sensor[k]][2] += 1
    got = {r["sensor"]: [r["messages"], r["requests"], r["alerts"]] for r in http.sensor_volume(spark, small).collect()}
    assert got == dict(want)


def test_sensor_alert_rate_brute_force(spark, small):
    raw = spark.read.parquet(f"{small}/http_messages.parquet").collect()
    sensor = {}
    for r in raw:
        sensor[_key(r)] = None if r["key"] is None else bytes(r["key"]).decode("utf-8", "ignore")
    kept = {_key(r) for r in http.filter_requests(spark, small).collect()}
    alerts = [_key(r) for r in http.detect_all_alerts(spark, small).collect()]
    want = defaultdict(lambda: [0, 0, 0])
    for k in kept:
        want[sensor[k]][0] += 1
    for k in set(alerts):
        want[sensor[k]][1] += 1
    for k in alerts:
        want[sensor[k]][2] += 1
    rows = http.sensor_alert_rate(spark, small).collect()
    got = {r["sensor"]: [r["requests"], r["alerted_requests"], r["alerts"]] for r in rows}
    assert got == dict(want)
    for r in rows:
        if r["requests"]:
            assert r["alerts_per_thousand"] == round(r["alerts"] * 1000.0 / r["requests"], 3)
        else:
            assert r["alerts_per_thousand"] is None


def test_mirrored_requests_brute_force(spark, small):
    import json

    raw = spark.read.parquet(f"{small}/http_messages.parquet").collect()
    seen = {}
    for r in raw:
        v = r["value"]
        try:
            obj = json.loads(bytes(v).decode("utf-8")) if v is not None else None
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("req_id"), str) or not obj["req_id"]:
            continue
        key = None if r["key"] is None else bytes(r["key"]).decode("utf-8", "ignore")
        seen[_key(r)] = (obj["req_id"], key)
    groups = defaultdict(list)
    for rid, key in seen.values():
        groups[rid].append(key)
    want = {
        rid: (len({k for k in keys if k is not None}), len(keys))
        for rid, keys in groups.items()
        if len(keys) >= 2 and len({k for k in keys if k is not None}) >= 2
    }
    got = {r["req_id"]: (r["sensors"], r["messages"]) for r in http.mirrored_requests(spark, small).collect()}
    assert got == want


def test_quarantine_summary_law(spark, small):
    summary = access.quarantine_summary(spark, small).collect()
    per_topic = Counter()
    for r in summary:
        per_topic[r["topic"]] += r["messages"]
    raw = spark.read.parquet(f"{small}/http_messages.parquet").select("topic", "partition", "offset").distinct()
    assert per_topic["web-http"] + http.decode_json(spark, small).count() == raw.count()
    raw_a = spark.read.parquet(f"{small}/access_messages.parquet").select("topic", "partition", "offset").distinct()
    assert per_topic["access-avro"] + access.decode_avro(spark, small).count() == raw_a.count()


def test_late_requests_threshold(spark, small):
    rows = http.late_requests(spark, small).collect()
    assert all(r["delay_s"] > 300 for r in rows)
    assert len({_key(r) for r in rows}) == len(rows)


def test_trained_vs_fixed_agreement_counts(spark, small):
    rows = {r["detector"]: r for r in jobs.trained_vs_fixed_agreement(spark, small).collect()}
    requests = http.filter_requests(spark, small).count()
    fixed = Counter(r["alarm_type"] for r in http.detect_all_alerts(spark, small).collect())
    for detector, alarm in (("sqli", "SqlInjection"), ("xss", "Xss")):
        r = rows[detector]
        assert r["requests"] == requests
        assert r["both_alert"] + r["trained_only"] + r["fixed_only"] + r["neither"] == requests
        assert r["both_alert"] + r["fixed_only"] == fixed[alarm]
        assert r["agreement"] == round((r["both_alert"] + r["neither"]) / requests, 6)
