"""The archive by day and the routed topics hold each message once, also after a stop."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from trafficlens.plans import access, http, streams
from trafficlens.session import scratch_path
from trafficlens.sources.topics import MESSAGE_KEY, read_topic_stream


def in_two_parts(spark, folder: str, table: str, run) -> object:
    """Run a job over half of a topic, and again with the same checkpoint once the rest is there."""
    inbox, found = scratch_path(spark, "inbox"), None
    messages = spark.read.parquet(f"{folder}/{table}.parquet")
    for part in range(2):
        messages.where(F.pmod(F.hash("timestamp"), F.lit(2)) == part).coalesce(1).write.mode("append").parquet(inbox)
        found = run(read_topic_stream(spark, inbox))
    return found


def comparable(df) -> list:
    return sorted((repr(r) for r in df.collect()))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archive_holds_every_record_in_its_day(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    path, settings = scratch_path(spark, "archive"), streams.replay_settings(spark, "archive-test")
    archive = in_two_parts(spark, folder, "access_messages", lambda stream: streams.archive_access_log(spark, folder, path, settings, stream))
    records = access.decode_avro(spark, folder)
    assert archive.columns == ["day", *records.columns]
    assert comparable(archive.drop("day")) == comparable(records)
    one = archive.where("day = DATE'2026-11-04'")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(day#\d+\), \(day#\d+ = 2026-11-04\)\]", plan)
    assert comparable(one.drop("day")) == comparable(records.where("to_date(ts) = DATE'2026-11-04'"))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_message_is_in_the_topic_of_its_verdict(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    path, settings = scratch_path(spark, "routed"), streams.replay_settings(spark, "router-test")
    routed = in_two_parts(spark, folder, "http_messages", lambda stream: streams.route_by_verdict(spark, folder, path, settings, stream))
    found = {tuple(r[c] for c in MESSAGE_KEY): (r["out_topic"], r["reason"], r["alarm_types"], r["value"]) for r in routed.collect()}
    assert routed.count() == len(found)

    def by_key(df, column):
        return {tuple(r[c] for c in MESSAGE_KEY): r[column] for r in df.collect()}

    reasons = by_key(http.quarantine_bad_json(spark, folder), "reason") | dict.fromkeys(by_key(http.requests_set_aside(spark, folder), "reason"), "missing_field")
    alarms: dict = {}
    for r in http.detect_all_alerts(spark, folder).collect():
        alarms.setdefault(tuple(r[c] for c in MESSAGE_KEY), set()).add(r["alarm_type"])
    values = by_key(spark.read.parquet(f"{folder}/http_messages.parquet"), "value")
    assert found == {
        key: ("web-http-" + ("rejected" if key in reasons else "alerts" if key in alarms else "passed"), reasons.get(key), sorted(alarms.get(key, ())), value)
        for key, value in values.items()
    }
