"""Messages and settings that must not change or stop a job."""

from __future__ import annotations

import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from trafficlens.functions.text import strip_whitespace
from trafficlens.operators.documents import iso_instant
from trafficlens.plans import jobs
from trafficlens.sources import avro, json_log

SCHEMA = '{"type": "record", "name": "r", "fields": [{"name": "n", "type": "long"}, {"name": "ts", "type": {"type": "long", "logicalType": "timestamp-micros"}}]}'
MESSAGE = "topic string, partition int, offset long, key binary, timestamp timestamp, value binary"


def messages(spark, values):
    return spark.createDataFrame([("t", 0, i, None, None, v) for i, v in enumerate(values)], MESSAGE)


def varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def test_far_timestamps_decode_and_large_varints_are_set_aside(spark):
    far = 2 * 400_000_000_000_000_000
    values = [varint(2) + varint(far), varint(1 << 69) + varint(2), varint((1 << 64) - 1) + varint(1)]
    decoded = avro.decode_values(messages(spark, values), SCHEMA)
    assert [r["offset"] for r in avro.quarantined(decoded).collect()] == [1]
    records = avro.decoded_records(decoded)
    assert [tuple(r) for r in records.select("n", F.unix_micros("ts")).collect()] == [(1, far // 2), (-(2**63), -1)]
    again = avro.encode_records(records, SCHEMA).select("offset", "value").collect()
    assert {r["offset"]: bytes(r["value"]) for r in again} == {0: values[0], 2: values[2]}


def test_only_one_json_text_is_accepted(spark):
    good = ['{"a":1}', ' {"a":"]"} \n', "{}"]
    bad = ['{"a":1}]', '{"a":1}] junk', '{"a":1}],[2', '{"a":1},2', '{"a":1}{"b":2}', '{"a":1', "", '{"a":1},"x"]', '{"a":1},']
    found = json_log.classify_messages(messages(spark, [v.encode() for v in good + bad])).select("offset", "reason").collect()
    assert {r["offset"]: r["reason"] for r in found} == {i: None if i < len(good) else "invalid_json" for i in range(len(good + bad))}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_instants_do_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2024-03-10T02:30:00Z", "2024-01-01T10:00Z", "2024-01-01T10:00:00.5+05:30", "2024-01-01T10:00:00", "1969-12-31T23:59:59.999999Z", "12:30:00", "2024-13-01T00:00Z", "now", None]
        ts = json_log.parse_request_time(F.col("value"))
        rows = spark.createDataFrame([(t,) for t in texts], "value string").select(iso_instant(ts), iso_instant(json_log.utc_hour(ts))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r[0] for r in rows] == ["2024-03-10T02:30:00.000000Z", "2024-01-01T10:00:00.000000Z", "2024-01-01T04:30:00.500000Z", "2024-01-01T10:00:00.000000Z", "1969-12-31T23:59:59.999999Z", None, None, None, None]
    assert [r[1] for r in rows][:5] == ["2024-03-10T02:00:00.000000Z", "2024-01-01T10:00:00.000000Z", "2024-01-01T04:00:00.000000Z", "2024-01-01T10:00:00.000000Z", "1969-12-31T23:00:00.000000Z"]


def test_stripping_takes_linear_time(spark):
    text = "x" + " " * 400_000 + "y"
    row = spark.createDataFrame([(f" \x1f {text} \n",)], "value string")
    start = time.monotonic()
    assert row.select(strip_whitespace("value")).first()[0] == text
    assert time.monotonic() - start < 10


def test_a_job_goes_on_where_it_stopped(spark, small, tmp_path):
    """The second start sees one new file, with a message of the first file again."""
    topic = pq.read_table(f"{small}/access_messages.parquet")
    (tmp_path / "access_messages.parquet").mkdir()
    (tmp_path / "avro_schemas.parquet").symlink_to(f"{small}/avro_schemas.parquet")
    config = {"job": "relay", "folder": str(tmp_path), "state": str(tmp_path / "state"), "batch_files": 1}
    whole = jobs.start_job(spark, {"job": "relay", "folder": small}).count()
    pq.write_table(topic.slice(0, 100), tmp_path / "access_messages.parquet/1.parquet")
    first = jobs.start_job(spark, config).count()
    pq.write_table(topic.slice(50), tmp_path / "access_messages.parquet/2.parquet")
    assert 0 < first < jobs.start_job(spark, config).count() == whole
