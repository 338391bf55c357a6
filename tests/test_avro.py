"""Avro codec: known byte vectors, malformed datums and table round trips."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from trafficlens.plans import access
from trafficlens.sources import avro

SMALL_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "AccessLog",
        "fields": [
            {"name": "event_id", "type": "long"},
            {"name": "http_method", "type": "string"},
            {"name": "src_ip", "type": "string"},
            {"name": "cs_uri", "type": ["null", "string"]},
        ],
    }
)

# Datums written by the Java Avro library for the schema above.
VECTORS = [
    ({"event_id": 1, "http_method": "GET", "src_ip": "10.0.0.1", "cs_uri": "/a"}, "02064745541031302e302e302e3102042f61"),
    ({"event_id": -65, "http_method": "POST", "src_ip": "", "cs_uri": None}, "810108504f53540000"),
]


def test_known_vectors():
    enc, dec = avro.datum_writer(SMALL_SCHEMA), avro.datum_reader(SMALL_SCHEMA)
    for record, hexbytes in VECTORS:
        assert enc(record).hex() == hexbytes
        assert dec(bytes.fromhex(hexbytes)) == record


@pytest.mark.parametrize(
    "hexbytes",
    ["02064745", "0206474554103130", "02064745541031302e302e302e3102042f6100", "0201", "02064745541031302e302e302e3104"],
)
def test_malformed_datums_are_rejected(hexbytes):
    with pytest.raises(avro.AvroError):
        avro.datum_reader(SMALL_SCHEMA)(bytes.fromhex(hexbytes))


def test_schema_columns(spark, small):
    schema = access.topic_schema(spark, small)
    cols = {name: (t, n) for _, name, t, n in avro.schema_columns(schema)}
    assert cols["ref"] == ("STRUCT<MEMBER0:BIGINT,MEMBER1:STRING>", True)
    assert cols["client"] == ("STRUCT<COUNTRY:STRING,ASN:INT>", True)
    assert cols["headers"] == ("MAP<STRING,STRING>", False)
    assert cols["ts"] == ("TIMESTAMP", False)


def test_table_round_trip(spark, small):
    """Re-encoding every decoded record gives the original bytes."""
    decoded = access.decode_avro(spark, small)
    encoded = access.encode_avro(spark, small)
    raw = spark.read.parquet(f"{small}/access_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    joined = encoded.join(raw.select("topic", "partition", "offset", F.col("value").alias("orig")), ["topic", "partition", "offset"])
    assert joined.where(F.col("value") != F.col("orig")).count() == 0
    assert joined.count() == decoded.count() > 0


def test_every_message_decoded_or_set_aside(spark, small):
    ok = access.decode_avro(spark, small).select("topic", "partition", "offset")
    bad = access.quarantine_bad_avro(spark, small).select("topic", "partition", "offset")
    raw = spark.read.parquet(f"{small}/access_messages.parquet").select("topic", "partition", "offset").distinct()
    assert ok.intersect(bad).count() == 0
    assert ok.union(bad).distinct().count() == raw.count()
