"""The text fields of a message are read from its parsed object, without the map of all its fields."""

from __future__ import annotations

from pyspark.sql import functions as F

from trafficlens.sources import json_log
from trafficlens.tables import TOPIC_SCHEMA

#: Made-up message values, some broken on purpose.
OBJECTS = ['{"method": "GET", "uri": "/a?x=1", "http_type": "Request"}', ' \t\r\n{"method": 5, "uri": null, "data": {"a": "b"}}', "{}", '{"method": "GET", "method": "POST", "ts": ""}', '{"method": ["GET"], "uri": "\\u00e9\\ud83d\\ude00"}']
OTHERS = ['["{"]', ' "{}"', "7", "null"]


def messages(spark, values):
    return spark.createDataFrame([(None, v.encode(), "t", 0, i, None) for i, v in enumerate(values)], TOPIC_SCHEMA)


def test_fields_equal_those_of_the_record(spark):
    classified = json_log.classify_messages(messages(spark, OBJECTS + OTHERS))
    assert [r["reason"] for r in classified.orderBy("offset").collect()] == [None] * len(OBJECTS) + ["not_object"] * len(OTHERS)
    names = json_log.STRING_FIELDS
    accepted = json_log.accepted(classified)
    by_map = accepted.select("offset", *(json_log.string_field(F.col("record"), n).alias(n) for n in names))
    assert sorted(accepted.select("offset", *names).collect()) == sorted(by_map.collect())
    fields = accepted.select("offset", *names)._jdf.queryExecution().optimizedPlan().toString()
    assert "map<string,variant>" not in fields.lower()
