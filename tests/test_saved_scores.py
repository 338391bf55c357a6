"""Filters on the scores of the saved model."""

from __future__ import annotations

from trafficlens.operators import detection
from trafficlens.operators.scoring import Model
from trafficlens.sources import json_log
from trafficlens.tables import TOPIC_SCHEMA

#: Each feature in three terms.
TERMS = tuple((tuple(k if i == j else 0 for j in range(6)), 1.0) for i in range(6) for k in (1, 2, 3))


def test_a_filter_on_the_margin_does_not_repeat_the_features(spark):
    """Made-up requests; the keyword search must not be copied into the filter."""
    values = [b'{"http_type": "Request", "method": "GET", "uri": "/a?x=union select"}', b'{"http_type": "Request", "method": "GET", "uri": "/a?x=1"}']
    messages = spark.createDataFrame([(None, v, "t", 0, i, None) for i, v in enumerate(values)], TOPIC_SCHEMA)
    scored = detection.score_saved(json_log.accepted(json_log.classify_messages(messages)), Model("m", "sqli", "SqlInjection", "1", TERMS))
    hits = scored.where("positive")
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("union select") == 1
    assert [r["offset"] for r in hits.collect()] == [0]
