"""The test for fields that index documents leave out."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from trafficlens.operators.alerts import is_empty_variant

EMPTY = ['""', "false", "[]", "{}", "null", "0", "-0", "0.0", "0e5", "-0.00E-3"]
KEPT = ['" "', '"0"', '"false"', '"null"', "true", "[0]", '{"a": null}', "1", "0.5", "10", '"\\n"']


def test_each_value_is_written_as_text_once(spark):
    values = spark.createDataFrame([(t,) for t in EMPTY + KEPT], "t string").select("t", F.parse_json("t").alias("v"))
    tested = values.select("t", is_empty_variant(F.col("v")).alias("empty"))
    assert tested._jdf.queryExecution().analyzed().toString().count("to_json") == 1
    found = {r["t"]: r["empty"] for r in tested.collect()}
    assert found == {t: not json.loads(t) for t in EMPTY + KEPT}
