"""The file index: per-batch replacement, latest document per id, and
refusal of documents without an id or body."""

from __future__ import annotations

import pytest

from trafficlens.session import scratch_path
from trafficlens.streaming.sinks import FileIndex, RejectedDocuments

SCHEMA = "doc_id STRING, doc STRING"


def _index(spark, name):
    return FileIndex(spark, scratch_path(spark, "sink-test"), name)


def test_replayed_batch_replaces_its_documents(spark):
    ix = _index(spark, "replay")
    assert ix.ensure()
    ix.write(spark.createDataFrame([("a", "1"), ("b", "1")], SCHEMA), 0)
    ix.write(spark.createDataFrame([("a", "1")], SCHEMA), 0)
    assert sorted(tuple(r) for r in ix.read().select("doc_id", "doc").collect()) == [("a", "1")]


def test_later_batch_wins_per_id(spark):
    ix = _index(spark, "latest")
    ix.ensure()
    ix.write(spark.createDataFrame([("a", "old"), ("b", "old")], SCHEMA), 0)
    ix.write(spark.createDataFrame([("a", "new")], SCHEMA), 1)
    got = sorted(tuple(r) for r in ix.read().select("doc_id", "doc").collect())
    assert got == [("a", "new"), ("b", "old")]


def test_later_run_wins_though_its_batches_start_again(spark):
    ix = _index(spark, "runs")
    ix.ensure()
    for batch in range(2):
        ix.write(spark.createDataFrame([("a", f"old {batch}")], SCHEMA), batch, "z")
    ix.write(spark.createDataFrame([("a", "new")], SCHEMA), 0, "a")
    assert [r["doc"] for r in ix.read().collect()] == ["new"]


def test_document_without_body_fails_the_batch(spark):
    ix = _index(spark, "reject")
    ix.ensure()
    ix.write(spark.createDataFrame([("a", "1")], SCHEMA), 0)
    with pytest.raises(Exception, match="lacks its id or body"):
        ix.write(spark.createDataFrame([("b", "1"), ("c", None)], SCHEMA), 1)
    assert [r["doc_id"] for r in ix.read().collect()] == ["a"]


def test_missing_index_refuses_writes(spark):
    ix = _index(spark, "absent")
    with pytest.raises(RejectedDocuments):
        ix.write(spark.createDataFrame([("a", "1")], SCHEMA), 0)
