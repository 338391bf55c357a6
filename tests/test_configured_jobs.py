"""Jobs from one configuration, with a search cluster played by a function."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from trafficlens.plans import access
from trafficlens.session import scratch_path
from trafficlens.streaming.configured import job_totals, start_configured_jobs
from trafficlens.streaming.jobs import TASKS_PER_CORE, run_to_end
from trafficlens.streaming.sinks import KafkaTopic
from trafficlens.streaming.configured import open_output


def cluster(folder: str, refuse: str = "nothing"):
    """Answers like a search cluster and keeps each request as a file; refuses documents that hold a text."""

    def send(method: str, url: str, body: bytes | None) -> tuple[int, bytes]:
        with open(os.path.join(folder, uuid.uuid4().hex), "w", encoding="utf-8") as file:
            json.dump([method, url, (body or b"").decode()], file)
        if method == "HEAD":
            return 404, b""
        if url.endswith("/_bulk") and refuse.encode() in (body or b""):
            return 200, json.dumps({"errors": True, "items": [{"index": {"_id": "x", "status": 400}}]}).encode()
        return 200, b'{"errors": false, "count": 7}'

    return send


def requests(folder: str) -> list:
    found = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            found.append(json.load(file))
    return found


def index_config(spark, small: str) -> dict:
    return {
        "index_job": {
            "source": {"type": "files", "path": f"{small}/access_messages.parquet"},
            "schema": access.topic_schema(spark, small),
            "output": {"type": "elasticsearch", "hosts": ["http://one:9200", "http://two:9200/"], "name": "log", "chunk_rows": 50},
            "checkpoint": scratch_path(spark, "configured-test"),
            "trigger": "available_now",
        }
    }


def test_documents_reach_a_search_cluster_in_chunks(spark, small, tmp_path):
    running = start_configured_jobs(spark, json.dumps(index_config(spark, small)), cluster(str(tmp_path)))
    run_to_end(running[0].query)
    sent = requests(str(tmp_path))
    created = [(url, json.loads(body)) for method, url, body in sent if method == "PUT"]
    assert created == [("http://one:9200/log", {"settings": {"number_of_shards": 6, "number_of_replicas": 1}})]
    bulks = [body.splitlines() for _, url, body in sent if url.endswith("/_bulk")]
    assert max(map(len, bulks)) == 100
    documents = {json.loads(action)["index"]["_id"]: doc for lines in bulks for action, doc in zip(lines[::2], lines[1::2])}
    assert documents == {r["doc_id"]: r["doc"] for r in access.index_documents(spark, small, "log").collect()}
    totals = job_totals(spark, running).first()
    assert totals["output"] == "log" and totals["written"] == 7
    assert totals["messages"] - totals["set_aside"] == len(documents)


def test_a_rejected_document_fails_the_batch(spark, small, tmp_path):
    running = start_configured_jobs(spark, index_config(spark, small), cluster(str(tmp_path), refuse="GET"))
    with pytest.raises(Exception, match="documents rejected"):
        run_to_end(running[0].query)


@pytest.mark.parametrize(
    "change, message",
    [
        ({"other_job": {}}, "unknown jobs"),
        ({"index_job": {}}, "'checkpoint' is missing"),
        ({"index_job": {"checkpoint": "c", "schema": "{}", "source": {"type": "queue"}}}, "unknown source type"),
        ({"web_detection_stream": {"checkpoint": "c"}}, "'models' is missing"),
    ],
)
def test_faulty_configurations(spark, change, message):
    with pytest.raises(ValueError, match=message):
        start_configured_jobs(spark, change)


def test_topics_and_indexes_are_told_apart(spark):
    assert isinstance(open_output(spark, {"type": "kafka", "servers": "k:9092"}, "relay_job"), KafkaTopic)
    with pytest.raises(ValueError, match="unknown output type"):
        open_output(spark, {"type": "kafka", "servers": "k:9092"}, "index_job")


def test_a_run_to_the_end_has_a_few_tasks_for_each_core(spark, small, tmp_path):
    """In a session set up for large shuffles."""
    config = index_config(spark, small)
    config["index_job"]["output"] = {"type": "files", "path": str(tmp_path)}
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "100")
    try:
        running = start_configured_jobs(spark, config)
        run_to_end(running[0].query)
    finally:
        spark.conf.set(key, before)
    state = running[0].query.lastProgress["stateOperators"]
    assert [s["numShufflePartitions"] for s in state] == [TASKS_PER_CORE * spark.sparkContext.defaultParallelism]
