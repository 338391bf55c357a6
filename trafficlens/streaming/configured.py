"""The four streaming jobs from one configuration, with exchangeable sources and sinks.

The configuration is a dict or JSON text with an entry for each job::

    {"relay_job": {
        "source": {"type": "kafka", "servers": "k1:9092,k2:9092", "topic": "access-avro", "batch_offsets": 1000000},
        "schema": "{\"type\": \"record\", ...}",
        "output": {"type": "kafka", "servers": "k1:9092", "name": "access-avro-relay"},
        "checkpoint": "s3://bucket/jobs/relay"},
     "web_detection_stream": {
        "source": {"type": "files", "path": "s3://bucket/http", "batch_files": 100},
        "models": "s3://bucket/detector_models",
        "output": {"type": "elasticsearch", "hosts": ["http://es1:9200", "http://es2:9200"], "shards": 6, "replicas": 1},
        "checkpoint": "s3://bucket/jobs/web"}}

A source is a live topic (``kafka``) or a folder of topic files (``files``). The relay writes to a topic,
the other jobs to a search index (``elasticsearch``); both can be folders (``files``). A job that is started
again with its checkpoint goes on where it stopped.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.operators.detection import SAVED_SQLI_MODEL, WEB_SQLI_MODEL, WEB_XSS_MODEL
from trafficlens.operators.scoring import Model, load_model
from trafficlens.sources.topics import read_kafka_stream, read_topic_stream
from trafficlens.streaming import jobs
from trafficlens.streaming.sinks import DEFAULT_REPLICAS, DEFAULT_SHARDS, ElasticsearchIndex, FileIndex, FileTopic, KafkaTopic, Transport

#: The jobs and the names of their outputs unless the configuration gives others.
OUTPUTS = {"relay_job": "access-avro-relay", "index_job": "access-log", "web_detection_stream": "web-alerts", "sqli_detection_job": "sqli-alerts"}


def _setting(settings: dict, name: str, job: str):
    if settings.get(name) is None:
        raise ValueError(f"{job}: the setting {name!r} is missing")
    return settings[name]


def open_source(spark: SparkSession, source: dict, job: str) -> DataFrame:
    """The stream of messages that a source names, with the size of its batches limited if it says so."""
    kind = _setting(source, "type", job)
    if kind == "files":
        return read_topic_stream(spark, _setting(source, "path", job), source.get("batch_files"))
    if kind == "kafka":
        return read_kafka_stream(spark, _setting(source, "servers", job), _setting(source, "topic", job), max_offsets_per_trigger=source.get("batch_offsets"))
    raise ValueError(f"{job}: unknown source type {kind!r}")


def open_output(spark: SparkSession, output: dict, job: str, transport: Transport | None = None):
    """The topic or index that an output names; a missing index is created with its shards and replicas."""
    kind, name = _setting(output, "type", job), output.get("name", OUTPUTS[job])
    if job == "relay_job":
        if kind == "files":
            return FileTopic(spark, f"{_setting(output, 'path', job)}/{name}", name)
        if kind == "kafka":
            return KafkaTopic(spark, _setting(output, "servers", job), name)
    elif kind in ("files", "elasticsearch"):
        place = _setting(output, "path" if kind == "files" else "hosts", job)
        index = FileIndex(spark, place, name) if kind == "files" else ElasticsearchIndex(place, name, output.get("chunk_rows", 1000), transport)
        index.ensure(output.get("shards", DEFAULT_SHARDS), output.get("replicas", DEFAULT_REPLICAS))
        return index
    raise ValueError(f"{job}: unknown output type {kind!r}")


@dataclass
class RunningJob:
    name: str
    query: StreamingQuery
    sink: FileTopic | KafkaTopic | FileIndex | ElasticsearchIndex
    settings: jobs.StreamSettings


def start_configured_job(spark: SparkSession, job: str, config: dict, transport: Transport | None = None) -> RunningJob:
    """Start one job with its settings; the query runs until it is stopped, or to the end of what is there.

    ``trigger`` is an interval, 20 seconds by default, or ``available_now``.
    """
    checkpoint, trigger = _setting(config, "checkpoint", job).rstrip("/"), config.get("trigger", jobs.BATCH_INTERVAL)
    to_end = trigger == "available_now"
    settings = jobs.StreamSettings(
        checkpoint=checkpoint,
        reports=config.get("reports", f"{checkpoint}-reports"),
        trigger="available_now" if to_end else "interval",
        interval=jobs.BATCH_INTERVAL if to_end else trigger,
        no_data_batches=not to_end,
        # A broker hands out each offset once; only files can hold copies.
        drop_copies=config.get("source", {}).get("type") != "kafka",
        # Every task of a batch takes some time whatever it holds.
        state_tasks=jobs.TASKS_PER_CORE * spark.sparkContext.defaultParallelism if to_end else None,
    )

    def model(model_id: str) -> Model:
        return load_model(spark.read.parquet(_setting(config, "models", job)), model_id)

    if job in ("relay_job", "index_job"):
        needed = _setting(config, "schema", job)
    else:
        needed = [model(WEB_SQLI_MODEL), model(WEB_XSS_MODEL)] if job == "web_detection_stream" else [model(config.get("model_id", SAVED_SQLI_MODEL))]
    stream = open_source(spark, _setting(config, "source", job), job)
    sink = open_output(spark, _setting(config, "output", job), job, transport)
    if job == "relay_job":
        query = jobs.start_relay(stream, needed, sink, settings)
    elif job == "index_job":
        query = jobs.start_indexer(stream, needed, sink, settings)
    elif job == "web_detection_stream":
        query = jobs.start_web_detection(stream, *needed, sink, settings)
    else:
        query = jobs.start_sqli_detection(stream, *needed, sink, settings)
    return RunningJob(job, query, sink, settings)


def start_configured_jobs(spark: SparkSession, config: dict | str, transport: Transport | None = None) -> list[RunningJob]:
    """Start every job of a configuration; an unknown job is an error before any starts."""
    config = json.loads(config) if isinstance(config, str) else config
    if unknown := sorted(config.keys() - OUTPUTS.keys()):
        raise ValueError(f"unknown jobs {unknown}; expected some of {sorted(OUTPUTS)}")
    return [start_configured_job(spark, job, settings, transport) for job, settings in config.items()]


def job_totals(spark: SparkSession, running: list[RunningJob]) -> DataFrame:
    """Per job its output, the distinct messages it has read, those set aside, and what its output holds."""

    def total(df: DataFrame, column) -> int:
        return df.agg(F.coalesce(column, F.lit(0))).first()[0]

    rows = [
        (
            job.name,
            job.sink.topic if job.name == "relay_job" else job.sink.index,
            total(jobs.batch_messages(spark, job.settings), F.sum("count")),
            jobs.batch_set_aside(spark, job.settings).count(),
            job.sink.count(),
        )
        for job in running
    ]
    return spark.createDataFrame(rows, "job STRING, output STRING, messages BIGINT, set_aside BIGINT, written BIGINT")
