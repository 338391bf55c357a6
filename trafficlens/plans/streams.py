"""Streaming queries over the topic tables, run to the end of the table.

Each query reads a topic table as a stream (``availableNow``: every file
present at the start, in micro-batches), runs the job with a fresh
checkpoint under the session's shared checkpoint folder, and returns its
sink read back as a DataFrame.  The same job functions run continuously on
a live topic with the 20-second trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import tables
from trafficlens.operators.detection import SAVED_SQLI_MODEL, WEB_SQLI_MODEL, WEB_XSS_MODEL
from trafficlens.operators.evaluation import load_saved_model, save_models
from trafficlens.operators.scoring import load_model
from trafficlens.plans.access import DEFAULT_INDEX, DEFAULT_RELAY_TOPIC, topic_schema
from trafficlens.session import scratch_path
from trafficlens.sources.topics import read_topic_stream
from trafficlens.streaming import jobs
from trafficlens.streaming.jobs import TASKS_PER_CORE
from trafficlens.streaming.sinks import FileIndex, FileTopic

WEB_ALERT_INDEX = "web-alerts"
SQLI_ALERT_INDEX = "sqli-alerts"


def replay_settings(spark: SparkSession, name: str) -> jobs.StreamSettings:
    """Fresh checkpoint and report folders; process everything present now.

    Every task of a batch takes some time whatever it holds, so there are a few
    for each core, not as many as the session has for large shuffles.
    """
    base = scratch_path(spark, name)
    return jobs.StreamSettings(
        checkpoint=f"{base}/checkpoint",
        reports=f"{base}/reports",
        trigger="available_now",
        no_data_batches=False,
        state_tasks=TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def _stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    return read_topic_stream(spark, tables.table_path(folder, table), max_files)


def read_topic(spark: SparkSession, folder: str, table: str = tables.HTTP_TOPIC_TABLE) -> DataFrame:
    """Every delivered row of a topic, read as a stream into a file sink."""
    base = scratch_path(spark, "read-topic")
    query = (
        _stream(spark, folder, table)
        .writeStream.format("parquet")
        .option("path", f"{base}/out")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    jobs.run_to_end(query)
    return spark.read.parquet(f"{base}/out").select(*[f.name for f in tables.TOPIC_SCHEMA.fields])


# ------------------------------------------------------------ detection


def _web_models(spark: SparkSession, folder: str):
    models = tables.load(spark, folder, tables.MODEL_TABLE)
    return load_model(models, WEB_SQLI_MODEL), load_model(models, WEB_XSS_MODEL)


def run_web_detection(
    spark: SparkSession,
    folder: str,
    index: str = WEB_ALERT_INDEX,
    settings: jobs.StreamSettings | None = None,
    stream: DataFrame | None = None,
    index_root: str | None = None,
) -> tuple[FileIndex, jobs.StreamSettings]:
    """Run the web detection stream to the end of the table."""
    settings = settings or replay_settings(spark, "web-detection")
    sink = FileIndex(spark, index_root or scratch_path(spark, "index"), index)
    sink.ensure()
    sqli, xss = _web_models(spark, folder)
    stream = stream if stream is not None else _stream(spark, folder, tables.HTTP_TOPIC_TABLE)
    jobs.run_to_end(jobs.start_web_detection(stream, sqli, xss, sink, settings))
    return sink, settings


def web_detection_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alert documents of both web models, read back from the index."""
    sink, _ = run_web_detection(spark, folder)
    return sink.read().select("index", "doc_id", "alarm_type", "doc")


def stream_detect_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert of the detection stream, one per message and alarm type."""
    sink, _ = run_web_detection(spark, folder)
    return sink.read().select("topic", "partition", "offset", "alarm_type", "src_ip")


def alerts_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per request-time hour and alarm type, as the detection stream
    keeps them: each batch adds its alerts to the hours of their requests."""
    _, settings = run_web_detection(spark, folder)
    return jobs.running_alerts_by_hour(spark, settings)


def run_sqli_detection(
    spark: SparkSession,
    folder: str,
    index: str = SQLI_ALERT_INDEX,
    settings: jobs.StreamSettings | None = None,
    stream: DataFrame | None = None,
    index_root: str | None = None,
    model_store: str | None = None,
) -> tuple[FileIndex, jobs.StreamSettings]:
    """Run the saved-model SQLi stream; the model is loaded from its store."""
    settings = settings or replay_settings(spark, "sqli-detection")
    if model_store is None:
        model_store = scratch_path(spark, "models")
        save_models(tables.load(spark, folder, tables.MODEL_TABLE), model_store)
    saved = load_saved_model(spark, model_store, SAVED_SQLI_MODEL)
    sink = FileIndex(spark, index_root or scratch_path(spark, "index"), index)
    sink.ensure()
    stream = stream if stream is not None else _stream(spark, folder, tables.HTTP_TOPIC_TABLE)
    jobs.run_to_end(jobs.start_sqli_detection(stream, saved, sink, settings))
    return sink, settings


def sqli_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Saved-model SQLi alert documents, read back from the index."""
    sink, _ = run_sqli_detection(spark, folder)
    return sink.read().select("index", "doc_id", "alarm_type", "doc")


def count_filtered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per filter variant, the summed per-batch counts of filtered requests."""
    _, web = run_web_detection(spark, folder)
    _, sqli = run_sqli_detection(spark, folder)
    counts = jobs.batch_request_counts(spark, web).unionByName(jobs.batch_request_counts(spark, sqli))
    return counts.groupBy("variant").agg(F.sum("requests").cast("bigint").alias("requests"))


def preview_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 100 filtered requests of each micro-batch, printed as it completes."""
    settings = replay_settings(spark, "web-detection")
    settings.print_batches = True
    run_web_detection(spark, folder, settings=settings)
    return jobs.batch_previews(spark, settings).select(
        "batch_id", "topic", "partition", "offset", "method", "uri", "data"
    )


def stream_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Set-aside messages per topic and reason, as the streaming jobs report them.

    The web detection job sets aside HTTP log messages that are not JSON
    objects and requests that lack a method, GET uri or POST body; the
    indexer sets aside access-log messages that do not decode.  Summed over
    their per-batch reports, the counts reconcile with the batch quarantine
    and set-aside queries: each message is reported once, in the batch that
    first delivered it.
    """
    _, web = run_web_detection(spark, folder)
    indexer = replay_settings(spark, "indexer")
    run_indexer(spark, folder, settings=indexer)
    reported = jobs.batch_set_aside(spark, web).unionByName(jobs.batch_set_aside(spark, indexer))
    return reported.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))


# ------------------------------------------------------------ relay and index


def run_relay(
    spark: SparkSession,
    folder: str,
    output_path: str | None = None,
    settings: jobs.StreamSettings | None = None,
    stream: DataFrame | None = None,
    output_topic: str = DEFAULT_RELAY_TOPIC,
) -> FileTopic:
    settings = settings or replay_settings(spark, "relay")
    sink = FileTopic(spark, output_path or f"{scratch_path(spark, 'topics')}/{output_topic}", output_topic)
    schema_json = topic_schema(spark, folder)
    stream = stream if stream is not None else _stream(spark, folder, tables.ACCESS_TOPIC_TABLE)
    jobs.run_to_end(jobs.start_relay(stream, schema_json, sink, settings))
    return sink


def relay_job(spark: SparkSession, folder: str) -> DataFrame:
    """The relayed output topic as ``topic, value``."""
    return run_relay(spark, folder).read().select("topic", "value")


def write_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The relayed output topic read back with its (null) keys."""
    return run_relay(spark, folder).read()


def run_indexer(
    spark: SparkSession,
    folder: str,
    index: str = DEFAULT_INDEX,
    settings: jobs.StreamSettings | None = None,
    stream: DataFrame | None = None,
    index_root: str | None = None,
) -> FileIndex:
    settings = settings or replay_settings(spark, "indexer")
    sink = FileIndex(spark, index_root or scratch_path(spark, "index"), index)
    sink.ensure()
    schema_json = topic_schema(spark, folder)
    stream = stream if stream is not None else _stream(spark, folder, tables.ACCESS_TOPIC_TABLE)
    jobs.run_to_end(jobs.start_indexer(stream, schema_json, sink, settings))
    return sink


def index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse access-log documents, read back from the index."""
    return run_indexer(spark, folder).read().select("index", "doc_id", "doc")


def write_index(spark: SparkSession, folder: str) -> DataFrame:
    """The access-log index after writing every batch twice over.

    The second run uses a new checkpoint, so every document is written
    again; deterministic ids leave the index unchanged.
    """
    root = scratch_path(spark, "index")
    run_indexer(spark, folder, index_root=root)
    sink = run_indexer(spark, folder, index_root=root)
    return sink.read().select("index", "doc_id", "doc")


def archive_access_log(spark: SparkSession, folder: str, path: str | None = None, settings: jobs.StreamSettings | None = None, stream: DataFrame | None = None) -> DataFrame:
    """The access log archived by day, read back."""
    settings, path = settings or replay_settings(spark, "archive"), path or scratch_path(spark, "archive")
    schema_json = topic_schema(spark, folder)
    stream = stream if stream is not None else _stream(spark, folder, tables.ACCESS_TOPIC_TABLE)
    jobs.run_to_end(jobs.start_archive(stream, schema_json, path, settings))
    return jobs.read_archive(spark, path, schema_json)


def route_by_verdict(spark: SparkSession, folder: str, path: str | None = None, settings: jobs.StreamSettings | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Every HTTP log message in the output topic that its verdict sends it to."""
    settings, path = settings or replay_settings(spark, "router"), path or scratch_path(spark, "routed")
    stream = stream if stream is not None else _stream(spark, folder, tables.HTTP_TOPIC_TABLE)
    jobs.run_to_end(jobs.start_router(stream, *_web_models(spark, folder), path, settings))
    return spark.read.parquet(path).drop("run", "batch_id")
