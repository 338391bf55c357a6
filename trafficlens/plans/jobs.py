"""End-to-end jobs and the configuration that starts them.

A job is started by name from one configuration (a dict, or JSON text):
the tables folder or topics, the schema, the model store, sink names, the
batch interval and the Spark resources.  Resources belong to the session
(``spark-submit --conf``); :func:`session_conf` turns them into settings.

Example::

    {"job": "web_detection", "folder": "s3://bucket/topics",
     "state": "s3://bucket/jobs/web-detection", "batch_files": 100,
     "index": "web-alerts", "batch_interval": "20 seconds",
     "resources": {"executors": 200, "executor_cores": 4,
                   "executor_memory": "8g", "driver_memory": "4g"}}
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import tables
from trafficlens.operators import evaluation, reports, requests
from trafficlens.operators.scoring import load_model
from trafficlens.plans import corpus, streams
from trafficlens.plans.access import DEFAULT_INDEX, DEFAULT_RELAY_TOPIC
from trafficlens.session import scratch_path
from trafficlens.sources import json_log
from trafficlens.sources.topics import MESSAGE_KEY, read_topic_stream
from trafficlens.streaming import jobs as stream_jobs
from trafficlens.streaming.sinks import FileIndex

JOB_NAMES = ("relay", "index", "web_detection", "sqli_detection")


@dataclass
class JobConfig:
    job: str
    folder: str
    index: str | None = None
    output_topic: str = DEFAULT_RELAY_TOPIC
    model_store: str | None = None
    batch_interval: str = stream_jobs.BATCH_INTERVAL
    replay: bool = True
    #: Folder of the job's checkpoint, reports and output.  A job started again
    #: with the same one goes on where it stopped; without it each start is new.
    state: str | None = None
    #: Most topic files in one batch.
    batch_files: int | None = None
    resources: dict = field(default_factory=dict)

    @classmethod
    def parse(cls, config: dict | str) -> JobConfig:
        data = json.loads(config) if isinstance(config, str) else dict(config)
        if data.get("job") not in JOB_NAMES:
            raise ValueError(f"unknown job {data.get('job')!r}; expected one of {JOB_NAMES}")
        return cls(**data)


def session_conf(resources: dict) -> dict[str, str]:
    """Spark settings for the resources of a job configuration."""
    names = {
        "executors": "spark.executor.instances",
        "executor_cores": "spark.executor.cores",
        "executor_memory": "spark.executor.memory",
        "driver_memory": "spark.driver.memory",
        "shuffle_partitions": "spark.sql.shuffle.partitions",
    }
    return {names[k]: str(v) for k, v in resources.items() if k in names}


def _settings(spark: SparkSession, cfg: JobConfig, name: str) -> stream_jobs.StreamSettings:
    settings = streams.replay_settings(spark, name)
    if not cfg.replay:
        settings.trigger = "interval"
        settings.no_data_batches = True
    settings.interval = cfg.batch_interval
    if cfg.state:
        settings.checkpoint, settings.reports = f"{cfg.state}/checkpoint", f"{cfg.state}/reports"
    return settings


def start_job(spark: SparkSession, config: dict | str) -> DataFrame:
    """Run the named job and return its sink read back."""
    cfg = JobConfig.parse(config)
    topic = tables.ACCESS_TOPIC_TABLE if cfg.job in ("relay", "index") else tables.HTTP_TOPIC_TABLE
    stream = read_topic_stream(spark, tables.table_path(cfg.folder, topic), cfg.batch_files)
    output = f"{cfg.state}/output" if cfg.state else None
    if cfg.job == "relay":
        topic_sink = streams.run_relay(
            spark, cfg.folder, output, _settings(spark, cfg, "relay"), stream, cfg.output_topic
        )
        return topic_sink.read()
    if cfg.job == "index":
        sink = streams.run_indexer(
            spark, cfg.folder, cfg.index or DEFAULT_INDEX, settings=_settings(spark, cfg, "indexer"), stream=stream, index_root=output
        )
        return sink.read()
    if cfg.job == "web_detection":
        sink, _ = streams.run_web_detection(
            spark, cfg.folder, cfg.index or streams.WEB_ALERT_INDEX,
            settings=_settings(spark, cfg, "web-detection"), stream=stream, index_root=output,
        )
        return sink.read()
    sink, _ = streams.run_sqli_detection(
        spark, cfg.folder, cfg.index or streams.SQLI_ALERT_INDEX,
        settings=_settings(spark, cfg, "sqli-detection"), stream=stream, index_root=output, model_store=cfg.model_store,
    )
    return sink.read()


def start_job_from_config(spark: SparkSession, folder: str) -> DataFrame:
    """The saved-model SQLi job started from a configuration."""
    config = {
        "job": "sqli_detection",
        "folder": folder,
        "index": streams.SQLI_ALERT_INDEX,
        "batch_interval": stream_jobs.BATCH_INTERVAL,
        "resources": {"executor_cores": 2, "executor_memory": "1g"},
    }
    return start_job(spark, json.dumps(config)).select("index", "doc_id", "alarm_type", "doc")


def web_detection_job(spark: SparkSession, folder: str, seed: int = corpus.DEFAULT_SEED) -> DataFrame:
    """Train both detectors, report their hold-out rates, then raise alerts.

    The trained coefficient tables are saved to a model store; the
    detection stream scores the HTTP log with them and indexes the alerts.
    Returns the alert documents with each detector's hold-out rates.
    """
    store = scratch_path(spark, "models")
    report = corpus.train_detectors(spark, folder, seed=seed, store=store).persist()
    report.show(truncate=False)
    sqli = evaluation.load_saved_model(spark, store, "sqli_trained")
    xss = evaluation.load_saved_model(spark, store, "xss_trained")
    settings = streams.replay_settings(spark, "web-detection-trained")
    sink = FileIndex(spark, scratch_path(spark, "index"), streams.WEB_ALERT_INDEX)
    sink.ensure()
    stream = read_topic_stream(spark, tables.table_path(folder, tables.HTTP_TOPIC_TABLE))
    stream_jobs.run_to_end(stream_jobs.start_web_detection(stream, sqli, xss, sink, settings))
    rates = report.select(
        F.when(F.col("detector") == "sqli", F.lit("SqlInjection")).otherwise(F.lit("Xss")).alias("alarm_type"),
        "error_rate",
        "detection_rate",
        "false_alarm_rate",
    )
    return sink.read().select("index", "doc_id", "alarm_type", "doc").join(
        F.broadcast(rates), "alarm_type", "left"
    )


def trained_vs_fixed_agreement(spark: SparkSession, folder: str, seed: int = corpus.DEFAULT_SEED) -> DataFrame:
    """Per detector, how often a freshly trained model and the fixed web
    model agree on the HTTP log's filtered requests.

    Both detectors are trained on the corpus's training part (as in
    :func:`web_detection_job`); every filtered request is then featurized
    once and scored by the four models in one pass.  A low agreement with
    many ``trained_only`` alerts says retraining would change what the
    stream reports.
    """
    store = scratch_path(spark, "models")
    # Fitting writes both models to the store; the hold-out report it
    # returns is left unevaluated.
    corpus.train_detectors(spark, folder, seed=seed, store=store)
    models = tables.load(spark, folder, tables.MODEL_TABLE)
    pairs = {
        "sqli": (
            evaluation.load_saved_model(spark, store, "sqli_trained"),
            load_model(models, "sqli_web_v1"),
            "sql_features",
        ),
        "xss": (
            evaluation.load_saved_model(spark, store, "xss_trained"),
            load_model(models, "xss_web_v1"),
            "xss_features",
        ),
    }
    messages = tables.load_topic(spark, folder, tables.HTTP_TOPIC_TABLE)
    accepted = json_log.accepted(json_log.classify_messages(messages))
    featurized = (
        requests.featurize_requests(requests.filter_requests(accepted, 1, 1))
        .select(*MESSAGE_KEY, "sql_features", "xss_features")
        .dropDuplicates(MESSAGE_KEY)
    )
    return reports.model_agreement(featurized, pairs).select(
        "detector",
        "requests",
        "both_alert",
        F.col("first_only").alias("trained_only"),
        F.col("second_only").alias("fixed_only"),
        "neither",
        "agreement",
    )
