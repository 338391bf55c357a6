"""The streaming jobs: relay, indexer, web detection and saved-model SQLi
detection.

Each job is one Structured Streaming query over a topic stream (Kafka, or a
folder of topic files with the same six columns), with a checkpoint that
keeps the consumed offsets, so a stopped job restarts where it left off.

Redelivered copies of a message are identical rows, so each stream first
drops repeated (topic, partition, offset) keys.  No message is ever dropped as
late, and a copy adds nothing, however late it comes.  Within a batch, decoding,
filters, features and scores are narrow transformations; no row is shuffled
before the sinks.

Sinks replace their output per batch id (see :mod:`trafficlens.streaming.sinks`),
so a batch replayed after a failure rewrites the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.operators import detection, documents, requests
from trafficlens.operators.alerts import alert_doc_id, alert_document
from trafficlens.operators.reports import alerts_by_hour
from trafficlens.operators.scoring import Model, raised_alerts, score_both
from trafficlens.sources import avro, json_log
from trafficlens.sources.topics import MESSAGE_KEY, decode_keys
from trafficlens.streaming.delivery import first_deliveries
from trafficlens.tables import spread
from trafficlens.streaming.sinks import overwrite_batch, read_batches, run_name

#: The processing-time batch interval of every job.
BATCH_INTERVAL = "20 seconds"

PREVIEW_ROWS = 100

#: Tasks that share a batch of a run to the end of a topic.
TASKS_PER_CORE = 3


@dataclass
class StreamSettings:
    """Where a job keeps its checkpoint and side outputs, and its cadence."""

    checkpoint: str
    reports: str
    trigger: str = "interval"  # "interval" or "available_now"
    interval: str = BATCH_INTERVAL
    #: How long in arrival time a message's key is remembered; None: for good.
    dedup_watermark: str | None = None
    #: Whether the source may deliver a message more than once.
    drop_copies: bool = True
    print_batches: bool = False
    #: Run a batch without new input to move the watermark on.  A replay to
    #: the end of a topic turns it off: its last batch would only evict
    #: state that the next run evicts in its first batch anyway.
    no_data_batches: bool = True
    #: Most tasks that the delivered offsets are dealt to.  The first start
    #: of a job fixes their number; None leaves it to the session.
    state_tasks: int | None = None
    extra: dict = field(default_factory=dict)

    @property
    def run(self) -> str:
        return run_name(self.checkpoint)

    def apply(self, writer):
        if self.trigger == "available_now":
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.interval)
        return writer.option("checkpointLocation", self.checkpoint)

    def start(self, writer, spark: SparkSession) -> StreamingQuery:
        """Start the query; the session settings for batches without input and
        for shuffles are read once at start, so they are set only around the call."""
        shuffles = "spark.sql.shuffle.partitions"
        wanted = {"spark.sql.streaming.noDataMicroBatches.enabled": str(self.no_data_batches).lower()}
        if self.state_tasks:
            wanted[shuffles] = str(min(self.state_tasks, int(spark.conf.get(shuffles))))
        before = {key: spark.conf.get(key, None) for key in wanted}
        try:
            for key, value in wanted.items():
                spark.conf.set(key, value)
            return self.apply(writer).start()
        finally:
            for key, value in before.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def deduplicated(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Drop redelivered copies of a message across micro-batches.

    Delivered offsets are remembered as ranges, for good, unless a watermark
    bounds that state.  The watermark runs on arrival time (the micro-batch
    timestamp), not on the broker timestamp: arrival time never goes back, so no message is
    ever discarded as late, however out of order its broker time is.  A
    message's key is remembered for ``watermark`` of arrival time, which
    bounds the state; a copy delivered even later passes again, and the
    keyed sinks (documents under deterministic ids) absorb it.
    """
    if watermark is None:
        return first_deliveries(stream)
    return (
        stream.withColumn("_arrival", F.current_timestamp())
        .withWatermark("_arrival", watermark)
        .dropDuplicatesWithinWatermark(MESSAGE_KEY)
        .drop("_arrival")
    )


def _report(settings: StreamSettings, name: str, df: DataFrame, batch_id: int) -> None:
    overwrite_batch(df, f"{settings.reports}/{name}", batch_id, settings.run)


# ------------------------------------------------------------ detection


def _detection_batch(
    batch: DataFrame,
    batch_id: int,
    settings: StreamSettings,
    variant: str,
    alerts_fn,
    sink,
) -> None:
    # The stream already dropped copies (within the watermark); each batch
    # is spread over the cores for the per-message work.  Kept between the
    # reports is each message as read, once: the fields that the filter needs,
    # the parsed object, and the raw value only of those set aside.
    fields = json_log.read_fields(json_log.classify_messages(spread(batch)))
    raw = F.when(F.col("reason").isNotNull(), F.col("value")).alias("raw")
    held = fields.select(*MESSAGE_KEY, "http_type", "method", "uri", "data", "body", "reason", raw).persist()
    try:
        bad = held.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "raw", "reason")
        accepted = held.where(F.col("reason").isNull()).drop("raw", "reason")
        missing = requests.requests_missing_fields(accepted).select(
            *MESSAGE_KEY, F.lit(None).cast("binary").alias("raw"), "reason"
        )
        _report(settings, "set_aside", bad.unionByName(missing), batch_id)

        depth = (1, 1) if variant == "single" else (2, 1)
        kept = requests.filter_requests(accepted, *depth).select(*MESSAGE_KEY, "method", "uri", "data")
        counted = kept.groupBy().agg(F.lit(variant).alias("variant"), F.count(F.lit(1)).alias("requests"))
        _report(settings, "request_counts", counted, batch_id)
        preview = kept.limit(PREVIEW_ROWS)
        _report(settings, "preview", preview, batch_id)
        if settings.print_batches:
            print(f"batch {batch_id}: {kept.count()} filtered requests ({variant})")
            preview.show(PREVIEW_ROWS, truncate=80)

        _report(settings, "messages", held.groupBy().count(), batch_id)
        alerts = alerts_fn(accepted).persist()
        sink.write(alerts, batch_id, settings.run)
        _report(settings, "alert_hours", alerts_by_hour(alerts), batch_id)
        alerts.unpersist()
    finally:
        held.unpersist()


def web_alert_rows(accepted: DataFrame, sqli: Model, xss: Model) -> DataFrame:
    """``doc_id, alarm_type, doc, src_ip`` plus message keys for both web models."""
    scored = detection.score_requests(
        accepted, sqli, xss, keep=[*MESSAGE_KEY, "body"]
    )
    hits = raised_alerts(scored)
    return hits.select(
        alert_doc_id(F.col("alarm_type")).alias("doc_id"),
        *MESSAGE_KEY,
        "alarm_type",
        *(json_log.body_field(F.col("body"), name).alias(name) for name in ("src_ip", "ts")),
        alert_document(json_log.as_record(F.col("body")), F.col("alarm_type")).alias("doc"),
    )


def saved_alert_rows(accepted: DataFrame, saved: Model, alarm_type: str = "SqlInjection") -> DataFrame:
    scored = detection.score_saved(accepted, saved, keep=[*MESSAGE_KEY, "body"])
    alarm = F.lit(alarm_type)
    return scored.where(F.col("positive")).select(
        alert_doc_id(alarm).alias("doc_id"),
        *MESSAGE_KEY,
        alarm.alias("alarm_type"),
        *(json_log.body_field(F.col("body"), name).alias(name) for name in ("src_ip", "ts")),
        alert_document(json_log.as_record(F.col("body")), alarm).alias("doc"),
    )


def start_web_detection(
    stream: DataFrame, sqli: Model, xss: Model, sink, settings: StreamSettings
) -> StreamingQuery:
    """Score the HTTP log stream with both web models and index the alerts.

    The sink must have been created (``sink.ensure()``) before the start.
    """
    deduped = deduplicated(stream, settings.dedup_watermark) if settings.drop_copies else stream

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _detection_batch(
            batch, batch_id, settings, "single",
            lambda acc: web_alert_rows(acc, sqli, xss), sink,
        )

    return settings.start(deduped.writeStream.foreachBatch(each_batch), stream.sparkSession)


def start_sqli_detection(
    stream: DataFrame, saved: Model, sink, settings: StreamSettings, alarm_type: str = "SqlInjection"
) -> StreamingQuery:
    """Score the stream with a saved SQLi model, decoding twice."""
    deduped = deduplicated(stream, settings.dedup_watermark) if settings.drop_copies else stream

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _detection_batch(
            batch, batch_id, settings, "double",
            lambda acc: saved_alert_rows(acc, saved, alarm_type), sink,
        )

    return settings.start(deduped.writeStream.foreachBatch(each_batch), stream.sparkSession)


def batch_request_counts(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """``batch_id, variant, requests`` reported by a detection job."""
    return read_batches(spark, f"{settings.reports}/request_counts", "variant STRING, requests BIGINT")


def batch_messages(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """``batch_id, count``: the distinct messages that each batch brought."""
    return read_batches(spark, f"{settings.reports}/messages", "count BIGINT")


def running_alerts_by_hour(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """Alerts per hour of request and type, over all batches so far.

    Every batch reports the alerts that it adds to each hour, so a late
    message corrects its own hour with the batch that brings it.
    """
    added = read_batches(spark, f"{settings.reports}/alert_hours", "hour TIMESTAMP, alarm_type STRING, alerts BIGINT")
    return added.groupBy("hour", "alarm_type").agg(F.sum("alerts").alias("alerts"))


def batch_previews(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    return read_batches(
        spark,
        f"{settings.reports}/preview",
        "topic STRING, partition INT, offset BIGINT, method STRING, uri STRING, data STRING",
    )


def batch_set_aside(spark: SparkSession, settings: StreamSettings) -> DataFrame:
    """``topic, partition, offset, reason, batch_id`` of every message a job set aside."""
    rows = read_batches(
        spark,
        f"{settings.reports}/set_aside",
        "topic STRING, partition INT, offset BIGINT, reason STRING",
    )
    return rows.select(*MESSAGE_KEY, "reason", "batch_id")


# ------------------------------------------------------------ relay and index


def _decoded_access(batch: DataFrame, schema_json: str) -> DataFrame:
    return avro.decode_values(spread(batch), schema_json)


def start_relay(
    stream: DataFrame,
    schema_json: str,
    sink,
    settings: StreamSettings,
) -> StreamingQuery:
    """Decode and re-encode every decodable message into the output topic.

    ``sink`` is a :class:`FileTopic` or :class:`KafkaTopic`.  Keys are decoded (invalid UTF-8
    bytes dropped) for the report but not forwarded; undecodable messages
    are set aside with a reason in the report folder.
    """
    deduped = deduplicated(stream, settings.dedup_watermark) if settings.drop_copies else stream

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = _decoded_access(batch, schema_json).persist()
        try:
            _report(settings, "set_aside", avro.quarantined(decoded), batch_id)
            _report(settings, "messages", decoded.groupBy().count(), batch_id)
            _report(settings, "keys", decode_keys(decoded), batch_id)
            records = avro.decoded_records(decoded)
            sink.write(avro.encode_records(records, schema_json, keep=[]), batch_id, settings.run)
        finally:
            decoded.unpersist()

    return settings.start(deduped.writeStream.foreachBatch(each_batch), stream.sparkSession)


def start_indexer(
    stream: DataFrame, schema_json: str, sink, settings: StreamSettings
) -> StreamingQuery:
    """Index every decodable access-log message as a sparse document."""
    deduped = deduplicated(stream, settings.dedup_watermark) if settings.drop_copies else stream

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = _decoded_access(batch, schema_json).persist()
        try:
            _report(settings, "set_aside", avro.quarantined(decoded), batch_id)
            _report(settings, "messages", decoded.groupBy().count(), batch_id)
            records = avro.decoded_records(decoded)
            fields = [c for c in records.columns if c not in MESSAGE_KEY]
            docs = documents.index_documents(records, sink.index, fields).select("doc_id", "doc")
            sink.write(docs, batch_id, settings.run)
        finally:
            decoded.unpersist()

    return settings.start(deduped.writeStream.foreachBatch(each_batch), stream.sparkSession)


def start_archive(stream: DataFrame, schema_json: str, path: str, settings: StreamSettings) -> StreamingQuery:
    """Keep every decodable access-log record in a typed table split by the UTC day of its ``ts``.

    A late record joins its own day.  Below each day every batch has a folder
    of its own, which a repeated batch writes again, so records are neither
    lost nor doubled.  Spark evens out the days of a batch before it writes,
    so one busy day is spread over tasks and a quiet one gives few files.
    """
    deduped = deduplicated(stream, settings.dedup_watermark) if settings.drop_copies else stream

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = _decoded_access(batch, schema_json).persist()
        try:
            _report(settings, "set_aside", avro.quarantined(decoded), batch_id)
            _report(settings, "messages", decoded.groupBy().count(), batch_id)
            day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
            records = avro.decoded_records(decoded).withColumns({"day": day, "run": F.lit(settings.run), "batch_id": F.lit(batch_id).cast("bigint")})
            writer = records.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("day", "run", "batch_id").parquet(path)
        finally:
            decoded.unpersist()

    return settings.start(deduped.writeStream.foreachBatch(each_batch), stream.sparkSession)


def read_archive(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    """The archived records with their day; a filter on ``day`` reads only the folders of that day."""
    fields = [f.name for f in avro.record_struct(schema_json).fields]
    return spark.read.parquet(path).select("day", *MESSAGE_KEY, *fields)


# ------------------------------------------------------------ routing

PASSED, ALERTS, REJECTED = "passed", "alerts", "rejected"


def route_messages(batch: DataFrame, sqli: Model, xss: Model) -> DataFrame:
    """Each message once, with ``route``, ``reason`` and ``alarm_types`` beside its key columns and value.

    Rejected are messages that are not one JSON object and requests that lack
    a field the filter needs; alerts those that either model raises an alarm
    on; all others passed.
    """
    classified = json_log.classify_messages(batch)
    accepted = json_log.accepted(classified)
    missing = requests.requests_missing_fields(accepted).select(*MESSAGE_KEY, F.lit("missing_field").alias("missing"))
    alarms = detection.detect_all(accepted, sqli, xss).groupBy(*MESSAGE_KEY).agg(F.sort_array(F.collect_set("alarm_type")).alias("found"))
    known = classified.select(*MESSAGE_KEY, "value", "reason").join(missing, MESSAGE_KEY, "left").join(alarms, MESSAGE_KEY, "left")
    reason = F.coalesce("reason", "missing")
    route = F.when(reason.isNotNull(), REJECTED).when(F.col("found").isNotNull(), ALERTS).otherwise(PASSED)
    return known.select(*MESSAGE_KEY, "value", route.alias("route"), reason.alias("reason"), F.coalesce("found", F.array().cast("array<string>")).alias("alarm_types"))


def start_router(stream: DataFrame, sqli: Model, xss: Model, path: str, settings: StreamSettings, prefix: str = "web-http") -> StreamingQuery:
    """Publish every message to one of the topics ``<prefix>-alerts``, ``-rejected`` and ``-passed``.

    The topics are kept in one folder, in which a repeated batch replaces all
    of its own output, so a message never ends in two topics.
    """
    deduped = deduplicated(stream, settings.dedup_watermark) if settings.drop_copies else stream

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        held = spread(batch).persist()
        try:
            routed = route_messages(held, sqli, xss)
            overwrite_batch(routed.select(F.concat(F.lit(f"{prefix}-"), "route").alias("out_topic"), *MESSAGE_KEY, "value", "reason", "alarm_types"), path, batch_id, settings.run)
        finally:
            held.unpersist()

    return settings.start(deduped.writeStream.foreachBatch(each_batch), stream.sparkSession)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query; re-raise its failure."""
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc
