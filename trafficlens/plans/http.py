"""Queries over the JSON HTTP log topic (``http_messages``).

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  Redelivered copies are identical rows, and every step
before the final de-duplication is row-wise, so copies are removed as late as
possible, on the narrowest rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import tables
from trafficlens.functions.text import byte_view, percent_decode, url_path as _url_path
from trafficlens.functions.text import url_payload as _url_payload
from trafficlens.operators import alerts, detection, reports, requests
from trafficlens.operators.scoring import load_model
from trafficlens.operators.sessions import GAP_MINUTES, attack_sessions as _attack_sessions
from trafficlens.sources import json_log
from trafficlens.sources.topics import MESSAGE_KEY


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load_topic(spark, folder, tables.HTTP_TOPIC_TABLE)


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return json_log.accepted(json_log.classify_messages(_messages(spark, folder)))


def _web_models(spark: SparkSession, folder: str):
    models = tables.load(spark, folder, tables.MODEL_TABLE)
    return (
        load_model(models, detection.WEB_SQLI_MODEL),
        load_model(models, detection.WEB_XSS_MODEL),
    )


def _saved_model(spark: SparkSession, folder: str):
    models = tables.load(spark, folder, tables.MODEL_TABLE)
    return load_model(models, detection.SAVED_SQLI_MODEL)


def decode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Typed request fields plus every field as JSON text, one row per message."""
    return json_log.decode_json(_messages(spark, folder)).dropDuplicates(MESSAGE_KEY)


def quarantine_bad_json(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that are not one UTF-8 JSON object, with the reason."""
    return json_log.quarantine_bad_json(_messages(spark, folder)).dropDuplicates(MESSAGE_KEY)


def json_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per top-level field name and JSON value type."""
    acc = _accepted(spark, folder).select(*MESSAGE_KEY, "record").dropDuplicates(MESSAGE_KEY)
    return json_log.json_field_inventory(acc)


def url_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Params, query and fragment of each string uri."""
    acc = _accepted(spark, folder).where(F.col("uri").isNotNull())
    return acc.select(*MESSAGE_KEY, "uri", _url_payload(F.col("uri")).alias("payload")).dropDuplicates(
        MESSAGE_KEY
    )


def url_path(spark: SparkSession, folder: str) -> DataFrame:
    """Path of each string uri without last-segment params, query and fragment."""
    acc = _accepted(spark, folder).where(F.col("uri").isNotNull())
    return acc.select(*MESSAGE_KEY, "uri", _url_path(F.col("uri")).alias("path")).dropDuplicates(
        MESSAGE_KEY
    )


def percent_decode_fields(spark: SparkSession, folder: str) -> DataFrame:
    """uri and data decoded once and twice, one row per message and field."""
    acc = _accepted(spark, folder)
    pairs = F.array(
        F.struct(F.lit("uri").alias("field"), F.col("uri").alias("raw")),
        F.struct(F.lit("data").alias("field"), F.col("data").alias("raw")),
    )
    rows = acc.select(*MESSAGE_KEY, F.inline(pairs)).where(F.col("raw").isNotNull())
    rows = requests.materialize(rows, {"once": percent_decode(F.col("raw"), 1)})
    return rows.withColumn("twice", percent_decode(F.col("once"), 1)).dropDuplicates(
        [*MESSAGE_KEY, "field"]
    )


def byte_view_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Byte view of each filtered request's decoded payload."""
    filtered = requests.filter_requests(_accepted(spark, folder), 1, 1)
    return (
        filtered.select(*MESSAGE_KEY, byte_view(F.col("filter_payload")).alias("view"))
        .withColumn("view_len", F.length("view"))
        .dropDuplicates(MESSAGE_KEY)
    )


def request_payload_blank(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded payload and blank flag at depths 1 and 2 for each GET/POST Request."""
    return requests.request_payload_blank(_accepted(spark, folder)).dropDuplicates(
        [*MESSAGE_KEY, "depth"]
    )


def _filtered(spark: SparkSession, folder: str, get_depth: int) -> DataFrame:
    filtered = requests.filter_requests(_accepted(spark, folder), get_depth, 1)
    return filtered.select(*MESSAGE_KEY, "method", "uri", "data").dropDuplicates(MESSAGE_KEY)


def filter_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with a non-blank payload, decoding once (web detector)."""
    return _filtered(spark, folder, 1)


def filter_requests_double(spark: SparkSession, folder: str) -> DataFrame:
    """Requests with a non-blank payload, GET uri decoded twice (SQLi detector)."""
    return _filtered(spark, folder, 2)


def requests_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """Requests lacking the method, GET uri or POST body, with the reason."""
    acc = _accepted(spark, folder)
    return (
        requests.requests_missing_fields(acc)
        .select(*MESSAGE_KEY, "http_type", "method", "reason")
        .dropDuplicates(MESSAGE_KEY)
    )


def _featurized(spark: SparkSession, folder: str, vector: str) -> DataFrame:
    filtered = requests.filter_requests(_accepted(spark, folder), 1, 1)
    feats = requests.featurize_requests(filtered, 1, 1, detectors=(vector,))
    name = "sql_features" if vector == "sqli" else "xss_features"
    return feats.select(
        *MESSAGE_KEY, "payload", "payload_len", F.col(name).alias("features")
    ).dropDuplicates(MESSAGE_KEY)


def featurize_requests_sqli(spark: SparkSession, folder: str) -> DataFrame:
    """SQLi vector of each filtered request's decoded payload."""
    return _featurized(spark, folder, "sqli")


def featurize_requests_xss(spark: SparkSession, folder: str) -> DataFrame:
    """XSS vector of each filtered request's decoded payload."""
    return _featurized(spark, folder, "xss")


def featurize_requests_double(spark: SparkSession, folder: str) -> DataFrame:
    """SQLi vector with GET uri and POST body both decoded twice."""
    filtered = requests.filter_requests(_accepted(spark, folder), 2, 1)
    feats = requests.featurize_requests(filtered, 2, 2, detectors=("sqli",), filter_depths=(2, 1))
    return feats.select(
        *MESSAGE_KEY, "payload", "payload_len", F.col("sql_features").alias("features")
    ).dropDuplicates(MESSAGE_KEY)


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and prediction of both web models for each filtered request."""
    sqli, xss = _web_models(spark, folder)
    scored = detection.score_requests(_accepted(spark, folder), sqli, xss)
    return scored.select(*MESSAGE_KEY, "model_id", "margin", "prediction").dropDuplicates(
        [*MESSAGE_KEY, "model_id"]
    )


def detect_all_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert of either web detector, one row per message and alarm type."""
    sqli, xss = _web_models(spark, folder)
    return detection.detect_all(_accepted(spark, folder), sqli, xss).dropDuplicates(
        [*MESSAGE_KEY, "alarm_type"]
    )


def to_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """SQLi alerts of the web model as pruned alert documents."""
    sqli, xss = _web_models(spark, folder)
    scored = detection.score_requests(_accepted(spark, folder), sqli, xss, keep=[*MESSAGE_KEY, "body"])
    hits = scored.where((F.col("model_id") == sqli.model_id) & (F.col("margin") > 0))
    return hits.select(
        *MESSAGE_KEY,
        "alarm_type",
        alerts.alert_document(json_log.as_record(F.col("body")), F.col("alarm_type")).alias("doc"),
    ).dropDuplicates(MESSAGE_KEY)


def prune_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Each record without its empty or false-like top-level fields."""
    acc = _accepted(spark, folder)
    return acc.select(*MESSAGE_KEY, alerts.document(F.col("record")).alias("doc")).dropDuplicates(
        MESSAGE_KEY
    )


def score_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Saved SQLi model on double-decoded filtered requests."""
    saved = _saved_model(spark, folder)
    return detection.score_saved(_accepted(spark, folder), saved).dropDuplicates(MESSAGE_KEY)


def double_encoding_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Messages where the single- and double-decoding SQLi detectors disagree."""
    sqli, xss = _web_models(spark, folder)
    saved = _saved_model(spark, folder)
    acc = _accepted(spark, folder)
    single = (
        detection.detect_all(acc, sqli, xss)
        .where(F.col("alarm_type") == sqli.alarm_type)
        .select(*MESSAGE_KEY)
    )
    double = detection.score_saved(acc, saved).where(F.col("positive")).select(*MESSAGE_KEY)
    return reports.disagreements(single, double)


def alert_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts and distinct source addresses per alarm type."""
    return reports.alert_counts_by_type(detect_all_alerts(spark, folder))


def approx_distinct_alert_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct source addresses per alarm type (theta sketch)."""
    return reports.approx_distinct_sources(detect_all_alerts(spark, folder))


def top_alert_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 source addresses with the most alerts."""
    return reports.top_sources(detect_all_alerts(spark, folder), 20)


def sensor_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, filtered requests and alerts per sensor key."""
    messages = _messages(spark, folder)
    acc = json_log.accepted(json_log.classify_messages(messages))
    filtered = requests.filter_requests(acc, 1, 1)
    sqli, xss = _web_models(spark, folder)
    alert_rows = detection.detect_all(acc, sqli, xss, keep=[*MESSAGE_KEY, "key"])
    return reports.sensor_volume(messages, filtered, alert_rows)


def sensor_alert_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered requests, alerted requests, alerts and alerts per thousand per sensor."""
    acc = json_log.accepted(json_log.classify_messages(_messages(spark, folder)))
    filtered = requests.filter_requests(acc, 1, 1)
    sqli, xss = _web_models(spark, folder)
    alert_rows = detection.detect_all(acc, sqli, xss, keep=[*MESSAGE_KEY, "key"])
    return reports.sensor_alert_rate(filtered, alert_rows)


def method_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per (http_type, method) as written, and how many the filter keeps."""
    acc = _accepted(spark, folder)
    return reports.method_case_variants(acc)


def late_requests(spark: SparkSession, folder: str, threshold_s: float = 300.0) -> DataFrame:
    """Messages that reached the broker more than ``threshold_s`` after their ts."""
    acc = _accepted(spark, folder)
    return reports.late_requests(acc, threshold_s).dropDuplicates(MESSAGE_KEY)


def mirrored_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Request ids seen under several offsets by more than one sensor."""
    acc = _accepted(spark, folder).select(*MESSAGE_KEY, "key", "record")
    return reports.mirrored_requests(acc)


def attack_sessions(spark: SparkSession, folder: str, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """Alerts of both web models joined into sessions of one address each."""
    alerts = detection.detect_all(_accepted(spark, folder), *_web_models(spark, folder), keep=[*MESSAGE_KEY, "src_ip", "ts", "body"])
    timed = requests.materialize(alerts, {"at": json_log.parse_request_time(F.col("ts")), "host": json_log.body_field(F.col("body"), "host")})
    return _attack_sessions(timed.select(*MESSAGE_KEY, "src_ip", "alarm_type", "at", "host"), gap_minutes)
