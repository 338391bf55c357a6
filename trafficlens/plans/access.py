"""Queries over the binary access-log topic (``access_messages``) and over
both topics' message metadata.

The topic's schema comes from the schema table (one row per topic, read once
on the driver).  Decoding is a narrow per-partition stage; redelivered copies
are identical, so they are removed after decoding, on the decoded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens import tables
from trafficlens.functions.text import is_chinese as _is_chinese
from trafficlens.operators import documents, requests
from trafficlens.operators.detection import WEB_SQLI_MODEL, WEB_XSS_MODEL
from trafficlens.operators.page_graph import page_isolation
from trafficlens.operators.scoring import load_model, raised_alerts, score_both
from trafficlens.session import ship_package
from trafficlens.sources import avro, json_log
from trafficlens.sources import topics as topics_src
from trafficlens.sources.topics import MESSAGE_KEY

ACCESS_TOPIC = "access-avro"
DEFAULT_RELAY_TOPIC = "access-avro-relay"
DEFAULT_INDEX = "access-log"


def topic_schema(spark: SparkSession, folder: str, topic: str = ACCESS_TOPIC) -> str:
    """The writer schema (JSON text) of a topic; exactly one must exist."""
    rows = (
        tables.load(spark, folder, tables.SCHEMA_TABLE)
        .where(F.col("topic") == topic)
        .select("schema_json")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise KeyError(f"expected one schema for topic {topic!r}, found {len(rows)}")
    return rows[0]["schema_json"]


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load_topic(spark, folder, tables.ACCESS_TOPIC_TABLE)


def _decoded(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Every delivered value decoded where it was read.

    Copies are removed after decoding, on the decoded rows: decoding the
    ~1% of copies costs less than shuffling every raw value first, and the
    decode stage keeps the scan's parallelism.
    """
    schema_json = topic_schema(spark, folder)
    return avro.decode_values(_messages(spark, folder), schema_json), schema_json


def decode_avro(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct decodable message, one column per schema field."""
    decoded, _ = _decoded(spark, folder)
    return avro.decoded_records(decoded).dropDuplicates(MESSAGE_KEY)


def quarantine_bad_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages whose value is not one datum, with the reason."""
    decoded, _ = _decoded(spark, folder)
    return avro.quarantined(decoded).dropDuplicates(MESSAGE_KEY)


def encode_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records encoded again as bare datums."""
    decoded, schema_json = _decoded(spark, folder)
    return avro.encode_records(avro.decoded_records(decoded), schema_json).dropDuplicates(MESSAGE_KEY)


def avro_schema_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Spark column layout of every writer schema in the schema table."""
    ship_package(spark)
    layout = F.udf(avro.schema_columns, "array<struct<position: int, field: string, spark_type: string, nullable: boolean>>")
    schemas = tables.load(spark, folder, tables.SCHEMA_TABLE)
    return schemas.select("schema_name", F.inline(layout("schema_json")))


def relay_values(spark: SparkSession, folder: str, output_topic: str = DEFAULT_RELAY_TOPIC) -> DataFrame:
    """Batch form of the relay: each decodable message's value re-encoded."""
    encoded = encode_avro(spark, folder)
    return encoded.select(F.lit(output_topic).alias("topic"), "value")


def index_documents(spark: SparkSession, folder: str, index: str = DEFAULT_INDEX) -> DataFrame:
    """Batch form of the indexer: one sparse document per decodable message."""
    records = decode_avro(spark, folder)
    fields = [c for c in records.columns if c not in MESSAGE_KEY]
    return documents.index_documents(records, index, fields)


def filter_external_gets(spark: SparkSession, folder: str) -> DataFrame:
    """External GETs whose raw URI payload is longer than 60 characters."""
    decoded, _ = _decoded(spark, folder)
    external = requests.filter_external_gets(avro.decoded_records(decoded))  # copies are equal, so only the few rows left are shuffled
    return external.select(*MESSAGE_KEY, "event_id", "src_ip", "cs_uri").dropDuplicates(MESSAGE_KEY)


def featurize_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Both vectors of external GETs, splitting the raw URI before decoding."""
    external = filter_external_gets(spark, folder)
    return requests.featurize_access_log(external).select(
        *MESSAGE_KEY, "payload", "sql_features", "xss_features"
    )


def access_log_external_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of both fixed web models on external GETs of the access log."""
    models = tables.load(spark, folder, tables.MODEL_TABLE)
    sqli, xss = load_model(models, WEB_SQLI_MODEL), load_model(models, WEB_XSS_MODEL)
    external = filter_external_gets(spark, folder)
    feats = requests.featurize_access_log(external)
    scored = score_both(feats, sqli, xss, keep=[*MESSAGE_KEY, "event_id", "src_ip", "cs_uri"])
    return raised_alerts(scored).select(
        *MESSAGE_KEY, "event_id", "src_ip", "cs_uri", "alarm_type"
    )


# ------------------------------------------------------------ both topics


def _both_topics(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load_topic(spark, folder, tables.HTTP_TOPIC_TABLE).unionByName(
        tables.load_topic(spark, folder, tables.ACCESS_TOPIC_TABLE)
    )


def decode_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of both topics as text, one row per distinct message."""
    return topics_src.decode_keys(_both_topics(spark, folder))


def is_chinese(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-string CJK range flag of every decoded key."""
    keys = decode_keys(spark, folder)
    return keys.withColumn("flag", _is_chinese(F.col("key_text")))


def dedupe_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message of both topics, with its number of copies."""
    return topics_src.dedupe_redelivered(_both_topics(spark, folder))


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, messages, copies and missing offsets per topic partition."""
    return topics_src.partition_offset_gaps(_both_topics(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Set-aside messages per topic and reason, over both topics."""
    http_bad = (
        json_log.quarantine_bad_json(tables.load_topic(spark, folder, tables.HTTP_TOPIC_TABLE))
        .dropDuplicates(MESSAGE_KEY)
        .select("topic", "reason")
    )
    access_bad = quarantine_bad_avro(spark, folder).select("topic", "reason")
    return (
        http_bad.unionByName(access_bad)
        .groupBy("topic", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def webshell_scan(spark: SparkSession, folder: str) -> DataFrame:
    """How isolated each page of the access log is among its visitors."""
    return page_isolation(decode_avro(spark, folder).select("status", "cs_uri", "src_ip", "http_method", "ts"))
