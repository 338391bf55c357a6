"""Message topics: batch tables, streams, key decoding and redelivery.

A topic table has the broker's six columns (key, value, topic, partition,
offset, timestamp).  A message is identified by (topic, partition, offset);
redelivered copies repeat that triple and are identical in every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.text import decode_utf8_lenient
from trafficlens.tables import TOPIC_SCHEMA

MESSAGE_KEY = ["topic", "partition", "offset"]


def read_topic_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of topic files as a stream, earliest files first.

    The schema is declared, not inferred, and the file source keeps the
    consumed files in the query checkpoint.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_directory(spark, path):
        # The file source watches folders; a single file is watched through
        # its parent folder, filtered to that file's name.
        parent, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath).

    Returns the same six columns as the topic tables.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[f.name for f in TOPIC_SCHEMA.fields])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies are identical, so any row of a group stands for it.  The shuffle
    key is nearly unique, so a hot sensor key causes no skew.
    """
    return messages.dropDuplicates(MESSAGE_KEY)


def dedupe_redelivered(messages: DataFrame) -> DataFrame:
    """Distinct messages with the number of delivered copies of each."""
    return messages.groupBy(*MESSAGE_KEY).agg(
        F.first("key").alias("key"),
        F.first("value").alias("value"),
        F.first("timestamp").alias("timestamp"),
        F.count(F.lit(1)).alias("copies"),
    ).select(*MESSAGE_KEY, "key", "value", "timestamp", "copies")


def decode_keys(messages: DataFrame) -> DataFrame:
    """Message keys as text, invalid UTF-8 bytes dropped, one row per message."""
    return (
        messages.select(*MESSAGE_KEY, "key")
        .dropDuplicates(MESSAGE_KEY)
        .select(*MESSAGE_KEY, decode_utf8_lenient(F.col("key")).alias("key_text"))
    )


def partition_offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: deliveries, distinct messages, copies and holes.

    Two aggregations, both with map-side partial aggregation: distinct
    offsets per partition first (keyed by the nearly unique offset), then one
    row per partition.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("timestamp").alias("t_min"),
        F.max("timestamp").alias("t_max"),
    )
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.sum("n").alias("deliveries"),
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("t_min").alias("first_ts"),
            F.max("t_max").alias("last_ts"),
        )
        .select(
            "topic",
            "partition",
            F.col("deliveries").cast("bigint").alias("deliveries"),
            "messages",
            (F.col("deliveries") - F.col("messages")).cast("bigint").alias("redelivered"),
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
            .cast("bigint")
            .alias("missing"),
            "first_ts",
            "last_ts",
        )
    )
