"""Loading the input tables of a folder.

Each table is one parquet dataset named ``<name>.parquet`` inside a folder.
Nothing here collects data; scans stay lazy so that column pruning and filter
pushdown reach the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The broker's fixed message layout: what a Kafka source hands out.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

HTTP_TOPIC_TABLE = "http_messages"
ACCESS_TOPIC_TABLE = "access_messages"
SCHEMA_TABLE = "avro_schemas"
CORPUS_TABLE = "payload_corpus"
MODEL_TABLE = "detector_models"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def load_topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a message-topic table with the declared six-column schema."""
    return spread(spark.read.schema(TOPIC_SCHEMA).parquet(table_path(folder, name)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it has fewer partitions.

    The per-message work (JSON and Avro decoding, percent decoding,
    features) is CPU-bound, so a topic stored as a few unsplittable files
    would otherwise run on a few cores.  A large table already has a
    partition per file split and is left as it is, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
