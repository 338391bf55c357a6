"""Sinks of the streaming jobs: a search index, an output topic, and
per-batch report tables.

Every micro-batch writes under its own ``batch_id`` partition and replaces
it when the batch is replayed after a failure or restart, so a sink holds
each batch's output exactly once.  Documents are written under a
deterministic id; reading an index keeps, per id, the document of the
latest batch, so a redelivered or replayed message replaces its document
instead of adding one.

:class:`FileIndex` keeps an index as Parquet files in a shared folder (the
offline target used by tests and replays).  :class:`ElasticsearchIndex`
sends the same documents to an Elasticsearch cluster with the bulk API,
from the executors, one request per chunk of rows, and checks the result of
every item.
"""

from __future__ import annotations

import hashlib
import time
import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.session import ship_package

DEFAULT_SHARDS = 6
DEFAULT_REPLICAS = 1


class RejectedDocuments(RuntimeError):
    """A sink refused one or more documents; the batch must fail."""


def run_name(checkpoint: str) -> str:
    """A stable name for the query that owns ``checkpoint``.

    Several queries may write to one sink; each writes under its own name,
    and a restarted query, which keeps its checkpoint, keeps its name.
    """
    return hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:16]


def overwrite_batch(df: DataFrame, path: str, batch_id: int, run: str = "default") -> None:
    """Write ``df`` as the (``run``, ``batch_id``) partition of ``path``,
    replacing what an earlier attempt of the same batch wrote, also when the
    batch has no rows this time."""
    df.write.mode("overwrite").parquet(f"{path}/run={run}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every batch written to ``path`` (empty when nothing was written)."""
    try:
        df = spark.read.parquet(path)
        return df.withColumn("run", F.col("run").cast("string")).withColumn(
            "batch_id", F.col("batch_id").cast("bigint")
        )
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], f"{schema}, run STRING, batch_id BIGINT")


class FileIndex:
    """A search index kept as Parquet under ``root/<index>``.

    Documents are ``doc_id, doc`` plus any extra columns (``alarm_type``).
    """

    def __init__(self, spark: SparkSession, root: str, index: str):
        self.spark = spark
        self.index = index
        self.path = f"{root.rstrip('/')}/{index}"

    @property
    def settings_path(self) -> str:
        return f"{self.path}/_settings"

    def exists(self) -> bool:
        try:
            self.spark.read.json(self.settings_path).limit(1).collect()
            return True
        except AnalysisException:
            return False

    def settings(self) -> dict:
        row = self.spark.read.json(self.settings_path).limit(1).collect()[0]
        return row.asDict()

    def ensure(self, shards: int = DEFAULT_SHARDS, replicas: int = DEFAULT_REPLICAS) -> bool:
        """Create the index when missing; True when it was created."""
        if self.exists():
            return False
        settings = self.spark.createDataFrame(
            [(self.index, shards, replicas)], "index STRING, shards INT, replicas INT"
        )
        settings.coalesce(1).write.mode("ignore").json(self.settings_path)
        return True

    def write(self, docs: DataFrame, batch_id: int, run: str = "default") -> None:
        """Write one batch of documents; every item must carry an id and a body."""
        if not self.exists():
            raise RejectedDocuments(f"index {self.index!r} does not exist")
        # Checked as the rows are written, so the documents are computed once;
        # a row without id or body fails its task and with it the batch.
        complete = F.col("doc_id").isNotNull() & F.col("doc").isNotNull()
        checked = docs.withColumn(
            "doc_id",
            F.when(complete, F.col("doc_id")).otherwise(
                F.raise_error(F.lit(f"batch {batch_id}: a document lacks its id or body"))
            ),
        )
        written = F.lit(time.time_ns() // 1000)
        overwrite_batch(checked.withColumn("written", written), f"{self.path}/docs", batch_id, run)

    def read(self) -> DataFrame:
        """The current documents: one per id, that of the latest write,
        whichever run wrote it."""
        docs = read_batches(self.spark, f"{self.path}/docs", "doc_id STRING, doc STRING, written BIGINT")
        cols = [c for c in docs.columns if c not in ("doc_id", "batch_id", "run", "written")]
        latest = docs.groupBy("doc_id").agg(
            F.max_by(F.struct(*cols), F.struct("written", "batch_id", "run")).alias("_d")
        )
        return latest.select(F.lit(self.index).alias("index"), "doc_id", "_d.*")


    def count(self) -> int:
        return self.read().count()


# ------------------------------------------------------------ topics


class FileTopic:
    """An output topic kept as Parquet, in which each batch replaces its own output."""

    def __init__(self, spark: SparkSession, path: str, topic: str):
        self.spark = spark
        self.path = path
        self.topic = topic

    def write(self, values: DataFrame, batch_id: int, run: str = "default") -> None:
        """Publish the ``value`` column without keys."""
        message = F.lit(self.topic).alias("topic"), F.lit(None).cast("binary").alias("key"), "value"
        overwrite_batch(values.select(*message), self.path, batch_id, run)

    def read(self) -> DataFrame:
        """The published messages as ``topic, key, value``."""
        return read_batches(self.spark, self.path, "topic STRING, key BINARY, value BINARY").select("topic", "key", "value")

    def count(self) -> int:
        return self.read().count()


class KafkaTopic:
    """A live output topic; needs the Kafka connector.

    The producer fails the batch when the broker rejects a message.  Delivery
    is at least once: a batch that is repeated after a failure is sent again.
    """

    def __init__(self, spark: SparkSession, servers: str, topic: str):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": servers}
        self.topic = topic

    def write(self, values: DataFrame, batch_id: int, run: str = "default") -> None:
        values.select("value").write.format("kafka").options(**self.options, topic=self.topic).save()

    def read(self) -> DataFrame:
        held = self.spark.read.format("kafka").options(**self.options, subscribe=self.topic).load()
        return held.select("topic", "key", "value")

    def count(self) -> int:
        return self.read().count()


# ------------------------------------------------------------ Elasticsearch

Transport = Callable[[str, str, bytes | None], tuple[int, bytes]]


def http_transport(timeout_s: float = 60.0) -> Transport:
    """(method, url, body) -> (status, body) over HTTP."""

    def send(method: str, url: str, body: bytes | None) -> tuple[int, bytes]:
        req = urllib.request.Request(url, data=body, method=method)
        req.add_header("Content-Type", "application/x-ndjson")
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as err:
            return err.code, err.read()

    return send


def bulk_body(rows: list[tuple[str, str]], index: str) -> bytes:
    """NDJSON bulk request: an ``index`` action with ``_id`` per document."""
    lines = []
    for doc_id, doc in rows:
        lines.append(json.dumps({"index": {"_index": index, "_id": doc_id}}))
        lines.append(doc)
    return ("\n".join(lines) + "\n").encode("utf-8")


def check_bulk_response(status: int, body: bytes) -> None:
    """Raise unless the request and every item in it succeeded."""
    if status >= 300:
        raise RejectedDocuments(f"bulk request failed with status {status}")
    result = json.loads(body)
    if not result.get("errors"):
        return
    failed = [
        item
        for item in result.get("items", [])
        for action in item.values()
        if action.get("status", 500) >= 300
    ]
    if failed:
        raise RejectedDocuments(f"{len(failed)} documents rejected, first: {failed[0]}")


class ElasticsearchIndex:
    """Bulk writes of ``doc_id, doc`` rows to an Elasticsearch index.

    Each executor task sends its partition in chunks of ``chunk_rows`` to one
    of the hosts; a
    rejected item fails the task, and with it the batch, which the stream
    then retries.  Ids are deterministic, so retries replace documents.
    """

    def __init__(
        self,
        hosts: str | list[str],
        index: str,
        chunk_rows: int = 1000,
        transport: Transport | None = None,
    ):
        self.hosts = [h.rstrip("/") for h in ([hosts] if isinstance(hosts, str) else hosts)]
        self.index = index
        self.chunk_rows = chunk_rows
        self.transport = transport

    def _send(self) -> Transport:
        return self.transport or http_transport()

    def ensure(self, shards: int = DEFAULT_SHARDS, replicas: int = DEFAULT_REPLICAS) -> bool:
        send = self._send()
        url = f"{self.hosts[0]}/{self.index}"
        status, _ = send("HEAD", url, None)
        if status == 200:
            return False
        body = json.dumps(
            {"settings": {"number_of_shards": shards, "number_of_replicas": replicas}}
        ).encode("utf-8")
        status, resp = send("PUT", url, body)
        if status >= 300 and b"resource_already_exists" not in resp:
            raise RejectedDocuments(f"cannot create index {self.index!r}: {status}")
        return True

    def write(self, docs: DataFrame, batch_id: int, run: str = "default") -> None:
        hosts, index, chunk_rows, transport = self.hosts, self.index, self.chunk_rows, self.transport

        def send_partition(rows: Iterator) -> None:
            send = transport or http_transport()
            url = f"{hosts[TaskContext.get().partitionId() % len(hosts)]}/_bulk"
            chunk: list[tuple[str, str]] = []
            for row in rows:
                chunk.append((row["doc_id"], row["doc"]))
                if len(chunk) >= chunk_rows:
                    check_bulk_response(*send("POST", url, bulk_body(chunk, index)))
                    chunk = []
            if chunk:
                check_bulk_response(*send("POST", url, bulk_body(chunk, index)))

        ship_package(docs.sparkSession)
        docs.select("doc_id", "doc").foreachPartition(send_partition)

    def count(self) -> int:
        """Documents in the index, once everything written so far can be searched."""
        send = self._send()
        send("POST", f"{self.hosts[0]}/{self.index}/_refresh", None)
        status, body = send("GET", f"{self.hosts[0]}/{self.index}/_count", None)
        if status >= 300:
            raise RuntimeError(f"cannot count index {self.index!r}: {status}")
        return int(json.loads(body)["count"])
