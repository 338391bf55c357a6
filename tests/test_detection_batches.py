"""What a detection job keeps in memory while it writes its alerts."""

from __future__ import annotations

from trafficlens.operators.scoring import Model
from trafficlens.session import scratch_path
from trafficlens.streaming import jobs
from trafficlens.tables import TOPIC_SCHEMA

#: Made-up messages: a request, one without text fields, and one that is no object.
VALUES = [b'{"http_type": "Request", "method": "GET", "uri": "/a?x=1"}', b'{"method": 5}', b"[1]"]


def test_a_batch_is_held_once(spark, tmp_path):
    """While alerts are written, only the messages as read are held, not also those as delivered."""
    spark.createDataFrame([(None, v, "t", 0, i, None) for i, v in enumerate(VALUES)], TOPIC_SCHEMA).write.parquet(f"{tmp_path}/in")
    always = Model("m", "sqli", "SqlInjection", "SqlInjection", (((0,) * 6, 1.0),))
    before, held, written = len(spark.sparkContext._jsc.getPersistentRDDs()), [], []

    class Sink:
        def write(self, docs, batch_id, run):
            held.append(len(spark.sparkContext._jsc.getPersistentRDDs()) - before)
            written.extend(r["offset"] for r in docs.collect())

    base = scratch_path(spark, "held")
    settings = jobs.StreamSettings(f"{base}/checkpoint", f"{base}/reports", "available_now", no_data_batches=False)
    jobs.run_to_end(jobs.start_sqli_detection(spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{tmp_path}/in"), always, Sink(), settings))
    assert held == [1] * len(held) and written == [0]
