"""Repeated deliveries add nothing, however late they come."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from trafficlens.session import scratch_path
from trafficlens.sources.topics import read_topic_stream
from trafficlens.streaming.delivery import first_deliveries, merge_offsets
from trafficlens.tables import TOPIC_SCHEMA


def test_ranges_hold_exactly_the_offsets_seen():
    draw = random.Random(1)
    ranges, seen = np.zeros((0, 2), np.int64), set()
    for _ in range(200):
        offsets = [draw.randrange(300) for _ in range(draw.randrange(6))]
        ranges, new = merge_offsets(ranges, np.array(offsets, np.int64))
        assert new.tolist() == [o not in seen and o not in offsets[:i] for i, o in enumerate(offsets)]
        seen.update(offsets)
        assert [o for a, b in ranges.tolist() for o in range(a, b + 1)] == sorted(seen)
        assert (ranges[1:, 0] > ranges[:-1, 1] + 1).all()


def test_copies_many_batches_later_and_state_by_gaps(spark, tmp_path):
    """Eight files of made-up messages: the last two repeat offsets of the first, and one offset is missing."""
    inbox, base = str(tmp_path / "inbox"), scratch_path(spark, "deliveries")
    parts = [range(0, 50), range(50, 100), range(101, 150), range(150, 200), range(200, 220), range(220, 240), range(0, 60), [5, 5, 240]]
    for offsets in parts:
        rows = [(None, b"v%d" % o, "t", 0, o, None) for o in offsets]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        query = (
            first_deliveries(read_topic_stream(spark, inbox), block=100)
            .writeStream.format("parquet")
            .option("path", f"{base}/out")
            .option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        assert query.exception() is None
    found = spark.read.parquet(f"{base}/out")
    assert sorted(r["offset"] for r in found.collect()) == [o for o in range(241) if o != 100]
    assert found.where(F.col("value") != F.encode(F.concat(F.lit("v"), "offset"), "UTF-8")).count() == 0
    assert sum(p["numRowsTotal"] for p in query.lastProgress["stateOperators"]) == 3
