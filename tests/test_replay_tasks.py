"""How many tasks share a batch of a run to the end of a topic."""

from __future__ import annotations

from trafficlens.plans.streams import TASKS_PER_CORE, replay_settings
from trafficlens.streaming import jobs
from trafficlens.tables import TOPIC_SCHEMA


def test_tasks_follow_the_cores_and_the_setting_stays(spark, tmp_path):
    """A session set up for large shuffles; the messages are made up."""
    spark.createDataFrame([(None, b"x", "t", 0, i, None) for i in (0, 1, 1)], TOPIC_SCHEMA).write.parquet(f"{tmp_path}/in")
    key, tasks, offsets = "spark.sql.shuffle.partitions", [], []
    before = spark.conf.get(key)

    def each_batch(batch, _):
        tasks.append(batch.rdd.getNumPartitions())
        offsets.extend(r["offset"] for r in batch.collect())

    spark.conf.set(key, "100")
    try:
        stream = jobs.deduplicated(spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{tmp_path}/in"))
        jobs.run_to_end(replay_settings(spark, "tasks").start(stream.writeStream.foreachBatch(each_batch), spark))
        assert spark.conf.get(key) == "100"
    finally:
        spark.conf.set(key, before)
    assert tasks == [TASKS_PER_CORE * spark.sparkContext.defaultParallelism]
    assert sorted(offsets) == [0, 1]
