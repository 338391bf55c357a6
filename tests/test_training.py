"""Split sizes, the kernel feature map, training quality and the model store."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import training
from trafficlens.plans import corpus


@pytest.mark.parametrize("n,train,test", [(2, 0, 2), (3, 2, 1), (10, 6, 4), (11, 6, 5), (1000, 666, 334)])
def test_split_sizes(spark, n, train, test):
    df = spark.createDataFrame([(i, "sqli") for i in range(n)], "row_id BIGINT, detector STRING")
    parts = {r["part"]: r["c"] for r in training.train_test_split(df, 7).groupBy("part").agg(F.count("*").alias("c")).collect()}
    assert parts.get("train", 0) == train and parts.get("test", 0) == test


def test_split_is_seeded(spark):
    df = spark.createDataFrame([(i, "xss") for i in range(200)], "row_id BIGINT, detector STRING")
    a = sorted(training.train_test_split(df, 1).collect())
    b = sorted(training.train_test_split(df, 1).collect())
    c = sorted(training.train_test_split(df, 2).collect())
    assert a == b and a != c


def test_kernel_feature_map_identity(spark):
    rnd = random.Random(3)
    x = [rnd.uniform(-1, 1) for _ in range(6)]
    y = [rnd.uniform(-1, 1) for _ in range(6)]
    df = spark.createDataFrame([(x, y)], "x ARRAY<DOUBLE>, y ARRAY<DOUBLE>")
    r = df.select(training.kernel_features(F.col("x")).alias("a"), training.kernel_features(F.col("y")).alias("b")).collect()[0]
    dot = sum(p * q for p, q in zip(r["a"], r["b"]))
    assert len(r["a"]) == 56
    assert dot == pytest.approx((sum(p * q for p, q in zip(x, y)) / 6) ** 3, rel=1e-12, abs=1e-15)
    assert len(list(itertools.combinations_with_replacement(range(6), 3))) == 56


def test_trained_detectors_meet_the_floor(spark, medium):
    report = {r["detector"]: r for r in corpus.train_detectors(spark, medium).collect()}
    assert set(report) == {"sqli", "xss"}
    for r in report.values():
        assert r["error_rate"] <= 0.25
        assert r["errors"] == r["missed"] + r["false_alarms"]


def test_a_fit_starts_few_tasks(spark):
    """A few made-up rows in many partitions: every pass over them is one task."""
    x = F.col("id") % 7 + 1.0
    rows = spark.range(0, 80, 1, 16).select(F.array(*[x / k for k in range(1, 7)]).alias("features"), F.when(x > 4, "Xss").otherwise("Normal").alias("label"))
    context = spark.sparkContext
    context.setJobGroup("fit", "one fit")
    try:
        training.fit_weights(rows, "Xss", 80, 1.0, max_iter=3)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("fit") for s in tracker.getJobInfo(j).stageIds]
    assert {s.numTasks for s in stages if s} == {1}


def test_training_reads_the_corpus_once(spark, small):
    files = corpus._labelled_split(spark, small, 1).inputFiles()
    assert files and not any("payload_corpus" in f for f in files)
