"""Choosing a detector's penalty by cross-validation.

Each row is predicted once for every penalty, by a classifier that never saw it.  The fits are distributed
jobs of their own; several run at a time, so that a small one doesn't leave the cluster idle.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.training import cubic_exponents, fit_weights, kernel_features, seeded_ranks
from trafficlens.session import scratch_path
from trafficlens.sources.corpus import ATTACK_LABELS

PENALTIES = (1.0, 100.0, 10000.0)
FOLDS = 3


def with_folds(rows: DataFrame, folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """Deal each detector's rows at random into folds whose sizes differ by at most one."""
    return seeded_ranks(rows, seed).withColumn("fold", (F.col("rank") % folds).cast("int")).drop("rank", "total")


def cross_validate(
    labelled: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    folds: int = FOLDS,
    seed: int = 42,
    fits_at_a_time: int = 6,
) -> DataFrame:
    """Per detector and penalty ``c``: rows, errors, error_rate, and whether it is the best one.

    ``labelled`` has ``row_id, detector, label, features``.  The best penalty
    makes the fewest errors, the smallest such on a tie.  Where all rows of the
    other folds have one label, that label is predicted, and Normal where there
    are none.  A detector without rows has 0 errors and no error_rate.
    """
    spark = labelled.sparkSession
    path = scratch_path(spark, "folds")
    with_folds(labelled.select("row_id", "detector", "label", "features"), folds, seed).write.parquet(path)
    rows = spark.read.parquet(path)
    is_attack = F.col("label") != "Normal"
    sizes = {(r[0], r[1]): (r[2], r[3]) for r in rows.groupBy("detector", "fold").agg(F.count_if(is_attack), F.count_if(~is_attack)).collect()}

    def fit(task: tuple[str, int, float]) -> tuple[str, int, float, list[float], float]:
        detector, fold, c = task
        attacks, normals = (sum(sizes.get((detector, k), (0, 0))[side] for k in range(folds) if k != fold) for side in (0, 1))
        if not attacks or not normals:
            return *task, [0.0] * len(cubic_exponents()), 1.0 if attacks else -1.0
        train = rows.where((F.col("detector") == detector) & (F.col("fold") != fold))
        return *task, *fit_weights(train, ATTACK_LABELS[detector], attacks + normals, c)

    tasks = [(detector, fold, float(c)) for detector in ATTACK_LABELS for fold in range(folds) for c in sorted(set(penalties))]
    with ThreadPoolExecutor(fits_at_a_time) as pool:
        fitted = list(pool.map(inheritable_thread_target(spark)(fit), tasks))
    models = spark.createDataFrame(fitted, "detector string, fold int, c double, weights array<double>, intercept double")

    margin = F.aggregate(F.zip_with("kernel", "weights", lambda x, w: x * w), F.col("intercept"), lambda total, x: total + x)
    wrong = (margin > 0) != is_attack
    predicted = rows.select("detector", "fold", "label", kernel_features(F.col("features")).alias("kernel")).join(F.broadcast(models), ["detector", "fold"])
    counted = predicted.groupBy("detector", "c").agg(F.count("*").alias("rows"), F.count_if(wrong).alias("errors"))
    every = models.select("detector", "c").distinct().join(counted, ["detector", "c"], "left").fillna(0, ["rows", "errors"])
    best = every.groupBy("detector").agg(F.min(F.struct("errors", "c")).getField("c").alias("best_c"))
    return every.join(F.broadcast(best), "detector").select(
        "detector", "c", "rows", "errors", F.try_divide("errors", "rows").alias("error_rate"), (F.col("c") == F.col("best_c")).alias("best")
    )
