"""Exact distributions of a value, and what they say of detectors.

Values are counted once each, dealt into ranges by approximate quantiles, and added up within their range
on top of the totals of the ranges below.  The results are exact, and no task sorts more than one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that the values of a group are dealt into.
RANGES = 256
FEATURES = ("flag", "special", "prefix", "upper", "digit", "space")
#: Largest share of normal payloads that may raise an alert.
FALSE_ALARMS = 0.01


def running_totals(counts: DataFrame, groups: list[str], value: str, sums: list[str], ranges: int = RANGES) -> DataFrame:
    """``counts`` with a column ``upto_<c>`` for each of ``sums``: its sum over all values up to the row's own.

    ``counts`` has one row for each group and value.
    """
    shares = [k / ranges for k in range(1, ranges)]
    bounds = counts.groupBy(*groups).agg(F.percentile_approx(value, shares, 20 * ranges).alias("bounds"))
    dealt = counts.join(F.broadcast(bounds), groups).withColumn("range", F.size(F.filter("bounds", lambda b: b < F.col(value)))).drop("bounds")
    below = Window.partitionBy(*groups).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*groups, "range").agg(*(F.sum(c).alias(f"below_{c}") for c in sums))
    totals = totals.select(*groups, "range", *(F.coalesce(F.sum(f"below_{c}").over(below), F.lit(0)).alias(f"below_{c}") for c in sums))
    within = Window.partitionBy(*groups, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return dealt.join(totals, [*groups, "range"]).select(*counts.columns, *((F.col(f"below_{c}") + F.sum(c).over(within)).alias(f"upto_{c}") for c in sums))


def calibrated_thresholds(scored: DataFrame, budget: float = FALSE_ALARMS) -> DataFrame:
    """Per model how well its margin tells attacks from normal payloads, and the lowest threshold within a budget.

    ``scored`` has ``model_id, label, margin``.  ``auc`` is the share of pairs
    of an attack and a normal payload in which the attack has the larger
    margin, equal ones counting half.  ``threshold`` is the smallest margin
    above which at most the share ``budget`` of normal payloads lies.  A model
    without attacks or without normal payloads has nulls.
    """
    normal = F.col("label").eqNullSafe("Normal")
    counts = scored.groupBy("model_id", "margin").agg(F.count_if(~normal).alias("attacks"), F.count_if(normal).alias("normals"))
    totals = counts.groupBy("model_id").agg(F.sum("attacks").alias("all_attacks"), F.sum("normals").alias("all_normals"))
    ranked = running_totals(counts, ["model_id"], "margin", ["attacks", "normals"]).join(F.broadcast(totals), "model_id")
    above = {c: (F.col(f"all_{c}") - F.col(f"upto_{c}")) / F.nullif(F.col(f"all_{c}"), F.lit(0)) for c in ("attacks", "normals")}
    beaten = F.col("attacks") * (F.col("upto_normals") - F.col("normals") / 2)
    best = F.when(above["normals"] <= budget, F.struct("margin", above["attacks"].alias("detection"), above["normals"].alias("alarms")))
    found = ranked.groupBy("model_id").agg(
        F.sum(beaten).alias("beaten"), F.min(best).alias("best"), (F.first("all_attacks").cast("double") * F.first("all_normals")).alias("pairs")
    )
    both = F.col("pairs") > 0
    return found.select(
        "model_id",
        F.when(both, F.try_divide("beaten", "pairs")).alias("auc"),
        F.when(both, F.col("best.margin")).alias("threshold"),
        F.when(both, F.col("best.detection")).alias("detection_rate"),
        F.when(both, F.col("best.alarms")).alias("false_alarm_rate"),
    )


def feature_drift(corpus: DataFrame, live: DataFrame) -> DataFrame:
    """Per detector and feature, how far live requests are from the training payloads.

    Both tables have ``detector`` and ``features``.  ``distance`` is the
    largest difference between the shares of both sides up to any value (the
    two-sample Kolmogorov-Smirnov statistic).  Every detector and feature has a
    row; an empty side leaves its mean and the distance null.
    """
    sides = {"corpus": corpus, "live": live}
    rows = None
    for name, side in sides.items():
        own = side.select("detector", F.posexplode("features").alias("at", "value"), *(F.lit(int(name == s)).alias(s) for s in sides))
        rows = own if rows is None else rows.union(own)
    counts = rows.groupBy("detector", "at", "value").agg(*(F.sum(s).alias(s) for s in sides))
    totals = counts.groupBy("detector", "at").agg(
        *(F.sum(s).alias(f"{s}_rows") for s in sides), *(F.try_divide(F.sum(F.col("value") * F.col(s)), F.sum(s)).alias(f"{s}_mean") for s in sides)
    )
    ranked = running_totals(counts, ["detector", "at"], "value", list(sides)).join(F.broadcast(totals), ["detector", "at"])
    apart = F.abs(F.try_divide("upto_corpus", "corpus_rows") - F.try_divide("upto_live", "live_rows"))
    distances = ranked.groupBy("detector", "at").agg(F.max(apart).alias("distance"))
    every = corpus.sparkSession.createDataFrame([(d, k, f) for d in ("sqli", "xss") for k, f in enumerate(FEATURES)], "detector string, at int, feature string")
    found = every.join(totals, ["detector", "at"], "left").join(distances, ["detector", "at"], "left")
    return found.select(
        "detector", "feature", *(F.coalesce(f"{s}_rows", F.lit(0).cast("long")).alias(f"{s}_rows") for s in sides), "corpus_mean", "live_mean", "distance"
    )
