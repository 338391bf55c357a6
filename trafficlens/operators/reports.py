"""Reports over alerts and messages.

All of them are grouped aggregations with map-side partial aggregation, so a
hot key (one sensor carries a tenth of the traffic) becomes one partial row
per map task rather than one oversized reduce task.  Distinct counts are
exact two-level aggregations or mergeable sketches; nothing gathers a group
into a single task or onto the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.text import decode_utf8_lenient
from trafficlens.operators.scoring import Model
from trafficlens.operators.requests import filter_condition
from trafficlens.sources.json_log import parse_request_time, utc_hour
from trafficlens.sources.topics import MESSAGE_KEY

#: Nominal entries (log2) of the theta sketch behind distinct-count estimates.
#: Counts below 2**14 are exact; above, the relative standard error is ~0.8%.
THETA_LG_ENTRIES = 14


def alert_counts_by_type(alerts: DataFrame) -> DataFrame:
    """Alerts and exact distinct non-null source addresses per alarm type."""
    return alerts.groupBy("alarm_type").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("src_ip").alias("sources"),
    )


def approx_distinct_sources(alerts: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Theta-sketch estimate of distinct source addresses per alarm type."""
    return (
        alerts.where(F.col("src_ip").isNotNull())
        .groupBy("alarm_type")
        # The sketch skips empty strings, so every address gets a one-character
        # prefix; "" is then counted like any other address.
        .agg(
            F.theta_sketch_estimate(
                F.theta_sketch_agg(F.concat(F.lit("@"), F.col("src_ip")), lg_entries)
            ).alias("est")
        )
        .select("alarm_type", F.col("est").cast("double").alias("est_sources"))
    )


def top_sources(alerts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` source addresses with the most alerts, ties by address.

    ``orderBy`` + ``limit`` plans as a per-partition top-k merged once, so
    only ``k`` rows per partition move; ranks are numbered over those k rows.
    """
    counts = (
        alerts.where(F.col("src_ip").isNotNull())
        .groupBy("src_ip")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    top = counts.orderBy(F.col("alerts").desc(), F.col("src_ip").asc()).limit(k)
    w = Window.orderBy(F.col("alerts").desc(), F.col("src_ip").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "src_ip", "alerts")


def disagreements(single: DataFrame, double: DataFrame) -> DataFrame:
    """Messages flagged by exactly one of two detectors.

    Both inputs are alert keys, a small share of the log; the full outer
    join shuffles only those.
    """
    a = single.select(*MESSAGE_KEY).distinct().withColumn("single", F.lit(True))
    b = double.select(*MESSAGE_KEY).distinct().withColumn("double", F.lit(True))
    joined = a.join(b, MESSAGE_KEY, "full_outer")
    return joined.select(
        *MESSAGE_KEY,
        F.coalesce("single", F.lit(False)).alias("single"),
        F.coalesce("double", F.lit(False)).alias("double"),
    ).where(F.col("single") != F.col("double"))


def sensor_volume(messages: DataFrame, filtered: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per sensor: distinct messages, filtered requests and alert rows.

    Every input carries the message key columns and the raw ``key``.  Each
    delivered row becomes one tagged row (``m`` a message, ``r`` a filtered
    request, or the alarm type of an alert); copies are removed per
    (message, tag), then one aggregation keyed by sensor counts the tags.
    No join is needed, and the hot sensor is combined map-side.
    """
    sensor = decode_utf8_lenient(F.col("key")).alias("sensor")
    tagged = (
        messages.select(*MESSAGE_KEY, sensor, F.lit("m").alias("tag"))
        .unionByName(filtered.select(*MESSAGE_KEY, sensor, F.lit("r").alias("tag")))
        .unionByName(alerts.select(*MESSAGE_KEY, sensor, F.col("alarm_type").alias("tag")))
        .dropDuplicates([*MESSAGE_KEY, "tag"])
    )
    tag = F.col("tag")
    return tagged.groupBy("sensor").agg(
        F.count_if(tag == "m").alias("messages"),
        F.count_if(tag == "r").alias("requests"),
        F.count_if(~tag.isin("m", "r")).alias("alerts"),
    )


def sensor_alert_rate(filtered: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per sensor: filtered requests, requests that raised an alert, alert rows
    and alerts per thousand requests.

    A sensor whose traffic is mostly attacks stands out by its rate even when
    another sensor carries most of the volume.  As in :func:`sensor_volume`,
    each filtered request becomes a row tagged ``r`` and each alert two rows
    (``a``, a request with any alert, and its alarm type) from one read of
    the alerts; copies are removed per (message, tag) and one aggregation
    keyed by sensor counts the tags, so the hottest sensor is combined
    map-side and never joined.
    """
    sensor = decode_utf8_lenient(F.col("key")).alias("sensor")
    tagged = (
        filtered.select(*MESSAGE_KEY, sensor, F.lit("r").alias("tag"))
        .unionByName(
            alerts.select(
                *MESSAGE_KEY, sensor, F.explode(F.array(F.lit("a"), F.col("alarm_type"))).alias("tag")
            )
        )
        .dropDuplicates([*MESSAGE_KEY, "tag"])
    )
    tag = F.col("tag")
    counts = tagged.groupBy("sensor").agg(
        F.count_if(tag == "r").alias("requests"),
        F.count_if(tag == "a").alias("alerted_requests"),
        F.count_if(~tag.isin("r", "a")).alias("alerts"),
    )
    rate = F.when(
        F.col("requests") > 0, F.round(F.col("alerts") * F.lit(1000.0) / F.col("requests"), 3)
    )
    return counts.withColumn("alerts_per_thousand", rate)


def method_case_variants(accepted: DataFrame) -> DataFrame:
    """Messages per (http_type, method) as written, with the filter's kept count."""
    flagged = accepted.select(
        *MESSAGE_KEY, "http_type", "method", filter_condition(1, 1).alias("kept")
    ).dropDuplicates(MESSAGE_KEY)
    return flagged.groupBy("http_type", "method").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("kept").cast("int")).cast("bigint").alias("kept"),
    )


def late_requests(accepted: DataFrame, threshold_s: float = 300.0) -> DataFrame:
    """Messages whose broker time is more than ``threshold_s`` after their ts."""
    parsed = accepted.select(
        *MESSAGE_KEY, parse_request_time(F.col("ts")).alias("ts"), "broker_ts"
    ).where(F.col("ts").isNotNull())
    delay = (F.unix_micros("broker_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return parsed.withColumn("delay_s", delay).where(F.col("delay_s") > threshold_s)


def mirrored_requests(accepted: DataFrame) -> DataFrame:
    """Request ids seen under at least two offsets by at least two sensors."""
    rid = accepted.select(
        *MESSAGE_KEY,
        F.when(
            F.schema_of_variant(F.col("record").getItem("req_id")) == "STRING",
            F.variant_get(F.col("record").getItem("req_id"), "$", "string"),
        ).alias("req_id"),
        decode_utf8_lenient(F.col("key")).alias("sensor"),
    ).where(F.col("req_id").isNotNull() & (F.col("req_id") != ""))
    per_message = rid.dropDuplicates(MESSAGE_KEY)
    return (
        per_message.groupBy("req_id")
        .agg(
            F.count_distinct("sensor").alias("sensors"),
            F.count(F.lit(1)).alias("messages"),
        )
        .where((F.col("messages") >= 2) & (F.col("sensors") >= 2))
        .select("req_id", "sensors", "messages")
    )


def alerts_by_hour(alerts_with_ts: DataFrame) -> DataFrame:
    """Alerts per request-time hour (UTC) and alarm type."""
    hour = utc_hour(parse_request_time(F.col("ts")))
    return (
        alerts_with_ts.select(hour.alias("hour"), "alarm_type")
        .groupBy("hour", "alarm_type")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


def model_agreement(featurized: DataFrame, pairs: dict[str, tuple[Model, Model, str]]) -> DataFrame:
    """How often two models of each detector raise the same verdict.

    ``pairs`` maps a detector to ``(first, second, features column)``.  Each
    featurized request becomes one row per detector with both verdicts,
    computed in the same projection (no join), and one aggregation keyed
    by detector counts them; it combines map-side into a handful of rows.
    Returns per detector: requests, both_alert, first_only, second_only,
    neither and the agreement share.
    """
    verdicts = F.array(
        *[
            F.struct(
                F.lit(detector).alias("detector"),
                (first.margin(F.col(col)) > 0).alias("first"),
                (second.margin(F.col(col)) > 0).alias("second"),
            )
            for detector, (first, second, col) in pairs.items()
        ]
    )
    rows = featurized.select(F.inline(verdicts))
    first, second = F.col("first"), F.col("second")
    counts = rows.groupBy("detector").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(first & second).alias("both_alert"),
        F.count_if(first & ~second).alias("first_only"),
        F.count_if(~first & second).alias("second_only"),
        F.count_if(~first & ~second).alias("neither"),
    )
    agreement = F.round((F.col("both_alert") + F.col("neither")) / F.col("requests"), 6)
    return counts.withColumn("agreement", agreement)
