"""Attack sessions: the alerts of one address that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import scratch_path
from trafficlens.sources.topics import MESSAGE_KEY

#: Minutes without an alert after which the next one starts a new session.
GAP_MINUTES = 30


def attack_sessions(alerts: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """One row per address and session, with its span and counts.

    ``alerts`` has the message key, ``src_ip``, ``at`` (a timestamp), ``host``
    and ``alarm_type``; rows without address or time are left out, and copies
    of an alert count once.  Alerts exactly the gap apart are in different
    sessions.

    Alerts are first added up in time slots as long as the gap.  Two alerts of
    one slot always share a session, so only slots, of which an address has
    few, are put in order; a busy address is never gathered in one task.  The
    slots are kept in the shared scratch folder, as they are read twice and
    ``alerts`` may be costly.
    """
    gap = int(gap_minutes * 60_000_000)
    known = alerts.where(F.col("src_ip").isNotNull() & F.col("at").isNotNull())
    messages = known.groupBy(*MESSAGE_KEY, "src_ip", "at", "host").agg(
        *(F.max((F.col("alarm_type") == alarm).cast("long")).alias(name) for name, alarm in (("sqli", "SqlInjection"), ("xss", "Xss")))
    )
    path = scratch_path(alerts.sparkSession, "slots")
    (
        messages.withColumn("slot", F.floor(F.unix_micros("at") / gap))
        .groupBy("src_ip", "slot", "host")
        .agg(F.min("at").alias("started"), F.max("at").alias("ended"), F.count("*").alias("requests"), F.sum("sqli").alias("sqli"), F.sum("xss").alias("xss"))
        .write.parquet(path)
    )
    slots = alerts.sparkSession.read.parquet(path)
    in_order = Window.partitionBy("src_ip").orderBy("slot")
    apart = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order)) >= gap
    spans = (
        slots.groupBy("src_ip", "slot")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"))
        .withColumn("starts", apart.cast("int"))
        .select("src_ip", "slot", F.coalesce(F.sum("starts").over(in_order), F.lit(0)).alias("session"))
    )
    return (
        slots.join(spans, ["src_ip", "slot"])
        .groupBy("src_ip", "session")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            *(F.sum(c).alias(c) for c in ("requests", "sqli", "xss")),
            F.count_distinct("host").alias("hosts"),
        )
        .drop("session")
    )
