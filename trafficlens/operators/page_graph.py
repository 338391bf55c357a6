"""The graph of addresses and the pages they visit.

Webshells are pages that few visitors reach who ask for nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.text import url_path


def page_isolation(records: DataFrame) -> DataFrame:
    """Per page its traffic, its visitors, and the share of them that visit no other page.

    ``records`` are distinct access-log records.  Pages are the paths of
    successful requests (status 200 to 299), as written.

    Requests are added up by page and address first.  Degrees on both sides
    of the graph come from these edges by grouping alone, so neither a page
    that everyone visits nor an address that visits everything is joined.
    """
    served = records.where(F.col("status").between(200, 299) & F.col("cs_uri").isNotNull())
    visits = (
        served.select(url_path(F.col("cs_uri")).alias("page"), "src_ip", (F.col("http_method") == "POST").alias("post"), "ts")
        .groupBy("page", "src_ip")
        .agg(F.count("*").alias("requests"), F.count_if("post").alias("posts"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    )
    loners = (
        visits.where(F.col("src_ip").isNotNull())
        .groupBy("src_ip")
        .agg(F.count("*").alias("pages"), F.min("page").alias("page"))
        .where("pages = 1")
        .groupBy("page")
        .agg(F.count("*").alias("loners"))
    )
    pages = visits.groupBy("page").agg(
        F.sum("requests").alias("requests"),
        F.sum("posts").alias("posts"),
        F.count("src_ip").alias("visitors"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    lone = F.coalesce("loners", F.lit(0).cast("long"))
    return pages.join(loners, "page", "left").select(
        "page", "requests", "posts", "visitors", lone.alias("loners"), F.try_divide(lone, "visitors").alias("isolation"), "first_seen", "last_seen"
    )
