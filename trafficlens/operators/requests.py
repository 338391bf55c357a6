"""HTTP request filters and featurization.

The detectors look at one payload per request: for a GET, the params, query
and fragment of the URI; for a POST, the body.  How often the text is
percent-decoded, and whether decoding comes before or after the URI is split,
differs by job and is a parameter here:

=================  ===============  ================  ===============
path               filter GET/POST  features GET/POST  order
=================  ===============  ================  ===============
web detector       1 / 1            1 / 1              decode, split
SQLi detector      2 / 1            2 / 2              decode, split
access log         0 / -            1 / -              split, decode
=================  ===============  ================  ===============

Only the filters strip white space; features see the unstripped payload.
Everything is built from Spark expressions and runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions import features as feat
from trafficlens.functions.text import (
    byte_view,
    is_blank,
    percent_decode,
    strip_whitespace,
    url_payload,
)


def materialize(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add computed columns behind a generator, so the optimizer neither pushes
    a later filter below them nor copies them into several expressions."""
    names = list(columns)
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    keep = [F.col(c) for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(packed))).select(
        *[c for c in df.columns if c not in columns], *names
    )


def decoded_payload(
    method: Column, uri: Column, data: Column, get_depth: int, post_depth: int
) -> Column:
    """The payload a detector sees: GET uri decoded, then split; POST body decoded."""
    return (
        F.when(method == "GET", url_payload(percent_decode(uri, get_depth)))
        .when(method == "POST", percent_decode(data, post_depth))
    )


def _is_candidate() -> Column:
    return (F.col("http_type") == "Request") & F.col("method").isin("GET", "POST")


def missing_field_reason() -> Column:
    """Why a Request cannot be judged: its method, GET uri or POST body is missing."""
    is_request = F.col("http_type") == "Request"
    return (
        F.when(is_request & F.col("method").isNull(), F.lit("missing_method"))
        .when(is_request & (F.col("method") == "GET") & F.col("uri").isNull(), F.lit("missing_uri"))
        .when(is_request & (F.col("method") == "POST") & F.col("data").isNull(), F.lit("missing_data"))
    )


def requests_missing_fields(accepted: DataFrame) -> DataFrame:
    """Requests set aside because a field the filter needs is missing."""
    return accepted.withColumn("reason", missing_field_reason()).where(
        F.col("reason").isNotNull()
    )


def filter_condition(get_depth: int = 1, post_depth: int = 1) -> Column:
    """The filter of :func:`filter_requests` as a non-null boolean column."""
    payload = decoded_payload(F.col("method"), F.col("uri"), F.col("data"), get_depth, post_depth)
    keep = _is_candidate() & payload.isNotNull() & ~is_blank(payload)
    return F.coalesce(keep, F.lit(False))


def filter_requests(accepted: DataFrame, get_depth: int = 1, post_depth: int = 1) -> DataFrame:
    """Keep Requests (case-sensitive) that are a GET or POST with a non-blank
    decoded payload.  Adds ``filter_payload``, the decoded, unstripped text."""
    candidates = accepted.where(_is_candidate())
    with_payload = materialize(
        candidates,
        {
            "filter_payload": decoded_payload(
                F.col("method"), F.col("uri"), F.col("data"), get_depth, post_depth
            )
        },
    )
    return with_payload.where(F.col("filter_payload").isNotNull() & ~is_blank("filter_payload"))


def request_payload_blank(accepted: DataFrame, depths: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Each GET/POST Request's decoded payload and blank flag per decoding depth."""
    candidates = accepted.where(
        _is_candidate()
        & F.when(F.col("method") == "GET", F.col("uri").isNotNull()).otherwise(
            F.col("data").isNotNull()
        )
    )
    per_depth = F.array(
        *[
            F.struct(
                F.lit(d).alias("depth"),
                decoded_payload(F.col("method"), F.col("uri"), F.col("data"), d, d).alias("payload"),
            )
            for d in depths
        ]
    )
    exploded = candidates.select("topic", "partition", "offset", "method", F.inline(per_depth))
    return exploded.select(
        "topic", "partition", "offset", "depth", "method", "payload",
        is_blank("payload").alias("blank"),
    )


def add_byte_view(df: DataFrame, decoded: Column) -> DataFrame:
    """Add ``payload`` (byte view of ``decoded``) and ``payload_len``."""
    out = materialize(df, {"payload": byte_view(decoded)})
    return out.withColumn("payload_len", F.length("payload"))


def add_features(df: DataFrame, detectors: tuple[str, ...] = ("sqli", "xss")) -> DataFrame:
    """Add ``sql_features`` / ``xss_features`` from the byte-view ``payload``.

    The five shared rates are computed once for both vectors.
    """
    p = F.col("payload")
    rates = feat.shared_rates(p)
    packed = materialize(df, {f"_r{i}": r for i, r in enumerate(rates)})
    rate_cols = [F.col(f"_r{i}") for i in range(len(rates))]
    cols = {}
    if "sqli" in detectors:
        cols["sql_features"] = F.array(feat.sql_keyword_flag(p).cast("double"), *rate_cols)
    if "xss" in detectors:
        cols["xss_features"] = F.array(feat.xss_keyword_flag(p).cast("double"), *rate_cols)
    return packed.withColumns(cols).drop(*[f"_r{i}" for i in range(len(rates))])


def featurize_requests(
    filtered: DataFrame,
    get_depth: int = 1,
    post_depth: int = 1,
    detectors: tuple[str, ...] = ("sqli", "xss"),
    filter_depths: tuple[int, int] = (1, 1),
) -> DataFrame:
    """Byte-view payload and feature vectors of filtered requests.

    When the feature depths equal the filter's, the decoded text the filter
    already computed is reused.
    """
    if (get_depth, post_depth) == tuple(filter_depths) and "filter_payload" in filtered.columns:
        decoded = F.col("filter_payload")
    else:
        decoded = decoded_payload(F.col("method"), F.col("uri"), F.col("data"), get_depth, post_depth)
    return add_features(add_byte_view(filtered, decoded), detectors)


def filter_external_gets(access: DataFrame, min_length: int = 60) -> DataFrame:
    """External GETs with a long raw URI payload (split only, not decoded).

    External means the first three characters of ``src_ip`` are neither
    ``10.`` nor ``11.``; the stripped payload must be longer than ``min_length``.
    """
    return access.where(
        (F.col("http_method") == "GET")
        & ~F.coalesce(F.substring("src_ip", 1, 3).isin("10.", "11."), F.lit(False))
        & F.col("cs_uri").isNotNull()
        & (F.length(strip_whitespace(url_payload(F.col("cs_uri")))) > min_length)
    )


def featurize_access_log(external: DataFrame) -> DataFrame:
    """Split the raw ``cs_uri`` first, then decode once; both vectors."""
    decoded = percent_decode(url_payload(F.col("cs_uri")), 1)
    return add_features(add_byte_view(external, decoded), ("sqli", "xss"))
