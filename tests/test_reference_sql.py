"""Each query with reference SQL returns the same rows as DuckDB does.

The SQL is run by DuckDB over the same parquet tables; rows are compared as
multisets, with doubles rounded to 9 digits and timestamps in UTC.
"""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from trafficlens.plans import access, access_sql, corpus, corpus_sql, http, http_sql, streams

TABLES = ["http_messages", "access_messages", "payload_corpus", "detector_models", "avro_schemas"]

QUERIES = {
    "filter_requests": http.filter_requests,
    "filter_requests_double": http.filter_requests_double,
    "featurize_requests_sqli": http.featurize_requests_sqli,
    "featurize_requests_xss": http.featurize_requests_xss,
    "featurize_requests_double": http.featurize_requests_double,
    "byte_view": http.byte_view_payloads,
    "url_payload": http.url_payload,
    "url_path": http.url_path,
    "percent_decode": http.percent_decode_fields,
    "request_payload_blank": http.request_payload_blank,
    "score_requests": http.score_requests,
    "detect_all": http.detect_all_alerts,
    "stream_detect_all": streams.stream_detect_all,
    "alert_counts_by_type": http.alert_counts_by_type,
    "approx_distinct_alert_sources": http.approx_distinct_alert_sources,
    "top_alert_sources": http.top_alert_sources,
    "score_saved": http.score_saved,
    "method_case_variants": http.method_case_variants,
    "quarantine_bad_json": http.quarantine_bad_json,
    "requests_set_aside": http.requests_set_aside,
    "double_encoding_gap": http.double_encoding_gap,
    "read_topic": streams.read_topic,
    "json_field_inventory": http.json_field_inventory,
    "count_filtered_requests": streams.count_filtered_requests,
    "late_requests": http.late_requests,
    "alerts_by_hour": streams.alerts_by_hour,
    **{name: getattr(corpus, name) for name in corpus_sql.QUERIES},
    "dedupe_redelivered": access.dedupe_redelivered,
    "partition_offset_gaps": access.partition_offset_gaps,
}
SQL = {**http_sql.QUERIES, **corpus_sql.QUERIES, **access_sql.QUERIES}
STREAMING = {"stream_detect_all", "count_filtered_requests", "alerts_by_hour"}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _check(spark, folder, name):
    df = QUERIES[name](spark, folder)
    rel = _duck(folder).sql(SQL[name])
    assert df.columns == rel.columns
    assert _rows(df.collect()) == _rows(rel.fetchall())


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, small, name):
    _check(spark, small, name)


@pytest.mark.parametrize("name", sorted(n for n in SQL if n not in STREAMING))
def test_matches_reference_sql_on_odd_rows(spark, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    _check(spark, folder, name)
