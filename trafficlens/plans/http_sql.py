r"""Reference SQL (DuckDB dialect) for the HTTP log queries.

Each constant states, over the raw tables registered as views under their
own names, what the query of the same name in :mod:`trafficlens.plans.http`
returns.  The tests run both and compare.  The SQL is written from the
query semantics, independently of the Spark code: percent decoding maps
each ``%XX`` token to the character U+00XX, the byte view escapes each
character above U+00FF, and features count characters with regular
expressions.
"""

from __future__ import annotations

# URI split: scheme and authority skipped; groups: path, params, query, fragment.
_URL = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?((?:[^?#]*/)?[^/;?#]*)(?:;([^?#]*))?(?:\?([^#]*))?(?:#(.*))?\z"
# A payload is blank when only these characters remain.
_BLANK = r"\A[\t\n\x0B\f\r\x1C-\x20\x85\xA0\p{Zs}]*\z"
# Special marks counted by the special-character rate.
_SPECIAL = r"[\x22-\x27\x2A-\x2F\x3A-\x40\x5B-\x5D\x7B-\x7D\xEF\xBC\x81]"

SQL_WORDS = (
    "and", "or", "xor", "sysobjects", "msysobjects", "version", "substr", "substring", "len",
    "length", "exists", "mid", "asc", "inner", "join", "xp_cmdshell", "exec", "having", "group by",
    "back up", "union select", "order by", "information", "schema", "load_file",
    "load data infile", "into outfile", "into dumpfile",
)
XSS_WORDS = (
    "script", "alert", "prompt", "location", "hash", "src", "href", "@ import", "eval",
    "xmlhttprequest", "activxobject",
)


def url_payload_sql(e: str) -> str:
    return f"regexp_replace({e}, '{_URL}', '\\2\\3\\4')"


def url_path_sql(e: str) -> str:
    return f"regexp_extract({e}, '{_URL}', 1)"


def decode_sql(e: str, depth: int = 1) -> str:
    for _ in range(depth):
        e = (
            f"array_to_string(list_transform(regexp_extract_all({e}, '%[0-9A-Fa-f]{{2}}|[^%]+|%'), "
            "lambda x: CASE WHEN regexp_matches(x, '^%[0-9A-Fa-f]{2}$') "
            "THEN chr(CAST('0x' || x[2:3] AS INTEGER)) ELSE x END), '')"
        )
    return e


def blank_sql(e: str) -> str:
    return f"regexp_matches({e}, '{_BLANK}')"


def byte_view_sql(e: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({e}, '(?s).'), "
        "lambda c: CASE WHEN unicode(c) > 65535 THEN '\\U' || lpad(lower(hex(unicode(c))), 8, '0') "
        "WHEN unicode(c) > 255 THEN '\\u' || lpad(lower(hex(unicode(c))), 4, '0') ELSE c END), '')"
    )


def _count_class(e: str, cls: str) -> str:
    return f"(length({e}) - length(regexp_replace({e}, '{cls}', '', 'g')))"


def _count_lit(e: str, lit: str) -> str:
    return f"((length({e}) - length(replace({e}, '{lit}', ''))) // {len(lit)})"


def _rate(count: str, e: str) -> str:
    return f"CAST({count} AS DOUBLE) / length({e})"


def flag_sql(e: str, words: tuple[str, ...]) -> str:
    tests = " OR ".join(f"contains(lower({e}), '{w}')" for w in words)
    return f"CASE WHEN {tests} THEN 1 ELSE -1 END"


def rates_sql(e: str) -> list[str]:
    prefixes = ["&#", "&#x", "\\", "\\x", "\\u", "%"]
    prefix_count = " + ".join(_count_lit(e, p) for p in prefixes)
    return [
        _rate(_count_class(e, _SPECIAL), e),
        _rate(f"({prefix_count})", e),
        _rate(_count_class(e, "[A-Z]"), e),
        _rate(_count_class(e, "[0-9]"), e),
        _rate(_count_lit(e, " "), e),
    ]


def vector_sql(e: str, words: tuple[str, ...]) -> str:
    return "[" + ", ".join([f"CAST({flag_sql(e, words)} AS DOUBLE)", *rates_sql(e)]) + "]"


def _field(name: str) -> str:
    return f"CASE WHEN json_type(t, '$.{name}') = 'VARCHAR' THEN json_extract_string(t, '$.{name}') END AS {name}"


#: Distinct messages and the accepted JSON objects with their string fields.
ACCEPTED_CTE = f"""
msgs AS (
  SELECT DISTINCT topic, partition, "offset", key, value, timestamp FROM http_messages
),
txt AS (SELECT *, TRY(decode(value)) AS t FROM msgs),
acc AS (
  SELECT topic, partition, "offset", key, timestamp AS broker_ts, t,
    {_field("http_type")}, {_field("method")}, {_field("uri")}, {_field("data")},
    {_field("src_ip")}, {_field("sensor")}, {_field("ts")}
  FROM txt WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
)"""


def _payload(get_depth: int, post_depth: int) -> str:
    return (
        f"CASE WHEN method = 'GET' THEN {url_payload_sql(decode_sql('uri', get_depth))} "
        f"WHEN method = 'POST' THEN {decode_sql('data', post_depth)} END"
    )


def _filtered_cte(name: str, get_depth: int) -> str:
    return f"""
{name} AS (
  SELECT topic, partition, "offset", method, uri, data, src_ip, ts FROM acc
  WHERE http_type = 'Request'
    AND ((method = 'GET' AND uri IS NOT NULL) OR (method = 'POST' AND data IS NOT NULL))
    AND NOT {blank_sql(_payload(get_depth, 1))}
)"""


FILTER_REQUESTS = f"""WITH {ACCEPTED_CTE}, {_filtered_cte("f", 1)}
SELECT topic, partition, "offset", method, uri, data FROM f"""

FILTER_REQUESTS_DOUBLE = f"""WITH {ACCEPTED_CTE}, {_filtered_cte("f", 2)}
SELECT topic, partition, "offset", method, uri, data FROM f"""


def _featurized(get_depth: int, post_depth: int, filter_get_depth: int, words) -> str:
    return f"""WITH {ACCEPTED_CTE}, {_filtered_cte("f", filter_get_depth)},
v AS (SELECT topic, partition, "offset", {byte_view_sql(_payload(get_depth, post_depth))} AS payload FROM f)
SELECT topic, partition, "offset", payload, CAST(length(payload) AS INTEGER) AS payload_len,
  {vector_sql("payload", words)} AS features
FROM v"""


FEATURIZE_REQUESTS_SQLI = _featurized(1, 1, 1, SQL_WORDS)
FEATURIZE_REQUESTS_XSS = _featurized(1, 1, 1, XSS_WORDS)
FEATURIZE_REQUESTS_DOUBLE = _featurized(2, 2, 2, SQL_WORDS)

BYTE_VIEW = f"""WITH {ACCEPTED_CTE}, {_filtered_cte("f", 1)},
v AS (SELECT topic, partition, "offset", {byte_view_sql(_payload(1, 1))} AS view FROM f)
SELECT topic, partition, "offset", view, CAST(length(view) AS INTEGER) AS view_len FROM v"""

URL_PAYLOAD = f"""WITH {ACCEPTED_CTE}
SELECT topic, partition, "offset", uri, {url_payload_sql("uri")} AS payload FROM acc WHERE uri IS NOT NULL"""

URL_PATH = f"""WITH {ACCEPTED_CTE}
SELECT topic, partition, "offset", uri, {url_path_sql("uri")} AS path FROM acc WHERE uri IS NOT NULL"""

PERCENT_DECODE = f"""WITH {ACCEPTED_CTE},
fields AS (
  SELECT topic, partition, "offset", 'uri' AS field, uri AS raw FROM acc WHERE uri IS NOT NULL
  UNION ALL
  SELECT topic, partition, "offset", 'data', data FROM acc WHERE data IS NOT NULL
)
SELECT topic, partition, "offset", field, raw, {decode_sql("raw", 1)} AS once, {decode_sql("raw", 2)} AS twice
FROM fields"""

REQUEST_PAYLOAD_BLANK = f"""WITH {ACCEPTED_CTE},
c AS (
  SELECT * FROM acc WHERE http_type = 'Request'
    AND ((method = 'GET' AND uri IS NOT NULL) OR (method = 'POST' AND data IS NOT NULL))
),
d AS (
  SELECT topic, partition, "offset", 1 AS depth, method, {_payload(1, 1)} AS payload FROM c
  UNION ALL
  SELECT topic, partition, "offset", 2, method, {_payload(2, 2)} FROM c
)
SELECT topic, partition, "offset", depth, method, payload, {blank_sql("payload")} AS blank FROM d"""


def _margin_cte(features_sql: str, model_id: str, name: str) -> str:
    return f"""
{name}_x AS ({features_sql}),
{name} AS (
  SELECT x.topic, x.partition, x."offset", m.model_id, any_value(m.positive_label) AS positive_label,
    any_value(m.alarm_type) AS alarm_type,
    SUM(m.weight * pow(x.features[1], m.e1) * pow(x.features[2], m.e2) * pow(x.features[3], m.e3)
        * pow(x.features[4], m.e4) * pow(x.features[5], m.e5) * pow(x.features[6], m.e6)) AS margin
  FROM {name}_x x CROSS JOIN (SELECT DISTINCT * FROM detector_models WHERE model_id = '{model_id}') m
  GROUP BY x.topic, x.partition, x."offset", m.model_id
)"""


def _features_body(get_depth: int, post_depth: int, words) -> str:
    return (
        f"SELECT topic, partition, \"offset\", {vector_sql(byte_view_sql(_payload(get_depth, post_depth)), words)} "
        "AS features FROM f"
    )


_SCORES_CTE = (
    f"""WITH {ACCEPTED_CTE}, {_filtered_cte("f", 1)},"""
    + _margin_cte(_features_body(1, 1, SQL_WORDS), "sqli_web_v1", "s")
    + ","
    + _margin_cte(_features_body(1, 1, XSS_WORDS), "xss_web_v1", "x")
    + """,
scores AS (SELECT * FROM s UNION ALL SELECT * FROM x)"""
)

SCORE_REQUESTS = f"""{_SCORES_CTE}
SELECT topic, partition, "offset", model_id, margin,
  CASE WHEN margin > 0 THEN positive_label ELSE 'Normal' END AS prediction
FROM scores"""

DETECT_ALL = f"""{_SCORES_CTE}
SELECT s.topic, s.partition, s."offset", s.alarm_type, f.src_ip
FROM scores s JOIN f USING (topic, partition, "offset") WHERE s.margin > 0"""

STREAM_DETECT_ALL = DETECT_ALL

ALERT_COUNTS_BY_TYPE = f"""WITH a AS ({DETECT_ALL})
SELECT alarm_type, COUNT(*) AS alerts, COUNT(DISTINCT src_ip) AS sources FROM a GROUP BY alarm_type"""

APPROX_DISTINCT_ALERT_SOURCES = f"""WITH a AS ({DETECT_ALL})
SELECT alarm_type, CAST(COUNT(DISTINCT src_ip) AS DOUBLE) AS est_sources FROM a
WHERE src_ip IS NOT NULL GROUP BY alarm_type"""

TOP_ALERT_SOURCES = f"""WITH a AS ({DETECT_ALL}),
c AS (SELECT src_ip, COUNT(*) AS alerts FROM a WHERE src_ip IS NOT NULL GROUP BY src_ip)
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, src_ip ASC) AS INTEGER) AS rank, src_ip, alerts
FROM c ORDER BY alerts DESC, src_ip ASC LIMIT 20"""

SCORE_SAVED = (
    f"""WITH {ACCEPTED_CTE}, {_filtered_cte("f", 2)},"""
    + _margin_cte(_features_body(2, 2, SQL_WORDS), "sqli_saved_v1", "s")
    + """
SELECT topic, partition, "offset", margin, margin > 0 AS positive FROM s"""
)

METHOD_CASE_VARIANTS = f"""WITH {ACCEPTED_CTE}, {_filtered_cte("f", 1)}
SELECT a.http_type, a.method, COUNT(*) AS messages, COUNT(f."offset") AS kept
FROM acc a LEFT JOIN f USING (topic, partition, "offset")
GROUP BY a.http_type, a.method"""

QUARANTINE_BAD_JSON = """WITH msgs AS (
  SELECT DISTINCT topic, partition, "offset", value FROM http_messages
),
t AS (SELECT *, TRY(decode(value)) AS t FROM msgs)
SELECT topic, partition, "offset", value AS raw,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN t IS NULL THEN 'invalid_utf8'
       WHEN NOT json_valid(t) THEN 'invalid_json'
       ELSE 'not_object' END AS reason
FROM t
WHERE value IS NULL OR t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT'"""

COUNT_FILTERED_REQUESTS = f"""WITH {ACCEPTED_CTE}, {_filtered_cte("f1", 1)}, {_filtered_cte("f2", 2)}
SELECT 'single' AS variant, COUNT(*) AS requests FROM f1
UNION ALL
SELECT 'double', COUNT(*) FROM f2"""

#: Query name -> reference SQL.
QUERIES = {
    "filter_requests": FILTER_REQUESTS,
    "filter_requests_double": FILTER_REQUESTS_DOUBLE,
    "featurize_requests_sqli": FEATURIZE_REQUESTS_SQLI,
    "featurize_requests_xss": FEATURIZE_REQUESTS_XSS,
    "featurize_requests_double": FEATURIZE_REQUESTS_DOUBLE,
    "byte_view": BYTE_VIEW,
    "url_payload": URL_PAYLOAD,
    "url_path": URL_PATH,
    "percent_decode": PERCENT_DECODE,
    "request_payload_blank": REQUEST_PAYLOAD_BLANK,
    "score_requests": SCORE_REQUESTS,
    "detect_all": DETECT_ALL,
    "stream_detect_all": STREAM_DETECT_ALL,
    "alert_counts_by_type": ALERT_COUNTS_BY_TYPE,
    "approx_distinct_alert_sources": APPROX_DISTINCT_ALERT_SOURCES,
    "top_alert_sources": TOP_ALERT_SOURCES,
    "score_saved": SCORE_SAVED,
    "method_case_variants": METHOD_CASE_VARIANTS,
    "quarantine_bad_json": QUARANTINE_BAD_JSON,
    "count_filtered_requests": COUNT_FILTERED_REQUESTS,
}

LATE_REQUESTS = f"""WITH {ACCEPTED_CTE},
p AS (SELECT topic, partition, "offset", TRY_CAST(ts AS TIMESTAMPTZ) AS t, broker_ts FROM acc)
SELECT topic, partition, "offset", t AS ts, broker_ts,
  (epoch_us(broker_ts) - epoch_us(t)) / 1000000.0 AS delay_s
FROM p WHERE t IS NOT NULL AND (epoch_us(broker_ts) - epoch_us(t)) / 1000000.0 > 300"""

ALERTS_BY_HOUR = f"""WITH a AS ({DETECT_ALL.replace("SELECT s.topic", "SELECT f.ts, s.topic", 1)})
SELECT date_trunc('hour', TRY_CAST(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS hour, alarm_type, COUNT(*) AS alerts
FROM a GROUP BY 1, 2"""

QUERIES["late_requests"] = LATE_REQUESTS
QUERIES["alerts_by_hour"] = ALERTS_BY_HOUR

REQUESTS_SET_ASIDE = f"""WITH {ACCEPTED_CTE}
SELECT topic, partition, "offset", http_type, method,
  CASE WHEN method IS NULL THEN 'missing_method'
       WHEN method = 'GET' AND uri IS NULL THEN 'missing_uri'
       WHEN method = 'POST' AND data IS NULL THEN 'missing_data' END AS reason
FROM acc
WHERE http_type = 'Request'
  AND (method IS NULL OR (method = 'GET' AND uri IS NULL) OR (method = 'POST' AND data IS NULL))"""

QUERIES["requests_set_aside"] = REQUESTS_SET_ASIDE

DOUBLE_ENCODING_GAP = f"""WITH
a AS (SELECT DISTINCT topic, partition, "offset", TRUE AS one FROM ({DETECT_ALL}) d
      WHERE alarm_type = 'SqlInjection'),
b AS (SELECT DISTINCT topic, partition, "offset", TRUE AS two FROM ({SCORE_SAVED}) s WHERE positive)
SELECT topic, partition, "offset", COALESCE(one, FALSE) AS "single", COALESCE(two, FALSE) AS "double"
FROM a FULL OUTER JOIN b USING (topic, partition, "offset")
WHERE COALESCE(one, FALSE) <> COALESCE(two, FALSE)"""

#: Every delivered row of the HTTP topic, copies included.
READ_TOPIC = """SELECT key, value, topic, partition, "offset", timestamp FROM http_messages"""

QUERIES["double_encoding_gap"] = DOUBLE_ENCODING_GAP
QUERIES["read_topic"] = READ_TOPIC

JSON_FIELD_INVENTORY = f"""WITH {ACCEPTED_CTE},
k AS (SELECT DISTINCT topic, partition, "offset", t, unnest(json_keys(t)) AS field FROM acc),
v AS (SELECT field, json_type(t, '$."' || field || '"') AS jt FROM k)
SELECT field,
  CASE jt WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
          WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_type,
  COUNT(*) AS messages
FROM v GROUP BY 1, 2"""

QUERIES["json_field_inventory"] = JSON_FIELD_INVENTORY
