"""Reference SQL (DuckDB dialect) for the corpus queries of
:mod:`trafficlens.plans.corpus`, over the raw tables registered as views."""

from __future__ import annotations

from trafficlens.plans.http_sql import SQL_WORDS, XSS_WORDS, flag_sql, rates_sql, vector_sql

_LABELLED = """
lab AS (
  SELECT row_id, corpus, payload,
    CASE WHEN corpus IN ('sqli_attack', 'sqli_benign') THEN 'sqli'
         WHEN corpus IN ('xss_attack', 'xss_benign') THEN 'xss' END AS detector,
    CASE corpus WHEN 'sqli_attack' THEN 'SqlInjection' WHEN 'xss_attack' THEN 'Xss'
         WHEN 'sqli_benign' THEN 'Normal' WHEN 'xss_benign' THEN 'Normal' END AS label
  FROM payload_corpus
  WHERE payload IS NOT NULL AND length(payload) > 0
    AND corpus IN ('sqli_attack', 'sqli_benign', 'xss_attack', 'xss_benign')
)"""

_USABLE = "FROM payload_corpus WHERE payload IS NOT NULL AND length(payload) > 0"

_FEATURES = f"""
feat AS (
  SELECT row_id, corpus, detector, label,
    CASE WHEN detector = 'sqli' THEN {vector_sql("payload", SQL_WORDS)}
         ELSE {vector_sql("payload", XSS_WORDS)} END AS features
  FROM lab
)"""

_RATES = rates_sql("payload")

LABEL_UNION = f"WITH {_LABELLED} SELECT row_id, detector, label FROM lab"
READ_CORPUS = f"WITH {_LABELLED}, {_FEATURES} SELECT row_id, detector, label, features FROM feat"
SQL_VECTOR = f"SELECT row_id, {vector_sql('payload', SQL_WORDS)} AS vector {_USABLE}"
XSS_VECTOR = f"SELECT row_id, {vector_sql('payload', XSS_WORDS)} AS vector {_USABLE}"
SQL_KEYWORD_FLAG = f"SELECT row_id, {flag_sql('payload', SQL_WORDS)} AS flag {_USABLE}"
XSS_KEYWORD_FLAG = f"SELECT row_id, {flag_sql('payload', XSS_WORDS)} AS flag {_USABLE}"
SPECIAL_CHAR_RATE = f"SELECT row_id, {_RATES[0]} AS special_char_rate {_USABLE}"
ESCAPE_PREFIX_RATE = f"SELECT row_id, {_RATES[1]} AS escape_prefix_rate {_USABLE}"
UPPER_RATE = f"SELECT row_id, {_RATES[2]} AS upper_rate {_USABLE}"
DIGIT_RATE = f"SELECT row_id, {_RATES[3]} AS digit_rate {_USABLE}"
SPACE_RATE = f"SELECT row_id, {_RATES[4]} AS space_rate {_USABLE}"
# Each byte-view character is one byte: rebuild the bytes from code points.
MD5_HEX = """SELECT row_id,
  md5(unhex(array_to_string(list_transform(regexp_extract_all(payload, '(?s).'),
      lambda c: lpad(hex(unicode(c)), 2, '0')), ''))) AS md5
FROM payload_corpus WHERE payload IS NOT NULL"""

CORPUS_FEATURE_SUMMARY = f"""WITH {_LABELLED}, {_FEATURES},
dropped AS (
  SELECT corpus, COUNT(*) FILTER (WHERE payload IS NULL OR length(payload) = 0) AS dropped
  FROM payload_corpus
  WHERE corpus IN ('sqli_attack', 'sqli_benign', 'xss_attack', 'xss_benign')
  GROUP BY corpus
)
SELECT d.corpus, COUNT(f.row_id) AS rows, any_value(d.dropped) AS dropped,
  avg(f.features[1]) AS mean_flag, avg(f.features[2]) AS mean_special, avg(f.features[3]) AS mean_prefix,
  avg(f.features[4]) AS mean_upper, avg(f.features[5]) AS mean_digit, avg(f.features[6]) AS mean_space
FROM dropped d LEFT JOIN feat f ON f.corpus = d.corpus
GROUP BY d.corpus"""

_SCORED = f"""WITH {_LABELLED}, {_FEATURES},
models AS (SELECT DISTINCT * FROM detector_models WHERE model_id IN ('sqli_web_v1', 'xss_web_v1')),
scored AS (
  SELECT f.row_id, m.model_id, any_value(f.label) AS label, any_value(m.positive_label) AS positive_label,
    any_value(m.alarm_type) AS attack,
    SUM(m.weight * pow(f.features[1], m.e1) * pow(f.features[2], m.e2) * pow(f.features[3], m.e3)
        * pow(f.features[4], m.e4) * pow(f.features[5], m.e5) * pow(f.features[6], m.e6)) AS margin
  FROM feat f JOIN models m ON m.detector = f.detector
  GROUP BY f.row_id, m.model_id
),
pred AS (
  SELECT *, CASE WHEN margin > 0 THEN positive_label ELSE 'Normal' END AS prediction FROM scored
)"""

SCORE_CORPUS = f"{_SCORED} SELECT row_id, model_id, label, margin, prediction FROM pred"

ERROR_COUNTS = f"""{_SCORED}
SELECT model_id, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE prediction <> label) AS errors,
  COUNT(*) FILTER (WHERE prediction <> label AND label = 'SqlInjection') AS sql_errors,
  COUNT(*) FILTER (WHERE prediction <> label AND label = 'Xss') AS xss_errors,
  COUNT(*) FILTER (WHERE prediction <> label AND label NOT IN ('SqlInjection', 'Xss')) AS normal_errors
FROM pred GROUP BY model_id"""

DETECTION_RATES = f"""{_SCORED},
c AS (
  SELECT model_id, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE prediction <> label) AS errors,
    COUNT(*) FILTER (WHERE label = attack) AS attacks,
    COUNT(*) FILTER (WHERE label = attack AND prediction = 'Normal') AS missed,
    COUNT(*) FILTER (WHERE label = 'Normal') AS normals,
    COUNT(*) FILTER (WHERE label = 'Normal' AND prediction = attack) AS false_alarms
  FROM pred GROUP BY model_id
)
SELECT model_id, attacks, normals,
  CAST(errors AS DOUBLE) / nullif(rows, 0) AS error_rate,
  CAST(attacks - missed AS DOUBLE) / nullif(attacks, 0) AS detection_rate,
  CAST(false_alarms AS DOUBLE) / nullif(normals, 0) AS false_alarm_rate
FROM c"""

#: Query name -> reference SQL.
#: All pairs of an attack and a normal payload, and every margin tried as threshold.
CALIBRATE_THRESHOLDS = f"""WITH s AS ({SCORE_CORPUS}),
n AS (SELECT model_id, margin FROM s WHERE label = 'Normal'),
a AS (SELECT model_id, margin FROM s WHERE label <> 'Normal'),
auc AS (SELECT model_id, avg(CASE WHEN a.margin > n.margin THEN 1.0 WHEN a.margin = n.margin THEN 0.5 ELSE 0.0 END::DOUBLE) AS auc
  FROM a JOIN n USING (model_id) GROUP BY model_id),
tried AS (SELECT m.model_id, m.margin, avg((n.margin > m.margin)::INT::DOUBLE) AS alarms
  FROM (SELECT DISTINCT model_id, margin FROM s) m JOIN n USING (model_id) GROUP BY ALL),
best AS (SELECT model_id, min(margin) AS threshold, arg_min(alarms, margin) AS alarms FROM tried WHERE alarms <= 0.01 GROUP BY model_id)
SELECT m.model_id, auc, CASE WHEN auc IS NOT NULL THEN threshold END AS threshold,
  (SELECT avg((a.margin > b.threshold)::INT::DOUBLE) FROM a WHERE a.model_id = m.model_id) AS detection_rate,
  CASE WHEN auc IS NOT NULL THEN b.alarms END AS false_alarm_rate
FROM (SELECT DISTINCT model_id FROM s) m LEFT JOIN auc USING (model_id) LEFT JOIN best b USING (model_id)"""

QUERIES = {
    "calibrate_thresholds": CALIBRATE_THRESHOLDS,
    "label_union": LABEL_UNION,
    "read_corpus": READ_CORPUS,
    "sql_vector": SQL_VECTOR,
    "xss_vector": XSS_VECTOR,
    "sql_keyword_flag": SQL_KEYWORD_FLAG,
    "xss_keyword_flag": XSS_KEYWORD_FLAG,
    "special_char_rate": SPECIAL_CHAR_RATE,
    "escape_prefix_rate": ESCAPE_PREFIX_RATE,
    "upper_rate": UPPER_RATE,
    "digit_rate": DIGIT_RATE,
    "space_rate": SPACE_RATE,
    "md5_hex": MD5_HEX,
    "corpus_feature_summary": CORPUS_FEATURE_SUMMARY,
    "score_corpus": SCORE_CORPUS,
    "error_counts": ERROR_COUNTS,
    "detection_rates": DETECTION_RATES,
}
