"""Reference SQL (DuckDB dialect) for the topic metadata queries of
:mod:`trafficlens.plans.access`, over the raw tables registered as views."""

from __future__ import annotations

_BOTH = """
msgs AS (
  SELECT key, value, topic, partition, "offset", timestamp FROM http_messages
  UNION ALL
  SELECT key, value, topic, partition, "offset", timestamp FROM access_messages
)"""

DEDUPE_REDELIVERED = f"""WITH {_BOTH}
SELECT topic, partition, "offset", any_value(key) AS key, any_value(value) AS value,
  any_value(timestamp) AS timestamp, COUNT(*) AS copies
FROM msgs GROUP BY topic, partition, "offset\""""

PARTITION_OFFSET_GAPS = f"""WITH {_BOTH}
SELECT topic, partition, COUNT(*) AS deliveries, COUNT(DISTINCT "offset") AS messages,
  COUNT(*) - COUNT(DISTINCT "offset") AS redelivered,
  min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - COUNT(DISTINCT "offset") AS missing,
  min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM msgs GROUP BY topic, partition"""

#: Query name -> reference SQL.
QUERIES = {
    "dedupe_redelivered": DEDUPE_REDELIVERED,
    "partition_offset_gaps": PARTITION_OFFSET_GAPS,
}
