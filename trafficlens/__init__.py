"""trafficlens: web-traffic log routing and attack detection on Apache Spark.

The library reads message topics (JSON HTTP logs and bare Avro access logs),
decodes them into typed columns, relays or indexes them, computes lexical
features of HTTP request payloads, trains and evaluates SQL-injection and
cross-site-scripting detectors, and raises alerts with the same operators on
batch tables and on Structured Streaming queries.

Layout:

* ``functions``  -- Column -> Column operators (URL splitting, percent
  decoding, byte view, keyword flags, character rates, feature vectors).
* ``sources``    -- topic tables and streams, JSON and Avro decoding, the
  payload corpus, and the search-index and topic sinks.
* ``operators``  -- DataFrame -> DataFrame operators (request filters,
  featurization, scoring, alerts, training, reports).
* ``streaming``  -- the streaming jobs (relay, index, detection) and their
  micro-batch writers.
* ``plans``      -- one ``(spark, folder)`` entry per named query, reading the
  parquet tables of a folder.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
