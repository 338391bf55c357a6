"""Alert records and sparse index documents.

Index documents leave out every *empty* top-level field: null, "", a number
equal to zero, false, [] and {}.  "0", " ", "false" and non-empty containers
stay whole, nested nulls and zeros included.  An alert is the original
(undecoded) request record, pruned, without any ``vector`` field, with
``alarm_type`` set.

Records are ``MAP<STRING, VARIANT>`` columns, so documents are written with
``to_json`` and never pass through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EMPTY_JSON = r'\A(?:""|false|\[\]|\{\}|null|-?0(?:\.0*)?(?:[eE][-+]?[0-9]+)?)\z'


def is_empty_json(text: Column) -> Column:
    """True for the JSON text of a value that index documents leave out.

    One test, as a text that is written for it is written again for each test.
    """
    return text.rlike(_EMPTY_JSON)


def is_empty_variant(v: Column) -> Column:
    return is_empty_json(F.to_json(v))


def prune_empty(record: Column) -> Column:
    """Drop the empty top-level fields of a ``MAP<STRING, VARIANT>`` record."""
    return F.map_filter(record, lambda _k, v: ~is_empty_variant(v))


def prune_empty_json_map(fields: Column) -> Column:
    """The same for a ``MAP<STRING, STRING>`` of JSON texts."""
    return F.map_filter(fields, lambda _k, v: v.isNotNull() & ~is_empty_json(v))


def document(record: Column) -> Column:
    """A pruned record as JSON text."""
    return F.to_json(prune_empty(record))


def alert_document(record: Column, alarm_type: Column) -> Column:
    """The alert body: pruned record without ``vector``, ``alarm_type`` set."""
    kept = F.map_filter(
        record,
        lambda k, v: (k != F.lit("vector"))
        & (k != F.lit("alarm_type"))
        & ~is_empty_variant(v),
    )
    tagged = F.map_concat(kept, F.create_map(F.lit("alarm_type"), alarm_type.cast("variant")))
    return F.to_json(tagged)


def alert_doc_id(alarm_type: Column) -> Column:
    """Deterministic id: topic, partition, offset and alarm type joined by '-'."""
    return F.concat_ws("-", F.col("topic"), F.col("partition"), F.col("offset"), alarm_type)


def message_doc_id() -> Column:
    """Deterministic id of a message: topic, partition and offset joined by '-'."""
    return F.concat_ws("-", F.col("topic"), F.col("partition"), F.col("offset"))
