"""Decoding the JSON HTTP log topic.

Each message value should be one UTF-8 JSON object.  The open record is kept
as a ``MAP<STRING, VARIANT>`` of its top-level fields, so that every field,
known or not, passes through to alerts and index documents unchanged.

Messages that are not one JSON object are set aside with a reason instead of
failing the task:

* ``null_value``   -- the value is null (a tombstone);
* ``invalid_utf8`` -- the bytes are not valid UTF-8;
* ``invalid_json`` -- not exactly one JSON text (empty bytes, truncated or
  plain text, trailing garbage);
* ``not_object``   -- a JSON array, string, number, boolean or null.

The check for "exactly one JSON text" parses ``[`` value ``,"mark"]`` and
requires an array of the value and the mark: the parser stops where the first
text ends and ignores whatever follows it.  The mark is new for each query, so
no value can hold it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.session import apply_required_conf
from trafficlens.sources.topics import MESSAGE_KEY

#: String fields the detectors read, with the column they become.
STRING_FIELDS = ("http_type", "method", "uri", "data", "src_ip", "sensor", "ts")


def _parse_columns(value: Column, mark: str) -> dict[str, Column]:
    """UTF-8 validity and the value parsed inside an array that ends with the mark."""
    valid_utf8 = F.is_valid_utf8(value)
    text = F.when(valid_utf8, value.cast("string"))
    return {
        "_utf8": valid_utf8,
        "_wrapped": F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{mark}"]'))),
    }


def _classify_columns(value: Column, valid_utf8: Column, wrapped: Column, mark: str) -> tuple[Column, Column]:
    """(reason, body) from the parsed columns."""
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    second = F.try_variant_get(wrapped, "$[1]", "string")
    third = F.try_variant_get(wrapped, "$[2]", "variant")
    one_text = first.isNotNull() & second.eqNullSafe(F.lit(mark)) & third.isNull()
    # Of valid JSON texts only objects begin with a brace.
    is_object = value.cast("string").rlike(r"\A[ \t\r\n]*\{")
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~valid_utf8, F.lit("invalid_utf8"))
        .when(~one_text, F.lit("invalid_json"))
        .when(~is_object, F.lit("not_object"))
    )
    return reason, first


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (null for accepted messages), ``body`` and ``record``.

    ``body`` is the parsed object as VARIANT and ``record`` the same as
    ``MAP<STRING, VARIANT>``; both are null for set-aside messages.  Each value
    is parsed once: the parse sits behind a generator, so filters on ``reason``
    cannot copy it.  The map costs more than the parse, so it is left to the
    queries that use it.
    """
    apply_required_conf(messages.sparkSession)
    from trafficlens.operators.requests import materialize

    mark = uuid.uuid4().hex
    parsed = materialize(messages, _parse_columns(F.col("value"), mark))
    reason, body = _classify_columns(F.col("value"), F.col("_utf8"), F.col("_wrapped"), mark)
    staged = materialize(parsed, {"reason": reason, "body": body}).drop("_utf8", "_wrapped")
    accepted_body = F.when(F.col("reason").isNull(), F.col("body"))
    return staged.withColumns({"body": accepted_body, "record": as_record(accepted_body)})


def as_record(body: Column) -> Column:
    """The top-level fields of a parsed object as ``MAP<STRING, VARIANT>``."""
    return F.try_variant_get(body, "$", "map<string,variant>")


def _string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def string_field(record: Column, name: str) -> Column:
    """The field's value when it is a JSON string, else null."""
    return _string(record.getItem(name))


def body_field(body: Column, name: str) -> Column:
    """The same, read from the parsed object without its map."""
    return _string(F.try_variant_get(body, f"$.{name}", "variant"))


def fields_as_json(record: Column) -> Column:
    """Every top-level field mapped to its value as JSON text."""
    return F.transform_values(record, lambda _k, v: F.to_json(v))


def read_fields(classified: DataFrame) -> DataFrame:
    """Every message with the detector's string fields, null where it was set aside."""
    return classified.select(
        *MESSAGE_KEY,
        "key",
        F.col("timestamp").alias("broker_ts"),
        *[body_field(F.col("body"), name).alias(name) for name in STRING_FIELDS],
        "body",
        "record",
        "value",
        "reason",
    )


def accepted(classified: DataFrame) -> DataFrame:
    """Messages holding one JSON object, with the detector's string fields."""
    return read_fields(classified.where(F.col("reason").isNull())).drop("value", "reason")


def decode_json(messages: DataFrame) -> DataFrame:
    """Typed columns plus the whole record as a map of JSON texts."""
    return accepted(classify_messages(messages)).select(
        *MESSAGE_KEY,
        "broker_ts",
        "http_type",
        "method",
        "uri",
        "data",
        "src_ip",
        "sensor",
        "ts",
        fields_as_json(F.col("record")).alias("fields"),
    )


def quarantine_bad_json(messages: DataFrame) -> DataFrame:
    """Messages that are not one UTF-8 JSON object, with the reason."""
    return (
        classify_messages(messages)
        .where(F.col("reason").isNotNull())
        .select(*MESSAGE_KEY, F.col("value").alias("raw"), "reason")
    )


def json_value_type(v: Column) -> Column:
    """JSON type name of a VARIANT value."""
    schema = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def json_field_inventory(accepted_messages: DataFrame) -> DataFrame:
    """Per top-level field name and JSON type, the messages carrying it."""
    entries = accepted_messages.select(F.explode(F.col("record")).alias("field", "v"))
    return (
        entries.select("field", json_value_type(F.col("v")).alias("value_type"))
        .groupBy("field", "value_type")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


#: Date, hours and minutes, seconds, and the offset's hours and minutes.
_INSTANT = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?(?:Z|([+-]\d{2}):?(\d{2})?)?$"


def parse_request_time(ts: Column) -> Column:
    """An ISO-8601 instant to a timestamp, whatever the session's time zone.

    No zone means UTC; seconds may be missing.  Other text gives null.
    """
    date, minutes, seconds, hours_off, minutes_off = (F.regexp_extract(ts, _INSTANT, k) for k in range(1, 6))

    def given(part: Column, default: str) -> Column:
        return F.when(part == "", F.lit(default)).otherwise(part)

    text = F.concat(date, F.lit("T"), minutes, given(seconds, ":00"), given(hours_off, "+00"), F.lit(":"), given(minutes_off, "00"))
    return F.when(ts.rlike(_INSTANT), text.try_cast("timestamp"))


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour of a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
